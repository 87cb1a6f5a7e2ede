"""Forecasts learned period by period, on built fixtures whose result depends on one feature."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from matchlake.functions.labels import AWAY_WIN, DRAW, HOME_WIN
from matchlake.models.data import ModelData
from matchlake.plans.projected import on_components

P = ["p_home", "p_draw", "p_away"]
ENDS = [0, 200, 300]


def built(seed=1, n=400, p=6) -> pd.DataFrame:
    """Fixture i kicks off at time i; the first feature tells the result apart."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, p))
    x[:, 1:4] += 2 * x[:, :1]
    result = np.select([x[:, 0] > 0.3, x[:, 0] < -0.5], [HOME_WIN, AWAY_WIN], DRAW)
    return pd.DataFrame({"match_id": np.arange(n), "epoch": np.arange(n), "result": result.astype("int32"), "x": list(x)})


def wanted(spark, rows: pd.DataFrame):
    asked = rows[rows["epoch"] >= 200][["match_id", "x"]].assign(period=lambda r: np.where(r["match_id"] < 300, 1, 2))
    none = rows[:5][["match_id", "x"]].assign(period=0)
    return spark.createDataFrame(pd.concat([asked, none]), "match_id long, x array<double>, period int")


def test_components_do_not_see_test_labels(spark):
    def scores(rows: pd.DataFrame) -> np.ndarray:
        split = F.when(F.col("match_id") < 300, "train").otherwise("test")
        all_rows = (spark.createDataFrame(rows, "match_id long, epoch long, result int, x array<double>")
                    .withColumn("split", split).withColumn("features", array_to_vector("x")))
        train = all_rows.where("split = 'train'")
        data = ModelData(all_rows, train, all_rows.where("split = 'test'"), [f"f{i}" for i in range(6)], 300, 4)
        found = on_components(data, 2, {"numTrees": 10, "maxDepth": 4})
        return np.array([r["x"] for r in found.rows.orderBy("match_id").collect()])

    rows = built()
    first = scores(rows)
    assert first.shape == (400, 2)
    assert abs(np.corrcoef(first[:, 0], [x[0] for x in rows["x"]])[0, 1]) > 0.9
    np.testing.assert_allclose(first, scores(rows.assign(result=np.where(rows["epoch"] >= 300, DRAW, rows["result"]))))
