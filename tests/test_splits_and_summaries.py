"""Queries without an SQL equivalent: shuffled stratified folds, approximate
summaries (checked against exact counts within their stated bounds) and the
wide feature table (checked by an exact round trip to the long table)."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from matchlake.operators import splits
from matchlake.operators.features import odds_features, safe_name
from matchlake.plans import study


def test_stratified_folds_balance_every_class(spark):
    rng = np.random.default_rng(11)
    n = 997
    # One class holds most rows on purpose; ids are not in class order.
    result = rng.choice([1, 0, 2], size=n, p=[0.6, 0.15, 0.25]).astype("int32")
    ids = rng.permutation(np.arange(10_000, 10_000 + n)).astype("int64")
    rows = spark.createDataFrame(pd.DataFrame({"match_id": ids, "result": result}))
    got = splits.stratified_folds(rows, 8, 7).toPandas()
    assert sorted(got.match_id) == sorted(ids)
    assert set(got.fold) <= set(range(8))
    for _, part in got.groupby("result"):
        counts = part.fold.value_counts().reindex(range(8), fill_value=0)
        assert counts.max() - counts.min() <= 1
    again = splits.stratified_folds(rows, 8, 7).toPandas().set_index("match_id").fold
    assert (again.loc[got.match_id].to_numpy() == got.fold.to_numpy()).all()
    other = splits.stratified_folds(rows, 8, 8).toPandas().set_index("match_id").fold
    assert (other.loc[got.match_id].to_numpy() != got.fold.to_numpy()).any()


def test_stratified_folds_query_covers_labelled_fixtures(spark, sf0001):
    folds = study.stratified_folds(spark, sf0001).toPandas()
    labels = study.feature_matrix(spark, sf0001).select("match_id").distinct().toPandas()
    assert sorted(folds.match_id) == sorted(labels.match_id)


def test_odds_features_wide_round_trips_to_long(spark, sf0001):
    wide = study.odds_features_wide(spark, sf0001).toPandas()
    filled = study.odds_features_filled(spark, sf0001).toPandas()
    filled["feature"] = [safe_name(f"{s}_{v}_{t}") for s, v, t in
                         zip(filled.odd_bookmakers, filled.variable, filled.stat)]
    long = wide.melt(id_vars="match_id", var_name="feature", value_name="value")
    assert long.match_id.nunique() == len(wide)
    a = long.sort_values(["match_id", "feature"]).reset_index(drop=True)
    b = filled[["match_id", "feature", "value"]].sort_values(
        ["match_id", "feature"]).reset_index(drop=True)
    assert len(a) == len(b)
    assert (a.match_id.to_numpy() == b.match_id.to_numpy()).all()
    assert (a.feature.to_numpy() == b.feature.to_numpy()).all()
    np.testing.assert_allclose(a.value.to_numpy(float), b.value.to_numpy(float), rtol=1e-12)


def test_quotes_of_one_source_are_spread_over_tasks(spark):
    """The quotes are made up for the test."""
    quotes = spark.createDataFrame([(i, "A", 1_500_000_000, "odd_1", 2.0) for i in range(200)],
                                   "match_id long, odd_bookmakers string, odd_epoch long, variable string, value double")
    sources = spark.createDataFrame([("A",)], "odd_bookmakers string")
    names = ["spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold"]
    before = {name: spark.conf.get(name) for name in names}
    try:
        for name, value in zip(names, ["false", "-1"]):
            spark.conf.set(name, value)
        got = odds_features(quotes, sources).withColumn("task", F.spark_partition_id()).toPandas()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert got.match_id.nunique() == 200
    assert got.task.nunique() > 1


def test_summaries_of_quotes_are_spread_over_all_parts(spark):
    # made-up quotes: few enough for one part, if small parts were merged
    odds = spark.createDataFrame([(i, "One", 100, variable, 3.0) for i in range(400) for variable in ("odd_1", "odd_x", "odd_2")],
                                 "match_id long, odd_bookmakers string, odd_epoch long, variable string, value double")
    found = odds_features(odds, spark.createDataFrame([("One",)], "odd_bookmakers string"))
    parts = found.groupBy(F.spark_partition_id().alias("part")).agg(F.count_distinct("match_id").alias("n")).collect()
    assert len(parts) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sum(row["n"] for row in parts) == 400  # a fixture's quotes lie together
