"""Scores used to choose and judge models."""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param.shared import HasLabelCol, HasProbabilityCol
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions.labels import AWAY_WIN, DRAW, HOME_WIN
from matchlake.functions.scoring import rps


def class_prob(prob: Column, k: int) -> Column:
    """Probability of class ``k`` from an MLlib probability vector (0 when the
    model never saw the class)."""
    arr = vector_to_array(prob)
    return F.coalesce(F.try_element_at(arr, F.lit(k + 1)), F.lit(0.0))


class RpsEvaluator(Evaluator, HasLabelCol, HasProbabilityCol):
    """Mean ranked probability score of a result classifier whose labels are
    the result codes (0 draw, 1 home, 2 away). Smaller is better."""

    @keyword_only
    def __init__(self, *, labelCol: str = "label", probabilityCol: str = "probability"):
        super().__init__()
        self._set(labelCol=labelCol, probabilityCol=probabilityCol)

    def _evaluate(self, dataset: DataFrame) -> float:
        p = F.col(self.getProbabilityCol())
        score = rps(class_prob(p, HOME_WIN), class_prob(p, DRAW), class_prob(p, AWAY_WIN),
                    F.col(self.getLabelCol()), decimals=None)
        return dataset.select(F.avg(score)).first()[0]

    def isLargerBetter(self) -> bool:
        return False


def mean_rps(forecasts: DataFrame, labels: DataFrame) -> DataFrame:
    """(n, mean_rps) of (match_id, p_home, p_draw, p_away) forecasts against
    (match_id, result) labels, with the rounded row score."""
    s = forecasts.join(labels.select("match_id", "result"), "match_id")
    return s.select(F.count("*").alias("n"),
                    F.avg(rps(F.col("p_home"), F.col("p_draw"), F.col("p_away"),
                              F.col("result"))).alias("mean_rps"))


def class_shares(train: DataFrame) -> DataFrame:
    """The training class shares as a one-row forecast (p_home, p_draw, p_away)."""
    r = F.col("result")
    return train.select(*[F.avg((r == k).cast("double")).alias(n) for k, n in
                          [(HOME_WIN, "p_home"), (DRAW, "p_draw"), (AWAY_WIN, "p_away")]])
