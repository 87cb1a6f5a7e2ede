"""Model-ready rows: one per labelled fixture with a feature vector, its split
and its folds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.operators.splits import plain_folds, stratified_folds
from matchlake.operators.stats import dense_rows, feature_index
from matchlake.session import cut_lineage


@dataclass
class ModelData:
    rows: DataFrame        # match_id, result, total_score, over_under, over, x, features, split
    train: DataFrame       # training rows with fold (stratified) and plain_fold
    test: DataFrame
    names: list[str]       # feature names in vector order
    n_train: int
    n_folds: int

    @property
    def empty(self) -> bool:
        return self.n_train == 0


def model_data(matrix: DataFrame, split: DataFrame, n_folds: int = 8,
               seed: int = 7) -> ModelData:
    """Dense feature vectors of the matrix fixtures joined to their split;
    training rows get stratified folds (by result) and plain folds (by
    match_id). The feature list is a small dimension and is read to name
    coefficients."""
    index = cut_lineage(feature_index(matrix))
    names = [r["feature"] for r in index.orderBy("idx").collect()]
    rows = (dense_rows(matrix, index).join(split.select("match_id", "split"), "match_id")
            .withColumn("over", (F.col("over_under") == "over").cast("int"))
            .withColumn("features", array_to_vector("x")))
    rows = cut_lineage(rows)
    train = rows.where(F.col("split") == "train")
    n_train = train.count()
    if n_train:
        folds = stratified_folds(train.select("match_id", "result"), n_folds, seed)
        plain = plain_folds(train.select("match_id"), n_folds).withColumnRenamed("fold",
                                                                                 "plain_fold")
        train = cut_lineage(train.join(folds.select("match_id", "fold"), "match_id")
                            .join(plain, "match_id"))
    return ModelData(rows, train, rows.where(F.col("split") == "test"), names, n_train, n_folds)
