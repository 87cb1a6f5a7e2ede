"""Sufficient statistics of the long labelled feature matrix: class weights,
standardisation, cross-product sums, class moments and the lasso penalty
scale. All are grouped aggregates; the cross products are accumulated per
partition and only the p x p partial sums are shuffled."""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlake.session import cut_lineage


def class_weights(fx: DataFrame) -> DataFrame:
    """n / (K * n_class) per result class of the labelled fixtures ``fx``."""
    per = fx.groupBy("result").agg(F.count("*").alias("n_class"))
    n = fx.select(F.count("*")).scalar()
    k = fx.select(F.count_distinct("result")).scalar()
    return per.withColumn("weight", n / (k * F.col("n_class")))


def feature_moments(matrix: DataFrame) -> DataFrame:
    return matrix.groupBy("feature").agg(F.avg("value").alias("mean"),
                                         F.stddev_pop("value").alias("sd"),
                                         F.stddev_samp("value").alias("sd_samp"))


def standardize(matrix: DataFrame) -> DataFrame:
    """z = (value - mean) / population sd per feature; value - mean when sd is 0."""
    # one row per feature: sent to every task, as the matrix has few features to deal by
    m = F.broadcast(cut_lineage(feature_moments(matrix)))
    z = F.when(F.col("sd") == 0, F.col("value") - F.col("mean")).otherwise(
        (F.col("value") - F.col("mean")) / F.col("sd"))
    return matrix.join(m, "feature").select("match_id", "feature", z.alias("z"))


def class_moments(matrix: DataFrame) -> DataFrame:
    """Per (result, feature): fixtures, mean and sum of squared deviations."""
    return (matrix.groupBy("result", "feature")
            .agg(F.count("value").alias("n"), F.avg("value").alias("mean"),
                 (F.var_pop("value") * F.count("value")).alias("sum_sq")))


def lasso_alpha_max(matrix: DataFrame) -> DataFrame:
    """alpha_max = max_j |cov_pop(x_j, total_score)| and the six-value grid
    alpha_max * 10^(-3k/5), k = 0..5."""
    cov = matrix.groupBy("feature").agg(
        F.covar_pop("value", F.col("total_score").cast("double")).alias("c"))
    amax = cov.select(F.max(F.abs("c"))).scalar()
    spark = matrix.sparkSession
    return spark.range(6).select(
        F.col("id").cast("int").alias("k"),
        (amax * F.pow(F.lit(10.0), -3.0 * F.col("id") / 5.0)).alias("alpha"))


def feature_index(matrix: DataFrame) -> DataFrame:
    """(feature, idx) with idx the 0-based position of the name in code-point
    order. The feature list is a small dimension (sources x variables x stats
    plus the form features), so it is numbered in a single ordered partition."""
    names = matrix.select("feature").distinct()
    return names.withColumn("idx", (F.row_number().over(Window.orderBy("feature")) - 1)
                            .cast("int"))


def dense_rows(matrix: DataFrame, index: DataFrame) -> DataFrame:
    """One row per fixture: labels and ``x``, the feature values as an array
    in ``index`` order. Fixtures of the matrix carry every feature."""
    keyed = matrix.join(F.broadcast(index), "feature")
    parts = F.array_sort(F.collect_list(F.struct("idx", "value")))
    return (keyed.groupBy("match_id")
            .agg(parts.alias("p"), F.first("result").alias("result"),
                 F.first("total_score").alias("total_score"),
                 F.first("over_under").alias("over_under"))
            .select("match_id", "result", "total_score", "over_under",
                    F.transform("p", lambda s: s["value"]).alias("x")))


GRAM_SCHEMA = T.StructType([
    T.StructField("i", T.IntegerType()), T.StructField("j", T.IntegerType()),
    T.StructField("s", T.DoubleType()), T.StructField("n", T.LongType()),
])


def _partial_gram(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    g = None
    s = None
    n = 0
    for b in batches:
        if b.empty:
            continue
        x = np.vstack(b["x"].to_numpy()).astype(float)
        if g is None:
            g = np.zeros((x.shape[1], x.shape[1]))
            s = np.zeros(x.shape[1])
        g += x.T @ x
        s += x.sum(axis=0)
        n += x.shape[0]
    if g is None:
        return
    p = g.shape[0]
    iu, ju = np.triu_indices(p)
    yield pd.DataFrame({"i": iu.astype("int32"), "j": ju.astype("int32"),
                        "s": g[iu, ju], "n": np.full(len(iu), n, dtype="int64")})
    yield pd.DataFrame({"i": np.arange(p, dtype="int32"), "j": np.full(p, -1, dtype="int32"),
                        "s": s, "n": np.full(p, n, dtype="int64")})


def gram_matrix(matrix: DataFrame) -> DataFrame:
    """sum_i x_i x_j for every feature pair i <= j (code-point order) and, with
    feature_j = '', the plain sums; n the number of fixtures.

    Each task folds its rows into one p x p partial sum (numpy), so the
    shuffle carries p(p+1)/2 rows per task whatever the row count."""
    index = feature_index(matrix)
    rows = dense_rows(matrix, index).select("x")
    partial = rows.mapInPandas(_partial_gram, GRAM_SCHEMA)
    sums = partial.groupBy("i", "j").agg(F.sum("s").alias("sum_xx"), F.sum("n").alias("n"))
    names_i = index.select(F.col("idx").alias("i"), F.col("feature").alias("feature_i"))
    names_j = index.select(F.col("idx").alias("j"), F.col("feature").alias("feature_j"))
    return (sums.join(F.broadcast(names_i), "i")
            .join(F.broadcast(names_j), "j", "left")
            .select("feature_i", F.coalesce("feature_j", F.lit("")).alias("feature_j"),
                    "sum_xx", "n"))
