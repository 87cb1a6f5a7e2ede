"""Tree models: random forests, boosted trees and single decision trees."""

from __future__ import annotations

import itertools
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
from pyspark import SparkContext
from pyspark.ml.classification import (
    DecisionTreeClassifier, GBTClassificationModel, GBTClassifier, RandomForestClassifier,
)
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.labels import AWAY_WIN, DRAW, HOME_WIN
from matchlake.models import boosting, forests
from matchlake.models.data import ModelData
from matchlake.models.evaluation import RpsEvaluator, class_prob, mean_rps
from matchlake.models.tuning import Tuned, cross_validate, describe, grid
from matchlake.session import cut_lineage

SEED = 42

# Grids of the original study: 500 trees, features per split by rule or
# count, leaf size 5; boosted trees over step size, depth and rounds; single
# trees over leaf size and a split-gain threshold.
RF_CLASSIFIER_GRID = {"numTrees": [500], "featureSubsetStrategy": ["sqrt", "log2", "15", "25", "40"],
                      "minInstancesPerNode": [5], "maxDepth": [20]}
RF_REGRESSOR_GRID = {"numTrees": [500], "featureSubsetStrategy": ["sqrt", "log2", "15", "25", "40"],
                     "minInstancesPerNode": [5], "maxDepth": [4, 20]}
GBT_GRID = {"stepSize": [0.05, 0.1, 0.2], "maxDepth": [2, 4, 6], "maxIter": [100, 250, 500],
            "subsamplingRate": [0.7], "featureSubsetStrategy": ["0.7"], "minInstancesPerNode": [11]}
#: Boosted fits that run at the same time. One fit is a long row of small jobs.
SEARCH_THREADS = 8
#: Training rows per task: a round's tasks should do more than start.
ROWS_PER_TASK = 10_000
DT_GRID = {"minInstancesPerNode": [5, 10, 15], "minInfoGain": [0.0, 0.02, 0.1, 0.2, 0.6],
           "maxDepth": [3, 20]}


def with_probabilities(model, rows: DataFrame) -> DataFrame:
    """``rows`` with the p_home, p_draw and p_away of a result classifier."""
    p = F.col("probability")
    return model.transform(rows).select(
        *rows.columns, class_prob(p, HOME_WIN).alias("p_home"), class_prob(p, DRAW).alias("p_draw"),
        class_prob(p, AWAY_WIN).alias("p_away"))


def probabilities(model, rows: DataFrame) -> DataFrame:
    """(match_id, p_home, p_draw, p_away) of a result classifier."""
    return with_probabilities(model, rows).select("match_id", "p_home", "p_draw", "p_away")


def rf_classifier(data: ModelData, values: dict = RF_CLASSIFIER_GRID,
                  train_scores: bool = False) -> Tuned:
    est = RandomForestClassifier(labelCol="result", featuresCol="features", seed=SEED)
    return cross_validate(est, grid(est, values), RpsEvaluator(labelCol="result"),
                          data.train, "fold", data.n_folds, train_scores=train_scores)


def rf_regressor(data: ModelData, values: dict = RF_REGRESSOR_GRID) -> Tuned:
    est = RandomForestRegressor(labelCol="total_score", featuresCol="features", seed=SEED)
    ev = RegressionEvaluator(labelCol="total_score", metricName="mse")
    return cross_validate(est, grid(est, values), ev, data.train, "plain_fold", data.n_folds)


def gbt_over(data: ModelData, values: dict = GBT_GRID) -> BoostedSearch:
    """Boosted trees for over 2.5 goals, chosen by log loss over stratified folds."""
    ev = MulticlassClassificationEvaluator(labelCol="over", metricName="logLoss")
    return search_boosted(
        data, "over", "fold", values, lambda rows, p: [GBTClassifier(labelCol="over", seed=SEED, **p).fit(rows)],
        lambda models, rows: ev.evaluate(models[0].transform(rows)))


def gbt_regressor(data: ModelData, values: dict = GBT_GRID) -> BoostedSearch:
    """Boosted trees for total goals, chosen by squared error over plain folds."""
    ev = RegressionEvaluator(labelCol="total_score", metricName="mse")
    return search_boosted(
        data, "goals", "plain_fold", values,
        lambda rows, p: [GBTRegressor(labelCol="total_score", seed=SEED, **p).fit(rows)],
        lambda models, rows: ev.evaluate(models[0].transform(rows)))


def dt_over(data: ModelData, values: dict = DT_GRID) -> Tuned:
    """One Gini tree for over/under 2.5, chosen by accuracy over folds."""
    est = DecisionTreeClassifier(labelCol="over", featuresCol="features", impurity="gini",
                                 seed=SEED)
    ev = MulticlassClassificationEvaluator(labelCol="over", metricName="accuracy")
    return cross_validate(est, grid(est, values), ev, data.train, "fold", data.n_folds)


def dt_regressor(data: ModelData, values: dict = DT_GRID) -> Tuned:
    est = DecisionTreeRegressor(labelCol="total_score", featuresCol="features", seed=SEED)
    ev = RegressionEvaluator(labelCol="total_score", metricName="mse")
    return cross_validate(est, grid(est, values), ev, data.train, "plain_fold", data.n_folds)


def gbt_one_vs_rest(train: DataFrame, params: dict) -> list:
    """One binary boosted-tree model per result class (MLlib's boosted trees
    are binary)."""
    models = []
    for k in (HOME_WIN, DRAW, AWAY_WIN):
        est = GBTClassifier(labelCol="_y", featuresCol="features", seed=SEED, **params)
        models.append(est.fit(train.withColumn("_y", (F.col("result") == k).cast("double"))))
    return models


def class_scores(models: list, rows: DataFrame) -> DataFrame:
    """``match_id`` and ``scores``: each model's probability of its class, or its forecast."""
    scored, names = rows.select("match_id", "features"), []
    for i, m in enumerate(models):
        names.append(f"score_{i}")
        value = class_prob(F.col("probability"), 1) if isinstance(m, GBTClassificationModel) else F.col("prediction")
        scored = m.transform(scored).select("match_id", "features", *names[:-1], value.alias(names[-1]))
    return scored.select("match_id", F.array(*names).alias("scores"))


def normalised_scores(scored: DataFrame) -> DataFrame:
    """(match_id, p_home, p_draw, p_away) from the three class scores."""
    parts = [F.col("scores")[i] for i in range(3)]
    total = parts[0] + parts[1] + parts[2]
    return scored.select("match_id", *[F.when(total > 0, p / total).otherwise(F.lit(1.0 / 3)).alias(n)
                                       for n, p in zip(("p_home", "p_draw", "p_away"), parts)])


def gbt_multiclass_probabilities(models: list, rows: DataFrame) -> DataFrame:
    """Normalised class scores of the one-vs-rest models."""
    return normalised_scores(class_scores(models, rows))


def gbt_multiclass(data: ModelData, values: dict = GBT_GRID) -> BoostedSearch:
    """Grid-searched one-vs-rest boosted trees, chosen by mean rps over the
    stratified folds."""
    return search_boosted(
        data, "result", "fold", values, gbt_one_vs_rest,
        lambda models, rows: mean_rps(gbt_multiclass_probabilities(models, rows), rows).first()["mean_rps"])


# ---- search over forests --------------------------------------------------------

@dataclass
class TunedForest:
    """A forest's settings with their scores over folds (lower is better, nan when no fold
    could be scored), and the forecasts of the best one."""

    settings: list[str]
    means: list[float]
    stds: list[float]
    best: int
    train_means: list[float] | None
    train_stds: list[float] | None
    forecasts: Callable[[DataFrame], DataFrame]


def forest_search(data: ModelData, kind: str, values: dict, train_scores: bool = False) -> TunedForest:
    """A forest for the result (``kind`` "result", forecasts with p_home, p_draw and p_away)
    or for total goals ("goals", total_goals).

    A training table that fits into every task is searched in one job, in which no tree is
    stored. MLlib, which keeps all trees of a forest on the driver, takes larger ones."""
    names = ["p_home", "p_draw", "p_away"] if kind == "result" else ["total_goals"]
    if not boosting.fits(data):
        t = rf_classifier(data, values, train_scores) if kind == "result" else rf_regressor(data, values)
        return TunedForest([describe(m) for m in t.param_maps], t.mean_scores, t.std_scores, t.best_index, t.train_means,
                           t.train_stds, lambda rows: probabilities(t.model, rows) if kind == "result" else
                           t.model.transform(rows).select("match_id", F.col("prediction").alias("total_goals")))
    found = forests.search(data, kind, "fold" if kind == "result" else "plain_fold", values, SEED, train_scores)
    scored = [(s.mean(axis=1).tolist(), s.std(axis=1).tolist()) if s.shape[1] else ([float("nan")] * len(s),) * 2
              for s in (found.scores, found.train_scores)]
    settings = [", ".join(f"{name}={c[name]}" for name in sorted(c)) for c in found.candidates]
    return TunedForest(settings, *scored[0], found.best, *(scored[1] if train_scores else (None, None)),
                       lambda rows: found.forecast(rows).select(
                           "match_id", *[F.col("shares")[i].alias(name) for i, name in enumerate(names)]))


# ---- search over boosted trees ------------------------------------------------

@dataclass
class BoostedSearch:
    """The chosen setting's models, fitted on all training rows, and the scores of all
    settings (lower is better, nan when no fold could be scored)."""

    models: list | boosting.Boosted
    candidates: list[dict]
    means: list[float]
    stds: list[float]
    best: int

    def scores(self, rows: DataFrame) -> DataFrame:
        """``match_id`` and ``scores``, one per class model, of rows with features."""
        if isinstance(self.models, boosting.Boosted):
            return self.models.scores(rows)
        return class_scores(self.models, rows)


def first_rounds(model, rounds: int):
    """The boosted model that a fit of fewer rounds would have given: boosting adds
    trees one after another, so it is made of the first ones."""
    java, package = model._java_obj, SparkContext._active_spark_context._jvm.org.apache.spark.ml
    kind = (package.classification.GBTClassificationModel if isinstance(model, GBTClassificationModel)
            else package.regression.GBTRegressionModel)
    return type(model)(kind(java.uid(), java.trees()[:rounds], java.treeWeights()[:rounds]))


def search_boosted(data: ModelData, kind: str, fold_col: str, values: dict, fit, score) -> BoostedSearch:
    """Score every setting of ``values`` over the folds and fit the best on all rows.

    A training table that fits into every task is searched in one job. For a larger one
    ``fit(rows, params)`` returns models and ``score(models, rows)`` a number. Settings
    that differ in ``maxIter`` only share one fit per fold. Fits run side by side. A fold
    is scored when it and its complement have rows; ties go to the first setting."""
    if boosting.fits(data):
        models, candidates, found = boosting.search(data, kind, fold_col, values, SEED)
        return summary(models, candidates, found)
    rounds = values["maxIter"]
    others = {k: v for k, v in values.items() if k != "maxIter"}
    settings = [dict(zip(others, combo)) for combo in itertools.product(*others.values())]
    train = cut_lineage(data.train.repartition(data.n_train // ROWS_PER_TASK + 1))
    # folds are numbered from 0 without gaps
    folds = range(data.n_folds if data.n_train > data.n_folds else data.n_train if data.n_train > 1 else 0)

    def scores(job: tuple[dict, int]) -> list[float]:
        setting, fold = job
        held = train.where(F.col(fold_col) == fold)
        models = fit(train.where(F.col(fold_col) != fold), setting | {"maxIter": max(rounds)})
        return [score([first_rounds(m, n) for m in models], held) for n in rounds]

    with ThreadPoolExecutor(SEARCH_THREADS) as pool:
        found = list(pool.map(scores, itertools.product(settings, folds)))
    found = np.array(found, float).reshape(len(settings), len(folds), len(rounds))
    candidates = [s | {"maxIter": n} for s in settings for n in rounds]
    found = found.transpose(0, 2, 1).reshape(len(candidates), len(folds))
    result = summary([], candidates, found)
    result.models = fit(train, candidates[result.best])
    return result


def summary(models, candidates: list[dict], scores: np.ndarray) -> BoostedSearch:
    """Mean and spread of the ``scores`` (by candidate and fold) and the first best."""
    if not scores.shape[1]:
        nan = [float("nan")] * len(candidates)
        return BoostedSearch(models, candidates, nan, nan, 0)
    means = scores.mean(axis=1)
    return BoostedSearch(models, candidates, means.tolist(), scores.std(axis=1).tolist(), int(means.argmin()))
