"""Model queries: train on the chronological train split of the labelled
feature matrix, tune on folds, forecast the test split.

Every query returns an empty result of its schema when there are no training
rows (for instance when no odds source passes the coverage threshold).
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.models import importance, linear, projection, pruning, trees
from matchlake.models.data import ModelData, model_data
from matchlake.models.evaluation import class_prob
from matchlake.plans.study import FeatureBuild, StudyParams

PROBS = "match_id bigint, p_home double, p_draw double, p_away double"
GOALS = "match_id bigint, total_goals double"
PRUNED = ("target string, path string, feature string, threshold double, n_train bigint, value double, cost double, "
          "split_until double, min_leaf int, alpha double, kept boolean")


def _data(spark: SparkSession, data_dir: str, params: StudyParams | None = None):
    b = FeatureBuild(spark, data_dir, params or StudyParams())
    return b, model_data(b.matrix, b.split, b.params.n_folds, b.params.seed)


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


# ---- three-way result ---------------------------------------------------------

def rf_classify(spark: SparkSession, data_dir: str, values: dict = trees.RF_CLASSIFIER_GRID,
                params: StudyParams | None = None) -> DataFrame:
    """Random forest for the result, tuned by rps over stratified folds."""
    _, d = _data(spark, data_dir, params)
    if d.empty:
        return _empty(spark, PROBS)
    return trees.forest_search(d, "result", values).forecasts(d.test)


def gbt_multiclass(spark: SparkSession, data_dir: str, values: dict = trees.GBT_GRID,
                   params: StudyParams | None = None) -> DataFrame:
    """One-vs-rest boosted trees for the result, normalised, tuned by rps."""
    _, d = _data(spark, data_dir, params)
    if d.empty:
        return _empty(spark, PROBS)
    return trees.normalised_scores(trees.gbt_multiclass(d, values).scores(d.test))


def l1_logistic(spark: SparkSession, data_dir: str,
                params: StudyParams | None = None) -> DataFrame:
    _, d = _data(spark, data_dir, params)
    if d.empty:
        return _empty(spark, PROBS)
    return trees.probabilities(linear.l1_logistic(d).model, d.test)


def multinomial_lr(spark: SparkSession, data_dir: str, reg_param: float | None = None,
                   params: StudyParams | None = None) -> DataFrame:
    _, d = _data(spark, data_dir, params)
    if d.empty:
        return _empty(spark, PROBS)
    model = linear.multinomial_lr(d, reg_param)
    return linear.reweighted_probabilities(trees.probabilities(model, d.test),
                                           linear.class_weights(d.train))


def lda_classify(spark: SparkSession, data_dir: str,
                 params: StudyParams | None = None) -> DataFrame:
    _, d = _data(spark, data_dir, params)
    if d.empty:
        return _empty(spark, PROBS)
    return projection.lda_probabilities(d.test, projection.lda(d.train))


def ordinal_logit(spark: SparkSession, data_dir: str, alpha: float = 100.0,
                  params: StudyParams | None = None) -> DataFrame:
    _, d = _data(spark, data_dir, params)
    if d.empty:
        return _empty(spark, PROBS)
    return linear.ordinal_probabilities(linear.ordinal_logit(d, alpha), d.test)


# ---- total goals and over 2.5 -------------------------------------------------

def _goals(model, rows: DataFrame) -> DataFrame:
    return model.transform(rows).select("match_id", F.col("prediction").alias("total_goals"))


def rf_regress(spark: SparkSession, data_dir: str, values: dict = trees.RF_REGRESSOR_GRID,
               params: StudyParams | None = None) -> DataFrame:
    _, d = _data(spark, data_dir, params)
    if d.empty:
        return _empty(spark, GOALS)
    return trees.forest_search(d, "goals", values).forecasts(d.test)


def gbt_regress(spark: SparkSession, data_dir: str, values: dict = trees.GBT_GRID,
                params: StudyParams | None = None) -> DataFrame:
    _, d = _data(spark, data_dir, params)
    if d.empty:
        return _empty(spark, GOALS)
    return trees.gbt_regressor(d, values).scores(d.test).select("match_id", F.col("scores")[0].alias("total_goals"))


def dt_regress(spark: SparkSession, data_dir: str, values: dict = trees.DT_GRID,
               params: StudyParams | None = None) -> DataFrame:
    _, d = _data(spark, data_dir, params)
    if d.empty:
        return _empty(spark, GOALS)
    return _goals(trees.dt_regressor(d, values).model, d.test)


def gbt_classify(spark: SparkSession, data_dir: str, values: dict = trees.GBT_GRID,
                 params: StudyParams | None = None) -> DataFrame:
    _, d = _data(spark, data_dir, params)
    if d.empty:
        return _empty(spark, "match_id bigint, p_over double")
    return trees.gbt_over(d, values).scores(d.test).select("match_id", F.col("scores")[0].alias("p_over"))


def dt_classify(spark: SparkSession, data_dir: str, values: dict = trees.DT_GRID,
                params: StudyParams | None = None) -> DataFrame:
    _, d = _data(spark, data_dir, params)
    if d.empty:
        return _empty(spark, "match_id bigint, label string, p_over double")
    m = trees.dt_over(d, values).model
    p_over = class_prob(F.col("probability"), 1)
    return m.transform(d.test).select(
        "match_id", F.when(F.col("prediction") == 1, "over").otherwise("under").alias("label"),
        p_over.alias("p_over"))


def pruned_trees(spark: SparkSession, data_dir: str, params: StudyParams | None = None) -> DataFrame:
    """Every node of the decision trees for total goals and for over 2.5 goals, with the
    penalty per leaf from which on its split is given up (``split_until``). ``kept`` marks
    the nodes that are left at the penalty ``alpha``, which is chosen over folds together
    with the least number of fixtures in a leaf."""
    _, d = _data(spark, data_dir, params)
    if d.empty:
        return _empty(spark, PRUNED)
    return pruned_nodes(spark, d)


def pruned_nodes(spark: SparkSession, d: ModelData) -> DataFrame:
    rows = []
    for name, found in pruning.pruned_trees(d).items():
        tree, cost = found.tree, found.tree.cost(pruning.TARGETS[name].weight)
        until, kept = pruning.split_until(tree.left, cost), {0}
        for node, path in enumerate(tree.paths()):
            inner = tree.left[node] >= 0
            if node in kept and inner and until[node] > found.penalty:
                kept |= {tree.left[node], tree.left[node] + 1}
            rows.append((name, path, d.names[tree.feature[node]] if inner else None,
                         float(tree.threshold[node]) if inner else None, int(tree.n[node]),
                         float(tree.total[node] / tree.n[node]), float(cost[node]), float(until[node]) if inner else None,
                         found.least, found.penalty, node in kept))
    return spark.createDataFrame(rows, PRUNED)


def lasso(spark: SparkSession, data_dir: str, params: StudyParams | None = None) -> DataFrame:
    """Lasso coefficients for total goals (raw features, with intercept)."""
    _, d = _data(spark, data_dir, params)
    schema = "feature string, coefficient double, alpha double"
    if d.empty:
        return _empty(spark, schema)
    fit = linear.lasso(d)
    rows = [(n, float(w), fit.alpha) for n, w in zip(d.names, fit.w)]
    rows.append(("(intercept)", float(fit.b), fit.alpha))
    return spark.createDataFrame(rows, schema)


# ---- projections ---------------------------------------------------------------

def pca_project(spark: SparkSession, data_dir: str, k: int = 5,
                params: StudyParams | None = None) -> DataFrame:
    """Scores of every matrix fixture on the leading k principal components of
    the standardised matrix, with each component's explained variance share."""
    _, d = _data(spark, data_dir, params)
    if d.rows.isEmpty():
        return _empty(spark, "match_id bigint, component int, score double, explained double")
    return projection.pca_scores(d.rows, projection.pca(d.rows, k))


def pls_project(spark: SparkSession, data_dir: str, max_components: int = 20,
                params: StudyParams | None = None) -> DataFrame:
    _, d = _data(spark, data_dir, params)
    if d.rows.isEmpty():
        return _empty(spark, "match_id bigint, component int, score double")
    return projection.pls_scores(d.rows, max_components)


# ---- importance and tuning ------------------------------------------------------

# One forest with the study's settings, used to rank features.
IMPORTANCE_FOREST = {"numTrees": 500, "featureSubsetStrategy": "sqrt", "minInstancesPerNode": 5,
                     "maxDepth": 10}


def feature_importances(d: ModelData, forest: dict = IMPORTANCE_FOREST) -> DataFrame:
    spark = d.rows.sparkSession
    est = RandomForestClassifier(labelCol="result", featuresCol="features", seed=trees.SEED,
                                 **forest)
    imp = est.fit(d.train).featureImportances.toArray()
    return spark.createDataFrame([(n, float(v)) for n, v in zip(d.names, imp)],
                                 "feature string, importance double")


def importance_rank(spark: SparkSession, data_dir: str, top: int = 50,
                    params: StudyParams | None = None) -> DataFrame:
    """The ``top`` features by forest importance (mean impurity decrease)."""
    _, d = _data(spark, data_dir, params)
    if d.empty:
        return _empty(spark, "feature string, importance double, rank int")
    imp = feature_importances(d).orderBy(F.desc("importance"), "feature").limit(top)
    # At most ``top`` rows remain, so one ordered partition ranks them.
    return imp.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("importance"), "feature")).cast("int"))


def importance_select(spark: SparkSession, data_dir: str, threshold: float | None = None,
                      params: StudyParams | None = None) -> DataFrame:
    """The labelled matrix restricted to features whose importance exceeds
    ``threshold`` (default: the mean importance, 1 / number of features)."""
    b, d = _data(spark, data_dir, params)
    if d.empty:
        return b.matrix.limit(0)
    t = threshold if threshold is not None else 1.0 / max(len(d.names), 1)
    keep = feature_importances(d).where(F.col("importance") > t).select("feature")
    return b.matrix.join(F.broadcast(keep), "feature").select(*b.matrix.columns)


def permutation_importance(spark: SparkSession, data_dir: str, forest: dict = IMPORTANCE_FOREST,
                           params: StudyParams | None = None) -> DataFrame:
    """How much the forecasts of a forest depend on each feature: the rise in rps over the
    test split when the feature is shuffled."""
    b, d = _data(spark, data_dir, params)
    if d.empty:
        return b.matrix.select("feature").distinct().select(
            "feature", F.lit(None).cast("double").alias("importance"), F.lit(None).cast("double").alias("base_rps"))
    model = RandomForestClassifier(labelCol="result", featuresCol="features", seed=trees.SEED, **forest).fit(d.train)
    return importance.permutation_importance(lambda rows: trees.with_probabilities(model, rows), d.test, d.names)


def tune_rps(spark: SparkSession, data_dir: str, values: dict = trees.RF_CLASSIFIER_GRID,
             params: StudyParams | None = None) -> DataFrame:
    """Forest settings chosen by mean rps over the stratified folds, refitted
    on all training rows; forecasts of the test split with the chosen
    settings and their cross-validated rps."""
    _, d = _data(spark, data_dir, params)
    schema = PROBS + ", settings string, cv_rps double"
    if d.empty:
        return _empty(spark, schema)
    t = trees.forest_search(d, "result", values)
    return t.forecasts(d.test).withColumns({
        "settings": F.lit(t.settings[t.best]), "cv_rps": F.lit(float(t.means[t.best]))})


def tuning_report(spark: SparkSession, data_dir: str, values: dict = trees.RF_CLASSIFIER_GRID,
                  params: StudyParams | None = None) -> DataFrame:
    """Per grid candidate: mean and spread of rps on held-out folds and on
    the training folds, and which candidate is best."""
    _, d = _data(spark, data_dir, params)
    schema = ("candidate int, settings string, mean_test_rps double, std_test_rps double, "
              "mean_train_rps double, std_train_rps double, is_best boolean")
    if d.empty:
        return _empty(spark, schema)
    t = trees.forest_search(d, "result", values, train_scores=True)
    rows = [(i, setting, float(t.means[i]), float(t.stds[i]),
             float(t.train_means[i]), float(t.train_stds[i]), i == t.best)
            for i, setting in enumerate(t.settings)]
    return spark.createDataFrame(rows, schema)
