"""Result forecasters trained on partial-least-squares scores, compared on a held-out
contest period."""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.scoring import rps
from matchlake.models import linear, projection, trees
from matchlake.models.data import ModelData, model_data
from matchlake.models.scoring import project
from matchlake.operators import fixtures as fx
from matchlake.plans.models import IMPORTANCE_FOREST, feature_importances
from matchlake.plans.study import FeatureBuild, StudyParams
from matchlake.plans.tables import write_table
from matchlake.session import cut_lineage, input_key

PERIOD = ("2019-11-29", "2019-12-27")
MODELS = ["random_forest", "boosted_trees", "lda", "ordinal_logit", "multinomial_logit", "l1_logit"]
#: Settings tried for the two tree models on the few component scores.
FOREST_GRID = {"numTrees": [200], "featureSubsetStrategy": ["sqrt"], "minInstancesPerNode": [5, 20], "maxDepth": [10]}
BOOSTING_GRID = {"stepSize": [0.05, 0.1], "maxDepth": [2, 4], "maxIter": [25, 50, 100, 250], "subsamplingRate": [0.7],
                 "featureSubsetStrategy": ["0.7"], "minInstancesPerNode": [11]}


def on_components(data: ModelData, most: int = 20, forest: dict = IMPORTANCE_FOREST) -> ModelData:
    """``data`` with the scores on partial-least-squares components in place of features.

    Features of more than average importance to a forest are kept and projected onto up
    to ``most`` components. Both steps learn from the training rows only."""
    importance = {r["feature"]: r["importance"] for r in feature_importances(data, forest).collect()}
    kept = [i for i, name in enumerate(data.names) if importance[name] > 1 / len(data.names)] or list(range(len(data.names)))
    chosen = F.array(*[F.lit(i + 1) for i in kept])

    def narrow(rows: DataFrame) -> DataFrame:
        return rows.withColumn("x", F.transform(chosen, lambda i: F.element_at("x", i)))

    center, scale, rotation = projection.pls_weights(narrow(data.train), min(most, len(kept)))

    def projected(rows: DataFrame) -> DataFrame:
        scores = project(narrow(rows), center, scale, rotation).groupBy("match_id").agg(
            F.array_sort(F.collect_list(F.struct("component", "score"))).alias("parts"))
        x = F.transform("parts", lambda s: s["score"])
        return cut_lineage(rows.drop("x", "features").join(scores.select("match_id", x.alias("x")), "match_id")
                           .withColumn("features", array_to_vector("x")))

    return replace(data, rows=projected(data.rows), train=projected(data.train), test=projected(data.test),
                   names=[f"component_{i + 1}" for i in range(rotation.shape[1])])


def all_forecasts(data: ModelData) -> dict[str, DataFrame]:
    """Forecasts of every model for all rows, learned from the training rows."""
    rows = data.rows
    return {
        "random_forest": trees.forest_search(data, "result", FOREST_GRID).forecasts(rows),
        "boosted_trees": trees.normalised_scores(trees.gbt_multiclass(data, BOOSTING_GRID).scores(rows)),
        "lda": projection.lda_probabilities(rows, projection.lda(data.train)),
        "ordinal_logit": linear.ordinal_probabilities(linear.ordinal_logit(data), rows),
        "multinomial_logit": linear.reweighted_probabilities(
            trees.probabilities(linear.multinomial_lr(data), rows), linear.class_weights(data.train)),
        "l1_logit": trees.probabilities(linear.l1_logistic(data).model, rows),
    }


def pls_forecasts(spark: SparkSession, data_dir: str, params: StudyParams | None = None,
                  period: tuple[str, str] = PERIOD, root: str | None = None) -> DataFrame:
    """Forecasts of six models on component scores, one row per model and fixture, with
    their ranked probability scores. The league's fixtures of ``period`` are held out.

    The mean score per model and split is written as a table of its own. Without training
    fixtures all probabilities are null."""
    b = FeatureBuild(spark, data_dir, params or StudyParams())
    held = fx.test_period(b.fixtures, *period, b.params.league).select("match_id", F.lit("test").alias("held"))
    split = b.labelled.select("match_id").join(held, "match_id", "left").select(
        "match_id", F.coalesce("held", F.lit("train")).alias("split"))
    d = model_data(b.matrix, split, b.params.n_folds, b.params.seed)
    if d.empty:
        none = [F.lit(None).cast("double").alias(c) for c in ("p_home", "p_draw", "p_away", "rps")]
        return d.rows.select(F.explode(F.array(*map(F.lit, MODELS))).alias("model"), "match_id", "split", *none)
    found = None
    for name, forecast in all_forecasts(on_components(d)).items():
        part = forecast.select(F.lit(name).alias("model"), "match_id", "p_home", "p_draw", "p_away")
        found = part if found is None else found.unionByName(part)
    scored = found.join(d.rows.select("match_id", "split", "result"), "match_id").select(
        "model", "match_id", "split", "p_home", "p_draw", "p_away",
        rps(F.col("p_home"), F.col("p_draw"), F.col("p_away"), F.col("result")).alias("rps"))
    scored = write_table(scored, f"pls_forecasts/{input_key(data_dir)}", root)
    write_table(scored.groupBy("model", "split").agg(F.avg("rps").alias("mean_rps")), f"pls_report/{input_key(data_dir)}", root)
    return scored
