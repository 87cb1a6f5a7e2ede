"""Odds features per fixture and source, their gap filling, and the labelled
feature matrix.

Features stay long, (match_id, odd_bookmakers, variable, stat, value), until
the edge: the set of kept features depends on the data, and long rows keep the
plans narrow and the schema fixed. A wide layout is produced only on request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions.odds import FEATURE_VARIABLES, STATS, safe_name
from matchlake.operators.fixtures import match_labels
from matchlake.operators.form import form_long
from matchlake.operators.quotes import SNAPSHOT, implied_probability, valid_quotes

FEATURE_KEY = ["odd_bookmakers", "variable", "stat"]


def _stat_columns(p: str) -> dict[str, F.Column]:
    x = F.col(p)
    return {
        "min": F.min(x),
        "max": F.max(x),
        "first": F.min_by(x, "odd_epoch"),
        "last": F.max_by(x, "odd_epoch"),
        "mean": F.avg(x),
    }


def odds_features(odds: DataFrame, sources: DataFrame) -> DataFrame:
    """min, max, first, last and mean of each variable's implied probability
    over a selected source's snapshots of a fixture, as long rows.

    Quotes are restricted to the selected sources before any shuffle. The sources are
    broadcast: a shuffled join would deal the quotes by source, and the aggregates after it
    would keep that layout, with all quotes of a source in one task. Only a few sources can
    quote nearly every fixture. Quotes are then dealt by fixture and source once, which serves
    the snapshots and their summaries. The number of parts is given, so that they are not
    merged for being small: a summary takes far more memory than its quotes take on disk."""
    parts = int(odds.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chosen = valid_quotes(odds, FEATURE_VARIABLES).join(
        F.broadcast(sources.select("odd_bookmakers")), "odd_bookmakers", "left_semi"
    ).repartition(parts, "match_id", "odd_bookmakers")
    found = implied_probability(chosen).groupBy("match_id", "odd_bookmakers", "variable").agg(
        *[agg.alias(stat) for stat, agg in _stat_columns("prob").items()])
    return found.select("match_id", "odd_bookmakers", F.inline(F.array(*[
        F.struct("variable", F.lit(stat).alias("stat"), F.col(stat).alias("value")) for stat in STATS])))


def odds_feature_means(features: DataFrame) -> DataFrame:
    """Unweighted mean of each (variable, stat) over the sources of a fixture."""
    return (features.groupBy("match_id", "variable", "stat")
            .agg(F.avg("value").alias("value"), F.count("value").alias("n_sources")))


def feature_null_filter(features: DataFrame, na_ratio: float) -> DataFrame:
    """Source features missing for fewer than ``na_ratio`` of the fixtures.

    The fixture count is a scalar subquery, evaluated once and inlined."""
    n_rows = features.select(F.count_distinct("match_id")).scalar()
    return (features.groupBy(*FEATURE_KEY).agg(F.count("value").alias("n_present"))
            .withColumn("n_rows", n_rows)
            .where((F.col("n_rows") - F.col("n_present"))
                   < F.lit(na_ratio) * F.col("n_rows")))


def odds_features_filled(features: DataFrame, kept: DataFrame, means: DataFrame) -> DataFrame:
    """Every kept feature of every fixture: the source's own value, else the
    fixture's mean over sources of the same (variable, stat). Fixtures left
    with a gap are dropped whole.

    Candidate rows come from an equi-join of the fixture means with the kept
    features on (variable, stat): a fixture without a mean for some kept
    (variable, stat) has a gap there, and is dropped because it ends with
    fewer values than there are kept features. ``kept`` should be a written table:
    the planner then knows its size and broadcasts it while it is small."""
    kept_f = kept.select(*FEATURE_KEY)
    n_kept = kept.select(F.count("*")).scalar()
    candidates = means.select("match_id", "variable", "stat", F.col("value").alias("mean_value"))
    rows = (candidates.join(kept_f, ["variable", "stat"])
            .join(features.select("match_id", *FEATURE_KEY, "value"),
                  ["match_id", *FEATURE_KEY], "left")
            .select("match_id", *FEATURE_KEY,
                    F.coalesce("value", "mean_value").alias("value")))
    # a fixture has at most one row per kept feature
    n_values = F.count("value").over(Window.partitionBy("match_id"))
    return rows.withColumn("n_values", n_values).where(F.col("n_values") == n_kept).drop("n_values")


def odds_features_wide(filled: DataFrame, names: list[str]) -> DataFrame:
    """One row per fixture, a column ``{source}_{variable}_{stat}`` per kept
    feature with characters outside [0-9A-Za-z_] replaced by '_'. Names that are then
    equal but for case are numbered (see ``wide_columns``).

    ``names`` is the kept-feature name list (a small dimension, not data)."""
    cols = wide_columns(names)
    # pivoted under the final names: two source names may differ in case only
    renamed = {n: c for n, c in cols.items() if n != c}
    feature = feature_name()
    if renamed:
        feature = F.coalesce(F.create_map(*(F.lit(x) for pair in renamed.items() for x in pair))[feature], feature)
    named = filled.select("match_id", feature.alias("feature"), "value")
    return named.groupBy("match_id").pivot("feature", list(cols.values())).agg(F.first("value"))


def wide_columns(names: list[str]) -> dict[str, str]:
    """Column name of each feature. Of names that clash, the first in code-point order
    keeps its column name and the others get the suffixes _2, _3 and so on."""
    cols: dict[str, str] = {}
    taken: set[str] = set()
    for name in sorted(names):
        column, k = safe_name(name), 1
        while column.lower() in taken:
            k += 1
            column = f"{safe_name(name)}_{k}"
        taken.add(column.lower())
        cols[name] = column
    return {n: cols[n] for n in names}


def feature_name() -> F.Column:
    """Name of a source feature: source, variable and stat joined by '_'."""
    return F.concat(F.col("odd_bookmakers"), F.lit("_"), F.col("variable"),
                    F.lit("_"), F.col("stat"))


def feature_profile(kept: DataFrame) -> DataFrame:
    """Number of kept features per bet variable, per statistic and per source,
    in one aggregate."""
    return (kept.select(F.inline(F.array(
        F.struct(F.lit("variable").alias("dimension"), F.col("variable").alias("item")),
        F.struct(F.lit("stat").alias("dimension"), F.col("stat").alias("item")),
        F.struct(F.lit("source").alias("dimension"), F.col("odd_bookmakers").alias("item")))))
        .groupBy("dimension", "item").agg(F.count("*").alias("n_features")))


def labelled_ids(filled: DataFrame, complete_form: DataFrame,
                 fixtures: DataFrame) -> DataFrame:
    """Labels of the fixtures that have filled odds features, complete form and
    a known result, total and over/under: (match_id, result, total_score, over_under)."""
    labels = (match_labels(fixtures)
              .where(F.col("result").isNotNull() & F.col("total_score").isNotNull()
                     & F.col("over_under").isNotNull())
              .select("match_id", "result", "total_score", "over_under"))
    return (labels.join(complete_form.select("match_id"), "match_id", "left_semi")
            .join(filled.select("match_id"), "match_id", "left_semi"))


def feature_values(filled: DataFrame, complete_form: DataFrame) -> DataFrame:
    """(match_id, feature, value) of the filled odds features and the 71 form
    features, for fixtures that have both."""
    odds_long = filled.select("match_id", feature_name().alias("feature"), "value")
    form_rows = form_long(complete_form)
    return (odds_long.join(complete_form.select("match_id"), "match_id", "left_semi")
            .unionByName(form_rows.join(filled.select("match_id"), "match_id", "left_semi")))


def feature_matrix(filled: DataFrame, complete_form: DataFrame,
                   fixtures: DataFrame) -> DataFrame:
    """Long labelled feature matrix (match_id, feature, value, result,
    total_score, over_under): filled odds features and the 71 form features of
    every fixture having both and a label."""
    labels = labelled_ids(filled, complete_form, fixtures)
    odds_long = filled.select("match_id", feature_name().alias("feature"), "value")
    values = odds_long.unionByName(form_long(complete_form))
    return values.join(labels, "match_id")


__all__ = [
    "SNAPSHOT", "odds_features", "odds_feature_means", "feature_null_filter",
    "odds_features_filled", "odds_features_wide", "feature_profile", "feature_matrix",
    "feature_name", "labelled_ids",
]
