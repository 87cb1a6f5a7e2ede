"""Train/test splits, cross-validation folds and positional slices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions.calendar import to_ts
from matchlake.operators.fixtures import distinct_fixtures, is_played
from matchlake.operators.ranking import global_row_number


def chrono_split(ids: DataFrame, fixtures: DataFrame, test_share: float = 0.2) -> DataFrame:
    """Label the last round(n * test_share) fixtures by (kick-off, match_id)
    'test', the others 'train'."""
    kick = distinct_fixtures(fixtures.select("match_id", "epoch"))
    rows = ids.select("match_id").join(kick, "match_id")
    numbered = global_row_number(rows, ["epoch", "match_id"], "pos")
    n = numbered.select(F.count("*")).scalar()
    n_test = F.bround(n * F.lit(test_share), 0).cast("long")
    return numbered.select(
        "match_id", to_ts(F.col("epoch")).alias("ts"),
        F.when(F.col("pos") >= n - n_test, F.lit("test")).otherwise(F.lit("train"))
        .alias("split"))


def shuffle_key(seed: int):
    """A reproducible pseudo-random order of fixtures fixed by ``seed``."""
    return F.md5(F.concat(F.col("match_id").cast("string"), F.lit(f":{seed}")))


def stratified_folds(labelled: DataFrame, n_folds: int = 8, seed: int = 7) -> DataFrame:
    """Shuffled folds balanced within each result class.

    Rows are numbered globally in (result, shuffle key) order, so each class is
    a contiguous run of positions and position mod n_folds spreads every class
    over the folds with sizes differing by at most one. No per-class window:
    a class may hold a third of all rows."""
    numbered = global_row_number(labelled.select("match_id", "result"),
                                 ["result", shuffle_key(seed), "match_id"], "pos")
    return numbered.select("match_id", "result",
                           (F.col("pos") % n_folds).cast("int").alias("fold"))


def plain_folds(ids: DataFrame, n_folds: int = 8) -> DataFrame:
    """Contiguous folds in ascending match_id order; the first n mod k folds
    hold one more fixture."""
    numbered = global_row_number(ids.select("match_id"), ["match_id"], "pos")
    n = numbered.select(F.count("*")).scalar()
    q = F.floor(n / F.lit(n_folds))
    rem = n - q * n_folds
    boundary = rem * (q + 1)
    pos = F.col("pos")
    fold = F.when(pos < boundary, F.floor(pos / (q + 1))).otherwise(
        rem + F.floor((pos - boundary) / F.greatest(q, F.lit(1))))
    return numbered.select("match_id", fold.cast("int").alias("fold"))


def row_slice(fixtures: DataFrame, league: int, start: int, stop: int) -> DataFrame:
    """Played league fixtures in (kick-off, match_id) order at positions
    [start, stop). A top-(stop) sort keeps at most ``stop`` rows per task."""
    fx = distinct_fixtures(fixtures)
    played = fx.where(is_played(fx) & (F.col("league_id") == league))
    top = played.orderBy("epoch", "match_id").limit(stop)
    # At most ``stop`` rows remain, so one ordered partition numbers them.
    return (top.withColumn("position",
                           F.row_number().over(Window.orderBy("epoch", "match_id")) - 1)
        .where(F.col("position") >= start)
        .select(F.col("position").cast("long"), "match_id", "epoch", "match_hometeam_id",
                "match_awayteam_id", "match_hometeam_score", "match_awayteam_score"))
