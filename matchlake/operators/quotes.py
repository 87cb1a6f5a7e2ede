"""Quote-level operators over the long odds table.

A quote snapshot is one (match_id, odd_bookmakers, odd_epoch). Snapshots are
built with one grouped aggregate of conditional means (one column per bet
variable) rather than Spark's two-stage pivot, so the odds table is shuffled
once, after a map-side partial aggregate that folds each snapshot's rows.
Variables and source names are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.odds import (
    FEATURE_VARIABLES, MARKETS, RESULT_VARIABLES, column_name, normalised_inverse, valid_quote,
)
from matchlake.operators.fixtures import inside_ids, played_league_ids

SNAPSHOT = ["match_id", "odd_bookmakers", "odd_epoch"]


def valid_quotes(odds: DataFrame, variables: list[str] | None = None) -> DataFrame:
    """Rows with value > 1 and a time, optionally of the given variables only
    (the IN-list is pushed into the Parquet scan)."""
    cond = valid_quote(F.col("value"), F.col("odd_epoch"))
    if variables is not None:
        cond = cond & F.col("variable").isin(*variables)
    return odds.where(cond)


def filter_in_list(odds: DataFrame, variables: list[str] = FEATURE_VARIABLES) -> DataFrame:
    """Valid quotes (value > 1, nulls dropped) of the listed variables, rows as stored."""
    return odds.where((F.col("value") > 1) & F.col("variable").isin(*variables))


def pivot_quotes(odds: DataFrame, variables: list[str] = FEATURE_VARIABLES) -> DataFrame:
    """One row per snapshot, one column per variable holding the mean of that
    variable's valid values at the snapshot (null when absent)."""
    q = valid_quotes(odds, variables)
    aggs = [F.avg(F.when(F.col("variable") == v, F.col("value"))).alias(column_name(v))
            for v in variables]
    return q.groupBy(*SNAPSHOT).agg(*aggs)


def probability_columns(pivoted: DataFrame) -> DataFrame:
    """Replace each market's odds columns by implied probabilities normalised
    over the market's present members."""
    cols = {}
    for market in MARKETS:
        names = [column_name(v) for v in market]
        if not all(n in pivoted.columns for n in names):
            continue
        for n, p in zip(names, normalised_inverse([F.col(n) for n in names])):
            cols[n] = p
    return pivoted.withColumns(cols)


def implied_probability(odds: DataFrame) -> DataFrame:
    """(match_id, odd_bookmakers, odd_epoch, variable, prob) per snapshot and
    present feature variable."""
    probs = probability_columns(pivot_quotes(odds))
    return (probs.select(*SNAPSHOT, F.inline(F.array(*[
        F.struct(F.lit(v).alias("variable"), F.col(column_name(v)).alias("prob"))
        for v in FEATURE_VARIABLES])))
        .where(F.col("prob").isNotNull()))


def closing_quotes(odds: DataFrame) -> DataFrame:
    """Per (match_id, odd_bookmakers) the complete home/draw/away snapshot with
    the greatest odd_epoch."""
    snaps = pivot_quotes(odds, RESULT_VARIABLES)
    complete = snaps.where(F.col("odd_1").isNotNull() & F.col("odd_x").isNotNull()
                           & F.col("odd_2").isNotNull())
    last = F.max_by(F.struct("odd_epoch", "odd_1", "odd_x", "odd_2"), F.col("odd_epoch"))
    return (complete.groupBy("match_id", "odd_bookmakers").agg(last.alias("c"))
            .select("match_id", "odd_bookmakers", "c.*"))


def source_coverage(odds: DataFrame, fixtures: DataFrame, start: str, end: str,
                    league: int) -> DataFrame:
    """Per source: fixtures with a closing quote among played league fixtures
    in (start, end), the number of such fixtures over all sources, and the ratio."""
    ids = played_league_ids(fixtures, start, end, league)
    closing = closing_quotes(inside_ids(odds, ids)).select("match_id", "odd_bookmakers")
    total = closing.select(F.count_distinct("match_id")).scalar()
    return (closing.groupBy("odd_bookmakers").agg(F.count("*").alias("n_matches"))
            .withColumn("total_matches", total)
            .withColumn("ratio", F.col("n_matches") / F.col("total_matches")))


def source_selection(odds: DataFrame, fixtures: DataFrame, start: str, end: str,
                     league: int, ratio: float) -> DataFrame:
    """Sources whose coverage ratio is strictly above ``ratio``."""
    return (source_coverage(odds, fixtures, start, end, league)
            .where(F.col("ratio") > F.lit(ratio)))


def latest_valid_quotes(odds: DataFrame) -> DataFrame:
    """Per (match_id, odd_bookmakers, variable): the greatest valid epoch and the
    mean of the valid values at it (the batch form of the streaming state)."""
    q = valid_quotes(odds)
    per_epoch = (q.groupBy("match_id", "odd_bookmakers", "variable", "odd_epoch")
                 .agg(F.avg("value").alias("value")))
    return (per_epoch.groupBy("match_id", "odd_bookmakers", "variable")
            .agg(F.max_by(F.struct("odd_epoch", "value"), F.col("odd_epoch")).alias("l"))
            .select("match_id", "odd_bookmakers", "variable", "l.odd_epoch", "l.value"))
