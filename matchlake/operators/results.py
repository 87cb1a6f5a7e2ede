"""Validation of quotes and merges into the fixtures table: landed fixture
records and the live result feed.

Merges are one aggregate keyed by match_id over the union of stored rows and
incoming rows, each side tagged with a priority; ``max_by`` picks the winning
row. The aggregate combines map-side, so a fixture with many messages costs
one partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.operators.fixtures import distinct_fixtures
from matchlake.sources.tables import FIXTURES_SCHEMA, ODDS_SCHEMA

FIXTURE_COLUMNS = [f.name for f in FIXTURES_SCHEMA.fields]
ODDS_COLUMNS = [f.name for f in ODDS_SCHEMA.fields]
RESULT_COLUMNS = ["match_status", "match_hometeam_score", "match_awayteam_score"]


def quote_checks(odds: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Odds rows with ``reason``: null when valid, else the first failing
    check among unknown_match, null_time, null_value, value_not_above_1."""
    known = (distinct_fixtures(fixtures.select("match_id"))
             .withColumn("_known", F.lit(True)))
    o = odds.join(known, "match_id", "left")
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_match"))
              .when(F.col("odd_epoch").isNull(), F.lit("null_time"))
              .when(F.col("value").isNull(), F.lit("null_value"))
              .when(F.col("value") <= 1, F.lit("value_not_above_1")))
    return o.select(*ODDS_COLUMNS, reason.alias("reason"))


def clean_quotes(checked: DataFrame) -> DataFrame:
    """Valid rows, exact repeats once."""
    return checked.where(F.col("reason").isNull()).select(*ODDS_COLUMNS).distinct()


def quarantined_quotes(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNotNull())


def upsert_fixtures(fixtures: DataFrame, landed: DataFrame) -> DataFrame:
    """Stored fixtures merged with good landed records by match_id. A landed
    record replaces the stored row; among landed records of one fixture the
    latest file name, then the highest line number, wins."""
    stored = distinct_fixtures(fixtures).select(
        *FIXTURE_COLUMNS, F.lit(0).alias("_p"), F.lit("").alias("_file"),
        F.lit(0).cast("long").alias("_line"))
    incoming = landed.select(
        *FIXTURE_COLUMNS, F.lit(1).alias("_p"), F.col("file_name").alias("_file"),
        F.col("line_no").alias("_line"))
    both = stored.unionByName(incoming)
    win = F.max_by(F.struct(*FIXTURE_COLUMNS[1:]), F.struct("_p", "_file", "_line"))
    return (both.groupBy("match_id").agg(win.alias("w"))
            .select("match_id", *[F.col(f"w.{c}").alias(c) for c in FIXTURE_COLUMNS[1:]]))


def latest_messages(updates: DataFrame) -> DataFrame:
    """Per match_id the message with the greatest (update_time, update_id), and
    the number of distinct messages. Exact repeats share an update_id."""
    return (updates.groupBy("match_id")
            .agg(F.max_by(F.struct("update_time", *RESULT_COLUMNS),
                          F.struct("update_time", "update_id")).alias("m"),
                 F.count_distinct("update_id").alias("n_messages"))
            .select("match_id", *[F.col(f"m.{c}").alias(c) for c in RESULT_COLUMNS],
                    F.col("m.update_time").alias("last_update_time"), "n_messages"))


def apply_results(fixtures: DataFrame, updates: DataFrame) -> DataFrame:
    """Fixtures with status and both scores taken from their latest message
    (nulls included); fixtures without messages keep their stored values."""
    fx = distinct_fixtures(fixtures)
    last = latest_messages(updates).select(
        "match_id", *[F.col(c).alias(f"_{c}") for c in RESULT_COLUMNS],
        F.lit(True).alias("_has"))
    merged = fx.join(last, "match_id", "left")
    return merged.select(*[
        F.when(F.col("_has"), F.col(f"_{c}")).otherwise(F.col(c)).alias(c)
        if c in RESULT_COLUMNS else F.col(c) for c in FIXTURE_COLUMNS])


def orphan_messages(updates: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Messages naming no stored fixture."""
    return updates.join(fixtures.select("match_id"), "match_id", "left_anti")
