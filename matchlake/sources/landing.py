"""Parsing of landed daily CSV files held as lines (file_name, line_no, line).

Everything is a built-in column expression: a line is split on commas that lie
outside double quotes, quoted fields lose their quotes (a doubled quote inside
stands for one), and each field is checked and cast. Line 1 of a file is its
header. Fixture records must be in header order, so a fixtures file whose header
differs sends all its records to quarantine; odds records are judged by their fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ODDS_COLUMNS = ["match_id", "odd_bookmakers", "odd_epoch", "variable", "value"]
FIXTURE_COLUMNS = ["match_id", "epoch", "league_id", "match_status", "match_hometeam_id",
                   "match_hometeam_name", "match_hometeam_score", "match_awayteam_id",
                   "match_awayteam_name", "match_awayteam_score"]

# A comma followed by an even number of double quotes up to the end of the
# line lies outside any quoted field.
OUTSIDE_QUOTES_COMMA = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
INTEGER = r"^[+-]?[0-9]+\z"
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
BOM = "﻿"


def clean_line(line: Column) -> Column:
    """Drop one trailing carriage return and a leading byte-order mark."""
    return F.regexp_replace(F.regexp_replace(line, r"\r\z", ""), f"^{BOM}", "")


def csv_fields(line: Column) -> Column:
    """The fields of one CSV line as an array of strings, quotes removed."""
    raw = F.split(line, OUTSIDE_QUOTES_COMMA, -1)
    return F.transform(raw, lambda f: F.when(
        f.rlike(r'^".*"\z'),
        F.regexp_replace(F.regexp_extract(f, r'^"(.*)"\z', 1), '""', '"')).otherwise(f))


def _int(f: Column) -> Column:
    return F.when(f.rlike(INTEGER), f.try_cast("bigint"))


def _dec(f: Column) -> Column:
    return F.when(f.rlike(DECIMAL), f.try_cast("double"))


def landed_records(lines: DataFrame, prefix: str, columns: list[str]) -> DataFrame:
    """Non-empty record lines of files starting with ``prefix`` with their
    fields, and whether the file's header is the expected one.

    Columns: file_name, line_no, line, fields, header_ok."""
    mine = lines.where(F.col("file_name").startswith(prefix))
    header = (mine.where(F.col("line_no") == 1)
              .select("file_name", (clean_line(F.col("line")) == F.lit(",".join(columns)))
                      .alias("header_ok")))
    records = (mine.where(F.col("line_no") > 1)
               .withColumn("text", clean_line(F.col("line")))
               .where(F.length("text") > 0))
    # One header row per file: the adaptive planner broadcasts this side.
    return (records.join(header, "file_name", "left")
            .select("file_name", "line_no", "line", csv_fields(F.col("text")).alias("fields"),
                    F.coalesce("header_ok", F.lit(False)).alias("header_ok")))


def parse_odds_lines(lines: DataFrame) -> DataFrame:
    """Typed odds records of 'bets_' files with a ``reason`` that is null for
    good records."""
    r = landed_records(lines, "bets_", ODDS_COLUMNS)
    f = F.col("fields")
    typed = r.select(
        "file_name", "line_no", "line", "header_ok", F.size(f).alias("n_fields"),
        _int(f[0]).alias("match_id"), f[1].alias("odd_bookmakers"),
        _int(f[2]).alias("odd_epoch"), f[3].alias("variable"), _dec(f[4]).alias("value"))
    reason = (F.when(F.col("n_fields") != 5, F.lit("field_count"))
              .when(F.col("match_id").isNull(), F.lit("bad_match_id"))
              .when(F.coalesce(F.length("odd_bookmakers"), F.lit(0)) == 0, F.lit("empty_source"))
              .when(F.col("odd_epoch").isNull(), F.lit("bad_epoch"))
              .when(F.coalesce(F.length("variable"), F.lit(0)) == 0, F.lit("empty_variable"))
              .when(F.col("value").isNull(), F.lit("bad_value")))
    return typed.withColumn("reason", reason)


def parse_fixture_lines(lines: DataFrame) -> DataFrame:
    """Typed fixture records of 'matches_' files with a ``reason`` that is
    null for good records."""
    r = landed_records(lines, "matches_", FIXTURE_COLUMNS)
    f = F.col("fields")
    typed = r.select(
        "file_name", "line_no", "line", "header_ok", F.size(f).alias("n_fields"),
        _int(f[0]).alias("match_id"), _int(f[1]).alias("epoch"), _int(f[2]).alias("league_id"),
        f[3].alias("match_status"), _int(f[4]).alias("match_hometeam_id"),
        f[5].alias("match_hometeam_name"), _int(f[6]).try_cast("int").alias("match_hometeam_score"),
        _int(f[7]).alias("match_awayteam_id"), f[8].alias("match_awayteam_name"),
        _int(f[9]).try_cast("int").alias("match_awayteam_score"))
    ints = ["match_id", "epoch", "league_id", "match_hometeam_id", "match_hometeam_score",
            "match_awayteam_id", "match_awayteam_score"]
    reason = F.when(~F.col("header_ok"), F.lit("unexpected_header")).when(
        F.col("n_fields") != 10, F.lit("field_count"))
    for c in ints:
        reason = reason.when(F.col(c).isNull(), F.lit(f"bad_{c}"))
    for c in ["match_hometeam_name", "match_awayteam_name"]:
        reason = reason.when(F.coalesce(F.length(c), F.lit(0)) == 0, F.lit(f"empty_{c}"))
    return typed.withColumn("reason", reason)
