"""Declared schemas of the input tables and checked readers.

Each reader looks only at the Parquet footer to compare the stored schema with
the declared one and fails on a missing column or a different type; it then
selects the declared columns, so later projections and filters still prune
columns and push predicates into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ODDS_SCHEMA = T.StructType([
    T.StructField("match_id", T.LongType()),
    T.StructField("odd_bookmakers", T.StringType()),
    T.StructField("odd_epoch", T.LongType()),
    T.StructField("variable", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

FIXTURES_SCHEMA = T.StructType([
    T.StructField("match_id", T.LongType()),
    T.StructField("epoch", T.LongType()),
    T.StructField("league_id", T.LongType()),
    T.StructField("match_status", T.StringType()),
    T.StructField("match_hometeam_id", T.LongType()),
    T.StructField("match_hometeam_name", T.StringType()),
    T.StructField("match_hometeam_score", T.IntegerType()),
    T.StructField("match_awayteam_id", T.LongType()),
    T.StructField("match_awayteam_name", T.StringType()),
    T.StructField("match_awayteam_score", T.IntegerType()),
])

UPDATES_SCHEMA = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("match_id", T.LongType()),
    T.StructField("update_time", T.TimestampType()),
    T.StructField("match_status", T.StringType()),
    T.StructField("match_hometeam_score", T.IntegerType()),
    T.StructField("match_awayteam_score", T.IntegerType()),
])

FORECASTS_SCHEMA = T.StructType([
    T.StructField("forecast_id", T.LongType()),
    T.StructField("match_id", T.LongType()),
    T.StructField("forecaster", T.StringType()),
    T.StructField("submitted_epoch", T.LongType()),
    T.StructField("p_home", T.DoubleType()),
    T.StructField("p_draw", T.DoubleType()),
    T.StructField("p_away", T.DoubleType()),
])

LANDING_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def check_schema(df: DataFrame, schema: T.StructType, what: str) -> DataFrame:
    """Fail unless ``df`` has every column of ``schema`` with its type; return
    the declared columns in declared order."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in schema.fields:
        if f.name not in stored:
            problems.append(f"missing column {f.name}")
        elif stored[f.name] != f.dataType:
            problems.append(f"{f.name} is {stored[f.name].simpleString()}, "
                            f"declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))
    return df.select(*[F.col(f.name) for f in schema.fields])


def read_table(spark: SparkSession, path: str, schema: T.StructType, what: str) -> DataFrame:
    return check_schema(spark.read.parquet(path), schema, what)


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, _path(data_dir, "odds"), ODDS_SCHEMA, "odds")


def read_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, _path(data_dir, "fixtures"), FIXTURES_SCHEMA, "fixtures")


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, _path(data_dir, "match_updates"), UPDATES_SCHEMA, "match_updates")


def read_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, _path(data_dir, "forecasts"), FORECASTS_SCHEMA, "forecasts")


def read_landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, _path(data_dir, "landing_lines"), LANDING_SCHEMA, "landing_lines")
