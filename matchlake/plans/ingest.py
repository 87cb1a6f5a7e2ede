"""Ingest of landed CSV lines, quote cleaning and merges into the fixtures
table, written so that a rerun or a restart after a failure leaves the same
tables.

Landed odds are written partitioned by source file with dynamic partition
overwrite: re-processing a file replaces its partition instead of appending
to it. A manifest of finished files is written last; a rerun skips the files
it lists, and a file whose output was written but not yet listed is simply
written again, to the same partition.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlake.operators import results as R
from matchlake.plans.tables import write_table
from matchlake.session import cut_lineage, input_key, table_path
from matchlake.sources import read_fixtures, read_landing_lines, read_odds, read_updates
from matchlake.sources.archives import archived_files, archived_lines
from matchlake.sources.landing import parse_fixture_lines, parse_odds_lines

LANDED_ODDS_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()), T.StructField("match_id", T.LongType()),
    T.StructField("odd_bookmakers", T.StringType()), T.StructField("odd_epoch", T.LongType()),
    T.StructField("variable", T.StringType()), T.StructField("value", T.DoubleType()),
    T.StructField("file_name", T.StringType()),
])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()), T.StructField("file_name", T.StringType()),
])
MANIFEST_SCHEMA = T.StructType([T.StructField("file_name", T.StringType())])
LANDING_FIELD = T.StructField("landing_id", T.LongType())
LANDED_ODDS_COLUMNS = ["file_name", "line_no", "match_id", "odd_bookmakers", "odd_epoch",
                       "variable", "value"]


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _write_by_file(df: DataFrame, path: str, *more: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("file_name", *more).parquet(path))


def ingest_landed_odds_to(lines: DataFrame, root: str) -> DataFrame:
    """Parse the not yet ingested 'bets_' files of ``lines`` into ``root``:
    typed rows in ``odds/``, bad lines in ``quarantine/``, finished files in
    ``manifest/``. Returns the whole typed table."""
    spark = lines.sparkSession
    manifest = _read_or_empty(spark, f"{root}/manifest", MANIFEST_SCHEMA)
    todo = lines.join(manifest, "file_name", "left_anti")
    parsed = parse_odds_lines(todo)
    new_files = todo.where(F.col("file_name").startswith("bets_")).select("file_name").distinct()
    if not new_files.isEmpty():
        good = parsed.where(F.col("reason").isNull()).select(
            *[f.name for f in LANDED_ODDS_SCHEMA.fields])
        bad = parsed.where(F.col("reason").isNotNull()).select(
            *[f.name for f in QUARANTINE_SCHEMA.fields])
        _write_by_file(good, f"{root}/odds")
        _write_by_file(bad, f"{root}/quarantine")
        new_files.write.mode("append").parquet(f"{root}/manifest")
    return _read_or_empty(spark, f"{root}/odds", LANDED_ODDS_SCHEMA).select(*LANDED_ODDS_COLUMNS)


def ingest_landed_odds(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Typed odds rows of the landed bets files (see ``ingest_landed_odds_to``)."""
    root = root or table_path(spark, f"landed_odds/{input_key(data_dir)}")
    return ingest_landed_odds_to(read_landing_lines(spark, data_dir), root)


def _last_landings(entries: DataFrame) -> DataFrame:
    """The greatest ``landing_id`` of every file; null if it has none."""
    return entries.groupBy("file_name").agg(F.max("landing_id").alias("landing_id"))


def refresh_landed_odds(archives: DataFrame, root: str) -> DataFrame:
    """Bring the odds table in ``root`` up to date with landed zip ``archives`` (see
    ``sources.archives``): a file that lands again replaces all rows it brought before.

    Only the last landing of each 'bets_' file is unpacked, and only if the table doesn't
    have it or a later one. Its typed rows go to ``odds/`` and its bad lines to
    ``quarantine/``, each landing to a partition of its own; a list of finished landings
    in ``landings/`` is written last. A reader takes the last listed landing of each file.
    So the order in which archives arrive doesn't matter, an archive that comes twice
    changes nothing, and after a stop the same call completes the table. A landing without
    a good line leaves its file without rows.

    Returns ``landed_odds(spark, root)``."""
    spark = archives.sparkSession
    entries = cut_lineage(archived_files(archives).where(F.col("file_name").startswith("bets_")))
    done = _read_or_empty(spark, f"{root}/landings", T.StructType([*MANIFEST_SCHEMA, LANDING_FIELD]))
    known = _last_landings(done).select("file_name", F.col("landing_id").alias("known"), F.lit(True).alias("has"))
    new = (_last_landings(entries).join(known, "file_name", "left")
           .where(F.col("has").isNull() | (F.col("landing_id") > F.coalesce("known", F.col("landing_id") - 1)))
           .select("file_name", "landing_id"))
    # the same landing may lie in several archives
    todo = cut_lineage(entries.join(new.withColumnRenamed("landing_id", "last"), "file_name")
                       .where(F.col("landing_id").eqNullSafe(F.col("last")))
                       .groupBy("file_name", "landing_id").agg(F.min("path").alias("path")))
    if not todo.isEmpty():
        lines = archived_lines(archives.join(todo.select("path").distinct(), "path", "left_semi"))
        parsed = parse_odds_lines(lines.join(todo.select("path", "file_name"), ["path", "file_name"], "left_semi"))
        parsed = parsed.join(todo.select("file_name", "landing_id"), "file_name")
        for name, schema, rows in (("odds", LANDED_ODDS_SCHEMA, parsed.where("reason is null")),
                                   ("quarantine", QUARANTINE_SCHEMA, parsed.where("reason is not null"))):
            _write_by_file(rows.select(*schema.names, "landing_id"), f"{root}/{name}", "landing_id")
        todo.select("file_name", "landing_id").write.mode("append").parquet(f"{root}/landings")
    return landed_odds(spark, root)


def landed_odds(spark: SparkSession, root: str, name: str = "odds") -> DataFrame:
    """The rows that every file's last landing brought: typed odds, or the bad lines with
    ``name="quarantine"``."""
    schema = LANDED_ODDS_SCHEMA if name == "odds" else QUARANTINE_SCHEMA
    rows = _read_or_empty(spark, f"{root}/{name}", T.StructType([*schema, LANDING_FIELD]))
    done = _read_or_empty(spark, f"{root}/landings", T.StructType([*MANIFEST_SCHEMA, LANDING_FIELD]))
    last = _last_landings(done).withColumnRenamed("landing_id", "last")
    return (rows.join(last, "file_name").where(F.col("landing_id").eqNullSafe(F.col("last")))
            .select("file_name", "line_no", "landing_id", *[c for c in schema.names if c not in ("file_name", "line_no")]))


def landed_fixture_quarantine(lines: DataFrame) -> DataFrame:
    return (parse_fixture_lines(lines).where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "line", "reason"))


def ingest_landed_fixtures(spark: SparkSession, data_dir: str,
                           root: str | None = None) -> DataFrame:
    """The fixtures table upserted with good landed 'matches_' records, written
    to ``{root}/fixtures``; bad lines to ``{root}/quarantine``. Both tables are
    functions of the inputs alone, so a rerun rewrites the same content."""
    root = root or table_path(spark, f"landed_fixtures/{input_key(data_dir)}")
    lines = read_landing_lines(spark, data_dir)
    parsed = parse_fixture_lines(lines)
    good = parsed.where(F.col("reason").isNull())
    merged = R.upsert_fixtures(read_fixtures(spark, data_dir), good)
    write_table(landed_fixture_quarantine(lines), "quarantine", root)
    return write_table(merged, "fixtures", root)


def clean_quotes(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Valid quotes of known fixtures once each, written to ``{root}/quotes``;
    the rest with a reason to ``{root}/quarantine``."""
    root = root or table_path(spark, f"clean_quotes/{input_key(data_dir)}")
    checked = R.quote_checks(read_odds(spark, data_dir), read_fixtures(spark, data_dir))
    write_table(R.quarantined_quotes(checked), "quarantine", root)
    return write_table(R.clean_quotes(checked), "quotes", root)


def upsert_results(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Fixtures with the live feed's latest status and scores, written to
    ``{root}/fixtures``; messages for unknown fixtures to ``{root}/quarantine``."""
    root = root or table_path(spark, f"results/{input_key(data_dir)}")
    fixtures = read_fixtures(spark, data_dir)
    updates = read_updates(spark, data_dir)
    write_table(R.orphan_messages(updates, fixtures), "quarantine", root)
    return write_table(R.apply_results(fixtures, updates), "fixtures", root)
