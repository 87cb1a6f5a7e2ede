"""Latest valid quote per fixture, source and bet variable, kept by a stream.

Every micro-batch is reduced to one entry per (fixture, source, variable): the greatest
valid epoch in it, and the sum and count of the values at that epoch. The entries go to a
change log, one folder per batch. The state table merges the log: a later epoch wins, and
entries of the same epoch are added up, so the order in which rows arrive does not matter
and none is dropped as late; repeated rows each count. Progress is kept in the stream's
checkpoint, and a batch that is repeated after a restart replaces its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.odds import valid_quote
from matchlake.session import input_key, table_path
from matchlake.sources.tables import ODDS_SCHEMA
from matchlake.streaming.io import change_log_writer, read_stream

KEY = ["match_id", "odd_bookmakers", "variable"]


def latest_entries(entries: DataFrame) -> DataFrame:
    """Per key the greatest ``odd_epoch`` of ``entries`` with the sums of ``total`` and
    ``n_values`` at it. Quotes seldom share an epoch, so the rows are dealt by key once
    rather than combined before two shuffles."""
    per_epoch = entries.repartition(*KEY).groupBy(*KEY, "odd_epoch").agg(F.sum("total").alias("total"), F.sum("n_values").alias("n_values"))
    return per_epoch.groupBy(*KEY).agg(
        F.max("odd_epoch").alias("odd_epoch"), F.max_by("total", "odd_epoch").alias("total"),
        F.max_by("n_values", "odd_epoch").alias("n_values"))


def quote_entries(odds: DataFrame) -> DataFrame:
    """Every valid quote as an entry of its own."""
    return odds.where(valid_quote(F.col("value"), F.col("odd_epoch"))).select(
        *KEY, "odd_epoch", F.col("value").alias("total"), F.lit(1).cast("long").alias("n_values"))


def run_latest_quotes(spark: SparkSession, source: str, root: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume) the stream over ``source`` until the data present is processed,
    then return the state table."""
    write = change_log_writer(f"{root}/changes")
    q = (quote_entries(read_stream(spark, source, ODDS_SCHEMA, max_files_per_trigger)).writeStream
         .foreachBatch(lambda batch, batch_id: write(latest_entries(batch), batch_id))
         .option("checkpointLocation", f"{root}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return latest_entries(spark.read.parquet(f"{root}/changes")).select(
        *KEY, "odd_epoch", (F.col("total") / F.col("n_values")).alias("value"))


def stream_latest_quotes(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or table_path(spark, f"latest_quote_log/{input_key(data_dir)}")
    return run_latest_quotes(spark, f"{data_dir.rstrip('/')}/odds.parquet", root)
