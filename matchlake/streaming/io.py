"""Stream sources over Parquet tables and an idempotent change-log sink."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a table folder in arrival order. A table
    stored as one file is streamed through a one-file pattern."""
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if os.path.isfile(path):
        folder, name = os.path.split(path)
        return r.option("basePath", folder).parquet(f"{folder}/{name[:-1]}[{name[-1]}]")
    return r.parquet(path)


def change_log_writer(path: str):
    """foreachBatch function writing each micro-batch's changed rows to
    ``{path}/batch_id=<id>``. A batch replayed after a restart carries the
    same id and replaces its own folder, so nothing is written twice."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def current_state(spark: SparkSession, path: str, key: list[str],
                  columns: list[str]) -> DataFrame:
    """The state table: per key, the row of the latest batch that changed it."""
    log = spark.read.parquet(path)
    latest = F.max_by(F.struct(*columns), F.col("batch_id"))
    return (log.groupBy(*key).agg(latest.alias("s"))
            .select(*key, *[F.col(f"s.{c}").alias(c) for c in columns]))
