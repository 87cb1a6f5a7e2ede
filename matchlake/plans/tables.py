"""Writing result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from matchlake.session import fresh_path


def write_table(df: DataFrame, name: str, root: str | None = None,
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet under ``name`` and return the table as read back.

    Every call writes a new folder, so an earlier result stays readable and a
    write that fails harms none."""
    spark = df.sparkSession
    path = fresh_path(spark, name, root)
    w = df.write
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return spark.read.parquet(path)
