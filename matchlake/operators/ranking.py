"""Distributed global row numbering.

A window without PARTITION BY sends every row to one task. Instead the rows
are range-partitioned on the order key, sorted within partitions and tagged
with their position inside the partition; the per-partition counts (one row
per partition) give each partition's offset. The numbered frame is saved to
the checkpoint folder first, so counts and positions are computed from the same
partitioning even if a stage is re-run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.session import cut_lineage


def global_row_number(df: DataFrame, order: list[Column | str], name: str = "row_number",
                      partitions: int | None = None) -> DataFrame:
    """Add a 0-based position of each row in ``order`` (which must be a total
    order, e.g. end with a unique key)."""
    spark = df.sparkSession
    n_part = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(n_part, *order).sortWithinPartitions(*order)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id()))
    ordered = cut_lineage(ordered.withColumn(
        "_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)))
    counts = ordered.groupBy("_pid").agg(F.count("*").alias("_n"))
    # One row per partition: a bounded table, numbered in a single task.
    offsets = counts.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1))).alias("_offset"))
    return (ordered.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local"))
            .drop("_pid", "_mid", "_local", "_offset"))
