"""Landed zip archives of CSV files.

An archive is one row with its ``path``, its ``landing_id`` (a later landing has a
greater one, the first may have none) and its ``content``. Spark reads them as binary
files, so archives are opened where they are read, and any store that Spark knows will do.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

#: Lines handed over at a time.
LINES_TOGETHER = 20_000
ENTRY = "path string, landing_id long, file_name string"


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The zip archives below ``folder``, whose subfolders are named ``landing_id=...``."""
    found = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(folder)
    return found.select("path", F.col("landing_id").cast("long").alias("landing_id"), "content")


def _base(name: str) -> str:
    return name.rsplit("/", 1)[-1]


def archived_files(archives: DataFrame) -> DataFrame:
    """``path, landing_id, file_name`` of every file in the archives."""
    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with zipfile.ZipFile(io.BytesIO(row["content"])) as archive:
                    found = [_base(m.filename) for m in archive.infolist() if not m.is_dir()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["path"]] * len(found), pa.string()), pa.array([row["landing_id"]] * len(found), pa.int64()),
                     pa.array(found, pa.string())], ["path", "landing_id", "file_name"])

    return archives.select("path", "landing_id", "content").mapInArrow(names, ENTRY)


def archived_lines(archives: DataFrame) -> DataFrame:
    """``path, landing_id, file_name, line_no, line``: the lines of all files, without
    their line feeds. Files are unpacked piece by piece, never as a whole."""
    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with zipfile.ZipFile(io.BytesIO(row["content"])) as archive:
                    for member in archive.infolist():
                        if not member.is_dir():
                            with archive.open(member) as file:
                                yield from numbered(row, _base(member.filename), file)

    def numbered(row: dict, name: str, file: io.BufferedIOBase) -> Iterator[pa.RecordBatch]:
        lines, before = io.TextIOWrapper(file, "utf-8", "replace", newline="\n"), 0
        while part := [line.removesuffix("\n") for line in islice(lines, LINES_TOGETHER)]:
            n = len(part)
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["path"]] * n, pa.string()), pa.array([row["landing_id"]] * n, pa.int64()),
                 pa.array([name] * n, pa.string()), pa.array(range(before + 1, before + n + 1), pa.int64()),
                 pa.array(part, pa.string())], ["path", "landing_id", "file_name", "line_no", "line"])
            before += n

    return archives.select("path", "landing_id", "content").mapInArrow(unpacked, f"{ENTRY}, line_no long, line string")
