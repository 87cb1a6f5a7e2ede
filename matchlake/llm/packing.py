"""Packing documents into training sequences of a fixed length.

Each task keeps a fixed number of open windows. A document goes into the window
that it fills best; when none has room, the fullest window is emitted and a new
one opened. Documents longer than a window first give off whole windows. At the
end of a task the open windows are poured together, which leaves one short window
at most; those of all tasks are poured together in a second, small step.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from matchlake.llm.arrow_text import slices
from matchlake.llm.tokens import ENCODED_TOGETHER, word_encoder
from matchlake.session import fresh_path

PIECE = pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                   ("offset", pa.int64()), ("doc_tokens", pa.int64())])
SEQUENCE = pa.schema([("sequence_id", pa.int64()), ("short", pa.bool_()),
                      ("input_ids", pa.binary()), ("pieces", pa.list_(PIECE))])
SEQUENCE_SQL = ("sequence_id long, short boolean, input_ids binary, pieces array<struct<"
                "doc_id:long,start:long,length:long,offset:long,doc_tokens:long>>")
#: Short windows poured together by one task of the second step.
MERGED_TOGETHER = 1024
#: Sequences of the second step are numbered from here.
SECOND_STEP = 1 << 62


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, n: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:n]), self._replace(start=self.start + n, ids=self.ids[n:])


class Window:
    """A sequence being filled."""

    def __init__(self, length: int):
        self.pieces: list[Piece] = []
        self.free = length

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.free -= len(piece.ids)


def place(piece: Piece, windows: list[Window], length: int, most_open: int) -> Iterator[Window]:
    """Put one document into the open ``windows``; yield those that are done."""
    while len(piece.ids) >= length:
        head, piece = piece.cut(length)
        full = Window(length)
        full.add(head)
        yield full
    if not len(piece.ids):
        return
    fits = [w for w in windows if w.free >= len(piece.ids)]
    if fits:
        best = min(fits, key=lambda w: w.free)
    else:
        if len(windows) == most_open:
            fullest = min(windows, key=lambda w: w.free)
            windows.remove(fullest)
            yield fullest
        best = Window(length)
        windows.append(best)
    best.add(piece)
    if not best.free:
        windows.remove(best)
        yield best


def pour(pieces: Iterator[Piece], length: int) -> Iterator[Window]:
    """Fill windows one after another, cutting pieces at their ends. Only the
    last one can be short."""
    window = Window(length)
    for piece in pieces:
        while len(piece.ids) > window.free:
            head, piece = piece.cut(window.free)
            if len(head.ids):
                window.add(head)
            yield window
            window = Window(length)
        window.add(piece)
    if window.pieces:
        yield window


def _rows(windows: Iterator[tuple[Window, bool]], first_id: int) -> Iterator[pa.RecordBatch]:
    """Batches of sequences, numbered from ``first_id``."""
    while held := list(islice(windows, 256)):
        pieces = [p for window, _ in held for p in window.pieces]
        lengths = np.array([len(p.ids) for p in pieces])
        ends = np.cumsum([0, *(len(window.pieces) for window, _ in held)])
        before = np.cumsum(lengths) - lengths
        columns = [[p.doc_id for p in pieces], [p.start for p in pieces], lengths,
                   before - np.repeat(before[ends[:-1]], np.diff(ends)), [p.doc_tokens for p in pieces]]
        yield pa.RecordBatch.from_arrays([
            pa.array(range(first_id, first_id + len(held)), pa.int64()), pa.array([short for _, short in held]),
            pa.array([b"".join([p.ids.tobytes() for p in window.pieces]) for window, _ in held], pa.binary()),
            pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
                [pa.array(c, pa.int64()) for c in columns], fields=list(PIECE)))], schema=SEQUENCE)
        first_id += len(held)


def pack_sequences(docs: DataFrame, tokenizer: str, length: int = 4096, open_windows: int = 32,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode all documents and pack their ids into sequences of at most
    ``length`` ids.

    One row per sequence: ``sequence_id``, ``input_ids`` (little-endian unsigned
    32-bit integers) and ``pieces`` (document
    id, first id within the document, length, offset in the sequence, ids of the
    whole document). Every id, each document's end id included, stands in exactly
    one sequence. A null or empty text is its end id alone; rows that repeat an id
    or have none are packed like others; other columns are ignored; an empty table
    gives no sequence. The sequences are written to the shared folder, so that
    neither the second step nor a later reader encodes the texts again."""

    def first_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, windows = word_encoder(tokenizer), []

        def packed() -> Iterator[tuple[Window, bool]]:
            for batch in slices(batches, most=ENCODED_TOGETHER):
                ids, at = encoder(batch.column(1))
                for name, a, b in zip(batch.column(0).to_pylist(), at.tolist(), at[1:].tolist()):
                    for window in place(Piece(name, 0, b - a, ids[a:b].copy()), windows, length,
                                        open_windows):
                        yield window, False
            for window in pour((p for w in windows for p in w.pieces), length):
                yield window, window.free > 0

        return _rows(packed(), TaskContext.get().partitionId() << 32)

    def second_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pieces() -> Iterator[Piece]:
            for batch in batches:
                for ids, own in zip(batch.column(0), batch.column(1).to_pylist()):
                    flat = np.frombuffer(ids.as_buffer(), "<u4")
                    for p in own:
                        yield Piece(p["doc_id"], p["start"], p["doc_tokens"],
                                    flat[p["offset"] : p["offset"] + p["length"]])

        return _rows(((w, w.free > 0) for w in pour(pieces(), length)),
                     SECOND_STEP + (TaskContext.get().partitionId() << 32))

    spark = docs.sparkSession
    path, rest = fresh_path(spark, "packed_sequences"), fresh_path(spark, "packed_sequences")
    (docs.select(F.col(id_col).cast("long").alias("i"), F.col(text_col).alias("t"))
     .mapInArrow(first_step, SEQUENCE_SQL).write.parquet(path))
    packed = spark.read.schema(SEQUENCE_SQL).parquet(path)
    short = packed.where("short")
    tasks = short.count() // MERGED_TOGETHER + 1
    (short.select("input_ids", "pieces").repartition(tasks).mapInArrow(second_step, SEQUENCE_SQL)
     .write.parquet(rest))
    poured = spark.read.schema(SEQUENCE_SQL).parquet(rest)
    return packed.where("not short").unionByName(poured).drop("short")


def piece_digests(sequences: DataFrame) -> DataFrame:
    """One row per piece, with the CRC-32 of its ids as little-endian unsigned
    32-bit integers."""
    columns = "doc_id start length ids_crc32 doc_tokens sequence_id offset".split()
    schema = pa.schema([(c, pa.int64()) for c in columns])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for number, ids, pieces in zip(batch.column(0).to_pylist(), batch.column(1),
                                           batch.column(2).to_pylist()):
                flat = np.frombuffer(ids.as_buffer(), "<u4")
                rows += [p | {"sequence_id": number,
                              "ids_crc32": zlib.crc32(flat[p["offset"] : p["offset"] + p["length"]])}
                         for p in pieces]
            yield pa.RecordBatch.from_pylist(rows, schema)

    return (sequences.select("sequence_id", "input_ids", "pieces")
            .mapInArrow(digests, ", ".join(f"{c} long" for c in columns)))
