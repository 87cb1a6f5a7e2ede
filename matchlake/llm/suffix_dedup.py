"""Removing long strings that occur more than once in a corpus, byte by byte.

A byte goes when it lies in a string of ``length`` bytes that also starts anywhere
else. Comparing all such strings would move many times the corpus, so they are
compared in groups. Inside each string the smallest hash of its shorter grams marks
an anchor. Equal strings have the same anchor at the same place, and neighbouring
strings mostly share theirs, so a document falls into short stretches with one anchor
each:

1. A stretch that is equal to another one, up to the end of its last string, is
   repeated as a whole. That settles nearly everything.
2. Where equal anchors have different stretches around them, a repeat begins or ends.
   Only there, every single string is hashed and compared.

Texts are moved for documents with a repeat only. A bitmap of fixed size, sent to every
task, sifts them out; the few others that it lets through do no harm.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

from matchlake.llm.arrow_text import slices, utf8
from matchlake.session import cut_lineage, fresh_path

#: Places within a slice take the low bits of a key, the hash the rest.
PLACE_BITS = np.uint64(31)
SLICE_BYTES = 1 << 20
VALUES = np.random.default_rng(99).integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Bits of the bitmap that marks documents (8 MB).
MARK_BITS = 1 << 26
KEY = ["doc_id", "text_hash"]


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One 64-bit hash of two, order counts."""
    out = a ^ (a >> np.uint64(32))
    out *= FACTOR
    out ^= out >> np.uint64(29)
    out += b
    return out


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from every place on."""
    value, width = VALUES[data], 1
    while 2 * width <= size:
        value = mixed(value[:-width], value[width:])
        width *= 2
    rest = size - width
    return mixed(value[:-rest], value[rest:]) if rest else value


class Stretches(NamedTuple):
    """Runs of string starts that share an anchor."""

    first: np.ndarray       # first start
    count: np.ndarray       # number of starts
    gram: np.ndarray        # hash of the anchor's gram
    span: np.ndarray        # hash of all bytes that the strings cover


def gram_size(length: int) -> int:
    """At least half of ``length``, so that two grams cover a string, and at most three
    quarters, so that many neighbouring strings share an anchor. Powers of two are hashed
    fastest."""
    return max(min(1 << ((length + 1) // 2 - 1).bit_length(), 3 * length // 4), 1)


def stretches(data: np.ndarray, at: np.ndarray, length: int) -> Stretches:
    """The stretches of all texts; text i is ``data[at[i]:at[i + 1]]``."""
    size = gram_size(length)
    window = length - size + 1
    if len(data) < length:
        none = np.zeros(0, np.int64)
        return Stretches(none, none, none.astype(np.uint64), none.astype(np.uint64))
    grams = gram_hashes(data, size)
    least = (grams >> PLACE_BITS << PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while 2 * width <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = window - width
    least = np.minimum(least[: len(least) - rest], least[rest:])
    anchor = (least & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
    inside = np.zeros(len(data) + 1, np.int8)
    long = np.flatnonzero(np.diff(at) >= length)
    inside[at[long]] += 1
    inside[at[long + 1] - length + 1] -= 1
    starts = np.flatnonzero(np.cumsum(inside[: len(anchor)]) > 0)
    own = anchor[starts]
    heads = np.flatnonzero(np.append(True, (own[1:] != own[:-1]) | (starts[1:] != starts[:-1] + 1))) \
        if len(starts) else starts
    first, count = starts[heads], np.diff([*heads, len(starts)])
    last = first + count - 1 + length - size
    shape = ((own[heads] - first) * (2 * length) + count).astype(np.uint64)
    span = mixed(mixed(grams[first], grams[first + length - size]), mixed(grams[last], shape))
    return Stretches(first, count, grams[own[heads]], span)


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from every place on."""
    size = gram_size(length)
    grams = gram_hashes(data, size)
    return mixed(grams[: len(data) - length + 1], grams[length - size :])


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, text_hash, text``: rows that repeat an id are told apart by text."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.hash(text_col).alias("text_hash"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def _place(*columns) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(MARK_BITS))


def marked(keys: DataFrame) -> np.ndarray:
    """A bitmap with a bit for each ``doc_id, text_hash``; its size is fixed."""
    place = _place(*KEY) + 1  # the bitmap functions count from 1
    parts = keys.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    bits = np.zeros(MARK_BITS // 8 + 4096, np.uint8)
    for part in parts:
        bits[(part["part"] - 1) * 4096 :][:4096] = np.frombuffer(part["bits"], np.uint8)
    return bits


def sifted(docs: DataFrame, bits: np.ndarray, wanted: bool, id_col: str, text_col: str) -> DataFrame:
    """The rows of ``docs`` whose bit is set, or those whose bit isn't."""
    sent = docs.sparkSession.sparkContext.broadcast(bits)
    n = len(docs.columns)

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column(n).to_numpy()
            hit = sent.value[place >> 3] >> (place & 7).astype(np.uint8) & 1 == wanted
            yield pa.RecordBatch.from_arrays(batch.columns[:n], batch.schema.names[:n]).filter(pa.array(hit))

    place = _place(F.col(id_col).cast("long"), F.hash(text_col))
    return docs.select("*", place.alias("_place")).mapInArrow(sift, docs.schema)


def repeated_stretches(docs: DataFrame, length: int) -> DataFrame:
    """Stretches whose anchor stands elsewhere too, written to the shared folder.
    ``several`` marks anchors with different stretches around them."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2, SLICE_BYTES):
            data, at = utf8(batch.column(2))
            found = stretches(data, at, length)
            text = np.searchsorted(at, found.first, "right") - 1
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(text)), batch.column(1).take(pa.array(text)),
                pa.array((found.first - at[text]).astype(np.int64)), pa.array(found.count.astype(np.int32)),
                _signed(found.gram), _signed(found.span)],
                [*KEY, "first", "count", "gram", "span"])

    found = docs.mapInArrow(cut, "doc_id long, text_hash int, first long, count int, gram long, span long")
    # saved first: with a plain shuffle on both sides, Spark can split the join of an
    # anchor that very many documents share
    anchors = cut_lineage(
        found.groupBy("gram").agg(F.count("*").alias("n"), F.min("span").alias("a"), F.max("span").alias("b"))
        .where("n > 1").select("gram", F.expr("a <> b").alias("several")))
    path = fresh_path(docs.sparkSession, "stretches")
    found.join(anchors, "gram").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def edge_strings(docs: DataFrame, edges: DataFrame, length: int) -> DataFrame:
    """The strings of ``edges`` (``edge``, document, ``first``, ``count``, ``gram``):
    ``edge, start, gram, string``, the last two being hashes."""

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, own in zip(batch.column(0), batch.column(1).to_pylist()):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                counts = [e["count"] for e in own]
                hashes = [string_hashes(data[e["first"] : e["first"] + e["count"] + length - 1], length) for e in own]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat([e["edge"] for e in own], counts)),
                    pa.array(np.concatenate([np.arange(n, dtype=np.int16) for n in counts])),
                    pa.array(np.repeat(np.array([e["gram"] for e in own]).astype(np.int32), counts)),
                    _signed(np.concatenate(hashes))], ["edge", "start", "gram", "string"])

    own = edges.groupBy(*KEY).agg(F.collect_list(F.struct("edge", "first", "count", "gram")).alias("edges"))
    near = sifted(docs, marked(own), True, "doc_id", "text").dropDuplicates(KEY)
    return (near.join(own, near["doc_id"].eqNullSafe(own["doc_id"]) & (near["text_hash"] == own["text_hash"]))
            .select("text", "edges").mapInArrow(single, "edge long, start short, gram int, string long"))


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id, text_hash`` and ``spans``, the (start, end) byte ranges that repeated
    strings cover, in no order and overlapping. Documents without a repeat have no
    row."""
    found = repeated_stretches(docs, length)
    place = F.struct(*KEY, "first", "count")
    kinds = cut_lineage(found.where("several").groupBy("gram", "span").agg(
        F.count("*").alias("n"), F.min(place).alias("one")))
    whole = found.join(kinds.where("n = 1").select("gram", "span"), ["gram", "span"], "left_anti")

    # one of each kind is compared string by string, if any kind stands alone
    unsettled = kinds.groupBy("gram").agg(F.min("n").alias("least")).where("least = 1").select("gram")
    edges = cut_lineage(kinds.join(unsettled, "gram", "left_semi").select(
        "one.*", "gram", (F.col("n") == 1).alias("alone"), F.monotonically_increasing_id().alias("edge")))
    strings = edge_strings(docs, edges, length).withColumn(
        "n", F.count("*").over(Window.partitionBy("gram", "string")))
    starts = strings.where("n > 1").groupBy("edge").agg(F.collect_list("start").alias("starts"))
    single = (edges.where("alone").join(starts, "edge")
              .select(*KEY, F.explode("starts").alias("start"), "first")
              .select(*KEY, (F.col("first") + F.col("start")).alias("first"), F.lit(1).alias("count")))
    return (whole.select(*KEY, "first", "count").unionByName(single).groupBy(*KEY)
            .agg(F.collect_list(F.struct("first", (F.col("first") + F.col("count") + (length - 1)).alias("end"))).alias("spans")))


def kept_parts(data: bytes, spans: list[dict] | None) -> list[bytes]:
    """What is left of a text before, between and after its runs of repeated bytes."""
    kept, at = [], -1
    for span in sorted(spans or [], key=lambda s: s["first"]):
        if span["first"] > at:
            kept.append(data[max(at, 0) : span["first"]])
        at = max(at, span["end"])
    return [*kept, data[max(at, 0) :]]


def _rewritten(docs: DataFrame, length: int, id_col: str, text_col: str,
               rewrite: Callable[[pa.RecordBatch, list], pa.RecordBatch], schema) -> tuple[DataFrame, DataFrame]:
    """The documents without a repeat, and what ``rewrite`` makes of the others and
    their spans."""
    spans = cut_lineage(repeated_spans(keyed(docs, id_col, text_col), length))
    bits = marked(spans)
    own = spans.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("spans").alias("_spans"))
    near = sifted(docs, bits, True, id_col, text_col)
    near = near.join(own, near[id_col].cast("long").eqNullSafe(own["_id"]) & (F.hash(near[text_col]) == own["_hash"]), "left")

    n = len(docs.columns)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.RecordBatch.from_arrays(batch.columns[:n], batch.schema.names[:n])
            yield rewrite(rows, batch.column(n).to_pylist())

    return (sifted(docs, bits, False, id_col, text_col),
            near.drop("_id", "_hash").mapInArrow(each, schema))


def removal_report(docs: DataFrame, length: int = 400, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Per document: ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and
    ``kept_sha256`` of the bytes left.

    A null or short text loses nothing. Rows that repeat an id or have none are
    judged one by one: equal rows repeat each other. Other columns are ignored."""
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]

    def report(batch: pa.RecordBatch, spans: list) -> pa.RecordBatch:
        rows = []
        for text, own in zip(batch.column(1).to_pylist(), spans):
            data = text.encode()
            kept = kept_parts(data, own)
            left = b"".join(kept)
            rows.append((len(data), len(data) - len(left), len(kept) - 1, hashlib.sha256(left).hexdigest()))
        columns = list(zip(*rows)) if rows else [[]] * 4
        return pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in columns[:3]),
                                           pa.array(columns[3], pa.string())], names)

    others, found = _rewritten(docs, length, "doc_id", "text", report,
                               "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    zero = F.lit(0).cast("long")
    return found.unionByName(others.select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), zero.alias("n_removed"),
        zero.alias("n_spans"), F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")))


def remove_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """The documents without their repeated strings, with all their columns. Where a
    cut splits a character, the rest of it goes too."""
    text = docs.columns.index(text_col)

    def shorten(batch: pa.RecordBatch, spans: list) -> pa.RecordBatch:
        texts = [b"".join(kept_parts(t.encode(), own)).decode(errors="ignore") if own else t
                 for t, own in zip(batch.column(text).to_pylist(), spans)]
        columns = batch.columns
        columns[text] = pa.array(texts, batch.column(text).type)
        return pa.RecordBatch.from_arrays(columns, batch.schema.names)

    others, found = _rewritten(docs, length, id_col, text_col, shorten, docs.schema)
    return others.unionByName(found)
