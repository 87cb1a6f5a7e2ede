"""Repeated passages by content-defined chunks.

A gear hash rolls over the bytes of a text; a chunk ends where the hash is smaller than
at all places near it. A cut depends on the bytes around it only, so text before or
after a passage doesn't move the chunks inside it. Chunks with the same digest are the
same passage: the first one in the corpus stays, all later ones are repeats. Where a run
of repeated chunks ends, the texts are compared byte by byte to find how far they agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

from matchlake.llm.arrow_text import slices, utf8
from matchlake.session import cut_lineage, fresh_path

#: A random number for each byte value; the sum of the last 32, each shifted by its
#: distance, is the gear hash.
GEAR = np.random.default_rng(2024).integers(0, 2**32, 256, np.uint32)


#: Bytes that the gear hash depends on.
HASHED = 32


class Chunking(NamedTuple):
    """Sizes in bytes. A text is cut on average every ``2 * reach + 1`` bytes."""

    reach: int = 20     # a cut has the smallest hash of so many places on both sides
    most: int = 1024


def gear_hash(data: np.ndarray) -> np.ndarray:
    """The rolling hash at every byte. Terms older than 32 bytes are shifted out."""
    value = GEAR[data]
    for width in (1, 2, 4, 8, 16):
        value[width:] = value[width:] + (value[:-width] << np.uint32(width))
    return value


def cut_places(value: np.ndarray, reach: int) -> np.ndarray:
    """The places after a hash that is smaller than ``reach`` others on both sides."""
    n = len(value)
    if n <= 2 * reach:
        return np.zeros(0, np.int64)
    least, width = value, 1
    while 2 * width <= reach:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = reach - width
    least = np.minimum(least[: len(least) - rest], least[rest:])
    around = np.minimum(least[: n - 2 * reach], least[reach + 1 :])
    return np.flatnonzero(value[reach : n - reach] < around) + reach + 1


def chunk_ends(data: np.ndarray, at: np.ndarray, sizes: Chunking) -> Iterator[list[int]]:
    """The ends of each text's chunks, counted from the text's start."""
    cuts = cut_places(gear_hash(data), sizes.reach)
    # all bytes that a cut depends on must be the text's own
    first = np.searchsorted(cuts, at[:-1] + sizes.reach + HASHED)
    after = np.searchsorted(cuts, at[1:] - sizes.reach, "right")
    for start, end, a, b in zip(at.tolist(), at[1:].tolist(), first, after):
        ends, last = [], start
        for cut in [*cuts[a:b].tolist(), end]:
            while cut - last > sizes.most:
                last += sizes.most
                ends.append(last - start)
            if cut > last:
                last = cut
                ends.append(last - start)
        yield ends


def agreeing_bytes(docs: DataFrame, edges: DataFrame) -> DataFrame:
    """How far two texts agree from a place on: ``run, back, same``.

    ``edges`` has ``run``, ``back`` (whether to compare towards the start), ``most``
    (bytes to compare), and two places ``own`` and ``other`` (``doc_id``, ``at``)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, places in zip(*(c.to_pylist() for c in batch.columns)):
                data, found = text.encode(), []
                for p in places:
                    at, n = p["at"], p["most"]
                    found.append(data[max(at - n, 0) : at][::-1] if p["back"] else data[at : at + n])
                yield pa.RecordBatch.from_arrays([
                    pa.array([doc] * len(places), pa.int64()), pa.array([p["at"] for p in places], pa.int64()),
                    pa.array([p["back"] for p in places], pa.bool_()), pa.array(found, pa.binary())],
                    ["doc_id", "at", "back", "bytes"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run, back, most, own, other = batch.columns
            same = [min(n, len(commonprefix([a, b]))) for n, a, b in zip(*(c.to_pylist() for c in (most, own, other)))]
            yield pa.RecordBatch.from_arrays([run, back, pa.array(same, pa.int64())], ["run", "back", "same"])

    # a place that many runs refer to is read once
    places = (edges.select("own.*", "back", "most").unionByName(edges.select("other.*", "back", "most"))
              .groupBy("doc_id", "at", "back").agg(F.max("most").alias("most"))
              .groupBy("doc_id").agg(F.collect_list(F.struct("at", "back", "most")).alias("places")))
    parts = cut_lineage(docs.join(places, "doc_id").select("doc_id", "text", "places")
                        .mapInArrow(read, "doc_id long, at long, back boolean, bytes binary"))
    own, other = (parts.select(F.struct("doc_id", "at").alias(name), "back", F.col("bytes").alias(f"{name}_bytes"))
                  for name in ("own", "other"))
    return (edges.join(own, ["own", "back"]).join(other, ["other", "back"])
            .select("run", "back", "most", "own_bytes", "other_bytes")
            .mapInArrow(compare, "run long, back boolean, same long"))


def repeated_passages(docs: DataFrame, sizes: Chunking = Chunking(), least_bytes: int = 100,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages that stand earlier in the corpus, as runs of repeated chunks.

    One row per run: ``doc_id``, ``start`` and ``length`` (bytes of the UTF-8 text),
    ``n_chunks`` and ``first_doc_id``, the document where the run's first chunk stands
    first (by id, then place). A run is extended at both ends as far as its text agrees
    with that first place. Runs shorter than ``least_bytes`` are chance phrases and
    left out. Null and empty texts have no chunks. Rows without an id have no place
    and are left out; rows that repeat an id must be equal. Other columns are
    ignored. The chunk table is written to the shared folder."""

    from xxhash import xxh3_128_digest

    schema = pa.schema([(c, pa.int64()) for c in ("doc_id", "start", "length", "before", "after", "digest")]
                       + [("digest_more", pa.int32())])
    # 96 bits: even among 10^12 chunks, two different ones hardly ever share them
    digest = ["digest", "digest_more"]

    def chunked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, at = utf8(batch.column(1))
            raw, digests, begins, counts = data.tobytes(), [], [], []
            for start, ends in zip(at.tolist(), chunk_ends(data, at, sizes)):
                own = [0, *ends[:-1]] if ends else []
                digests += [xxh3_128_digest(raw[start + a : start + b]) for a, b in zip(own, ends)]
                begins += zip(own, ends, [0, *own[:-1]], [*ends[1:], *ends[-1:]])
                counts.append(len(ends))
            first, last, before, after = np.array(begins, np.int64).reshape(-1, 4).T
            found = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(batch.column(0).to_numpy(zero_copy_only=False), counts), pa.int64()),
                pa.array(first), pa.array(last - first), pa.array(first - before), pa.array(after - last),
                pa.array(found[:, 0]), pa.array(found[:, 1].astype(np.int32))], schema.names)

    spark = docs.sparkSession
    path = fresh_path(spark, "chunks")
    docs = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    docs.mapInArrow(chunked, "doc_id long, start long, length long, before long, after long, digest long, digest_more int").write.parquet(path)
    chunks = spark.read.parquet(path)
    place = F.struct("doc_id", "start")
    # saved first, so that Spark can split the join of a chunk with very many copies
    first = cut_lineage(chunks.groupBy(*digest).agg(F.min(place).alias("first"), F.count("*").alias("n"))
                        .where("n > 1").drop("n"))
    repeats = chunks.join(first, digest).where(place > F.col("first"))
    # chunks that follow each other make one run
    order = Window.partitionBy("doc_id").orderBy("start")
    breaks = F.coalesce((F.lag(F.col("start") + F.col("length")).over(order) != F.col("start")).cast("int"), F.lit(1))
    end = F.col("start") + F.col("length")
    runs = (repeats.withColumn("run", breaks).withColumn("run", F.sum("run").over(order))
            .groupBy("doc_id", "run").agg(
                F.min("start").alias("start"), F.max(end).alias("end"), F.count("*").alias("n_chunks"),
                F.min_by(F.struct("first.doc_id", F.col("first.start").alias("at"), "before"), "start").alias("head"),
                F.max_by(F.struct("first.doc_id", (F.col("first.start") + F.col("length")).alias("at"), "after"),
                         "start").alias("tail")))
    runs = cut_lineage(runs.withColumn("run", F.monotonically_increasing_id()))

    # texts that agreed any further would have the next cut, and so the next chunk, in common
    def edge(back: bool, at: str, other: str, chunk: str) -> Column:
        return F.struct(F.lit(back).alias("back"), (F.col(f"{other}.{chunk}") + sizes.reach + HASHED).alias("most"),
                        F.struct("doc_id", F.col(at).alias("at")).alias("own"),
                        F.struct(f"{other}.doc_id", f"{other}.at").alias("other"))

    edges = runs.select("run", F.explode(F.array(edge(True, "start", "head", "before"), edge(False, "end", "tail", "after")))
                        .alias("edge")).select("run", "edge.*")
    same = agreeing_bytes(docs, edges).groupBy("run").agg(
        F.max(F.when(F.col("back"), F.col("same"))).alias("left"), F.max(F.when(~F.col("back"), F.col("same"))).alias("right"))
    runs = runs.join(same, "run").select(
        "doc_id", (F.col("start") - F.col("left")).alias("start"), (F.col("end") + F.col("right")).alias("end"),
        "n_chunks", F.col("head.doc_id").alias("first_doc_id"))
    # extended runs that meet make one
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    runs = (runs.withColumn("run", F.coalesce((reached < F.col("start")).cast("int"), F.lit(1)))
            .withColumn("run", F.sum("run").over(order.rowsBetween(Window.unboundedPreceding, 0))))
    return (runs.groupBy("doc_id", "run").agg(
                F.min("start").alias("start"), (F.max("end") - F.min("start")).alias("length"),
                F.sum("n_chunks").alias("n_chunks"), F.min_by("first_doc_id", "start").alias("first_doc_id"))
            .where(F.col("length") >= least_bytes).drop("run"))


def remove_passages(docs: DataFrame, repeats: DataFrame, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``docs`` without the bytes of ``repeats`` (see :func:`repeated_passages`)."""
    spans = repeats.groupBy(F.col("doc_id").alias("_id")).agg(F.array_sort(F.collect_list(F.struct("start", "length"))).alias("_spans"))
    joined = docs.join(spans, docs[id_col] == F.col("_id"), "left").drop("_id")
    text, n = docs.columns.index(text_col), len(docs.columns)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for raw, spans in zip(batch.column(text).to_pylist(), batch.column(n).to_pylist()):
                if spans:
                    data, at, kept = raw.encode(), 0, []
                    for span in spans:
                        kept.append(data[at : span["start"]])
                        at = span["start"] + span["length"]
                    raw = b"".join([*kept, data[at:]]).decode(errors="ignore")  # a cut may split a character
                texts.append(raw)
            columns = batch.columns[:-1]
            columns[text] = pa.array(texts, batch.column(text).type)
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names[:-1])

    return joined.mapInArrow(cut, docs.schema)
