"""A token table with random access: directly addressable codes.

Every token id is cut into chunks of eight bits, lowest first. Level 0 holds the
first chunk of all ids, level 1 the second chunk of those ids that have one, and
so on. A bitmap beside each level marks the chunks that continue, and a rank
directory counts the marks before every 512th bit. The place of an id's next
chunk is the number of marks before it, so any single token, or any range, is
read from a few bytes without decoding what stands before it.

The table is Parquet: one row is a shard of consecutive documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from matchlake.llm.arrow_text import slices
from matchlake.llm.tokens import ENCODED_TOGETHER, word_encoder

#: Bits of a bitmap that share one entry of the rank directory.
RANK_BITS = 512

LEVEL = pa.struct([("chunks", pa.binary()), ("continues", pa.binary()), ("ranks", pa.binary())])
SHARD = pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("part_start", pa.int64()),
                   ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                   ("doc_ends", pa.list_(pa.int64())), ("levels", pa.list_(LEVEL))])
SHARD_SQL = ("part int, shard int, part_start long, n_tokens long, doc_ids array<long>, "
             "doc_ends array<long>, levels array<struct<chunks:binary,continues:binary,ranks:binary>>")
DOCUMENT = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()),
                      ("ids_crc32", pa.int64())])


def pack(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of ``ids``."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest) or not levels:
        more = rest > 0xFF
        bits = np.packbits(more, bitorder="little")
        marks = np.add.reduceat(more, np.arange(0, len(more), RANK_BITS), dtype=np.int64) \
            if len(more) else np.zeros(0, np.int64)
        ranks = np.concatenate([[0], np.cumsum(marks)]).astype("<u4")
        levels.append({"chunks": (rest & 0xFF).astype(np.uint8).tobytes(),
                       "continues": bits.tobytes(), "ranks": ranks.tobytes()})
        rest = rest[more] >> 8
    return levels


def _rank(level: dict[str, bytes], i: int) -> int:
    """Marks before bit ``i`` of a level's bitmap."""
    block = i // RANK_BITS
    ranks = np.frombuffer(level["ranks"], "<u4", 1, 4 * block)
    bits = np.frombuffer(level["continues"], np.uint8)[block * RANK_BITS // 8 : (i + 7) // 8]
    inside = np.unpackbits(bits, bitorder="little")[: i - block * RANK_BITS]
    return int(ranks[0]) + int(inside.sum())


def token_range(levels: list[dict[str, bytes]], first: int, last: int) -> np.ndarray:
    """Ids ``first`` to ``last`` (exclusive). Reads only their own chunks."""
    ids = np.zeros(last - first, np.uint32)
    owners = np.arange(last - first)
    for depth, level in enumerate(levels):
        if not len(owners):
            break
        ids[owners] |= np.frombuffer(level["chunks"], np.uint8)[first:last].astype(np.uint32) << np.uint32(8 * depth)
        bits = np.frombuffer(level["continues"], np.uint8)[first // 8 : (last + 7) // 8]
        more = np.unpackbits(bits, bitorder="little")[first % 8 :][: last - first].astype(bool)
        owners, first = owners[more], _rank(level, first)
        last = first + len(owners)
    return ids


def write_tokens(docs: DataFrame, path: str, tokenizer: str,
                 id_col: str = "doc_id", text_col: str = "text",
                 shard_tokens: int = 1 << 20) -> None:
    """Encode every text, append the end id and write the ids as a token table.

    Documents follow each other in ascending id order (null ids first, rows with
    the same id by text); a null text is empty. ``tokenizer`` is the file of a
    tokenizer that drops white space. A shard is closed when it holds
    ``shard_tokens`` ids; a document is never divided. Other columns are ignored.
    An empty table writes no shard."""
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, number = TaskContext.get().partitionId(), 0, 0
        ids, ends, names, held = [], [], [], 0
        encoder = word_encoder(tokenizer)

        def closed() -> pa.RecordBatch:
            flat = np.concatenate(ids)
            row = {"part": part, "shard": number, "part_start": start, "n_tokens": held,
                   "doc_ids": names, "doc_ends": ends, "levels": pack(flat)}
            return pa.RecordBatch.from_pylist([row], SHARD)

        for batch in slices(batches, most=ENCODED_TOGETHER):
            own = batch.column(0).to_pylist()
            flat, at = encoder(batch.column(1))
            done = 0
            while done < len(own):
                to = int(np.searchsorted(at, at[done] + shard_tokens - held, "left"))
                to = min(max(to, done + 1), len(own))
                ids.append(flat[at[done] : at[to]])
                ends += (held + at[done + 1 : to + 1] - at[done]).tolist()
                names += own[done:to]
                held += int(at[to] - at[done])
                done = to
                if held >= shard_tokens:
                    yield closed()
                    start, number = start + held, number + 1
                    ids, ends, names, held = [], [], [], 0
        if names:
            yield closed()

    ordered = (docs.select(F.col(id_col).cast("long").alias("i"), F.col(text_col).alias("t"))
               .repartitionByRange("i").sortWithinPartitions("i", "t"))
    ordered.mapInArrow(shards, SHARD_SQL).write.parquet(path)


def read_shards(spark, path: str) -> DataFrame:
    """The table's shards with ``start``, the ids of all shards before them."""
    shards = spark.read.parquet(path)
    ahead = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("before")))
    # one row for each task that wrote the table
    return (shards.join(F.broadcast(parts), "part")
            .withColumn("start", F.col("before") + F.col("part_start")).drop("before"))


def read_tokens(spark, path: str, first: int, last: int) -> DataFrame:
    """The ids at the places ``first`` to ``last`` (exclusive) of the whole table: one row
    for each shard that holds some, with ``start``, the place of its first id returned, and
    ``token_ids``.

    Places outside the table hold nothing. Parquet unpacks the pages of the shards that are
    touched and skips the others; of those shards only the range's own chunks are decoded."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, n, levels in zip(*(c.to_pylist() for c in batch.columns)):
                ids = token_range(levels, max(first - start, 0), min(last - start, n))
                yield pa.RecordBatch.from_pydict({"start": [max(first, start)], "token_ids": [ids.astype(np.int64)]})

    shards = read_shards(spark, path)
    place = F.struct("part", "part_start")
    ends = shards.where((F.col("start") < last) & (F.col("start") + F.col("n_tokens") > first) & F.lit(first < last)).agg(
        F.min(place), F.max(place)).first()
    if ends[0] is None:
        return spark.createDataFrame([], "start long, token_ids array<long>")
    # plain comparisons with constants, which the scan can use to skip pages
    (low, low_start), (high, high_start) = ends
    part, start = F.col("part"), F.col("part_start")
    inside = (((part > low) | ((part == low) & (start >= low_start)))
              & ((part < high) | ((part == high) & (start <= high_start))))
    return shards.where(inside).select("start", "n_tokens", "levels").mapInArrow(cut, "start long, token_ids array<long>")


def document_digests(spark, path: str) -> DataFrame:
    """Decode a token table: per document its place, length and the CRC-32 of its
    ids as little-endian unsigned 32-bit integers."""
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                names, ends, levels, start = (c[row].as_py() for c in batch.columns)
                ids = token_range(levels, 0, ends[-1]).astype("<u4")
                starts = [0, *ends[:-1]]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": names, "start": [start + a for a in starts],
                    "n_tokens": [b - a for a, b in zip(starts, ends)],
                    "ids_crc32": [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]}, DOCUMENT)

    return read_shards(spark, path).select("doc_ids", "doc_ends", "levels", "start").mapInArrow(
        digests, "doc_id long, start long, n_tokens long, ids_crc32 long")
