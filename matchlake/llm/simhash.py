"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in few bits are found with a hierarchical index in Gray
order. Two fingerprints at most d bits apart agree in at least two of d + 2 bit
blocks, so every pair meets in a bucket that fixes the values of two blocks. Inside
a bucket the fingerprints are sorted by Gray rank, which brings similar bit patterns
together. Runs of neighbours form nodes, and runs of nodes form upper nodes. A node
keeps the bits that all its members share. A search goes down from the top, adds up
the differences in the shared bits that are new at each node, and leaves out the
whole group as soon as the sum exceeds d.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from matchlake.llm.arrow_text import slices, utf8
from matchlake.llm.components import connected_components
from matchlake.session import cut_lineage, fresh_path

#: Nodes under one upper node.
FANOUT = 4
#: Members of a bucket that one task searches against as many others.
BUCKET_PART = 50_000
#: Search paths followed at the same time.
FRONTIER = 1 << 18
HASH_SEED = 42

EDGE = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def simhash(text: bytes, shingle: int) -> int:
    """The 64-bit fingerprint of a text: words are runs without ASCII white space,
    A-Z count as a-z, and a bit is set when more than half of the shingles' XXH64
    values have it. Fewer words than a shingle are one shingle; none give 0."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        parts = [b" ".join(words)]
    else:
        parts = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    n = max(1, len(words) - shingle + 1)
    hashes = np.fromiter((xxh64_intdigest(p, HASH_SEED) for p in parts), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(counts * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int, id_col: str, text_col: str) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a long) of every row."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, at = utf8(batch.column(1))
            raw = data.tobytes()
            found = np.fromiter((simhash(raw[a:b], shingle) for a, b in zip(at, at[1:])),
                                np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("t")).mapInArrow(
        hashed, "doc_id long, fingerprint long")


def gray_rank(bits: Column) -> Column:
    """Place of a bit pattern in the sequence of Gray codes (as signed long)."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, shift))
    return bits


class GrayIndex:
    """A hierarchical index over several buckets, each sorted by Gray rank."""

    def __init__(self, bits: np.ndarray, bucket_starts: np.ndarray):
        self.bits = bits
        n = len(bits)
        starts = np.arange(n)
        shared, pattern = np.full(n, ~np.uint64(0)), bits
        #: Bottom up: first leaf of each node, shared-bit mask, their values.
        self.levels = [(starts, shared, pattern)]
        root = np.repeat(bucket_starts, np.diff([*bucket_starts, n]))
        width = 1
        while len(starts) > len(bucket_starts):
            width *= FANOUT
            heads = np.flatnonzero((starts - root[starts]) % width == 0)
            ones = np.bitwise_and.reduceat(pattern & shared, heads)
            zeros = np.bitwise_and.reduceat(~pattern & shared, heads)
            starts, shared, pattern = starts[heads], ones | zeros, ones
            self.levels.append((starts, shared, pattern))

    def links(self, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of positions in one bucket whose bits differ in at most ``most``
        places, each pair once, in portions."""
        n = len(self.bits)
        top = self.levels[-1][0]
        own = np.repeat(np.arange(len(top)), np.diff([*top, n]))
        stack = [(len(self.levels) - 1, np.arange(a, min(a + FRONTIER, n)), own[a : a + FRONTIER],
                  np.zeros(min(FRONTIER, n - a), np.uint8)) for a in range(0, n, FRONTIER)]
        while stack:
            level, query, node, apart = stack.pop()
            if level == 0:
                yield query, node
                continue
            starts, shared, _ = self.levels[level]
            below, below_shared, below_pattern = self.levels[level - 1]
            first = np.searchsorted(below, starts[node])
            ends = np.append(starts, n)[node + 1]
            count = np.searchsorted(below, ends) - first
            rows = np.repeat(np.arange(len(query)), count)
            child = first[rows] + np.arange(len(rows)) - (np.cumsum(count) - count)[rows]
            query, apart, known = query[rows], apart[rows], shared[node][rows]
            # a pair is met once: from its earlier member
            later = np.append(below, n)[child + 1] - 1 > query
            query, apart, child, known = query[later], apart[later], child[later], known[later]
            new = below_shared[child] & ~known
            apart = apart + np.bitwise_count((self.bits[query] ^ below_pattern[child]) & new)
            near = apart <= most
            query, child, apart = query[near], child[near], apart[near]
            for a in range(0, len(query), FRONTIER):
                part = slice(a, a + FRONTIER)
                stack.append((level - 1, query[part], child[part], apart[part]))


def merge_labels(labels: np.ndarray, u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Join the groups of u[i] and v[i]; a label is the first position of its group."""
    while True:
        a, b = labels[u], labels[v]
        apart = a != b
        if not apart.any():
            return labels
        u, v, a, b = u[apart], v[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (up := labels[labels]).tobytes() != labels.tobytes():
            labels = up


def near_links(prints: DataFrame, most: int) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``fingerprint`` values at most
    ``most`` bits apart (a spanning forest of each bucket's links, not all pairs)."""
    edges = np.linspace(0, 64, most + 3).round().astype(int)
    blocks = [((1 << int(b - a)) - 1) << int(a) for a, b in zip(edges, edges[1:])]
    bits = F.col("fingerprint")

    def signed(mask: int) -> int:
        return mask - (1 << 64) if mask >> 63 else mask

    keys = F.array(*(F.struct(F.lit(i).alias("pair"), bits.bitwiseAND(F.lit(signed(p | q))).alias("fixed"))
                     for i, (p, q) in enumerate(combinations(blocks, 2))))
    members = prints.select(bits, F.explode(keys).alias("bucket")).select("fingerprint", "bucket.*")
    # A bucket with more members than one task should search is cut into parts, and
    # every two of its parts are searched together.
    parts = F.ceil(F.col("n") / BUCKET_PART).cast("int")
    large = (members.groupBy("pair", "fixed").agg(F.count("*").alias("n")).where(F.col("n") > BUCKET_PART)
             .select("pair", "fixed", parts.alias("parts")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    with_others = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                              lambda o: F.struct(F.least(o, own).alias("p"), F.greatest(o, own).alias("q")))
    members = (members.join(large, ["pair", "fixed"], "left").fillna(1, ["parts"])
               .select("fingerprint", "pair", "fixed", F.explode(with_others).alias("parts"))
               .select("fingerprint", F.xxhash64("pair", "fixed", "parts").alias("bucket")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64), np.zeros(0, np.int64)]

        def linked(bucket: np.ndarray, found: np.ndarray) -> pa.RecordBatch:
            starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(bucket) else bucket
            sizes = np.diff([*starts, len(bucket)])
            kept = np.repeat(sizes > 1, sizes)
            sizes = sizes[sizes > 1]
            found = found[kept]
            labels = np.arange(len(found))
            if len(found):
                for u, v in GrayIndex(found.view(np.uint64), np.cumsum(sizes) - sizes).links(most):
                    labels = merge_labels(labels, u, v)
            moved = np.flatnonzero(labels != np.arange(len(labels)))
            return pa.RecordBatch.from_arrays([pa.array(found[moved]), pa.array(found[labels[moved]])],
                                              schema=EDGE)

        for batch in batches:
            bucket, found = (np.concatenate([old, new.to_numpy()]) for old, new in zip(held, batch.columns))
            if not len(bucket):
                continue
            done = int(np.searchsorted(bucket, bucket[-1]))  # the last bucket may go on
            held = [bucket[done:], found[done:]]
            yield linked(bucket[:done], found[:done])
        yield linked(*held)

    return (members.repartition("bucket").sortWithinPartitions("bucket", gray_rank(bits))
            .select("bucket", "fingerprint").mapInArrow(search, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = 3, most_bits: int = 3,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id that can be reached over fingerprints at most
    ``most_bits`` bits apart.

    A null or empty text has fingerprint 0, which is linked like any other. Rows
    that repeat an id are kept; a null id never names a component, and a component
    without any id has a null one. Other columns are ignored; an empty table gives
    no rows."""
    prints = cut_lineage(fingerprints(docs, shingle, id_col, text_col))
    distinct = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(near_links(distinct, most_bits))
    rooted = (distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
              .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    # saved first, so that Spark can split the join of a very large group
    names = cut_lineage(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")))
    named = rooted.join(names, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, most_bits: int = 3,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The first row of each group of near copies: the one with the smallest id, rows
    without an id last. Rows are told apart by a number, so equal rows and repeated ids
    leave one row of each group too. The numbered rows are written to the shared folder."""
    path = fresh_path(docs.sparkSession, "numbered_documents")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    found = cut_lineage(near_duplicates(rows, shingle, most_bits, "_row", text_col)
                        .select(F.col("doc_id").alias("_row"), "component_id"))
    order = F.struct(F.col("_id").isNull().alias("last"), "_id", "_row")
    first = (found.join(rows.select("_row", F.col(id_col).alias("_id")), "_row")
             .groupBy("component_id").agg(F.min(order).alias("first")).select("first._row"))
    gone = found.select("_row").join(first, "_row", "left_anti")
    return rows.join(gone, "_row", "left_anti").select(*docs.columns)
