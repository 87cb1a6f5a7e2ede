"""Exact k-means over vectors of integers, with zone maps along a space-filling curve.

Vectors are sorted along a Hilbert curve through the space that the first centroids span,
and neighbours are stored together as blocks, each with the smallest and greatest value of
every component. From this box follow the least and the greatest distance that any vector
of the block can have to a centroid. Centroids whose least distance exceeds another one's
greatest can't be the nearest of any vector in the block, so only the others are compared
with its vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from matchlake.session import cut_lineage, fresh_path

#: Vectors of a block.
BLOCK_ROWS = 512
#: Axes of the curve and bits of each: 56 bits of a long.
CURVE_AXES, CURVE_BITS = 8, 7
#: Components are multiplied by this and rounded down.
SCALE = 256
#: Greater integers are refused, since a squared distance must fit a long.
MOST = 1 << 27


def integers(vectors: pa.Array, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the usable vectors of a list column, and their integers."""
    sizes = pc.fill_null(pc.list_value_length(vectors), -1).to_numpy(zero_copy_only=False)
    at = np.flatnonzero(sizes == dims)
    values = pc.list_flatten(vectors.take(pa.array(at))).cast(pa.float64())
    found = values.to_numpy(zero_copy_only=False).reshape(len(at), dims)  # a null is nan
    with np.errstate(over="ignore"):
        found = np.floor(found * SCALE)
    fits = (np.abs(found) < MOST).all(axis=1)
    return at[fits], found[fits].astype(np.int64)


def hilbert_rank(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of points with whole coordinates below 2**bits."""
    x = points.T.astype(np.int64).copy()
    axes = len(x)
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        for i in range(axes):
            high = (x[i] & q) > 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(high, q - 1, swap)
            x[i] ^= swap
    for i in range(1, axes):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        flip ^= np.where(x[-1] & q, q - 1, 0)
    x ^= flip
    rank = np.zeros_like(x[0])
    for bit, axis in product(range(bits - 1, -1, -1), range(axes)):
        rank = rank << 1 | (x[axis] >> bit & 1)
    return rank


class Curve:
    """The Hilbert curve through the main directions of some centroids."""

    def __init__(self, centroids: np.ndarray):
        self.middle = centroids.mean(axis=0)
        _, _, axes = np.linalg.svd(centroids - self.middle, full_matrices=False)
        self.axes = axes[:CURVE_AXES].T
        placed = (centroids - self.middle) @ self.axes
        self.low, self.width = placed.min(axis=0), np.maximum(np.ptp(placed, axis=0), 1)

    def rank(self, vectors: np.ndarray) -> np.ndarray:
        placed = ((vectors - self.middle) @ self.axes - self.low) / self.width
        cells = 1 << CURVE_BITS
        return hilbert_rank(np.clip(placed * cells, 0, cells - 1).astype(np.int64), CURVE_BITS)


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that may be the nearest of a vector inside the box."""
    nearest = np.maximum(np.maximum(low - centroids, centroids - high), 0)
    farthest = np.maximum(np.abs(centroids - low), np.abs(centroids - high))
    return np.flatnonzero((nearest**2).sum(axis=1) <= (farthest**2).sum(axis=1).min())


def assign(block: np.ndarray, low: np.ndarray, high: np.ndarray,
           centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of each vector (ties: the smaller number) and the squared distance."""
    chosen = candidates(low, high, centroids)
    near = centroids[chosen]
    peak = max(np.abs(near).max(), np.abs(low).max(), np.abs(high).max())
    # floating-point numbers hold these products exactly up to 2**53, and multiply faster
    kind = np.float64 if 4 * block.shape[1] * int(peak) ** 2 < 1 << 53 else np.int64
    x, c = block.astype(kind), near.astype(kind)
    apart = (x * x).sum(axis=1)[:, None] - 2 * (x @ c.T) + (c * c).sum(axis=1)
    best = apart.argmin(axis=1)
    return chosen[best], apart[np.arange(len(x)), best].astype(np.int64)


def first_centroids(vectors: DataFrame, clusters: int, dims: int, id_col: str, vector_col: str) -> np.ndarray:
    """The usable vectors with the smallest hashes of their ids, one row each."""
    def usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, found = integers(batch.column(1), dims)
            ranks = np.array([hashlib.sha256(f"2:{i}".encode()).hexdigest() if i is not None else "~"
                              for i in batch.column(0).take(pa.array(at)).to_pylist()], object)
            if len(ranks) > clusters:  # no greater one of this batch can be among the first
                first = ranks <= np.sort(ranks)[clusters - 1]
                ranks, found = ranks[first], found[first]
            yield pa.RecordBatch.from_arrays([pa.array(ranks, pa.string()), pa.array(found.tolist(), pa.list_(pa.int64()))],
                                             ["rank", "v"])

    found = (vectors.select(id_col, vector_col).mapInArrow(usable, "rank string, v array<long>")
             .orderBy("rank", "v").limit(clusters).collect())
    return np.array([r["v"] for r in found], np.int64).reshape(-1, dims)


def write_blocks(vectors: DataFrame, curve: Curve, dims: int, id_col: str, vector_col: str) -> DataFrame:
    """Blocks of neighbours on the curve: ``ids``, the ``vectors`` as bytes, ``low`` and
    ``high``. They are written to the shared folder, since every round reads them."""
    id_type = vectors.schema[id_col].dataType.simpleString()

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, found = integers(batch.column(1), dims)
            packed = pa.array([v.tobytes() for v in found.astype(np.int32)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at)), packed,
                                              pa.array(curve.rank(found), pa.int64())], ["id", "v", "place"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                rows = batch.slice(start, BLOCK_ROWS)
                data = b"".join(rows.column(1).to_pylist())
                found = np.frombuffer(data, np.int32).reshape(-1, dims)
                low, high = found.min(axis=0), found.max(axis=0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([rows.column(0).to_pylist()], pa.list_(rows.column(0).type)),
                     pa.array([data], pa.binary()), pa.array([low.tobytes()]), pa.array([high.tobytes()])],
                    ["ids", "vectors", "low", "high"])

    path = fresh_path(vectors.sparkSession, "vector_blocks")
    # the row number splits places that very many equal vectors share
    (vectors.select(id_col, vector_col).mapInArrow(ranked, f"id {id_type}, v binary, place long")
     .withColumn("row", F.monotonically_increasing_id()).repartitionByRange("place", "row")
     .sortWithinPartitions("place", "row").select("id", "v")
     .mapInArrow(blocks, f"ids array<{id_type}>, vectors binary, low binary, high binary").write.parquet(path))
    return vectors.sparkSession.read.parquet(path)


def unpack(batch: pa.RecordBatch, dims: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, vectors and box of every block."""
    for i in range(len(batch)):
        data, low, high = (np.frombuffer(batch.column(c)[i].as_py(), np.int32).astype(np.int64) for c in (1, 2, 3))
        yield batch.column(0)[i].values, data.reshape(-1, dims), low, high


def moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: each the rounded-down mean of its vectors."""
    k, dims = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # the last column counts the vectors
        total = np.zeros((k, dims + 1), np.int64)
        for batch in batches:
            for _, found, low, high in unpack(batch, dims):
                cluster, _ = assign(found, low, high, centroids)
                order = np.argsort(cluster, kind="stable")
                heads = np.flatnonzero(np.diff(cluster[order], prepend=-1))
                counted = np.column_stack([found[order], np.ones(len(found), np.int64)])
                total[cluster[order][heads]] += np.add.reduceat(counted, heads)
        cluster, column = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(column), pa.array(total[cluster, column])],
                                         ["cluster", "column", "total"])

    # at most one row per cluster and component
    found = (blocks.mapInArrow(sums, "cluster long, column long, total long").groupBy("cluster", "column")
             .agg(F.sum("total").alias("total")).collect())
    total = np.zeros((k, dims + 1), np.int64)
    for r in found:
        total[r["cluster"], r["column"]] = r["total"]
    count = total[:, dims:]
    return np.where(count > 0, total[:, :dims] // np.maximum(count, 1), centroids)


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, dims: int = 64,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per usable vector: ``vec_id``, its ``cluster``, the squared ``distance`` to
    the centroid, ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and
    over all) and ``centroid``, the final centroid's integers.

    Components are turned into integers (times 256, rounded down), and all further steps
    are exact, so the result doesn't depend on how the rows are partitioned. The first
    centroids are the vectors whose ids have the smallest hashes; fewer vectors than
    ``clusters`` make fewer clusters. A centroid without vectors stays where it is.

    Vectors that are null, have another length than ``dims`` or hold a null, a number that
    isn't finite or one of 2**19 or more are left out. Rows that repeat an id are all
    counted; rows without an id become first centroids last. Other columns are ignored; an
    empty table gives no rows."""
    spark = vectors.sparkSession
    id_type = vectors.schema[id_col].dataType.simpleString()
    centroids = first_centroids(vectors, clusters, dims, id_col, vector_col)
    if not len(centroids):
        return spark.createDataFrame([], f"vec_id {id_type}, cluster int, distance long, cluster_inertia long, "
                                         "inertia long, centroid array<long>")
    blocks = write_blocks(vectors, Curve(centroids), dims, id_col, vector_col)
    for _ in range(rounds):
        centroids = moved(blocks, centroids)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, found, low, high in unpack(batch, dims):
                cluster, distance = assign(found, low, high, centroids)
                yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance)],
                                                 ["vec_id", "cluster", "distance"])

    rows = cut_lineage(blocks.mapInArrow(assigned, f"vec_id {id_type}, cluster int, distance long"))
    inertia = {r["cluster"]: r["total"] for r in rows.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    total = sum(inertia.values())
    # one row per cluster
    ends = spark.createDataFrame([(c, i, total, centroids[c].tolist()) for c, i in inertia.items()],
                                 "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return rows.join(F.broadcast(ends), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
