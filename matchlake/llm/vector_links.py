"""Near-duplicate vectors by cosine, found with an inverted multi-index.

Each vector is cut into halves, and each half has a codebook of its own. The two codes
name a cell of a product grid, in which every vector has one home. A search walks both
lists of codes together from the nearest on, and so meets the cells in the order of their
distance. It stops where the home of a partner that is just similar enough, in a random
direction, would have been met with the wanted recall. Partners are then compared exactly.

Very large groups of near copies are never compared pair by pair. Vectors within half the
angle limit of one of them form a ball, and all of them are linked. A ball travels as its
centre, radius and size: two balls whose angles leave no doubt are linked, or kept apart,
as a whole. Only for balls at the border are the members compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from matchlake.llm.components import connected_components
from matchlake.llm.simhash import merge_labels
from matchlake.session import cut_lineage, fresh_path

#: Neighbouring rows among which balls are formed.
BALL_ROWS = 2048
#: Home rows that an average cell should have, and that one task compares at most.
CELL_ROWS = 8192
#: Rows compared with a cell's home rows at a time.
QUERY_ROWS = 256
#: Vectors from which the codebooks are learned, and vectors behind each code at least.
SAMPLE_ROWS, ROWS_PER_CODE = 16_000, 16
#: Angles closer than this to a limit are decided by comparing the members.
DOUBT = 1e-6


def matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors of a list column without nulls, in double precision."""
    if not len(column):
        return np.zeros((0, 0))
    found = pc.list_flatten(column).to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    found = found / np.abs(found).max(axis=1, keepdims=True)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def balls(x: np.ndarray, similarity: float) -> np.ndarray:
    """For each unit vector the position of its ball's first member. All members lie within
    half the angle limit of one of them."""
    own, free = np.arange(len(x)), np.ones(len(x), bool)
    near = x @ x.T >= np.cos(np.arccos(similarity) / 2) + 1e-12
    for i in np.flatnonzero(near.sum(axis=1) > 1):
        if free[i]:
            members = np.flatnonzero(near[i] & free)
            own[members], free[members] = members[0], False
    return own


def write_members(vectors: DataFrame, dims: int, similarity: float, id_col: str, vector_col: str) -> DataFrame:
    """All rows with a number, their vector (null when it can't be compared) and their
    ball. A ball's first row also has its ``centre``, ``radius`` and ``size``."""
    kind = vectors.schema[vector_col].dataType.elementType.simpleString()
    kind = kind if kind == "float" else "double"
    v = F.col("v")
    usable = ((F.size(v) == dims) & F.forall(v, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
              & F.exists(v, lambda x: x != 0))
    rows = (vectors.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                           F.col(vector_col).cast(f"array<{kind}>").alias("v"))
            .withColumn("v", F.when(usable, v)))

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BALL_ROWS):
                part = batch.slice(start, BALL_ROWS)
                valid = part.column(2).is_valid().to_numpy(zero_copy_only=False)
                rows, list_type = part.column(0).to_numpy(), part.column(2).type
                x = matrix(part.column(2).filter(pa.array(valid)))
                own = balls(x, similarity)
                size = np.bincount(own, minlength=len(x))
                radius, centres = np.zeros(len(x)), np.full(len(x), None, object)
                for first in np.flatnonzero(size > 1):
                    members = x[own == first]
                    centre = pa.array([members.sum(axis=0).tolist()], list_type)
                    centres[first] = centre[0].as_py()
                    radius[first] = np.arccos(np.clip(members @ matrix(centre)[0], -1, 1)).max() + DOUBT / 4

                def spread(values: np.ndarray, kind: pa.DataType, shown: np.ndarray | bool = True) -> pa.Array:
                    column, missing = np.zeros(len(part), values.dtype), ~valid
                    column[valid], missing[valid] = values, ~(shown & np.ones(len(x), bool))
                    return pa.array(column, kind, mask=missing)

                yield pa.RecordBatch.from_arrays(
                    [*part.columns, spread(rows[valid][own], pa.int64()), spread(centres, list_type, size > 1),
                     spread(radius, pa.float64(), size > 0), spread(size, pa.int64(), size > 0)],
                    ["row", "id", "v", "ball", "centre", "radius", "size"])

    path = fresh_path(vectors.sparkSession, "vector_balls")
    schema = (f"row long, id {rows.schema['id'].dataType.simpleString()}, v array<{kind}>, ball long, "
              f"centre array<{kind}>, radius double, size long")
    rows.mapInArrow(grouped, schema).write.parquet(path)
    return vectors.sparkSession.read.parquet(path)


def codebook(x: np.ndarray, codes: int, rng: np.random.Generator, rounds: int = 10) -> np.ndarray:
    """Centres of the rows of ``x`` by k-means."""
    centres = x[rng.choice(len(x), codes, replace=False)].copy()
    for _ in range(rounds):
        own = apart(x, centres).argmin(axis=1)
        count = np.bincount(own, minlength=codes)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, x)
        centres[count > 0] = sums[count > 0] / count[count > 0, None]
    return centres


def apart(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances, but for a summand that all centres share."""
    return (centres**2).sum(axis=1) - 2 * x @ centres.T


@dataclass
class MultiIndex:
    """The product grid of two codebooks. ``reach`` is how much farther than its home a
    vector visits cells, as a sum of squared distances in both halves."""

    left: np.ndarray
    right: np.ndarray
    reach: float = 0.0

    @classmethod
    def fit(cls, x: np.ndarray, codes: int, similarity: float, recall: float) -> MultiIndex:
        rng, half = np.random.default_rng(7), x.shape[1] // 2
        index = cls(codebook(x[:, :half], codes, rng), codebook(x[:, half:], codes, rng))
        # partners that are only just similar enough, in random directions
        aside = rng.normal(size=x.shape)
        aside -= (aside * x).sum(axis=1, keepdims=True) * x
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-300)
        home = index.home(similarity * x + np.sqrt(1 - similarity**2) * aside)
        extra = index.extra(x)
        rows = np.arange(len(x))
        met = extra[0][rows, home // codes] + extra[1][rows, home % codes]
        index.reach = float(np.quantile(met, recall, method="higher"))
        return index

    def extra(self, x: np.ndarray) -> list[np.ndarray]:
        """How much farther than the nearest each code is, in both halves."""
        half = self.left.shape[1]
        found = [apart(x[:, :half], self.left), apart(x[:, half:], self.right)]
        return [d - d.min(axis=1, keepdims=True) for d in found]

    def home(self, x: np.ndarray) -> np.ndarray:
        left, right = self.extra(x)
        return left.argmin(axis=1) * len(self.right) + right.argmin(axis=1)

    def visits(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cells of all visits within reach. Both lists of codes are sorted by
        distance; for each next code of the left, the right ones are taken from the nearest
        on, as long as the sum allows."""
        left, right = self.extra(x)
        order = [d.argsort(axis=1, kind="stable") for d in (left, right)]
        left, right = (np.take_along_axis(d, o, axis=1) for d, o in zip((left, right), order))
        found = []
        for step in range(left.shape[1]):
            active = np.flatnonzero(left[:, step] <= self.reach)
            if not len(active):
                break
            query, near = np.nonzero(right[active] <= self.reach - left[active, step, None])
            query = active[query]
            found.append((query, order[0][query, step] * len(self.right) + order[1][query, near]))
        return tuple(np.concatenate(part) for part in zip(*found))


FOUND = pa.schema([("ball", pa.int64()), ("other", pa.int64()), ("links", pa.int64())])


class Cell:
    """The home rows of one cell (or of one part of a large one), compared with visitors."""

    def __init__(self, similarity: float):
        self.similarity, self.limit = similarity, np.arccos(similarity)
        self.x = None

    def open(self, ball: np.ndarray, x: np.ndarray, radius: np.ndarray, size: np.ndarray) -> None:
        self.ball, self.x, self.radius, self.size = ball, x, radius, size
        self.links, self.labels = np.zeros(len(ball), np.int64), np.arange(len(ball))

    def compare(self, ball: np.ndarray, x: np.ndarray, radius: np.ndarray, size: np.ndarray,
                first: int | None = None) -> Iterator[pa.RecordBatch]:
        """Links and doubtful pairs of some rows with the home rows. With ``first``, they are
        home rows themselves, from that position on, and meet only later ones."""
        cosine = x @ self.x.T
        widest = self.limit + (radius.max(initial=0) + self.radius.max(initial=0)) + DOUBT
        near = cosine >= np.cos(min(widest, np.pi)) - 1e-12
        if first is not None:
            near &= np.arange(len(self.ball)) > np.arange(first, first + len(ball))[:, None]
        q, h = np.nonzero(near)
        cosine, spread = cosine[q, h], radius[q] + self.radius[h]
        angle = np.arccos(np.clip(cosine, -1, 1))
        linked = np.where(spread == 0, cosine >= self.similarity, angle + spread <= self.limit - DOUBT)
        doubtful = ~linked & (spread > 0) & (angle - spread <= self.limit + DOUBT)
        yield self.batch(ball[q[doubtful]], self.ball[h[doubtful]], None)
        q, h = q[linked], h[linked]
        if not len(q):
            return
        links = np.bincount(q, self.size[h], len(ball)).astype(np.int64)
        self.links += np.bincount(h, size[q], len(self.ball)).astype(np.int64)
        heads = np.flatnonzero(np.diff(q, prepend=-1))
        anchor = np.repeat(h[heads], np.diff([*heads, len(q)]))
        self.labels = merge_labels(self.labels, anchor, h)
        yield self.batch(ball[q[heads]], self.ball[h[heads]], links[q[heads]])

    def close(self) -> Iterator[pa.RecordBatch]:
        """What the home rows have gathered."""
        at = np.flatnonzero((self.links > 0) | (self.labels != np.arange(len(self.labels))))
        yield self.batch(self.ball[at], self.ball[self.labels[at]], self.links[at])

    @staticmethod
    def batch(ball: np.ndarray, other: np.ndarray, links: np.ndarray | None) -> pa.RecordBatch:
        links = pa.nulls(len(ball), pa.int64()) if links is None else pa.array(links)
        return pa.RecordBatch.from_arrays([pa.array(ball), pa.array(other), links], schema=FOUND)


def search(heads: DataFrame, index: MultiIndex, similarity: float) -> DataFrame:
    """Compare all balls through the index. Returns ``ball, other, links``: a link between
    the two and how many vectors outside the ball its members are linked with, or null
    ``links`` when the members of both must be compared."""
    kind = heads.schema["v"].dataType.simpleString()

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BALL_ROWS):
                part = batch.slice(start, BALL_ROWS)
                x = matrix(part.column(1))
                home = index.home(x)
                query, cell = index.visits(x)
                # of two cells that meet, the rows of the lower one travel
                kept = cell > home[query]
                query, cell = np.append(np.arange(len(x)), query[kept]), np.append(home, cell[kept])
                visitor = np.arange(len(query)) >= len(x)
                rows = part.take(pa.array(query))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(cell), pa.array(visitor)],
                                                 ["ball", "v", "radius", "size", "cell", "visitor"])

    rows = heads.mapInArrow(placed, f"ball long, v {kind}, radius double, size long, cell long, visitor boolean")
    # A cell with more home rows than one task should compare is cut into parts. A home row
    # also visits the parts before its own, a visitor visits all.
    homes = heads.select("ball", "v", "radius", "size").mapInArrow(
        lambda batches: (pa.RecordBatch.from_arrays([pa.array(index.home(matrix(b.column(1))))], ["cell"])
                         for b in batches if len(b)), "cell long")
    large = cut_lineage(homes.groupBy("cell").agg(F.ceil(F.count("*") / CELL_ROWS).cast("int").alias("parts"))
                        .where("parts > 1"))
    own = F.pmod(F.xxhash64("ball"), F.col("parts")).cast("int")
    rows = (rows.join(large, "cell", "left").fillna(1, ["parts"])
            .withColumn("own", F.when(F.col("visitor"), F.col("parts") - 1).otherwise(own))
            .withColumn("part", F.explode(F.sequence(F.lit(0), "own")))
            .withColumn("visitor", F.col("visitor") | (F.col("part") < F.col("own"))))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, now, homes = Cell(similarity), None, []

        def opened() -> Iterator[pa.RecordBatch]:
            columns = [np.concatenate(c) for c in zip(*homes)]
            homes.clear()
            cell.open(*columns)
            for a in range(0, len(columns[0]), QUERY_ROWS):
                yield from cell.compare(*(c[a : a + QUERY_ROWS] for c in columns), first=a)

        for batch in batches:
            place = np.column_stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (4, 5, 6)])
            starts = np.flatnonzero(np.append(True, (place[1:] != place[:-1]).any(axis=1))) if len(place) else []
            for a, b in zip(starts, [*starts[1:], len(place)]):
                key, visitor = tuple(place[a, :2]), place[a, 2]
                if key != now:
                    if homes:
                        yield from opened()
                    if now is not None and cell.x is not None:
                        yield from cell.close()
                    now, cell.x = key, None
                for start in range(a, b, QUERY_ROWS):
                    part = batch.slice(start, min(QUERY_ROWS, b - start))
                    columns = (part.column(0).to_numpy(), matrix(part.column(1)), part.column(2).to_numpy(), part.column(3).to_numpy())
                    if not visitor:
                        homes.append(columns)
                        continue
                    if homes:
                        yield from opened()
                    if cell.x is not None:  # else nobody is at home
                        yield from cell.compare(*columns)
        if homes:
            yield from opened()
        if cell.x is not None:
            yield from cell.close()

    return (rows.select("ball", "v", "radius", "size", "cell", "part", "visitor").repartition("cell", "part")
            .sortWithinPartitions("cell", "part", "visitor").mapInArrow(compared, "ball long, other long, links long"))


def compare_members(pairs: DataFrame, members: DataFrame, similarity: float) -> DataFrame:
    """Compare the members of doubtful pairs of balls (at most ``BALL_ROWS`` each). Returns
    per pair and member with a link ``row``, ``links``, and the two balls ``a`` and ``b``."""
    sides = pairs.select(F.col("ball").alias("a"), F.col("other").alias("b"), F.explode(F.array("ball", "other")).alias("ball"))
    rows = sides.join(members.select("ball", "row", "v"), "ball").select("a", "b", "ball", "row", "v")

    def compared(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        rows, x = table["row"].to_numpy(), matrix(table["v"].combine_chunks())
        left = table["ball"].to_numpy() == table["a"].to_numpy()
        near = x[left] @ x[~left].T >= similarity
        links = np.concatenate([near.sum(axis=1), near.sum(axis=0)])
        rows = np.concatenate([rows[left], rows[~left]])[links > 0]
        ends = [pa.array(np.full(len(rows), table[side][0].as_py())) for side in ("a", "b")]
        return pa.table([pa.array(rows), pa.array(links[links > 0]), *ends], ["row", "links", "a", "b"])

    return rows.groupBy("a", "b").applyInArrow(compared, "row long, links long, a long, b long")


def near_vectors(vectors: DataFrame, similarity: float = 0.9, recall: float = 0.99,
                 id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links`` (other vectors with at least this cosine),
    ``component_id`` (the smallest id that can be reached over links) and ``kept``, true for
    one row of each component, that with the smallest id.

    No pair below ``similarity`` is linked. ``recall`` is the share of pairs found among
    those at exactly that cosine; closer pairs are missed less often. The codebooks are
    learned from up to ``SAMPLE_ROWS`` vectors; all vectors are indexed.

    Vectors that are null, all zero, hold a null or a number that isn't finite, or have
    another length than most link with nothing and are their own component. Rows that repeat
    an id are vectors of their own. A null id comes after all others and names a component
    only if no member has an id. Other columns are ignored; an empty table gives no rows."""
    length = F.size(vector_col).alias("dims")
    common = vectors.where(F.size(vector_col) > 0).groupBy(length).count().orderBy(F.desc("count"), "dims").first()
    members = write_members(vectors, common["dims"] if common else 0, similarity, id_col, vector_col)
    heads = members.where("radius is not null").select("ball", F.coalesce("centre", "v").alias("v"), "radius", "size")

    n = heads.count()
    links = members.sparkSession.createDataFrame([], "ball long, other long, links long")
    if n:
        share = int(min(1.0, SAMPLE_ROWS / n) * (1 << 30))
        sample = heads.where(F.pmod(F.xxhash64("ball"), F.lit(1 << 30)) < share).limit(2 * SAMPLE_ROWS).select("v").toArrow()
        x = matrix(sample["v"].combine_chunks()) if len(sample) else matrix(heads.limit(1).toArrow()["v"].combine_chunks())
        codes = max(1, min(int(np.ceil(np.sqrt(n / CELL_ROWS))), len(x) // ROWS_PER_CODE))
        links = cut_lineage(search(heads, MultiIndex.fit(x, codes, similarity, recall), similarity))
    close = cut_lineage(compare_members(links.where("links is null"), members, similarity))

    edges = links.where("links is not null").select(F.col("ball").alias("a"), F.col("other").alias("b"))
    roots = connected_components(edges.unionAll(close.select("a", "b")))
    order = F.struct(F.col("id").isNull().alias("last"), "id", "row")
    inside = (members.where("ball is not null").groupBy("ball").agg(F.min(order).alias("first"), F.count("*").alias("size"))
              .join(roots.withColumnRenamed("node", "ball"), "ball", "left")
              .withColumn("root", F.coalesce("root", "ball")))
    inside = cut_lineage(inside.join(links.groupBy("ball").agg(F.sum("links").alias("outside")), "ball", "left"))
    # saved first, so that Spark can split the join of a very large component
    firsts = cut_lineage(inside.groupBy("root").agg(F.min("first").alias("first")))
    named = inside.drop("first").join(firsts, "root").select(
        "ball", (F.col("size") - 1 + F.coalesce("outside", F.lit(0))).alias("whole"), "first")
    single = close.groupBy("row").agg(F.sum("links").alias("links"))
    return (members.select("row", "id", "ball").join(named, "ball", "left").join(single, "row", "left")
            .select(F.col("id").alias("vec_id"),
                    (F.coalesce("whole", F.lit(0)) + F.coalesce("links", F.lit(0))).alias("n_links"),
                    F.when(F.col("first").isNull(), F.col("id")).otherwise(F.col("first.id")).alias("component_id"),
                    F.coalesce(F.col("first.row") == F.col("row"), F.lit(True)).alias("kept")))
