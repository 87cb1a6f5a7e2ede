"""Clusters and near copies of vectors against plain numpy, and reordered texts against
plain Python."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from matchlake.llm import centroids, fill_middle, vector_links

NAN, INF = float("nan"), float("inf")


def test_hilbert_neighbours_are_one_step_apart():
    for axes, bits in ((2, 4), (3, 3), (5, 2)):
        points = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes), -1).reshape(-1, axes)
        rank = centroids.hilbert_rank(points, bits)
        assert sorted(rank) == list(range(len(points)))
        assert (np.abs(np.diff(points[rank.argsort()], axis=0)).sum(axis=1) == 1).all()


def plain_clusters(rows: list, clusters: int, rounds: int) -> list:
    usable = [(i, np.floor(256 * np.array(v, float)).astype(int)) for i, v in rows
              if v is not None and len(v) == 4 and None not in v and np.isfinite(v).all() and np.abs(v).max() < 2**19]
    x = np.array([v for _, v in usable])
    first = sorted(range(len(x)), key=lambda j: (hashlib.sha256(f"2:{usable[j][0]}".encode()).hexdigest(), *x[j]))
    c = x[first[:clusters]].copy()
    for turn in range(rounds + 1):
        apart = ((x[:, None] - c) ** 2).sum(axis=2)
        own = apart.argmin(axis=1)
        if turn < rounds:
            for k in set(own):
                c[k] = x[own == k].sum(axis=0) // (own == k).sum()
    distance = apart.min(axis=1)
    return sorted((i, k, d, distance[own == k].sum(), distance.sum(), c[k].tolist())
                  for (i, _), k, d in zip(usable, own, distance))


def test_clusters_match_plain_rounds(spark):
    rng = np.random.default_rng(3)
    spots = rng.normal(size=(6, 4)) * 4
    rows = [(i, (spots[i % 6] + rng.normal(size=4) * (0.1 + i % 3)).tolist()) for i in range(900)]
    rows += [(900 + i, [1.0, 2.0, 3.0, 4.0]) for i in range(700)]  # one place holds many rows
    rows += [(3, rows[3][1]), (3, [0.0] * 4), (2000, None), (2001, [1.0, 2.0]), (2002, [1.0, None, 0.0, 0.0]),
             (2003, [NAN, 0.0, 0.0, 0.0]), (2004, [0.0, -INF, 0.0, 0.0]), (2005, [1e300, 0.0, 0.0, 0.0]),
             (2006, [5e5, -5e5, 5e5, 0.0])]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, cluster string")
    found = centroids.cluster_vectors(table.repartition(5), 12, rounds=3, dims=4)
    assert sorted(map(tuple, found.collect())) == plain_clusters(rows, 12, 3)
    few = centroids.cluster_vectors(table.where("vec_id in (1, 2, 2000)"), 40, rounds=1, dims=4).collect()
    assert [r["distance"] for r in few] == [0, 0]
    assert centroids.cluster_vectors(table.where("vec_id = 2000"), 40, dims=4).collect() == []
    nameless = spark.createDataFrame([(None, [1.0] * 4), (None, [2.0] * 4)], "vec_id long, embedding array<float>")
    assert len(centroids.cluster_vectors(nameless, 2, rounds=0, dims=4).collect()) == 2


def plain_links(rows: list, similarity: float) -> dict:
    usable = [(i, np.array(v, float)) for i, v in rows
              if v is not None and len(v) == 6 and None not in v and np.isfinite(v).all() and np.any(v)]
    x = np.array([v / np.linalg.norm(v) for _, v in usable])
    near = x @ x.T >= similarity
    least = np.array([i for i, _ in usable])
    for _ in range(len(x)):
        least = np.where(near, least, least.max()).min(axis=1)
    found = {i: (0, i, True) for i, _ in rows}
    return found | {i: (int(n) - 1, int(c), bool(c == i)) for (i, _), n, c in zip(usable, near.sum(axis=1), least)}


@pytest.mark.parametrize("small_cells", [False, True])
def test_links_match_all_pairs(spark, monkeypatch, small_cells):
    if small_cells:  # many codes, and cells that are cut into parts
        monkeypatch.setattr(vector_links, "CELL_ROWS", 40)
    rng = np.random.default_rng(5)
    spots = rng.normal(size=(40, 6))
    rows = [(i, (spots[i % 40] + rng.normal(size=6) * 0.25).tolist()) for i in range(800)]
    # groups within and just around the width of a ball
    rows += [(1000 + i, (spots[0] + rng.normal(size=6) * w).tolist()) for w in (0.01, 0.2) for i in range(int(40 / w), int(40 / w) + 300)]
    rows += [(9000, None), (9001, [0.0] * 6), (9002, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (9003, [NAN] * 6), (9004, [INF] * 6),
             (9005, [1.0]), (9006, [])]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<double>, size int")
    found = vector_links.near_vectors(table.repartition(6)).collect()
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in found}
    want = plain_links(rows, 0.9)
    assert len(found) == len(rows)
    assert all(got[i][0] <= want[i][0] and got[i][1] >= want[i][1] for i in want)
    assert sum(n for n, _, _ in got.values()) >= 0.99 * sum(n for n, _, _ in want.values()) > 100_000
    assert sum(got[i][1:] == want[i][1:] for i in want) >= 0.99 * len(want)
    if not small_cells:  # one cell holds all rows
        assert got == want


def test_links_of_odd_tables(spark):
    schema = "vec_id long, embedding array<float>"
    assert vector_links.near_vectors(spark.createDataFrame([], schema)).collect() == []
    unusable = spark.createDataFrame([(4, None), (5, [0.0, 0.0]), (None, None)], schema)
    assert sorted((r["vec_id"] or 0, r["n_links"], r["component_id"], r["kept"]) for r in
                  vector_links.near_vectors(unusable).collect()) == [(0, 0, None, True), (4, 0, 4, True), (5, 0, 5, True)]
    copies = spark.createDataFrame([(7, [1e-30, 0.0]), (7, [1e30, 0.0]), (None, [2.0, 0.1]), (3, [0.0, 1.0])], schema)
    found = sorted((r["vec_id"] or 0, r["n_links"], r["component_id"], r["kept"]) for r in vector_links.near_vectors(copies).collect())
    assert found == [(0, 2, 7, False), (3, 0, 3, True), (7, 2, 7, False), (7, 2, 7, True)]  # one row stays


def plain_form(doc_id: int | None, text: str) -> tuple:
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_reordered_texts_match_and_can_be_restored(spark):
    rng = np.random.default_rng(1)
    letters = list("ab <>PSM\n.é漢😀\0")
    rows = [(i, "".join(rng.choice(letters, rng.integers(0, 60)))) for i in range(1500)]
    rows += [(None, "no name"), (None, None), (9000, None), (9001, ""), (9002, "one <M> mark"), (5, "same id"),
             (9003, "é漢😀x" * 700_000), (9004, "<" * 50)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n int").repartition(3)
    found = fill_middle.fill_in_middle(docs)
    text = found.withColumn("text", fill_middle.restored(found["output"], found["form"])).collect()
    order = lambda row: tuple((x is not None, x) for x in row)
    got = sorted(((r["doc_id"], r["text"], r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) for r in text), key=order)
    assert got == sorted(((i, t or "", *plain_form(i, t or "")) for i, t in rows), key=order)
    assert {r["form"] for r in text} == {"plain", "psm", "spm"}
    assert fill_middle.fill_in_middle(docs.where("doc_id < 0")).collect() == []
