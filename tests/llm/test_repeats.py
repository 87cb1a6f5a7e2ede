"""Repeated strings and chunks against plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np

from matchlake.llm import chunk_dedup, suffix_dedup


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdeéfgß", k=rng.randint(1, 8))) for _ in range(n))


def documents(rng: random.Random) -> list[tuple[int | None, str | None]]:
    """Made-up texts with shared passages, copies, periodic text and odd rows."""
    shared = [words(rng, n) for n in (70, 90, 120, 300)]
    rows: list[tuple[int | None, str | None]] = []
    for i in range(60):
        parts = [words(rng, rng.randint(0, 200))]
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(shared)
            a = rng.randint(0, 60)
            parts += [passage[a : len(passage) - rng.randint(0, 60)], words(rng, rng.randint(0, 60))]
        rows.append((i, rng.choice(["", " ", "\n"]).join(parts)))
    rows += [(60, rows[3][1]), (61, rows[3][1][:500] + "x" + rows[3][1][501:]), (62, None), (63, ""),
             (64, "ab" * 500), (65, "a" * 400), (66, "a" * 399), (67, "é" * 200), (68, words(rng, 5000)),
             (None, "ab" * 300), (None, None), (5, words(rng, 100)), (70, rows[5][1]), (70, rows[5][1])]
    return rows


def removed(texts: list[str | None], length: int) -> list[tuple]:
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if count[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(d, gone) if not g)
        spans = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out.append((len(d), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


def test_removed_bytes_match_a_count_of_all_strings(spark):
    for seed, length in ((1, 400), (2, 257), (3, 150)):
        rows = documents(random.Random(seed))
        docs = spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id long, text string, n_bytes int")
        want = Counter((i, *r) for (i, _), r in zip(rows, removed([t for _, t in rows], length)))
        got = Counter(map(tuple, suffix_dedup.removal_report(docs.repartition(5), length).collect()))
        assert got == want


def test_neighbouring_strings_share_anchors_at_every_length():
    data = np.random.default_rng(4).integers(97, 123, 20_000).astype(np.uint8)
    for length in (2, 3, 127, 128, 129, 250, 256, 257, 400, 512, 513):
        found = suffix_dedup.stretches(data, np.array([0, len(data)]), length)
        assert found.count.sum() == len(data) - length + 1
        assert len(found.first) <= 12 * len(data) / length


def test_texts_lose_their_repeats_and_keep_other_columns(spark):
    passage = words(random.Random(5), 200)
    docs = spark.createDataFrame([(1, "one " + passage, "x"), (2, passage + " two", None), (3, "three", "y")],
                                 "doc_id long, text string, spans string")
    got = {r["doc_id"]: (r["text"], r["spans"]) for r in suffix_dedup.remove_repeats(docs).collect()}
    assert got == {1: ("one ", "x"), 2: (" two", None), 3: ("three", "y")}
    assert suffix_dedup.remove_repeats(docs.where("doc_id > 9")).collect() == []


def test_chunks_find_later_copies_of_long_passages(spark):
    rng = random.Random(8)
    passage = words(rng, 80)
    rows = [(i, words(rng, 150)) for i in range(20)]
    rows += [(20, f"{words(rng, 31)} {passage} {words(rng, 10)}"), (21, f"{passage} {words(rng, 77)}"),
             (22, rows[4][1]), (23, None), (24, ""), (None, passage)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = chunk_dedup.repeated_passages(docs).collect()
    assert {(r["doc_id"], r["first_doc_id"]) for r in found} == {(21, 20), (22, 4)}
    text = dict(rows)
    for r in found:
        part = text[r["doc_id"]].encode()[r["start"] : r["start"] + r["length"]]
        assert part in text[r["first_doc_id"]].encode()
    assert sum(r["length"] for r in found if r["doc_id"] == 22) == len(rows[4][1].encode())
    left = {r["doc_id"]: r["text"] for r in chunk_dedup.remove_passages(docs, chunk_dedup.repeated_passages(docs)).collect()}
    assert left[22] == "" and left[20] == text[20] and len(left[21]) < len(text[21]) - 200


def test_short_passages_are_found_whole_between_other_texts(spark):
    rng = random.Random(11)
    rows, want = [], {}
    for i in range(0, 300, 2):
        passage = words(rng, 51)
        before = words(rng, rng.randint(5, 60)) + " <"
        rows += [(i, f"{words(rng, rng.randint(5, 60))} [{passage}] {words(rng, 20)}"), (i + 1, f"{before}{passage}> {words(rng, 20)}")]
        want[i + 1] = (i, len(before.encode()), len(passage.encode()))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = chunk_dedup.repeated_passages(docs.repartition(3)).collect()
    assert {r["doc_id"]: (r["first_doc_id"], r["start"], r["length"]) for r in found} == want


def test_chunks_do_not_move_with_inserted_text():
    import numpy as np

    data = words(random.Random(9), 3000).encode()
    sizes = chunk_dedup.Chunking()

    def chunks(raw: bytes) -> set[bytes]:
        ends = next(chunk_dedup.chunk_ends(np.frombuffer(raw, np.uint8), np.array([0, len(raw)]), sizes))
        return {raw[a:b] for a, b in zip([0, *ends], ends)}

    before, after = chunks(data), chunks(data[:5000] + b"inserted" + data[5000:])
    assert len(before - after) <= 4
