"""Fingerprints, tokens, packing, benchmark search, quality rules, piece counts and
archives against plain Python, on small made-up rows with odd cases."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from matchlake.llm import (components, decontaminate, packing, quality_model, quality_rules, simhash,
                           token_store, unigram_count, warc)
from matchlake.llm.tokens import END_ID, default_tokenizer

BYTES = "doc_id long, text string, fingerprint int"


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(["the", "of", "und", "é", "Straße", "A1", "x,y", "don't", "THE"])
                    if rng.random() < 0.3 else "".join(rng.choices("abcdefgß", k=rng.randint(1, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Texts with copies, near copies, nulls, repeated rows, ties and odd white space."""
    rng = random.Random(3)
    out = [(i, prose(rng, rng.choice([1, 2, 3, 30, 200, 400]))) for i in range(50)]
    long = out[7][1] + " " + prose(rng, 600)
    out += [(100 + i, " ".join(w if rng.random() > i / 400 else "changed" for w in long.split())) for i in range(25)]
    out += [(50, None), (51, ""), (52, " \t\n\x0b\x0c\r "), (53, "one"), (54, "One  TWO"), (55, long), (55, long),
            (None, long), (None, None), (56, " a b　c \x1c d"), (57, "ÀÉ àé İ"),
            (58, "<|endoftext|> a\x01b \x01 é " + "z" * 500), (59, prose(rng, 9000))]
    return [(i, t, 1) for i, t in out]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, BYTES).repartition(4)


def fingerprint(text: str | None) -> int:
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(docs, rows):
    prints = [fingerprint(t) for _, t, _ in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    first = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    want = Counter((r[0], f"{p:016x}", first[g]) for r, p, g in zip(rows, prints, group))
    got = Counter(map(tuple, simhash.near_duplicates(docs).collect()))
    assert got == want
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert Counter(r[0] for r in kept.collect()) == Counter(first.values())
    assert simhash.near_duplicates(docs.where("false")).collect() == []


def test_one_row_of_each_group_stays_where_ids_repeat(spark):
    rng = random.Random(12)
    a, b, c = (prose(rng, 200) for _ in range(3))
    docs = spark.createDataFrame([(1, a), (2, a), (2, b), (3, c), (3, c), (None, c), (None, b)], "doc_id long, text string")
    assert Counter(map(tuple, simhash.keep_one_of_each(docs.repartition(3)).collect())) == Counter([(1, a), (2, b), (3, c)])


def test_index_finds_all_near_fingerprints():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**64, 40, np.uint64)
    found = np.concatenate([base[:, None] ^ (np.uint64(1) << rng.integers(0, 64, (40, 30), np.uint64)), base[:, None]], axis=1)
    bits = np.unique(found)
    sizes = [1, 2, 3, 4, 5, 17, 300]
    starts = np.cumsum([0, *sizes])
    bits = np.concatenate([np.sort(p) for p in np.split(bits, starts[1:])])
    starts = starts[starts < len(bits)]
    bucket = np.searchsorted(starts, np.arange(len(bits)), "right")
    want = {(i, j) for i in range(len(bits)) for j in range(i + 1, len(bits))
            if bucket[i] == bucket[j] and int(bits[i] ^ bits[j]).bit_count() <= 2}
    pairs = [p for u, v in simhash.GrayIndex(bits, starts).links(2) for p in zip(u.tolist(), v.tolist())]
    assert len(pairs) == len(set(pairs)) and set(pairs) == want


def test_large_buckets_are_searched_in_parts(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_PART", 7)
    prints = spark.createDataFrame([(1 << i,) for i in range(60)], "fingerprint long")
    roots = components.connected_components(simhash.near_links(prints, 2)).collect()
    assert {r["node"] for r in roots} == {1 << i for i in range(1, 60)} and {r["root"] for r in roots} == {1}


def test_components_of_long_chains(spark):
    chain = [(i, i + 1) for i in range(200)] + [(300, 301), (5, 5), (301, 300)]
    found = components.connected_components(spark.createDataFrame(chain, "a long, b long")).collect()
    assert {(r["node"], r["root"]) for r in found} == {(i, 0) for i in range(1, 201)} | {(301, 300)}


@pytest.fixture(scope="module")
def encoded(rows) -> list[list[int]]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(default_tokenizer())
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [END_ID] for _, t, _ in rows]


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


def test_token_table_gives_every_id_back(spark, docs, rows, encoded, tmp_path):
    token_store.write_tokens(docs, str(tmp_path / "tokens"), default_tokenizer(), shard_tokens=1000)
    got = token_store.document_digests(spark, str(tmp_path / "tokens")).collect()
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0] is not None, rows[i][0] or 0, rows[i][1] is not None, rows[i][1] or ""))
    at, want = 0, []
    for i in order:
        want.append((rows[i][0], at, len(encoded[i]), crc(encoded[i])))
        at += len(encoded[i])
    assert sorted(map(tuple, got), key=lambda r: r[1]) == want
    empty = str(tmp_path / "none")
    token_store.write_tokens(docs.where("false"), empty, default_tokenizer())
    assert token_store.document_digests(spark, empty).collect() == []


def test_ranges_are_read_from_the_written_table(spark, docs, encoded, tmp_path):
    path = str(tmp_path / "tokens")
    token_store.write_tokens(docs, path, default_tokenizer(), shard_tokens=300)
    shards = token_store.read_shards(spark, path).orderBy("start").collect()
    every = np.concatenate([token_store.token_range([level.asDict() for level in s["levels"]], 0, s["n_tokens"])
                            for s in shards]).tolist()
    assert sorted(every) == sorted(sum(encoded, [])) and len(shards) > 3
    edge = shards[2]["start"]
    for a, b in ((0, len(every) + 5), (edge - 1, edge + 1), (edge, edge + 1), (edge - 400, edge + 700),
                 (7, 7), (len(every), len(every) + 9)):
        rows = sorted(token_store.read_tokens(spark, path, a, b).collect())
        assert sum((r["token_ids"] for r in rows), []) == every[max(a, 0) : b]
        assert all(every[r["start"]] == r["token_ids"][0] for r in rows)


def test_passages_are_cut_out_of_every_text_by_itself(spark):
    """Repeated and missing ids, and columns named like those the operator works with."""
    benchmark = spark.createDataFrame([("i", "one two three four")], "item_id string, text string")
    rows = [(None, "a one two three four b", 1), (None, "clean words stay", 2), (5, "One, two three four!", 3),
            (5, "also clean", 4), (5, "also clean", 4), (6, None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, hit_words int")
    docs = docs.selectExpr("*", "0 as _hash", "0 as _gone", "0 as _found")
    left = decontaminate.remove_spans(docs, benchmark, window=4)
    assert left.columns == docs.columns
    assert sorted((r["hit_words"], r["text"]) for r in left.collect() if r["text"] is not None) == [
        (1, "a b"), (2, "clean words stay"), (3, ""), (4, "also clean"), (4, "also clean")]
    kept = decontaminate.drop_contaminated(docs, benchmark, window=4)
    assert sorted(r["hit_words"] for r in kept.collect()) == [2, 4, 4, 5]


def test_any_token_is_read_alone():
    ids = np.random.default_rng(2).choice([0, 5, 255, 256, 65535, 65536, 2**24, 2**32 - 1], 3000).astype(np.uint32)
    levels = token_store.pack(ids)
    assert len(levels) == 4
    for a, b in ((0, 3000), (7, 7), (511, 513), (1024, 1025), (2999, 3000), (3000, 3000)):
        assert (token_store.token_range(levels, a, b) == ids[a:b]).all()


def test_packing_places_every_id_once(docs, rows, encoded):
    sequences = [s.asDict() | {"input_ids": np.frombuffer(s["input_ids"], "<u4").tolist()}
                 for s in packing.pack_sequences(docs, default_tokenizer(), length=512, open_windows=4).collect()]
    assert len({s["sequence_id"] for s in sequences}) == len(sequences)
    total = sum(map(len, encoded))
    assert sum(len(s["input_ids"]) for s in sequences) == total
    assert len(sequences) * 512 < total * 1.1 + 512
    found: dict = {}
    for s in sequences:
        assert len(s["input_ids"]) <= 512
        at = 0
        for p in s["pieces"]:
            assert p["offset"] == at
            found.setdefault((p["doc_id"], p["doc_tokens"]), []).append((p["start"], s["input_ids"][at : at + p["length"]]))
            at += p["length"]
        assert at == len(s["input_ids"])
    once = [i for i, r in enumerate(rows) if sum(r[0] == q[0] for q in rows) == 1]
    for i in once:
        pieces = sorted(found[rows[i][0], len(encoded[i])])
        assert sum((p[1] for p in pieces), []) == encoded[i]
        assert [p[0] for p in pieces] == np.cumsum([0, *(len(p[1]) for p in pieces[:-1])]).tolist()
    digests = packing.piece_digests(packing.pack_sequences(docs, default_tokenizer())).collect()
    assert sum(r["length"] for r in digests) == total
    assert packing.pack_sequences(docs.where("false"), default_tokenizer()).collect() == []


def plain_words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)


def test_benchmark_words_match_a_plain_search(spark, docs, rows):
    texts = {r[0]: r[1] for r in rows}
    words = texts[59].split()
    items = [(1, " ".join(words[100:140])), (2, " ".join(words[130:139]).upper()), (3, "one"), (10, "ONE; two"),
             (4, None), (5, "--- "), (6, " ".join(words[100:140])), (7, "nowhere to be found " * 4), (None, "à é")]
    benchmark = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, doc_id string")
    want = []
    for i, t, _ in rows:
        own, hit, found = plain_words(t), set(), set()
        for item, text in items:
            sought = plain_words(text)
            n = min(10, len(sought))
            for a in range(len(sought) - n + 1) if n else ():
                for b in range(len(own) - n + 1):
                    if own[b : b + n] == sought[a : a + n]:
                        hit |= set(range(b + 1, b + n + 1))
                        found |= {str(item)} if item is not None else set()
        want.append((i, len(own), tuple(sorted(hit)), tuple(sorted(found))))
    found = decontaminate.find_benchmark_words(docs, benchmark)
    assert Counter((r[0], r[1], tuple(r[2]), tuple(r[3])) for r in found.collect()) == Counter(want)
    none = decontaminate.find_benchmark_words(docs, benchmark.where("false")).collect()
    assert len(none) == len(rows) and not any(r["hit_words"] for r in none)
    clean = decontaminate.drop_contaminated(docs, benchmark)
    assert {r[0] for r in clean.collect()} == {i for i, *_ in want} - {i for i, _, hit, _ in want if hit}


def test_clean_texts_stay_where_ids_are_missing_or_repeated(spark):
    rows = [(None, "a b c d"), (None, "clean"), (None, None), (1, "x a b c"), (1, "clean too"), (2, "clean")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    left = decontaminate.drop_contaminated(docs, benchmark, window=3)
    assert Counter(map(tuple, left.collect())) == Counter(r for r in rows if "a b c" not in (r[1] or ""))


def test_hit_spans_are_cut_out(spark):
    docs = spark.createDataFrame([(1, "(Say, a b c; d E) f!\nénd.", 2), (2, None, 3)], "doc_id long, text string, row int")
    benchmark = spark.createDataFrame([(1, "b c D e")], "item_id long, text string")
    got = {r[0]: r[1:] for r in decontaminate.remove_spans(docs, benchmark, window=4).collect()}
    assert got == {1: ("(Say, a f!\nénd.", 2), 2: (None, 3)}


def quality_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    count = Counter(windows)
    covered = {j for i, w in enumerate(windows) if count[w] > 1 for j in range(i, i + 8)}
    n = len(words)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered),
            n < 20 or 100 * len(covered) > 30 * n)


def test_quality_counts_match_plain_python(spark):
    rng = random.Random(4)
    texts = [prose(rng, n) for n in (0, 5, 19, 20, 100, 3000)]
    texts += [None, "a b\na b\n\n \n\n a b\na b #", "x " * 40, texts[4] + "\n" + texts[4], texts[4] + " " + " ".join(texts[4].split()[:20]),
              "###" + texts[5] + "<|>", "ß " * 8 + texts[5]]
    langs = ["en", None, "xx"]
    docs = spark.createDataFrame([(i, t, langs[i % 3], 0) for i, t in enumerate(texts)], "doc_id long, text string, lang string, kept int")
    found = {r["doc_id"]: r for r in quality_rules.quality_measures(docs).collect()}
    for i, t in enumerate(texts):
        assert tuple(found[i][c] for c in (*quality_rules.COUNTS, "base_failed")) == quality_counts(t), i
        assert not (found[i]["kept"] and found[i]["base_failed"])
    assert quality_rules.keep_good(docs).columns == docs.columns
    assert quality_rules.quality_measures(docs.where("false")).collect() == []


def test_text_unlike_its_language_is_rejected(spark):
    rng = random.Random(6)
    usual = [" ".join(rng.choices(["the", "of", "and", "river", "small", "house", "went", "by."], k=150)) for _ in range(80)]
    odd = [" ".join(f"{w.upper()}!!" for w in usual[0].split()), " ".join(f"{w}&&&" for w in usual[1].split())]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(usual + odd)], "doc_id long, text string, lang string")
    rejected = {r["doc_id"] for r in quality_rules.quality_measures(docs).where("not kept and not base_failed").collect()}
    assert rejected == {80, 81}


def test_characters_of_short_text_are_judged(spark):
    rng = random.Random(6)
    usual = [" ".join(rng.choices(["the", "of", "and", "river", "small", "house", "went", "by."], k=150)) for _ in range(80)]
    short = " ".join(usual[0].split()[:30])
    rows = [*usual, short, " ".join(f"{w.upper()}&&&" for w in short.split())]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(rows)], "doc_id long, text string, lang string")
    assert [r["doc_id"] for r in quality_rules.quality_measures(docs).where("not kept and not base_failed").collect()] == [81]


def test_good_text_of_rare_and_unknown_languages_stays(spark):
    """Made-up texts: much of one language, a little of two others, some without a language."""
    rng = random.Random(6)

    def text(words: str) -> str:
        return " ".join(rng.choices(words.split(), k=150))

    english, french, greek = ("the of and river small house went by.", "le de et fleuve petite maison allait par.",
                              "το του και ποτάμι μικρό σπίτι πήγε από.")
    rows = [(text(english), "en") for _ in range(80)]
    rows += [(text(w), lang) for w, lang in ((french, "fr"), (greek, "el"), (french, None), (greek, None), (english, None))]
    rows += [(" ".join(f"{w.upper()}&&&" for w in text(w).split()), None) for w in (english, french)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, lang string")
    rejected = {r["doc_id"] for r in quality_rules.quality_measures(docs).where("not kept and not base_failed").collect()}
    assert rejected == {85, 86}


def test_quality_model_learns_from_whole_documents(spark):
    """Bad documents hold one shouted passage somewhere in a long text."""
    rng = random.Random(7)
    rows, labels = [], []
    for i in range(500):
        words = prose(rng, rng.randint(70, 700)).lower().split()
        if i % 3 == 0:
            at = rng.randint(0, len(words) - 64)
            words[at : at + 64] = [w.upper() + "!!" for w in words[at : at + 64]]
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 3 > 0)))
    docs = spark.createDataFrame([*rows, (900, None), (901, ""), (902, "x " * 50_000)], "doc_id long, text string")
    labels = spark.createDataFrame([*labels, (903, 1), (2, None)], "doc_id long, quality int")
    held = quality_model.held_out(labels["doc_id"])
    model = quality_model.train(docs, labels.where(~held))
    found = {r["doc_id"]: r["score"] for r in quality_model.score(docs, model).collect()}
    assert len(found) == 503 and all(0 <= s <= 1 for s in found.values())
    test = [r for r in labels.where(held).dropna().collect() if r["doc_id"] in found]
    assert len(test) > 80
    assert np.mean([(found[r["doc_id"]] >= 0.7) == r["quality"] for r in test]) > 0.9
    assert quality_model.train(docs, labels.where("false")) is None


def test_attention_gradients_match_differences():
    rng = np.random.default_rng(3)
    rows, first, label = rng.normal(size=(9, quality_model.N_FEATURES)), np.array([0, 2, 3, 9]), np.array([1.0, 0, 1])
    shapes = [(quality_model.N_FEATURES, 5), 5, (5, 4), (5, 4), 4, 5, ()]
    weights = [rng.normal(size=s) for s in shapes]

    def loss(w: list) -> float:
        p = quality_model.Model(0.0, 1.0, *w).forward(rows, first)["score"]
        return -float(np.mean(label * np.log(p) + (1 - label) * np.log(1 - p)))

    found = quality_model.Model(0.0, 1.0, *weights).gradients(rows, first, label)
    for k, weight in enumerate(weights):
        at = tuple(rng.integers(0, n) for n in np.shape(weight))
        moved = [np.array(w, float) for w in weights]
        moved[k][at] += 1e-6
        assert (loss(moved) - loss(weights)) / 1e-6 == pytest.approx(float(found[k][at]), abs=1e-4)


def test_piece_counts_match_the_tokenizer(spark, rows):
    """The tokenizer gets the same pieces and scores as a unigram model."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, models

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces = SentencePieceProcessor(model_file=path)
    vocabulary = [(pieces.id_to_piece(i), pieces.get_score(i)) for i in range(pieces.get_piece_size())]
    tokenizer = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=True))
    docs = spark.createDataFrame([r for r in rows if "<" not in (r[1] or "")] + [(400, "  a   b  ", 1), (401, "漢字 \U0001f600\U0001f601 x", 1)], BYTES)
    found = Counter((r[0], r[2]) for r in unigram_count.count_pieces(docs, path).collect())
    want = Counter((r["doc_id"], len(tokenizer.encode("▁" + r["text"].replace(" ", "▁")).ids) if r["text"] else 0)
                   for r in docs.collect())
    assert found == want


def test_archives_give_all_pages_back(spark, tmp_path):
    big, small = "<p>é\r\n\r\nWARC/1.1\r\n" * 30, "x" * 99
    rows = [(5, "http://a/ b", big), (3, "http://a/ü", big), (9, None, big), (None, "u", big), (3, "http://a/ü", big),
            (1, "c", small), (2, "c", small), (4, "d\r\ne", None), (6, "e", ""), (7, "f", "y" * 100), (8, "g", "y" * 100),
            (10, "h", big * 3000)]
    pages = spark.createDataFrame([(*r, "z") for r in rows], "page_id long, url string, html string, digest string")
    folder = str(tmp_path / "archives")
    index = warc.write_archives(pages.repartition(3), folder)
    got = Counter((r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"])
                  for r in warc.read_records(index, folder).collect())
    want = Counter()
    for page, _, html in rows:
        data = (html or "").encode()
        same = [p for p, _, h in rows if h == html and p is not None and len(data) >= 100]
        refers = min(same) if len([1 for r in rows if r[2] == html]) > 1 and same and page != min(same) else None
        want[page, len(data), hashlib.sha256(data).hexdigest(), "revisit" if refers is not None else "response", refers] += 1
    assert got == want
    one = warc.read_records(index.where("page_id = 10"), folder).collect()
    assert [bytes(r["payload"]).decode() for r in one] == [big * 3000]
    assert warc.read_records(warc.write_archives(pages.where("false"), str(tmp_path / "none")), str(tmp_path / "none")).collect() == []


def test_byte_ranges_are_joined():
    places = [(0, 10), (10, 10), (20 + warc.GAP_BYTES, 5), (40 + 2 * warc.GAP_BYTES, warc.RANGE_BYTES), (10**9, 1)]
    assert [len(g) for g in warc.joined_ranges(places)] == [3, 1, 1]
    assert pa.schema(warc.INDEX).names[:3] == ["file", "offset", "length"]
