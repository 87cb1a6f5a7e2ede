"""The whole corpus pipeline on a small built corpus with odd rows."""

from __future__ import annotations

import random

import corpus_pipeline
from matchlake.llm.packing import piece_digests
from matchlake.llm.tokens import default_tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_text(seed: int, n: int = 90) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeiounrstlmd") for _ in range(rng.randint(2, 8))) for _ in range(n)) + "."


def test_every_stage_takes_effect_on_odd_rows(spark, tmp_path):
    item, passage = made_up_text(1000, 30), made_up_text(2000, 60)
    texts = {i: made_up_text(i) for i in range(40)}
    texts |= {50: texts[0], 51: f"{made_up_text(51)} {item} {made_up_text(52)}", 60: None, 61: "", 62: "too short",
              70: f"{made_up_text(70)} {passage} {made_up_text(71)}", 72: f"{made_up_text(72)} {passage} {made_up_text(73)}"}
    rows = [(i, t, "en" if i % 2 else None, "web", len(t or "")) for i, t in texts.items()]
    rows += [(None, made_up_text(90), "en", None, 1), (3, texts[3], "en", "web", len(texts[3]))]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("a", item), ("b", None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = {name: found for name, found in corpus_pipeline.run_stages(spark, docs, str(tmp_path))}
    kept = {name: sorted((r["doc_id"] for r in found.select("doc_id").collect()), key=lambda i: (i is None, i))
            for name, found in left.items() if name != "packing"}
    assert not {60, 61, 62} & set(kept["quality_rules"])
    assert kept["quality_rules"].count(3) == 2 and kept["near_duplicates"].count(3) == 1
    assert len({0, 50} & set(kept["near_duplicates"])) == 1
    assert None in kept["decontamination"] and 51 not in kept["decontamination"]
    assert set(range(1, 40)) <= set(kept["decontamination"])
    cut = left["repeated_strings"].where("doc_id in (70, 72)").collect()
    assert len(cut) == 2 and all(passage[20:-20] not in r["text"] and r["n_chars"] == len(r["text"]) for r in cut)
    packed = piece_digests(left["packing"])
    assert packed.select("doc_id").distinct().count() == len(set(kept["decontamination"]))

    stages = iter([(name, left[name]) for name in kept])
    report = corpus_pipeline.stage_report.stage_report(docs, stages, default_tokenizer()).toPandas()
    assert len(report) == len(kept) * docs.select("source", "lang").distinct().count()
    totals = report.groupby("stage_no").sum(numeric_only=True)
    assert totals["docs_before"].tolist() == [docs.count(), *totals["docs_after"].tolist()[:-1]]
    assert totals["docs_after"].tolist() == [len(ids) for ids in kept.values()]
    # a piece for each document: its tokens and its end id
    tokens = packed.groupBy().sum("length").first()[0]
    assert totals["tokens_after"].iloc[-1] == tokens - len(kept["decontamination"])
    assert totals["bytes_before"].iloc[0] == sum(len((r[1] or "").encode()) for r in rows)
