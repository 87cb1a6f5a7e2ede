"""Prepares a text corpus for training: from raw documents to packed sequences.

Each stage takes the documents that the one before it left, and is written to the
shared folder before the next one starts, so that a failed stage can be run again alone.

``documents`` needs the columns ``text``, ``doc_id``, ``lang`` and ``n_chars``; others stay
until packing. A null or empty text fails the quality rules. Rows without an id, or with one
that others share, are judged one by one: of equal rows the first stays. An empty table
gives no sequence.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, functions as F

from matchlake.llm import decontaminate, packing, quality_rules, simhash, stage_report, suffix_dedup
from matchlake.llm.tokens import default_tokenizer
from matchlake.session import fresh_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_one_of_each(docs, shingle=3, most_bits=3)


def remove_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the strings of 250 bytes, some 45 words, that also stand
    elsewhere. Every copy of such a string goes, also the first."""
    return suffix_dedup.remove_repeats(docs, length=250).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontaminate.drop_contaminated(docs, benchmark, window=10)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of up to 4096 tokens."""
    return packing.pack_sequences(docs, default_tokenizer(), length=4096)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_strings", remove_repeated_strings),
    ("decontamination", drop_benchmark_text),
    ("packing", pack),
]


def run_stages(spark: SparkSession, docs: DataFrame, sf_dir: str,
               stages: list = STAGES) -> Iterator[tuple[str, DataFrame]]:
    """Apply the stages to ``docs``, yielding each one's name and written result."""
    for name, stage in stages:
        path = fresh_path(spark, f"corpus/{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        yield name, docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    *_, (_, packed) = run_stages(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"), sf_dir)
    return packed


def report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents, bytes and tokens per source and language before and after every stage
    that removes something; packing, the last stage, only arranges what is left."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return stage_report.stage_report(docs, run_stages(spark, docs, sf_dir, STAGES[:-1]), default_tokenizer())
