"""Corpus jobs over a folder of Parquet tables.

Each takes the session and the folder that holds ``documents``, ``pages``,
``benchmark``, ``labels`` and ``embeddings``, works on the whole table and returns
one row per document, page, piece or vector. Tokenizer files are looked up in the folder that
TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from matchlake.llm import (centroids, chunk_dedup, decontaminate, fill_middle, packing, quality_model,
                           quality_rules, simhash, suffix_dedup, token_store, unigram_count, vector_links, warc)
from matchlake.llm.tokens import default_tokenizer
from matchlake.session import fresh_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeated_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that an earlier document, or an earlier place, already holds."""
    return chunk_dedup.repeated_passages(table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"), shingle=3, most_bits=3)


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as a token table, read it back and digest every document."""
    path = fresh_path(spark, "token_store")
    token_store.write_tokens(table(spark, data_dir, "documents"), path, default_tokenizer())
    return token_store.document_digests(spark, path)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives and read every record back."""
    folder = fresh_path(spark, "warc")
    index = warc.write_archives(table(spark, data_dir, "pages"), folder)
    return warc.read_records(index, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unigram token counts of every document."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return unigram_count.count_pieces(table(spark, data_dir, "documents"), vocabulary)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document stand inside benchmark passages, and whose."""
    found = decontaminate.find_benchmark_words(table(spark, data_dir, "documents"),
                                               table(spark, data_dir, "benchmark"), window=10)
    return found.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"),
        F.size("hit_words").cast("long").alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into sequences of 4096 tokens and list every piece."""
    return packing.piece_digests(packing.pack_sequences(table(spark, data_dir, "documents"), default_tokenizer()))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without its strings of 400 bytes that also
    stand elsewhere."""
    return suffix_dedup.removal_report(table(spark, data_dir, "documents"), length=400)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_rules.quality_measures(table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn document quality from three quarters of the labels and score all."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = quality_model.train(docs, labels.where(~quality_model.held_out(F.col("doc_id"))))
    return quality_model.score(docs, model).select(
        "doc_id", quality_model.held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def middle_filling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorder texts for filling in the middle, and digest each output and the text that
    can be rebuilt from it."""
    cut = fill_middle.fill_in_middle(table(spark, data_dir, "documents"))
    return cut.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(fill_middle.restored(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's cluster after five rounds of exact k-means with 40 centroids."""
    found = centroids.cluster_vectors(table(spark, data_dir, "embeddings"), clusters=40, rounds=5)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join("centroid", ",").cast("binary"), 256).alias("centroid_sha256"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's number of near copies and their group."""
    return vector_links.near_vectors(table(spark, data_dir, "embeddings"), similarity=0.9)
