"""Finding and removing benchmark passages in a training corpus.

Every benchmark item is cut into windows of consecutive words. The windows are a
hash set that is sent to every task while it is small enough; the documents' own
windows are looked up in it, and a hit counts only when the words themselves agree.
All steps are DataFrame operations.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, functions as F

from matchlake.session import cut_lineage

#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The windows are broadcast up to this number (some 100 MB in memory); beyond
#: it, Spark joins by shuffling.
BROADCAST_WINDOWS = 500_000


def word_list(text: Column) -> Column:
    """The words of a text, A-Z as a-z. A null text has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def item_windows(benchmark: DataFrame, size: int, id_col: str, text_col: str) -> DataFrame:
    """``item_id, n_window_words, window, key`` of all windows of ``size`` words; an
    item of fewer words is one window, an item without words has none."""
    items = benchmark.select(F.col(id_col).alias("item_id"), word_list(F.col(text_col)).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (size - 1), F.lit(1)))
    return (items.where(F.size("words") > 0)
            .select("item_id", "words", F.explode(starts).alias("first"))
            .select("item_id", F.slice("words", F.col("first"), F.lit(size)).alias("window"))
            .distinct()
            .select("item_id", F.size("window").alias("n_window_words"), "window",
                    F.xxhash64("window").alias("key")))


def find_benchmark_words(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                         id_col: str = "doc_id", text_col: str = "text",
                         item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, ``hit_words`` (sorted
    places, from 1, of the words inside a benchmark window) and ``item_ids`` (the
    items with a window in the text, sorted as strings).

    A null text has no words. Rows that repeat a document id are judged one by one.
    An item without an id makes hits but isn't listed. An empty benchmark finds
    nothing. Other columns of both tables are ignored."""
    windows = cut_lineage(item_windows(benchmark, window, item_id_col, item_text_col))
    # at most ``window`` different lengths: shorter items are windows of their own length
    lengths = [r[0] for r in windows.select("n_window_words").distinct().collect()] or [window]
    sought = windows.select("key", "window").distinct()
    if sought.count() <= BROADCAST_WINDOWS:
        sought = F.broadcast(sought)

    words = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
                        word_list(F.col(text_col)).alias("words"))
    places = words.select("row", "doc_id", "words", F.size("words").alias("n_words"),
                          F.explode(F.array(*map(F.lit, lengths))).alias("length"))
    # place 0 has no window: it carries documents without a hit through the join
    places = places.select("row", "doc_id", "n_words", "words", "length", F.explode(F.sequence(
        F.lit(0), F.greatest(F.col("n_words") - F.col("length") + 1, F.lit(0)))).alias("first"))
    own = places.select("row", "doc_id", "n_words", "length", "first", F.when(
        F.col("first") > 0, F.slice("words", F.greatest("first", F.lit(1)), F.col("length"))).alias("own"))
    own = own.withColumn("own_key", F.xxhash64("own"))
    found = own.join(sought, (F.col("own_key") == F.col("key")) & (F.col("own") == F.col("window")), "left")
    hits = cut_lineage(found.where("first = 0 or key is not null")
                       .select("row", "doc_id", "n_words", "length", "first", "key"))

    covered = F.when(F.col("key").isNotNull(), F.sequence("first", F.col("first") + F.col("length") - 1))
    documents = hits.groupBy("row", "doc_id", "n_words").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(covered)))).alias("hit_words"))
    items = (hits.where("key is not null").select("row", "key").distinct()
             .join(windows.select("key", "item_id").distinct(), "key")
             .groupBy("row").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids")))
    return documents.join(items, "row", "left").select(
        "doc_id", "n_words", "hit_words",
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without any word inside a benchmark window. Every text is judged
    by itself, also where rows share an id or have none."""
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))
    found = find_benchmark_words(docs.select(key.alias("key"), F.col(text_col).alias("text")), benchmark, window,
                                 "key", "text")
    gone = found.where(F.size("hit_words") > 0).select(
        F.col("doc_id.id").alias("_gone"), F.col("doc_id.text_hash").alias("_hash")).distinct()
    return docs.join(gone, docs[id_col].eqNullSafe(gone["_gone"]) & (F.xxhash64(docs[text_col]) == gone["_hash"]),
                     "left_anti")


def remove_spans(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with every hit word, and what follows it up to the next word,
    cut out of the text. Every text is judged by itself, also where rows share an id or
    have none; other columns stay."""
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))
    found = find_benchmark_words(docs.select(key.alias("key"), F.col(text_col).alias("text")), benchmark, window,
                                 "key", "text").where(F.size("hit_words") > 0).dropDuplicates(["doc_id"])
    found = found.select(F.col("doc_id.id").alias("_found"), F.col("doc_id.text_hash").alias("_hash"), "hit_words")
    text, hits = docs[text_col], found["hit_words"]
    inside = r"[0-9A-Za-z[^\x00-\x7F]]"
    head = F.regexp_extract(text, f"^(?s)(?:(?!{inside}).)*", 0)
    pieces = F.regexp_extract_all(text, F.lit(f"(?s)({inside}+(?:(?!{inside}).)*)"), F.lit(1))
    kept = F.filter(pieces, lambda _, i: ~F.array_contains(hits, i + 1))
    cleaned = F.when(hits.isNull(), text).otherwise(
        F.concat(head, F.array_join(kept, "")))
    joined = docs.join(found, docs[id_col].eqNullSafe(found["_found"]) & (F.xxhash64(text) == found["_hash"]), "left")
    return joined.select(*[cleaned.alias(c) if c == text_col else docs[c] for c in docs.columns])
