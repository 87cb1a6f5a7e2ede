"""Quality rules: plain counts, and distance from the usual text of a language.

For every language, all its documents together give two reference distributions:
of character classes, and of the language's most common words against all other
words. A document is compared with its language by the Jensen-Shannon distance of
both distributions. A histogram of very few characters or words isn't reliable and passes.

A document whose language is unknown, or has too little text for a reference, is
compared with the nearest known language. Where none is near, its words can't be
judged, and its characters are compared with the whole corpus, all letters alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from matchlake.llm.arrow_text import slices, utf8
from matchlake.llm.words import Words, split_words
from matchlake.session import cut_lineage

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Character classes: a-z, A-Z, digits, white space, sentence marks, other ASCII,
#: characters beyond ASCII (by their first byte), and their further bytes (unused).
LOWER, UPPER, DIGIT, SPACE, MARK, OTHER, BEYOND, FURTHER = range(8)
N_CLASSES = 7
CLASS_OF_BYTE = np.full(256, OTHER, np.uint8)
CLASS_OF_BYTE[ord("a") : ord("z") + 1] = LOWER
CLASS_OF_BYTE[ord("A") : ord("Z") + 1] = UPPER
CLASS_OF_BYTE[ord("0") : ord("9") + 1] = DIGIT
CLASS_OF_BYTE[list(b" \t\n\v\f\r")] = SPACE
CLASS_OF_BYTE[list(b".,;:!?'\"()-")] = MARK
CLASS_OF_BYTE[0xC0:] = BEYOND
CLASS_OF_BYTE[0x80:0xC0] = FURTHER


class Rules(NamedTuple):
    """Limits of the rules."""

    min_words: int = 20
    max_repeat_percent: int = 30
    common_words: int = 50          # words of a language's reference
    judged_words: int = 50          # documents of fewer words pass the comparison of words
    judged_chars: int = 100         # documents of fewer characters pass that of characters
    reference_words: int = 10_000   # languages with fewer words have no reference
    max_class_distance: float = 0.3
    max_word_distance: float = 0.25


class Reference(NamedTuple):
    """The usual text of one language, or of the whole corpus."""

    classes: np.ndarray             # share of each character class
    words: pa.Array                 # the most common words
    shares: np.ndarray              # their shares, then that of all others


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of ``values[starts[i]:starts[i + 1]]`` for each i."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[starts])


def class_counts(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Characters of each class in each text."""
    n = len(at) - 1
    owner = np.repeat(np.arange(n) * 8, np.diff(at))
    return np.bincount(owner + CLASS_OF_BYTE[data], minlength=8 * n).reshape(n, 8)[:, :N_CLASSES]


def plain_form(distinct: pa.Array) -> pa.Array:
    """Words as the references count them: lower case, no sentence marks around."""
    return pc.utf8_trim(pc.utf8_lower(distinct), characters=".,;:!?'\"()-")


def repeated_words(words: Words) -> np.ndarray:
    """Per text, the words inside windows of eight words that occur twice or more."""
    n, text = len(words.codes), words.text_of_word()
    covered = np.zeros(n + 1, np.int64)
    if n >= REPEAT_WINDOW:
        value = np.random.default_rng(1).integers(1, 2**63, len(words.distinct), np.uint64)[words.codes]
        key = np.zeros(n - REPEAT_WINDOW + 1, np.uint64)
        for i in range(REPEAT_WINDOW):
            key = key * np.uint64(0x9E3779B97F4A7C15) + value[i : i + len(key)]
        first = np.flatnonzero(text[: len(key)] == text[REPEAT_WINDOW - 1 :])
        key = key[first] ^ text[first].astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
        order = np.argsort(key)
        same = key[order][1:] == key[order][:-1]
        again = first[order[np.append(same, False) | np.insert(same, 0, False)]] if len(order) else first
        np.add.at(covered, again, 1)
        np.add.at(covered, again + REPEAT_WINDOW, -1)
    return _sums(np.cumsum(covered)[:n] > 0, words.starts)


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line of it."""
    lists = pc.split_pattern(pc.fill_null(texts.cast(pa.large_string()), ""), "\n")
    lines = lists.flatten().dictionary_encode()
    text = np.repeat(np.arange(len(texts)), np.diff(lists.offsets.to_numpy()))
    filled = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(lines.dictionary)), 0)
    code = lines.indices.to_numpy()
    kept = filled.to_numpy(zero_copy_only=False)[code]
    text, code = text[kept].astype(np.int64), code[kept]
    once = np.unique(text * len(lines.dictionary) + code) // max(len(lines.dictionary), 1)
    return np.bincount(text, minlength=len(texts)) - np.bincount(once, minlength=len(texts))


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each row of counts ``p`` from ``q``, less
    what chance alone makes of so small a sample of ``q``."""
    n = np.maximum(p.sum(axis=1), 1)
    p = p / n[:, None]
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        own = np.where(p > 0, p * np.log2(p / m), 0).sum(axis=1)
        other = np.where(q > 0, q * np.log2(q / m), 0).sum(axis=1)
    by_chance = (len(q) - 1) / (8 * np.log(2) * n)
    return np.sqrt(np.clip((own + other) / 2 - by_chance, 0, 1))


def word_distance(words: Words, plain: pa.Array, own: np.ndarray, known: Reference) -> np.ndarray:
    """Distance of the texts ``own`` from the common words of a language."""
    bins = len(known.shares)
    place = pc.fill_null(pc.index_in(plain, known.words), bins - 1).to_numpy(zero_copy_only=False)
    counts = np.stack([np.bincount(place[words.codes[words.starts[i] : words.starts[i + 1]]], minlength=bins)
                       for i in own])
    return distance(counts, known.shares)


def letters_alike(classes: np.ndarray) -> np.ndarray:
    """Character classes with letters beyond ASCII counted as a-z."""
    out = classes.copy()
    out[..., LOWER] += out[..., BEYOND]
    out[..., BEYOND] = 0
    return out


def judge(texts: pa.Array, langs: pa.Array, references: dict[str, Reference],
          rules: Rules) -> dict[str, np.ndarray]:
    """The counts, distances and verdicts of a slice of texts."""
    data, at = utf8(texts)
    words = split_words(texts)
    n_words = np.diff(words.starts)
    chars = pc.utf8_length(words.distinct).to_numpy(zero_copy_only=False)
    out = {"n_words": n_words, "word_chars": _sums(chars[words.codes], words.starts),
           "n_symbols": _sums(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)), at),
           "n_dup_lines": repeated_lines(texts), "n_repeat_words": repeated_words(words)}
    out["base_failed"] = ((n_words < rules.min_words)
                          | (100 * out["n_repeat_words"] > rules.max_repeat_percent * n_words))
    by_class, plain = class_counts(data, at), plain_form(words.distinct)
    apart = np.zeros((2, len(texts)))
    names = np.array(pc.fill_null(langs.cast(pa.string()), "").to_pylist(), object)
    languages = [lang for lang in references if lang]
    for lang in set(names).intersection(languages):
        own = np.flatnonzero(names == lang)
        apart[0, own] = distance(by_class[own], references[lang].classes)
        apart[1, own] = word_distance(words, plain, own, references[lang])
    others = np.flatnonzero(~np.isin(names, languages))
    if len(others) and references:
        apart[0, others] = distance(letters_alike(by_class[others]), letters_alike(references[""].classes))
        nearest = np.full(len(others), rules.max_word_distance)
        for lang in languages:
            found = word_distance(words, plain, others, references[lang])
            near = found <= nearest
            nearest[near] = apart[1, others[near]] = found[near]
            apart[0, others[near]] = distance(by_class[others[near]], references[lang].classes)
    out["class_distance"], out["word_distance"] = apart
    usual_classes = (apart[0] <= rules.max_class_distance) | (by_class.sum(axis=1) < rules.judged_chars)
    usual_words = (apart[1] <= rules.max_word_distance) | (n_words < rules.judged_words)
    return out | {"kept": ~out["base_failed"] & usual_classes & usual_words}


def language_references(docs: DataFrame, rules: Rules, lang_col: str, text_col: str) -> dict[str, Reference]:
    """Reference distributions of every language with enough words, over all its
    documents, and of the whole corpus, named by an empty string."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            names = pc.fill_null(batch.column(0), "")
            for lang in pc.unique(names).to_pylist():
                own = batch.column(1).filter(pc.equal(names, lang))
                by_class, words = class_counts(*utf8(own)).sum(axis=0), split_words(own)
                table = pa.table({"word": plain_form(words.distinct),
                                  "n": np.bincount(words.codes, minlength=len(words.distinct))})
                table = table.group_by("word").aggregate([("n", "sum")])
                n = N_CLASSES + len(table)
                yield pa.RecordBatch.from_arrays([
                    pa.array([lang] * n),
                    pa.array([*range(N_CLASSES), *[-1] * len(table)], pa.int32()),
                    pa.concat_arrays([pa.array([""] * N_CLASSES), *table["word"].cast(pa.string()).chunks]),
                    pa.concat_arrays([pa.array(by_class.astype(np.int64)), *table["n_sum"].cast(pa.int64()).chunks])],
                    ["lang", "class", "word", "n"])

    counts = (docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("t"))
              .mapInArrow(counted, "lang string, class int, word string, n long")
              .groupBy("lang", "class", "word").agg(F.sum("n").alias("n")))
    counts = cut_lineage(counts)
    total = F.sum(F.when(F.col("class") < 0, F.col("n")))
    # every language here has at least reference_words words, so there are few
    large = [r["lang"] for r in counts.groupBy("lang").agg(total.alias("n"))
             .where(F.col("n") >= rules.reference_words).where("lang <> ''").collect()]
    own = counts.where(F.col("lang").isin(large)) if large else counts.where("false")
    whole = counts.groupBy("class", "word").agg(F.sum("n").alias("n")).select(F.lit("").alias("lang"), "class", "word", "n")
    found = own.unionByName(whole)
    first = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    common = (found.where("class < 0 and word <> ''").withColumn("place", F.row_number().over(first))
              .where(F.col("place") <= rules.common_words).drop("place"))
    totals = found.where("class < 0").groupBy("lang").agg(F.sum("n").alias("n")).select(
        "lang", F.lit(-2).alias("class"), F.lit("").alias("word"), "n")
    rows = found.where("class >= 0").unionByName(common).unionByName(totals).toPandas()
    references = {}
    for lang, part in rows.groupby("lang"):
        classes = part[part["class"] >= 0].set_index("class")["n"].reindex(range(N_CLASSES), fill_value=0)
        words, all_words = part[part["class"] == -1], int(part[part["class"] == -2]["n"].sum())
        if not all_words:
            continue
        shares = np.append(words["n"].to_numpy(), all_words - words["n"].sum()) / all_words
        references[lang] = Reference((classes / classes.sum()).to_numpy(),
                                     pa.array(words["word"], pa.large_string()), shares)
    return references


def quality_measures(docs: DataFrame, rules: Rules = Rules(), id_col: str = "doc_id",
                     lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """Per document: the counts, ``base_failed``, ``kept`` and both distances.

    A null text has no words and fails. Rows that repeat an id are judged one by
    one; other columns are ignored; an empty table gives no rows. The word distance
    is 0 where no known language is near a text of an unknown one."""
    references = language_references(docs, rules, lang_col, text_col)
    columns = [*COUNTS, "base_failed", "kept", "class_distance", "word_distance"]

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = judge(batch.column(1), batch.column(2), references, rules)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(found[c]) for c in columns)],
                                             ["doc_id", *columns])

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("t"), F.col(lang_col).alias("l")).mapInArrow(
        judged, f"doc_id {docs.schema[id_col].dataType.simpleString()}, " + ", ".join(f"{c} long" for c in COUNTS)
        + ", base_failed boolean, kept boolean, class_distance double, word_distance double")


def keep_good(docs: DataFrame, rules: Rules = Rules(), lang_col: str = "lang",
              text_col: str = "text") -> DataFrame:
    """The documents that pass all rules, with all their columns."""
    references = language_references(docs, rules, lang_col, text_col)
    text, lang = docs.columns.index(text_col), docs.columns.index(lang_col)

    def passed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            yield batch.filter(pa.array(judge(batch.column(text), batch.column(lang), references, rules)["kept"]))

    return docs.mapInArrow(passed, docs.schema)
