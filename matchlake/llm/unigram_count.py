"""Token counts of a unigram vocabulary, without building any token.

An Aho-Corasick automaton finds all vocabulary pieces in a text in one pass. A best
path over them (Viterbi) carries two numbers per position: the best score and the
number of pieces on that path. Ties fall as in the tokenizer: among equal scores the
longest last piece wins, since the tokenizer goes forward and replaces a path only by a
better one.

Pieces never go on past a blank, so the best path of a text is made of those of its
words, and each distinct word is worked out once per worker.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from matchlake.llm.arrow_text import slices, utf8

BLANK = "▁"
#: An unknown character scores this much less than the worst piece.
UNKNOWN_PENALTY = 10.0
REMEMBERED_WORDS = 600_000
#: A word with the blanks before it, or blanks at the end.
WORDS = re.compile(rb" *[^ ]+| +$")


class PieceCounter:
    """Counts the pieces of texts by a ``sentencepiece`` vocabulary file, read as a
    unigram vocabulary: scores are log probabilities."""

    def __init__(self, path: str):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.pieces = ahocorasick.Automaton()
        scores = []
        for i in ids:
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)):
                piece = model.id_to_piece(i)
                scores.append(model.get_score(i))
                self.pieces.add_word(piece, (len(piece), scores[-1]))
        self.pieces.make_automaton()
        self.unknown = min(scores) - UNKNOWN_PENALTY
        self.bytes = any(map(model.is_byte, ids))
        self.known: dict[bytes, int] = {}

    def count_word(self, word: bytes) -> int:
        """Pieces of one word with the blanks before it."""
        text = word.decode().replace(" ", BLANK)
        ends: list[list[tuple[int, float]]] = [[] for _ in text]
        for end, match in self.pieces.iter(text):
            ends[end].append(match)
        # best score, pieces, and whether the last piece is an unknown character
        best = [(0.0, 0, False)]
        for end, char in enumerate(text):
            found = None
            for length, score in sorted(ends[end], reverse=True):
                before = best[end + 1 - length]
                if found is None or before[0] + score > found[0]:
                    found = (before[0] + score, before[1] + 1, False)
            if all(length > 1 for length, _ in ends[end]):
                score, count, after_unknown = best[end]
                if found is None or score + self.unknown > found[0]:
                    more = len(char.encode()) if self.bytes else int(not after_unknown)
                    found = (score + self.unknown, count + more, True)
            best.append(found)
        return best[-1][1]

    def count(self, text: bytes) -> int:
        """Pieces of a text; a blank is put before it, as the tokenizer does."""
        words = WORDS.findall(b" " + text) if text else []
        known = self.known
        for word in set(words):
            if word not in known:
                known[word] = self.count_word(word)
        total = sum(map(known.__getitem__, words))
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        return total


@lru_cache(maxsize=1)
def piece_counter(path: str) -> PieceCounter:
    """One counter for each Python worker."""
    return PieceCounter(path)


def count_pieces(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_pieces`` of every row. A null or empty text has no
    piece; rows that repeat an id are counted one by one; other columns are
    ignored."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(vocabulary)
        for batch in slices(batches):
            data, at = utf8(batch.column(1))
            raw = data.tobytes()
            found = np.fromiter((counter.count(raw[a:b]) for a, b in zip(at, at[1:])), np.int64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(at)), pa.array(found)],
                                             ["doc_id", "n_bytes", "n_pieces"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("t")).mapInArrow(
        counted, "doc_id long, n_bytes long, n_pieces long")
