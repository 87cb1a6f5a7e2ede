"""Token ids of whole texts by a public tokenizer, one encoding per distinct word."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matchlake.llm.words import ragged_take, split_words

WORD_VOCABULARY = "word_bpe_49k.json"
#: Appended to every document.
END_ID = 2
#: Between words that are encoded together; no word with it is encoded that way.
MARK = "\x01"
#: New words after which a worker forgets those that it hasn't met since the last time.
REMEMBERED = 250_000
#: Bytes of text encoded at once: more text repeats more words.
ENCODED_TOGETHER = 6 << 20
#: Marks that end many words; behind a letter or digit they are encoded apart.
MARKS = ".,;:!?&%$*#"


def default_tokenizer() -> str:
    """The word tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)


def parted(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Words without the marks at their ends, and these marks. A word whose marks
    don't follow a letter or digit stays whole."""
    words = words.cast(pa.large_string())
    stems = pc.utf8_rtrim(words, characters=MARKS)
    stems = pc.if_else(pc.match_substring_regex(stems, r"[\p{L}\p{N}]$"), stems, words)
    own, data = np.frombuffer(words.buffers()[1], np.int64)[words.offset :][: len(words) + 1], words.buffers()[2]
    lengths = pc.subtract(pc.binary_length(words), pc.binary_length(stems)).to_numpy()
    bytes_ = ragged_take(np.frombuffer(data or b"", np.uint8), own[1:] - lengths, lengths)
    ends = np.concatenate([[0], np.cumsum(lengths)])
    return stems, pa.LargeStringArray.from_buffers(len(words), pa.py_buffer(ends), pa.py_buffer(bytes_))


class WordEncoder:
    """Encodes texts with a tokenizer that never joins across white space.

    Such a text's ids are its words' ids one after another, so each distinct
    word is encoded once and then looked up."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(path)
        self.mark = self.model.encode(MARK, add_special_tokens=False).ids
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}
        normalizer = self.model.normalizer
        self.folds = normalizer is not None and normalizer.normalize_str("AZ") == "az"
        self.special = [t.content for t in self.model.get_added_tokens_decoder().values()]

    def _folded(self, words: pa.Array) -> pa.Array:
        """Words in lower case where the tokenizer does the same to them. It looks
        for special tokens first, so what would turn into one is left."""
        if not self.folds:
            return words
        lower = pc.ascii_lower(words)
        for token in self.special:
            lower = pc.if_else(pc.match_substring(lower, token), words, lower)
        return lower

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype="<u4")
                for e in self.model.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        plain = [w for w in words if MARK not in w and len(w) < 200] if len(self.mark) == 1 else []
        for at in range(0, len(plain), 1000):
            part = plain[at:at + 1000]
            ids = self._encode([f" {MARK} ".join(part)])[0]
            cuts = np.flatnonzero(ids == self.mark[0])
            starts, ends = [0, *(cuts + 1)], [*cuts, len(ids)]
            self.known.update((w, ids[a:b].tobytes()) for w, a, b in zip(part, starts, ends, strict=True))
        rest = [w for w in words if w not in self.known]
        self.known.update((w, ids.tobytes()) for w, ids in zip(rest, self._encode(rest), strict=True))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the batch, each text's followed by END_ID, and where each
        text starts (one entry more than there are texts)."""
        words = split_words(texts)
        stems, marks = (part.dictionary_encode() for part in parted(self._folded(words.distinct)))
        parts = stems.dictionary.to_pylist() + marks.dictionary.to_pylist()
        if len(self.known) > REMEMBERED:
            self.known, self.earlier = {}, self.known
        new = [w for w in dict.fromkeys(parts) if w not in self.known]
        self.known.update((w, self.earlier[w]) for w in new if w in self.earlier)
        self._learn([w for w in new if w not in self.known])
        pieces = [self.known[w] for w in parts]
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces)) // 4
        # a word's ids are those of its stem and of its marks
        pairs = np.stack([stems.indices, marks.indices.to_numpy().astype(np.int64) + len(stems.dictionary)], axis=1)
        table = ragged_take(np.frombuffer(b"".join(pieces), "<u4"), (np.cumsum(sizes) - sizes)[pairs].ravel(),
                            sizes[pairs].ravel())
        table = np.append(table, np.uint32(END_ID))
        sizes = np.append(sizes[pairs].sum(axis=1), 1)
        # the end id is one more "word" behind each text
        codes = np.insert(words.codes.astype(np.int64), words.starts[1:], len(words.distinct))
        lengths = sizes[codes]
        ids = ragged_take(table, (np.cumsum(sizes) - sizes)[codes], lengths)
        before = np.concatenate([[0], np.cumsum(lengths)])
        return ids, before[words.starts + np.arange(len(words.starts))]


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each Python worker."""
    return WordEncoder(path)
