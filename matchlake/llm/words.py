"""Word columns of an Arrow batch: every distinct word is looked at once."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Words(NamedTuple):
    """Words of a batch of texts; text i owns ``codes[starts[i]:starts[i + 1]]``."""

    codes: np.ndarray       # index into ``distinct`` of every word, in text order
    starts: np.ndarray      # one more entry than there are texts
    distinct: pa.Array      # the distinct words

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def split_words(texts: pa.Array) -> Words:
    """Split texts at ASCII white space (blank, tab to carriage return).

    A null text has no words."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    flat, starts = lists.flatten(), lists.offsets.to_numpy().astype(np.int64)
    starts = starts - starts[0]
    filled = pc.greater(pc.binary_length(flat), 0)
    kept = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    coded = flat.filter(filled).dictionary_encode()
    return Words(coded.indices.to_numpy(), kept[starts], coded.dictionary)


def ragged_take(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenation of ``values[starts[i]:starts[i] + lengths[i]]`` over all i."""
    ends = np.cumsum(lengths)
    shift = np.repeat(starts - (ends - lengths), lengths)
    shift += np.arange(len(shift))
    return values[shift]
