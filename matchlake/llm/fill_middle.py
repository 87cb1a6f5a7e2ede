"""Fill-in-the-middle examples: texts cut into prefix, middle and suffix and reordered,
so that a language model learns to write what stands between two given parts.

Every batch is transformed with Arrow columns. Texts are split into lists of their
characters, the lists are flattened beside the number of their text, and each character's
ordinal in its text decides the part it belongs to. The characters of one part are then
gathered into lists again and joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from matchlake.llm.arrow_text import slices, utf8

#: Marks before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Bytes of text transformed at a time; a longer text is taken alone.
SLICE_BYTES = 2 << 20

SCHEMA = "doc_id {id}, n long, form string, prefix_chars long, middle_chars long, output string"


def characters(texts: pa.Array) -> pa.LargeListArray:
    """Every text as the list of its characters (code points). Null is empty."""
    data, at = utf8(texts)
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    letters = pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(np.append(starts, len(data)).astype(np.int64)), pa.py_buffer(data))
    return pa.LargeListArray.from_arrays(np.searchsorted(starts, at).astype(np.int64), letters)


def part(letters: pa.Array, parents: np.ndarray, chosen: np.ndarray, n: int) -> pa.Array:
    """The chosen characters of each of ``n`` texts, joined."""
    ends = np.cumsum(np.bincount(parents[chosen], minlength=n))
    lists = pa.LargeListArray.from_arrays(np.append(0, ends).astype(np.int64), letters.filter(pa.array(chosen)))
    return pc.binary_join(lists, pa.scalar("", pa.large_string()))


def reorder(texts: pa.Array, draws: list[np.ndarray], plain_from: int, suffix_first_below: int) -> list[pa.Array]:
    """The columns after ``doc_id`` of ``SCHEMA`` for a batch of texts. ``draws`` are the
    four random numbers of each text: two cuts, whether it is cut, and which part leads."""
    lists = characters(texts)
    n = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    letters, parents = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy()
    ordinal = np.arange(len(letters)) - (np.cumsum(n) - n)[parents]
    cuts = [draws[0] % (n + 1), draws[1] % (n + 1)]
    first, second = np.minimum(*cuts), np.maximum(*cuts)
    role = (ordinal >= first[parents]).astype(np.int8) + (ordinal >= second[parents])
    prefix, middle, suffix = (part(letters, parents, role == r, len(n)) for r in range(3))

    whole = pc.fill_null(texts.cast(pa.large_string()), "")
    marked = pc.match_substring_regex(whole, "|".join((PREFIX, SUFFIX, MIDDLE))).to_numpy(zero_copy_only=False)
    plain = (n == 0) | marked | (draws[2] % 100 >= plain_from)
    suffix_first = draws[3] % 100 < suffix_first_below
    p, s, m = (pa.scalar(mark, pa.large_string()) for mark in (PREFIX, SUFFIX, MIDDLE))
    none = pa.scalar("", pa.large_string())
    output = pc.if_else(pa.array(plain), whole, pc.if_else(
        pa.array(suffix_first), pc.binary_join_element_wise(s, suffix, p, prefix, m, middle, none),
        pc.binary_join_element_wise(p, prefix, s, suffix, m, middle, none)))
    form = np.where(plain, "plain", np.where(suffix_first, "spm", "psm"))
    return [pa.array(n, pa.int64()), pa.array(form.astype(object), pa.string()),
            pa.array(first, pa.int64(), mask=plain), pa.array(second - first, pa.int64(), mask=plain),
            output.cast(pa.string())]


def fill_in_middle(docs: DataFrame, share: int = 90, suffix_first: int = 20,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One training text per document: ``doc_id``, ``n`` characters, ``form``,
    ``prefix_chars``, ``middle_chars`` and ``output``.

    ``share`` per cent of the documents are cut at two places and reordered: as prefix,
    suffix, middle (form psm) or, in ``suffix_first`` per cent of them, as suffix, prefix,
    middle (spm). The others stay as they are (plain), and so do empty texts and texts
    that contain one of the marks. Cuts and form follow from a hash of the id alone, so a
    repeated run gives the same texts.

    A null text is empty. Rows with equal ids are cut by the same random numbers; a null id
    counts as an empty one. Other columns are ignored; an empty table gives no rows."""
    digest = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"h{i}") for i in range(4)]

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=SLICE_BYTES):
            numbers = [column.to_numpy() for column in batch.columns[2:]]
            columns = reorder(batch.column(1), numbers, share, suffix_first)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *columns], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"), *draws)
    return rows.mapInArrow(transform, SCHEMA.format(id=rows.schema["doc_id"].dataType.simpleString()))


def restored(output: Column, form: Column) -> Column:
    """The original text, from an output and its form alone. A mark never stands inside a
    part, so the first one found is the one that was put there."""
    def after(mark: str) -> Column:
        return F.substring(output, F.locate(mark, output) + len(mark), F.length(output))

    def text(prefix_ends: str, suffix_ends: str) -> Column:
        return F.concat(F.substring_index(after(PREFIX), prefix_ends, 1), after(MIDDLE),
                        F.substring_index(after(SUFFIX), suffix_ends, 1))

    return F.when(form == "psm", text(SUFFIX, MIDDLE)).when(form == "spm", text(MIDDLE, PREFIX)).otherwise(output)
