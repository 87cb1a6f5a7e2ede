"""A quality classifier that looks at every passage of a document.

Labels exist for whole documents only, though often one part of a text decides. So a
document is a bag of passages (multiple-instance learning): every passage is
encoded, a gated attention learned from the document labels weighs the passages, and
the weighted sum is scored. Whole texts of any length are scored that way.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from matchlake.llm.arrow_text import slices
from matchlake.llm.words import split_words

PASSAGE_WORDS = 64
#: Word classes that a hash of the word gives; their shares stand for its vocabulary.
HASHED = 16
N_FEATURES = 10 + HASHED


class Settings(NamedTuple):
    """Settings of the fit."""

    max_documents: int = 12_000     # labelled documents fitted on
    hidden: int = 24                # size of a passage's code
    gate: int = 12                  # size of the attention
    epochs: int = 30
    batch: int = 64                 # documents
    step: float = 5e-3
    decay: float = 1e-4
    seed: int = 7


def _word_features(distinct: pa.Array) -> np.ndarray:
    """One row per distinct word."""
    def number(values) -> np.ndarray:
        return values.to_numpy(zero_copy_only=False).astype(np.float32)

    chars = np.maximum(number(pc.utf8_length(distinct)), 1)

    def share(pattern: str) -> np.ndarray:
        return number(pc.count_substring_regex(distinct, pattern)) / chars

    shares = [share(p) for p in (r"\p{Lu}", r"\p{Ll}", r"[0-9]", r"[.,;:!?'\"()\-]", r"[#*$%&|<>!]")]
    out = np.zeros((len(distinct), 8 + HASHED), np.float32)
    out[:, 0] = np.log1p(chars)
    out[:, 1:6] = np.stack(shares, axis=1)
    out[:, 6] = shares[0] > 0.6
    out[:, 7] = chars == 1
    plain = pc.utf8_lower(distinct).cast(pa.large_binary())
    data = np.frombuffer(plain.buffers()[2] or b"", np.uint8)
    at = np.frombuffer(plain.buffers()[1], np.int64)[plain.offset : plain.offset + len(plain) + 1]
    weight = np.arange(at[-1] - at[0], dtype=np.uint64) - np.repeat((at[:-1] - at[0]).astype(np.uint64), np.diff(at))
    mixed = (data[at[0] : at[-1]].astype(np.uint64) + np.uint64(257)) * (weight * np.uint64(2654435761) + np.uint64(40503))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed, dtype=np.uint64)])
    code = np.diff(total[at - at[0]])
    code ^= code >> np.uint64(15)
    out[np.arange(len(out)), 8 + (code % np.uint64(HASHED)).astype(int)] = 1
    return out


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature rows of all passages, and where each text's passages start (one entry
    more than there are texts). A text without words has one passage of zeros."""
    words = split_words(texts)
    n_words = np.diff(words.starts)
    count = np.maximum(-(-n_words // PASSAGE_WORDS), 1)
    first = np.concatenate([[0], np.cumsum(count)])
    rows = np.zeros((first[-1], N_FEATURES), np.float32)
    if not len(words.codes):
        return rows, first
    text = words.text_of_word()
    passage = first[text] + (np.arange(len(text)) - words.starts[text]) // PASSAGE_WORDS
    heads = np.flatnonzero(np.append(True, passage[1:] != passage[:-1]))
    sizes = np.diff([*heads, len(passage)]).astype(np.float32)
    own = passage[heads]
    rows[own, : N_FEATURES - 2] = np.add.reduceat(_word_features(words.distinct)[words.codes], heads) / sizes[:, None]
    same = np.append(False, words.codes[1:] == words.codes[:-1])
    rows[own, -2] = np.add.reduceat(same.astype(np.float32), heads) / sizes
    once = np.unique(passage * np.int64(len(words.distinct)) + words.codes) // len(words.distinct)
    rows[own, -1] = np.bincount(once, minlength=first[-1])[own] / sizes
    return rows, first


class Model(NamedTuple):
    """Weights of the passage encoder, the gated attention and the scorer."""

    mean: np.ndarray
    scale: np.ndarray
    encoder: np.ndarray
    encoder_bias: np.ndarray
    value: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    scorer: np.ndarray
    bias: np.ndarray

    def forward(self, rows: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        """Scores of bags; bag i owns ``rows[first[i]:first[i + 1]]``."""
        x = (rows - self.mean) / self.scale
        code = np.tanh(x @ self.encoder + self.encoder_bias)
        value, gate = np.tanh(code @ self.value), 1 / (1 + np.exp(-(code @ self.gate)))
        logit = (value * gate) @ self.attention
        sizes = np.diff(first)
        weight = np.exp(logit - np.repeat(np.maximum.reduceat(logit, first[:-1]), sizes))
        weight /= np.repeat(np.add.reduceat(weight, first[:-1]), sizes)
        bag = np.add.reduceat(code * weight[:, None], first[:-1])
        score = 1 / (1 + np.exp(-np.clip(bag @ self.scorer + self.bias, -30, 30)))
        return {"x": x, "code": code, "value": value, "gate": gate, "weight": weight, "bag": bag, "score": score}

    def gradients(self, rows: np.ndarray, first: np.ndarray, label: np.ndarray) -> list[np.ndarray]:
        """Of the mean log loss, for all weights from ``encoder`` on."""
        f, sizes = self.forward(rows, first), np.diff(first)
        error = (f["score"] - label) / len(label)
        to_bag = np.repeat(error[:, None] * self.scorer, sizes, axis=0)
        by_weight = (to_bag * f["code"]).sum(axis=1)
        mean = np.repeat(np.add.reduceat(by_weight * f["weight"], first[:-1]), sizes)
        to_logit = (f["weight"] * (by_weight - mean))[:, None]
        to_value = to_logit * self.attention * f["gate"] * (1 - f["value"] ** 2)
        to_gate = to_logit * self.attention * f["value"] * f["gate"] * (1 - f["gate"])
        to_code = to_bag * f["weight"][:, None] + to_value @ self.value.T + to_gate @ self.gate.T
        to_code *= 1 - f["code"] ** 2
        return [f["x"].T @ to_code, to_code.sum(axis=0), f["code"].T @ to_value, f["code"].T @ to_gate,
                (to_logit * f["value"] * f["gate"]).sum(axis=0), f["bag"].T @ error, np.array(error.sum())]


def fit(bags: list[np.ndarray], labels: np.ndarray, settings: Settings = Settings()) -> Model:
    """Fit a model on documents given as their passages' feature rows (Adam)."""
    rng = np.random.default_rng(settings.seed)
    rows = np.concatenate(bags)

    def start(*shape: int) -> np.ndarray:
        return rng.normal(0, 1 / np.sqrt(shape[0]), shape)

    model = Model(rows.mean(axis=0), rows.std(axis=0) + 1e-3, start(N_FEATURES, settings.hidden),
                  np.zeros(settings.hidden), start(settings.hidden, settings.gate),
                  start(settings.hidden, settings.gate), start(settings.gate), start(settings.hidden), np.array(0.0))
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in model[2:]]
    step = 0
    for _ in range(settings.epochs):
        order = rng.permutation(len(bags))
        for at in range(0, len(order), settings.batch):
            own = order[at : at + settings.batch]
            first = np.concatenate([[0], np.cumsum([len(bags[i]) for i in own])])
            found = model.gradients(np.concatenate([bags[i] for i in own]), first, labels[own])
            step += 1
            new = []
            for k, (weight, gradient) in enumerate(zip(model[2:], found)):
                m, v = moments[k]
                m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient**2
                moments[k] = m, v
                move = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
                new.append(weight - settings.step * (move + settings.decay * weight))
            model = Model(model.mean, model.scale, *new)
    return model


def train(docs: DataFrame, labels: DataFrame, settings: Settings = Settings(), id_col: str = "doc_id",
          text_col: str = "text", label_col: str = "quality") -> Model | None:
    """Fit on the labelled documents: all of them, or the ``max_documents`` whose
    hashed ids are smallest. Null labels and texts are left out. Without a labelled
    document there is no model."""
    chosen = (labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("_id"), F.col(label_col).alias("_label"))
              .orderBy(F.xxhash64("_id"), "_id", "_label").limit(settings.max_documents))

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2):
            rows, first = passages(batch.column(2))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([rows[a:b].tobytes() for a, b in zip(first, first[1:])])],
                ["id", "label", "passages"])

    joined = docs.join(F.broadcast(chosen), docs[id_col] == F.col("_id"))  # max_documents rows at most
    found = (joined.where(docs[text_col].isNotNull())
             .select(F.col("_id").cast("long").alias("id"), F.col("_label").cast("int").alias("label"), docs[text_col].alias("t"))
             .mapInArrow(featured, "id long, label int, passages binary").toPandas())
    if found.empty:
        return None
    found = found.sort_values(["id", "label"])
    bags = [np.frombuffer(p, np.float32).reshape(-1, N_FEATURES) for p in found["passages"]]
    return fit(bags, found["label"].to_numpy(np.float64), settings)


def score(docs: DataFrame, model: Model | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score`` of every row; a null text counts as empty. Without a model
    every score is 0.5. Other columns are ignored."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = model.forward(*passages(batch.column(1)))["score"] if model else np.full(len(batch), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("t")).mapInArrow(
        scored, "doc_id long, score double")


def held_out(id_column: Column) -> Column:
    """A fixed quarter of all ids, kept from the fit to measure accuracy."""
    return F.crc32(id_column.cast("string").cast("binary")) % 4 == 2
