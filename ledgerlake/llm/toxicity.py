"""Toxicity classifier that does not react to which group a sentence names.

A logistic model over word and word-stem features is fitted on labelled texts.
Each text that names a group is also rewritten to name another one, and the
fit penalises any change of the score between the two, so that neutral
mentions of a group do not count as evidence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.common import labelled_sample
from ledgerlake.llm.hashing import prefix_hashes, text_slices

#: Terms that name a group; any term of a line may stand for any other of it.
IDENTITY_TERMS = (
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("women", "men"),
    ("woman", "man"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("black", "white", "asian", "latino", "arab"),
    ("africans", "americans", "europeans", "mexicans", "chinese", "indians"),
    ("immigrants", "refugees", "natives", "foreigners"),
    ("disabled", "deaf", "blind", "elderly", "young"),
)
_PEERS = {term: line for line in IDENTITY_TERMS for term in line}
_TERM = re.compile(r"\b(" + "|".join(sorted(_PEERS, key=len, reverse=True)) + r")\b", re.I)

FEATURE_BITS = 22
#: Words that are judged together.
WINDOW = 200
#: Word beginnings, in bytes, that count as features besides whole words.
STEMS = (4, 5, 6)


def swap_identities(text: str, step: int = 1) -> str:
    """The text with every group term replaced by the term ``step`` places on in its line."""

    def other(m: re.Match) -> str:
        line = _PEERS[m[0].lower()]
        return line[(line.index(m[0].lower()) + step) % len(line)]

    return _TERM.sub(other, text)


def word_features(column: pa.Array) -> Iterator[np.ndarray]:
    """Word and stem features of each text, as numbers below 2**FEATURE_BITS; one column per word."""
    for _, data, offsets in text_slices(column):
        hashes, first = prefix_hashes(data, offsets, STEMS)
        cells = (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)
        for a, b in zip(first[:-1], first[1:]):
            yield cells[:, a:b]


def text_features(column: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct word and stem features."""
    return map(np.unique, word_features(column))


@dataclass(frozen=True)
class ToxicityModel:
    """Features in ascending order, their weights, and the score's constant part."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, column: pa.Array) -> np.ndarray:
        """The score of each text's most toxic window of ``WINDOW`` words.

        Windows overlap by half and cover the whole text.  Without them, a long
        text would gather evidence by its length alone.
        """
        table = np.zeros(1 << FEATURE_BITS, np.float32)
        table[self.features] = self.weights
        evidence = []
        for words in word_features(column):
            starts = range(0, max(1, words.shape[1] - WINDOW // 2), WINDOW // 2)
            evidence.append(max(float(table[np.unique(words[:, s : s + WINDOW])].sum()) for s in starts))
        return 1 / (1 + np.exp(-(self.bias + np.array(evidence))))


def _incidence(rows: list[np.ndarray], chosen: np.ndarray) -> np.ndarray:
    out = np.zeros((len(rows), len(chosen)), np.float32)
    for i, r in enumerate(rows):
        out[i, np.flatnonzero(np.isin(chosen, r, assume_unique=True))] = 1
    return out


def fit(
    rows: list[np.ndarray],
    swapped: list[np.ndarray | None],
    labels: np.ndarray,
    max_features: int = 1024,
    fairness: float = 10.0,
    passes: int = 400,
) -> ToxicityModel:
    """Fit the classifier on features of labelled texts and of their rewritten forms.

    The features that toxic texts hold significantly more often compete for
    ``max_features`` places.  ``fairness`` weighs the squared change of the
    score between a text and its rewritten form.
    """
    positive = labels == 1
    n1, n0 = max(1, positive.sum()), max(1, (~positive).sum())
    counts = [
        np.bincount(np.concatenate([r for r, p in zip(rows, positive) if p == side] or [np.zeros(0, int)]), minlength=1 << FEATURE_BITS)
        for side in (True, False)
    ]
    share = (counts[0] + counts[1] + 1) / (n1 + n0 + 2)
    lift = (counts[0] / n1 - counts[1] / n0) / np.sqrt(share * (1 - share) * (1 / n1 + 1 / n0))
    top = np.argsort(-lift, kind="stable")[:max_features]
    chosen = np.sort(top[lift[top] > 4])
    x = _incidence(rows, chosen)
    pairs = [i for i, s in enumerate(swapped) if s is not None]
    change = _incidence([swapped[i] for i in pairs], chosen) - x[pairs]
    w, b = np.zeros(len(chosen), np.float32), float(np.log(n1 / n0))
    scale = np.array([0.5 / n1, 0.5 / n0])[np.where(positive, 0, 1)]
    square, square_b = np.full(len(chosen), 1e-8, np.float32), 1e-8
    for _ in range(passes):
        error = (1 / (1 + np.exp(-(x @ w + b))) - positive) * scale
        slope = x.T @ error.astype(np.float32) + 1e-5 * w
        if len(pairs):
            slope += fairness / len(pairs) * (change.T @ (change @ w))
        square, square_b = square + slope**2, square_b + error.sum() ** 2
        w = np.maximum(w - 0.5 * slope / np.sqrt(square), 0)
        b -= 0.5 * error.sum() / np.sqrt(square_b)
    return ToxicityModel(chosen, w.astype(np.float32), float(b))


def train_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 12_000, **settings) -> ToxicityModel:
    """Fit on the whole texts of about ``sample`` labelled documents (``doc_id, toxic``).

    Only the samples' hashed features reach the driver, about 4 kB for each.
    """
    chosen = labelled_sample(labels, "toxic", sample)
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            other = [swap_identities(t or "") for t in texts]
            plain = list(text_features(batch.column("text")))
            moved = iter(text_features(pa.array([o for o, t in zip(other, texts) if o != (t or "")], pa.string())))
            moved = [next(moved) if o != (t or "") else None for o, t in zip(other, texts)]
            kind = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(plain, kind), pa.array(moved, kind)], names=["label", "plain", "moved"])

    table = known.mapInArrow(features, "label int, plain array<int>, moved array<int>").toArrow()
    lists = {c: [x.values.to_numpy() if x.is_valid else None for x in table[c]] for c in ("plain", "moved")}
    return fit(lists["plain"], lists["moved"], table["label"].to_numpy(), **settings)


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """``doc_id, score, predicted`` for every document; NULL text scores like empty text.

    Long texts are judged window by window, so their length does not count against them.
    """
    schema = T.StructType([docs.schema["doc_id"], T.StructField("score", T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(model.score(batch.column("text")), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], names=schema.names)

    scored = docs.select("doc_id", "text").mapInArrow(score, schema)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
