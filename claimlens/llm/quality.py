"""Text quality with a factorisation machine.

Features are hashed words, figures on a text's make-up, each as the range that it falls in, and its
length.  The machine adds to a linear score the interaction of every pair of features, with weights that
are products of short vectors.  Half the difference between the squared sum and the sum of squares of
these vectors gives all interactions at once, so a score takes time linear in the number of features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.sampling import labelled_sample
from claimlens.llm.text_arrays import LOWER, MARKS, SPACES, in_slices, joined_bytes, prefix_sums, span_hashes, sums_by_text, words_of

WORD_BUCKETS = 1 << 17
_RANGES = 16
_BYTES = np.arange(256)
_KINDS = np.stack(
    [(_BYTES >= ord("A")) & (_BYTES <= ord("Z")), (_BYTES >= ord("0")) & (_BYTES <= ord("9")), MARKS, SPACES, _BYTES == ord("\n"), _BYTES >= 128],
    axis=1,
)
_FIGURES = _KINDS.shape[1] + 5
BUCKETS = WORD_BUCKETS + _FIGURES * _RANGES


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers and values of all texts one after the other, and where each text's begin."""
    data, offsets = joined_bytes(texts)
    size = np.diff(offsets)
    starts, ends = words_of(data)
    words = np.searchsorted(starts, offsets)
    n = np.maximum(np.diff(words), 1)
    hashes = span_hashes(prefix_sums(LOWER[data]), starts, ends)
    bucket = (hashes >> np.uint64(64 - WORD_BUCKETS.bit_length() + 1)).astype(np.int64)
    text = np.repeat(np.arange(len(size)), np.diff(words))

    shares = [sums_by_text(_KINDS[:, k][data], offsets) / size for k in range(_KINDS.shape[1])]
    again = np.append(False, (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])) if len(hashes) else np.zeros(0, bool)
    kinds = np.bincount(np.unique(text * WORD_BUCKETS + bucket) // WORD_BUCKETS, minlength=len(size))
    marked = MARKS[data[ends - 1]] if len(ends) else again
    shares += [sums_by_text(again, words) / n, kinds / n, sums_by_text(marked, words) / n]
    ranges = np.floor(np.sqrt(np.stack(shares, axis=1)) * (_RANGES - 1))
    lengths = np.stack([np.log2(size), np.clip(size / n, 1, 32) / 2], axis=1)
    ranges = np.minimum(np.concatenate([ranges, lengths], axis=1), _RANGES - 1).astype(np.int64)
    figures = WORD_BUCKETS + np.arange(_FIGURES) * _RANGES + ranges

    texts_of = np.concatenate([text, np.repeat(np.arange(len(size)), _FIGURES)])
    keys, counts = np.unique(texts_of * BUCKETS + np.concatenate([bucket, figures.ravel()]), return_counts=True)
    of, numbers = np.divmod(keys, BUCKETS)
    words_only = np.where(numbers < WORD_BUCKETS, counts, 0.0)
    norm = np.sqrt(np.maximum(np.bincount(of, words_only**2, len(size)), 1))
    values = np.where(numbers < WORD_BUCKETS, words_only / norm[of], 1 / np.sqrt(_FIGURES))
    return numbers, values, np.searchsorted(of, np.arange(len(size) + 1))


@dataclass
class FactorisationMachine:
    """``table`` has each feature's linear weight, then its vector."""

    table: np.ndarray
    bias: float

    def logits(self, numbers: np.ndarray, values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each text's logit and its summed vector."""
        weighted = self.table[numbers] * values[:, None]
        sums = sums_by_text(weighted, bounds)
        squares = sums_by_text(np.square(weighted[:, 1:]).sum(axis=1), bounds)
        return self.bias + sums[:, 0] + 0.5 * (np.square(sums[:, 1:]).sum(axis=1) - squares), sums[:, 1:]


def train(texts: list[str], labels: np.ndarray, weights: np.ndarray, rank: int = 6, rounds: int = 40, rate: float = 0.05, decay: float = 1e-4, least_texts: int = 5) -> FactorisationMachine:
    """Fit to 0 and 1 labels by gradient steps on the weighted log loss.

    Features of fewer than ``least_texts`` texts are left at zero.
    """
    parts = [features(t) for t in in_slices(pa.array(texts, pa.string()))]
    numbers = np.concatenate([p[0] for p in parts])
    text = np.repeat(np.arange(len(texts)), np.concatenate([np.diff(p[2]) for p in parts]))
    common = np.bincount(numbers, minlength=BUCKETS)[numbers] >= least_texts
    seen, column = np.unique(numbers[common], return_inverse=True)
    values = np.concatenate([p[1] for p in parts])[common].astype(np.float32)
    text = text[common]
    bounds = np.searchsorted(text, np.arange(len(texts) + 1))
    by_feature = np.argsort(column, kind="stable")
    of_feature = np.searchsorted(column[by_feature], np.arange(len(seen) + 1))
    table = np.random.default_rng(5).normal(0, 0.05, (len(seen), rank + 1)).astype(np.float32)
    table[:, 0] = 0
    machine = FactorisationMachine(table, 0.0)
    share = weights / weights.sum()
    first, second, bias_moments = np.zeros_like(table), np.zeros_like(table), np.zeros(2)
    for step in range(1, rounds + 1):
        logits, sums = machine.logits(column, values, bounds)
        slope = share * (1 / (1 + np.exp(-np.clip(logits, -50, 50))) - labels)
        pull = (slope[text] * values).astype(np.float32)
        inner = sums.astype(np.float32)[text] - table[column, 1:] * values[:, None]
        gradient = np.concatenate([pull[:, None], pull[:, None] * inner], axis=1)
        gradient = sums_by_text(gradient[by_feature], of_feature).astype(np.float32) + decay * table
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        table -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-7)
        bias_moments = np.array([0.9, 0.99]) * bias_moments + np.array([0.1, 0.01]) * np.array([slope.sum(), slope.sum() ** 2])
        machine.bias -= rate * (bias_moments[0] / (1 - 0.9**step)) / (np.sqrt(bias_moments[1] / (1 - 0.99**step)) + 1e-7)
    full = np.zeros((BUCKETS, rank + 1), np.float32)
    full[seen] = table
    return FactorisationMachine(full, float(machine.bias))


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", rows_per_class: int = 2000) -> FactorisationMachine:
    """Learn from at most ``rows_per_class`` labelled documents of each class, chosen by hashed key.

    Classes are weighted by their numbers among all labels.  With no label of a class every score is that
    of the other.
    """
    sample = labelled_sample(docs, labels, key, text, label, rows_per_class)
    if sample["label"].nunique() < 2:
        return FactorisationMachine(np.zeros((BUCKETS, 2), np.float32), 20.0 if (sample["label"] == 1).any() else -20.0)
    return train(sample["text"].tolist(), sample["label"].to_numpy(), sample["weight"].to_numpy())


def quality(machine: FactorisationMachine, text: Column) -> Column:
    """Each text's probability to be good, for null and empty texts too."""
    from pyspark import SparkContext

    shared = SparkContext.getOrCreate().broadcast(machine)

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            logits = [np.zeros(0), *(shared.value.logits(*features(texts))[0] for texts in in_slices(batch))]
            yield pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(logits), -50, 50))))

    return scored(text)
