"""Toxicity by multiple-instance learning.

Labels say that a document is toxic, not where.  Each sentence gets its own probability from its words,
and the document is toxic if any sentence is (noisy-or).  Training fits the sentence model through that
combination to the document labels alone, after which it also tells the offending sentences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.sampling import labelled_sample
from claimlens.llm.text_arrays import MARKS, in_slices, joined_bytes, mix, prefix_sums, span_hashes, sums_by_text, words_of

BUCKETS = 1 << 18

#: Bytes of a word's beginning that are features beside the whole word, for inflected and compound words.
STEMS = (4, 5, 7)
_STOPS = np.zeros(256, bool)
_STOPS[[ord(c) for c in ".!?\n"]] = True


def sentence_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all words and their stems; where each sentence's begin; each text's first sentence; sentences' byte spans.

    A sentence ends after a full stop, exclamation or question mark or line end.  Case and punctuation
    are left out of words; sentences without a word don't count.
    """
    data, offsets = joined_bytes(pc.utf8_lower(texts))
    kept = ~MARKS[data]
    letters, place = data[kept], np.flatnonzero(kept)
    starts, ends = words_of(letters)
    sums = prefix_sums(letters)
    parts = [span_hashes(sums, starts, ends), *(span_hashes(sums, starts, np.minimum(starts + n, ends)) + np.uint64(n) for n in STEMS)]
    buckets = (mix(np.stack(parts, axis=1)) >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64).ravel()
    number = np.cumsum(_STOPS[data])[place[starts]] if len(starts) else starts
    first = np.flatnonzero(np.diff(number, prepend=-1))
    spans = np.stack([place[starts[first]], place[ends[np.append(first[1:], len(starts)) - 1] - 1] + 1], axis=1) if len(first) else np.zeros((0, 2), np.int64)
    return buckets, np.append(first, len(starts)) * (1 + len(STEMS)), np.searchsorted(spans[:, 0], offsets), spans


@dataclass
class SentenceModel:
    weights: np.ndarray
    bias: float

    def sentence_logits(self, buckets: np.ndarray, sentences: np.ndarray) -> np.ndarray:
        return sums_by_text(self.weights[buckets], sentences) + self.bias

    def score(self, texts: pa.Array) -> tuple[np.ndarray, list[list[dict]]]:
        """Each text's probability to be toxic, and its sentences that are likely so themselves."""
        buckets, sentences, bounds, spans = sentence_words(texts)
        logits = self.sentence_logits(buckets, sentences)
        scores = 1 - np.exp(-sums_by_text(np.logaddexp(0, logits), bounds))
        data, _ = joined_bytes(texts)
        offending: list[list[dict]] = [[] for _ in range(len(texts))]
        same = len(data) == len(joined_bytes(pc.utf8_lower(texts))[0])  # else places are those of the lower-cased text
        source = data if same else joined_bytes(pc.utf8_lower(texts))[0]
        for i in np.flatnonzero(logits > 0).tolist():
            words = source[spans[i, 0] : spans[i, 1]].tobytes().decode(errors="replace")
            offending[int(np.searchsorted(bounds, i, "right")) - 1].append({"sentence": words, "score": float(1 / (1 + np.exp(-logits[i])))})
        return scores, offending


def train(texts: list[str], labels: np.ndarray, weights: np.ndarray, rounds: int = 150, rate: float = 0.05, decay: float = 3e-4) -> SentenceModel:
    """Fit the sentence model to document labels by gradient steps through the noisy-or.

    With ``S`` the sum of ``log(1 + exp(logit))`` over a document's sentences, ``exp(-S)`` is the
    probability that none is toxic.
    """
    parts = [sentence_words(t) for t in in_slices(pa.array(texts, pa.string()))]
    buckets = np.concatenate([p[0] for p in parts])
    per_sentence = np.concatenate([np.diff(p[1]) for p in parts])
    per_text = np.concatenate([np.diff(p[2]) for p in parts])
    seen, column = np.unique(buckets, return_inverse=True)
    sentences, bounds = np.append(0, np.cumsum(per_sentence)), np.append(0, np.cumsum(per_text))
    of_word, of_sentence = np.repeat(np.arange(len(per_sentence)), per_sentence), np.repeat(np.arange(len(texts)), per_text)
    values, moments = np.append(np.zeros(len(seen)), -5.0), np.zeros((2, len(seen) + 1))
    for step in range(1, rounds + 1):
        logits = sums_by_text(values[column], sentences) + values[-1]
        total = np.maximum(sums_by_text(np.logaddexp(0, logits), bounds), 1e-9)
        slope = weights * np.where(labels > 0, -1 / np.expm1(np.minimum(total, 50)), 1.0)
        by_sentence = slope[of_sentence] / (1 + np.exp(-np.clip(logits, -50, 50)))
        gradient = np.append(np.bincount(column, by_sentence[of_word], len(seen)), by_sentence.sum()) / weights.sum()
        gradient[:-1] += decay * np.sign(values[:-1])
        moments = np.array([[0.9], [0.99]]) * moments + np.array([[0.1], [0.01]]) * np.stack([gradient, gradient**2])
        values -= rate * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
    full = np.zeros(BUCKETS, np.float32)
    full[seen] = values[:-1]
    return SentenceModel(full, float(values[-1]))


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", rows_per_class: int = 2000) -> SentenceModel:
    """Learn from at most ``rows_per_class`` labelled documents of each class, chosen by hashed key.

    Classes are weighted by their numbers among all labels.  With no label of a class every score is that
    of the other.
    """
    sample = labelled_sample(docs, labels, key, text, label, rows_per_class)
    if sample["label"].nunique() < 2:
        return SentenceModel(np.zeros(BUCKETS, np.float32), 20.0 if (sample["label"] == 1).any() else -20.0)
    return train(sample["text"].tolist(), sample["label"].to_numpy(), sample["weight"].to_numpy())


def toxicity(model: SentenceModel, text: Column) -> Column:
    """A struct of ``score`` (0 to 1) and the offending ``sentences``, for null and empty texts too."""
    from pyspark import SparkContext

    shared = SparkContext.getOrCreate().broadcast(model)
    kind = pa.list_(pa.struct([("sentence", pa.string()), ("score", pa.float64())]))

    @F.arrow_udf("score double, sentences array<struct<sentence: string, score: double>>")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [shared.value.score(texts) for texts in in_slices(batch)]
            scores = np.concatenate([np.zeros(0), *(f[0] for f in found)])
            yield pa.StructArray.from_arrays([pa.array(scores), pa.array([s for f in found for s in f[1]], kind)], ["score", "sentences"])

    return scored(text)
