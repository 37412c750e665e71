"""Language identification with interpolated Kneser-Ney character models.

One character model per language is learned from labelled texts.  All models share sorted arrays of
hashed n-grams, one per order, whose rows hold every language's log probability, so each character of
a text costs one search for all languages together.  A text gets the language with the lowest
cross-entropy per character.  It is rejected when even that one is far above what labelled texts of
its length show, as for text in a language that was never learned, or for noise.

Only letters count: case is folded and every run of other characters is one space.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.sampling import bounded_sample
from claimlens.llm.text_arrays import SortedTable, in_slices, sums_by_text, tidy

#: Bits of one character in an n-gram key; characters beyond share their low bits.
BITS = 12
UNKNOWN = "und"
_FOLDED: list[np.ndarray] = []


def _folding() -> np.ndarray:
    """For each code point its folded letter, or 0 for what is no letter."""
    if not _FOLDED:
        codes = map(chr, range(0x110000))
        _FOLDED.append(np.fromiter((ord(c.lower()[0]) if c.isalpha() else 0 for c in codes), np.uint32, 0x110000))
    return _FOLDED[0]


def letter_grams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys of the n-grams that end at each kept character, and where each text's keys start."""
    lengths = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    codes = np.frombuffer("".join(t + "\n" for t in texts.to_pylist()).encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = _folding()[codes]
    starts = np.concatenate([[0], np.cumsum(lengths)])
    kept = letters != 0
    kept[1:] |= kept[:-1]
    first = starts[:-1][lengths > 0]
    kept[first] = letters[first] != 0
    bounds = np.concatenate([[0], np.cumsum(kept)])[starts]
    known = letters[kept]
    ids = np.where(known == 0, 0, known % ((1 << BITS) - 1) + 1).astype(np.int64)
    keys = ids.copy()
    for back in range(1, order):
        earlier = np.zeros_like(ids)
        earlier[back:] = ids[:-back]
        for step in range(back):  # what stands before a text is space, not the text before it
            at = bounds[:-1] + step
            earlier[at[at < bounds[1:]]] = 0
        keys |= earlier << (BITS * back)
    return keys, bounds


@dataclass
class LanguageModel:
    languages: list[str]
    order: int
    grams: list[SortedTable]  # by order, from 1
    log_p: list[np.ndarray]
    contexts: list[SortedTable]
    log_backoff: list[np.ndarray]
    usual: float = 0.0  # nats a character of labelled texts
    spread: float = np.inf  # the largest usual excess, times the root of the length

    def log_probabilities(self, keys: np.ndarray) -> np.ndarray:
        """Log probability of each key's last character after the others, by language."""
        total = np.zeros((len(keys), len(self.languages)), np.float32)
        left = np.arange(len(keys))
        for n in range(self.order, 0, -1):
            row = self.grams[n - 1].find(keys)
            hit = row >= 0
            total[left[hit]] += self.log_p[n - 1][row[hit]]
            left, keys = left[~hit], keys[~hit]
            if not len(left):
                return total
            row = self.contexts[n - 1].find(keys >> BITS)
            seen = row >= 0
            total[left[seen]] += self.log_backoff[n - 1][row[seen]]
            keys = keys & ((1 << (BITS * (n - 1))) - 1)
        total[left] -= BITS * np.log(2)  # a character never seen: one of all
        return total

    def entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Nats a character by text and language, and each text's number of counted characters."""
        keys, bounds = letter_grams(texts, self.order)
        n = np.diff(bounds)
        if not self.languages:
            return np.full((len(n), 1), np.nan), n
        return -sums_by_text(self.log_probabilities(keys), bounds) / np.maximum(n, 1)[:, None], n


def _smoothed(keys: np.ndarray, counts: np.ndarray, order: int) -> list[tuple]:
    """One language's Kneser-Ney tables by order: keys, probabilities, contexts and their backoff."""
    levels = []
    for n in range(order, 0, -1):
        levels.append((keys, counts))
        keys, counts = np.unique(keys & ((1 << (BITS * (n - 1))) - 1), return_counts=True)
    out, lower_keys, lower = [], np.zeros(1, np.int64), np.array([1 / (1 << BITS)])
    for keys, counts in reversed(levels):
        once, twice = np.sum(counts == 1), np.sum(counts == 2)
        discount = once / (once + 2 * twice) if once and twice else 0.5
        contexts, of, kinds = np.unique(keys >> BITS, return_inverse=True, return_counts=True)
        totals = np.bincount(of, counts)
        backoff = discount * kinds / totals
        shorter = keys & ((1 << (BITS * len(out))) - 1)
        p = (counts - discount) / totals[of] + backoff[of] * lower[np.searchsorted(lower_keys, shorter)]
        out.append((keys, p, contexts, backoff))
        lower_keys, lower = keys, p
    return out


def build_model(languages: list[str], counted: list[tuple[np.ndarray, np.ndarray]], order: int) -> LanguageModel:
    """The shared tables of all languages from each one's distinct n-gram keys and their counts."""
    own = []
    for keys, counts in counted:
        by_key = np.argsort(keys)
        own.append(_smoothed(keys[by_key], counts[by_key], order))
    model = LanguageModel(languages, order, [], [], [], [])
    shorter_keys, shorter_p = np.zeros(1, np.int64), np.full((1, len(languages)), -BITS * np.log(2))
    for n in range(order):
        contexts = np.unique(np.concatenate([t[n][2] for t in own]))
        backoff = np.zeros((len(contexts), len(languages)))
        keys = np.unique(np.concatenate([t[n][0] for t in own]))
        for i, t in enumerate(own):
            backoff[np.searchsorted(contexts, t[n][2]), i] = np.log(t[n][3])
        at = np.searchsorted(shorter_keys, keys & ((1 << (BITS * n)) - 1))
        log_p = backoff[np.searchsorted(contexts, keys >> BITS)] + shorter_p[at]
        for i, t in enumerate(own):
            log_p[np.searchsorted(keys, t[n][0]), i] = np.log(t[n][1])
        model.grams.append(SortedTable(keys))
        model.log_p.append(log_p.astype(np.float32))
        model.contexts.append(SortedTable(contexts))
        model.log_backoff.append(backoff.astype(np.float32))
        shorter_keys, shorter_p = keys, log_p
    return model


def fit(
    labelled: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    language: str = "lang",
    order: int = 5,
    texts_per_language: int = 1500,
    slack: float = 1.5,
) -> LanguageModel:
    """Learn the languages of ``labelled`` rows.

    At most ``texts_per_language`` whole texts of each language are used, chosen by hashed key, which
    bounds the model whatever the table's size.  A tenth of them is kept out of the counts and sets
    the rejection bound: a text is rejected when its cross-entropy exceeds the usual one by ``slack``
    times the most that a thousand such texts show at its length.

    Rows with a null text, language or key are left out.  A model that has learned no language calls
    every text ``und`` and rejects only those without a letter.
    """
    rows = bounded_sample(labelled.where(F.col(text).isNotNull()), key, language, texts_per_language).select(
        F.col(language).alias("lang"), F.col(text).alias("text"), (F.xxhash64(F.lit("hold"), key) % 10 == 0).alias("aside")
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                for texts in in_slices(batch["text"].filter(pc.equal(batch["lang"], lang))):
                    keys, n = np.unique(letter_grams(texts, order)[0], return_counts=True)
                    yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(keys), pa.string()), "gram": keys, "n": n})

    counts = (
        rows.where("not aside").mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    )
    languages = sorted(pc.unique(counts["lang"]).to_pylist())
    if not languages:
        return LanguageModel([], order, [], [], [], [])
    own = (counts.filter(pc.equal(counts["lang"], lang)) for lang in languages)
    model = build_model(languages, [(t["gram"].to_numpy(), t["n"].to_numpy()) for t in own], order)
    aside = rows.where("aside").select(identify(model, F.col("text")).alias("r")).select("r.*").where("n_letters > 0").toPandas()
    if len(aside):
        model.usual = float(aside["cross_entropy"].median())
        excess = (aside["cross_entropy"] - model.usual) * np.sqrt(np.minimum(aside["n_letters"], 400))
        model.spread = slack * max(float(excess.quantile(0.999)), 1e-3)
    return model


def identify(model: LanguageModel, text: Column) -> Column:
    """A struct of ``lang``, ``score``, ``cross_entropy``, ``n_letters`` and ``rejected`` for each text.

    ``score`` is the chosen language's share of the likelihood when all are equally likely at first.
    Null texts and texts without a letter get ``und``, score 0, no cross-entropy, and are rejected.
    """
    shared = _context().broadcast(model)

    @F.arrow_udf("lang string, score double, cross_entropy double, n_letters long, rejected boolean")
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        m = shared.value
        names = pa.array([*m.languages, UNKNOWN])

        def rated(batch: pa.Array) -> pa.Array:
            parts = [m.entropies(t) for t in in_slices(batch, max(1 << 16, (1 << 20) // max(4, len(m.languages))))]
            by_language = np.concatenate([p[0] for p in parts]) if parts else np.zeros((0, max(1, len(m.languages))))
            n = np.concatenate([p[1] for p in parts]) if parts else np.zeros(0, np.int64)
            best = by_language.argmin(axis=1) if len(n) else np.zeros(0, np.int64)
            lowest = by_language.min(axis=1) if len(n) else np.zeros(0)
            share = 1 / np.exp((lowest[:, None] - by_language) * n[:, None]).sum(axis=1)
            empty = n == 0
            share = np.nan_to_num(share)
            excess = (lowest - m.usual) * np.sqrt(np.minimum(n, 400))
            return pa.StructArray.from_arrays(
                [
                    names.take(pa.array(np.where(empty, len(m.languages), best))),
                    pa.array(np.where(empty, 0.0, share)),
                    pa.array(lowest, mask=empty | np.isnan(lowest)),
                    pa.array(n),
                    pa.array(empty | (excess > m.spread)),
                ],
                ["lang", "score", "cross_entropy", "n_letters", "rejected"],
            )

        yield from map(rated, tidy(batches))

    return predicted.asNondeterministic()(text)  # else a filter on the result would compute it once more


def _context():
    from pyspark import SparkContext

    return SparkContext.getOrCreate()
