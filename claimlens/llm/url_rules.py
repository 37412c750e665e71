"""URL rules as one bit-parallel wildcard automaton.

Every rule becomes two globs over ``host + path``: one for the host itself, one for its subdomains.  All
globs are packed into words of 64 bits, one bit for each character, and every URL of a batch carries the
bits of the positions it has reached in all of them.  One character moves all positions at once: a shift,
a mask of what the character fits, and a mask of the wildcards that it may extend (Shift-And).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from claimlens.llm.text_arrays import in_slices, joined_bytes

_PARTS = r"(?s)^(?:(?!://).)*+://([^/?#]*+)([^?#]*+)"


class Rule(NamedTuple):
    """``verdict`` for the URLs of ``host`` and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str


class GlobAutomaton:
    """Globs in which ``*`` stands for any characters but a slash, ``**`` for any at all."""

    def __init__(self, globs: list[str]):
        fits, extends, self.ends = [[]], [""], []
        starts = []
        for glob in globs:
            starts.append(len(fits))
            fits.append([])
            extends.append("")
            rest = glob.encode()
            while rest:
                if rest[:1] == b"*":
                    extends[-1] = "**" if rest[:2] == b"**" else "*"
                    rest = rest.lstrip(b"*")
                else:
                    fits.append([rest[0]])
                    extends.append("")
                    rest = rest[1:]
            self.ends.append(len(fits) - 1)
        self.words = -(-len(fits) // 64)
        self.start = self._packed(np.isin(np.arange(len(fits)), starts)[None])[0]
        table = np.zeros((256, len(fits)), bool)
        for bit, characters in enumerate(fits):
            table[characters, bit] = True
        self.fits = self._packed(table)
        stars = np.tile(np.array([e != "" for e in extends]), (256, 1))
        stars[ord("/")] = [e == "**" for e in extends]
        self.extends = self._packed(stars)

    def _packed(self, bits: np.ndarray) -> np.ndarray:
        padded = np.zeros((len(bits), self.words * 64), bool)
        padded[:, : bits.shape[1]] = bits
        return np.packbits(padded, axis=1, bitorder="little").view("<u8")

    def matches(self, texts: pa.Array) -> np.ndarray:
        """A row for each text and a column for each glob: whether it fits the whole text."""
        data, offsets = joined_bytes(texts)
        lengths = np.diff(offsets) - 1
        order = np.argsort(-lengths, kind="stable")
        state = np.tile(self.start, (len(lengths), 1))
        active = len(lengths)
        for step in range(int(lengths.max(initial=0))):
            active = int(np.searchsorted(-lengths[order[:active]], -step, "left"))
            now, read = state[:active], data[offsets[order[:active]] + step]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:active] = (moved & self.fits[read]) | (now & self.extends[read])
        out = np.empty((len(lengths), len(self.ends)), bool)
        ends = np.array(self.ends, np.int64)
        out[order] = (state[:, ends // 64] >> (ends % 64).astype(np.uint64)) & np.uint64(1)
        return out


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    url = F.coalesce(url, F.lit(""))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(url, _PARTS, 1), capitals, capitals.lower()), F.regexp_extract(url, _PARTS, 2)


def judge(url: Column, rules: list[Rule], default: str = "allow") -> Column:
    """A struct of ``host``, ``path``, ``rule`` and ``verdict`` for each URL.

    The longest rule that fits wins, of equally long ones the first; ``rule`` is its host and path.  A
    URL that no rule fits has a null ``rule`` and the ``default`` verdict.
    """
    ranked = sorted(rules, key=lambda r: -len(r.host + r.path))
    automaton = GlobAutomaton([f"{start}{r.host}{r.path}**" for r in ranked for start in ("", "*.")])
    names = pa.array([*(r.host + r.path for r in ranked), None], pa.string())
    verdicts = pa.array([*(r.verdict for r in ranked), default], pa.string())

    @F.arrow_udf("rule string, verdict string")
    def judged(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            fits = [np.zeros((0, 2 * len(ranked)), bool), *map(automaton.matches, in_slices(batch))]
            fits = np.concatenate(fits).reshape(len(batch), len(ranked), 2).any(axis=2)
            first = pa.array(np.where(fits.any(axis=1), fits.argmax(axis=1) if ranked else 0, len(ranked)))
            yield pa.StructArray.from_arrays([names.take(first), verdicts.take(first)], ["rule", "verdict"])

    host, path = host_and_path(url)
    found = judged(F.concat(host, path))
    return F.struct(host.alias("host"), path.alias("path"), found["rule"].alias("rule"), found["verdict"].alias("verdict"))
