"""Vectorised 64-bit hashes of the words, lines and word windows of a batch of texts.

A word is a run of bytes other than ASCII white space. All texts of a batch are laid end to end in one byte
array, so splitting and hashing cost a few numpy passes for each byte and no Python loop over words. Hashes depend on
nothing but the words, so they agree between tasks, runs and machines. Unequal words share a hash with a
probability of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

#: Bytes of text that one numpy pass takes at most, unless a single text is longer.
BATCH_BYTES = 1 << 18

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_PLAIN = mix(np.arange(1, 257, dtype=_U) * _U(_BASE))
_LOWER = _PLAIN.copy()
_LOWER[65:91] = _PLAIN[97:123]
_powers = {"up": np.ones(1, _U), "down": np.ones(1, _U)}


def _power(kind: str, n: int) -> np.ndarray:
    """The first n powers of the odd base, or of its inverse modulo 2**64. Only those for common batches are kept."""
    if len(found := _powers[kind]) < n:
        steps = np.full(max(n, BATCH_BYTES + 4096), _BASE if kind == "up" else pow(_BASE, -1, 1 << 64), _U)
        steps[0] = 1
        found = np.multiply.accumulate(steps)
        if n <= BATCH_BYTES + 4096:
            _powers[kind] = found
    return found[:n]


class Words:
    """The words of some texts: byte bounds, hashes, and for text i the words first[i] to first[i + 1]. Texts may be UTF-8 bytes."""

    def __init__(self, texts: Sequence[str | bytes | None], lower: bool = False):
        parts = [t if isinstance(t, bytes) else (t or "").encode() for t in texts]
        self.raw = np.frombuffer(b"\n".join([*parts, b""]), np.uint8)
        self.text_at = np.concatenate([[0], np.cumsum([len(p) + 1 for p in parts], dtype=np.int64)]).astype(np.int64)
        space = np.concatenate([[True], _SPACE[self.raw]])
        turns = np.flatnonzero(space[1:] != space[:-1])
        self.start, self.end = turns[::2], turns[1::2]
        self.first = np.searchsorted(self.start, self.text_at)
        self._sums = np.zeros(len(self.raw) + 1, _U)
        np.cumsum((_LOWER if lower else _PLAIN)[self.raw] * _power("up", len(self.raw)), out=self._sums[1:])
        self.hash = self.span_hash(self.start, self.end)

    def span_hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the bytes from start to end."""
        return mix((self._sums[end] - self._sums[start]) * _power("down", len(self.raw) + 1)[start])

    def windows(self, width: int) -> np.ndarray:
        """Hashes of all runs of width words, those across two texts included, in word order."""
        n = max(0, len(self.hash) - width + 1)
        out = np.full(n, width, _U)
        for k in range(width):
            out = out * _U(_BASE) + self.hash[k : k + n]
        return mix(out)


def batches(texts: Sequence[str | None]) -> Iterator[tuple[int, int]]:
    """Bounds of runs of texts that fill one numpy pass."""
    start = size = 0
    for i, t in enumerate(texts):
        if size and size + len(t or "") > BATCH_BYTES:
            yield start, i
            start, size = i, 0
        size += len(t or "") + 1
    if size:
        yield start, len(texts)


def shingle_sets(texts: Sequence[str | None], width: int = 5) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of width words, letters A-Z read as a-z.

    A text with fewer words gives one hash of all of them; one without words gives none.
    """
    for a, b in batches(texts):
        w = Words(texts[a:b], lower=True)
        runs = w.windows(width)
        for i in range(b - a):
            lo, hi = w.first[i], w.first[i + 1]
            if hi - lo >= width:
                yield np.unique(runs[lo : hi - width + 1])
            elif hi > lo:
                value = int(hi - lo)
                for h in w.hash[lo:hi].tolist():
                    value = (value * _BASE + h) % (1 << 64)
                yield mix(np.array([value], _U))
            else:
                yield np.empty(0, _U)
