"""Words and word shingles of a text as 64-bit hashes, computed with numpy.

A word is a run of bytes other than ASCII white space; A-Z count as a-z.
Nothing here loops over words in Python.
"""

from __future__ import annotations

import numpy as np

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint64) + np.uint64(1)
_LOWER[ord("A"):ord("Z") + 1] = _LOWER[ord("a"):ord("z") + 1]

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest text seen."""

    def __init__(self) -> None:
        self.grow(1 << 16)

    def grow(self, n: int) -> None:
        self.up = _powers(_BASE, n)
        self.down = _powers(pow(_BASE, -1, 1 << 64), n)


_POWERS = _Powers()


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on all input bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * _STEP
    x = x ^ (x >> np.uint64(29))
    x = x * _STEP
    return x ^ (x >> np.uint64(32))


def words(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte offsets of each word, and its hash."""
    raw = np.frombuffer(text, dtype=np.uint8)
    space = np.ones(len(raw) + 2, dtype=bool)
    space[1:-1] = _SPACE[raw]
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[0::2], edges[1::2]
    if not len(starts):
        return starts, ends, np.empty(0, dtype=np.uint64)
    if len(raw) >= len(_POWERS.up):
        _POWERS.grow(2 * len(raw))
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_LOWER[raw] * _POWERS.up[:len(raw)], out=sums[1:])
    return starts, ends, mix((sums[ends] - sums[starts]) * _POWERS.down[starts])


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of `size` consecutive items, in order.

    A shorter, non-empty sequence counts as a single run.
    """
    size = min(size, len(hashes))
    if not size:
        return hashes
    n = len(hashes) - size + 1
    total = np.full(n, size, dtype=np.uint64)
    for i in range(size):
        total = total * _STEP + hashes[i:i + n]
    return mix(total)


def shingle_set(text: str | bytes | None, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the text's word shingles; empty without words."""
    if not text:
        return np.empty(0, dtype=np.uint64)
    raw = text.encode() if isinstance(text, str) else text
    return np.unique(runs(words(raw)[2], size))


def shingle_sets(texts: list[bytes], size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The shingle sets of several texts at once: each shingle's text number and hash, sorted.

    Equal to `shingle_set` of each text, without its cost per text.
    """
    starts, _, hashes = words(b"\n".join(texts))
    first = np.searchsorted(starts, np.cumsum([0] + [len(text) + 1 for text in texts]))
    counts = np.diff(first)
    of_word = np.repeat(np.arange(len(texts)), counts)
    short = [first[:-1][counts == n] for n in range(1, size)]
    full = np.flatnonzero(of_word[:max(0, len(of_word) - size + 1)] == of_word[size - 1:])
    found = []
    for n, at in enumerate([*short, full], 1):
        total = np.full(len(at), n, dtype=np.uint64)
        for i in range(n):
            total = total * _STEP + hashes[at + i]
        found.append(mix(total))
    owners, found = of_word[np.concatenate([*short, full])], np.concatenate(found)
    order = np.lexsort((found, owners))
    owners, found = owners[order], found[order]
    new = np.ones(len(found), dtype=bool)
    new[1:] = (owners[1:] != owners[:-1]) | (found[1:] != found[:-1])
    return owners[new], found[new]


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    """How many values two sorted arrays of distinct values share."""
    if len(a) > len(b):
        a, b = b, a
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    return int(np.count_nonzero(b[at] == a)) if len(b) else 0
