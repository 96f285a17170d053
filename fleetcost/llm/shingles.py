"""Word shingles of whole texts as 64-bit hashes, computed for many texts at once with numpy."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

SIZE = 5
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256))
_BYTE = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]
_PLACE = np.random.default_rng(6).integers(1, 2**63, SIZE, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number, and of its inverse, modulo 2^64."""
    def run(x: int) -> np.ndarray:
        steps = np.full(size, x, dtype=np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)

    return run(_BASE), run(pow(_BASE, -1, 2**64))


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(32))


def _words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and where each text's words begin in them, with the end added."""
    raw = [t.encode() for t in texts]
    data = np.frombuffer(b" " + b" ".join(raw) + b" ", dtype=np.uint8)
    space = _SPACE[data]
    first = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    last = np.flatnonzero(~space[:-1] & space[1:]) + 1
    power, inverse = _powers(1 << (len(data)).bit_length())
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * power[: len(data)], dtype=np.uint64)])
    hashes = mixed((sums[last] - sums[first]) * inverse[first] + (last - first).astype(np.uint64))
    begins = np.cumsum([1, *[len(r) + 1 for r in raw]])
    return hashes, np.searchsorted(first, begins)


def shingle_sets(texts: list[str], size: int = SIZE) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``size`` words.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased.  A
    text of fewer words has its whole word sequence as the one shingle; without words, none.
    """
    words, at = _words(texts)
    joined = np.zeros(max(0, len(words) - size + 1), np.uint64)
    if len(joined):
        for i in range(size):
            joined += words[i: len(words) - size + 1 + i] * _PLACE[i]
    joined = mixed(joined)
    out = []
    for a, b in zip(at[:-1], at[1:]):
        if b - a >= size:
            out.append(np.unique(joined[a: b - size + 1]))
        else:
            whole = (words[a:b] * _PLACE[: b - a]).sum(dtype=np.uint64, keepdims=True) + np.uint64(b - a)
            out.append(mixed(whole) if b > a else words[:0])
    return out
