"""Find stretches of text in which the same few words repeat over and over, and cut them down.

A *run* is a stretch of words with smallest period ``q`` (words ``q`` apart are equal) that is at
least four periods and six words long and that no neighbouring word extends.  All runs of a
text of n words are found in O(n log^2 n) steps, whatever their periods:

1. Runs of the smallest periods are found directly, by comparing the words with themselves shifted.
2. For each larger scale ``t``, a power of two, some positions are selected by hashes alone: a
   position is in the *synchronising set* if the smallest hash of the ``t``-word pieces that begin
   in the ``t + 1`` places from there on is that of the first or the last of them.  Whether it is
   depends on the next ``2 t`` words only, so equal passages have equal sets of positions.
3. Two neighbouring positions with the same ``2 t`` words after them propose their distance as a
   period.  A run whose period lies between ``t`` and ``2 t`` always holds such a pair.
4. Pieces that themselves repeat with a period of at most ``t / 4`` are left out of the sets, which
   would otherwise hold every position there.  Those regions are the runs found at smaller scales.

Proposed periods are extended both ways to whole runs by comparing hashes of prefixes.  The texts of
a batch are searched together, with a word of its own between any two.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcost.llm.shared import by_size
from fleetcost.llm.shingles import mixed

LEAST_PERIODS = 4
LEAST_WORDS = 6
#: Periods below this are looked for directly; a power of two.
DIRECT = 8

_FOUND = "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, strongest int, collapsed string"


class _Prefixes:
    """Hashes of all prefixes of a sequence, to compare any two stretches of it at once."""

    _BASE = 0x9E3779B97F4A7C15

    def __init__(self, words: np.ndarray):
        steps = np.full(len(words) + 1, self._BASE, np.uint64)
        steps[0] = 1
        self.power = np.cumprod(steps, dtype=np.uint64)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * self.power[:-1], dtype=np.uint64)])
        self.size = len(words)

    def equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the stretches of ``length`` words from ``a`` and from ``b`` on, with a <= b, are equal."""
        return (self.sums[a + length] - self.sums[a]) * self.power[b - a] == self.sums[b + length] - self.sums[b]

    def agree(self, a: np.ndarray, b: np.ndarray, backwards: bool = False) -> np.ndarray:
        """How many words from ``a`` and ``b`` on (or before them), with a < b, are equal."""
        room = a.copy() if backwards else self.size - b
        same = np.zeros(len(a), np.int64)
        step = 1 << int(room.max(initial=0)).bit_length()
        while step:
            more = same + step
            fits = np.flatnonzero(more <= room)
            at, length = (more[fits], more[fits]) if backwards else (0, more[fits])
            good = fits[self.equal(a[fits] - at, b[fits] - at, length)]
            same[good] += step
            step >>= 1
        return same


def _least_over(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of every ``size + 1`` neighbouring values; ``size`` is a power of two."""
    step = 1
    while step < size:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[:-1], values[1:])


def find_runs(words: np.ndarray, longest: int | None = None) -> np.ndarray:
    """All runs of at least four periods in a sequence of word hashes, as rows (start, length, period).

    ``longest`` bounds the length of runs, where the caller knows one; it only saves time.
    """
    n = len(words)
    longest = n if longest is None else min(n, longest)
    prefixes = _Prefixes(words)
    runs = np.zeros((0, 3), np.int64)

    def add(at: np.ndarray, period: np.ndarray) -> None:
        nonlocal runs
        before = prefixes.agree(at, at + period, backwards=True)
        length = before + prefixes.agree(at, at + period) + period
        found = np.column_stack([at - before, length, period])[length >= LEAST_PERIODS * period]
        # The same stretch also repeats with every multiple of its smallest period.
        found = np.concatenate([runs, found])
        found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
        fresh = np.ones(len(found), bool)
        fresh[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
        runs = found[fresh]

    for period in range(1, min(DIRECT, longest // LEAST_PERIODS + 1)):
        same = np.concatenate([[False], words[:-period] == words[period:], [False]])
        edges = np.flatnonzero(same[1:] != same[:-1])
        begin, end = edges[::2], edges[1::2]
        long = end - begin >= (LEAST_PERIODS - 1) * period
        add(begin[long], np.full(long.sum(), period))

    pieces, scale = words, 1  # hashes of the ``scale`` words from each position on
    while LEAST_PERIODS * scale <= longest:
        following = mixed(pieces[:-scale] * np.uint64(31) + pieces[scale:])
        if scale >= DIRECT:
            chosen = pieces.copy()
            last = np.iinfo(np.uint64).max
            for start, length, _ in runs[(runs[:, 2] * LEAST_PERIODS <= scale) & (runs[:, 1] >= scale)]:
                chosen[start: start + length - scale + 1] = last
            least = _least_over(chosen, scale)[: len(following)]
            m = len(least)
            at = np.flatnonzero((least != last) & ((least == chosen[:m]) | (least == chosen[scale: scale + m])))
            order = at[np.argsort(following[at], kind="stable")]
            a, b = order[:-1], order[1:]
            close = (following[a] == following[b]) & (b - a >= scale) & (b - a < 2 * scale)
            add(a[close], (b - a)[close])
        pieces, scale = following, 2 * scale
    return runs


def _search(texts: list[str]) -> Iterator[tuple[int, list[tuple[int, int, int]], int | None, str]]:
    """For each text: its number of words, its runs, which of them is strongest, and its collapsed words."""
    split = [t.encode().split() for t in texts]  # ASCII white space only
    begins = np.cumsum([0, *[len(words) + 1 for words in split]])
    hashes = np.empty(begins[-1], np.uint64)
    for i, (at, words) in enumerate(zip(begins, split)):
        hashes[at: at + len(words)] = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
        hashes[at + len(words)] = i
    # Words between texts are numbered, and no two are equal; mixing is one-to-one.
    runs = find_runs(mixed(hashes), max(map(len, split), default=0))
    runs = runs[runs[:, 1] >= LEAST_WORDS]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    text_of = np.searchsorted(begins, runs[:, 0], side="right") - 1
    bounds = np.searchsorted(text_of, np.arange(len(texts) + 1))
    runs[:, 0] -= begins[text_of]
    for words, first, last in zip(split, bounds[:-1], bounds[1:]):
        found = [tuple(r) for r in runs[first:last].tolist()]
        kept, strongest = words, None
        if found:
            strongest = max(range(len(found)), key=lambda i: (Fraction(found[i][1], found[i][2]), -found[i][0], -found[i][2]))
            keep = np.ones(len(words), bool)
            for start, length, period in found:
                keep[start + period: start + length] = False
            kept = [words[i] for i in np.flatnonzero(keep)]
        yield len(words), found, strongest, b" ".join(kept).decode()


def find(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The periodic runs of each row's whole ``text``.

    Returns ``doc_id``; ``n_words``; ``runs``, by start and then period, with the number of their first word
    (from 0), their length and period in words; ``strongest``, the place in ``runs`` (from 0) of the one with
    most periods, the first and then the shortest period at a tie, or null; and ``collapsed``, the words
    joined by single spaces, with each run cut down to its first period.  Words are separated by ASCII
    white space.  A null or empty text has no words.  Each row is treated by itself, so repeated rows and
    null ids make no difference; other columns are left out.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = 0
            for part in by_size(batch["text"].fillna("").tolist()):
                rows = [(n, [dict(zip(("start", "length", "period"), r)) for r in runs], best, kept) for n, runs, best, kept in _search(part)]
                found = pd.DataFrame(rows, columns=["n_words", "runs", "strongest", "collapsed"])
                found["strongest"] = found["strongest"].astype("Int32")
                yield found.assign(id=batch["id"].iloc[done: done + len(part)].to_numpy())
                done += len(part)

    kind = docs.schema[doc_id].dataType.simpleString()
    found = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).mapInPandas(search, f"id {kind}, {_FOUND}")
    return found.withColumnRenamed("id", doc_id)
