"""Helpers that several operators of this package use."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetcost.sources.store import stored_copy as stored

__all__ = ["PART_CHARS", "by_size", "let", "stored"]

#: Characters that a task works on at once; a longer text is a part of its own.
PART_CHARS = 300_000


def by_size(texts: list[str], most: int = PART_CHARS) -> Iterator[list[str]]:
    """Consecutive parts of ``texts`` of about ``most`` characters each."""
    part, size = [], 0
    for text in texts:
        if part and size + len(text) > most:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part



def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is used, also inside other lambdas.

    A plain column is not safe there: when projections are merged or a filter is pushed below one,
    its expression is copied into the lambda and computed again for each element.
    """
    return F.transform(F.array(value), use)[0]
