"""Texts as arrays of lower-case letter codes."""

from __future__ import annotations

from functools import lru_cache

import numpy as np


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x11000)])


def letter_codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The letters of all texts as code points, anything else as 0, and where each text begins.

    Texts are lower-cased and have a 0 between them and at both ends.  The end is added to
    the beginnings.
    """
    lowered = [t.lower() for t in texts]
    codes = np.frombuffer(f"\n{'\n'.join(lowered)}\n".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    table = _is_letter()
    letter = table[np.minimum(codes, len(table) - 1)] | (codes >= len(table))
    return np.where(letter, codes, np.uint32(0)), np.cumsum([1, *[len(t) + 1 for t in lowered]])
