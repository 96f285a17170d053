"""Reading embedding columns: which vectors count, and vectors as numpy arrays."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(embedding: str) -> Column:
    """True for vectors that are not null or zero and hold only finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    some = F.exists(embedding, lambda x: x != 0)
    return F.coalesce(F.forall(embedding, finite) & some, F.lit(False))


def matrix(column: pd.Series) -> np.ndarray:
    """Vectors of one length as rows in double precision."""
    return np.stack(column.to_numpy()).astype(np.float64)


def lengths(x: np.ndarray) -> np.ndarray:
    """Euclidean lengths of rows, safe from overflow and underflow."""
    scale = np.abs(x).max(axis=1, keepdims=True)
    return scale * np.linalg.norm(x / scale, axis=1, keepdims=True)
