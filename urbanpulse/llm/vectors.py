"""Vectors as whole numbers, whose sums and products are the same on every machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SCALE = 256
#: Components saturate here, which keeps squares and sums within 64 bits.
LARGEST = 2.0**26


def is_complete(vector: Column) -> Column:
    """Whether a vector and all its components are there and finite."""
    return F.coalesce(vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))), F.lit(False))


def whole_components(column: pa.Array) -> np.ndarray:
    """``floor(256 * x)`` of every component of an Arrow column of equally long lists, one row per list."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(SCALE * values), -LARGEST, LARGEST).astype(np.int64).reshape(len(column), -1)


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number rows, by floating-point arithmetic where it is exact."""
    largest = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1]
    if largest < 2.0**53:
        return (left.astype(np.float64) @ right.astype(np.float64).T).astype(np.int64)
    return left @ right.T
