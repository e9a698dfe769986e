"""Embedding vectors: which rows hold usable ones, and matrices of them inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite_vectors(rows: DataFrame, column: str) -> DataFrame:
    """The rows whose vector has entries and holds no null, NaN or infinite one."""
    finite = F.forall(F.col(column).cast("array<double>"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return rows.where(finite & (F.size(column) > 0))


def common_length(rows: DataFrame, column: str) -> int:
    """The length that most vectors have, the largest of several; 0 if there are none."""
    lengths = rows.groupBy(F.size(column).alias("length")).count()
    most = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return most["length"] if most else 0


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of doubles."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(vectors), -1) if len(vectors) else np.empty((0, 0))
