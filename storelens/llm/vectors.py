"""Reading embedding columns as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(df: DataFrame, like: DataFrame | None = None, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``key`` and ``vector`` of the rows whose vector is there and holds finite numbers only.

    Vectors of another length than most (of those in ``like``, if given) are left out
    too, as they can't be compared with the others.
    """
    finite = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < float("inf")) & ~F.isnan(c))
    filled = lambda rows: rows.select(key, vector).where(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite)
    length = filled(df if like is None else like).groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), "length").limit(1)
    return filled(df).where(F.size(vector) == length.select("length").scalar())


def matrix(column: pa.Array) -> np.ndarray:
    """An Arrow column of equally long lists as rows of doubles."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), len(values) // max(len(column), 1))
