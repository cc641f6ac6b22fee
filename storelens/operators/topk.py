"""Top-n selection, globally and within groups.

* ``top_n`` keeps the first ``n`` rows of a total order.  Spark plans it as a
  ``TakeOrderedAndProject``: every partition keeps its own best ``n`` and only those
  travel, so the cut costs one pass and no full sort.
* ``top_ranked`` keeps rows ranked ``n`` or better within each group, ties included.
  A filter directly on ``rank()`` lets Spark insert a partial group limit before the
  shuffle, so a hot group sends at most ``n`` ranks' worth of rows per map task.
* ``first_ranked`` keeps every row tied for first place in its group in the same way, so
  ``df`` is worked out and moved only once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows of ``df`` in ``order`` (which should be a total order)."""
    return df.orderBy(*order).limit(n)


def top_ranked(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int, rank_col: str) -> DataFrame:
    """Rows whose ``rank()`` within ``group`` under ``order`` is at most ``n``."""
    window = Window.partitionBy(*[F.col(g) for g in group]).orderBy(*order)
    return df.withColumn(rank_col, F.rank().over(window)).filter(F.col(rank_col) <= n)


def first_ranked(df: DataFrame, group: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose ``keys`` (compared in order, all descending) are the greatest in their group.

    Key columns must be non-NULL.  Equivalent to ``rank() == 1`` with every key descending.
    """
    return top_ranked(df, group, [F.col(k).desc() for k in keys], 1, "_rank").drop("_rank")
