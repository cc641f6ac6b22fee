"""Co-occurrence of items within baskets.

Both counts first reduce the basket rows to one row per basket and item (with its
multiplicity), then self-join on the basket.  Only distinct items of one basket meet,
so the join emits the item pairs a basket actually holds and nothing else; the pair
counts are then summed with a partial (map-side) aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pair_join(left: DataFrame, right: DataFrame, basket: str, a: str, b: str) -> DataFrame:
    left = left.withColumnRenamed("item", a).withColumnRenamed("n", "n_a")
    right = right.withColumnRenamed("item", b).withColumnRenamed("n", "n_b")
    return left.join(right, on=basket).filter(F.col(a) < F.col(b))


def line_pair_counts(items: DataFrame, basket: str, item: str, a: str, b: str, count_col: str,
                     weight: str | None = None) -> DataFrame:
    """Pairs of basket rows with the same ``basket`` and items ``a < b``.

    ``items`` holds one row per basket row, or one row per (basket, item) with the
    number of rows in ``weight``.  Two rows of item x and three of item y in one basket
    add 6 to (x, y).  Equal items never pair.  Output: ``a, b, count_col``.
    """
    if weight is None:
        counted = items.groupBy(basket, F.col(item).alias("item")).agg(F.count(F.lit(1)).alias("n"))
    else:
        counted = items.groupBy(basket, F.col(item).alias("item")).agg(F.sum(weight).alias("n"))
    counted = counted.filter(F.col("item").isNotNull())
    pairs = _pair_join(counted, counted, basket, a, b)
    return pairs.groupBy(a, b).agg(F.sum(F.col("n_a") * F.col("n_b")).cast("bigint").alias(count_col))


def basket_pair_counts(items: DataFrame, basket: str, item: str, a: str, b: str, count_col: str) -> DataFrame:
    """Pairs of distinct items ``a < b`` with the number of baskets holding both."""
    distinct = items.select(basket, F.col(item).alias("item")).filter(F.col("item").isNotNull()).distinct()
    distinct = distinct.withColumn("n", F.lit(1))
    pairs = _pair_join(distinct, distinct, basket, a, b)
    return pairs.groupBy(a, b).agg(F.count(F.lit(1)).alias(count_col))
