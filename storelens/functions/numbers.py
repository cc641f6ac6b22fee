"""Exact decimal arithmetic for money, means and percentages.

Money stays DECIMAL end to end.  A mean or share is computed as one exact decimal
division and rounded half up once, so results do not depend on how Spark splits a
sum across partitions and never pick up binary floating-point error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
MONEY_SUM = T.DecimalType(20, 2)
LINE_MONEY = T.DecimalType(21, 2)
MEAN6 = T.DecimalType(14, 6)


def money_sum(col: Column | str) -> Column:
    """Sum of a DECIMAL(10,2) column as DECIMAL(20,2)."""
    return F.sum(col).cast(MONEY_SUM)


def line_revenue(price: Column | str = "unit_price", quantity: Column | str = "quantity") -> Column:
    """``unit_price * quantity`` as DECIMAL(21,2)."""
    return (F.col(price) if isinstance(price, str) else price) * (F.col(quantity) if isinstance(quantity, str) else quantity)


def ratio_half_up(num: Column, den: Column, scale: int = 2, precision: int = 20, den_scale: int = 0) -> Column:
    """``num / den`` rounded half up (away from zero) to ``scale`` places; NULL when ``den`` is 0.

    ``den`` is read as DECIMAL(20, den_scale): 0 for counts, 2 for money.
    """
    quotient = F.try_divide(num.cast(T.DecimalType(22, 2)), den.cast(T.DecimalType(20, den_scale)))
    return F.round(quotient, scale).cast(T.DecimalType(precision, scale))


def percent_half_up(part: Column, whole: Column, scale: int = 2, den_scale: int = 0) -> Column:
    """``part * 100 / whole`` rounded half up; NULL when ``whole`` is 0."""
    return ratio_half_up(part.cast(T.DecimalType(22, 2)) * F.lit(100), whole, scale, den_scale=den_scale)


def mean_half_up(col: Column | str, scale: int = 2) -> Column:
    """Aggregate: the mean of a decimal or integer column, rounded half up once."""
    c = F.col(col) if isinstance(col, str) else col
    return ratio_half_up(F.sum(c), F.count(c), scale)
