"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(first: str = "first_name", last: str = "last_name") -> Column:
    """First name, one space, last name; NULL if either part is NULL."""
    return F.concat(F.col(first), F.lit(" "), F.col(last))


def without_margins(col: Column | str) -> Column:
    """A value without leading and trailing white space (Unicode aware)."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, r"(?U)^\s+|\s+$", "")


def normal_spelling(col: Column | str) -> Column:
    """A value with surrounding white space removed and letters lower-cased (Unicode aware)."""
    return F.lower(without_margins(col))
