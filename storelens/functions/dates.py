"""Date anchors for churn windows and calendar periods.

The anchor date ``as_of`` defaults to the calendar date of the latest invoice.  It is
derived inside the query as a scalar subquery, so nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DateLike = str | dt.date | dt.datetime | None


def latest_invoice_date(invoice: DataFrame) -> Column:
    """Scalar subquery: the greatest ``invoice_date``."""
    return invoice.select(F.max("invoice_date")).scalar()


def anchor_date(invoice: DataFrame, as_of: DateLike = None) -> Column:
    """``as_of`` as a DATE column; by default the date of the latest invoice."""
    if as_of is None:
        return F.to_date(latest_invoice_date(invoice))
    return F.lit(str(as_of)[:10]).cast("date")


def months_before(anchor: Column, months: int) -> Column:
    """Midnight ``months`` calendar months before ``anchor``; a missing day becomes the month's last."""
    return F.add_months(anchor, -months).cast("timestamp_ntz")


def midnight(value: str | dt.date | dt.datetime) -> Column:
    """A literal date read as a timestamp at midnight."""
    return F.lit(str(value)[:10]).cast("date").cast("timestamp_ntz")


def period_start(ts: Column | str, grain: str = "month") -> Column:
    """First day of the calendar month, quarter or year holding ``ts``."""
    if grain not in ("month", "quarter", "year"):
        raise ValueError("grain must be 'month', 'quarter' or 'year'")
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.to_date(c), grain)


def silent_from(day: Column | str, months: int) -> Column:
    """The first date whose date ``months`` calendar months earlier is after ``day``.

    Somebody who last bought on ``day`` counts as churned from then on.
    """
    after = F.date_add(day, 1)
    ahead = F.add_months(after, months)
    # A month too short for the day passes it on to the next first.
    return F.when(F.add_months(ahead, -months) < after, F.date_add(ahead, 1)).otherwise(ahead)
