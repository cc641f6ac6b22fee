"""The previous event of the same key, without putting a hot key into one task.

A plain ``lag`` over ``Window.partitionBy(key)`` sends every event of a key to one
task.  Here events are windowed per (key, time bucket) instead; the first event of
a bucket takes the last event of the key's previous non-empty bucket, found with a
second, tiny window over one summary row per (key, bucket).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def previous_event(df: DataFrame, key: str, ts: str, tie: str, bucket: str = "month") -> DataFrame:
    """``df`` with ``prev_ts`` and ``prev_tie``: the preceding event of the same ``key``.

    Events are ordered by ``ts`` then ``tie``; the first event of a key has NULLs.
    ``bucket`` ('month' or 'year') sets the time slices that split a hot key.
    """
    sliced = df.withColumn("_bucket", F.trunc(F.to_date(ts), bucket))
    within = Window.partitionBy(key, "_bucket").orderBy(F.col(ts), F.col(tie))
    sliced = sliced.withColumn("_prev", F.lag(F.struct(F.col(ts).alias("t"), F.col(tie).alias("i"))).over(within))
    last = sliced.groupBy(key, "_bucket").agg(F.max(F.struct(F.col(ts).alias("t"), F.col(tie).alias("i"))).alias("_last"))
    carry = last.withColumn(
        "_carry", F.lag("_last").over(Window.partitionBy(key).orderBy("_bucket"))
    ).select(key, "_bucket", "_carry")
    out = sliced.join(carry, [key, "_bucket"]).withColumn("_p", F.coalesce("_prev", "_carry"))
    return out.select(*df.columns, F.col("_p.t").alias("prev_ts"), F.col("_p.i").alias("prev_tie"))


def numbered_events(df: DataFrame, key: str, ts: str, tie: str, bucket: str = "month") -> DataFrame:
    """``df`` with ``position``: each event's place, from 1, among those of the same ``key``.

    Ordered and sliced as in ``previous_event``; ``slice`` is the event's time slice.
    """
    sliced = df.withColumn("slice", F.trunc(F.to_date(ts), bucket))
    earlier = Window.partitionBy(key).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sliced.groupBy(key, "slice").count().select(key, "slice", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy(key, "slice").orderBy(F.col(ts), F.col(tie))
    numbered = sliced.withColumn("_row", F.row_number().over(within)).join(starts, [key, "slice"])
    return numbered.select(*sliced.columns, (F.col("_start") + F.col("_row")).alias("position"))
