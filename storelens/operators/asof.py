"""Running totals of one table's events as they stood at the times of another table's rows.

For every probe row, the events of the same key that came before it are counted, summed
up and dated.  Events and probes are put in order within a key and a time slice only;
what earlier slices hold is one row for each slice, added up on its own.  So a key with
a large part of all rows is spread over as many tasks as it has slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_totals(probes: DataFrame, probe_time: str, events: DataFrame, event_time: str, key: str, count: str,
                total: tuple[str, str] | None = None, latest: str | None = None, inclusive: bool = False, bucket: str = "month") -> DataFrame:
    """``probes`` with ``count``: the number of ``events`` of the same ``key`` before ``probe_time``.

    ``total=(column, name)`` adds the sum of an event column (0 without events) and
    ``latest`` names the time of the last event.  ``inclusive`` also takes events at the
    probe's very time.  Keys and event times must not be NULL.
    """
    value = F.col(total[0]) if total else F.lit(0)
    time = lambda name: F.col(name).cast("timestamp_ntz")
    nothing = value.cast(events.select(value).schema[0].dataType)
    seen = events.select(F.col(key).alias("_key"), time(event_time).alias("_time"), F.lit(1).alias("_turn"), nothing.alias("_value"))
    asked = probes.select(F.col(key).alias("_key"), time(probe_time).alias("_time"), F.lit(2 if inclusive else 0).alias("_turn"), F.struct("*").alias("_probe"))
    rows = seen.unionByName(asked, allowMissingColumns=True).withColumn("_slice", F.trunc(F.to_date("_time"), bucket))
    event = F.col("_turn") == 1
    sums = {"_count": F.count_if(event), "_total": F.sum("_value"), "_latest": F.max(F.when(event, F.col("_time")))}

    earlier = Window.partitionBy("_key").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = rows.groupBy("_key", "_slice").agg(*[total_.alias(name) for name, total_ in sums.items()])
    carried = slices.select(
        "_key", "_slice", F.sum("_count").over(earlier).alias("_count_0"), F.sum("_total").over(earlier).alias("_total_0"),
        F.max("_latest").over(earlier).alias("_latest_0"),
    )
    inside = Window.partitionBy("_key", "_slice").orderBy("_time", "_turn").rowsBetween(Window.unboundedPreceding, 0)
    found = rows.select("*", *[total_.over(inside).alias(name) for name, total_ in sums.items()]).where(~event).join(carried, ["_key", "_slice"])
    both = lambda name: F.coalesce(name, F.lit(0)) + F.coalesce(f"{name}_0", F.lit(0))
    columns = [both("_count").cast("bigint").alias(count)]
    if total:
        columns.append(both("_total").alias(total[1]))
    if latest:
        columns.append(F.coalesce("_latest", "_latest_0").alias(latest))
    return found.select("_probe.*", *columns)
