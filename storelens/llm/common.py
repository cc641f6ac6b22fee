"""Helpers shared by the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.session import fresh_location
from storelens.sources.sinks import save_table

# Words are runs of anything but these six ASCII white-space characters, which is also
# how ``bytes.split()`` cuts UTF-8 text.
SPACES = " \t\n\x0b\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


@contextmanager
def written_tables() -> Iterator[list[str]]:
    """Collects where ``stored`` writes inside the block."""
    outer, inner = _written.get(), []
    token = _written.set(inner)
    try:
        yield inner
    finally:
        _written.reset(token)
        if outer is not None:
            outer += inner


def remove_tables(spark: SparkSession, locations: Sequence[str]) -> None:
    """Remove tables that ``stored`` wrote in this run and nothing will read again."""
    for location in locations:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back.

    This cuts the lineage, so a lost executor costs one task and not the whole history,
    and results that several later steps read are computed once.
    """
    location = save_table(df, fresh_location(df.sparkSession, name))
    if (written := _written.get()) is not None:
        written.append(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows (or all, if there are fewer), at most twice as many, picked by a hash of ``key``.

    The pick happens where the rows are, so no task sends more than its part of the sample.
    """
    share = min(1.0, rows / max(df.count(), 1))
    return df.where(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1_000_000)) < share * 1_000_000).limit(2 * rows)


def row_key() -> Column:
    """Tells documents apart even where ``doc_id`` is null or repeated with another text."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def pick_rows(docs: DataFrame, key: Column, chosen: DataFrame) -> DataFrame:
    """One document for each value of ``chosen``'s column ``key``, with all columns of ``docs``.

    The document's columns travel inside one struct, so no name can clash.
    """
    keyed = docs.select(key.alias("key"), F.struct("*").alias("document"))
    return keyed.join(chosen.select("key"), "key").dropDuplicates(["key"]).select("document.*")


def running_total(df: DataFrame, group: Sequence[str], order: str, value: str, name: str, rows: int) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows that come earlier in the row's group.

    ``order`` is a 64-bit hash and ``group`` holds no nulls.  Each group is cut into
    slices by the leading bits of the hash: slices are summed first, and a window then
    runs inside each slice alone.  Slices and rows in a slice both grow with the square
    root of ``rows`` (the size of ``df``), so a group holding most rows never meets in
    one task.
    """
    bits = max(1, math.ceil(math.log2(max(rows, 2)) / 2))
    sliced = df.withColumn("slice_number", F.shiftrightunsigned(F.col(order), 64 - bits))
    keys = [*group, "slice_number"]
    earlier = Window.partitionBy(*group).orderBy("slice_number").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        sliced.groupBy(*keys).agg(F.sum(value).alias("slice_total"))
        .select(*keys, F.coalesce(F.sum("slice_total").over(earlier), F.lit(0)).alias("slice_start"))
    )
    inside = Window.partitionBy(*keys).orderBy(order, *sorted(set(df.columns) - {order, *group})).rowsBetween(Window.unboundedPreceding, -1)
    return (
        sliced.join(starts, keys)
        .withColumn(name, F.col("slice_start") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .drop("slice_number", "slice_start")
    )
