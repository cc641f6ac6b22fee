"""Tables that batches of changes, such as a stream's micro-batches, update in place.

Rows are dealt into buckets by a hash of one column, and a batch reads and rewrites only
the buckets it touches.  A bucket has two copies that take turns: the new one is
written beside the current one, and a small table of versions, written last, says which
copy of each bucket counts.  So readers never see half a batch, a bucket can become
empty, and a batch that is repeated after a stop gives the same table again.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Also the bucket of the one row that every table of versions has.
NO_BUCKET = -1


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
            return None
        raise


@dataclass(frozen=True)
class MergedTable:
    """A table under ``location``, dealt into ``buckets`` by ``key``; both are fixed from the first batch on."""

    location: str
    key: str
    buckets: int = 16

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def _versions(self, spark: SparkSession, before: int | None = None) -> dict[int, tuple[int, int]]:
        """Copy and batch of each bucket after the latest batch (before batch ``before``)."""
        rows = read_if_exists(spark, f"{self.location}/versions")
        if rows is None:
            return {}
        known = [r for r in rows.collect() if before is None or r.written_by < before]  # at most two rows for each bucket
        latest = max((r.written_by for r in known), default=None)
        return {r.bucket: (r.copy, r.batch_id) for r in known if r.written_by == latest and r.bucket != NO_BUCKET}

    def _rows(self, spark: SparkSession, versions: dict[int, tuple[int, int]]) -> DataFrame | None:
        """The current rows of the given buckets; other folders are not read."""
        if not versions:
            return None
        current = [(F.col("bucket") == b) & (F.col("copy") == c) & (F.col("batch_id") == n) for b, (c, n) in versions.items()]
        rows = read_if_exists(spark, f"{self.location}/rows")
        return None if rows is None else rows.where(reduce(or_, current)).drop("bucket", "copy", "batch_id")

    def read(self, spark: SparkSession) -> DataFrame:
        """All rows after the latest batch."""
        rows = self._rows(spark, self._versions(spark))
        return spark.read.parquet(f"{self.location}/columns") if rows is None else rows

    def latest_batch(self, spark: SparkSession) -> int:
        """The number of the latest batch; -1 before the first."""
        rows = read_if_exists(spark, f"{self.location}/versions")
        return -1 if rows is None else rows.agg(F.max("written_by")).first()[0]

    def touched(self, keys: DataFrame, batch_id: int | None = None) -> DataFrame | None:
        """The rows in the buckets of ``keys``, as they were before batch ``batch_id`` (default: now); None without any."""
        spark = keys.sparkSession
        versions = self._versions(spark, batch_id)
        wanted = {r.bucket for r in keys.select(self._bucket().alias("bucket")).distinct().collect()}
        return self._rows(spark, {b: v for b, v in versions.items() if b in wanted})

    def merge(self, changes: DataFrame, keys: list[str], batch_id: int, replaced: DataFrame | None = None) -> None:
        """Upsert ``changes`` by ``keys``, which include the table's key; rows whose keys are in ``replaced`` (default: the changes) go."""
        spark = changes.sparkSession
        incoming = changes.persist()  # computed once, not for every use
        gone = (changes if replaced is None else replaced).select(*keys).distinct()
        versions = self._versions(spark, batch_id)
        touched = {r.bucket for r in gone.select(self._bucket().alias("bucket")).distinct().collect()}
        before = self._rows(spark, {b: v for b, v in versions.items() if b in touched})
        if before is not None:
            gone = gone.select(*[F.col(k).alias(f"_{k}") for k in keys])
            same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
            changes = before.join(gone, same, "left_anti").unionByName(changes)
        if not versions:  # an empty table still has columns
            changes.limit(0).write.mode("overwrite").parquet(f"{self.location}/columns")
        copies = {b: 1 - versions[b][0] if b in versions else 0 for b in touched}
        second = [b for b, copy in copies.items() if copy]
        (
            changes.withColumns({"batch_id": F.lit(batch_id).cast("bigint"), "bucket": self._bucket()})
            .withColumn("copy", F.col("bucket").isin(second).cast("int"))
            # A bucket lands in about one file, and in several if it is large.
            .hint("rebalance", "copy", "bucket")
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("copy", "bucket").parquet(f"{self.location}/rows")
        )
        versions |= {b: (copy, batch_id) for b, copy in copies.items()}
        rows = [(b, copy, n, batch_id) for b, (copy, n) in versions.items()] + [(NO_BUCKET, 0, batch_id, batch_id)]
        table = spark.createDataFrame(rows, "bucket int, copy int, batch_id bigint, written_by bigint")
        table.coalesce(1).write.mode("overwrite").parquet(f"{self.location}/versions/turn={batch_id % 2}")
        incoming.unpersist()
