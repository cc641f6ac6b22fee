"""Exact de-duplication with a cuckoo-filter index of text digests.

Texts are equal when they match after deleting ASCII white space.  Of equal texts the
one with the most code points stays, then the one with the smallest ``doc_id``.

The index keeps one entry for each live digest.  A cuckoo filter of 16-bit tags answers
most look-ups; where a tag matches, the full digest stored for that slot decides.
Digests can be withdrawn again, and a filter that overflows is rebuilt at twice the size
from the stored digests.

Each task first merges its own copies through an index of its own, so a text that fills
a third of the corpus reaches the final index as one row per task.

Defined results for odd input: a null text counts as empty; empty texts are equal to each
other; null ids sort after all others; of fully repeated rows one stays; an empty table
gives an empty result; other columns of the documents are ignored by the index and pass
through ``drop_exact_duplicates`` unchanged, whatever their names.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.common import SPACES, pick_rows, read_table, stored

INDEX_SCHEMA = "digest binary, keep_id bigint, n_chars bigint, copies bigint"
ADD, WITHDRAW = 1, 0

# Reference result in DuckDB SQL.
EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', '', 'g')) AS text_sha256
    FROM documents
), ranked AS (
    SELECT *, first_value(doc_id) OVER best AS keep_id, row_number() OVER best AS place,
           count(*) OVER (PARTITION BY text_sha256) AS group_size
    FROM texts
    WINDOW best AS (PARTITION BY text_sha256 ORDER BY n_chars DESC, doc_id NULLS LAST)
)
SELECT doc_id, keep_id, group_size, place = 1 AS kept, text_sha256 FROM ranked
"""


class CuckooIndex:
    """Digests with a value each, found through a cuckoo filter of four-slot buckets."""

    SLOTS = 4
    MAX_MOVES = 200

    def __init__(self, buckets: int = 256):
        self.digests: list[bytes | None] = []
        self.values: list[object] = []
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.buckets = buckets
        self.tags = array("H", bytes(2 * buckets * self.SLOTS))
        self.entries = array("q", bytes(8 * buckets * self.SLOTS))

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        tag = int.from_bytes(digest[8:10], "little") or 1
        first = int.from_bytes(digest[:8], "little") % self.buckets
        return tag, first, self._other(first, tag)

    def _other(self, bucket: int, tag: int) -> int:
        return bucket ^ (tag * 0x5BD1E995 & self.buckets - 1)

    def _slot(self, digest: bytes) -> int:
        tag, *both = self._places(digest)
        for bucket in both:
            for slot in range(bucket * self.SLOTS, (bucket + 1) * self.SLOTS):
                if self.tags[slot] == tag and self.digests[self.entries[slot]] == digest:
                    return slot
        return -1

    def find(self, digest: bytes) -> int:
        """The entry's number in ``values``, or -1."""
        slot = self._slot(digest)
        return self.entries[slot] if slot >= 0 else -1

    def insert(self, digest: bytes, value: object) -> None:
        """Add a digest that ``find`` doesn't know."""
        self.digests.append(digest)
        self.values.append(value)
        if not self._place(len(self.digests) - 1):
            self._rebuild()

    def delete(self, digest: bytes) -> bool:
        slot = self._slot(digest)
        if slot < 0:
            return False
        entry = self.entries[slot]
        self.tags[slot] = 0
        self.digests[entry] = self.values[entry] = None
        return True

    def _place(self, entry: int) -> bool:
        tag, bucket, second = self._places(self.digests[entry])
        for move in range(self.MAX_MOVES):
            for b in (bucket, second) if move == 0 else (bucket,):
                for slot in range(b * self.SLOTS, (b + 1) * self.SLOTS):
                    if not self.tags[slot]:
                        self.tags[slot], self.entries[slot] = tag, entry
                        return True
            slot = bucket * self.SLOTS + move % self.SLOTS
            self.tags[slot], tag = tag, self.tags[slot]
            self.entries[slot], entry = entry, self.entries[slot]
            bucket = self._other(bucket, tag)
        return False

    def _rebuild(self) -> None:
        live = [(d, v) for d, v in zip(self.digests, self.values) if d is not None]
        self.digests, self.values = [d for d, _ in live], [v for _, v in live]
        buckets = self.buckets
        while True:
            buckets *= 2
            self._clear(buckets)
            if all(map(self._place, range(len(live)))):
                return

    def __iter__(self) -> Iterator[tuple[bytes, object]]:
        return ((d, v) for d, v in zip(self.digests, self.values) if d is not None)


def _better(a: tuple, b: tuple) -> bool:
    """Whether document ``a`` (id, code points) is kept rather than ``b``."""
    return (-a[1], a[0] is None, a[0] or 0) < (-b[1], b[0] is None, b[0] or 0)


def _merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run rows through an index, in order, and return its entries."""
    index = CuckooIndex()
    for batch in batches:
        for digest, keep_id, n_chars, copies, action in zip(*(c.to_pylist() for c in batch.columns)):
            if action == WITHDRAW:
                index.delete(digest)
            elif (entry := index.find(digest)) < 0:
                index.insert(digest, (keep_id, n_chars, copies))
            else:
                known = index.values[entry]
                best = (keep_id, n_chars) if _better((keep_id, n_chars), known) else known[:2]
                index.values[entry] = (*best, known[2] + copies)
    rows = [(d, *v) for d, v in index]
    types = (pa.binary(), pa.int64(), pa.int64(), pa.int64())
    for start in range(0, len(rows), 10_000):
        columns = zip(*rows[start : start + 10_000])
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["digest", "keep_id", "n_chars", "copies"])


def text_digest() -> Column:
    return F.unhex(F.sha2(F.translate(F.coalesce("text", F.lit("")), SPACES, ""), 256))


def text_length() -> Column:
    return F.coalesce(F.length("text"), F.lit(0)).cast("bigint")


def digest_index(rows: DataFrame, base: DataFrame | None = None, withdrawn: DataFrame | None = None) -> DataFrame:
    """The live digests after adding documents: ``digest``, ``keep_id``, ``n_chars``, ``copies``.

    ``rows`` has ``digest``, ``doc_id``, ``n_chars`` and ``copies``.  ``base`` is an
    earlier index to continue; digests in ``withdrawn`` are deleted from it before the
    new documents are added, so a withdrawn text that arrives again counts as new.
    """
    def steps(df: DataFrame, step: int) -> DataFrame:
        return df.withColumns({"action": F.lit(ADD), "step": F.lit(step)})

    new = rows.select("digest", F.col("doc_id").cast("bigint").alias("keep_id"), "n_chars", "copies", F.lit(ADD).alias("action"))
    events = steps(new.mapInArrow(_merge, INDEX_SCHEMA), 2)
    if base is not None:
        events = steps(base, 0).unionByName(events)
    if withdrawn is not None:
        gone = withdrawn.select("digest").distinct()
        events = events.unionByName(gone.withColumns({"action": F.lit(WITHDRAW), "step": F.lit(1)}), allowMissingColumns=True)
    ordered = events.repartition("digest").sortWithinPartitions("step")
    return ordered.drop("step").mapInArrow(_merge, INDEX_SCHEMA)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row for each document: its digest, the document that stays for it, and the group's size."""
    # Fully repeated rows are counted here and written out again at the end.
    rows = stored(
        docs.select("doc_id", text_length().alias("n_chars"), text_digest().alias("digest"))
        .groupBy("digest", "doc_id", "n_chars").agg(F.count(F.lit(1)).alias("copies")),
        "text-digests",
    )
    index = digest_index(rows).select(
        "digest", "keep_id", F.col("n_chars").alias("keep_chars"), F.col("copies").alias("group_size")
    )
    best = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("n_chars") == F.col("keep_chars"))
    return (
        rows.join(index, "digest")
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies")))
        .select("doc_id", "keep_id", "group_size", (best & (F.col("copy") == 1)).alias("kept"), "digest")
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without their exact copies, all columns kept."""
    rows = docs.select("doc_id", text_length().alias("n_chars"), text_digest().alias("digest"), F.lit(1).cast("bigint").alias("copies"))
    chosen = digest_index(rows).select(F.struct(F.col("keep_id").alias("doc_id"), "n_chars", "digest").alias("key"))
    key = F.struct(F.col("doc_id").cast("bigint").alias("doc_id"), text_length().alias("n_chars"), text_digest().alias("digest"))
    return pick_rows(docs, key, chosen)


def run_exact_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Which documents of the corpus are exact copies, and which of each group stays."""
    found = exact_duplicates(read_table(spark, location, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
