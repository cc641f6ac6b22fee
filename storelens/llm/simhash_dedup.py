"""Near-duplicates by SimHash fingerprints, linked through multi-index hashing.

A text's fingerprint has 64 bits; each is set where more than half of the text's word
shingles have it set in their XXH64 hash (seed 42).  Texts whose fingerprints differ in
at most four bits are linked, and linked texts form components.

To find all such pairs, a fingerprint is cut into three segments.  If two fingerprints
differ in at most four bits, then the first or second segment differs in at most one bit,
or the third is equal.  So each fingerprint is filed under its three segment values and
under every value one bit away from the first two, and only fingerprints filed together
are compared over all 64 bits.  Inside a file the comparison grows a spanning forest
instead of listing all pairs, and a file that is too large is dealt out as pairs of
blocks over several tasks.

Defined results for odd input: a text without words (null, empty or blank) has the
fingerprint zero, which links like any other; equal fingerprints are one point; null ids
sort after all others; of repeated rows one stays; an empty table gives an empty result;
other columns pass through ``drop_near_duplicates`` unchanged, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.common import pick_rows, read_table, row_key, stored

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42

# Segments as (lowest bit, bits, radius).  Searching within these radii finds every pair
# of fingerprints whose distance is below the sum of (radius + 1), here five.
SEGMENTS = ((0, 21, 1), (21, 21, 1), (42, 22, 0))
# A segment value held by more fingerprints than this is searched by several tasks.
BLOCK_ROWS = 20_000
# Files of up to this many fingerprints are compared together, vectorised.
SMALL = 8


def fingerprint(text: bytes | None, width: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text over its shingles of ``width`` words, A-Z lower-cased."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    shingles = max(len(words) - width + 1, 1)
    spans = zip(starts[:shingles].tolist(), ends[-shingles:].tolist())
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, (joined[a:b] for a, b in spans), repeat(SEED)), np.uint64, shingles)
    votes = np.zeros(64, np.int64)
    for i in range(0, shingles, 1 << 16):
        bits = np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * votes > shingles, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """``key`` (see ``row_key``) and ``fingerprint`` (a signed 64-bit number) of every document."""
    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(text.as_py(), width) for text in batch.column(1).cast(pa.binary())]
            prints = pa.array(np.array(values, np.uint64).view(np.int64), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), prints], ["key", "fingerprint"])

    keyed = docs.select(row_key().alias("key"), "text")
    key_type = keyed.schema["key"].dataType.simpleString()
    return keyed.mapInArrow(compute, f"key {key_type}, fingerprint bigint")


def _forest(points: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect all points which chains of close neighbours connect."""
    while points.size:
        reached, points = [points[0]], points[1:]
        while reached and points.size:
            point = reached.pop()
            near = np.bitwise_count(points ^ point) <= max_bits
            if near.any():
                reached.extend(found := points[near])
                yield from ((point, other) for other in found)
                points = points[~near]


def _search(batches: Iterable[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Compare the fingerprints of each file; rows arrive sorted by file."""
    def links(files: np.ndarray, points: np.ndarray, exact: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.concatenate([[True], (files[1:] != files[:-1]).any(axis=1)]))
        sizes = np.diff(np.append(starts, len(files)))
        useful = np.logical_or.reduceat(exact, starts) & (sizes > 1)
        member = np.repeat(useful & (sizes <= SMALL), sizes)
        file_of = np.repeat(np.arange(len(starts)), sizes)
        left, right = [], []
        for apart in range(1, SMALL):
            close = member[:-apart] & (file_of[:-apart] == file_of[apart:])
            close[close] = np.bitwise_count(points[:-apart][close] ^ points[apart:][close]) <= max_bits
            left.append(points[:-apart][close])
            right.append(points[apart:][close])
        for i in np.flatnonzero(useful & (sizes > SMALL)):
            pairs = np.array(list(_forest(points[starts[i] : starts[i] + sizes[i]], max_bits)), np.uint64).reshape(-1, 2)
            left.append(pairs[:, 0])
            right.append(pairs[:, 1])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (left, right)], ["a", "b"])

    rest: list[np.ndarray] = []
    for batch in batches:
        files = np.column_stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)])
        rows = [files, batch.column(3).to_numpy().view(np.uint64), batch.column(4).to_numpy(zero_copy_only=False)]
        if not len(files):
            continue
        if rest and (files[0] == rest[0][-1][0]).all() and (files[-1] == files[0]).all():
            for have, more in zip(rest, rows):  # a long file goes on
                have.append(more)
            continue
        if rest:
            rows = [np.concatenate([*have, more]) for have, more in zip(rest, rows)]
        last = int(np.flatnonzero((rows[0] != rows[0][-1]).any(axis=1))[-1]) + 1 if (rows[0] != rows[0][-1]).any() else 0
        if last:
            yield links(*(r[:last] for r in rows))
        rest = [[r[last:]] for r in rows]
    if rest:
        yield links(*(np.concatenate(r) for r in rest))


def linked_fingerprints(points: DataFrame, max_bits: int = MAX_BITS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links ``a``, ``b`` that connect distinct fingerprints at ``max_bits`` or fewer differing bits.

    Not every pair is returned, but every connection is.
    """
    if max_bits >= sum(radius + 1 for *_, radius in SEGMENTS):
        raise ValueError(f"the segments find at most {sum(r + 1 for *_, r in SEGMENTS) - 1} differing bits")
    signed = lambda n: n - (1 << 64) if n >= 1 << 63 else n
    probes = [
        F.struct(
            F.lit(number).alias("segment"), F.lit(signed((1 << size) - 1 << low)).alias("mask"),
            F.lit(signed(flip)).alias("flip"),
        )
        for number, (low, size, radius) in enumerate(SEGMENTS)
        for flip in [0, *(1 << low + i for i in range(size if radius else 0))]
    ]
    file = F.col("fingerprint").bitwiseAND(F.col("p.mask")).bitwiseXOR(F.col("p.flip"))
    filed = points.select("fingerprint", F.explode(F.array(*probes)).alias("p")).select(
        F.col("p.segment").cast("bigint").alias("segment"), file.alias("file"), "fingerprint", (F.col("p.flip") == 0).alias("exact")
    )
    large = stored(
        filed.where("exact").groupBy("segment", "file").count().where(F.col("count") > block_rows)
        .select("segment", "file", F.ceil(F.col("count") / block_rows).alias("blocks")),
        "large-fingerprint-files",
    )
    if large.isEmpty():
        dealt = filed.withColumn("block_pair", F.lit(0).cast("bigint"))
    else:
        own = F.pmod(F.xxhash64("fingerprint"), "blocks")
        pairs = F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1), lambda j: F.least("own", j) * F.col("blocks") + F.greatest("own", j))
        dealt = (
            filed.join(large, ["segment", "file"], "left").fillna(1, ["blocks"])
            .withColumn("own", own).withColumn("block_pair", F.explode(pairs))
        )
    files = ["segment", "file", "block_pair"]
    return (
        dealt.select(*files, "fingerprint", "exact").repartition(*files).sortWithinPartitions(*files)
        .mapInArrow(lambda batches: _search(batches, max_bits), "a bigint, b bigint")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it is connected to) for every node with a link.

    Links are redirected to ever smaller neighbours, in turns for larger and smaller
    ends, until each component is a star around its smallest node.
    """
    def redirect(pairs: DataFrame) -> DataFrame:
        lowest = pairs.groupBy("a").agg(F.min("b").alias("low"))
        return pairs.join(lowest, "a")

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    now, before = stored(links.where("a > b").distinct(), "links"), None
    while (seen := state(now)) != before:
        before = seen
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = redirect(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        large = large.unionByName(redirect(both).where("low < a").select("a", F.col("low").alias("b"))).distinct()
        small = redirect(large)
        moved = small.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        now = stored(moved.unionByName(small.select("a", F.col("low").alias("b"))).distinct(), "links")
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``key``, ``fingerprint`` and ``keep_key`` (the first document of the component) for every document."""
    rows = stored(fingerprints(docs, width), "fingerprints")
    order = F.struct(F.col("key.doc_id").isNull().alias("no_id"), F.col("key").alias("key"))
    points = stored(rows.groupBy("fingerprint").agg(F.min(order).alias("first")), "distinct-fingerprints")
    roots = components(linked_fingerprints(points, max_bits))
    rooted = points.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    firsts = rooted.groupBy("root").agg(F.min("first").getField("key").alias("keep_key"))
    return rows.join(rooted.join(firsts, "root").select("fingerprint", "keep_key"), "fingerprint")


def drop_near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents with one left of each component, all columns kept."""
    chosen = near_duplicates(docs, width, max_bits).where("key = keep_key").select("key").distinct()
    return pick_rows(docs, row_key(), chosen)


def run_near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Fingerprint and component of every document of the corpus."""
    found = near_duplicates(read_table(spark, location, "documents"))
    return found.select(
        F.col("key.doc_id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("keep_key.doc_id").alias("component_id"),
    )
