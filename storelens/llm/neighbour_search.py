"""Approximate nearest neighbours by cross-polytope hashing.

A table turns all vectors by a pseudo-random rotation (sign flips and fast Hadamard
transforms, three times) and files each under the signed axis that it is then nearest
to.  Close vectors tend to share an axis.  Where one axis would hold too many vectors,
a bucket is named by the axes under several rotations.

A query looks into the buckets of all axes that it is almost as near to as to its
nearest one.  How much farther an axis may be is measured, not guessed: a bounded
sample of queries is compared with every vector, and the margin is set so that
``recall`` of their true neighbours lie in a bucket that is looked into.  Everything
found is ranked by its exact inner product.

Buckets are gathered into blocks of bounded size, so vectors travel once for each table
and queries once for each block they look into.  A bucket that holds a large part of
all vectors is dealt out over several blocks.

Defined results for odd input: vectors that are null, zero, or hold null or non-finite
entries take no part, nor do vectors without an id or of another length than most;
rows with the query's own id are not among its neighbours; ties go to the smaller id; a
query finds all candidates if there are fewer than asked for; an empty table gives an
empty result; other columns are not read.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.common import read_table, stored
from storelens.llm.vectors import matrix, usable_vectors

NEIGHBOURS = 20
TABLES = 2
RECALL = 0.95
# Queries that are compared with every vector to set the margin.
SAMPLE_QUERIES = 128
BLOCK_ROWS = 16_384
# Queries of a block that are ranked at once.
QUERY_ROWS = 512


@dataclass(frozen=True)
class PolytopeIndex:
    """``flips`` holds the sign flips by table, level and round; ``margin`` limits the axes looked into."""

    flips: np.ndarray
    slots: int
    margin: float = math.inf

    def axes(self, vectors: np.ndarray, table: int, level: int) -> np.ndarray:
        """How near each unit vector is to every signed axis: positive ones first, then negative ones."""
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        turned = rotate(unit, self.flips[table, level])
        return np.concatenate([turned, -turned], axis=1)

    def buckets(self, vectors: np.ndarray, table: int) -> np.ndarray:
        found = np.zeros(len(vectors), np.int64)
        for level in range(self.flips.shape[1]):
            near = self.axes(vectors, table, level)
            found = found * near.shape[1] + near.argmax(axis=1)
        return found

    def probes(self, vectors: np.ndarray, table: int) -> tuple[np.ndarray, np.ndarray]:
        """The buckets that each vector looks into, as pairs of row and bucket."""
        rows, found, behind = np.arange(len(vectors)), np.zeros(len(vectors), np.int64), np.zeros(len(vectors))
        for level in range(self.flips.shape[1]):
            near = self.axes(vectors, table, level)
            total = behind[:, None] + (near.max(axis=1, keepdims=True) - near)[rows]
            kept, axis = np.nonzero(total <= self.margin)
            rows, found, behind = rows[kept], found[kept] * near.shape[1] + axis, total[kept, axis]
        return rows, found

    def lag(self, query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """The least margin at which the query looks into a bucket of each vector."""
        behind = np.zeros((len(self.flips), len(vectors)))
        for table, level in np.ndindex(self.flips.shape[:2]):
            near = self.axes(query[None], table, level)[0]
            behind[table] += near.max() - near[self.axes(vectors, table, level).argmax(axis=1)]
        return behind.min(axis=0)

    def slot(self, buckets: np.ndarray, table: int) -> np.ndarray:
        """The part of the table that holds each bucket."""
        mixed = (buckets.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)
        return (mixed % np.uint64(self.slots)).astype(np.int64) + table * self.slots


def rotate(vectors: np.ndarray, flips: np.ndarray) -> np.ndarray:
    """A pseudo-random rotation: sign flips, then a fast Hadamard transform, for each row of ``flips``."""
    width = flips.shape[1]
    out = np.zeros((len(vectors), width))
    out[:, : vectors.shape[1]] = vectors
    for signs in flips:
        out, half = out * signs, 1
        while half < width:
            pairs = out.reshape(len(out), -1, 2, half)
            a, b = pairs[:, :, 0], pairs[:, :, 1]
            out = np.stack([a + b, a - b], axis=2).reshape(len(out), -1)
            half *= 2
        out /= math.sqrt(width)
    return out


def _best(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's ``count`` highest finite scores, and of all that might tie with them."""
    if scores.shape[1] > count:
        least = np.partition(scores, -count, axis=1)[:, [-count]]
    else:
        least = np.full((len(scores), 1), -np.inf)
    return np.nonzero((scores >= least - 1e-9 * (1 + np.abs(np.where(np.isfinite(least), least, 0)))) & (scores > -np.inf))


def fit_index(vectors: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS, tables: int = TABLES, recall: float = RECALL) -> PolytopeIndex:
    """An index for ``vectors`` whose margin finds about ``recall`` of the neighbours of ``queries``.

    Both have the columns ``vec_id`` and ``embedding``.  ``SAMPLE_QUERIES`` queries,
    picked by a hash, are compared with every vector where the vectors are; only the
    margins of their neighbours reach the driver.
    """
    sample = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_QUERIES).toArrow()
    length = max(vectors.select(F.size("embedding").alias("length")).head(1), default=(1,))[0]
    asked, own = matrix(sample.column(1).combine_chunks()).reshape(-1, length), sample.column(0).to_numpy()
    rows = vectors.count()
    width = 1 << (length - 1).bit_length()
    levels = max(1, math.ceil(math.log(max(rows / BLOCK_ROWS, 1), 2 * width)))
    flips = np.random.default_rng(0).choice([-1.0, 1.0], (tables, levels, 3, width))
    index = PolytopeIndex(flips, max(1, -(-rows // BLOCK_ROWS)))

    def lags(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, ids = matrix(batch.column(1)), batch.column(0).to_numpy()
            scores = np.where(own[:, None] == ids, -np.inf, asked @ known.T)
            query, found = _best(scores, neighbours)
            behind = [index.lag(asked[q], known[found[query == q]]) for q in np.unique(query)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(query), pa.array(scores[query, found]), pa.array(np.concatenate(behind) if behind else np.zeros(0))],
                ["query", "score", "lag"],
            )

    best = F.slice(F.sort_array(F.collect_list(F.struct("score", "lag")), asc=False), 1, neighbours)
    measured = vectors.mapInArrow(lags, "query bigint, score double, lag double").groupBy("query").agg(best.alias("best"))
    if rows <= neighbours + 1:  # everything is to be found
        return PolytopeIndex(flips, index.slots)
    margins = measured.select(F.explode("best.lag").alias("lag")).toArrow().column(0).to_numpy()
    return PolytopeIndex(flips, index.slots, float(np.quantile(margins, recall)) + 1e-9 if len(margins) else math.inf)


def _answers(ids: np.ndarray, vectors: np.ndarray, buckets: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
             rows: np.ndarray, probed: np.ndarray, neighbours: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each query's id, its best vectors in the buckets it looks into, and their scores.

    ``buckets`` is sorted; ``rows`` and ``probed`` pair queries with buckets.
    """
    names, starts = np.unique(buckets, return_index=True)
    ends = np.append(starts[1:], len(buckets))
    place = np.searchsorted(names, probed)
    there = (place < len(names)) & (names[np.minimum(place, len(names) - 1)] == probed)
    order = np.argsort(place[there], kind="stable")
    rows, place = rows[there][order], place[there][order]
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for bucket in np.unique(place):
        asking = rows[np.searchsorted(place, bucket) : np.searchsorted(place, bucket, "right")]
        inside = slice(starts[bucket], ends[bucket])
        scores = np.where(query_ids[asking][:, None] == ids[inside], -np.inf, queries[asking] @ vectors[inside].T)
        query, vector = _best(scores, neighbours)
        found.append((asking[query], vector + starts[bucket]))
    if not found:
        return
    query, vector = (np.concatenate(part) for part in zip(*found))
    # Row by row, so that equal vectors get equal scores.
    scores = (queries[query] * vectors[vector]).sum(axis=1)
    order = np.lexsort([ids[vector], -scores, query])
    query, vector, scores = query[order], vector[order], scores[order]
    starts = np.flatnonzero(np.diff(query, prepend=-1))
    for start, end in zip(starts, np.append(starts[1:], len(query))):
        best = slice(start, min(end, start + neighbours))
        yield query_ids[query[start]], ids[vector[best]], scores[best]


def _search(batches: Iterable[pa.RecordBatch], neighbours: int) -> Iterator[pa.RecordBatch]:
    """Rows arrive sorted by block, a block's vectors by bucket and before its queries."""
    block, held = None, []
    for batch in batches:
        blocks, buckets = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
        asks = batch.column(2).is_valid().to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((np.diff(blocks) != 0) | (np.diff(asks.astype(int)) != 0)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(blocks)]):
            if start == end:
                continue
            if blocks[start] != block:
                block, held = blocks[start], []
            ids, vectors = batch.column(3).to_numpy()[start:end], matrix(batch.column(4).slice(start, end - start))
            if not asks[start]:
                held.append((ids, vectors, buckets[start:end].astype(np.int64)))
                continue
            if not held:
                continue
            held = [tuple(np.concatenate(part) for part in zip(*held))] if len(held) > 1 else held
            probes = batch.column(2)
            for low in range(start, end, QUERY_ROWS):
                some = probes.slice(low, min(QUERY_ROWS, end - low))
                rows = np.repeat(np.arange(len(some)), some.value_lengths().to_numpy())
                own = slice(low - start, low - start + len(some))
                answers = list(_answers(*held[0], ids[own], vectors[own], rows, some.flatten().to_numpy(), neighbours))
                yield pa.RecordBatch.from_pylist(
                    [{"query_id": q, "found": [{"away": -s, "vec_id": v} for v, s in zip(near.tolist(), scores.tolist())]} for q, near, scores in answers],
                    pa.schema([("query_id", pa.int64()), ("found", pa.list_(pa.struct([("away", pa.float64()), ("vec_id", pa.int64())])))]),
                )


def _found(vectors: DataFrame, queries: DataFrame, index: PolytopeIndex, neighbours: int) -> DataFrame:
    """``query_id`` and ``found``, its nearest vectors in the buckets that it looks into."""
    def file(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = matrix(batch.column(1))
            for table in range(len(index.flips)):
                buckets = index.buckets(known, table)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(index.slot(buckets, table)), pa.array(buckets), *batch.columns], ["slot", "bucket", "vec_id", "embedding"]
                )

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), QUERY_ROWS):
                some = batch.slice(low, QUERY_ROWS)
                known = matrix(some.column(1))
                for table in range(len(index.flips)):
                    rows, buckets = index.probes(known, table)
                    slots = index.slot(buckets, table)
                    order = np.lexsort([buckets, slots, rows])
                    rows, buckets, slots = rows[order], buckets[order], slots[order]
                    starts = np.flatnonzero((np.diff(rows, prepend=-1) != 0) | (np.diff(slots, prepend=-1) != 0))
                    probes = pa.ListArray.from_arrays(pa.array(np.append(starts, len(rows)).astype(np.int32)), pa.array(buckets))
                    sent = some.take(pa.array(rows[starts]))
                    yield pa.RecordBatch.from_arrays([pa.array(slots[starts]), probes, *sent.columns], ["slot", "probes", "vec_id", "embedding"])

    vector = vectors.schema["embedding"].dataType.simpleString()
    filed = vectors.mapInArrow(file, f"slot bigint, bucket bigint, vec_id bigint, embedding {vector}")
    asked = queries.mapInArrow(ask, f"slot bigint, probes array<bigint>, vec_id bigint, embedding {vector}")
    large = stored(
        filed.groupBy("slot").count().where(F.col("count") > 2 * BLOCK_ROWS)
        .select("slot", F.ceil(F.col("count") / BLOCK_ROWS).alias("blocks")), "large-vector-slots",
    )
    if large.isEmpty():
        filed, asked = filed.withColumn("part", F.lit(0).cast("bigint")), asked.withColumn("part", F.lit(0).cast("bigint"))
    else:
        blocks = F.coalesce("blocks", F.lit(1).cast("bigint"))
        filed = filed.join(large, "slot", "left").withColumn("part", F.pmod(F.xxhash64("vec_id"), blocks)).drop("blocks")
        asked = asked.join(large, "slot", "left").withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1))).drop("blocks")
    columns = [F.xxhash64("slot", "part").alias("block"), "bucket", "probes", "vec_id", "embedding"]
    rows = filed.withColumn("probes", F.lit(None).cast("array<bigint>")).select(*columns).unionByName(
        asked.withColumn("bucket", F.lit(None).cast("bigint")).select(*columns)
    )
    ranked = rows.repartition("block").sortWithinPartitions("block", F.col("bucket").asc_nulls_last()).mapInArrow(
        lambda batches: _search(batches, neighbours), "query_id bigint, found array<struct<away double, vec_id bigint>>"
    )
    every = F.array_distinct(F.flatten(F.collect_list("found")))
    return ranked.groupBy("query_id").agg(F.slice(F.array_sort(every), 1, neighbours).alias("found"))


def nearest(vectors: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS, tables: int = TABLES, recall: float = RECALL) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's nearest ``vectors`` by inner product.

    Both tables have ``vec_id`` and ``embedding``.  Queries that find fewer vectors than
    there are to find look into ever more buckets, in the end into all.
    """
    nonzero = F.exists("embedding", lambda c: c != 0) & F.col("vec_id").isNotNull()
    known, asked = usable_vectors(vectors).where(nonzero), usable_vectors(queries, like=vectors).where(nonzero)
    index, rows = fit_index(known, asked, neighbours, tables, recall), known.count()
    result = stored(_found(known, asked, index, neighbours), "neighbours")
    while True:
        missing = asked.join(result.where(F.size("found") >= min(neighbours, rows - 1)), F.col("vec_id") == F.col("query_id"), "left_anti")
        if index.margin == math.inf or missing.isEmpty():
            break
        margin = 2 * index.margin if index.margin < 2 * index.flips.shape[1] else math.inf
        index = PolytopeIndex(index.flips, index.slots, margin)
        more = _found(known, missing, index, neighbours)
        result = stored(result.join(more.select("query_id"), "query_id", "left_anti").unionByName(more), "neighbours")
    return result.select("query_id", F.posexplode("found").alias("place", "near")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "near.vec_id", (-F.col("near.away")).alias("score")
    )


def run_neighbour_search(spark: SparkSession, location: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read_table(spark, location, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))
