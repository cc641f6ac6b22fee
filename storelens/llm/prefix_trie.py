"""The trie of shared conversation beginnings, from sorted prefixes and range minima.

Conversations that start with the same turns share that part of a cache or a training
batch.  Each conversation becomes the list of its prefixes' 128-bit digests, and all of
them are sorted, so conversations with a common beginning stand together.  The members
of a prefix are then an interval around any one of them: as far to the left and to the
right as neighbours have that much in common.  Both ends are found by binary search in
a sparse table of range minima over the common lengths of neighbours, for each prefix
by itself.

The sorted conversations are cut into parts of bounded size.  A part answers for every
prefix whose members it holds all of; the few that reach over its ends (prefixes of its
first or last conversation) are added up from what each part says about them.  So a first
turn, or a whole conversation, that a third of all conversations share is spread over
many tasks.

Defined results for odd input: turns without a number come first, and turns with equal
numbers are ordered by a digest of role and text; null roles and texts are empty; a
repeated row is one more turn; rows without a conversation id are left out; an empty
table gives an empty result; other columns are not read.  Texts are only hashed and
counted where they are read; one conversation's digests (24 bytes a turn) must fit into
a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.common import WORD_PATTERN, stored

DIGEST = 16
ROOT = bytes(DIGEST)
PART_CONVERSATIONS = 200_000

NODE = (
    "node binary, parent binary, part int, whole boolean, depth bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, "
    "n_children bigint, n_leaves bigint, saved_tokens bigint, ends string"
)


class RangeMinimum:
    """Minima over ranges of ``values``, from the minima over all ranges whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 << len(self.levels) - 1 <= len(values):
            half, last = 1 << len(self.levels) - 1, self.levels[-1]
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def least(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The minimum over [start, end) of each range; none is empty."""
        level = np.frexp((end - start).astype(np.float64))[1] - 1
        out = np.empty(len(start), self.levels[0].dtype)
        for i, minima in enumerate(self.levels):
            here = level == i
            out[here] = np.minimum(minima[start[here]], minima[end[here] - (1 << i)])
        return out

    def right(self, position: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The first place from ``position`` on whose value is below ``bound``; there must be one."""
        position = position.copy()
        for i in range(len(self.levels) - 1, -1, -1):
            fits = position + (1 << i) <= len(self.levels[0])
            position[fits] += (self.levels[i][position[fits]] >= bound[fits]) << i
        return position

    def left(self, position: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The last place up to ``position`` whose value is below ``bound``; there must be one."""
        position = position.copy()
        for i in range(len(self.levels) - 1, -1, -1):
            fits = position + 1 >= 1 << i
            position[fits] -= (self.levels[i][position[fits] + 1 - (1 << i)] >= bound[fits]) << i
        return position


def _chained(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn each conversation's digests into those of its prefixes, joined to one binary value."""
    for batch in batches:
        paths = []
        for turns in batch.column(1).to_pylist():
            path, last = [], ROOT
            for turn in turns:
                last = xxhash.xxh3_128_digest(last + turn)
                path.append(last)
            paths.append(b"".join(path))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(paths, pa.binary()), batch.column(2)], ["conv_id", "path", "words"])


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id``, ``path`` (its prefixes' digests) and ``words`` of its turns, for every conversation."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    read = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.struct("turn", digest.alias("digest"), F.regexp_count(text, F.lit(WORD_PATTERN)).cast("bigint").alias("words")).alias("turn"),
    )
    ordered = read.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    paths = ordered.select("conv_id", "turns.digest", "turns.words").mapInArrow(_chained, "conv_id bigint, path binary, words array<bigint>")
    if conversations is None:
        return paths
    every = conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("bigint").alias("conv_id")).distinct()
    return every.join(paths, "conv_id", "left").select(
        "conv_id", F.coalesce("path", F.lit(b"")).alias("path"), F.coalesce("words", F.array().cast("array<bigint>")).alias("words")
    )


def _common_depths(rows: DataFrame) -> dict[int, tuple[int, int]]:
    """For each part, the turns its first and last conversation share with the neighbouring parts; -1 without one."""
    def shared(a: str, b: str):
        depth = F.least(F.length(a), F.length(b)) / DIGEST
        digest = lambda path, i: F.col(path).substr(i * DIGEST - DIGEST + 1, F.lit(DIGEST))
        same = F.filter(F.sequence(F.lit(1), depth.cast("int")), lambda i: digest(a, i) == digest(b, i))
        return F.when(F.col(a).isNull() | F.col(b).isNull(), -1).when(depth < 1, 0).otherwise(F.size(same))

    # Two rows for each part at most.
    order = Window.orderBy("part")
    ends = rows.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    ends = ends.withColumns({"before": F.lag("last").over(order), "after": F.lead("first").over(order)})
    return {r.part: (r.left, r.right) for r in ends.select("part", shared("before", "first").alias("left"), shared("last", "after").alias("right")).collect()}


def part_nodes(rows: pa.Table, part: int, before: int, after: int) -> pa.Table:
    """The prefixes of one part's conversations; ``before`` and ``after`` are its common depths with its neighbours."""
    rows = rows.take(pc.sort_indices(rows, [("path", "ascending"), ("conv_id", "ascending")])).combine_chunks()
    ids, count = rows["conv_id"].to_numpy(), len(rows)
    depth = pc.binary_length(rows["path"]).to_numpy().astype(np.int64) // DIGEST
    first = np.concatenate([[0], np.cumsum(depth)])  # where each conversation's turns start
    digests = np.frombuffer(b"".join(rows["path"].to_pylist()), np.uint64).reshape(-1, 2)
    words = np.concatenate([[0], np.cumsum(pc.list_flatten(rows["words"]).to_numpy())]).astype(np.int64)

    row = np.repeat(np.arange(count), depth)
    at = np.arange(len(row)) - first[row]
    shares = (row > 0) & (at < depth[row - 1])
    shares[shares] = (digests[shares] == digests[(first[row - 1] + at)[shares]]).all(axis=1)
    common = np.append(np.bincount(row, shares, count).astype(np.int64), -1)
    common[0] = -1
    known = common.copy()
    known[0], known[-1] = before, after
    minima = RangeMinimum(common)

    # Every conversation's end and every parting of neighbours is a prefix with members of its own.
    place, bound = np.append(np.arange(count), np.arange(1, count)), np.append(depth, common[1:-1])
    start, end = minima.left(place, bound), minima.right(place + 1, bound)
    _, chosen = np.unique(np.column_stack([start, bound]), axis=0, return_index=True)
    start, end, bound = start[chosen], end[chosen], bound[chosen]
    # The prefixes between it and the next shorter one have the same members.
    above = np.maximum(common[start], common[end])
    length = bound - above
    node = np.repeat(np.arange(len(start)), length)
    start, end = start[node], end[node]
    deep = above[node] + 1 + np.arange(len(node)) - np.repeat(np.cumsum(length) - length, length)

    key = start * (depth.max() + 2) + deep
    order = np.argsort(key)
    start, end, deep, key = start[order], end[order], deep[order], key[order]
    below_root = np.flatnonzero(deep > 0)
    parent = np.searchsorted(key, minima.left(start[below_root], deep[below_root] - 1) * (depth.max() + 2) + deep[below_root] - 1)
    begins = (start > 0) | (deep > known[0])
    children = np.bincount(parent, begins[below_root], len(start)).astype(np.int64)
    whole = begins & ((end < count) | (deep > known[-1]))

    leaf = np.concatenate([[0], np.cumsum(known[1:] < depth)])
    total = words[first]  # up to each conversation's start
    new = np.concatenate([[0], np.cumsum(words[first[1:]] - words[first[:-1] + np.maximum(known[:-1], 0)])])
    read = total[end] - total[start] - (end - start) * (words[first[start] + np.maximum(deep - 1, 0)] - total[start])
    kept = new[end] - new[start + 1] + words[first[start + 1]] - words[first[start] + np.maximum(np.maximum(known[start], deep - 1), 0)]

    smallest = RangeMinimum(ids).least(start, end)
    parent_id = np.zeros(len(start), np.int64)
    parent_id[below_root] = smallest[parent]
    unknown = np.ones(len(start), bool)
    unknown[below_root] = ~whole[parent]

    name = lambda place, level: b"".join([ROOT if d <= 0 else digests[first[p] + d - 1].tobytes() for p, d in zip(place.tolist(), level.tolist())])
    binary = lambda joined: pa.FixedSizeBinaryArray.from_buffers(pa.binary(DIGEST), len(joined) // DIGEST, [None, pa.py_buffer(joined)]).cast(pa.binary())
    # Conversations that end at a prefix are the first of its members.
    last = np.append(np.flatnonzero((common[1:-1] < depth[:-1]) | (depth[1:] > depth[:-1])) + 1, count)
    ended = np.where(depth[start] == deep, last[np.searchsorted(last, start, "right")], start)
    text = [str(i) for i in ids.tolist()]
    ends = [",".join(text[a:b]) for a, b in zip(start.tolist(), ended.tolist())]
    ends = [hashlib.sha256(e.encode()).hexdigest() if w else e for e, w in zip(ends, whole)]
    return pa.table({
        "node": binary(name(start, deep)), "parent": binary(name(start, deep - 1)), "part": pa.array(np.full(len(start), part, np.int32)),
        "whole": whole, "depth": deep, "conv_id": smallest, "parent_conv_id": pa.array(parent_id, mask=unknown), "n_convs": end - start,
        "n_children": children, "n_leaves": leaf[end] - leaf[start], "saved_tokens": read - kept, "ends": ends,
    })


def _joined_ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the ids that end at each prefix; rows arrive sorted by prefix and part."""
    node, hasher, some = None, hashlib.sha256(), False
    done = lambda: pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": hasher.hexdigest()}])
    for batch in batches:
        for name, ends in zip(batch.column(0).to_pylist(), batch.column(1)):
            if name != node:
                if node is not None:
                    yield done()
                node, hasher, some = name, hashlib.sha256(), False
            if text := ends.as_py():
                hasher.update(b"," * some + text.encode())
                some = True
    if node is not None:
        yield done()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of conversations, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` adds the
    ids of conversations that may have no turns.  A prefix is named by its smallest member
    (``conv_id``) and ``depth``, its number of turns.  ``n_convs`` counts its members,
    ``n_children`` the prefixes one turn longer, ``n_leaves`` the longest ones below it.
    ``saved_tokens`` counts the words that need not be read again below and at it if each
    prefix is read once.  ``ends_sha256`` is the hash of the ids, ascending and joined by
    commas, of the conversations that end there.
    """
    spark = turns.sparkSession
    paths = stored(_paths(turns, conversations), "conversation-paths")
    parts = max(spark.sparkContext.defaultParallelism, -(-paths.count() // PART_CONVERSATIONS))
    rows = stored(
        paths.repartitionByRange(parts, "path", "conv_id").withColumn("part", F.spark_partition_id()), "sorted-conversations"
    )
    depths = _common_depths(rows)
    nodes = stored(
        rows.groupBy("part").applyInArrow(lambda key, table: part_nodes(table, key[0].as_py(), *depths[key[0].as_py()]), NODE), "conversation-prefixes"
    )
    cut = nodes.where(~F.col("whole"))
    hashed = (
        cut.select("node", "ends", "part").repartition("node").sortWithinPartitions("node", "part").select("node", "ends")
        .mapInArrow(_joined_ends, "node binary, ends_sha256 string")
    )
    sums = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    # As many rows as the parts' first and last conversations have turns.
    spanning = stored(
        cut.groupBy("node").agg(
            F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in sums]
        ).join(hashed, "node"), "spanning-prefixes",
    )
    columns = ["parent", "depth", "conv_id", *sums, "ends_sha256"]
    inside = nodes.where("whole").withColumnRenamed("ends", "ends_sha256")
    settled = inside.where("parent_conv_id IS NOT NULL OR depth = 0").select("parent_conv_id", *columns)
    open_ended = inside.where("parent_conv_id IS NULL AND depth > 0").select(*columns).unionByName(spanning.select(*columns))
    parents = spanning.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    above = F.when(F.col("depth") > 0, F.col("parent_conv_id"))
    return settled.unionByName(open_ended.join(parents, "parent", "left").withColumn("parent_conv_id", above)).select(
        "conv_id", "depth", "parent_conv_id", *sums, "ends_sha256"
    )
