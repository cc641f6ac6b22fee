"""Removing passages that repeat word for word in another document.

Every window of 50 consecutive words that also occurs in a document with a smaller
``doc_id`` is removed.  Repeats are found by fixed-block anchors:

1. Each document is indexed by its non-overlapping blocks of 25 words.  A repeated
   window covers a whole such block of the other document, wherever it lies.
2. Every rolling 25-word window of every document probes that index.
3. Around the hits, on both sides, the match is extended: all 50-word windows over an
   anchor are compared, and those that an earlier document has too together make up the
   maximal repeats.

Windows meet by hash.  They travel as packed arrays, a few bytes each, and the hash space
is cut into parts that hold about the same number of windows however large the corpus is.
Half of a 64-bit hash is enough to propose anchors; the windows around them are compared by
the whole of it, so that unlike passages aren't taken for repeats.
Within a part only the smallest and largest document of a hash matter, so a passage shared
by very many documents never forms pairs.

Defined results for odd input: null, empty and short texts have no windows and stay as they
are; rows without ``doc_id`` neither lose words nor make others lose any; repeated rows of one
document don't count as repeats of each other; an empty table gives an empty result;
other columns are ignored.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.common import read_table, stored

WINDOW_WORDS = 50
BLOCK_WORDS = WINDOW_WORDS // 2  # any window covers one whole block
# Windows that one task compares, and that one task packs together.
PART_WINDOWS = 2_000_000
PACK_WINDOWS = 1_000_000

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
PACKED = "part int, documents binary, sizes binary, windows binary"
PLACES = "doc_id bigint, text_hash bigint, at int"


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


def window_hashes(words: list[bytes], width: int) -> np.ndarray:
    """A 64-bit hash for each run of ``width`` words, by its first word's place."""
    count = len(words) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * _powers(_BASE, len(words)), dtype=np.uint64)])
    found = (sums[width:] - sums[:-width]) * _powers(_INVERSE, count)
    found ^= found >> np.uint64(32)
    found *= np.uint64(0xD6E8FEB86659FD93)
    return found ^ (found >> np.uint64(32))


def _planes(numbers: np.ndarray) -> bytes:
    """32-bit numbers byte plane by byte plane, which compresses well."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _numbers(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _pack(documents: list[tuple[int, int, np.ndarray, np.ndarray]], parts: int, whole: bool) -> Iterator[tuple]:
    """Rows of ``PACKED`` from (doc_id, text_hash, places, hashes) of some documents.

    ``windows`` holds the lower halves of the hashes, the steps from place to place and,
    if ``whole``, the upper halves.
    """
    owner = np.repeat(np.arange(len(documents)), [len(d[2]) for d in documents])
    at, hashes = (np.concatenate([d[i] for d in documents]) for i in (2, 3))
    part = ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    ids = np.array([d[:2] for d in documents], np.int64)
    bounds = np.searchsorted(part[order], np.arange(parts + 1))
    for number in range(parts):
        rows = order[bounds[number] : bounds[number + 1]]
        if len(rows):
            own, sizes = np.unique(owner[rows], return_counts=True)
            steps = np.diff(at[rows], prepend=0)  # places grow within a document
            halves = [_planes(half) for half in (hashes[rows] & np.uint64(0xFFFFFFFF), hashes[rows] >> np.uint64(32))]
            yield number, ids[own].tobytes(), _planes(sizes), halves[0] + _planes(steps) + (halves[1] if whole else b"")


def _packed(batches: Iterable[pa.RecordBatch], windows: Callable, parts: int, whole: bool) -> Iterator[pa.RecordBatch]:
    """Pack what ``windows`` (places and hashes) finds in the documents' texts."""
    types = (pa.int32(), pa.binary(), pa.binary(), pa.binary())

    def batch_of(documents: list) -> pa.RecordBatch:
        columns = zip(*_pack(documents, parts, whole))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["part", "documents", "sizes", "windows"])

    waiting, held = [], 0
    for batch in batches:
        for doc_id, text_hash, *rest in zip(*batch.columns):
            at, hashes = windows(*(value.as_py() for value in rest))
            if len(at):
                waiting.append((doc_id.as_py(), text_hash.as_py(), at, hashes))
                held += len(at)
            if held >= PACK_WINDOWS:
                yield batch_of(waiting)
                waiting, held = [], 0
    if waiting:
        yield batch_of(waiting)


def _meet(rows: DataFrame, anchors: bool) -> DataFrame:
    """``PLACES`` of windows whose hash an earlier document has too.

    With ``anchors`` only whole blocks count as the earlier document's, and its blocks
    that a later document meets are returned as well.
    """
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, kept = None, []
        for batch in batches:
            for number, *packed in zip(*(c.to_pylist() for c in batch.columns)):
                if number != part and kept:
                    yield from places(kept)
                    kept = []
                part = number
                kept.append(packed)
        if kept:
            yield from places(kept)

    def places(packed: list) -> Iterator[pa.RecordBatch]:
        ids = np.concatenate([np.frombuffer(p[0], np.int64).reshape(-1, 2) for p in packed])
        sizes = np.concatenate([_numbers(p[1]) for p in packed]).astype(np.int64)
        fields = 2 if anchors else 3
        field = lambda p, i: _numbers(p[2][len(p[2]) // fields * i : len(p[2]) // fields * (i + 1)])
        hashes = np.concatenate([field(p, 0) for p in packed])
        if not anchors:
            hashes = hashes | np.concatenate([field(p, 2) for p in packed]).astype(np.uint64) << np.uint64(32)
        # Steps add up to places again, modulo 2**32, from the start of each packed row.
        at = np.concatenate([np.cumsum(field(p, 1), dtype=np.uint32) for p in packed])
        owner = np.repeat(np.arange(len(ids), dtype=np.int32), sizes)
        order = np.argsort(hashes, kind="stable")
        grouped = hashes[order]
        starts = np.flatnonzero(np.concatenate([[True], grouped[1:] != grouped[:-1]]))
        lengths = np.diff(np.append(starts, len(order)))
        order = order[np.repeat(lengths > 1, lengths)]
        lengths = lengths[lengths > 1]
        if not len(order):
            return
        starts = np.cumsum(lengths) - lengths
        doc, block = ids[owner[order], 0], at[order] % BLOCK_WORDS == 0
        first = np.minimum.reduceat(np.where(block, doc, np.iinfo(np.int64).max) if anchors else doc, starts)
        repeats = doc > np.repeat(first, lengths)
        if anchors:
            repeats |= block & (doc < np.repeat(np.maximum.reduceat(doc, starts), lengths))
        hits = order[repeats]
        for i in range(0, len(hits), 100_000):
            some = hits[i : i + 100_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[owner[some], 0]), pa.array(ids[owner[some], 1]), pa.array(at[some].astype(np.int32))], ["doc_id", "text_hash", "at"]
            )

    return rows.repartition("part").sortWithinPartitions("part").mapInArrow(compare, PLACES)


def _squeezed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash`` and the compressed text, to be joined."""
    def squeeze(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [zlib.compress(t.as_py() or b"", 1) for t in batch.column(2).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.binary())], ["doc_id", "text_hash", "packed_text"])

    return docs.select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        squeeze, "doc_id bigint, text_hash bigint, packed_text binary"
    )


def _gathered(places: DataFrame) -> DataFrame:
    return places.groupBy("doc_id", "text_hash").agg(F.collect_list("at").alias("places"))


def repeated_windows(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash`` and the ``places`` of windows that an earlier document has too."""
    known = docs.where("doc_id IS NOT NULL")
    chars = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(chars / 6 / PART_WINDOWS))  # a word takes about six bytes

    def probes(text: str | None) -> tuple[np.ndarray, np.ndarray]:
        hashes = window_hashes((text or "").encode().split(), BLOCK_WORDS)
        return np.arange(len(hashes)), hashes

    def extended(packed_text: bytes, anchors: list[int]) -> tuple[np.ndarray, np.ndarray]:
        hashes = window_hashes(zlib.decompress(packed_text).split(), WINDOW_WORDS)
        over = np.zeros(len(hashes) + WINDOW_WORDS, np.int64)
        anchors = np.unique(anchors)
        np.add.at(over, np.maximum(anchors - (WINDOW_WORDS - BLOCK_WORDS), 0), 1)
        np.add.at(over, anchors + 1, -1)
        at = np.flatnonzero(np.cumsum(over)[: len(hashes)])
        return at, hashes[at]

    texts = known.select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_hash"), "text")
    anchors = _gathered(_meet(texts.mapInArrow(lambda b: _packed(b, probes, parts, whole=False), PACKED), anchors=True))
    found = _squeezed(known).join(stored(anchors, "anchors"), ["doc_id", "text_hash"])
    windows = found.select("doc_id", "text_hash", "packed_text", "places").mapInArrow(lambda b: _packed(b, extended, parts, whole=True), PACKED)
    return _gathered(_meet(windows, anchors=False))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, the number of words, how many are removed, and the ``text`` of the others, joined by spaces."""
    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, texts = [], [], []
            for text, places in zip(batch.column(1), batch.column(2)):
                words = zlib.decompress(text.as_py()).split()
                gone = np.zeros(len(words) + 1, np.int64)
                at = np.unique(places.as_py() or []).astype(np.int64)
                np.add.at(gone, at, 1)
                np.add.at(gone, at + WINDOW_WORDS, -1)
                keep = np.cumsum(gone)[:-1] == 0
                counts.append(len(words))
                removed.append(len(words) - int(keep.sum()))
                texts.append(b" ".join(w for w, k in zip(words, keep.tolist()) if k))
            columns = [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_words", "n_removed", "text"])

    places = stored(repeated_windows(docs), "repeated-windows")
    joined = _squeezed(docs).join(places, ["doc_id", "text_hash"], "left")
    return joined.select("doc_id", "packed_text", "places").mapInArrow(remove, "doc_id bigint, n_words bigint, n_removed bigint, text string")


def run_substring_dedup(spark: SparkSession, location: str) -> DataFrame:
    """How much of every document repeats an earlier one, and a checksum of what is left."""
    left = without_repeats(read_table(spark, location, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
