"""Quality rules judged by an isolation forest.

Each text is measured by a few rule statistics.  Texts that fail a plain base rule (too
short, or mostly repeated phrases) are rejected.  The rest are scored by an isolation
forest: random splits separate unusual texts after few steps, so a short average path
marks an anomaly.  Splits draw each statistic as often as it tells good from bad labels
apart, so harmless oddities count for little.  The forest is grown on a bounded sample of
labelled documents, and its threshold is calibrated on all of them.

Defined results for odd input: a null or empty text has no words and fails the base rule;
each repeated row is judged alike; labels may repeat or be null (a document counts as
good only if no label calls it bad); without labels of both kinds only the base rule
rejects; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.common import bounded_sample, read_table, stored

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\x0b\f\r"
UPPER = bytes(range(ord("A"), ord("Z") + 1))
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Rule statistics of a text, all counts.
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_distinct_words", "n_lines")

TREES = 200
TREE_ROWS = 256
# About this many labelled documents are used to grow the trees, twice as many at most.
SAMPLE_ROWS = 20_000
# Scores are counted in this many bins to place the threshold.
SCORE_BINS = 2000


class _Codes(dict):
    """Numbers words in the order they first appear."""

    def __init__(self):
        super().__init__()
        self._next = count().__next__

    def __missing__(self, word: bytes) -> int:
        code = self[word] = self._next()
        return code


def _repeated_words(codes: np.ndarray, distinct: int) -> int:
    """Words inside three-word windows that occur at least twice."""
    if len(codes) < 4:
        return 0
    _, pairs = np.unique(codes[:-2] * distinct + codes[1:-1], return_inverse=True)
    _, window, found = np.unique(pairs * distinct + codes[2:], return_inverse=True, return_counts=True)
    repeated = found[window] > 1
    covered = np.zeros(len(codes), bool)
    for shift in range(3):
        covered[shift : len(codes) - 2 + shift] |= repeated
    return int(covered.sum())


def text_statistics(text: bytes | None) -> tuple[int, ...]:
    """``STATISTICS`` of a UTF-8 text."""
    text = text or b""
    words = text.split()
    numbering = _Codes()
    codes = np.fromiter(map(numbering.__getitem__, words), np.int64, len(words))
    lines = [line for line in text.split(b"\n") if line.strip()]
    code_points = int(np.count_nonzero(np.frombuffer(text, np.int8) >= -64))
    without = lambda chars: len(text) - len(text.translate(None, chars))
    return (
        len(words), code_points - without(WHITE_SPACE), without(SYMBOLS), len(lines) - len(set(lines)),
        _repeated_words(codes, len(numbering)), without(UPPER), len(numbering), len(lines),
    )


def _measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1).cast(pa.binary())
        rows = [text_statistics(text.as_py()) for text in texts]
        columns = [pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * len(STATISTICS)
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", *STATISTICS])


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the rule statistics of every document."""
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(_measure, "doc_id bigint, " + ", ".join(f"{s} bigint" for s in STATISTICS))


def base_failed(stats: pd.DataFrame) -> pd.Series:
    return (stats.n_words < MIN_WORDS) | (100 * stats.n_repeat_words > MAX_REPEAT_PERCENT * stats.n_words)


def _features(stats: pd.DataFrame) -> np.ndarray:
    """The statistics as shares, so that long and short texts compare."""
    words, chars, lines = (np.maximum(stats[c].to_numpy(float), 1) for c in ("n_words", "word_chars", "n_lines"))
    return np.column_stack([
        chars / words, stats.n_symbols / chars, stats.n_dup_lines / lines, stats.n_repeat_words / words,
        stats.n_upper / chars, stats.n_distinct_words / words,
    ])


def _usual_path(rows: int) -> float:
    """Mean path length of an unsuccessful search in a binary tree of so many rows."""
    return 2 * (np.log(rows - 1) + 0.5772156649) - 2 * (rows - 1) / rows if rows > 2 else float(rows == 2)


def _separation(good: np.ndarray, bad: np.ndarray) -> float:
    """The largest distance between two samples' cumulative distributions (0 to 1)."""
    at = np.concatenate([good, bad])
    share = lambda x: np.searchsorted(np.sort(x), at, side="right") / max(len(x), 1)
    return float(np.abs(share(good) - share(bad)).max())


def _grow(sample: np.ndarray, weights: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """A tree as rows of (feature or -1, split value or path length, left child, right child).

    Split features are drawn by ``weights``.
    """
    nodes: list[list[float]] = []
    todo = [(sample, 0, -1, 0)]
    while todo:
        rows, depth, parent, side = todo.pop()
        if parent >= 0:
            nodes[parent][side] = len(nodes)
        low, high = rows.min(axis=0), rows.max(axis=0)
        open_features = np.flatnonzero((high > low) & (weights > 0))
        if depth >= np.log2(len(sample)) or not open_features.size:
            nodes.append([-1, depth + _usual_path(len(rows)), 0, 0])
            continue
        feature = rng.choice(open_features, p=weights[open_features] / weights[open_features].sum())
        split = rng.uniform(low[feature], high[feature])
        left = rows[:, feature] <= split
        todo += [(rows[left], depth + 1, len(nodes), 2), (rows[~left], depth + 1, len(nodes), 3)]
        nodes.append([feature, split, 0, 0])
    return np.array(nodes)


@dataclass(frozen=True)
class QualityModel:
    """An isolation forest with its threshold; texts that score above it are rejected."""

    trees: tuple[np.ndarray, ...] = ()
    usual_path: float = 1.0
    threshold: float = float("inf")

    @staticmethod
    def fit(labelled: pd.DataFrame, seed: int = 7) -> "QualityModel":
        """Grow the trees on rows of statistics with their ``quality`` (1 good, 0 bad)."""
        features, rng = _features(labelled), np.random.default_rng(seed)
        good = labelled.quality.to_numpy() == 1
        if good.all() or not good.any():
            return QualityModel()
        weights = np.array([_separation(f[good], f[~good]) for f in features.T])
        size = min(TREE_ROWS, len(features))
        picks = (rng.choice(len(features), size, replace=False) for _ in range(TREES))
        return QualityModel(tuple(_grow(features[p], weights, rng) for p in picks), max(_usual_path(size), 1.0))

    def score(self, stats: pd.DataFrame) -> np.ndarray:
        """Between 0 and 1; unusual texts are near 1."""
        features, paths = _features(stats), np.zeros(len(stats))
        rows = np.arange(len(stats))
        for tree in self.trees:
            feature, value, children = tree[:, 0].astype(int), tree[:, 1], tree[:, 2:].astype(int)
            at = np.zeros(len(stats), int)
            while (inner := feature[at] >= 0).any():
                step = (features[rows, feature[at]] > value[at]).astype(int)
                at = np.where(inner, children[at, step], at)
            paths += value[at]
        return 2.0 ** (-paths / max(len(self.trees), 1) / self.usual_path)

    def judge(self, stats: pd.DataFrame) -> pd.DataFrame:
        """``base_failed``, ``anomaly`` and ``kept`` for rows of statistics."""
        failed, anomaly = base_failed(stats), self.score(stats)
        return pd.DataFrame({"base_failed": failed, "anomaly": anomaly, "kept": ~failed & (anomaly <= self.threshold)})


def judged(stats: DataFrame, model: QualityModel) -> DataFrame:
    """Rule statistics with the model's verdict beside them."""
    def judge(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.concat([batch, model.judge(batch)], axis=1)

    fields = ", ".join(f"{name} {kind}" for name, kind in stats.dtypes)
    return stats.mapInPandas(judge, f"{fields}, base_failed boolean, anomaly double, kept boolean")


def fit_quality_model(stats: DataFrame, labels: DataFrame) -> QualityModel:
    """Grow the forest on a bounded sample of labelled documents; calibrate it on all of them.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad).  The threshold is the score
    that best separates the two kinds: the largest share of bad documents above it, less
    the share of good ones; where a range of scores does equally well, its middle.
    """
    kind = labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    plain = (F.col("n_words") >= MIN_WORDS) & (100 * F.col("n_repeat_words") <= MAX_REPEAT_PERCENT * F.col("n_words"))
    labelled = stored(stats.where(plain).join(kind, "doc_id"), "labelled-statistics")
    sample = bounded_sample(labelled, "doc_id", SAMPLE_ROWS).toPandas().sort_values(["doc_id", *STATISTICS], ignore_index=True)
    model = QualityModel.fit(sample)
    scored = judged(labelled, model).groupBy(F.floor(F.col("anomaly") * SCORE_BINS).alias("bin")).agg(
        F.sum((F.col("quality") == 1).cast("long")).alias("good"), F.sum((F.col("quality") == 0).cast("long")).alias("bad")
    )
    bins = scored.toPandas().sort_values("bin")  # at most SCORE_BINS + 1 rows
    if not len(bins) or not bins.good.sum() or not bins.bad.sum():
        return model
    gain = (bins.good.cumsum() / bins.good.sum() - bins.bad.cumsum() / bins.bad.sum()).to_numpy()
    best, starts = int(gain.argmax()), bins.bin.to_numpy()
    threshold = (starts[best] + 1 + starts[min(best + 1, len(starts) - 1)]) / 2 / SCORE_BINS
    return QualityModel(model.trees, model.usual_path, float(threshold))


def keep_good(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The documents that pass, all columns kept."""
    @F.pandas_udf("boolean")
    def passes(texts: pd.Series) -> pd.Series:
        rows = [text_statistics(t.encode() if t else None) for t in texts]
        return model.judge(pd.DataFrame(rows, columns=list(STATISTICS))).kept

    return docs.where(passes("text"))


def run_quality_rules(spark: SparkSession, location: str) -> DataFrame:
    """Rule statistics and verdict for every document of the corpus."""
    stats = stored(measure(read_table(spark, location, "documents")), "rule-statistics")
    return judged(stats, fit_quality_model(stats, read_table(spark, location, "labels")))
