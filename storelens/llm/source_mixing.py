"""Mixing sources to target weights by temperature.

Each source's share of the corpus' tokens is raised to an exponent between 0 (all sources
equal) and 1 (shares as they are) and normalised.  The exponent is found by bisection: the
most even mixture that repeats no source more than a limit allows, or the one that has a
given entropy.  The weights are realised as a sequence of blocks: every block gets each
source's weight in tokens, drawn from a random permutation of the source, and is itself
shuffled.  A source whose weight exceeds what it holds is gone through again, in another order.

Without a budget, the mixture is as long as it takes to use every document at least once.

Tokens are counted as words plus one, so that empty documents count too.  Defined results
for odd input: null and empty texts are documents of one token; documents without a source
form a source of their own; very long texts count with all their words; sources with equal
shares get equal weights; rows that agree in id, text and source are drawn separately, and where
other columns differ between them, one row stands for all; an empty table gives an empty mixture;
other columns pass through ``mix_documents`` unchanged, whatever their names.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.common import WORD_PATTERN, read_table, row_key, running_total, stored

REPETITION_LIMIT = 2.0
BLOCK_TOKENS = 1 << 17
# Each pass over the sources settles this many halvings of the interval.
HALVINGS, PASSES = 4, 6


def _bisect(holds: Callable[[list[float]], list[bool]]) -> float:
    """The smallest exponent from 0 to 1 at which ``holds`` is true, given that it stays true above."""
    low, high = 0.0, 1.0
    if holds([low])[0]:
        return low
    for _ in range(PASSES):
        steps = 1 << HALVINGS
        inner = [low + (high - low) * i / steps for i in range(1, steps)]
        first = next((i for i, true in enumerate(holds(inner)) if true), len(inner))
        edges = [low, *inner, high]
        low, high = edges[first], edges[first + 1]
    return high


def mixing_exponent(shares: DataFrame, repetition_limit: float = REPETITION_LIMIT, entropy: float | None = None) -> float:
    """The exponent for a table of sources with their ``share`` of all tokens.

    ``entropy`` (in nats), if given, decides instead of the repetition limit; targets
    below the corpus' own entropy leave the shares as they are.
    """
    def within_repetition(exponents: list[float]) -> list[bool]:
        # How often the most repeated source is used while the least used is used once.
        used = [F.pow("share", F.lit(a - 1)) for a in exponents]
        row = shares.agg(*[F.max(u) / F.min(u) for u in used]).first()
        return [r is None or r <= repetition_limit for r in row]

    def within_entropy(exponents: list[float]) -> list[bool]:
        raised = [F.pow("share", F.lit(a)) for a in exponents]
        row = shares.agg(*[F.log(F.sum(r)) - a * F.sum(r * F.log("share")) / F.sum(r) for a, r in zip(exponents, raised)]).first()
        return [h is None or h <= entropy for h in row]

    return _bisect(within_repetition if entropy is None else within_entropy)


def source_weights(rows: DataFrame, repetition_limit: float = REPETITION_LIMIT, entropy: float | None = None) -> DataFrame:
    """``origin``, ``source_tokens``, ``share`` and ``weight`` for each source of ``rows`` (``origin``, ``n_tokens``)."""
    totals = stored(rows.groupBy("origin").agg(F.sum("n_tokens").alias("source_tokens")), "source-tokens")
    every = totals.agg(F.sum("source_tokens")).first()[0] or 1
    shares = totals.withColumn("share", F.col("source_tokens") / F.lit(float(every)))
    exponent = mixing_exponent(shares, repetition_limit, entropy)
    scale = shares.agg(F.sum(F.pow("share", F.lit(exponent)))).first()[0] or 1.0
    return shares.withColumn("weight", F.pow("share", F.lit(exponent)) / F.lit(scale))


def _source_key() -> Column:
    """``row_key`` with the source, as one text may come from several."""
    return F.struct(row_key().alias("row"), F.col("source"))


def mixture(
    docs: DataFrame, repetition_limit: float = REPETITION_LIMIT, entropy: float | None = None,
    budget: int | None = None, block_tokens: int = BLOCK_TOKENS, seed: int = 1,
) -> DataFrame:
    """The documents drawn for the mixture, once for each use.

    ``key`` (see ``_source_key``), ``source``, ``n_tokens``, ``epoch`` (which use of the document),
    ``block`` and ``slot`` (the place in the block, from 0).
    """
    rows = stored(
        docs.select(
            _source_key().alias("key"), "source", F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("origin"),
            (F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)) + 1).cast("bigint").alias("n_tokens"),
        ),
        "document-tokens",
    )
    weights = source_weights(rows, repetition_limit, entropy)
    if budget is None:
        budget = weights.agg(F.max(F.col("source_tokens") / F.col("weight"))).first()[0] or 0
    blocks = max(1, math.ceil(budget / block_tokens))
    quotas = weights.select("origin", "source_tokens", F.round(F.col("weight") * budget).cast("bigint").alias("quota"))
    # Each time through a source has a permutation of its own; the last one may stop early.
    uses = F.ceil(F.col("quota") / F.col("source_tokens")).cast("int")
    times = rows.join(quotas.where("quota > 0"), "origin").withColumn("epoch", F.explode(F.sequence(F.lit(0), uses - 1)))
    times = times.withColumn("draw", F.xxhash64("key", "epoch", F.lit(seed)))
    placed = running_total(times, ["origin", "epoch"], "draw", "n_tokens", "before", rows.count())
    at = F.col("before") + F.col("epoch") * F.col("source_tokens")
    drawn = placed.where(at < F.col("quota")).withColumn("block", F.least(F.floor(at / F.col("quota") * blocks), F.lit(blocks - 1)))
    shuffled = Window.partitionBy("block").orderBy(F.xxhash64("draw", "epoch"), "key.row", "key.source")
    return drawn.select("key", "source", "n_tokens", "epoch", "block", (F.row_number().over(shuffled) - 1).alias("slot"))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixture's documents with all their columns, block after block within each file.

    Takes the options of ``mixture``.
    """
    drawn = mixture(docs, **options).select("key", "block", "slot")
    keyed = docs.select(_source_key().alias("key"), F.struct("*").alias("document")).dropDuplicates(["key"])
    return (
        keyed.join(drawn, "key").repartition("block").sortWithinPartitions("block", "slot").select("document.*")
    )


def run_source_mixture(spark: SparkSession, location: str) -> DataFrame:
    """The corpus mixed so that small sources count for more, each used at most twice."""
    drawn = mixture(read_table(spark, location, "documents"))
    return drawn.select(F.col("key.row.doc_id").alias("doc_id"), "source", "n_tokens", "epoch", "block", "slot")
