"""Sharding records by weighted rendezvous hashing.

Every shard draws a score for every record key, scaled by the shard's weight, and the
highest score wins.  The choice depends on the key and the shards alone, so a new shard
takes its part from the others and nothing else moves.

Defined results for odd input: records with a null key share one shard; records with
equal keys stay together; a null text has size 1 like an empty one; an empty table gives
an empty result; other columns pass through ``sharded`` unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.common import read_table, running_total, stored
from storelens.sources.sinks import save_table

SHARDS = 8


def rendezvous(key: str, weights: Sequence[float]) -> Column:
    """The shard, from 0, that wins ``key``; shards get records in proportion to ``weights``."""
    def score(shard: int, weight: float) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit(shard)), 11) + F.lit(0.5)) * F.lit(2.0**-53)
        return F.struct((F.lit(-float(weight)) / F.log(uniform)).alias("score"), F.lit(shard).alias("shard"))

    scores = [score(i, w) for i, w in enumerate(weights) if w > 0]
    return (F.greatest(*scores) if len(scores) > 1 else scores[0]).getField("shard")


def sharded(records: DataFrame, key: str, weights: Sequence[float], name: str = "shard") -> DataFrame:
    """The records with their shard in column ``name``."""
    return records.withColumn(name, rendezvous(key, weights))


def save_shards(records: DataFrame, key: str, weights: Sequence[float], location: str) -> str:
    """Write the records as Parquet with one folder for each shard; return the location."""
    return save_table(sharded(records, key, weights), location, partition_by=("shard",))


def run_sharding(spark: SparkSession, location: str) -> DataFrame:
    """Shard and place of every document, and its shard if there were one shard more."""
    docs = read_table(spark, location, "documents")
    placed = sharded(sharded(docs, "doc_id", [1] * SHARDS), "doc_id", [1] * (SHARDS + 1), "grown_shard")
    text = F.coalesce("text", F.lit(""))
    rows = stored(
        placed.select(
            "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
            F.lit("key").alias("law"), "shard", "grown_shard", F.xxhash64("doc_id").alias("place"), F.lit(1).alias("one"),
        ),
        "sharded-documents",
    )
    numbered = running_total(rows, ["shard"], "place", "one", "slot", rows.count())
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
