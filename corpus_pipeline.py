"""Preparing a corpus for training: filter, de-duplicate, mix and pack.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; all but the last return
the columns of the documents they get.  ``run`` writes each stage's result to the
cluster's shared folder, gives it to the next, and then removes what the stage needed.

Null and empty texts are documents without words: the quality rules reject them, and the
later stages treat them as one text.  Repeated rows count as copies, other columns pass
through whatever their names, very long texts are read whole, and an empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.llm import exact_dedup, packing, quality_rules, simhash_dedup, source_mixing
from storelens.llm.common import read_table, remove_tables, stored, written_tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, judged by a model fitted on the labelled ones."""
    labels = read_table(spark, sf_dir, "labels")
    return quality_rules.keep_good(docs, quality_rules.fit_quality_model(quality_rules.measure(docs), labels))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each component of near-duplicates."""
    return simhash_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document at least once, those of small sources up to twice."""
    return source_mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences in mixed order: their token ids, and the documents in them."""
    return packing.packed_sequences(docs)


STAGES = [
    ("quality rules", filter_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs, used = read_table(spark, sf_dir, "documents"), []
    for name, stage in STAGES[:-1]:
        with written_tables() as written:
            docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        *finished, result = written
        remove_tables(spark, used + finished)
        used = [result]
    return STAGES[-1][1](spark, docs, sf_dir)
