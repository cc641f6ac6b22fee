"""Binding the store: declared schemas, optional tables and failures."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from storelens.sources.schema import SchemaMismatch
from storelens.sources.store import load_store, scan_table, table_row_counts


def test_counts_every_table(spark, small_dir):
    store = load_store(spark, small_dir)
    counts = dict((r.table_name, r.row_count) for r in table_row_counts(store).collect())
    assert len(counts) == 11
    assert counts["invoice"] == spark.read.parquet(os.path.join(small_dir, "invoice.parquet")).count()


def _copy(spark, src, dst, names, change=None):
    for name in names:
        df = spark.read.parquet(os.path.join(src, f"{name}.parquet"))
        if change and name in change:
            df = change[name](df)
        df.write.parquet(os.path.join(dst, f"{name}.parquet"))


def test_optional_tables_may_be_absent_and_extra_columns_pass(spark, small_dir):
    dst = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    required = ["store_customer", "invoice", "invoice_line", "track", "album", "artist"]
    _copy(spark, small_dir, dst, required, {"album": lambda df: df.withColumn("label", F.lit("indie"))})
    store = load_store(spark, dst)
    assert sorted(store) == sorted(required)
    assert store["album"].columns[-1] == "label"


def test_missing_required_table_fails(spark, small_dir):
    dst = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _copy(spark, small_dir, dst, ["store_customer", "invoice", "track", "album", "artist"])
    with pytest.raises(SchemaMismatch, match="invoice_line"):
        load_store(spark, dst)


def test_incompatible_column_type_fails(spark, small_dir):
    dst = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    names = ["store_customer", "invoice", "invoice_line", "track", "album", "artist"]
    _copy(spark, small_dir, dst, names, {"invoice": lambda df: df.withColumn("total", F.col("total").cast("string"))})
    with pytest.raises(SchemaMismatch, match="invoice.*total"):
        load_store(spark, dst)


def test_scan_table_is_the_table(spark, small_dir):
    store = load_store(spark, small_dir)
    raw = spark.read.parquet(os.path.join(small_dir, "playlist_track.parquet"))
    got = scan_table(store, "playlist_track")
    assert got.schema == raw.schema
    assert got.exceptAll(raw).count() == 0 and raw.exceptAll(got).count() == 0
    with pytest.raises(ValueError):
        scan_table(store, "orders")
