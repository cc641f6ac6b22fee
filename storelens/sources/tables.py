"""Entry points over the raw tables: bind-and-count and scanning one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.sources.store import load_store, scan_table, table_row_counts


def run_load_store(spark: SparkSession, location: str) -> DataFrame:
    """Bind the store's tables under their declared schemas and count each table's rows."""
    return table_row_counts(load_store(spark, location))


def run_scan_table(spark: SparkSession, location: str) -> DataFrame:
    """The invoice table, every row and column as stored."""
    return scan_table(load_store(spark, location), "invoice")


TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS row_count FROM {name}"
    for name in (
        "store_customer", "invoice", "invoice_line", "track", "album", "artist", "genre",
        "media_type", "employee", "playlist", "playlist_track",
    )
)

SCAN_INVOICE_SQL = "SELECT * FROM invoice"
