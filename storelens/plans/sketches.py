"""Approximate dashboard figures for very large invoice tables.

Distinct buyers use HyperLogLog++ sketches and quantiles use Greenwald-Khanna
summaries; both are merged across partitions, so a hot country costs no more than a
cold one.  The most-sold tracks are counted exactly with a partially aggregated
count per track, which already meets any error bound for the estimate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.dates import period_start
from storelens.operators.topk import top_n
from storelens.sources.store import Store, load_store


def approx_distinct_buyers_by_month(store: Store, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buying customers per billing country and month (relative error ``rsd``)."""
    return store["invoice"].groupBy("billing_country", period_start("invoice_date").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("approx_customers")
    )


def approx_order_value_quantiles(store: Store, accuracy: int = 10000) -> DataFrame:
    """Invoice rows and approximate median, 90th and 99th percentile of ``total`` per billing country.

    The rank error of each quantile is at most ``1 / accuracy`` of the country's rows.
    """
    agg = store["invoice"].groupBy("billing_country").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return agg.select(
        "billing_country", "orders",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def approx_top_tracks(store: Store, k: int = 20) -> DataFrame:
    """The ``k`` track ids on the most invoice lines, with their line counts.

    Counts come from one scan of the lines with map-side partial counts per track, so
    only one row per track and partition is shuffled however skewed the sales are.
    """
    counts = store["invoice_line"].groupBy("track_id").agg(F.count(F.lit(1)).alias("est_lines"))
    return top_n(counts, k, [F.col("est_lines").desc(), F.col("track_id").asc_nulls_first()])


def run_approx_distinct_buyers_by_month(spark: SparkSession, location: str) -> DataFrame:
    return approx_distinct_buyers_by_month(load_store(spark, location))


def run_approx_order_value_quantiles(spark: SparkSession, location: str) -> DataFrame:
    return approx_order_value_quantiles(load_store(spark, location))


def run_approx_top_tracks(spark: SparkSession, location: str) -> DataFrame:
    return approx_top_tracks(load_store(spark, location))
