"""Small daily sales summaries that answer for any period without reading the invoices again.

For each country and day the table holds exact counts and sums, a HyperLogLog sketch of
the buyers and a KLL sketch of the order values.  Sketches of several days merge into one
for all of them, so somebody who buys on several days is still one buyer.  Their size is
bounded, however many sales a day has.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.numbers import MONEY, MONEY_SUM
from storelens.plans.facts import distinct_invoices
from storelens.session import store_job_location
from storelens.sources.merged import MergedTable
from storelens.sources.store import Store, load_store

# 2**14 registers give a standard error of 0.8 %; 800 items one of about 0.5 % in rank.
BUYER_REGISTERS = 14
VALUE_ITEMS = 800


def store_daily_summaries(store: Store, location: str, days: Sequence[str | dt.date] | None = None) -> str:
    """Write the summaries of the given ``days`` (default: all) to ``location``; other days stay as they are.

    Summaries of days that have no invoices any more go.
    """
    spark, table = store.spark, MergedTable(location, "day")
    day = F.to_date("invoice_date")
    chosen = None if days is None else day.isin([F.lit(str(d)).cast("date") for d in days])
    daily = distinct_invoices(store, chosen).groupBy(day.alias("day"), "billing_country").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total").cast(MONEY_SUM).alias("revenue"),
        F.hll_sketch_agg("customer_id", BUYER_REGISTERS).alias("buyers"),
        F.kll_sketch_agg_bigint((F.col("total") * 100).cast("bigint"), VALUE_ITEMS).alias("cents"),
    )
    if days is not None:
        replaced = spark.createDataFrame([(str(d),) for d in days], "day string").select(F.col("day").cast("date"))
    else:
        replaced = daily.select("day")
    latest = table.latest_batch(spark)
    if days is None and latest >= 0:
        replaced = replaced.unionByName(table.read(spark).select("day"))
    table.merge(daily, ["day"], latest + 1, replaced)
    return location


def sales_in_period(spark: SparkSession, location: str, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Orders, revenue, estimated buyers and order value quantiles per billing country from ``start`` to ``end``, both included."""
    days = MergedTable(location, "day").read(spark).where(F.col("day").between(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date")))
    merged = days.groupBy("billing_country").agg(
        F.sum("orders").alias("orders"), F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers"), F.kll_merge_agg_bigint("cents", VALUE_ITEMS).alias("cents"),
    )
    value = lambda share: (F.kll_sketch_get_quantile_bigint("cents", F.lit(share)) / F.lit(100)).cast(MONEY)
    return merged.select("billing_country", "orders", "revenue", "buyers", value(0.5).alias("median_total"), value(0.9).alias("p90_total"))


def run_stored_sales_summaries(spark: SparkSession, location: str) -> DataFrame:
    """Summarise all invoices by day, then answer for the first quarter of 2019."""
    target = store_job_location(spark, "daily_sales_summaries", location)
    return sales_in_period(spark, store_daily_summaries(load_store(spark, location), target), "2019-01-01", "2019-03-31")
