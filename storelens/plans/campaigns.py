"""Campaign measurement and sales trends over time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.dates import midnight, period_start
from storelens.functions.numbers import MONEY_SUM, percent_half_up, ratio_half_up
from storelens.functions.sqltext import cents, half_up
from storelens.plans.facts import distinct_invoices
from storelens.sources.store import Store, load_store

CAMPAIGN_START = "2019-01-01"
CAMPAIGN_END = "2019-03-31"
REDRAWS = 2000
# Customers are redrawn in at most this many groups, of at least 1,000 customers each.
REDRAW_GROUPS = 1024


def _label(col, start: str):
    return F.when(col < midnight(start), F.lit("Before Campaign")).otherwise(F.lit("After Campaign"))


def campaign_impact(store: Store, start: str = CAMPAIGN_START) -> DataFrame:
    """Distinct orders and header revenue before and after ``start`` (not scaled by period length)."""
    inv = store["invoice"].withColumn("period", _label(F.col("invoice_date"), start))
    return inv.groupBy("period").agg(
        F.count_distinct("invoice_id").alias("total_orders"),
        F.sum("total").cast(MONEY_SUM).alias("total_revenue"),
    )


def campaign_retention(store: Store, start: str = CAMPAIGN_START, end: str = CAMPAIGN_END) -> DataFrame:
    """One row: customers who bought within ``[start, end]`` (midnights) and again strictly after ``end``.

    The end is a midnight timestamp, so a purchase at noon on the end day counts as after.
    """
    buyers = store["invoice"].groupBy("customer_id").agg(
        F.bool_or(F.col("invoice_date").between(midnight(start), midnight(end))).alias("during"),
        F.bool_or(F.col("invoice_date") > midnight(end)).alias("after"),
    )
    return buyers.where("customer_id IS NOT NULL").agg(F.count_if(F.col("during") & F.col("after")).alias("retained_customers"))


def _redrawn_sales(buyers: DataFrame, columns: list[str], redraws: int) -> DataFrame:
    """Sums of ``columns`` over ``redraws`` draws of as many buyers as there are, with replacement.

    First it is drawn how many buyers each group gives to each draw, then which ones: this
    is the same as drawing from all at once, but no task sees more than one group.
    """
    groups = int(min(REDRAW_GROUPS, 1 + buyers.count() // 1000))
    grouped = buyers.withColumn("group", F.pmod(F.xxhash64("customer_id"), F.lit(groups)))
    sizes = {r.group: r["count"] for r in grouped.groupBy("group").count().orderBy("group").collect()}
    total = sum(sizes.values())
    shares = np.random.default_rng(0).multinomial(total, np.array(list(sizes.values())) / max(total, 1), redraws) if sizes else np.zeros((redraws, 0), int)
    drawn = dict(zip(sizes, shares.T))

    def redraw(key: tuple, rows: pa.Table) -> pa.Table:
        group = key[0].as_py()
        rows = rows.sort_by("customer_id")
        values = np.column_stack([rows[c].to_numpy() for c in columns])
        random, chances = np.random.default_rng([1, group]), np.full(len(rows), 1 / len(rows))
        step = max(1, 4_000_000 // len(rows))
        sums = np.concatenate([random.multinomial(drawn[group][i : i + step], chances) @ values for i in range(0, redraws, step)])
        return pa.table({"redraw": np.arange(redraws), **dict(zip(columns, sums.T))})

    sums = grouped.groupBy("group").applyInArrow(redraw, "redraw bigint, " + ", ".join(f"{c} double" for c in columns))
    return sums.groupBy("redraw").agg(*[F.sum(c).alias(c) for c in columns])


def campaign_effect(store: Store, market: str = "USA", start: str = CAMPAIGN_START, end: str = CAMPAIGN_END, redraws: int = REDRAWS) -> DataFrame:
    """How much more sales grew in ``market`` during a campaign than in the other markets, with a 95 % interval.

    Growth compares the campaign's time (both ends at midnight) with the same time a year
    earlier, so that season and trend fall out.  The interval comes from redrawing the
    customers, each with all their orders, as one customer's orders belong together.
    """
    bounds = {"now": (midnight(start), midnight(end))}
    bounds["before"] = tuple(F.add_months(F.to_date(b), -12).cast("timestamp_ntz") for b in bounds["now"])
    during = {name: F.col("invoice_date").between(*window) for name, window in bounds.items()}
    here = {"market": F.col("billing_country") == market, "other": F.col("billing_country") != market}
    columns = {f"{place}_{time}": F.when(is_here & is_then, F.col("total")) for place, is_here in here.items() for time, is_then in during.items()}
    buyers = distinct_invoices(store, during["now"] | during["before"]).groupBy("customer_id").agg(
        *[F.coalesce(F.sum(value), F.lit(0)).cast(MONEY_SUM).alias(name) for name, value in columns.items()]
    )
    growth = lambda place: F.try_divide(F.col(f"{place}_now").cast("double"), F.col(f"{place}_before").cast("double"))
    effect = (F.try_divide(growth("market"), growth("other")) - 1) * 100
    redrawn = _redrawn_sales(buyers.select("customer_id", *[F.col(c).cast("double").alias(c) for c in columns]), list(columns), redraws)
    interval = redrawn.select(effect.alias("effect")).select(F.percentile("effect", F.array(F.lit(0.025), F.lit(0.975)))).scalar()
    return buyers.agg(*[F.sum(c).alias(c) for c in columns]).select(
        F.lit(market).alias("market"), growth("market").alias("market_growth"), growth("other").alias("other_growth"), effect.alias("effect_pct"),
        F.get(interval, F.lit(0)).alias("low_pct"), F.get(interval, F.lit(1)).alias("high_pct"),
    )


def campaign_acquisition(store: Store, start: str = CAMPAIGN_START) -> DataFrame:
    """New customers per month of their first purchase, labelled before or after ``start``.

    ``first_revenue`` sums the new customers' invoice totals within that first month.
    """
    per_month = store["invoice"].groupBy("customer_id", period_start("invoice_date").alias("month")).agg(
        F.sum("total").alias("revenue")
    )
    first = per_month.groupBy("customer_id").agg(
        F.min("month").alias("month"), F.min_by("revenue", "month").alias("revenue")
    )
    agg = first.groupBy("month").agg(
        F.count(F.lit(1)).alias("new_customers"), F.sum("revenue").cast(MONEY_SUM).alias("first_revenue")
    )
    return agg.select(
        "month",
        F.when(F.col("month") < F.lit(start).cast("date"), F.lit("Before Campaign"))
        .otherwise(F.lit("After Campaign")).alias("period"),
        "new_customers", "first_revenue",
    )


def discount_impact(store: Store) -> DataFrame:
    """Customers won with a discounted first order against those won at full price.

    An order is discounted if one of its lines costs less than its track's list price.
    Per kind: customers, those who came back, all their orders and what they spent.
    """
    buyers = distinct_invoices(store).groupBy("customer_id").agg(
        F.min_by("invoice_id", F.struct("invoice_date", "invoice_id")).alias("invoice_id"),
        F.count(F.lit(1)).alias("orders"), F.sum("total").alias("revenue"),
    )
    list_price = store["track"].select("track_id", F.col("unit_price").alias("list_price"))
    reduced = store["invoice_line"].select("invoice_id", "track_id", "unit_price").join(list_price, "track_id").where(
        "unit_price < list_price"
    ).select("invoice_id", F.lit("Discount").alias("found")).distinct()
    won = buyers.join(reduced, "invoice_id", "left").groupBy(F.coalesce("found", F.lit("Full price")).alias("acquired_by")).agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("orders") > 1).alias("retained_customers"),
        F.sum("orders").alias("orders"), F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
    )
    return won.select(
        "acquired_by", "customers", "retained_customers",
        percent_half_up(F.col("retained_customers"), F.col("customers")).alias("retention_rate"),
        "orders", "revenue", ratio_half_up(F.col("revenue"), F.col("customers")).alias("avg_revenue"),
    )


def run_discount_impact(spark: SparkSession, location: str) -> DataFrame:
    return discount_impact(load_store(spark, location))


def sales_trend(store: Store, grain: str = "month") -> DataFrame:
    """Header revenue, invoice rows and distinct buyers per calendar month, quarter or year."""
    return store["invoice"].groupBy(period_start("invoice_date", grain).alias("period_start")).agg(
        F.sum("total").cast(MONEY_SUM).alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
    )


def monthly_arpu(store: Store, grain: str = "month") -> DataFrame:
    """Average revenue per buying customer per calendar month, quarter or year.

    Redelivered invoice copies are removed first.  ``arpu`` is revenue over distinct
    buyers of the period, 2 places, half up.
    """
    per_period = distinct_invoices(store).groupBy(period_start("invoice_date", grain).alias("period_start")).agg(
        F.sum("total").cast(MONEY_SUM).alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("buyers"),
    )
    return per_period.select("*", ratio_half_up(F.col("revenue"), F.col("buyers")).alias("arpu"))


def country_yoy_growth(store: Store) -> DataFrame:
    """Year-over-year header revenue growth per billing country (percent, 2 places).

    The prior year is the calendar year before, not merely the previous row: a country
    without invoices last year has no prior revenue and no growth figure.
    """
    yearly = store["invoice"].groupBy("billing_country", F.year("invoice_date").alias("year")).agg(
        F.sum("total").cast(MONEY_SUM).alias("revenue")
    )
    prior = yearly.select(
        F.col("billing_country").alias("_country"), (F.col("year") + 1).alias("_year"),
        F.col("revenue").alias("prior_revenue"),
    )
    joined = yearly.join(
        prior, F.col("billing_country").eqNullSafe(F.col("_country")) & (F.col("year") == F.col("_year")), "left"
    )
    growth = ratio_half_up((F.col("revenue") - F.col("prior_revenue")) * 100, F.col("prior_revenue"), 2, den_scale=2)
    return joined.select("billing_country", "year", "revenue", "prior_revenue", growth.alias("growth_pct"))


def run_campaign_impact(spark: SparkSession, location: str) -> DataFrame:
    return campaign_impact(load_store(spark, location))


def run_campaign_retention(spark: SparkSession, location: str) -> DataFrame:
    return campaign_retention(load_store(spark, location))


def run_campaign_effect(spark: SparkSession, location: str) -> DataFrame:
    return campaign_effect(load_store(spark, location))


def run_campaign_acquisition(spark: SparkSession, location: str) -> DataFrame:
    return campaign_acquisition(load_store(spark, location))


def run_sales_trend(spark: SparkSession, location: str) -> DataFrame:
    return sales_trend(load_store(spark, location))


def run_monthly_arpu(spark: SparkSession, location: str) -> DataFrame:
    return monthly_arpu(load_store(spark, location))


def run_country_yoy_growth(spark: SparkSession, location: str) -> DataFrame:
    return country_yoy_growth(load_store(spark, location))


CAMPAIGN_IMPACT_SQL = """
SELECT CASE WHEN invoice_date < TIMESTAMP '2019-01-01' THEN 'Before Campaign' ELSE 'After Campaign' END AS period,
       COUNT(DISTINCT invoice_id) AS total_orders, CAST(SUM(total) AS DECIMAL(20,2)) AS total_revenue
FROM invoice GROUP BY 1
"""

CAMPAIGN_RETENTION_SQL = """
SELECT COUNT(DISTINCT customer_id) AS retained_customers FROM invoice
WHERE invoice_date BETWEEN TIMESTAMP '2019-01-01' AND TIMESTAMP '2019-03-31'
  AND customer_id IN (SELECT customer_id FROM invoice WHERE invoice_date > TIMESTAMP '2019-03-31')
"""

CAMPAIGN_ACQUISITION_SQL = """
WITH firsts AS (SELECT customer_id, date_trunc('month', MIN(invoice_date))::DATE AS month FROM invoice GROUP BY 1),
rev AS (
  SELECT f.month, f.customer_id, SUM(i.total) AS revenue
  FROM firsts f JOIN invoice i ON i.customer_id = f.customer_id AND date_trunc('month', i.invoice_date)::DATE = f.month
  GROUP BY 1, 2)
SELECT month, CASE WHEN month < DATE '2019-01-01' THEN 'Before Campaign' ELSE 'After Campaign' END AS period,
       COUNT(*) AS new_customers, CAST(SUM(revenue) AS DECIMAL(20,2)) AS first_revenue
FROM rev GROUP BY month
"""

SALES_TREND_SQL = """
SELECT date_trunc('month', invoice_date)::DATE AS period_start, CAST(SUM(total) AS DECIMAL(20,2)) AS revenue,
       COUNT(*) AS orders, COUNT(DISTINCT customer_id) AS customers
FROM invoice GROUP BY 1
"""

MONTHLY_ARPU_SQL = f"""
WITH m AS (
  SELECT date_trunc('month', invoice_date)::DATE AS period_start, CAST(SUM(total) AS DECIMAL(20,2)) AS revenue,
         COUNT(*) AS orders, COUNT(DISTINCT customer_id) AS buyers
  FROM (SELECT DISTINCT ON (invoice_id) * FROM invoice) GROUP BY 1
)
SELECT period_start, revenue, orders, buyers, {half_up(cents("revenue"), "buyers * 100", 2)} AS arpu FROM m
"""

COUNTRY_YOY_GROWTH_SQL = f"""
WITH y AS (SELECT billing_country, CAST(year(invoice_date) AS INTEGER) AS year, SUM(total) AS revenue FROM invoice GROUP BY 1, 2)
SELECT a.billing_country, a.year, CAST(a.revenue AS DECIMAL(20,2)) AS revenue, CAST(b.revenue AS DECIMAL(20,2)) AS prior_revenue,
       {half_up(cents("(a.revenue - b.revenue) * 100"), cents("b.revenue"), 2)} AS growth_pct
FROM y a LEFT JOIN y b ON a.billing_country IS NOT DISTINCT FROM b.billing_country AND a.year = b.year + 1
"""

DISCOUNT_IMPACT_SQL = f"""
WITH inv AS (SELECT DISTINCT invoice_id, customer_id, invoice_date, total FROM invoice),
placed AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY invoice_date, invoice_id) AS place FROM inv),
won AS (
    SELECT customer_id, CASE WHEN EXISTS (
        FROM invoice_line l JOIN track t USING (track_id) WHERE l.invoice_id = placed.invoice_id AND l.unit_price < t.unit_price
    ) THEN 'Discount' ELSE 'Full price' END AS acquired_by
    FROM placed WHERE place = 1
), per_customer AS (
    SELECT w.customer_id, acquired_by, count(*) AS n, sum(total) AS spent
    FROM won w JOIN inv i ON w.customer_id IS NOT DISTINCT FROM i.customer_id GROUP BY ALL
)
SELECT acquired_by, count(*) AS customers, count(*) FILTER (WHERE n >= 2) AS retained_customers,
       {half_up("100 * count(*) FILTER (WHERE n >= 2)", "count(*)", 2)} AS retention_rate, CAST(sum(n) AS BIGINT) AS orders,
       CAST(sum(spent) AS DECIMAL(20,2)) AS revenue, {half_up(cents("sum(spent)"), "100 * count(*)", 2)} AS avg_revenue
FROM per_customer GROUP BY acquired_by
"""
