"""Churn, inactivity, risk and lifetime value.

Every window is anchored at ``as_of``, by default the date of the latest invoice,
derived in the query itself.  A cutoff ``months`` back is midnight of that calendar
date (clamped to the month's end).  Each analysis keeps the comparison the store's
reports use: a purchase exactly at the cutoff is "recent" for churn and inactivity,
but risk counts only purchases strictly after its cutoff.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.dates import DateLike, anchor_date, latest_invoice_date, months_before
from storelens.functions.numbers import MEAN6, MONEY_SUM, mean_half_up, percent_half_up, ratio_half_up
from storelens.functions.sqltext import cents, half_up
from storelens.functions.text import full_name
from storelens.operators.ranks import count_below
from storelens.plans.facts import buyer_activity, customer_summary, purchase_dates
from storelens.session import shared_root
from storelens.sources.store import Store, load_store


def latest_sale_date(store: Store) -> DataFrame:
    """One row: the latest invoice timestamp (NULL when there are no invoices)."""
    return purchase_dates(store).agg(F.max("invoice_date").alias("latest_sales_date"))


def _cutoff(store: Store, as_of: DateLike, months: int):
    return months_before(anchor_date(purchase_dates(store), as_of), months)


def churn_rate(store: Store, as_of: DateLike = None, months: int = 6, buyers_only: bool = False) -> DataFrame:
    """One row: buyers, churned customers and the churn rate (percent, 2 places).

    By default this follows the store's original definition: the churned count covers
    every customer row without a purchase since the cutoff, never-buyers included, but
    the total counts only buyers, so the rate can exceed 100.  ``buyers_only=True``
    counts churned buyers only.
    """
    cutoff = _cutoff(store, as_of, months)
    buyers = buyer_activity(store).select("customer_id", (F.col("last_purchase") >= cutoff).alias("recent"))
    if buyers_only:
        counts = buyers.agg(
            F.count(F.lit(1)).alias("total_customers"),
            F.count_if(~F.col("recent")).alias("total_churned_customers"),
        )
    else:
        recent = buyers.filter("recent").select("customer_id")
        churned_rows = store["store_customer"].select("customer_id").join(recent, "customer_id", "left_anti")
        parts = buyers.select(F.lit(1).alias("buyer"), F.lit(0).alias("churned")).unionByName(
            churned_rows.select(F.lit(0).alias("buyer"), F.lit(1).alias("churned"))
        )
        counts = parts.agg(
            F.sum("buyer").cast("bigint").alias("total_customers"),
            F.sum("churned").cast("bigint").alias("total_churned_customers"),
        )
    counts = counts.select(
        F.coalesce("total_customers", F.lit(0)).cast("bigint").alias("total_customers"),
        F.coalesce("total_churned_customers", F.lit(0)).cast("bigint").alias("total_churned_customers"),
    )
    return counts.withColumn(
        "customer_churn_rate", percent_half_up(F.col("total_churned_customers"), F.col("total_customers"))
    )


def churn_rate_buyers_only(store: Store, as_of: DateLike = None, months: int = 6) -> DataFrame:
    """Churn rate counted over buyers only: it lies between 0 and 100."""
    return churn_rate(store, as_of, months, buyers_only=True)


def inactive_customers(store: Store, as_of: DateLike = None, months: int = 3) -> DataFrame:
    """Customers who bought before but not since the cutoff, with their last purchase date."""
    cutoff = _cutoff(store, as_of, months)
    idle = buyer_activity(store).filter(F.col("last_purchase") < cutoff).select("customer_id", "last_purchase")
    names = store["store_customer"].select("customer_id", full_name().alias("customer_name"))
    return idle.join(names, "customer_id").select(
        "customer_id", "customer_name", F.to_date("last_purchase").alias("last_purchase_date")
    )


def regional_churn(store: Store, as_of: DateLike = None, months: int = 3) -> DataFrame:
    """Per billing country: revenue, mean order, orders, customers and the share who churned.

    A customer has churned if their latest purchase anywhere precedes the cutoff; they
    count in every country that billed them.  The NULL-country row reports 0.00, as the
    store's original report (which matched countries by equality) always did.
    """
    cutoff = _cutoff(store, as_of, months)
    summary = customer_summary(store)
    last_anywhere = summary.groupBy("customer_id").agg(F.max("last_purchase").alias("last_anywhere"))
    rows = summary.join(last_anywhere, "customer_id")
    per_country = rows.groupBy(F.col("billing_country").alias("country")).agg(
        F.sum("spend").cast(MONEY_SUM).alias("revenue"),
        F.sum("orders").alias("total_orders"),
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(F.col("last_anywhere") < cutoff).alias("churned"),
    )
    churn = F.when(F.col("country").isNull(), F.lit(0)).otherwise(
        F.coalesce(percent_half_up(F.col("churned"), F.col("total_customers")), F.lit(0))
    ).cast("decimal(20,2)")
    return per_country.select(
        "country", "revenue",
        ratio_half_up(F.col("revenue"), F.col("total_orders"), 6, precision=14).alias("avg_order_amount"),
        F.col("total_orders").cast("bigint").alias("total_orders"),
        "total_customers", churn.alias("churn_percentage"),
    )


def customer_risk(store: Store, as_of: DateLike = None, months: int = 12, min_recent: int = 2,
                  min_orders: int = 5, min_spend: float = 20, include_dormant: bool = False) -> DataFrame:
    """Risk label per customer and billing country.

    ``recent`` counts a customer's invoices strictly after the cutoff, in any country.
    A row is 'High Risk' if ``recent < min_recent``, its orders ``< min_orders`` or its
    spend ``< min_spend``.  By default only customers with a recent invoice appear, as
    in the store's original report; ``include_dormant=True`` keeps every buyer, so
    customers with no recent order are reported (as high risk) too.
    """
    cutoff = _cutoff(store, as_of, months)
    recent = store["invoice"].filter(F.col("invoice_date") > cutoff).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("recent")
    )
    summary = customer_summary(store)
    if include_dormant:
        rows = summary.join(recent, "customer_id", "left").withColumn("recent", F.coalesce("recent", F.lit(0)))
    else:
        rows = summary.join(recent, "customer_id")
    high = (
        (F.col("recent") < min_recent) | (F.col("orders") < min_orders)
        | (F.col("spend") < F.lit(str(min_spend)).cast("decimal(20,2)"))
    )
    return rows.select(
        "customer_id", F.col("billing_country").alias("country"), F.col("spend").alias("total_spent"),
        F.col("orders").alias("total_orders"),
        ratio_half_up(F.col("spend"), F.col("orders"), 6, precision=14).alias("avg_order_amount"),
        F.when(high, F.lit("High Risk")).otherwise(F.lit("Low Risk")).alias("customer_status"),
    )


def customer_risk_with_dormant(store: Store, as_of: DateLike = None, months: int = 12, **thresholds: float) -> DataFrame:
    """``customer_risk`` over every buyer, customers without a recent order included.

    Takes the thresholds ``min_recent``, ``min_orders`` and ``min_spend`` of ``customer_risk``.
    """
    return customer_risk(store, as_of, months, include_dormant=True, **thresholds)


def customer_lifetime_value(store: Store, as_of: DateLike = None, months: int = 6) -> DataFrame:
    """Historical lifetime value per buying customer, and whether they are active or churned."""
    cutoff_date = F.add_months(anchor_date(purchase_dates(store), as_of), -months)
    activity = buyer_activity(store)
    names = store["store_customer"].select("customer_id", full_name().alias("customer_full_name"))
    rows = activity.join(names, "customer_id").select(
        "customer_id", "customer_full_name",
        F.to_date("first_purchase").alias("first_purchase"),
        F.to_date("last_purchase").alias("latest_purchase"),
        F.col("spend").alias("total_spent"), F.col("orders").alias("total_orders"),
    )
    return rows.select(
        "customer_id", "customer_full_name", "first_purchase", "latest_purchase",
        F.datediff("latest_purchase", "first_purchase").alias("tenure"),
        "total_spent", "total_orders",
        ratio_half_up(F.col("total_spent"), F.col("total_orders"), 2).alias("avg_order_amount"),
        F.when(F.col("latest_purchase") < cutoff_date, F.lit("churned customer"))
        .otherwise(F.lit("Active customer")).alias("customer_category"),
    )


def cltv_segment_summary(store: Store, as_of: DateLike = None, months: int = 6) -> DataFrame:
    """Active against churned customers: count, total and mean spend, mean tenure and orders."""
    clv = customer_lifetime_value(store, as_of, months)
    return clv.groupBy("customer_category").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("total_spent").cast(MONEY_SUM).alias("total_spent"),
        mean_half_up("total_spent").alias("avg_spent"),
        mean_half_up("tenure").alias("avg_tenure"),
        mean_half_up("total_orders").alias("avg_orders"),
        ratio_half_up(F.sum("total_spent"), F.sum("total_orders"), 2).alias("avg_order_value"),
    )


def risk_segment_summary(store: Store, as_of: DateLike = None, **options: float) -> DataFrame:
    """High- against low-risk rows of ``customer_risk`` (with its ``options``): customers, spend and orders."""
    risk = customer_risk(store, as_of, **options)
    return risk.groupBy("customer_status").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.sum("total_spent").cast(MONEY_SUM).alias("total_spent"),
        mean_half_up("total_spent").alias("avg_spent"),
        mean_half_up("total_orders").alias("avg_orders"),
    )


def high_value_churned(store: Store, as_of: DateLike = None, months: int = 6, min_spend: float | None = None) -> DataFrame:
    """Churned customers whose lifetime spend is at least ``min_spend``.

    By default ``min_spend`` is the exact (unrounded) mean spend over all buyers; the
    comparison ``spend >= sum / count`` is made as ``spend * count >= sum`` in decimals.
    """
    clv = customer_lifetime_value(store, as_of, months)
    churned = clv.filter(F.col("customer_category") == "churned customer")
    if min_spend is not None:
        return churned.filter(F.col("total_spent") >= F.lit(str(min_spend)).cast("decimal(20,2)"))
    total = clv.select(F.sum("total_spent")).scalar()
    count = clv.select(F.count(F.lit(1))).scalar()
    return churned.filter(F.col("total_spent") * count.cast("decimal(20,0)") >= total)


def churned_value_tiers(store: Store, as_of: DateLike = None, months: int = 6) -> DataFrame:
    """Churned customers in tiers by lifetime spend: the list for win-back offers.

    Each tier holds about a third of them; customers who spent the same share a tier.
    """
    churned = customer_lifetime_value(store, as_of, months).where("customer_category = 'churned customer'").checkpoint()
    lower = 3 * F.col("lower")
    count = churned.count()
    return (
        count_below(churned, "total_spent", "lower").join(store["store_customer"].select("customer_id", "email"), "customer_id")
        .select(
            "customer_id", "customer_full_name", "email", "latest_purchase", "total_orders", "total_spent",
            F.when(lower < count, "Low").when(lower < 2 * count, "Mid").otherwise("High").alias("value_tier"),
        )
    )


def run_churned_value_tiers(spark: SparkSession, location: str) -> DataFrame:
    shared_root(spark)
    return churned_value_tiers(load_store(spark, location))


def run_latest_sale_date(spark: SparkSession, location: str) -> DataFrame:
    return latest_sale_date(load_store(spark, location))


def run_churn_rate(spark: SparkSession, location: str) -> DataFrame:
    return churn_rate(load_store(spark, location))


def run_churn_rate_buyers_only(spark: SparkSession, location: str) -> DataFrame:
    return churn_rate_buyers_only(load_store(spark, location))


def run_inactive_customers(spark: SparkSession, location: str) -> DataFrame:
    return inactive_customers(load_store(spark, location))


def run_regional_churn(spark: SparkSession, location: str) -> DataFrame:
    return regional_churn(load_store(spark, location))


def run_customer_risk(spark: SparkSession, location: str) -> DataFrame:
    return customer_risk(load_store(spark, location))


def run_customer_risk_with_dormant(spark: SparkSession, location: str) -> DataFrame:
    return customer_risk_with_dormant(load_store(spark, location))


def run_customer_lifetime_value(spark: SparkSession, location: str) -> DataFrame:
    return customer_lifetime_value(load_store(spark, location))


def run_cltv_segment_summary(spark: SparkSession, location: str) -> DataFrame:
    return cltv_segment_summary(load_store(spark, location))


def run_risk_segment_summary(spark: SparkSession, location: str) -> DataFrame:
    return risk_segment_summary(load_store(spark, location))


def run_high_value_churned(spark: SparkSession, location: str) -> DataFrame:
    return high_value_churned(load_store(spark, location))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

_NAME = "CASE WHEN c.first_name IS NULL OR c.last_name IS NULL THEN NULL ELSE c.first_name || ' ' || c.last_name END"


def _cutoff_sql(months: int) -> str:
    return f"(SELECT CAST(CAST(MAX(invoice_date) AS DATE) - INTERVAL {months} MONTH AS TIMESTAMP) FROM invoice)"


LATEST_SALE_DATE_SQL = "SELECT MAX(invoice_date) AS latest_sales_date FROM invoice"

CHURN_RATE_SQL = f"""
WITH recent AS (SELECT DISTINCT customer_id FROM invoice WHERE invoice_date >= {_cutoff_sql(6)}),
t AS (SELECT COUNT(DISTINCT customer_id) AS total FROM invoice),
ch AS (SELECT COUNT(*) AS churned FROM store_customer WHERE customer_id NOT IN (SELECT customer_id FROM recent))
SELECT total AS total_customers, churned AS total_churned_customers,
       {half_up("churned * 100", "total", 2)} AS customer_churn_rate
FROM t, ch
"""

CHURN_RATE_BUYERS_ONLY_SQL = f"""
WITH b AS (SELECT customer_id, MAX(invoice_date) AS last FROM invoice GROUP BY customer_id),
c AS (SELECT COUNT(*) AS total, COUNT(*) FILTER (WHERE last < {_cutoff_sql(6)}) AS churned FROM b)
SELECT total AS total_customers, churned AS total_churned_customers,
       {half_up("churned * 100", "total", 2)} AS customer_churn_rate
FROM c
"""

INACTIVE_CUSTOMERS_SQL = f"""
SELECT c.customer_id, {_NAME} AS customer_name, CAST(b.last AS DATE) AS last_purchase_date
FROM (SELECT customer_id, MAX(invoice_date) AS last FROM invoice GROUP BY customer_id) b
  JOIN store_customer c ON b.customer_id = c.customer_id
WHERE b.last < {_cutoff_sql(3)}
"""

REGIONAL_CHURN_SQL = f"""
WITH last AS (SELECT customer_id, MAX(invoice_date) AS last FROM invoice GROUP BY customer_id),
per_country AS (
  SELECT billing_country AS country, SUM(total) AS revenue, COUNT(*) AS total_orders,
         COUNT(DISTINCT customer_id) AS total_customers
  FROM invoice GROUP BY billing_country),
churned AS (
  SELECT i.billing_country AS country, COUNT(DISTINCT i.customer_id) AS churned
  FROM invoice i JOIN last l ON i.customer_id = l.customer_id
  WHERE l.last < {_cutoff_sql(3)} GROUP BY i.billing_country)
SELECT p.country, CAST(p.revenue AS DECIMAL(20,2)) AS revenue,
       {half_up(cents("p.revenue"), "p.total_orders * 100", 6, 14)} AS avg_order_amount,
       p.total_orders, p.total_customers,
       CAST(COALESCE({half_up("c.churned * 100", "p.total_customers", 2)}, 0) AS DECIMAL(20,2)) AS churn_percentage
FROM per_country p LEFT JOIN churned c ON p.country = c.country
"""


def _risk_sql(dormant: bool) -> str:
    join = "LEFT JOIN" if dormant else "JOIN"
    return f"""
WITH recent AS (SELECT customer_id, COUNT(*) AS recent FROM invoice WHERE invoice_date > {_cutoff_sql(12)} GROUP BY customer_id),
s AS (SELECT customer_id, billing_country, SUM(total) AS spend, COUNT(*) AS orders FROM invoice GROUP BY 1, 2)
SELECT s.customer_id, s.billing_country AS country, CAST(s.spend AS DECIMAL(20,2)) AS total_spent, s.orders AS total_orders,
       {half_up(cents("s.spend"), "s.orders * 100", 6, 14)} AS avg_order_amount,
       CASE WHEN COALESCE(r.recent, 0) < 2 OR s.orders < 5 OR s.spend < 20 THEN 'High Risk' ELSE 'Low Risk' END AS customer_status
FROM s {join} recent r ON s.customer_id = r.customer_id
"""


CUSTOMER_RISK_SQL = _risk_sql(False)
CUSTOMER_RISK_WITH_DORMANT_SQL = _risk_sql(True)

BUYER_VALUE_SQL = f"""
WITH buyers AS (
    SELECT customer_id, min(invoice_date)::DATE AS first_day, max(invoice_date)::DATE AS last_day,
           sum(total) AS spend, count(*) AS orders
    FROM invoice GROUP BY ALL
)
SELECT customer_id, {_NAME} AS customer_full_name, first_day AS first_purchase, last_day AS latest_purchase,
       (last_day - first_day)::INTEGER AS tenure, spend::DECIMAL(20,2) AS total_spent, orders AS total_orders,
       {half_up(cents("spend"), "orders * 100", 2)} AS avg_order_amount,
       if(last_day < {_cutoff_sql(6)}, 'churned customer', 'Active customer') AS customer_category
FROM buyers JOIN store_customer c USING (customer_id)
"""

CHURNED_VALUE_TIERS_SQL = f"""
WITH churned AS (
    SELECT *, rank() OVER (ORDER BY total_spent) - 1 AS lower, count(*) OVER () AS churned
    FROM ({BUYER_VALUE_SQL}) WHERE customer_category = 'churned customer'
)
SELECT customer_id, customer_full_name, c.email, latest_purchase, total_orders, total_spent,
       CASE (3 * lower) // churned WHEN 0 THEN 'Low' WHEN 1 THEN 'Mid' ELSE 'High' END AS value_tier
FROM churned JOIN store_customer c USING (customer_id)
"""

CLTV_SEGMENT_SUMMARY_SQL = f"""
WITH clv AS ({BUYER_VALUE_SQL})
SELECT customer_category, COUNT(*) AS customers, CAST(SUM(total_spent) AS DECIMAL(20,2)) AS total_spent,
       {half_up(cents("SUM(total_spent)"), "COUNT(*) * 100", 2)} AS avg_spent,
       {half_up("SUM(tenure)", "COUNT(*)", 2)} AS avg_tenure,
       {half_up("SUM(total_orders)", "COUNT(*)", 2)} AS avg_orders,
       {half_up(cents("SUM(total_spent)"), "SUM(total_orders) * 100", 2)} AS avg_order_value
FROM clv GROUP BY customer_category
"""

RISK_SEGMENT_SUMMARY_SQL = f"""
WITH r AS ({CUSTOMER_RISK_SQL})
SELECT customer_status, COUNT(DISTINCT customer_id) AS customers, CAST(SUM(total_spent) AS DECIMAL(20,2)) AS total_spent,
       {half_up(cents("SUM(total_spent)"), "COUNT(*) * 100", 2)} AS avg_spent,
       {half_up("SUM(total_orders)", "COUNT(*)", 2)} AS avg_orders
FROM r GROUP BY customer_status
"""

HIGH_VALUE_CHURNED_SQL = f"""
WITH clv AS ({BUYER_VALUE_SQL})
SELECT * FROM clv
WHERE customer_category = 'churned customer'
  AND CAST(total_spent * 100 AS HUGEINT) * (SELECT COUNT(*) FROM clv) >= (SELECT CAST(SUM(total_spent) * 100 AS HUGEINT) FROM clv)
"""
