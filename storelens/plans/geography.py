"""Where customers live and where revenue is billed.

Residence comes from ``store_customer.country``; every revenue figure uses the
invoice's ``billing_country``.  Country text is grouped exactly as stored, so
'USA' and 'usa' are different groups (see ``quality.country_name_audit``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.numbers import MONEY_SUM, mean_half_up
from storelens.functions.sqltext import cents, half_up
from storelens.operators.topk import top_n
from storelens.plans.facts import customer_summary
from storelens.sources.store import Store, load_store


def customer_geography(store: Store) -> DataFrame:
    """Customers per residence country, state and city, with a missing state read as 'Unknown'."""
    customers = store["store_customer"].fillna({"state": "Unknown"})
    return customers.groupBy("country", "state", "city").agg(F.count(F.lit(1)).alias("customer_count"))


def revenue_by_geography(store: Store) -> DataFrame:
    """Header revenue and invoice rows per billing country, state and city (no subtotals)."""
    return store["invoice"].groupBy("billing_country", "billing_state", "billing_city").agg(
        F.sum("total").cast(MONEY_SUM).alias("total_revenue"),
        F.count(F.lit(1)).alias("total_invoices"),
    )


# Grouping columns from the widest to the narrowest, and the level that groups by each and those before it.
LEVELS = {"billing_country": "country", "billing_state": "state", "billing_city": "city"}


def revenue_subtotals(store: Store) -> DataFrame:
    """Revenue, invoice rows and distinct customers per city, state and country, and in total.

    ``level`` tells a subtotal from a place whose name is missing.  One scan serves all
    levels: sales are first added up by place and customer, then by each level and
    customer, so that counting customers exactly needs no further pass.
    """
    places = list(LEVELS)
    per_customer = store["invoice"].groupBy(*places, "customer_id").agg(F.sum("total").alias("revenue"), F.count(F.lit(1)).alias("invoices"))
    sets = [[*places[:depth], "customer_id"] for depth in range(len(places) + 1)]
    # A column's bit in the grouping id is set where it is not grouped by; the customer's is the lowest and never set.
    grouped_by = lambda column: F.grouping_id().bitwiseAND(1 << len(places) - places.index(column)) == 0
    level = F.coalesce(*[F.when(grouped_by(column), F.lit(name)) for column, name in reversed(LEVELS.items())], F.lit("total"))
    by_level = per_customer.groupingSets(sets, *places, "customer_id").agg(
        level.alias("level"), F.sum("revenue").alias("revenue"), F.sum("invoices").alias("invoices")
    )
    return by_level.groupBy("level", *places).agg(
        F.sum("revenue").cast(MONEY_SUM).alias("total_revenue"), F.sum("invoices").alias("total_invoices"), F.count("customer_id").alias("total_customers")
    )


def _spend_profile(per_customer: DataFrame, measure: str) -> DataFrame:
    return per_customer.groupBy(F.col("billing_country").alias("country")).agg(
        F.count(F.lit(1)).alias("total_customers"),
        mean_half_up(measure).alias("avg_tracks_per_customer"),
        F.sum("spend").cast(MONEY_SUM).alias("total_spent"),
        mean_half_up("spend").alias("avg_amount_spent_per_customer"),
    )


def country_spend_profile(store: Store, tracks: str = "invoices") -> DataFrame:
    """Per billing country: customers, mean "tracks" per customer, total and mean spend.

    A customer is counted once per country that billed them.  With the default
    ``tracks="invoices"`` the "tracks" figure is the mean number of invoices, as in the
    store's original report; ``tracks="units"`` gives the mean number of units bought.
    """
    if tracks == "units":
        inv = store["invoice"]
        units = store["invoice_line"].groupBy("invoice_id").agg(F.sum("quantity").alias("units"))
        inv = inv.join(units, "invoice_id", "left").withColumn("units", F.coalesce("units", F.lit(0)))
        per_customer = inv.groupBy("customer_id", "billing_country").agg(
            F.sum("total").alias("spend"), F.sum("units").alias("measure")
        )
    else:
        per_customer = customer_summary(store).select("customer_id", "billing_country", "spend", F.col("orders").alias("measure"))
    return _spend_profile(per_customer, "measure")


def country_spend_profile_units(store: Store) -> DataFrame:
    """``country_spend_profile`` with the mean number of units bought per customer."""
    return country_spend_profile(store, tracks="units")


def customers_by_country(store: Store) -> DataFrame:
    """Customers per residence country, buyers or not."""
    return store["store_customer"].groupBy("country").agg(F.count(F.lit(1)).alias("total_customers"))


def top_countries(store: Store, n: int = 10) -> DataFrame:
    """The ``n`` billing countries with the highest header revenue."""
    per_country = store["invoice"].groupBy("billing_country").agg(F.sum("total").cast(MONEY_SUM).alias("revenue"))
    return top_n(per_country, n, [F.col("revenue").desc(), F.col("billing_country").asc_nulls_first()])


def run_customer_geography(spark: SparkSession, location: str) -> DataFrame:
    return customer_geography(load_store(spark, location))


def run_revenue_by_geography(spark: SparkSession, location: str) -> DataFrame:
    return revenue_by_geography(load_store(spark, location))


def run_revenue_subtotals(spark: SparkSession, location: str) -> DataFrame:
    return revenue_subtotals(load_store(spark, location))


def run_country_spend_profile(spark: SparkSession, location: str) -> DataFrame:
    return country_spend_profile(load_store(spark, location))


def run_country_spend_profile_units(spark: SparkSession, location: str) -> DataFrame:
    return country_spend_profile_units(load_store(spark, location))


def run_customers_by_country(spark: SparkSession, location: str) -> DataFrame:
    return customers_by_country(load_store(spark, location))


def run_top_countries(spark: SparkSession, location: str) -> DataFrame:
    return top_countries(load_store(spark, location))


CUSTOMER_GEOGRAPHY_SQL = """
SELECT country, COALESCE(state, 'Unknown') AS state, city, COUNT(*) AS customer_count
FROM store_customer GROUP BY country, COALESCE(state, 'Unknown'), city
"""

REVENUE_BY_GEOGRAPHY_SQL = """
SELECT billing_country, billing_state, billing_city,
       CAST(SUM(total) AS DECIMAL(20,2)) AS total_revenue, COUNT(*) AS total_invoices
FROM invoice GROUP BY billing_country, billing_state, billing_city
"""

REVENUE_SUBTOTALS_SQL = " UNION ALL ".join(
    f"""
SELECT '{level}' AS level, {", ".join(c if i < depth else f"NULL AS {c}" for i, c in enumerate(LEVELS))},
       CAST(SUM(total) AS DECIMAL(20,2)) AS total_revenue, COUNT(*) AS total_invoices, COUNT(DISTINCT customer_id) AS total_customers
FROM invoice {"GROUP BY " + ", ".join(list(LEVELS)[:depth]) if depth else "HAVING COUNT(*) > 0"}"""
    for depth, level in enumerate(["total", *LEVELS.values()])
)

COUNTRY_SPEND_PROFILE_SQL = f"""
WITH per_customer AS (
  SELECT customer_id, billing_country, SUM(total) AS spend, COUNT(*) AS invoices
  FROM invoice GROUP BY customer_id, billing_country)
SELECT billing_country AS country, COUNT(*) AS total_customers,
       {half_up("SUM(invoices)", "COUNT(*)", 2)} AS avg_tracks_per_customer,
       CAST(SUM(spend) AS DECIMAL(20,2)) AS total_spent,
       {half_up(cents("SUM(spend)"), "COUNT(*) * 100", 2)} AS avg_amount_spent_per_customer
FROM per_customer GROUP BY billing_country
"""

COUNTRY_SPEND_PROFILE_UNITS_SQL = f"""
WITH units AS (SELECT invoice_id, SUM(quantity) AS units FROM invoice_line GROUP BY invoice_id),
per_customer AS (
  SELECT i.customer_id, i.billing_country, SUM(i.total) AS spend, SUM(COALESCE(u.units, 0)) AS units
  FROM invoice i LEFT JOIN units u ON i.invoice_id = u.invoice_id
  GROUP BY i.customer_id, i.billing_country)
SELECT billing_country AS country, COUNT(*) AS total_customers,
       {half_up("SUM(units)", "COUNT(*)", 2)} AS avg_tracks_per_customer,
       CAST(SUM(spend) AS DECIMAL(20,2)) AS total_spent,
       {half_up(cents("SUM(spend)"), "COUNT(*) * 100", 2)} AS avg_amount_spent_per_customer
FROM per_customer GROUP BY billing_country
"""

CUSTOMERS_BY_COUNTRY_SQL = """
SELECT country, COUNT(*) AS total_customers FROM store_customer GROUP BY country
"""

TOP_COUNTRIES_SQL = """
SELECT billing_country, CAST(SUM(total) AS DECIMAL(20,2)) AS revenue
FROM invoice GROUP BY billing_country
ORDER BY revenue DESC, billing_country ASC NULLS FIRST LIMIT 10
"""
