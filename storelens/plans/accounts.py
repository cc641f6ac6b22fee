"""Customers as people with an account: who they are and how sign-ups turn into sales.

Invoices are de-duplicated and summed per customer (and day, where dates decide) before
they meet the account tables, so an account with very many orders is joined as a few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.dates import DateLike, anchor_date, period_start
from storelens.functions.numbers import MONEY_SUM, percent_half_up, ratio_half_up
from storelens.functions.sqltext import half_up
from storelens.plans.facts import distinct_invoices
from storelens.sources.store import Store, load_store


def customer_demographics(store: Store, as_of: DateLike = None, months: int = 6) -> DataFrame:
    """Customers, churn and spend by residence country, gender and age in steps of ten years.

    ``age_from`` is the first year of the age group on ``as_of`` (by default the day of the
    latest invoice), NULL for customers without a birth date or one after ``as_of``.
    ``churned`` counts buyers whose latest invoice lies before ``as_of`` minus ``months``.
    Customers without a sign-up record or orders count too.
    """
    day = anchor_date(store["invoice"], as_of)
    bought = distinct_invoices(store).groupBy("customer_id").agg(
        F.sum("total").alias("spend"), F.to_date(F.max("invoice_date")).alias("latest")
    )
    people = (
        store["store_customer"].select("customer_id", "country")
        .join(store["signup"].select("customer_id", "gender", "birth_date"), "customer_id", "left")
        .join(bought, "customer_id", "left")
        .withColumn("as_of", day)
    )
    before_birthday = F.date_format("as_of", "MMdd") < F.date_format("birth_date", "MMdd")
    age = F.year("as_of") - F.year("birth_date") - before_birthday.cast("int")
    groups = people.withColumn(
        "age_from", F.when(F.col("birth_date") <= F.col("as_of"), (age - age % 10).cast("int"))
    ).groupBy("country", "gender", "age_from").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("latest").alias("buyers"),
        F.count_if(F.col("latest") < F.add_months("as_of", -months)).alias("churned"),
        F.coalesce(F.sum("spend"), F.lit(0)).cast(MONEY_SUM).alias("spend"),
    )
    return groups.select(
        "country", "gender", "age_from", "customers", "buyers", "churned",
        percent_half_up(F.col("churned"), F.col("buyers")).alias("churn_rate"), "spend",
    )


def signup_conversion(store: Store) -> DataFrame:
    """How many of those who signed up each month, by channel, became buyers, how fast, and their spend.

    Only orders from the day of the sign-up on count.
    """
    days = distinct_invoices(store).groupBy("customer_id", F.to_date("invoice_date").alias("day")).agg(
        F.sum("total").alias("revenue")
    )
    joined = store["signup"].select("customer_id", F.to_date("signed_up_at").alias("joined_on"), "channel")
    orders = (
        joined.select("customer_id", "joined_on").join(days, "customer_id").where("day >= joined_on")
        .groupBy("customer_id").agg(F.min("day").alias("first_order"), F.sum("revenue").alias("revenue"))
    )
    cohorts = joined.join(orders, "customer_id", "left").groupBy(period_start("joined_on").alias("month"), "channel").agg(
        F.count(F.lit(1)).alias("signups"),
        F.count("first_order").alias("buyers"),
        F.sum(F.date_diff("first_order", "joined_on")).alias("days"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
    )
    return cohorts.select(
        "month", "channel", "signups", "buyers",
        percent_half_up(F.col("buyers"), F.col("signups")).alias("conversion_rate"),
        ratio_half_up(F.col("days"), F.col("buyers")).alias("avg_days_to_order"), "revenue",
    )


def run_customer_demographics(spark: SparkSession, location: str) -> DataFrame:
    return customer_demographics(load_store(spark, location, tables=("store_customer", "signup", "invoice")))


def run_signup_conversion(spark: SparkSession, location: str) -> DataFrame:
    return signup_conversion(load_store(spark, location, tables=("signup", "invoice")))


CUSTOMER_DEMOGRAPHICS_SQL = f"""
WITH anchor AS (SELECT CAST(MAX(invoice_date) AS DATE) AS d FROM invoice),
bought AS (
  SELECT customer_id, SUM(total) AS spend, CAST(MAX(invoice_date) AS DATE) AS latest
  FROM (SELECT DISTINCT invoice_id, customer_id, invoice_date, total FROM invoice) GROUP BY customer_id
),
people AS (
  SELECT c.country, s.gender, b.latest, b.spend, a.d,
         CASE WHEN s.birth_date <= a.d THEN CAST(date_sub('year', s.birth_date, a.d) // 10 * 10 AS INT) END AS age_from
  FROM store_customer c CROSS JOIN anchor a LEFT JOIN signup s USING (customer_id) LEFT JOIN bought b USING (customer_id)
),
sums AS (
  SELECT country, gender, age_from, COUNT(*) AS customers, COUNT(latest) AS buyers,
         COUNT(*) FILTER (latest < d - INTERVAL 6 MONTH) AS churned, CAST(COALESCE(SUM(spend), 0) AS DECIMAL(20,2)) AS spend
  FROM people GROUP BY ALL
)
SELECT country, gender, age_from, customers, buyers, churned, {half_up("churned * 100", "buyers", 2)} AS churn_rate, spend FROM sums
"""

SIGNUP_CONVERSION_SQL = f"""
WITH orders AS (
  SELECT s.customer_id, MIN(CAST(i.invoice_date AS DATE)) AS first_order, SUM(i.total) AS revenue
  FROM signup s JOIN (SELECT DISTINCT invoice_id, customer_id, invoice_date, total FROM invoice) i
    ON s.customer_id = i.customer_id AND CAST(i.invoice_date AS DATE) >= CAST(s.signed_up_at AS DATE)
  GROUP BY s.customer_id
),
sums AS (
  SELECT CAST(date_trunc('month', s.signed_up_at) AS DATE) AS month, s.channel, COUNT(*) AS signups, COUNT(o.customer_id) AS buyers,
         SUM(o.first_order - CAST(s.signed_up_at AS DATE)) AS days, CAST(COALESCE(SUM(o.revenue), 0) AS DECIMAL(20,2)) AS revenue
  FROM signup s LEFT JOIN orders o USING (customer_id) GROUP BY ALL
)
SELECT month, channel, signups, buyers, {half_up("buyers * 100", "signups", 2)} AS conversion_rate,
       {half_up("days", "buyers", 2)} AS avg_days_to_order, revenue
FROM sums
"""
