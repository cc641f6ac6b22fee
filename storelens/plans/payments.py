"""Money received and returned: preferred payment methods, and sales net of refunds.

Payments with a positive amount are charges, those with a negative one refunds.  Copies of a
payment name the same invoice, so payments are dealt out by invoice once, and both
de-duplicating them and joining the invoices use that same partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions.dates import DateLike, anchor_date
from storelens.functions.numbers import MONEY_SUM, money_sum, percent_half_up
from storelens.functions.sqltext import half_up
from storelens.functions.text import normal_spelling
from storelens.plans.facts import distinct_invoices
from storelens.session import store_job_location
from storelens.sources.sinks import read_back, save_table
from storelens.sources.store import Store, load_store


def distinct_payments(store: Store, where: Column | None = None) -> DataFrame:
    """Payments that meet ``where``, with redelivered copies removed (copies are identical)."""
    rows = store["payment"] if where is None else store["payment"].where(where)
    return rows.repartition("invoice_id").dropDuplicates(["invoice_id", "payment_id"])


def payment_preferences(store: Store) -> DataFrame:
    """Per residence country: how many customers prefer each payment method, and what they paid with it.

    A customer prefers the method of most of their charges, then the one they spent most
    with, then the first by name.  Methods are compared without case and margins.
    """
    charges = distinct_payments(store, (F.col("amount") > 0) & F.col("method").isNotNull())
    used = (
        charges.select("invoice_id", normal_spelling("method").alias("method"), "amount")
        .join(distinct_invoices(store).select("invoice_id", "customer_id"), "invoice_id")
        .groupBy("customer_id", "method").agg(F.count(F.lit(1)).alias("charges"), money_sum("amount").alias("charged"))
    )
    preferred = used.groupBy("customer_id").agg(F.min(F.struct(-F.col("charges"), -F.col("charged"), "method", "charged")).alias("best"))
    methods = (
        store["store_customer"].select("customer_id", "country").join(preferred, "customer_id")
        .groupBy("country", "best.method").agg(F.count(F.lit(1)).alias("customers"), money_sum("best.charged").alias("charged"))
    )
    everyone = F.sum("customers").over(Window.partitionBy("country"))  # a country has as many rows as there are methods
    return methods.select("country", "method", "customers", percent_half_up(F.col("customers"), everyone).alias("share_pct"), "charged")


def net_customer_value(store: Store, location: str, as_of: DateLike = None, months: int = 6) -> DataFrame:
    """Net refunds out of every sale, then restate what each customer is worth and whether they churned.

    An invoice's refund is what was paid back for it, at most its total.  Invoices refunded
    in full are returned: they count neither as orders nor as purchases.  Writes under
    ``location``, replacing what an earlier run wrote there:

    - ``net_invoices``: every invoice with ``paid_back``, ``refund``, ``net_total`` and ``returned``
    - ``unknown_invoice_payments``: payments that name no invoice, set aside
    - ``excess_refunds``: invoices for which more was paid back than their total

    Returns one row per customer with any invoice.
    """
    payments = distinct_payments(store)
    invoices = distinct_invoices(store)
    save_table(payments.join(invoices.select("invoice_id"), "invoice_id", "left_anti"), f"{location}/unknown_invoice_payments")

    refunds = distinct_payments(store, F.col("amount") < 0).groupBy("invoice_id").agg(money_sum(-F.col("amount")).alias("paid_back"))
    paid_back = F.coalesce("paid_back", F.lit(0)).cast(MONEY_SUM)
    netted = (
        invoices.select("invoice_id", "customer_id", "invoice_date", "total").join(refunds, "invoice_id", "left")
        .withColumn("paid_back", paid_back)
        .withColumn("refund", F.when(F.col("total") > 0, F.least("paid_back", F.col("total").cast(MONEY_SUM))).otherwise(0).cast(MONEY_SUM))
        .withColumn("net_total", (F.col("total") - F.col("refund")).cast(MONEY_SUM))
        .withColumn("returned", (F.col("total") > 0) & (F.col("refund") == F.col("total")))
    )
    net_invoices = read_back(store.spark, save_table(netted, f"{location}/net_invoices"), netted.columns)
    excess = net_invoices.where("paid_back > greatest(total, 0)").select(
        "invoice_id", "customer_id", "total", "paid_back", (F.col("paid_back") - F.greatest("total", F.lit(0))).cast(MONEY_SUM).alias("excess")
    )
    save_table(excess, f"{location}/excess_refunds")

    purchase = F.when(~F.col("returned"), F.to_date("invoice_date"))
    cutoff = F.add_months(anchor_date(net_invoices, as_of), -months)
    return net_invoices.groupBy("customer_id").agg(
        F.count_if(~F.col("returned")).alias("orders"),
        F.count_if("returned").alias("returned_orders"),
        money_sum("total").alias("gross_spent"),
        money_sum("refund").alias("refunded"),
        money_sum("net_total").alias("net_spent"),
        F.min(purchase).alias("first_purchase"),
        F.max(purchase).alias("latest_purchase"),
    ).withColumn(
        "customer_category",
        F.when(F.col("latest_purchase") < cutoff, "churned customer").when(F.col("latest_purchase").isNotNull(), "Active customer"),
    )


def run_payment_preferences(spark: SparkSession, location: str) -> DataFrame:
    return payment_preferences(load_store(spark, location, tables=("store_customer", "invoice", "payment")))


def run_net_customer_value(spark: SparkSession, location: str) -> DataFrame:
    store = load_store(spark, location, tables=("invoice", "payment"))
    return net_customer_value(store, store_job_location(spark, "net_customer_value", location))


PAYMENT_PREFERENCES_SQL = f"""
WITH used AS (
  SELECT c.customer_id, c.country, lower(trim(p.method)) AS method, COUNT(*) AS charges, SUM(p.amount) AS charged
  FROM (SELECT DISTINCT * FROM payment WHERE amount > 0 AND method IS NOT NULL) p
    JOIN (SELECT DISTINCT invoice_id, customer_id FROM invoice) i USING (invoice_id) JOIN store_customer c USING (customer_id)
  GROUP BY ALL
),
preferred AS (SELECT * FROM used QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY charges DESC, charged DESC, method) = 1),
everyone AS (SELECT country, COUNT(*) AS n FROM preferred GROUP BY country)
SELECT p.country, p.method, COUNT(*) AS customers, {half_up("COUNT(*) * 100", "any_value(e.n)", 2)} AS share_pct,
       CAST(SUM(p.charged) AS DECIMAL(20,2)) AS charged
FROM preferred p JOIN everyone e ON p.country IS NOT DISTINCT FROM e.country
GROUP BY p.country, p.method
"""

NET_CUSTOMER_VALUE_SQL = """
WITH refunds AS (SELECT invoice_id, -SUM(amount) AS paid_back FROM (SELECT DISTINCT * FROM payment WHERE amount < 0) GROUP BY invoice_id),
net AS (
  SELECT i.*, CASE WHEN i.total > 0 THEN LEAST(COALESCE(r.paid_back, 0), i.total) ELSE 0 END AS refund,
         CASE WHEN i.total <= 0 OR COALESCE(r.paid_back, 0) < i.total THEN CAST(i.invoice_date AS DATE) END AS bought
  FROM (SELECT DISTINCT invoice_id, customer_id, invoice_date, total FROM invoice) i LEFT JOIN refunds r USING (invoice_id)
)
SELECT customer_id, COUNT(bought) AS orders, COUNT(*) - COUNT(bought) AS returned_orders,
       CAST(SUM(total) AS DECIMAL(20,2)) AS gross_spent, CAST(SUM(refund) AS DECIMAL(20,2)) AS refunded,
       CAST(SUM(total) - SUM(refund) AS DECIMAL(20,2)) AS net_spent, MIN(bought) AS first_purchase, MAX(bought) AS latest_purchase,
       CASE WHEN MAX(bought) < (SELECT CAST(MAX(invoice_date) AS DATE) - INTERVAL 6 MONTH FROM invoice) THEN 'churned customer'
            WHEN MAX(bought) IS NOT NULL THEN 'Active customer' END AS customer_category
FROM net GROUP BY customer_id
"""
