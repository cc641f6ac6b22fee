"""What was known about each customer at every purchase, for training models without seeing the future."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.numbers import MONEY_SUM
from storelens.operators.asof import asof_totals
from storelens.plans.facts import distinct_invoices
from storelens.session import store_job_location
from storelens.sources.sinks import save_table
from storelens.sources.store import Store, load_store


def purchase_time_profile(store: Store, months: int = 6, min_recent: int = 2, min_orders: int = 5, min_spend: int = 20) -> DataFrame:
    """One row per invoice with the customer's history strictly before it.

    Orders, spend and the last purchase before the invoice, the orders of the twelve
    months before it, and the status and risk label that the customer had at that moment
    (see ``retention.customer_risk``).  Later invoices change no earlier row.
    """
    invoices = distinct_invoices(store).select("invoice_id", "customer_id", "invoice_date", "total")
    moments = invoices.select("invoice_id", "customer_id", "invoice_date", (F.col("invoice_date") - F.expr("INTERVAL 12 MONTH")).alias("year_ago"))
    before = asof_totals(moments, "invoice_date", invoices, "invoice_date", "customer_id", "orders_before", ("total", "spent_before"), "last_before")
    before = asof_totals(before, "year_ago", invoices, "invoice_date", "customer_id", "older_orders", inclusive=True)
    recent = F.col("orders_before") - F.col("older_orders")
    lapsed = F.to_date("last_before") < F.add_months(F.to_date("invoice_date"), -months)
    is_new = F.col("orders_before") == 0
    risky = (recent < min_recent) | (F.col("orders_before") < min_orders) | (F.col("spent_before") < min_spend)
    return before.select(
        "invoice_id", "customer_id", "invoice_date", "orders_before", F.col("spent_before").cast(MONEY_SUM).alias("spent_before"),
        "last_before", recent.alias("recent_before"),
        F.when(is_new, "new").when(lapsed, "churned customer").otherwise("Active customer").alias("status_before"),
        F.when(~is_new, F.when(risky, "High Risk").otherwise("Low Risk")).alias("risk_before"),
    )


def run_purchase_time_profile(spark: SparkSession, location: str) -> DataFrame:
    """Write the profiles as a table, replacing the one of an earlier run."""
    profiles = purchase_time_profile(load_store(spark, location))
    return spark.read.parquet(save_table(profiles, store_job_location(spark, "purchase_time_profile", location)))


# Joins every invoice to all earlier ones of its customer.
PURCHASE_TIME_PROFILE_SQL = """
WITH inv AS (SELECT DISTINCT invoice_id, customer_id, invoice_date, total FROM invoice),
history AS (
    SELECT i.invoice_id, i.customer_id, i.invoice_date, count(e.invoice_id) AS orders_before,
           CAST(coalesce(sum(e.total), 0) AS DECIMAL(20,2)) AS spent_before, max(e.invoice_date) AS last_before,
           count(e.invoice_id) FILTER (e.invoice_date > i.invoice_date - INTERVAL 12 MONTH) AS recent_before
    FROM inv i LEFT JOIN inv e ON e.customer_id = i.customer_id AND e.invoice_date < i.invoice_date GROUP BY ALL
)
SELECT *, CASE WHEN orders_before = 0 THEN 'new' WHEN last_before::DATE < (invoice_date::DATE - INTERVAL 6 MONTH)::DATE THEN 'churned customer'
               ELSE 'Active customer' END AS status_before,
       CASE WHEN orders_before = 0 THEN NULL WHEN recent_before < 2 OR orders_before < 5 OR spent_before < 20 THEN 'High Risk'
            ELSE 'Low Risk' END AS risk_before
FROM history
"""
