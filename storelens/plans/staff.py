"""Sales support: what each support representative's customers buy.

Every customer may name an employee as their support representative.  Invoices are
first de-duplicated (redelivered copies are identical rows) and reduced to one row
per customer, so the join to customers is customer-sized and the grouping by
representative, however many customers one of them holds, is a partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.numbers import MONEY_SUM, ratio_half_up
from storelens.functions.sqltext import cents, half_up
from storelens.functions.text import full_name
from storelens.plans.facts import distinct_invoices
from storelens.sources.store import Store, load_store


def support_rep_performance(store: Store) -> DataFrame:
    """One row per support representative id (NULL for customers with none).

    ``customers`` counts the customers assigned, ``buying_customers`` those with any
    invoice, ``orders`` their distinct invoices and ``revenue`` the invoice totals;
    ``revenue_per_customer`` divides revenue by all assigned customers (2 places, half
    up).  Invoices of customers missing from the customer table are not attributed.
    ``rep_name`` and ``title`` come from the employee table and are NULL when the id
    names no employee or the table is absent.
    """
    per_customer = distinct_invoices(store).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total").alias("revenue")
    )
    assigned = store["store_customer"].select("customer_id", "support_rep_id").join(per_customer, "customer_id", "left")
    reps = assigned.groupBy("support_rep_id").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("orders").alias("buying_customers"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
    )
    if "employee" in store:
        staff = store["employee"].select(
            F.col("employee_id").alias("support_rep_id"), full_name().alias("rep_name"), "title"
        )
        reps = reps.join(staff, "support_rep_id", "left")
    else:
        reps = reps.select("*", F.lit(None).cast("string").alias("rep_name"), F.lit(None).cast("string").alias("title"))
    return reps.select(
        F.col("support_rep_id").alias("employee_id"), "rep_name", "title", "customers", "buying_customers",
        "orders", "revenue", ratio_half_up(F.col("revenue"), F.col("customers")).alias("revenue_per_customer"),
    )


def run_support_rep_performance(spark: SparkSession, location: str) -> DataFrame:
    return support_rep_performance(load_store(spark, location))


SUPPORT_REP_PERFORMANCE_SQL = f"""
WITH inv AS (SELECT DISTINCT ON (invoice_id) invoice_id, customer_id, total FROM invoice),
per_customer AS (SELECT customer_id, COUNT(*) AS orders, SUM(total) AS revenue FROM inv GROUP BY customer_id),
reps AS (
  SELECT c.support_rep_id, COUNT(*) AS customers, COUNT(p.orders) AS buying_customers,
         CAST(COALESCE(SUM(p.orders), 0) AS BIGINT) AS orders, CAST(COALESCE(SUM(p.revenue), 0) AS DECIMAL(20,2)) AS revenue
  FROM store_customer c LEFT JOIN per_customer p ON c.customer_id = p.customer_id
  GROUP BY c.support_rep_id
)
SELECT r.support_rep_id AS employee_id, e.first_name || ' ' || e.last_name AS rep_name, e.title,
       r.customers, r.buying_customers, r.orders, r.revenue,
       {half_up(cents("r.revenue"), "r.customers * 100", 2)} AS revenue_per_customer
FROM reps r LEFT JOIN employee e ON r.support_rep_id = e.employee_id
"""
