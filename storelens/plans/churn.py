"""Churn over time: status histories, what churned customers share, and early warnings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions.dates import DateLike, anchor_date, silent_from
from storelens.functions.numbers import MONEY_SUM, percent_half_up, ratio_half_up
from storelens.functions.sqltext import half_up
from storelens.plans.customers import customer_360
from storelens.plans.facts import distinct_invoices
from storelens.session import store_job_location
from storelens.sources.sinks import save_table
from storelens.sources.store import Store, load_store

TRAITS = ("country", "favourite_genre", "first_year", "orders")


def customer_status_history(store: Store, as_of: DateLike = None, months: int = 6) -> DataFrame:
    """Each customer's periods as active or churned, from the first purchase to ``as_of``.

    A customer is churned on the days whose date ``months`` earlier is after their latest
    purchase until then.  Only a customer's distinct purchase days are put in order, so
    the calendar bounds what one customer brings to a task.
    """
    end = anchor_date(store["invoice"], as_of)
    days = store["invoice"].select("customer_id", F.to_date("invoice_date").alias("day")).where(F.col("day") <= end).distinct()
    order = Window.partitionBy("customer_id").orderBy("day")
    visits = days.select(
        "customer_id", "day", F.lag("day").over(order).alias("previous"), F.lead("day").over(order).alias("next"), silent_from("day", months).alias("lapse")
    )
    lapsed = F.col("lapse") < F.coalesce("next", F.date_add(end, 1))
    change = lambda when, day, status: F.when(when, F.struct(F.col(day).alias("valid_from"), F.lit(status).alias("status")))
    changes = visits.select("customer_id", F.explode(F.array_compact(F.array(
        change(F.col("previous").isNull(), "day", "Active customer"),
        change(lapsed, "lapse", "churned customer"),
        change(lapsed & F.col("next").isNotNull(), "next", "Active customer"),
    ))).alias("change")).select("customer_id", "change.*")
    following = F.lead("valid_from").over(Window.partitionBy("customer_id").orderBy("valid_from"))
    return changes.select(
        "customer_id", "valid_from", F.coalesce(F.date_sub(following, 1), end).alias("valid_to"), "status"
    )


def churn_survival(store: Store, as_of: DateLike = None, months: int = 6) -> DataFrame:
    """Kaplan-Meier curves: the share of each country's customers still with the store a number of days after their first order.

    A customer leaves on the first day whose date ``months`` earlier is after their latest
    purchase until then; whether they return later does not matter.  Those who never left
    count as at risk up to ``as_of`` only.  Days on which nobody leaves have no row.
    """
    end = anchor_date(store["invoice"], as_of)
    days = store["invoice"].select("customer_id", F.to_date("invoice_date").alias("day")).where(F.col("day") <= end).distinct()
    following = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    visits = days.select("customer_id", "day", following.alias("next"), silent_from("day", months).alias("lapse"))
    lapsed = F.col("lapse") < F.coalesce("next", F.date_add(end, 1))
    stays = visits.groupBy("customer_id").agg(F.min("day").alias("first"), F.min(F.when(lapsed, F.col("lapse"))).alias("left"))
    homes = store["store_customer"].select("customer_id", "country").dropDuplicates(["customer_id"])
    durations = stays.join(homes, "customer_id", "left").groupBy(
        "country", F.datediff(F.coalesce("left", end), "first").alias("day")
    ).agg(F.count(F.lit(1)).alias("customers"), F.count("left").alias("churned"))
    # One row for each country and day number, so the calendar bounds what a task orders.
    country = Window.partitionBy("country").orderBy("day")
    longer = country.rowsBetween(0, Window.unboundedFollowing)
    at_risk = durations.withColumn("at_risk", F.sum("customers").over(longer)).where("churned > 0")
    return at_risk.select(
        "country", "day", "at_risk", "churned", F.product(1 - F.col("churned") / F.col("at_risk")).over(country).alias("survival")
    )


def churn_drivers(store: Store) -> DataFrame:
    """Churn rate of the buyers who share a trait, and that rate against all buyers' (``relative_risk``).

    Traits are the country, the favourite genre, the year of the first purchase and the number of orders.
    """
    buyers = customer_360(store).where("status <> 'never bought'").withColumn("first_year", F.year("first_purchase"))
    traits = F.array(*[F.struct(F.lit(t).alias("trait"), F.col(t).cast("string").alias("value")) for t in TRAITS])
    counts = buyers.select(F.inline(traits), "status").groupBy("trait", "value").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("status") == "churned customer").alias("churned")
    )
    # Every trait covers all buyers, so its values add up to the totals.
    trait = Window.partitionBy("trait")
    everyone = F.sum("churned").over(trait) / F.sum("customers").over(trait)
    return counts.select(
        "trait", "value", "customers", "churned", percent_half_up(F.col("churned"), F.col("customers")).alias("churn_rate"),
        F.try_divide(F.col("churned") / F.col("customers"), everyone).alias("relative_risk"),
    )


def early_churn_watchlist(store: Store, as_of: DateLike = None, months: int = 6) -> DataFrame:
    """Active customers who have been silent for longer than their usual gap between orders."""
    end = anchor_date(store["invoice"], as_of)
    invoices = distinct_invoices(store, F.to_date("invoice_date") <= end)
    buyers = invoices.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total").cast(MONEY_SUM).alias("spend"),
        F.to_date(F.min("invoice_date")).alias("first_purchase"), F.to_date(F.max("invoice_date")).alias("latest_purchase"),
    ).withColumns({
        "silent_days": F.datediff(end, "latest_purchase"), "span": F.datediff("latest_purchase", "first_purchase"),
    })
    return buyers.where(
        (F.col("orders") >= 2) & (F.col("latest_purchase") >= F.add_months(end, -months))
        & (F.col("silent_days") * (F.col("orders") - 1) > F.col("span"))
    ).select(
        "customer_id", "orders", "spend", "latest_purchase", "silent_days",
        ratio_half_up(F.col("span"), F.col("orders") - 1).alias("usual_gap_days"),
    )


def run_customer_status_history(spark: SparkSession, location: str) -> DataFrame:
    """Write the history as a table, replacing the one of an earlier run."""
    history = customer_status_history(load_store(spark, location))
    return spark.read.parquet(save_table(history, store_job_location(spark, "customer_status_history", location)))


def run_churn_survival(spark: SparkSession, location: str) -> DataFrame:
    return churn_survival(load_store(spark, location))


def run_churn_drivers(spark: SparkSession, location: str) -> DataFrame:
    return churn_drivers(load_store(spark, location))


def run_early_churn_watchlist(spark: SparkSession, location: str) -> DataFrame:
    return early_churn_watchlist(load_store(spark, location))


# Reference results in DuckDB SQL.

# Looks at every day of every customer.
CUSTOMER_STATUS_HISTORY_SQL = """
WITH span AS (SELECT max(invoice_date)::DATE AS as_of FROM invoice),
visits AS (SELECT DISTINCT customer_id, invoice_date::DATE AS visit FROM invoice WHERE invoice_date IS NOT NULL),
calendar AS (
    SELECT customer_id, unnest(generate_series(min(visit), (SELECT as_of FROM span), INTERVAL 1 DAY))::DATE AS d
    FROM visits GROUP BY customer_id
), daily AS (
    SELECT c.customer_id, c.d, CASE WHEN v.visit < (c.d - INTERVAL 6 MONTH)::DATE THEN 'churned customer' ELSE 'Active customer' END AS status
    FROM calendar c ASOF JOIN visits v ON c.customer_id IS NOT DISTINCT FROM v.customer_id AND c.d >= v.visit
), runs AS (
    SELECT *, d - CAST(row_number() OVER (PARTITION BY customer_id, status ORDER BY d) AS INTEGER) AS run FROM daily
)
SELECT customer_id, min(d) AS valid_from, max(d) AS valid_to, status FROM runs GROUP BY customer_id, status, run
"""

# Looks at every day of every customer, then at every customer for each day number.
CHURN_SURVIVAL_SQL = """
WITH span AS (SELECT max(invoice_date)::DATE AS as_of FROM invoice),
visits AS (SELECT DISTINCT customer_id, invoice_date::DATE AS visit FROM invoice),
calendar AS (
    SELECT customer_id, min(visit) AS first_visit, unnest(generate_series(min(visit), (SELECT as_of FROM span), INTERVAL 1 DAY))::DATE AS d
    FROM visits GROUP BY customer_id
), stays AS (
    SELECT c.customer_id, any_value(c.first_visit) AS first_visit, min(c.d) FILTER (v.visit < (c.d - INTERVAL 6 MONTH)::DATE) AS left_on
    FROM calendar c ASOF JOIN visits v ON c.customer_id = v.customer_id AND c.d >= v.visit GROUP BY c.customer_id
), durations AS (
    SELECT h.country, CAST(coalesce(left_on, (SELECT as_of FROM span)) - first_visit AS INTEGER) AS duration, left_on IS NOT NULL AS gone
    FROM stays LEFT JOIN store_customer h USING (customer_id)
), steps AS (
    SELECT s.country, s.duration AS day, count(*) AS at_risk, count(*) FILTER (d.gone AND d.duration = s.duration) AS churned
    FROM (SELECT DISTINCT country, duration FROM durations WHERE gone) s
    JOIN durations d ON s.country IS NOT DISTINCT FROM d.country AND d.duration >= s.duration GROUP BY s.country, s.duration
)
SELECT country, day, at_risk, churned, product(1 - churned / at_risk) OVER (PARTITION BY country ORDER BY day) AS survival FROM steps
"""

EARLY_CHURN_WATCHLIST_SQL = f"""
WITH span AS (SELECT max(invoice_date)::DATE AS as_of FROM invoice),
buyers AS (
    SELECT customer_id, count(*) AS orders, CAST(sum(total) AS DECIMAL(20,2)) AS spend, max(invoice_date)::DATE AS latest_purchase,
           CAST((SELECT as_of FROM span) - max(invoice_date)::DATE AS INTEGER) AS silent_days,
           max(invoice_date)::DATE - min(invoice_date)::DATE AS days
    FROM (SELECT DISTINCT invoice_id, customer_id, invoice_date, total FROM invoice) GROUP BY customer_id
)
SELECT customer_id, orders, spend, latest_purchase, silent_days, {half_up("days", "orders - 1", 2)} AS usual_gap_days
FROM buyers
WHERE orders > 1 AND silent_days > days / (orders - 1) AND latest_purchase >= (SELECT as_of - INTERVAL 6 MONTH FROM span)
"""
