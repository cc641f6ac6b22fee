"""Days on which a country sold far more or less than usual."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions.numbers import MONEY_SUM
from storelens.functions.text import without_margins
from storelens.plans.facts import distinct_invoices
from storelens.sources.store import Store, load_store


def unusual_sales_days(store: Store, limit: float = 5, reach: int = 45) -> DataFrame:
    """Days whose revenue is off by more than ``limit`` times the country's usual deviation.

    What is expected is the trend (the mean of the ``reach`` days on either side and the
    day itself) plus the weekday's usual distance from it.  Deviations are measured from
    their median, in medians of their size, so a few wild days don't hide each other.
    Days without sales count as zero.
    """
    invoices = distinct_invoices(store).select(
        F.upper(without_margins("billing_country")).alias("country"), F.to_date("invoice_date").alias("day"), "total"
    )
    sold = invoices.where("country IS NOT NULL").groupBy("country", "day").agg(F.sum("total").cast(MONEY_SUM).alias("revenue"))
    first, last = (invoices.select(end("day")).scalar() for end in (F.min, F.max))
    # From here on there is one row for each country and calendar day.
    calendar = sold.select("country").distinct().select("country", F.explode(F.sequence(first, last)).alias("day"))
    daily = calendar.join(sold, ["country", "day"], "left").fillna(0, ["revenue"])
    amount = F.col("revenue").cast("double")
    around = Window.partitionBy("country").orderBy("day").rowsBetween(-reach, reach)
    trended = daily.withColumn("trend", F.avg(amount).over(around))
    season = F.avg(amount - F.col("trend")).over(Window.partitionBy("country", F.weekday("day")))
    expected = trended.withColumn("expected_revenue", F.col("trend") + season).withColumn("remainder", amount - F.col("expected_revenue"))
    middle = expected.groupBy("country").agg(F.median("remainder").alias("middle"))
    away = expected.join(middle, "country").withColumn("away", F.col("remainder") - F.col("middle"))
    spread = away.groupBy("country").agg(F.median(F.abs("away")).alias("spread"))
    scored = away.join(spread, "country").withColumn("score", F.try_divide("away", "spread"))
    return scored.where(F.abs("score") > limit).select("country", "day", F.col("revenue").cast(MONEY_SUM).alias("revenue"), "expected_revenue", "score")


def run_unusual_sales_days(spark: SparkSession, location: str) -> DataFrame:
    return unusual_sales_days(load_store(spark, location))


UNUSUAL_SALES_DAYS_SQL = """
WITH inv AS (SELECT DISTINCT invoice_id, upper(trim(billing_country)) AS country, invoice_date::DATE AS day, total FROM invoice),
span AS (SELECT min(day) AS first_day, max(day) AS last_day FROM inv),
daily AS (
    SELECT c.country, c.day, CAST(coalesce(sum(i.total), 0) AS DECIMAL(20,2)) AS revenue
    FROM (SELECT country, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day
          FROM (SELECT DISTINCT country FROM inv WHERE country IS NOT NULL), span) c
    LEFT JOIN inv i ON i.country = c.country AND i.day = c.day GROUP BY c.country, c.day
), trended AS (
    SELECT *, avg(revenue::DOUBLE) OVER (PARTITION BY country ORDER BY day ROWS BETWEEN 45 PRECEDING AND 45 FOLLOWING) AS trend FROM daily
), expected AS (
    SELECT country, day, revenue, trend + avg(revenue - trend) OVER (PARTITION BY country, dayofweek(day)) AS expected_revenue FROM trended
), away AS (
    SELECT *, revenue - expected_revenue - median(revenue - expected_revenue) OVER (PARTITION BY country) AS away FROM expected
), scored AS (
    SELECT *, median(abs(away)) OVER (PARTITION BY country) AS spread FROM away
)
SELECT country, day, revenue, expected_revenue, away / spread AS score FROM scored WHERE spread > 0 AND abs(away / spread) > 5
"""
