"""Streaming jobs over invoice files landing in a folder.

Invoices arrive as Parquet files; redelivered copies and rows weeks or years late
occur.  Every job keeps its progress in a checkpoint folder, so a stopped job
resumes where it left off without losing or double counting rows:

* ``dedupe_invoices`` appends each invoice id once to a Parquet table (file sink,
  exactly once through its commit log; seen ids live in the state store).
* ``customer_activity`` and ``revenue_by_country_day`` keep running aggregates in
  Spark's state store and merge each micro-batch's updated rows into the target table;
  no watermark drops late rows.
* ``reactivations`` and ``silence_alerts`` must revise earlier answers when a late invoice
  arrives, so each micro-batch recomputes the affected customers' rows from their own
  history and replaces them in the target table.

Targets are merged tables (see ``sources.merged``): a micro-batch reads and rewrites only the
buckets of the rows it changes, and a repeated batch gives the same table again.

``run_until_idle`` processes everything that has landed and stops (``availableNow``);
pass a processing-time trigger to keep a job running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storelens.functions.dates import silent_from
from storelens.functions.numbers import MONEY_SUM
from storelens.operators.sequence import previous_event
from storelens.session import fresh_location
from storelens.sources.merged import MergedTable
from storelens.sources.schema import SCHEMAS


def invoice_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """Invoices landing as Parquet files under ``landing``, read in arrival order."""
    reader = spark.readStream.schema(SCHEMAS["invoice"])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)


def run_until_idle(query: StreamingQuery) -> None:
    """Wait for a query started with ``availableNow`` to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


# --- exactly-once clean invoice table ---------------------------------------------------


def dedupe_invoices(stream: DataFrame, target: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each invoice id once to the Parquet table at ``target``."""
    writer = stream.dropDuplicates(["invoice_id"]).writeStream.format("parquet").option("path", target)
    return _start(writer.outputMode("append"), checkpoint, trigger)


def read_clean_invoices(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(SCHEMAS["invoice"]).parquet(target)


# --- per-customer activity ---------------------------------------------------------------

def customer_activity(stream: DataFrame, target: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep orders, spend and first/last purchase per customer current; copies count once."""
    activity = stream.dropDuplicates(["invoice_id"]).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total").cast(MONEY_SUM).alias("spend"),
        F.min("invoice_date").alias("first_purchase"),
        F.max("invoice_date").alias("last_purchase"),
    )
    writer = activity.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: MergedTable(f"{target}/table", "customer_id").merge(df, ["customer_id"], batch_id)
    )
    return _start(writer, checkpoint, trigger)


def read_customer_activity(spark: SparkSession, target: str) -> DataFrame:
    """The current activity table: one row per customer."""
    return MergedTable(f"{target}/table", "customer_id").read(spark)


# --- revenue per billing country and day -------------------------------------------------


def revenue_by_country_day(stream: DataFrame, target: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep revenue, orders and distinct customers per billing country and day current.

    The state holds one running total per (country, day, customer), so distinct
    customers stay exact without a distinct aggregate in the stream.
    """
    per_customer = (
        stream.dropDuplicates(["invoice_id"])
        .groupBy("billing_country", F.to_date("invoice_date").alias("day"), "customer_id")
        .agg(F.sum("total").cast(MONEY_SUM).alias("revenue"), F.count(F.lit(1)).alias("orders"))
    )
    writer = per_customer.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: MergedTable(f"{target}/table", "day").merge(df, ["billing_country", "day", "customer_id"], batch_id)
    )
    return _start(writer, checkpoint, trigger)


def read_revenue_by_country_day(spark: SparkSession, target: str) -> DataFrame:
    """The current table: one row per billing country and day."""
    return MergedTable(f"{target}/table", "day").read(spark).groupBy("billing_country", "day").agg(
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
        F.sum("orders").cast("bigint").alias("orders"),
        F.count(F.lit(1)).alias("customers"),
    )


# --- customers returning after a long gap -------------------------------------------------


def reactivation_rows(history: DataFrame, gap_days: int) -> DataFrame:
    """Invoices whose previous invoice of the same customer is more than ``gap_days`` days earlier."""
    prev = previous_event(history, "customer_id", "invoice_date", "invoice_id")
    gap = F.datediff(F.to_date("invoice_date"), F.to_date("prev_ts"))
    return prev.filter(F.col("prev_ts").isNotNull() & (gap > gap_days)).select(
        "customer_id", "invoice_id", "invoice_date", F.col("prev_ts").alias("previous_date"), gap.alias("gap_days")
    )


def _reactivation_batch(batch: DataFrame, batch_id: int, target: str, gap_days: int) -> None:
    seen = MergedTable(f"{target}/seen", "customer_id")
    new = batch.select("invoice_id", "customer_id", "invoice_date").dropDuplicates(["invoice_id"])
    seen.merge(new, ["customer_id", "invoice_id"], batch_id)
    affected = new.select("customer_id").distinct()
    if (history := seen.touched(affected)) is not None:
        rows = reactivation_rows(history.join(affected, "customer_id", "left_semi"), gap_days)
        MergedTable(f"{target}/table", "customer_id").merge(rows, ["customer_id"], batch_id, replaced=affected)


def reactivations(stream: DataFrame, target: str, checkpoint: str, gap_days: int = 90,
                  trigger: dict | None = None) -> StreamingQuery:
    """Track invoices by customers returning after more than ``gap_days`` days, in event time."""
    writer = stream.writeStream.foreachBatch(
        lambda df, batch_id: _reactivation_batch(df, batch_id, target, gap_days)
    )
    return _start(writer, checkpoint, trigger)


def read_reactivations(spark: SparkSession, target: str) -> DataFrame:
    """The current reactivation table: each customer's rows from their latest recomputation."""
    return MergedTable(f"{target}/table", "customer_id").read(spark)


# --- customers falling silent -------------------------------------------------------------


def silent_runs(days: DataFrame, months: int) -> DataFrame:
    """The silences between each customer's purchase ``day`` values, and the one after the last.

    The last one has no ``ended_on`` and begins on a date that may still lie ahead.
    """
    following = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    runs = days.select("customer_id", silent_from("day", months).alias("alert_date"), F.col("day").alias("last_purchase"), following.alias("ended_on"))
    return runs.where(F.col("ended_on").isNull() | (F.col("alert_date") < F.col("ended_on")))


def _silence_batch(batch: DataFrame, batch_id: int, target: str, months: int) -> None:
    seen = MergedTable(f"{target}/seen", "customer_id")
    new = batch.select("customer_id", F.to_date("invoice_date").alias("day")).distinct()
    seen.merge(new, ["customer_id", "day"], batch_id)
    affected = new.select("customer_id").distinct()
    if (history := seen.touched(affected)) is not None:
        rows = silent_runs(history.join(affected, "customer_id", "left_semi"), months)
        MergedTable(f"{target}/table", "customer_id").merge(rows, ["customer_id"], batch_id, replaced=affected)
    clock = MergedTable(f"{target}/clock", "clock", buckets=1)
    times = new.select(F.lit("latest").alias("clock"), "day")
    if (before := clock.touched(times, batch_id)) is not None:
        times = times.unionByName(before)
    clock.merge(times.groupBy("clock").agg(F.max("day").alias("day")), ["clock"], batch_id)


def silence_alerts(stream: DataFrame, target: str, checkpoint: str, months: int = 3, trigger: dict | None = None) -> StreamingQuery:
    """Raise an alert once a customer's latest purchase is more than ``months`` months old, in event time.

    Every purchase sets the date on which its customer would fall silent.  The latest
    invoice date seen so far is the clock: as it passes that date, the alert shows in
    ``read_silence_alerts``, whoever bought.  Late purchases correct or withdraw alerts.
    """
    writer = stream.writeStream.foreachBatch(lambda df, batch_id: _silence_batch(df, batch_id, target, months))
    return _start(writer, checkpoint, trigger)


def read_silence_alerts(spark: SparkSession, target: str) -> DataFrame:
    """The alerts raised so far: one row for each unbroken silence."""
    clock = MergedTable(f"{target}/clock", "clock", buckets=1).read(spark).select(F.max("day")).scalar()
    return MergedTable(f"{target}/table", "customer_id").read(spark).where(F.col("alert_date") <= clock)


# --- whole runs over a store's invoices ---------------------------------------------------


def _store_stream(spark: SparkSession, location: str) -> DataFrame:
    # A pattern may match one file or a folder of files; a plain path must be a folder.
    return invoice_stream(spark, f"{location.rstrip('/')}/invoice.parque[t]")


def run_dedupe_invoices(spark: SparkSession, location: str) -> DataFrame:
    """Stream a store's invoice files into a new clean invoice table."""
    out = fresh_location(spark, "stream_dedupe_invoices")
    run_until_idle(dedupe_invoices(_store_stream(spark, location), f"{out}/table", f"{out}/checkpoint"))
    return read_clean_invoices(spark, f"{out}/table")


def run_customer_activity(spark: SparkSession, location: str) -> DataFrame:
    """Stream a store's invoice files into a new activity table."""
    out = fresh_location(spark, "stream_customer_activity")
    run_until_idle(customer_activity(_store_stream(spark, location), out, f"{out}/checkpoint"))
    return read_customer_activity(spark, out)


def run_revenue_by_country_day(spark: SparkSession, location: str) -> DataFrame:
    """Stream a store's invoice files into a new table of revenue per country and day."""
    out = fresh_location(spark, "stream_revenue_by_country_day")
    run_until_idle(revenue_by_country_day(_store_stream(spark, location), out, f"{out}/checkpoint"))
    return read_revenue_by_country_day(spark, out)


def run_reactivations(spark: SparkSession, location: str) -> DataFrame:
    """Stream a store's invoice files into a new table of returning customers."""
    out = fresh_location(spark, "stream_reactivations")
    run_until_idle(reactivations(_store_stream(spark, location), out, f"{out}/checkpoint"))
    return read_reactivations(spark, out)


def run_silence_alerts(spark: SparkSession, location: str) -> DataFrame:
    """Stream a store's invoice files into a new table of alerts."""
    out = fresh_location(spark, "stream_silence_alerts")
    run_until_idle(silence_alerts(_store_stream(spark, location), out, f"{out}/checkpoint"))
    return read_silence_alerts(spark, out)


CLEAN_INVOICES_SQL = "SELECT DISTINCT * FROM invoice"

CUSTOMER_ACTIVITY_SQL = """
WITH inv AS (SELECT DISTINCT ON (invoice_id) * FROM invoice)
SELECT customer_id, COUNT(*) AS orders, CAST(SUM(total) AS DECIMAL(20,2)) AS spend,
       MIN(invoice_date) AS first_purchase, MAX(invoice_date) AS last_purchase
FROM inv GROUP BY customer_id
"""

REVENUE_BY_COUNTRY_DAY_SQL = """
WITH inv AS (SELECT DISTINCT ON (invoice_id) * FROM invoice)
SELECT billing_country, CAST(invoice_date AS DATE) AS day, CAST(SUM(total) AS DECIMAL(20,2)) AS revenue,
       COUNT(*) AS orders, COUNT(DISTINCT customer_id) AS customers
FROM inv GROUP BY 1, 2
"""

REACTIVATIONS_SQL = """
WITH inv AS (SELECT DISTINCT ON (invoice_id) invoice_id, customer_id, invoice_date FROM invoice),
seq AS (
  SELECT customer_id, invoice_id, invoice_date,
         LAG(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date, invoice_id) AS previous_date
  FROM inv)
SELECT customer_id, invoice_id, invoice_date, previous_date,
       CAST(date_diff('day', CAST(previous_date AS DATE), CAST(invoice_date AS DATE)) AS INTEGER) AS gap_days
FROM seq
WHERE previous_date IS NOT NULL AND date_diff('day', CAST(previous_date AS DATE), CAST(invoice_date AS DATE)) > 90
"""

# Looks at every day of every customer.
SILENCE_ALERTS_SQL = """
WITH span AS (SELECT max(invoice_date)::DATE AS as_of FROM invoice),
visits AS (SELECT DISTINCT customer_id, invoice_date::DATE AS visit FROM invoice),
calendar AS (
    SELECT customer_id, unnest(generate_series(min(visit), (SELECT as_of FROM span), INTERVAL 1 DAY))::DATE AS d FROM visits GROUP BY customer_id
), silent AS (
    SELECT c.customer_id, v.visit AS last_purchase, min(c.d) AS alert_date
    FROM calendar c ASOF JOIN visits v ON c.customer_id = v.customer_id AND c.d >= v.visit
    WHERE v.visit < (c.d - INTERVAL 3 MONTH)::DATE GROUP BY c.customer_id, v.visit
)
SELECT customer_id, alert_date, last_purchase,
       (SELECT min(visit) FROM visits v WHERE v.customer_id = s.customer_id AND v.visit > s.last_purchase) AS ended_on
FROM silent s
"""
