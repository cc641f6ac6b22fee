"""Who is still a customer, and how much will they buy: a latent-attrition model of order histories.

While active, a customer orders at a steady rate of their own; after every order, the
first one included, they may leave for good, with a probability of their own.  Rates
follow a gamma and probabilities a beta distribution over all customers (the modified
BG/NBD model).  A history then counts only through its number of repeat orders, the days
between the first and the last, and the days since the first.

The four parameters are fitted by maximum likelihood.  Equal histories are counted first,
and every step of the search adds up the likelihood of several parameter sets where the
counts are, so nothing but the sums reaches the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.dates import DateLike, anchor_date
from storelens.plans.facts import distinct_invoices
from storelens.session import fresh_location, store_job_location
from storelens.sources.sinks import save_table
from storelens.sources.store import Store, load_store

HISTORY = ["repeats", "span", "age"]


def log_gamma(values: np.ndarray) -> np.ndarray:
    distinct, place = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(v) for v in distinct.tolist()])[place].reshape(np.shape(values))


@dataclass(frozen=True)
class AttritionModel:
    """Order rates follow Gamma(``shape``, ``rate``) a day, chances to leave Beta(``leave``, ``stay``)."""

    shape: float
    rate: float
    leave: float
    stay: float

    def log_likelihood(self, repeats: np.ndarray, span: np.ndarray, age: np.ndarray) -> np.ndarray:
        r, alpha, a, b, power = self.shape, self.rate, self.leave, self.stay, self.shape + repeats
        orders = log_gamma(power) - math.lgamma(r) + r * math.log(alpha)
        # Beta(a + 1, b + repeats) / Beta(a, b), and how much likelier staying is than leaving.
        left = log_gamma(b + repeats) - log_gamma(a + b + repeats + 1) + math.log(a) + math.lgamma(a + b) - math.lgamma(b)
        stayed = np.log((b + repeats) / a) - power * np.log((alpha + age) / (alpha + span))
        return orders + left - power * np.log(alpha + span) + np.logaddexp(0, stayed)

    def probability_active(self, repeats: np.ndarray, span: np.ndarray, age: np.ndarray) -> np.ndarray:
        odds = np.log(self.leave / (self.stay + repeats)) + (self.shape + repeats) * np.log((self.rate + age) / (self.rate + span))
        return np.exp(-np.logaddexp(0, odds))

    def expected_orders(self, repeats: np.ndarray, span: np.ndarray, age: np.ndarray, days: float) -> np.ndarray:
        """Orders in the next ``days`` days."""
        r, alpha, b = self.shape, self.rate, self.stay
        a = self.leave if abs(self.leave - 1) > 1e-6 else 1 + 1e-6
        z, third = days / (alpha + age + days), a + b + repeats
        # The hypergeometric function 2F1(a + b - r, a - 1; a + b + repeats; z).
        total = term = np.ones(len(repeats))
        for n in range(2000):
            term = term * (a + b - r + n) * (a - 1 + n) / ((third + n) * (n + 1)) * z
            total = total + term
            if np.abs(term).max(initial=0) < 1e-12:
                break
        orders = third / (a - 1) * (1 - (1 - z) ** (a - 1) * total)
        return np.maximum(orders, 0) * self.probability_active(repeats, span, age)


def histories(invoices: DataFrame, until) -> DataFrame:
    """Repeat orders, days from the first to the last and days since the first, of customers who bought before ``until``."""
    day = F.to_date("invoice_date")
    earlier = invoices.where(day < until).groupBy("customer_id").agg(
        (F.count(F.lit(1)) - 1).alias("repeats"), F.min(day).alias("first"), F.max(day).alias("last")
    )
    return earlier.select("customer_id", "repeats", F.datediff("last", "first").alias("span"), F.datediff(until, "first").alias("age"))


def fit_attrition(known: DataFrame, steps: int = 60) -> AttritionModel:
    """The likeliest model for ``known`` histories (see ``histories``), by Newton's method on the parameters' logarithms."""
    spark = known.sparkSession
    counted = spark.read.parquet(save_table(known.groupBy(*HISTORY).count(), fresh_location(spark, "order-histories")))

    def likelihoods(points: np.ndarray) -> np.ndarray:
        def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(len(points))
            for batch in batches:
                *history, count = (column.to_numpy().astype(float) for column in batch.columns)
                totals += [count @ AttritionModel(*np.exp(point)).log_likelihood(*history) for point in points]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(points))), pa.array(totals)], ["point", "total"])

        sums = counted.select(*HISTORY, "count").mapInArrow(add, "point bigint, total double").groupBy("point").agg(F.sum("total").alias("total"))
        found = {r.point: r.total for r in sums.collect()}
        return np.nan_to_num(np.array([found.get(i, 0.0) for i in range(len(points))]), nan=-np.inf)

    now, h, unit = np.log([1.0, 100.0, 0.5, 2.0]), 0.02, np.eye(4)
    pairs = [(i, j) for i in range(4) for j in range(i)]
    for _ in range(steps):
        around = [now, *(now + h * unit), *(now - h * unit), *(now + h * (unit[i] + unit[j]) for i, j in pairs)]
        best, *values = likelihoods(np.array(around))
        up, down, both = np.array(values[:4]), np.array(values[4:8]), values[8:]
        slope, bend = (up - down) / (2 * h), np.diag((up + down - 2 * best) / h**2)
        for (i, j), value in zip(pairs, both):
            bend[i, j] = bend[j, i] = (value - up[i] - up[j] + best) / h**2
        # From a full Newton step to short steps uphill, whichever gains most.
        curves, axes = np.linalg.eigh(bend)
        size = np.abs(curves).max() + 1e-9
        moves = [axes @ ((axes.T @ slope) / (np.abs(curves) + damping * size)) for damping in (1e-6, 1e-3, 1e-2, 0.1, 1, 10)]
        tried = np.clip([now + np.clip(move, -2, 2) for move in moves], -12, 12)
        gains = likelihoods(tried)
        if gains.max() <= best + 1e-8 * abs(best):
            break
        now = tried[gains.argmax()]
    return AttritionModel(*np.exp(now).tolist())


def repeat_purchase_forecast(store: Store, as_of: DateLike = None, months: int = 6) -> DataFrame:
    """Each customer's chance of still being active and expected orders in the ``months`` months up to ``as_of``.

    Only invoices before those months are used; the others can check the forecast (see ``forecast_errors``).
    """
    invoices = distinct_invoices(store)
    end = invoices.select(anchor_date(store["invoice"], as_of).alias("end")).head(1)
    if not end:
        return invoices.select("customer_id", F.lit(0.0).alias("probability_active"), F.lit(0.0).alias("expected_orders"))
    until = F.add_months(F.lit(end[0].end), -months)
    known = histories(invoices, until)
    model = fit_attrition(known)
    days = known.sparkSession.range(1).select(F.datediff(F.lit(end[0].end), until) + 1).first()[0]

    @F.pandas_udf("probability_active double, expected_orders double")
    def forecast(repeats: pd.Series, span: pd.Series, age: pd.Series) -> pd.DataFrame:
        history = [column.to_numpy().astype(float) for column in (repeats, span, age)]
        return pd.DataFrame({"probability_active": model.probability_active(*history), "expected_orders": model.expected_orders(*history, days)})

    return known.withColumn("forecast", forecast(*HISTORY)).select("customer_id", "forecast.*")


def forecast_errors(store: Store, forecast: DataFrame, as_of: DateLike = None, months: int = 6) -> DataFrame:
    """One row: forecast and actual orders of the forecast months, and the mean absolute errors of the forecast and of the plain mean."""
    end = anchor_date(store["invoice"], as_of)
    day = F.to_date("invoice_date")
    later = distinct_invoices(store).where((day >= F.add_months(end, -months)) & (day <= end)).groupBy("customer_id").count()
    both = forecast.join(later, "customer_id", "left").select("expected_orders", F.coalesce("count", F.lit(0)).alias("actual"))
    mean = both.select(F.avg("actual")).scalar()
    return both.agg(
        F.count(F.lit(1)).alias("customers"), F.sum("expected_orders").alias("expected_orders"), F.sum("actual").alias("actual_orders"),
        F.avg(F.abs(F.col("expected_orders") - F.col("actual"))).alias("forecast_error"), F.avg(F.abs(F.col("actual") - mean)).alias("mean_error"),
    )


def run_repeat_purchase_forecast(spark: SparkSession, location: str) -> DataFrame:
    """Write the forecast and its errors as tables, replacing those of an earlier run; return the forecast."""
    store, target = load_store(spark, location), store_job_location(spark, "repeat_purchase_forecast", location)
    forecast = spark.read.parquet(save_table(repeat_purchase_forecast(store), f"{target}/forecast"))
    save_table(forecast_errors(store, forecast), f"{target}/errors")
    return forecast
