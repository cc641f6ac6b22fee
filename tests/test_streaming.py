"""Streaming jobs: results after restarts equal the batch answer over all landed invoices."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from storelens.sources.merged import MergedTable
from storelens.sources.schema import SCHEMAS
from storelens.streaming import invoices
from tests.compare import assert_same, duck


def _land(spark, small_dir, landing, parts):
    """Land the sample invoices (a made-up arrival order: by id modulo ``parts``) as separate files."""
    raw = spark.read.parquet(os.path.join(small_dir, "invoice.parquet"))
    for k in parts:
        raw.filter(F.col("invoice_id") % 4 == k).coalesce(1).write.mode("append").parquet(landing)


def _two_runs(spark, small_dir, start, read):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, out = f"{root}/landing", f"{root}/out"
    _land(spark, small_dir, landing, [0, 1])
    invoices.run_until_idle(start(invoices.invoice_stream(spark, landing, 1), out))
    _land(spark, small_dir, landing, [2, 3, 0])  # the last file redelivers earlier invoices
    invoices.run_until_idle(start(invoices.invoice_stream(spark, landing, 1), out))
    return read(spark, out)


def test_dedupe_survives_restart(spark, small_dir):
    got = _two_runs(spark, small_dir,
                    lambda s, out: invoices.dedupe_invoices(s, f"{out}/table", f"{out}/ck"),
                    lambda sp, out: invoices.read_clean_invoices(sp, f"{out}/table"))
    assert_same(got, duck(small_dir), invoices.CLEAN_INVOICES_SQL)


def test_customer_activity_survives_restart(spark, small_dir):
    got = _two_runs(spark, small_dir, lambda s, out: invoices.customer_activity(s, out, f"{out}/ck"),
                    invoices.read_customer_activity)
    assert_same(got, duck(small_dir), invoices.CUSTOMER_ACTIVITY_SQL)


def test_revenue_by_country_day_survives_restart(spark, small_dir):
    got = _two_runs(spark, small_dir, lambda s, out: invoices.revenue_by_country_day(s, out, f"{out}/ck"),
                    invoices.read_revenue_by_country_day)
    assert_same(got, duck(small_dir), invoices.REVENUE_BY_COUNTRY_DAY_SQL)


def test_reactivations_follow_event_time(spark, small_dir):
    got = _two_runs(spark, small_dir, lambda s, out: invoices.reactivations(s, out, f"{out}/ck"),
                    invoices.read_reactivations)
    assert_same(got, duck(small_dir), invoices.REACTIVATIONS_SQL)


def test_silence_alerts_survive_restart(spark, small_dir):
    got = _two_runs(spark, small_dir, lambda s, out: invoices.silence_alerts(s, out, f"{out}/ck"), invoices.read_silence_alerts)
    assert_same(got, duck(small_dir), invoices.SILENCE_ALERTS_SQL)


def _arrivals(spark, start, read, arrivals: list[list[tuple[int, int, str]]]) -> list[list[tuple]]:
    """The table after each file of made-up invoices (id, customer, date) has arrived; the stream stops in between."""
    root, seen = tempfile.mkdtemp(prefix="run-", dir="/tmp"), []
    for rows in arrivals:
        full = [(i, c, dt.datetime.fromisoformat(day), None, None, None, "USA", None, 1) for i, c, day in rows]
        values = [(*row[:-1], Decimal(row[-1])) for row in full]
        spark.createDataFrame(values, SCHEMAS["invoice"]).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        invoices.run_until_idle(start(invoices.invoice_stream(spark, f"{root}/landing"), f"{root}/out", f"{root}/ck"))
        seen.append(sorted(tuple(r) for r in read(spark, f"{root}/out").collect()))
    return seen


def test_late_purchase_withdraws_a_reactivation(spark):
    first, late = _arrivals(spark, invoices.reactivations, invoices.read_reactivations, [
        [(1, 7, "2020-01-01"), (2, 7, "2020-06-01")], [(3, 7, "2020-03-15")],
    ])
    assert [r[1] for r in first] == [2] and late == []


def test_alerts_follow_the_clock_and_late_purchases(spark):
    day = dt.date.fromisoformat
    states = _arrivals(spark, invoices.silence_alerts, invoices.read_silence_alerts, [
        [(1, 7, "2020-01-31")],
        [(2, 8, "2020-05-01")],  # nothing new from customer 7, but the months pass
        [(3, 7, "2020-03-15")],  # arrives late
        [(4, 8, "2020-09-01"), (5, 7, "2020-08-31")],
    ])
    assert states == [
        [], [(7, day("2020-05-01"), day("2020-01-31"), None)], [],
        [(7, day("2020-06-16"), day("2020-03-15"), day("2020-08-31")), (8, day("2020-08-02"), day("2020-05-01"), day("2020-09-01"))],
    ]


def test_merged_table_reads_and_rewrites_touched_buckets_only(spark):
    table = MergedTable(tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/merged", "key", buckets=4)
    rows = lambda keys, value: spark.createDataFrame([(k, value) for k in keys], "key int, value string")
    content = lambda: {r.key: r.value for r in table.read(spark).collect()}
    table.merge(rows([], "a"), ["key"], 0)
    assert content() == {}
    table.merge(rows(range(20), "a"), ["key"], 1)
    for _ in range(2):  # a repeated batch changes nothing
        table.merge(rows([3], "b"), ["key"], 2)
        assert content() == {k: "b" if k == 3 else "a" for k in range(20)}
    bucket = {r.key for r in table.touched(rows([3], "b")).collect()}
    assert 3 in bucket and len(bucket) < 20
    table.merge(rows([], "b"), ["key"], 3, replaced=rows(bucket, ""))
    assert content().keys() == set(range(20)) - bucket
