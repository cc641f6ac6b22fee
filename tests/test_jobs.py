"""Jobs that write tables: reruns, restarts and round trips."""

from __future__ import annotations

import os
import tempfile

from storelens.plans import review
from storelens.sources.sinks import export_report
from tests.golden_store import golden_store


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_store_review_exports_every_report_with_its_rows(spark):
    store = golden_store(spark)
    rows = {r.report: r.rows for r in review.store_report_export(store, _fresh() + "/review").collect()}
    assert rows.keys() == review.REPORTS.keys() and len(rows) == 30
    assert rows["inactive_customers"] == 3 and rows["latest_sale_date"] == 1


def test_review_joins_sales_once_for_all_reports(spark, monkeypatch):
    given = []
    seen = lambda store: given.append(store) or store["genre"]
    monkeypatch.setattr(review, "REPORTS", {"first": (seen, ""), "second": (seen, "")})
    review.store_report_export(golden_store(spark), _fresh() + "/review")
    assert given[0] is given[1] and {"kept_sales", "kept_items"} <= set(given[0])


def test_workbook_rows_are_in_report_order_and_match_the_files(spark):
    target = _fresh() + "/workbook"
    rows = review.review_workbook(golden_store(spark), target).orderBy("report", "position").collect()
    book = {name: [r.cells for r in rows if r.report == name] for name in review.REPORTS}
    assert book["latest_sale_date"] == [["2020-12-30 00:00:00.000000"]]
    assert book["customers_by_country"] == [["USA", "3"], ["France", "2"], ["Chile", "1"]]
    assert [r.position for r in rows if r.report == "customer_lifetime_value"] == [1, 2, 3, 4, 5]
    assert [cells[0] for cells in book["customer_lifetime_value"]] == ["1", "2", "3", "4", "5"]
    written = spark.read.option("header", True).csv(f"{target}/customers_by_country").collect()
    assert [list(r) for r in written] == book["customers_by_country"]


def test_export_round_trips_awkward_text(spark):
    # Made-up report values with separators, quotes, line breaks, spaces and NULLs.
    rows = [("a,b", "say \"hi\"", "1.50"), ("line\nbreak", " padded ", None), (None, "", "0.00")]
    df = spark.createDataFrame(rows, "x string, y string, z string")
    back = export_report(df, _fresh() + "/report")
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_export_refuses_existing_folder(spark):
    folder = _fresh()
    df = spark.createDataFrame([("1",)], "x string")
    try:
        export_report(df, folder)
    except FileExistsError:
        return
    raise AssertionError("an existing folder was written to")
