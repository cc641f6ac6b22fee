"""Support-representative figures and monthly ARPU on small hand-built tables.

All names and values are made up for the tests.  The rows include a redelivered
invoice copy, a customer with no support representative, a representative id with no
employee row, a customer who never bought and an invoice of an unknown customer.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from storelens.plans import campaigns, staff
from storelens.sources.schema import SCHEMAS
from storelens.sources.store import store_from_frames


def _customer(cid, rep):
    return (cid, f"F{cid}", f"L{cid}", None, None, "Town", None, "Land", None, None, None, None, rep)


def _invoice(iid, cid, when, total):
    return (iid, cid, dt.datetime.fromisoformat(when), None, "Town", None, "Land", None, D(total))


@pytest.fixture(scope="module")
def store(spark):
    customers = [_customer(1, 3), _customer(2, 3), _customer(3, 4), _customer(4, None), _customer(5, 9)]
    invoices = [
        _invoice(1, 1, "2020-01-05 10:00:00", "3.00"),
        _invoice(1, 1, "2020-01-05 10:00:00", "3.00"),  # redelivered copy
        _invoice(2, 1, "2020-01-20 00:00:00", "1.00"),
        _invoice(3, 3, "2020-01-31 23:59:59", "2.00"),
        _invoice(4, 4, "2020-02-01 00:00:00", "5.00"),
        _invoice(5, 5, "2020-02-10 08:00:00", "0.99"),
        _invoice(6, 99, "2020-02-11 08:00:00", "4.00"),  # customer not in the customer table
    ]
    employees = [
        (3, "Agent", "Ann", "Sales Support Agent", None, None, None, None, None, None, None, None),
        (4, "Agent", "Ben", None, None, None, None, None, None, None, None, None),
    ]
    frames = {
        "store_customer": spark.createDataFrame(customers, SCHEMAS["store_customer"]),
        "invoice": spark.createDataFrame(invoices, SCHEMAS["invoice"]),
        "invoice_line": spark.createDataFrame([], SCHEMAS["invoice_line"]),
        "track": spark.createDataFrame([], SCHEMAS["track"]),
        "album": spark.createDataFrame([], SCHEMAS["album"]),
        "artist": spark.createDataFrame([], SCHEMAS["artist"]),
        "employee": spark.createDataFrame(employees, SCHEMAS["employee"]),
    }
    return store_from_frames(frames)


def test_support_rep_performance(store):
    got = sorted(
        (tuple(r) for r in staff.support_rep_performance(store).collect()),
        key=lambda r: (r[0] is None, r[0] or 0),
    )
    assert got == [
        (3, "Ann Agent", "Sales Support Agent", 2, 1, 2, D("4.00"), D("2.00")),
        (4, "Ben Agent", None, 1, 1, 1, D("2.00"), D("2.00")),
        (9, None, None, 1, 1, 1, D("0.99"), D("0.99")),
        (None, None, None, 1, 1, 1, D("5.00"), D("5.00")),
    ]


def test_support_rep_performance_without_employee_table(store):
    bare = store_from_frames({k: v for k, v in store.items() if k != "employee"})
    got = {r["employee_id"]: (r["rep_name"], r["customers"]) for r in staff.support_rep_performance(bare).collect()}
    assert got == {3: (None, 2), 4: (None, 1), 9: (None, 1), None: (None, 1)}


def test_monthly_arpu_drops_copies_and_rounds_half_up(store):
    got = [tuple(r) for r in campaigns.monthly_arpu(store).orderBy("period_start").collect()]
    assert got == [
        (dt.date(2020, 1, 1), D("6.00"), 3, 2, D("3.00")),
        (dt.date(2020, 2, 1), D("9.99"), 3, 3, D("3.33")),
    ]
