"""Sign-ups and payments, worked out by hand on a small store.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from storelens.plans import accounts, payments
from storelens.sources.schema import SCHEMAS
from storelens.sources.store import store_from_frames
from tests.golden_store import golden_store


@pytest.fixture
def store(spark):
    day = dt.datetime.fromisoformat
    signups = [
        (1, day("2018-12-31 18:00:00"), "ads", dt.date(1980, 12, 31), "f"),
        (2, day("2019-04-01 00:00:00"), "ads", dt.date(1980, 12, 30), "f"),  # bought first on the day before
        (3, day("2019-04-30 00:00:00"), None, dt.date(2021, 1, 1), None),
        (6, day("2019-04-02 00:00:00"), "ads", None, "m"),
    ]
    paid = [
        (1, 1, day("2018-12-31"), "card", D("4.00")),
        (2, 2, day("2019-01-01"), " Wallet", D("4.00")),
        (2, 2, day("2019-01-01"), " Wallet", D("4.00")),
        (3, 7, day("2019-03-31"), "card", D("1.00")),
        (4, 7, day("2019-04-02"), "card", D("-1.00")),
        (5, 8, day("2020-10-01"), None, D("-0.51")),
        (6, 9, day("2020-07-01"), "card", D("-5.00")),
        (7, 9, day("2020-07-02"), "card", D("-5.00")),
        (8, 99, day("2020-07-02"), "card", D("3.00")),
    ]
    frames = {"signup": spark.createDataFrame(signups, SCHEMAS["signup"]), "payment": spark.createDataFrame(paid, SCHEMAS["payment"])}
    return store_from_frames({**golden_store(spark), **frames})


def test_ages_turn_on_the_birthday_and_everybody_is_counted(store):
    rows = {tuple(r[:3]): tuple(r[3:]) for r in accounts.customer_demographics(store).collect()}
    assert rows == {
        # Latest invoice: 2020-12-30, the 40th birthday of customer 2 and the day before that of customer 1.
        ("USA", "f", 30): (1, 1, 0, D("0.00"), D("23.00")),
        ("USA", "f", 40): (1, 1, 0, D("0.00"), D("2.01")),
        ("USA", None, None): (1, 1, 0, D("0.00"), D("7.00")),  # bought exactly six months before
        ("France", None, None): (2, 2, 2, D("100.00"), D("4.00")),
        ("Chile", "m", None): (1, 0, 0, None, D("0.00")),
    }


def test_only_orders_since_the_sign_up_count(store):
    rows = {tuple(r[:2]): tuple(r[2:]) for r in accounts.signup_conversion(store).collect()}
    assert rows == {
        (dt.date(2018, 12, 1), "ads"): (1, 1, D("100.00"), D("0.00"), D("23.00")),
        (dt.date(2019, 4, 1), "ads"): (2, 1, D("50.00"), D("548.00"), D("1.01")),
        (dt.date(2019, 4, 1), None): (1, 1, D("100.00"), D("427.00"), D("7.00")),
    }


def test_a_tied_preference_goes_to_the_first_name(store):
    rows = [tuple(r) for r in payments.payment_preferences(store).collect()]
    # Customer 1 paid once by card and once by wallet, the same amount.
    assert rows == [("USA", "card", 2, D("100.00"), D("5.00"))]


def test_refunds_are_capped_and_returned_orders_are_no_purchases(spark, store, tmp_path):
    location = str(tmp_path / "net")
    for _ in range(2):  # a second run replaces the tables
        rows = {r["customer_id"]: tuple(r)[1:] for r in payments.net_customer_value(store, location).collect()}
    day = dt.date(2020, 9, 30)
    assert rows[2] == (1, 1, D("2.01"), D("1.51"), D("0.50"), day, day, "Active customer")
    assert rows[3] == (0, 1, D("7.00"), D("7.00"), D("0.00"), None, None, None)
    assert rows[4][-1] == "churned customer"
    read = lambda name: spark.read.parquet(f"{location}/{name}").collect()
    assert len(read("net_invoices")) == 11
    assert [r["payment_id"] for r in read("unknown_invoice_payments")] == [8]
    assert [(r["invoice_id"], r["excess"]) for r in read("excess_refunds")] == [(9, D("3.00"))]
