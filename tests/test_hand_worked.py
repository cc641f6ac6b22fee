"""More results worked out by hand on the tiny store: churn over time, campaigns, baskets and profiles."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from storelens.plans import affinity, campaigns, churn, products, retention
from tests.golden_store import golden_store

D, day = Decimal, dt.date.fromisoformat


@pytest.fixture(scope="module")
def store(spark):
    return golden_store(spark)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_status_changes_on_the_day_after_six_months(store):
    got = rows(churn.customer_status_history(store).where("customer_id IN (3, 5)"))
    # June has no 31st, so the purchase of 30 December lasts until 30 June.
    assert got == [
        (3, day("2020-06-30"), day("2020-12-30"), "Active customer"),
        (5, day("2019-12-30"), day("2020-06-30"), "Active customer"),
        (5, day("2020-07-01"), day("2020-12-30"), "churned customer"),
    ]


def test_watchlist_names_customers_silent_beyond_their_usual_gap(store):
    assert rows(churn.early_churn_watchlist(store)) == []
    assert rows(churn.early_churn_watchlist(store, as_of="2019-06-01")) == [(1, 2, D("8.00"), day("2019-01-01"), 151, D("1.00"))]


def test_churn_drivers_compare_each_trait_with_all_buyers(store):
    got = {(r.trait, r.value): (r.customers, r.churned, r.churn_rate, r.relative_risk) for r in churn.churn_drivers(store).collect()}
    assert got["country", "France"] == (2, 2, D("100.00"), 2.5)
    assert got["country", "USA"] == (3, 0, D("0.00"), 0.0)
    assert got["first_year", "2019"][:3] == (3, 2, D("66.67"))
    for trait in churn.TRAITS:
        assert [sum(v[i] for k, v in got.items() if k[0] == trait) for i in (0, 1)] == [5, 2]


def test_discounted_first_orders(store):
    assert rows(campaigns.discount_impact(store)) == [("Full price", 5, 2, D("40.00"), 11, D("36.01"), D("7.20"))]
    dearer = store.replace(track=store["track"].withColumn("unit_price", F.when(F.col("track_id") == 5, D("5.01")).otherwise(F.col("unit_price"))))
    # Track 5 is in the first order of customer 3 only; customer 1 bought it later.
    assert rows(campaigns.discount_impact(dearer)) == [
        ("Discount", 1, 0, D("0.00"), 1, D("7.00"), D("7.00")), ("Full price", 4, 2, D("50.00"), 10, D("29.01"), D("7.25")),
    ]


def test_albums_bought_together_suggest_each_other(store):
    assert rows(affinity.also_bought_albums(store)) == [
        (1, "First", 1, 3, "Third", 1), (2, "Second", 1, 3, "Third", 1), (3, "Third", 1, 1, "First", 1), (3, "Third", 2, 2, "Second", 1),
    ]


def test_markets_are_compared_with_home(store):
    assert rows(products.market_genre_contrast(store)) == sorted([
        ("Canada", "Jazz", D("0.00"), D("27.58"), D("-27.58")), ("Canada", "Rock", D("0.00"), D("44.85"), D("-44.85")),
        ("Canada", "metal", D("100.00"), D("27.58"), D("72.42")), ("France", "Jazz", D("50.00"), D("27.58"), D("22.42")),
        ("France", "Rock", D("50.00"), D("44.85"), D("5.15")), ("France", "metal", D("0.00"), D("27.58"), D("-27.58")),
    ], key=repr)


def test_a_market_without_home_sales_has_no_home_share(store):
    got = products.market_genre_contrast(store, home="Atlantis").where("billing_country = 'Canada'")
    assert rows(got) == [("Canada", "metal", D("100.00"), None, None)]


def test_new_customers_per_month(store):
    assert campaigns.campaign_acquisition(store).orderBy("month").collect() == [
        (day("2018-12-01"), "Before Campaign", 1, D("4.00")), (day("2019-03-01"), "After Campaign", 2, D("3.00")),
        (day("2019-12-01"), "After Campaign", 1, D("2.00")), (day("2020-06-01"), "After Campaign", 1, D("7.00")),
    ]


def test_genre_rules(store):
    got = {(r.antecedent, r.consequent): r for r in affinity.genre_pair_lift(store, min_baskets=1).collect()}
    rule = got["Jazz", "metal"]
    assert (rule.together, rule.support, rule.confidence) == (1, pytest.approx(1 / 11), 0.25) and rule.lift == pytest.approx(11 / 12)


def test_valuable_churned_customers(store):
    assert rows(retention.high_value_churned(store)) == []
    assert {r.customer_id for r in retention.high_value_churned(store, min_spend=2).collect()} == {4, 5}
