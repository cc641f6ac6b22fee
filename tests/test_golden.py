"""Analyses on the hand-built store, against results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from storelens.plans import affinity, campaigns, geography, products, retention
from tests.golden_store import INVOICES, TRACKS, golden_store


@pytest.fixture(scope="module")
def store(spark):
    return golden_store(spark)


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_top_tracks_fanned_out_and_line_revenue(store):
    got = rows(products.top_tracks(store), "track_name", "total_revenue", "total_purchases")
    assert got == [("Blue", D("15.00"), 3), ("Intro", D("13.00"), 4), ("Forge", D("11.00"), 2), ("Anthem", D("9.01"), 3)]
    line = rows(products.top_tracks_line_revenue(store), "track_name", "total_revenue")
    assert line == [("Blue", D("8.00")), ("Forge", D("8.00")), ("Intro", D("7.00")), ("Anthem", D("6.01"))]


def test_genre_share_rank_and_abroad(store):
    share = dict(rows(products.genre_sales_share(store), "genre_name", "percentage_sales"))
    assert share == {"Rock": D("44.85"), "Jazz": D("27.58"), "metal": D("27.58")}
    ranks = sorted(rows(products.genre_ranking(store), "genre_name", "total_sales", "genre_rank"))
    assert ranks == [("Jazz", D("8.00"), 2), ("Rock", D("13.01"), 1), ("metal", D("8.00"), 2)]
    abroad = rows(products.top_genres_abroad(store), "genre_name", "total_sales")
    assert abroad == [("metal", D("3.00")), ("Jazz", D("2.00")), ("Rock", D("2.00"))]


def test_ranked_genres_and_artist_genres(store):
    # Line revenue in the USA by hand: Rock 13.01, Jazz 8.00, metal 8.00.
    assert rows(products.top_genres_ranked(store), "genre_name", "total_sales", "genre_rank") == [
        ("Rock", D("13.01"), 1), ("Jazz", D("8.00"), 2), ("metal", D("8.00"), 2)]
    assert rows(products.top_artist_genres(store), "artist_name", "genre_name", "total_revenue") == [
        ("Alpha", "Rock", D("13.01")), ("Beta", "Jazz", D("8.00")), ("Beta", "metal", D("8.00"))]


def test_albums_and_artists(store):
    assert rows(products.top_albums(store), "album_title", "genre_name", "total_sales") == [
        ("First", "Rock", D("12.01")), ("Third", "Jazz", D("8.00")), ("Third", "metal", D("8.00")),
        ("Second", "Rock", D("1.00")),
    ]
    assert rows(products.top_artists(store), "artist_name", "total_revenue") == [("Beta", D("26.00")), ("Alpha", D("22.01"))]
    assert rows(products.top_artists(store, revenue="line"), "artist_name", "total_revenue") == [
        ("Beta", D("16.00")), ("Alpha", D("13.01"))]
    assert rows(products.top_album_titles(store), "album_title", "total_revenue") == [
        ("Third", D("26.00")), ("First", D("18.01")), ("Second", D("4.00"))]


def test_churn_rate_both_definitions(store):
    got = retention.churn_rate(store).collect()[0]
    assert (got.total_customers, got.total_churned_customers, got.customer_churn_rate) == (5, 3, D("60.00"))
    fixed = retention.churn_rate_buyers_only(store).collect()[0]
    assert (fixed.total_customers, fixed.total_churned_customers, fixed.customer_churn_rate) == (5, 2, D("40.00"))


def test_inactive_customers_boundary_is_recent(store):
    assert sorted(r.customer_id for r in retention.inactive_customers(store).collect()) == [3, 4, 5]


def test_regional_churn(store):
    got = {r.country: r for r in retention.regional_churn(store).collect()}
    assert {k: v.churn_percentage for k, v in got.items()} == {"Canada": D("0.00"), "France": D("100.00"), "USA": D("33.33")}
    assert got["USA"].avg_order_amount == D("3.626250")


def test_customer_risk_and_dormant(store):
    got = sorted(rows(retention.customer_risk(store), "customer_id", "country", "customer_status"))
    assert got == [(1, "Canada", "High Risk"), (1, "USA", "Low Risk"), (2, "USA", "High Risk"), (3, "USA", "High Risk")]
    dormant = sorted(rows(retention.customer_risk_with_dormant(store), "customer_id", "country", "customer_status"))
    assert dormant == sorted(got + [(4, "France", "High Risk"), (5, "France", "High Risk")])


def test_lifetime_value(store):
    got = sorted(rows(retention.customer_lifetime_value(store), "customer_id", "tenure", "customer_category"))
    assert [g[1] for g in got] == [730, 549, 0, 0, 0]
    assert [g[0] for g in got if g[2] == "churned customer"] == [4, 5]


def test_campaigns(store):
    impact = dict((r.period, (r.total_orders, r.total_revenue)) for r in campaigns.campaign_impact(store).collect())
    assert impact == {"Before Campaign": (1, D("4.00")), "After Campaign": (10, D("32.01"))}
    assert campaigns.campaign_retention(store).collect()[0].retained_customers == 2


def test_campaign_retention_compares_timestamps(spark):
    extra = INVOICES + [(12, 4, "2019-06-01", "France", "1.00", [(1, "1.00", 1)])]
    assert campaigns.campaign_retention(golden_store(spark, invoices=extra)).collect()[0].retained_customers == 2


def test_country_spend_profile(store):
    got = sorted(rows(geography.country_spend_profile(store), "country", "avg_tracks_per_customer",
                      "avg_amount_spent_per_customer"))
    assert got == [("Canada", D("1.00"), D("3.00")), ("France", D("1.00"), D("2.00")), ("USA", D("2.67"), D("9.67"))]
    units = sorted(rows(geography.country_spend_profile_units(store), "country", "avg_tracks_per_customer"))
    assert units == [("Canada", D("1.00")), ("France", D("1.50")), ("USA", D("6.33"))]
    assert rows(geography.top_countries(store), "billing_country", "revenue") == [
        ("USA", D("29.01")), ("France", D("4.00")), ("Canada", D("3.00"))]


def test_affinity_counts(store):
    assert rows(affinity.genre_affinity(store), "genre_1", "genre_2", "genre_frequent_purchases") == [
        ("Jazz", "Rock", 2), ("Jazz", "metal", 1), ("Rock", "metal", 1)]
    assert rows(affinity.genre_affinity(store, count="baskets"), "genre_frequent_purchases") == [(1,), (1,), (1,)]
    assert rows(affinity.artist_affinity(store), "artist_1", "artist_2", "artist_frequent_purchases") == [("Alpha", "Beta", 3)]
    assert rows(affinity.album_affinity(store), "album_1", "album_2", "album_frequent_purchases") == [
        ("First", "Third", 2), ("Second", "Third", 1)]


def test_sales_trend_by_year(store):
    got = sorted(rows(campaigns.sales_trend(store, "year"), "period_start", "revenue"))
    assert got == [(dt.date(2018, 1, 1), D("4.00")), (dt.date(2019, 1, 1), D("13.00")), (dt.date(2020, 1, 1), D("19.01"))]


def test_missing_genre_lowers_share_but_not_artists(spark, store):
    tracks = [t if t[0] != 5 else (5, "Forge", 3, None, "x") for t in TRACKS]
    changed = golden_store(spark, tracks=tracks)
    total = sum(r.percentage_sales for r in products.genre_sales_share(changed).collect())
    assert total < 100
    assert rows(products.top_artists(changed), "artist_name", "total_revenue") == rows(
        products.top_artists(store), "artist_name", "total_revenue")


def test_empty_invoices_do_not_raise(spark):
    empty = golden_store(spark, invoices=[])
    got = retention.churn_rate(empty).collect()[0]
    assert (got.total_customers, got.total_churned_customers, got.customer_churn_rate) == (0, 6, None)
    assert retention.latest_sale_date(empty).collect()[0].latest_sales_date is None
