"""Purpose-built analyses without a fixed answer: accuracy bars, bounds and brute force."""

from __future__ import annotations

import itertools
import math
import os

import pytest
from pyspark.sql import functions as F
from storelens.plans import affinity, sketches
from storelens.sources.store import load_store
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def mid(spark):
    return load_store(spark, os.path.join(data_dir(), "sf0.01"))


def test_approximate_distinct_buyers_within_bounds(mid):
    approx = sketches.approx_distinct_buyers_by_month(mid)
    exact = mid["invoice"].groupBy("billing_country", F.trunc(F.to_date("invoice_date"), "month").alias("month")).agg(
        F.count_distinct("customer_id").alias("exact"))
    joined = approx.join(exact, [approx.billing_country.eqNullSafe(exact.billing_country), approx.month == exact.month], "full")
    for row in joined.select("approx_customers", "exact").collect():
        assert row.approx_customers is not None and row.exact is not None
        limit = 1 if row.exact < 20 else 0.05 * row.exact
        assert abs(row.approx_customers - row.exact) <= limit


def test_approximate_quantiles_within_rank_error(mid):
    got = {r.billing_country: r for r in sketches.approx_order_value_quantiles(mid).collect()}
    totals = {}
    for r in mid["invoice"].select("billing_country", "total").collect():
        totals.setdefault(r.billing_country, []).append(r.total)
    for country, values in totals.items():
        values.sort()
        n = len(values)
        assert got[country].orders == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[country][col]]
            assert ranks and min(abs(r - rank) for r in ranks) <= 0.01 * n + 1


def test_top_tracks_counts_are_exact(mid):
    got = sketches.approx_top_tracks(mid).collect()
    exact = dict((r.track_id, r["count"]) for r in mid["invoice_line"].groupBy("track_id").count().collect())
    kth = sorted(exact.values(), reverse=True)[19]
    assert len(got) == 20 and len({r.track_id for r in got}) == 20
    assert all(r.est_lines == exact[r.track_id] and exact[r.track_id] >= kth for r in got)


def test_frequent_genre_sets_match_brute_force(spark, small_dir):
    store = load_store(spark, small_dir)
    got = {tuple(r.genre_ids): (r.baskets, r.set_size) for r in affinity.frequent_genre_sets(store, 0.05).collect()}
    baskets = [frozenset(r.ids) for r in affinity.genre_baskets(store).groupBy("invoice_id").agg(
        F.collect_set("genre_id").alias("ids")).collect()]
    n = len(baskets)
    expected, level = {}, [frozenset([g]) for g in {g for b in baskets for g in b}]
    while level:
        frequent = []
        for cand in level:
            count = sum(1 for b in baskets if cand <= b)
            if count / n >= 0.05:
                expected[tuple(sorted(cand))] = (count, len(cand))
                frequent.append(cand)
        level = list({a | b for a, b in itertools.combinations(frequent, 2) if len(a | b) == len(a) + 1})
    assert got == expected
