"""Operators against brute-force versions on small frames built in the tests."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest

from storelens.operators.pairs import basket_pair_counts, line_pair_counts
from storelens.operators.sequence import previous_event
from storelens.operators.topk import first_ranked, top_ranked
from pyspark.sql import functions as F


def _pairs_brute(rows):
    out = Counter()
    by_basket = {}
    for basket, item in rows:
        by_basket.setdefault(basket, []).append(item)
    for items in by_basket.values():
        for a, b in itertools.permutations(items, 2):
            if a is not None and b is not None and a < b:
                out[(a, b)] += 1
    return out


def test_line_and_basket_pairs_match_self_join(spark):
    rng = random.Random(3)
    # Made-up baskets with repeated items, a NULL item and one oversized basket.
    rows = [(rng.randint(1, 30), rng.choice(["Rock", "Jazz", "metal", "Pop", None])) for _ in range(300)]
    rows += [(99, "Rock")] * 20 + [(99, "Jazz")] * 7
    df = spark.createDataFrame(rows, "basket long, item string")
    got = {(r.a, r.b): r.n for r in line_pair_counts(df, "basket", "item", "a", "b", "n").collect()}
    assert got == dict(_pairs_brute(rows))
    distinct = list(set(rows))
    got_b = {(r.a, r.b): r.n for r in basket_pair_counts(df, "basket", "item", "a", "b", "n").collect()}
    assert got_b == dict(_pairs_brute(distinct))


def test_first_ranked_equals_rank_one(spark):
    rng = random.Random(5)
    rows = [(rng.randint(1, 5), i, rng.randint(1, 3), rng.randint(1, 3)) for i in range(200)]
    df = spark.createDataFrame(rows, "g long, id long, a long, b long")
    got = sorted(r.id for r in first_ranked(df, ["g"], ["a", "b"]).collect())
    best = {}
    for g, _, a, b in rows:
        best[g] = max(best.get(g, (a, b)), (a, b))
    assert got == sorted(i for g, i, a, b in rows if (a, b) == best[g])
    ranked = top_ranked(df, ["g"], [F.col("a").desc()], 1, "r")
    assert sorted(r.id for r in ranked.collect()) == sorted(
        i for g, i, a, b in rows if a == max(x[2] for x in rows if x[0] == g))


@pytest.mark.parametrize("bucket", ["month", "year"])
def test_previous_event_equals_plain_lag(spark, bucket):
    import datetime as dt

    rng = random.Random(11)
    base = dt.datetime(2019, 1, 1)
    rows = [(rng.randint(1, 4), i, base + dt.timedelta(days=rng.randint(0, 900), hours=rng.choice([0, 12])))
            for i in range(250)]
    rows += [(1, 1000 + k, base) for k in range(3)]  # equal timestamps, ordered by id
    df = spark.createDataFrame(rows, "k long, id long, ts timestamp_ntz")
    got = {r.id: (r.prev_ts, r.prev_tie) for r in previous_event(df, "k", "ts", "id", bucket).collect()}
    expected = {}
    for key in {r[0] for r in rows}:
        seq = sorted((ts, i) for k, i, ts in rows if k == key)
        prev = (None, None)
        for ts, i in seq:
            expected[i] = prev
            prev = (ts, i)
    assert got == expected
