"""Forecasts, sequences, duplicates, summaries, campaign effects and running totals on small made-up stores."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from collections import Counter, defaultdict
from decimal import Decimal

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from storelens.operators.asof import asof_totals
from storelens.operators.components import connected
from storelens.plans import anomalies, campaigns, forecast, identity, sequences, summaries
from storelens.sources.schema import SCHEMAS
from storelens.sources.store import load_store
from tests.golden_store import golden_store


def made_up_sales(seed: int, customers: int, orders: int, tracks: int = 5) -> list[tuple]:
    rng, start = random.Random(seed), dt.datetime(2018, 1, 1)
    return [
        (i, rng.randrange(customers), str(start + dt.timedelta(hours=rng.randrange(20_000) // 7 * 7)), rng.choice(["USA", "France"]), "1.00",
         [(rng.randrange(1, tracks + 2), "1.00", 1) for _ in range(rng.randrange(0, 4))])
        for i in range(orders)
    ]


def test_running_totals_split_a_customer_and_match_brute_force(spark):
    rng = random.Random(1)
    at = lambda: dt.datetime(2020, 1, 31) + dt.timedelta(days=rng.randrange(120))
    events = [(rng.choice([1, 1, 1, 2]), at(), Decimal(rng.randrange(100))) for _ in range(300)]
    probes = [(i, rng.choice([1, 2, 3]), at()) for i in range(100)]
    frames = spark.createDataFrame(probes, "i int, key int, t timestamp_ntz"), "t", spark.createDataFrame(events, "key int, t timestamp_ntz, v decimal(5,0)"), "t", "key"
    for inclusive in (False, True):
        got = asof_totals(*frames, "n", ("v", "total"), "last", inclusive).collect()
        assert len(got) == len(probes)
        for r in got:
            earlier = [(t, v) for k, t, v in events if k == r.key and (t < r.t or inclusive and t == r.t)]
            assert (r.n, r.total, r.last) == (len(earlier), sum(v for _, v in earlier), max((t for t, _ in earlier), default=None))


def test_forecast_recovers_the_buyers_it_was_made_from(spark):
    rng, true = np.random.default_rng(0), (0.8, 60.0, 0.7, 3.0)
    known, later = [], {}
    for i in range(8000):
        rate, leave, age = rng.gamma(true[0], 1 / true[1]), rng.beta(*true[2:]), int(rng.integers(100, 1000))
        now, times = 0.0, []
        while rng.random() > leave:
            now += rng.exponential(1 / rate)
            times.append(now)
            if now > age + 180:
                break
        past = [t for t in times if t < age]
        known.append((i, len(past), int(past[-1]) if past else 0, age))
        later[i] = sum(age <= t < age + 180 for t in times)
    model = forecast.fit_attrition(spark.createDataFrame(known, "customer_id bigint, repeats bigint, span int, age int"))
    assert model.shape / model.rate == pytest.approx(true[0] / true[1], rel=0.1)
    assert model.leave / (model.leave + model.stay) == pytest.approx(0.7 / 3.7, rel=0.15)
    history = np.array(known, float).T[1:]
    expected = model.expected_orders(*history, 180)
    actual = np.array([later[i] for i, *_ in known])
    assert expected.sum() == pytest.approx(actual.sum(), rel=0.08)
    assert np.abs(expected - actual).mean() < 0.8 * np.abs(actual - actual.mean()).mean()
    silent = model.probability_active(np.full(50, 3.0), np.full(50, 90.0), np.arange(90.0, 590.0, 10))
    assert (np.diff(silent) <= 0).all() and 0 <= silent.min() and silent.max() <= 1


def test_forecast_uses_earlier_invoices_only(spark, small_dir):
    store = load_store(spark, small_dir)
    whole = forecast.repeat_purchase_forecast(store)
    errors = forecast.forecast_errors(store, whole).first()
    assert errors.customers == whole.count() and errors.forecast_error < 0.8 * errors.mean_error
    cut = store.replace(invoice=store["invoice"].where("invoice_date < '2020-06-30' OR invoice_date >= '2020-12-30'"))
    assert sorted(forecast.repeat_purchase_forecast(cut).collect()) == sorted(whole.collect())


@pytest.mark.parametrize("min_support", [0.3, 0.05])
def test_genre_sequences_match_brute_force(spark, min_support):
    rows = made_up_sales(4, 25, 160)
    store = golden_store(spark, invoices=rows)
    genre_of = {1: 1, 2: 1, 3: 1, 4: 2, 5: 3}
    history = defaultdict(list)
    for i, customer, when, _, _, lines in sorted(rows, key=lambda r: (dt.datetime.fromisoformat(r[2]), r[0])):
        if basket := {genre_of[t] for t, *_ in lines if t in genre_of}:
            history[customer].append(basket)
    buyers, want, level = len({r[1] for r in rows}), {}, {(): {c: 0 for c in history}}
    while level:
        longer = defaultdict(dict)
        for path, ends in level.items():
            for customer, end in ends.items():
                for genre in (1, 2, 3):
                    place = next((k for k in range(end, len(history[customer])) if genre in history[customer][k]), None)
                    if place is not None:
                        longer[*path, genre][customer] = place + 1
        level = {path: ends for path, ends in longer.items() if len(ends) >= min_support * buyers}
        want |= {path: len(ends) for path, ends in level.items()}
    got = sequences.frequent_genre_sequences(store, min_support).collect()
    assert {tuple(r.genre_ids): r.customers for r in got} == want and len(got) == len(want)
    titles = {1: "Rock", 2: "Jazz", 3: "metal"}
    for r in got:
        assert r.genre_names == [titles[g] for g in r.genre_ids] and r.support == r.customers / buyers
        assert r.next_rate == pytest.approx(r.customers / want.get(tuple(r.genre_ids[:-1]), buyers))


def test_no_sequences_without_sales(spark):
    store = golden_store(spark)
    empty = store.replace(invoice=store["invoice"].limit(0))
    assert sequences.frequent_genre_sequences(empty).count() == 0


def test_chains_of_links_share_the_smallest_node(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(5, 60), (100, 101), (101, 101), (200, 200)]
    got = {r.node: r.root for r in connected(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {i: 5 for i in [5, *range(10, 61)]} | {100: 100, 101: 100}


def test_people_entered_twice_are_found_despite_typing_errors(spark):
    # Made-up people.
    rows = [
        (1, "Anna", "Miller", "Graz", "Austria", None), (2, " anna", "MILER ", "graz", "AUSTRIA", "a@x.org"), (3, "Hanna", "Miler", "Graz", "Austria", None),
        (4, "Anna", "Miller", "Linz", "Austria", None), (5, "Bert", "Long", "Linz", "Austria", "A@x.org "), (6, "Bo", None, "Linz", "Austria", ""),
        (7, "Bo", None, "Linz", "Austria", " "), (8, "C", "D", "Linz", None, None), (9, "C", "D", "Linz", None, None), (10, "A", "B", "Wels", "Austria", None),
        (11, "X", "B", "Wels", "Austria", None), (12, "X", "YZ", "Wels", "Austria", None), (13, "Anna  Eva", "Moll", "Wels", "Austria", None),
        (14, "Anna Eva", "Möll", "Wels", "Austria", None), (15, "Eva", "Mollison", "Wels", "Austria", None),
    ]
    customers = spark.createDataFrame(rows, "customer_id bigint, first_name string, last_name string, city string, country string, email string")
    full = customers.selectExpr(*[f.name if f.name in customers.columns else f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in SCHEMAS["store_customer"]])
    got = identity.duplicate_customers(golden_store(spark).replace(store_customer=full)).collect()
    assert {r.customer_id: (r.person_id, r.entries) for r in got} == {1: (1, 4), 2: (1, 4), 3: (1, 4), 5: (1, 4), 10: (10, 3), 11: (10, 3), 12: (10, 3), 13: (13, 2), 14: (13, 2)}


def test_all_names_within_the_edits_are_linked(spark):
    names = sorted({f"{'ab' * (i % 4)}{'b' * (i % 3)}a {'ca' * (i % 5)}{'abc'[i % 3]}" for i in range(60)})
    rows = [(i, "x", "y", None, *name.split()) for i, name in enumerate(names)]
    # Blank and missing names match nothing.
    rows += [(900, "x", "y", None, None, "a"), (901, "x", "y", None, " ", "a"), (902, None, "y", None, *names[0].split())]
    people = spark.createDataFrame(rows, "customer_id bigint, city string, country string, email string, first_name string, last_name string")
    pairs = people.where("customer_id < 900").selectExpr("customer_id AS a", "concat_ws(' ', first_name, last_name) AS name")
    close = pairs.join(pairs.toDF("b", "other"), F.expr("a > b AND levenshtein(name, other) <= 2")).select("a", "b")
    assert close.count() > 20
    assert sorted(identity.matching_customers(people).collect()) == sorted(close.collect())


def test_shortened_names_meet_within_the_edits(spark):
    rng = random.Random(2)
    names = [("".join(rng.choice("abé") for _ in range(rng.randrange(1, 7))),) for _ in range(60)]
    rows = spark.createDataFrame(names, "name string").withColumn("forms", identity.shortened("name", 2)).collect()
    pairs = spark.createDataFrame([(a.name, b.name) for a in rows for b in rows], "a string, b string").selectExpr("a", "b", "levenshtein(a, b) AS edits")
    forms = {r.name: set(r.forms) for r in rows}
    assert all(forms[r.a] & forms[r.b] for r in pairs.where("edits <= 2").collect())


def test_stored_summaries_answer_for_any_period(spark, small_dir):
    store, location = load_store(spark, small_dir), tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/summaries"
    summaries.store_daily_summaries(store, location)
    con = duckdb.connect()
    path = os.path.join(small_dir, "invoice.parquet")

    def check(start: str, end: str, without: str = "1900-01-01") -> None:
        want = {r[0]: r[1:] for r in con.execute(
            f"SELECT billing_country, count(*), sum(total), count(DISTINCT customer_id), list_sort(list(total)) FROM (SELECT DISTINCT * FROM '{path}') "
            f"WHERE invoice_date::DATE BETWEEN '{start}' AND '{end}' AND invoice_date::DATE <> '{without}' GROUP BY 1").fetchall()}
        got = {r.billing_country: r for r in summaries.sales_in_period(spark, location, start, end).collect()}
        assert got.keys() == want.keys()
        for country, (orders, revenue, buyers, totals) in want.items():
            r = got[country]
            assert (r.orders, r.revenue) == (orders, revenue) and abs(r.buyers - buyers) <= max(1, 0.05 * buyers)
            for share, value in ((0.5, r.median_total), (0.9, r.p90_total)):
                ranks = [i + 1 for i, total in enumerate(totals) if total == value]
                assert min(abs(i - -(-share * orders // 1)) for i in ranks) <= 0.02 * orders + 1

    check("2019-01-01", "2019-03-31")
    check("2017-01-01", "2020-12-31")
    busiest = str(con.execute(f"SELECT invoice_date::DATE FROM '{path}' GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1").fetchone()[0])
    summaries.store_daily_summaries(store.replace(invoice=store["invoice"].limit(0)), location, [busiest])
    check("2017-01-01", "2020-12-31", without=busiest)
    summaries.store_daily_summaries(store, location, [busiest])
    check("2017-01-01", "2020-12-31")


def test_campaign_effect_finds_a_planted_rise_and_no_other(spark):
    rng, rows = random.Random(3), []
    for customer in range(3000):
        place = "USA" if customer % 3 == 0 else "France"
        for year in (2018, 2019):
            for _ in range(rng.randrange(0, 4)):
                day = dt.datetime(year, 1, 1) + dt.timedelta(days=rng.randrange(90))
                total = rng.randrange(100, 2000) * (1.5 if year == 2019 and place == "USA" else 1.0)
                rows.append((len(rows), customer, day, None, None, None, place, None, Decimal(int(total)) / 100))
    store = golden_store(spark).replace(invoice=spark.createDataFrame(rows, SCHEMAS["invoice"]))
    row = campaigns.campaign_effect(store).first()
    sums = Counter()
    for _, _, day, *_, place, _, total in rows:
        sums[place, day.year] += total
    growth = {place: float(sums[place, 2019]) / float(sums[place, 2018]) for place in ("USA", "France")}
    assert row.effect_pct == pytest.approx((growth["USA"] / growth["France"] - 1) * 100)
    assert row.low_pct < 50 < row.high_pct and row.low_pct > 20 and row.high_pct - row.low_pct < 50
    calm = campaigns.campaign_effect(store, start="2018-01-01", end="2018-02-01").first()
    assert (calm.market_growth, calm.effect_pct, calm.low_pct) == (None, None, None)
    # A plain bootstrap over customers gives the same interval.
    per = defaultdict(lambda: np.zeros(4))
    for _, customer, day, *_, place, _, total in rows:
        per[customer][2 * (place != "USA") + (day.year == 2018)] += float(total)
    values, random_rows = np.array(list(per.values())), np.random.default_rng(5)
    draws = np.array([values[random_rows.integers(0, len(values), len(values))].sum(axis=0) for _ in range(3000)])
    low, high = np.quantile((draws[:, 0] / draws[:, 1] / (draws[:, 2] / draws[:, 3]) - 1) * 100, [0.025, 0.975])
    assert abs(row.low_pct - low) < 0.1 * (high - low) and abs(row.high_pct - high) < 0.1 * (high - low)


def test_planted_outliers_are_found(spark):
    rng, rows = random.Random(6), []
    for n in range(300):
        day = dt.datetime(2019, 1, 1) + dt.timedelta(days=n)
        amount = {100: 900, 200: 0}.get(n, 100 + 30 * (day.weekday() == 5) + rng.randrange(10))
        if amount:
            rows.append((n, 1, day, None, None, None, rng.choice(["usa ", "USA"]), None, Decimal(amount)))
    store = golden_store(spark).replace(invoice=spark.createDataFrame(rows, SCHEMAS["invoice"]))
    found = {(r.country, (r.day - dt.date(2019, 1, 1)).days): r.score for r in anomalies.unusual_sales_days(store, limit=8).collect()}
    assert found["USA", 100] > 0 > found["USA", 200] and len(found) < 10
