"""How often large intermediate tables are moved between tasks; without broadcasts, as in a large store."""

from __future__ import annotations

import re
import tempfile
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from storelens.plans import affinity, facts, identity, products, review, sequences
from tests.golden_store import golden_store


@contextmanager
def _settings(spark, **values):
    before = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


@pytest.fixture
def plan_of(spark, capsys):
    """The physical plan, as text, of what a function returns."""

    def plan(build) -> str:
        with _settings(spark, **{"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}):
            result = build()
            capsys.readouterr()
            result.explain()
            return capsys.readouterr().out

    return plan


def test_shortened_names_are_dealt_out_once(spark, plan_of):
    plan = plan_of(lambda: identity.matching_customers(golden_store(spark)["store_customer"]))
    dealt = [line for line in plan.splitlines() if re.search(r"Exchange hashpartitioning\(form#", line) and "ReusedExchange" not in line]
    assert len(dealt) == 1
    # The forms are completed only after that.
    assert re.search(r"Generate explode\((?!others)", plan[:plan.index(dealt[0])])


def test_lines_are_not_summed_before_their_genre_is_known(spark, plan_of):
    assert plan_of(lambda: affinity.genre_baskets(golden_store(spark))).count("HashAggregate(") == 2


@pytest.mark.parametrize("analysis, key", [
    (products.genre_trend_by_year, "track_id"),
    (products.regional_album_leaders, "track_id"),
    (products.regional_leaders, "track_id"),
    (affinity.also_bought_albums, "invoice_id"),
    (affinity.genre_pair_lift, "invoice_id"),
    (affinity.genre_baskets, "invoice_id"),
    (affinity.genre_affinity, "invoice_id"),
])
def test_lines_are_summed_in_parts_that_grow_in_number(spark, plan_of, monkeypatch, analysis, key):
    monkeypatch.setattr(facts, "ROWS_PER_TASK", 1)
    store = golden_store(spark)
    plan = plan_of(lambda: analysis(store))
    parts = max(store["invoice_line"].count(), spark.sparkContext.defaultParallelism)
    assert re.search(rf"Exchange hashpartitioning\({key}#\d+L?, {parts}\), REPARTITION_BY_NUM", plan)


def test_sequences_read_the_lines_once(spark, monkeypatch, capsys):
    plans, save = [], sequences.save_table

    def saved(df, location):
        capsys.readouterr()
        df.explain()
        plans.append(capsys.readouterr().out)
        return save(df, location)

    monkeypatch.setattr(sequences, "save_table", saved)
    with _settings(spark, **{"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert sequences.frequent_genre_sequences(golden_store(spark), 0.1).count()
    assert sum("track_id" in plan for plan in plans) == 1
    lines = next(plan for plan in plans if "track_id" in plan)
    assert len(re.findall(r"Join \[track_id#", lines)) == 1 and "ShuffledHashJoin [track_id#" in lines
    # The rounds find the places of later genres where they were dealt out first.
    assert any("InMemoryTableScan" in plan for plan in plans)


def test_reports_of_a_review_share_what_they_read(spark, monkeypatch, capsys):
    plans, place = [], review.with_position

    def placed(df, *args):
        capsys.readouterr()
        df.explain()
        plans.append(capsys.readouterr().out)
        return place(df, *args)

    monkeypatch.setattr(review, "with_position", placed)
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/workbook"
    workbook = review.review_workbook(golden_store(spark), target)
    kept = dict(zip(review.REPORTS, plans))
    alone = {"customer_geography", "revenue_by_geography", "campaign_impact", "campaign_retention", "customers_by_country", "top_countries"}
    assert {name for name, plan in kept.items() if "InMemoryTableScan" not in plan} == alone
    capsys.readouterr()
    workbook.explain()
    assert "Join" not in capsys.readouterr().out


def test_reports_are_the_same_from_shared_tables(spark):
    store = golden_store(spark)
    invoice, line = store["invoice"], store["invoice_line"]
    # One invoice comes twice, one has no country, and one has no lines.
    first = invoice.orderBy("invoice_id").limit(1)
    odd = first.withColumns({"invoice_id": F.lit(900).cast("bigint"), "billing_country": F.lit(None).cast("string")})
    bare = odd.withColumn("invoice_id", F.lit(901).cast("bigint"))
    more = line.limit(3).withColumns({"invoice_id": F.lit(900).cast("bigint"), "invoice_line_id": F.col("invoice_line_id") + 900})
    store = store.replace(invoice=invoice.unionByName(first).unionByName(odd).unionByName(bare), invoice_line=line.unionByName(more))
    kept = affinity.with_kept_items(facts.with_kept_sales(facts.with_kept_orders(store)))
    kept = facts.with_kept_market(kept, products.DEFAULT_COUNTRY)
    for name, (analysis, _) in review.REPORTS.items():
        assert analysis(kept).dtypes == analysis(store).dtypes, name
        assert sorted(map(repr, analysis(kept).collect())) == sorted(map(repr, analysis(store).collect())), name


def test_rows_of_a_table_are_counted_once(spark):
    store = golden_store(spark)
    rows = store.row_count("invoice_line")
    shorter = store["invoice_line"].limit(1)
    assert store.replace(invoice=store["invoice"]).counts == {"invoice_line": rows}
    assert store.replace(invoice_line=shorter).row_count("invoice_line") == 1
