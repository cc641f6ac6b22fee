"""The whole store review: every standard analysis as a sorted report.

``store_report_export`` writes the reports as CSV folders for spreadsheets;
``review_workbook`` also returns all their rows, each with its place in its report.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators.ranks import with_position
from storelens.plans import affinity, campaigns, customers, geography, products, retention
from storelens.plans.facts import with_kept_market, with_kept_orders, with_kept_sales
from storelens.session import fresh_location
from storelens.sources.sinks import export_report
from storelens.sources.store import Store, load_store

# Each report with the columns that sort it; "-" marks descending order.  All columns,
# left to right, settle what is left.
REPORTS = {
    "top_tracks": (products.top_tracks, "-total_revenue"),
    "customer_geography": (geography.customer_geography, ""),
    "revenue_by_geography": (geography.revenue_by_geography, "billing_country -total_revenue"),
    "top_customers_per_country": (customers.top_customers_per_country, "country -total_revenue"),
    "top_track_per_customer": (customers.top_track_per_customer, "-total_tracks_sold"),
    "purchase_cadence": (customers.purchase_cadence, ""),
    "latest_sale_date": (retention.latest_sale_date, ""),
    "churn_rate": (retention.churn_rate, ""),
    "genre_sales_share": (products.genre_sales_share, "-percentage_sales"),
    "top_artist_genres": (products.top_artist_genres, "-total_revenue"),
    "multi_genre_customers": (customers.multi_genre_customers, "-different_genres_purchased"),
    "genre_ranking": (products.genre_ranking, "genre_rank"),
    "inactive_customers": (retention.inactive_customers, ""),
    "top_albums": (products.top_albums, "-total_sales genre_name"),
    "top_genres_abroad": (products.top_genres_abroad, "-total_sales genre_name"),
    "period_behavior": (customers.period_behavior, ""),
    "genre_affinity": (affinity.genre_affinity, "-genre_frequent_purchases"),
    "artist_affinity": (affinity.artist_affinity, "-artist_frequent_purchases"),
    "album_affinity": (affinity.album_affinity, "-album_frequent_purchases"),
    "regional_churn": (retention.regional_churn, ""),
    "customer_risk": (retention.customer_risk, "customer_status"),
    "customer_lifetime_value": (retention.customer_lifetime_value, ""),
    "campaign_impact": (campaigns.campaign_impact, ""),
    "campaign_retention": (campaigns.campaign_retention, ""),
    "country_spend_profile": (geography.country_spend_profile, ""),
    "customers_by_country": (geography.customers_by_country, "-total_customers"),
    "top_countries": (geography.top_countries, "-revenue"),
    "top_genres_ranked": (products.top_genres_ranked, "genre_rank"),
    "top_artists": (products.top_artists, "-total_revenue"),
    "top_album_titles": (products.top_album_titles, "-total_revenue"),
}


def report_order(df: DataFrame, keys: str) -> list[Column]:
    """The sort order for a report's ``keys`` (see ``REPORTS``); NULL comes first where values ascend."""
    first = [F.col(k[1:]).desc() if k.startswith("-") else F.col(k).asc_nulls_first() for k in keys.split()]
    return first + [F.col(c).asc_nulls_first() for c in df.columns]


def _text(df: DataFrame, column: str) -> Column:
    kind = df.schema[column].dataType.typeName()
    return F.date_format(column, "yyyy-MM-dd HH:mm:ss.SSSSSS") if kind.startswith("timestamp") else F.col(column).cast("string")


def _exported(store: Store, location: str) -> dict[str, tuple[list[str], DataFrame]]:
    """Write every report to its own folder; return its columns and its rows as text with their position.

    What several reports read is worked out once: the joined sales, their items, the home
    market's sales per track and the customers' orders.
    """
    tables = set(store)
    store = with_kept_market(affinity.with_kept_items(with_kept_sales(with_kept_orders(store))), products.DEFAULT_COUNTRY)
    out = {}
    for name, (analysis, keys) in REPORTS.items():
        result = analysis(store)
        placed = with_position(result, report_order(result, keys), "_position")
        rows = placed.select("_position", *[_text(result, c).alias(c) for c in result.columns])
        export_report(rows.drop("_position"), f"{location}/{name}")
        out[name] = result.columns, rows
    for kept in set(store) - tables:
        store[kept].unpersist()
    return out


def review_workbook(store: Store, location: str) -> DataFrame:
    """Every row of every report: ``report``, ``position`` (from 1) and its ``cells`` as text.

    The reports are also written to ``<location>/<report>`` as CSV, in the same order.
    """
    parts = [
        rows.select(F.lit(name).alias("report"), F.col("_position").alias("position"), F.array(*columns).alias("cells"))
        for name, (columns, rows) in _exported(store, location).items()
    ]
    return reduce(DataFrame.unionByName, parts)


def store_report_export(store: Store, location: str) -> DataFrame:
    """Run the whole store review and write each result as a sorted CSV report to ``<location>/<report>``.

    Returns one row per report: its name, folder and number of rows.
    """
    parts = [
        rows.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), F.lit(f"{location}/{name}").alias("folder"), "rows"
        )
        for name, (_, rows) in _exported(store, location).items()
    ]
    return reduce(DataFrame.unionByName, parts)


def run_review_workbook(spark: SparkSession, location: str) -> DataFrame:
    return review_workbook(load_store(spark, location), fresh_location(spark, "review_workbook"))


def run_store_report_export(spark: SparkSession, location: str) -> DataFrame:
    return store_report_export(load_store(spark, location), fresh_location(spark, "store_review"))
