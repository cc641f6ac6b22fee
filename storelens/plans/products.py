"""Product and genre performance in one billing market.

Each ranking aggregates the market's lines by ``track_id`` first, joins the catalogue
to that (catalogue-sized) aggregate, and only then groups by names.  Names are grouped
as text, so different items sharing a name merge, as the store's reports always have.

Two revenue measures appear:

* **line revenue** -- ``unit_price * quantity`` of each line;
* **fanned-out total** -- the invoice header ``total`` added once per joined line, which
  is what the store's original reports summed.  It overstates revenue for multi-line
  invoices and is kept only where a report is defined that way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions.numbers import LINE_MONEY, MONEY_SUM, percent_half_up
from storelens.functions.sqltext import cents, half_up
from storelens.operators.topk import top_n, top_ranked
from storelens.plans.facts import line_parts, sales, summed_by_track, track_sales, with_catalogue
from storelens.sources.store import Store, load_store

DEFAULT_COUNTRY = "USA"


def _asc(*cols: str):
    return [F.col(c).asc_nulls_first() for c in cols]


def top_tracks(store: Store, country: str = DEFAULT_COUNTRY, n: int = 10, revenue: str = "header") -> DataFrame:
    """Top ``n`` (track name, artist name, genre name) combinations billed in ``country``.

    ``revenue="header"`` ranks by the fanned-out invoice total (the store's original
    report); ``revenue="line"`` ranks by line revenue.  ``total_purchases`` counts lines.
    Ties are broken by the three names ascending, NULL first.
    """
    per_track = with_catalogue(track_sales(store, country), store, album=True, artist=True, genre=True)
    measure = "fanned_total" if revenue == "header" else "line_revenue"
    out_type = MONEY_SUM if revenue == "header" else LINE_MONEY
    grouped = per_track.groupBy("track_name", "artist_name", "genre_name").agg(
        F.sum(measure).cast(out_type).alias("total_revenue"),
        F.sum("lines").cast("bigint").alias("total_purchases"),
    )
    return top_n(grouped, n, [F.col("total_revenue").desc(), *_asc("track_name", "artist_name", "genre_name")])


def top_tracks_line_revenue(store: Store, country: str = DEFAULT_COUNTRY, n: int = 10) -> DataFrame:
    """``top_tracks`` ranked by line revenue instead of the fanned-out total."""
    return top_tracks(store, country, n, revenue="line")


def genre_sales_share(store: Store, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Each genre name's share (percent, 2 places) of all line revenue billed in ``country``.

    The denominator includes lines whose track or genre is missing, so shares can sum to
    less than 100.
    """
    per_track = track_sales(store, country)
    denominator = per_track.select(F.sum("line_revenue")).scalar()
    per_genre = with_catalogue(per_track, store, genre=True).groupBy("genre_name").agg(F.sum("line_revenue").alias("rev"))
    return per_genre.select(
        "genre_name", percent_half_up(F.col("rev"), denominator, den_scale=2).alias("percentage_sales")
    )


def genre_trend_by_year(store: Store) -> DataFrame:
    """Each genre name's line revenue per calendar year, in all countries, and its share of the year's.

    Lines whose track or genre is missing count in the year's revenue only.
    """
    lines = sales(store, header_cols=("invoice_date",)).withColumn("year", F.year("invoice_date"))
    per_track = summed_by_track(lines, line_parts(store), ("year",), amount=F.sum("line_revenue"))
    per_year = per_track.groupBy("year").agg(F.sum("amount").alias("whole"))
    per_genre = with_catalogue(per_track, store, genre=True).groupBy("genre_name", "year").agg(
        F.sum("amount").cast(LINE_MONEY).alias("revenue")
    )
    return per_genre.join(per_year, "year").select(
        "genre_name", "year", "revenue", percent_half_up(F.col("revenue"), F.col("whole"), den_scale=2).alias("revenue_share")
    )


def market_genre_contrast(store: Store, home: str = DEFAULT_COUNTRY) -> DataFrame:
    """Each genre's share of a market's line revenue beside its share at home.

    A genre sold in only one of the two has a share of 0.00 in the other.  A market
    without revenue has no shares.
    """
    per_track = track_sales(store, by=("billing_country",)).where("billing_country IS NOT NULL")
    totals = per_track.groupBy("billing_country").agg(F.sum("line_revenue").alias("whole"))
    genres = with_catalogue(per_track, store, genre=True).groupBy("billing_country", "genre_name").agg(F.sum("line_revenue").alias("rev"))
    shares = genres.join(totals, "billing_country").select(
        "billing_country", "genre_name", percent_half_up(F.col("rev"), F.col("whole"), den_scale=2).alias("share")
    )
    # At most one entry per genre name.
    by_genre = F.map_from_entries(F.collect_list(F.struct("genre_name", "share")))
    at_home = shares.where(F.col("billing_country") == home).agg(by_genre).scalar()
    home_total = totals.where(F.col("billing_country") == home).agg(F.sum("whole")).scalar()
    markets = totals.where(F.col("billing_country") != home).join(
        shares.groupBy("billing_country").agg(by_genre.alias("sold")), "billing_country", "left"
    ).select("billing_country", "whole", F.coalesce("sold", F.create_map().cast("map<string,decimal(20,2)>")).alias("sold"), at_home.alias("at_home"), home_total.alias("home_whole"))
    named = markets.withColumn("genre_name", F.explode(F.array_union(F.map_keys("sold"), F.map_keys("at_home"))))
    share = lambda sold, whole: F.when(F.col(whole) != 0, F.coalesce(F.try_element_at(sold, "genre_name"), F.lit(0))).cast("decimal(20,2)")
    return named.select(
        "billing_country", "genre_name", share("sold", "whole").alias("market_share"), share("at_home", "home_whole").alias("home_share")
    ).withColumn("difference", (F.col("market_share") - F.col("home_share")).cast("decimal(21,2)"))


def run_market_genre_contrast(spark: SparkSession, location: str) -> DataFrame:
    return market_genre_contrast(load_store(spark, location))


def run_genre_trend_by_year(spark: SparkSession, location: str) -> DataFrame:
    return genre_trend_by_year(load_store(spark, location))


def top_artist_genres(store: Store, country: str = DEFAULT_COUNTRY, n: int = 5) -> DataFrame:
    """The ``n`` best-selling (artist name, genre name) pairs by line revenue in ``country``."""
    per_track = with_catalogue(track_sales(store, country), store, album=True, artist=True, genre=True)
    grouped = per_track.groupBy("artist_name", "genre_name").agg(
        F.sum("line_revenue").cast(LINE_MONEY).alias("total_revenue")
    )
    return top_n(grouped, n, [F.col("total_revenue").desc(), *_asc("artist_name", "genre_name")])


def _genre_totals(store: Store, country: str | None = None, abroad_of: str | None = None,
                  by_id: bool = True) -> DataFrame:
    per_track = with_catalogue(track_sales(store, country, abroad_of), store, genre=True)
    keys = ["genre_id", "genre_name"] if by_id else ["genre_name"]
    return per_track.groupBy(*keys).agg(F.sum("line_revenue").cast(LINE_MONEY).alias("total_sales"))


def genre_ranking(store: Store, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Every genre sold in ``country`` with its line revenue and rank (gaps after ties).

    The rank is taken over the genre totals only: at most one row per genre reaches
    the single-partition ranking step.
    """
    totals = _genre_totals(store, country)
    ranked = totals.withColumn("genre_rank", F.rank().over(Window.orderBy(F.col("total_sales").desc())))
    return ranked.select("genre_id", "genre_name", "total_sales", "genre_rank")


def top_albums(store: Store, country: str = DEFAULT_COUNTRY, n: int = 5) -> DataFrame:
    """The ``n`` best-selling (album, artist, genre) groups by line revenue in ``country``.

    An album spanning several genres gives one row per genre.
    """
    per_track = with_catalogue(track_sales(store, country), store, album=True, artist=True, genre=True)
    grouped = per_track.groupBy("album_id", "album_title", "artist_name", "genre_name").agg(
        F.sum("line_revenue").cast(LINE_MONEY).alias("total_sales")
    )
    return top_n(grouped, n, [F.col("total_sales").desc(), *_asc("genre_name", "album_id", "album_title", "artist_name")])


def top_genres_abroad(store: Store, country: str = DEFAULT_COUNTRY, n: int = 5) -> DataFrame:
    """The ``n`` best-selling genres over all invoices billed outside ``country`` (exact text).

    Spellings such as 'usa' or 'USA ' count as abroad; a NULL country is excluded.
    """
    totals = _genre_totals(store, abroad_of=country)
    return top_n(totals, n, [F.col("total_sales").desc(), *_asc("genre_name", "genre_id")])


def top_genres_ranked(store: Store, country: str = DEFAULT_COUNTRY, n: int = 5) -> DataFrame:
    """Genre names ranked by line revenue in ``country``, cut to the first ``n`` rows."""
    totals = _genre_totals(store, country, by_id=False)
    ranked = totals.withColumn("genre_rank", F.rank().over(Window.orderBy(F.col("total_sales").desc())))
    return top_n(ranked, n, [F.col("total_sales").desc(), *_asc("genre_name")]).select(
        "genre_name", "total_sales", "genre_rank"
    )


def top_artists(store: Store, country: str = DEFAULT_COUNTRY, n: int = 5, revenue: str = "header") -> DataFrame:
    """The ``n`` artist names with the highest fanned-out invoice total in ``country``.

    Lines reach artists through track and album only.  ``revenue="line"`` ranks by line
    revenue instead.
    """
    per_track = with_catalogue(track_sales(store, country), store, album=True, artist=True)
    measure = "fanned_total" if revenue == "header" else "line_revenue"
    grouped = per_track.groupBy("artist_name").agg(
        F.sum(measure).cast(MONEY_SUM if revenue == "header" else LINE_MONEY).alias("total_revenue"),
        F.sum("lines").cast("bigint").alias("total_purchases"),
    )
    return top_n(grouped, n, [F.col("total_revenue").desc(), *_asc("artist_name")])


def top_album_titles(store: Store, country: str = DEFAULT_COUNTRY, n: int = 5, revenue: str = "header") -> DataFrame:
    """The ``n`` album titles with the highest fanned-out invoice total in ``country``.

    Lines must reach an artist and a genre, though neither is reported.
    """
    per_track = with_catalogue(track_sales(store, country), store, album=True, artist=True, genre=True)
    measure = "fanned_total" if revenue == "header" else "line_revenue"
    grouped = per_track.groupBy("album_title").agg(
        F.sum(measure).cast(MONEY_SUM if revenue == "header" else LINE_MONEY).alias("total_revenue"),
        F.sum("lines").cast("bigint").alias("total_purchases"),
    )
    return top_n(grouped, n, [F.col("total_revenue").desc(), *_asc("album_title")])


def regional_leaders(store: Store, n: int = 3) -> DataFrame:
    """The top ``n`` genres by line revenue in each billing country (ties may add rows)."""
    per_track = with_catalogue(track_sales(store, by=("billing_country",)), store, genre=True)
    grouped = per_track.groupBy("billing_country", "genre_id", "genre_name").agg(
        F.sum("line_revenue").cast(LINE_MONEY).alias("total_sales")
    )
    return top_ranked(grouped, ["billing_country"], [F.col("total_sales").desc()], n, "genre_rank")


def regional_album_leaders(store: Store, n: int = 3) -> DataFrame:
    """The top ``n`` albums by line revenue in each billing country (ties may add rows)."""
    per_track = with_catalogue(track_sales(store, by=("billing_country",)), store, album=True)
    grouped = per_track.groupBy("billing_country", "album_id", "album_title").agg(
        F.sum("line_revenue").cast(LINE_MONEY).alias("total_sales")
    )
    return top_ranked(grouped, ["billing_country"], [F.col("total_sales").desc()], n, "album_rank")


# ---------------------------------------------------------------------------------------
# Entry points: load the store from a location and run with the standard parameters.


def run_top_tracks(spark: SparkSession, location: str) -> DataFrame:
    return top_tracks(load_store(spark, location))


def run_top_tracks_line_revenue(spark: SparkSession, location: str) -> DataFrame:
    return top_tracks_line_revenue(load_store(spark, location))


def run_genre_sales_share(spark: SparkSession, location: str) -> DataFrame:
    return genre_sales_share(load_store(spark, location))


def run_top_artist_genres(spark: SparkSession, location: str) -> DataFrame:
    return top_artist_genres(load_store(spark, location))


def run_genre_ranking(spark: SparkSession, location: str) -> DataFrame:
    return genre_ranking(load_store(spark, location))


def run_top_albums(spark: SparkSession, location: str) -> DataFrame:
    return top_albums(load_store(spark, location))


def run_top_genres_abroad(spark: SparkSession, location: str) -> DataFrame:
    return top_genres_abroad(load_store(spark, location))


def run_top_genres_ranked(spark: SparkSession, location: str) -> DataFrame:
    return top_genres_ranked(load_store(spark, location))


def run_top_artists(spark: SparkSession, location: str) -> DataFrame:
    return top_artists(load_store(spark, location))


def run_top_album_titles(spark: SparkSession, location: str) -> DataFrame:
    return top_album_titles(load_store(spark, location))


def run_regional_leaders(spark: SparkSession, location: str) -> DataFrame:
    return regional_leaders(load_store(spark, location))


def run_regional_album_leaders(spark: SparkSession, location: str) -> DataFrame:
    return regional_album_leaders(load_store(spark, location))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables as views) stating what each query returns.

_SALES = """invoice i JOIN invoice_line il ON i.invoice_id = il.invoice_id
  JOIN track t ON il.track_id = t.track_id"""

GENRE_SALES_SHARE_SQL = f"""
WITH market AS (
  SELECT il.track_id, il.unit_price * il.quantity AS rev
  FROM invoice i JOIN invoice_line il ON i.invoice_id = il.invoice_id WHERE i.billing_country = 'USA'),
denominator AS (SELECT SUM(rev) AS d FROM market),
per_genre AS (
  SELECT g.name AS genre_name, SUM(m.rev) AS rev
  FROM market m JOIN track t ON m.track_id = t.track_id JOIN genre g ON t.genre_id = g.genre_id
  GROUP BY g.name)
SELECT genre_name, {half_up(cents("rev * 100"), cents("d"), 2)} AS percentage_sales
FROM per_genre, denominator
"""

REGIONAL_GENRE_LEADERS_SQL = f"""
SELECT * FROM (
  SELECT i.billing_country, g.genre_id, g.name AS genre_name,
         CAST(SUM(il.unit_price * il.quantity) AS DECIMAL(21,2)) AS total_sales,
         CAST(RANK() OVER (PARTITION BY i.billing_country ORDER BY SUM(il.unit_price * il.quantity) DESC) AS INTEGER) AS genre_rank
  FROM {_SALES} JOIN genre g ON t.genre_id = g.genre_id
  GROUP BY i.billing_country, g.genre_id, g.name)
WHERE genre_rank <= 3
"""

REGIONAL_ALBUM_LEADERS_SQL = f"""
SELECT * FROM (
  SELECT i.billing_country, al.album_id, al.title AS album_title,
         CAST(SUM(il.unit_price * il.quantity) AS DECIMAL(21,2)) AS total_sales,
         CAST(RANK() OVER (PARTITION BY i.billing_country ORDER BY SUM(il.unit_price * il.quantity) DESC) AS INTEGER) AS album_rank
  FROM {_SALES} JOIN album al ON t.album_id = al.album_id
  GROUP BY i.billing_country, al.album_id, al.title)
WHERE album_rank <= 3
"""

GENRE_TREND_BY_YEAR_SQL = f"""
WITH sold AS (
    SELECT year(invoice_date)::INTEGER AS year, track_id, unit_price * quantity AS amount
    FROM invoice_line JOIN invoice USING (invoice_id)
), whole AS (SELECT year, sum(amount) AS amount FROM sold GROUP BY year)
SELECT g.name AS genre_name, year, sum(sold.amount)::DECIMAL(21,2) AS revenue,
       {half_up(cents("sum(sold.amount)") + " * 100", cents("any_value(whole.amount)"), 2)} AS revenue_share
FROM sold JOIN whole USING (year) JOIN track t USING (track_id) JOIN genre g ON g.genre_id = t.genre_id
GROUP BY g.name, year
"""

MARKET_GENRE_CONTRAST_SQL = f"""
WITH sold AS (
    SELECT billing_country, g.name AS genre_name, l.unit_price * l.quantity AS amount
    FROM invoice i JOIN invoice_line l USING (invoice_id) LEFT JOIN track t USING (track_id) LEFT JOIN genre g USING (genre_id)
    WHERE billing_country IS NOT NULL
), market AS (SELECT billing_country, sum(amount) AS whole FROM sold GROUP BY 1),
part AS (SELECT billing_country, genre_name, sum(amount) AS amount FROM sold WHERE genre_name IS NOT NULL GROUP BY 1, 2),
names AS (
    SELECT m.billing_country, p.genre_name FROM market m JOIN part p ON p.billing_country IN (m.billing_country, 'USA')
    WHERE m.billing_country <> 'USA' GROUP BY ALL
), compared AS (
    SELECT n.billing_country, n.genre_name,
           {half_up("100 * " + cents("coalesce(a.amount, 0)"), cents("m.whole"), 2)} AS market_share,
           {half_up("100 * " + cents("coalesce(b.amount, 0)"), cents("(SELECT whole FROM market WHERE billing_country = 'USA')"), 2)} AS home_share
    FROM names n JOIN market m USING (billing_country)
    LEFT JOIN part a ON a.billing_country = n.billing_country AND a.genre_name = n.genre_name
    LEFT JOIN part b ON b.billing_country = 'USA' AND b.genre_name = n.genre_name
)
SELECT *, CAST(market_share - home_share AS DECIMAL(21,2)) AS difference FROM compared
"""
