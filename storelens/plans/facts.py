"""Shared fact builders: sales lines and the per-customer order summary.

``sales`` joins order headers to their lines.  A market filter is applied to the
headers before the join so that it reaches the Parquet scan, and only the columns an
analysis needs are carried.  Product analyses aggregate these lines by ``track_id``
*before* joining the catalogue, so the dimension joins see one row per track rather
than one per line.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.numbers import MONEY_SUM, line_revenue
from storelens.sources.store import Store


# Lines that a task compares or sums at once, whatever the size of the store.
ROWS_PER_TASK = 500_000

# The tables of ``with_kept_sales``, ``with_kept_market`` and ``with_kept_orders``.
KEPT_SALES = "kept_sales"
KEPT_MARKET = "kept_market_{}"
KEPT_ORDERS = "kept_orders"


def market_filter(country: str | None = None, abroad_of: str | None = None) -> Column | None:
    """Exact billing-country test: equal to ``country``, or non-NULL and different from ``abroad_of``."""
    if country is not None:
        return F.col("billing_country") == F.lit(country)
    if abroad_of is not None:
        return F.col("billing_country").isNotNull() & (F.col("billing_country") != F.lit(abroad_of))
    return None


def sales(store: Store, country: str | None = None, abroad_of: str | None = None,
          header_cols: tuple[str, ...] = ("total",), line_cols: tuple[str, ...] = ("track_id", "unit_price", "quantity")) -> DataFrame:
    """Invoice rows inner-joined to their lines on ``invoice_id``; copies multiply as stored.

    Adds ``line_revenue`` when price and quantity are carried, and ``_part``, which tells
    the rows of one task from those of others (see ``in_parts``).
    """
    headers = store.get(KEPT_SALES, store["invoice"])
    cond = market_filter(country, abroad_of)
    if cond is not None:
        headers = headers.filter(cond)
    header_cols, line_cols = [["invoice_id", *[c for c in cols if c != "invoice_id"]] for cols in (header_cols, line_cols)]
    if KEPT_SALES in store:
        out = headers.select("_part", *header_cols, *line_cols[1:])
    else:
        parts = line_parts(store)
        lines = store["invoice_line"].select(*line_cols)
        out = in_parts(headers.select(*header_cols), "invoice_id", parts).join(in_parts(lines, "invoice_id", parts), ["_part", "invoice_id"])
    if "unit_price" in line_cols and "quantity" in line_cols:
        out = out.withColumn("line_revenue", line_revenue())
    return out


def with_kept_sales(store: Store) -> Store:
    """``store`` with its joined sales kept on the workers' disks, for several analyses that read ``sales``."""
    joined = sales(store, header_cols=("customer_id", "invoice_date", "billing_country", "total")).drop("line_revenue")
    return store.replace(**{KEPT_SALES: joined.persist(StorageLevel.DISK_ONLY)})


def with_kept_market(store: Store, country: str) -> Store:
    """``store`` with the sales per track billed in ``country`` kept, for several analyses of that market."""
    return store.replace(**{KEPT_MARKET.format(country): track_sales(store, country).persist(StorageLevel.DISK_ONLY)})


def with_kept_orders(store: Store) -> Store:
    """``store`` with its customer summary kept, without ``distinct_invoices``, for several analyses of customers."""
    return store.replace(**{KEPT_ORDERS: customer_summary(store).drop("distinct_invoices").persist(StorageLevel.DISK_ONLY)})


def track_sales(store: Store, country: str | None = None, abroad_of: str | None = None,
                by: tuple[str, ...] = ()) -> DataFrame:
    """Sales per ``track_id`` (and ``by`` columns of the header): header total summed once per
    line (``fanned_total``), line revenue and the number of joined lines."""
    if not by and abroad_of is None and KEPT_MARKET.format(country) in store:
        return store[KEPT_MARKET.format(country)]
    lines = sales(store, country, abroad_of, header_cols=("total", *by))
    return summed_by_track(
        lines, line_parts(store), by,
        fanned_total=F.sum("total"), line_revenue=F.sum("line_revenue"), lines=F.count(F.lit(1)),
    )


def summed_by_track(rows: DataFrame, parts: int, by: tuple[str, ...] = (), /, **sums: Column) -> DataFrame:
    """``sums`` (sums or counts) of ``rows`` per ``track_id`` and ``by``, with the rows of one track together.

    Each of the ``parts`` is summed first, so a track on a tenth of all lines doesn't
    gather them in one task.
    """
    inside = rows.groupBy("_part", *by, "track_id").agg(*[total.alias(name) for name, total in sums.items()])
    return inside.repartition(parts, "track_id").groupBy(*by, "track_id").agg(
        *[F.sum(name).cast(inside.schema[name].dataType).alias(name) for name in sums]
    )


def catalogue(store: Store, album: bool = False, artist: bool = False, genre: bool = False, how: str = "inner") -> DataFrame:
    """One row per track with its names, joined before any sales so that those are joined only once.

    ``how="left"`` keeps tracks whose album, artist or genre is missing.
    """
    out = store["track"].select("track_id", F.col("name").alias("track_name"), "album_id", "genre_id")
    if album or artist:
        out = out.join(store["album"].select("album_id", F.col("title").alias("album_title"), "artist_id"), "album_id", how)
    if artist:
        out = out.join(store["artist"].select("artist_id", F.col("name").alias("artist_name")), "artist_id", how)
    if genre:
        out = out.join(store["genre"].select("genre_id", F.col("name").alias("genre_name")), "genre_id", how)
    return out


def with_catalogue(df: DataFrame, store: Store, album: bool = False, artist: bool = False, genre: bool = False) -> DataFrame:
    """Inner-join rows keyed by ``track_id`` to track and, optionally, album, artist and genre.

    Adds ``track_name``, ``album_id``, ``genre_id`` and, as joined, ``album_title``,
    ``artist_id``, ``artist_name`` and ``genre_name``.  A missing or NULL id drops the row.
    """
    return df.join(catalogue(store, album, artist, genre), "track_id")


def line_parts(store: Store) -> int:
    """How many parts the invoice lines are dealt out in, so that none grows with the store."""
    return max(store.spark.sparkContext.defaultParallelism, -(-store.row_count("invoice_line") // ROWS_PER_TASK))


def in_parts(rows: DataFrame, key: str, parts: int) -> DataFrame:
    """``rows`` dealt out by ``key``, with the number of their part in ``_part``.

    Grouping by ``_part`` and other columns sums up each part where it is.
    """
    return rows.withColumn("_part", F.pmod(F.hash(key), F.lit(parts))).repartitionById(parts, F.col("_part"))


def _dealt_out(rows: DataFrame, key: str, table_rows: int) -> DataFrame:
    """``rows`` with those of one ``key`` together, in parts whose number grows with ``table_rows``.

    For keys that hardly repeat: summing up each file part first would save no rows and take
    memory for all of them, and a fixed number of parts would grow with the table.
    """
    parts = max(rows.sparkSession.sparkContext.defaultParallelism, -(-table_rows // ROWS_PER_TASK))
    return rows.repartition(parts, key)


def unrepeated_lines(store: Store) -> DataFrame:
    """As ``distinct_lines``, for tables of any size: a task never holds more than a bounded number of lines."""
    lines = store["invoice_line"]
    return _dealt_out(lines, "invoice_line_id", lines.count()).dropDuplicates(["invoice_line_id"])


def invoices_with_lines(store: Store, *sums: Column) -> DataFrame:
    """Distinct invoices with ``sums`` over their distinct lines, which are NULL for an invoice without lines."""
    rows = store["invoice_line"].count()
    lines = _dealt_out(unrepeated_lines(store), "invoice_id", rows).groupBy("invoice_id").agg(*sums)
    headers = _dealt_out(store["invoice"], "invoice_id", rows).dropDuplicates(["invoice_id"])
    return headers.join(lines, "invoice_id", "left")


def customer_summary(store: Store) -> DataFrame:
    """One row per ``customer_id`` and ``billing_country`` over invoice rows as stored.

    ``orders`` counts rows, ``distinct_invoices`` distinct ids, ``spend`` sums ``total``;
    ``first_purchase``/``last_purchase`` are the earliest and latest ``invoice_date``.
    Churn, risk and geography analyses derive from this one aggregate.
    """
    if KEPT_ORDERS in store:
        return store[KEPT_ORDERS]
    return store["invoice"].groupBy("customer_id", "billing_country").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("invoice_id").alias("distinct_invoices"),
        F.sum("total").cast(MONEY_SUM).alias("spend"),
        F.min("invoice_date").alias("first_purchase"),
        F.max("invoice_date").alias("last_purchase"),
    )


def buyer_activity(store: Store) -> DataFrame:
    """One row per buying ``customer_id``: orders (rows), spend, first and last purchase."""
    if KEPT_ORDERS in store:
        return store[KEPT_ORDERS].groupBy("customer_id").agg(
            F.sum("orders").alias("orders"),
            F.sum("spend").cast(MONEY_SUM).alias("spend"),
            F.min("first_purchase").alias("first_purchase"),
            F.max("last_purchase").alias("last_purchase"),
        )
    return store["invoice"].groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total").cast(MONEY_SUM).alias("spend"),
        F.min("invoice_date").alias("first_purchase"),
        F.max("invoice_date").alias("last_purchase"),
    )


def purchase_dates(store: Store) -> DataFrame:
    """``invoice_date`` of the invoices, or only of each customer's last one if their summary is kept."""
    if KEPT_ORDERS in store:
        return store[KEPT_ORDERS].select(F.col("last_purchase").alias("invoice_date"))
    return store["invoice"].select("invoice_date")


def distinct_invoices(store: Store, where: Column | None = None) -> DataFrame:
    """Invoice rows, with redelivered copies removed (copies are identical), that meet ``where``."""
    rows = store["invoice"] if where is None else store["invoice"].filter(where)
    return rows.dropDuplicates(["invoice_id"])


def distinct_lines(store: Store) -> DataFrame:
    """Invoice lines with redelivered copies removed (copies are identical)."""
    return store["invoice_line"].dropDuplicates(["invoice_line_id"])
