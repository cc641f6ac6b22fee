"""Basket affinity: which genres, artists and albums are bought together.

Three measures are offered:

* **line pairs** (the store's original report): every pair of joined basket rows with
  different items counts, so two Rock lines and one Jazz line add 2 to (Jazz, Rock);
* **basket pairs**: the number of invoices whose item set holds both;
* **association rules** (support, confidence, lift) and **frequent item sets** of any
  size, the latter mined with Spark ML's distributed FP-growth.

Items are compared as text in code-point order, so case matters, and items sharing a
name merge and never pair with themselves.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.operators.pairs import basket_pair_counts, line_pair_counts
from storelens.operators.ranks import with_position
from storelens.operators.topk import top_n
from storelens.plans.facts import catalogue, line_parts, sales, with_catalogue
from storelens.sources.store import Store, load_store


# Where the names of the items come from.
ITEMS = {"genre_name": ("genre", "name"), "artist_name": ("artist", "name"), "album_title": ("album", "title")}

# The tables of ``with_kept_items``.
KEPT_ITEMS = "kept_items"
NUMBERED = "numbered_{}"


def _numbered_names(store: Store, item: str) -> DataFrame:
    """(number, name): the distinct names of an item, numbered in code-point order."""
    if NUMBERED.format(item) in store:
        return store[NUMBERED.format(item)]
    table, column = ITEMS[item]
    names = store[table].select(F.col(column).alias("name")).where("name IS NOT NULL").distinct()
    return with_position(names, [F.col("name")], "number")


def _with_numbers(store: Store, item: str, names: DataFrame) -> Store:
    """``store`` with the names of an item replaced by their numbers, which take less room in baskets and pairs."""
    table, column = ITEMS[item]
    rows = store[table].withColumnRenamed(column, "name").join(names, "name", "left").drop("name")
    return store.replace(**{table: rows.withColumnRenamed("number", column)})


def with_kept_items(store: Store) -> Store:
    """``store`` with the item numbers of each joined sales line kept on the workers' disks, for several affinity reports."""
    store = numbered = store.replace(**{NUMBERED.format(item): _numbered_names(store, item) for item in ITEMS})
    for item in ITEMS:
        numbered = _with_numbers(numbered, item, _numbered_names(store, item))
    names = catalogue(numbered, album=True, artist=True, genre=True, how="left").select("track_id", "genre_id", *ITEMS)
    lines = sales(store, header_cols=("customer_id",), line_cols=("track_id",)).drop("_part")
    rows = lines.join(names, "track_id").drop("track_id")
    return store.replace(**{KEPT_ITEMS: rows.repartition(line_parts(store), "invoice_id").persist(StorageLevel.DISK_ONLY)})


def _basket_rows(store: Store, names: DataFrame, item: str, **joined: bool) -> DataFrame:
    """(invoice_id, item, weight): joined basket rows per invoice and item number, with their multiplicity.

    The weight is the number of invoice rows for the id times the number of its lines
    with that item, which equals the row count of the literal invoice-to-line join.
    """
    if KEPT_ITEMS in store:
        return store[KEPT_ITEMS].groupBy("invoice_id", F.col(item).alias("item")).agg(F.count(F.lit(1)).alias("weight"))
    parts = line_parts(store)
    copies = store["invoice"].select("invoice_id").repartition(parts, "invoice_id").groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("_copies")
    )
    # Lines hardly ever repeat a track of their invoice, so summing them before the join would only take memory.
    lines = store["invoice_line"].select("invoice_id", "track_id")
    held = with_catalogue(lines, _with_numbers(store, item, names), **joined).select("invoice_id", item).repartition(parts, "invoice_id")
    items = held.groupBy("invoice_id", item).agg(F.count(F.lit(1)).alias("_lines"))
    return items.join(copies, "invoice_id").select(
        "invoice_id", F.col(item).alias("item"), (F.col("_lines") * F.col("_copies")).alias("weight")
    )


def _top_pairs(pairs: DataFrame, names: DataFrame, a: str, b: str, count_col: str, n: int) -> DataFrame:
    order = [F.col(count_col).desc(), F.col(a).asc(), F.col(b).asc()]
    best = top_n(pairs, n, order)
    for column in (a, b):
        best = best.withColumnRenamed(column, "number").join(names, "number").drop("number").withColumnRenamed("name", column)
    return top_n(best.select(a, b, count_col), n, order)


def genre_affinity(store: Store, n: int = 5, count: str = "lines") -> DataFrame:
    """The ``n`` genre-name pairs most often bought together (line pairs; ``count="baskets"`` for invoices)."""
    names = _numbered_names(store, "genre_name")
    rows = _basket_rows(store, names, "genre_name", genre=True)
    if count == "baskets":
        pairs = basket_pair_counts(rows, "invoice_id", "item", "genre_1", "genre_2", "genre_frequent_purchases")
    else:
        pairs = line_pair_counts(rows, "invoice_id", "item", "genre_1", "genre_2", "genre_frequent_purchases", weight="weight")
    return _top_pairs(pairs, names, "genre_1", "genre_2", "genre_frequent_purchases", n)


def artist_affinity(store: Store, n: int = 5) -> DataFrame:
    """The ``n`` artist-name pairs with the most line pairs in one invoice."""
    names = _numbered_names(store, "artist_name")
    rows = _basket_rows(store, names, "artist_name", album=True, artist=True)
    pairs = line_pair_counts(rows, "invoice_id", "item", "artist_1", "artist_2", "artist_frequent_purchases", weight="weight")
    return _top_pairs(pairs, names, "artist_1", "artist_2", "artist_frequent_purchases", n)


def album_affinity(store: Store, n: int = 5) -> DataFrame:
    """The ``n`` album-title pairs with the most line pairs in one invoice."""
    names = _numbered_names(store, "album_title")
    rows = _basket_rows(store, names, "album_title", album=True)
    pairs = line_pair_counts(rows, "invoice_id", "item", "album_1", "album_2", "album_frequent_purchases", weight="weight")
    return _top_pairs(pairs, names, "album_1", "album_2", "album_frequent_purchases", n)


def also_bought_albums(store: Store, n: int = 5) -> DataFrame:
    """For each album the ``n`` albums most often found in the same orders, as cross-selling suggestions.

    Albums are told apart by id; equal counts go to the smaller suggested id.
    """
    lines = store["invoice_line"].select("invoice_id", "track_id")
    baskets = with_catalogue(lines, store, album=True).select("invoice_id", "album_id").repartition(line_parts(store), "invoice_id")
    pairs = basket_pair_counts(baskets, "invoice_id", "album_id", "a", "b", "together")
    # Each pair suggests either album for the other.
    suggestion = lambda a, b: F.struct(F.col(a).alias("album_id"), F.col(b).alias("suggested_album_id"), "together")
    both = pairs.select(F.inline(F.array(suggestion("a", "b"), suggestion("b", "a"))))
    best = Window.partitionBy("album_id").orderBy(F.col("together").desc(), "suggested_album_id")
    ranked = both.withColumn("suggestion_rank", F.row_number().over(best)).where(F.col("suggestion_rank") <= n)
    titles = store["album"].select("album_id", F.col("title").alias("album_title"))
    suggested = titles.toDF("suggested_album_id", "suggested_title")
    return ranked.join(titles, "album_id").join(suggested, "suggested_album_id").select(
        "album_id", "album_title", "suggestion_rank", "suggested_album_id", "suggested_title", "together"
    )


def run_also_bought_albums(spark: SparkSession, location: str) -> DataFrame:
    return also_bought_albums(load_store(spark, location))


def genre_baskets(store: Store) -> DataFrame:
    """Distinct (invoice_id, genre_id, genre_name) reached from each invoice's lines."""
    lines = store["invoice_line"].select("invoice_id", "track_id")
    held = with_catalogue(lines, store, genre=True).select("invoice_id", "genre_id", "genre_name")
    return held.repartition(line_parts(store), "invoice_id").distinct()


def genre_affinity_baskets(store: Store) -> DataFrame:
    """Every genre-name pair with the number of invoices whose basket holds both (no cut)."""
    baskets = genre_baskets(store).select("invoice_id", "genre_name")
    return basket_pair_counts(baskets, "invoice_id", "genre_name", "genre_1", "genre_2", "baskets")


def genre_pair_lift(store: Store, min_baskets: int = 10) -> DataFrame:
    """Association rules x -> y between genre names held together in at least ``min_baskets`` invoices."""
    baskets = genre_baskets(store).select("invoice_id", "genre_name").distinct()
    total = baskets.select(F.count_distinct("invoice_id")).scalar()
    holding = baskets.groupBy("genre_name").agg(F.count(F.lit(1)).alias("n"))
    pairs = basket_pair_counts(baskets, "invoice_id", "genre_name", "a", "b", "together").filter(
        F.col("together") >= min_baskets
    )
    both_ways = pairs.select(F.col("a").alias("antecedent"), F.col("b").alias("consequent"), "together").unionByName(
        pairs.select(F.col("b").alias("antecedent"), F.col("a").alias("consequent"), "together")
    )
    nx = holding.select(F.col("genre_name").alias("antecedent"), F.col("n").alias("nx"))
    ny = holding.select(F.col("genre_name").alias("consequent"), F.col("n").alias("ny"))
    rules = both_ways.join(nx, "antecedent").join(ny, "consequent")
    support = F.col("together").cast("double") / total
    confidence = F.col("together").cast("double") / F.col("nx")
    return rules.select(
        "antecedent", "consequent", "together",
        support.alias("support"), confidence.alias("confidence"),
        (confidence / (F.col("ny").cast("double") / total)).alias("lift"),
    )


def frequent_genre_sets(store: Store, min_support: float = 0.01) -> DataFrame:
    """Every set of genre ids held by at least ``min_support`` of the non-empty invoice baskets.

    Mined with FP-growth; the threshold is applied once more exactly as
    ``baskets / N >= min_support``.  Names follow the ids in ascending id order.
    """
    baskets = genre_baskets(store).groupBy("invoice_id").agg(F.collect_set("genre_id").alias("items"))
    total = baskets.select(F.count(F.lit(1))).scalar()
    model = FPGrowth(itemsCol="items", minSupport=max(min_support * (1 - 1e-9), 0.0), minConfidence=1.0).fit(baskets)
    sets = model.freqItemsets.select(F.array_sort("items").alias("genre_ids"), F.col("freq").alias("baskets"))
    genre = store["genre"].select(F.col("genre_id").alias("_id"), F.col("name").alias("_name"))
    named = (
        sets.select("genre_ids", "baskets", F.posexplode("genre_ids").alias("_pos", "_id"))
        .join(genre, "_id", "left")
        .groupBy("genre_ids", "baskets")
        .agg(F.array_sort(F.collect_list(F.struct("_pos", "_name"))).alias("_named"))
    )
    return named.select(
        "genre_ids",
        F.col("_named._name").alias("genre_names"),
        F.size("genre_ids").alias("set_size"),
        "baskets",
        (F.col("baskets").cast("double") / total).alias("support"),
    ).filter(F.col("support") >= min_support)


def run_genre_affinity(spark: SparkSession, location: str) -> DataFrame:
    return genre_affinity(load_store(spark, location))


def run_artist_affinity(spark: SparkSession, location: str) -> DataFrame:
    return artist_affinity(load_store(spark, location))


def run_album_affinity(spark: SparkSession, location: str) -> DataFrame:
    return album_affinity(load_store(spark, location))


def run_genre_affinity_baskets(spark: SparkSession, location: str) -> DataFrame:
    return genre_affinity_baskets(load_store(spark, location))


def run_genre_pair_lift(spark: SparkSession, location: str) -> DataFrame:
    return genre_pair_lift(load_store(spark, location))


def run_frequent_genre_sets(spark: SparkSession, location: str) -> DataFrame:
    return frequent_genre_sets(load_store(spark, location))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB): the literal self-join the line-pair measure is defined by.


def _line_pairs_sql(item_sql: str, joins: str, a: str, b: str, col: str) -> str:
    return f"""
WITH rows AS (
  SELECT i.invoice_id, {item_sql} AS item
  FROM invoice i JOIN invoice_line il ON i.invoice_id = il.invoice_id JOIN track t ON il.track_id = t.track_id {joins})
SELECT x.item AS {a}, y.item AS {b}, COUNT(*) AS {col}
FROM rows x JOIN rows y ON x.invoice_id = y.invoice_id AND x.item < y.item
GROUP BY 1, 2
ORDER BY {col} DESC, {a} ASC, {b} ASC
LIMIT 5
"""


GENRE_AFFINITY_SQL = _line_pairs_sql("g.name", "JOIN genre g ON t.genre_id = g.genre_id", "genre_1", "genre_2",
                                     "genre_frequent_purchases")
ARTIST_AFFINITY_SQL = _line_pairs_sql(
    "ar.name", "JOIN album al ON t.album_id = al.album_id JOIN artist ar ON al.artist_id = ar.artist_id",
    "artist_1", "artist_2", "artist_frequent_purchases")
ALBUM_AFFINITY_SQL = _line_pairs_sql("al.title", "JOIN album al ON t.album_id = al.album_id", "album_1", "album_2",
                                     "album_frequent_purchases")

_GENRE_BASKETS = """SELECT DISTINCT il.invoice_id, g.name AS genre_name
  FROM invoice_line il JOIN track t ON il.track_id = t.track_id JOIN genre g ON t.genre_id = g.genre_id"""

GENRE_AFFINITY_BASKETS_SQL = f"""
WITH b AS ({_GENRE_BASKETS})
SELECT x.genre_name AS genre_1, y.genre_name AS genre_2, COUNT(*) AS baskets
FROM b x JOIN b y ON x.invoice_id = y.invoice_id AND x.genre_name < y.genre_name
GROUP BY 1, 2
"""

GENRE_PAIR_LIFT_SQL = f"""
WITH b AS ({_GENRE_BASKETS}),
n AS (SELECT COUNT(DISTINCT invoice_id) AS n FROM b),
h AS (SELECT genre_name, COUNT(*) AS c FROM b GROUP BY 1),
p AS (SELECT x.genre_name AS antecedent, y.genre_name AS consequent, COUNT(*) AS together
      FROM b x JOIN b y ON x.invoice_id = y.invoice_id AND x.genre_name <> y.genre_name GROUP BY 1, 2
      HAVING COUNT(*) >= 10)
SELECT p.antecedent, p.consequent, p.together,
       p.together / (SELECT n FROM n) AS support,
       p.together / hx.c AS confidence,
       (p.together / hx.c) / (hy.c / (SELECT n FROM n)) AS lift
FROM p JOIN h hx ON p.antecedent = hx.genre_name JOIN h hy ON p.consequent = hy.genre_name
"""

ALSO_BOUGHT_ALBUMS_SQL = """
WITH held AS (SELECT DISTINCT invoice_id, album_id, title FROM invoice_line JOIN track USING (track_id) JOIN album USING (album_id)),
counts AS (
    SELECT x.album_id, x.title AS album_title, y.album_id AS suggested_album_id, y.title AS suggested_title, count(*) AS together
    FROM held x JOIN held y ON x.invoice_id = y.invoice_id AND x.album_id <> y.album_id GROUP BY ALL
)
SELECT album_id, album_title, CAST(row_number() OVER best AS INTEGER) AS suggestion_rank, suggested_album_id, suggested_title, together
FROM counts WINDOW best AS (PARTITION BY album_id ORDER BY together DESC, suggested_album_id) QUALIFY row_number() OVER best <= 5
"""
