"""What customers go on to buy: sequences of genres bought one after another in separate orders.

Sequences grow by one genre at a time, and only those that enough customers bought are
taken further.  A customer contains a sequence if it fits from the left, each genre at
its earliest possible order, so one place for each customer and sequence is all that is
kept.  Where each genre comes next after every order is worked out once, per customer
and month, so that a customer with a large part of all orders is split over many tasks.
It is dealt out by customer and order once, and every round of growing reads it from there.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.operators.sequence import numbered_events
from storelens.plans.facts import distinct_invoices, line_parts
from storelens.session import fresh_location
from storelens.sources.sinks import save_table
from storelens.sources.store import Store, load_store


def next_positions(orders: DataFrame, genres: list[int]) -> DataFrame:
    """For every order, ``next``: for each of ``genres``, the position of its customer's first later order with it, or NULL.

    ``orders`` has ``customer_id``, ``slice``, ``position`` and ``genres``.
    """
    held = {f"_genre{i}": F.when(F.array_contains("genres", genre), F.col("position")) for i, genre in enumerate(genres)}
    rows = orders.withColumns(held)
    later_slices = Window.partitionBy("customer_id").orderBy("slice").rowsBetween(1, Window.unboundedFollowing)
    carried = rows.groupBy("customer_id", "slice").agg(*[F.min(c).alias(c) for c in held]).select(
        "customer_id", "slice", *[F.min(c).over(later_slices).alias(f"{c}_later") for c in held]
    )
    later = Window.partitionBy("customer_id", "slice").orderBy("position").rowsBetween(1, Window.unboundedFollowing)
    inside = rows.select("customer_id", "slice", "position", *[F.min(c).over(later).alias(c) for c in held])
    first = F.array(*[F.coalesce(c, f"{c}_later") for c in held])
    return inside.join(carried, ["customer_id", "slice"]).select("customer_id", "position", first.alias("next"))


def frequent_genre_sequences(store: Store, min_support: float = 0.3) -> DataFrame:
    """Every sequence of genres that at least ``min_support`` of all buyers bought in that order, in separate invoices.

    ``next_rate`` is the share of customers who go on to the last genre among those who
    bought the ones before it.
    """
    spark = store.spark
    written = lambda df, name: spark.read.parquet(save_table(df, fresh_location(spark, name)))
    parts = max(line_parts(store), int(spark.conf.get("spark.sql.shuffle.partitions")))
    dealt_out = store.replace(invoice=store["invoice"].repartition(parts, "invoice_id"))
    invoices = distinct_invoices(dealt_out).select("invoice_id", "customer_id", "invoice_date")
    buyers = invoices.select(F.count_distinct("customer_id")).first()[0]
    enough = lambda counts: counts.where(F.col("customers") >= F.lit(min_support) * buyers)

    known = store["genre"].select("genre_id", F.col("name").alias("genre_name")).dropDuplicates(["genre_id"])
    # A task holds its share of the catalogue in this join and lets the lines pass, instead of sorting them.
    tracks = store["track"].select("track_id", "genre_id").join(known.select("genre_id"), "genre_id").hint("shuffle_hash")
    baskets = store["invoice_line"].select("invoice_id", "track_id").join(tracks, "track_id").select("invoice_id", "genre_id").repartition(
        parts, "invoice_id"
    ).groupBy("invoice_id").agg(F.collect_set("genre_id").alias("genres"))
    # Numbering reads the orders twice, so they are stored first.
    held = written(invoices.join(baskets, "invoice_id"), "orders")
    orders = written(numbered_events(held, "customer_id", "invoice_date", "invoice_id"), "numbered-orders")
    firsts = written(
        orders.select("customer_id", F.explode("genres").alias("genre_id"), "position").groupBy("customer_id", "genre_id").agg(F.min("position").alias("position")),
        "first-orders",
    )
    single = enough(firsts.groupBy("genre_id").agg(F.count("customer_id").alias("customers")))
    names = {r.genre_id: r.genre_name for r in single.join(known, "genre_id").orderBy("genre_id").collect()}  # at most the store's genres
    genres = list(names)
    if not genres:
        return spark.createDataFrame([], "genre_ids array<bigint>, genre_names array<string>, customers bigint, support double, next_rate double")
    following = next_positions(orders, genres).repartition(parts, "customer_id", "position").persist(StorageLevel.DISK_ONLY)

    # While they are counted, sequences go by a hash; ``known_sequences`` tells which one it is.
    named = lambda genre_ids: F.xxhash64(genre_ids).alias("sequence")
    ends = firsts.where(F.col("genre_id").isin(genres)).select("customer_id", named(F.array("genre_id")), "position")
    known_sequences, found = spark.createDataFrame([([g],) for g in genres], "genre_ids array<bigint>").select(named("genre_ids"), "genre_ids"), []
    place = F.create_map(*[F.lit(value) for pair in enumerate(genres) for value in reversed(pair)])
    while True:
        frequent = enough(ends.groupBy("sequence").agg(F.count(F.lit(1)).alias("customers")))
        counts = written(frequent.join(known_sequences, "sequence").select("genre_ids", "customers"), "frequent-sequences")
        found.append(counts)
        # A longer sequence can only be frequent if it is so without its first genre, too.
        tails = counts.select(F.slice("genre_ids", 1, F.size("genre_ids") - 1).alias("inner"), F.element_at("genre_ids", -1).alias("last"))
        longer = written(
            counts.select("genre_ids", F.slice("genre_ids", 2, F.size("genre_ids")).alias("inner")).join(tails, "inner")
            .select(named("genre_ids"), F.element_at(place, F.col("last")).alias("place"), F.concat("genre_ids", F.array("last")).alias("genre_ids")), "longer-sequences"
        )
        if longer.isEmpty():
            break
        known_sequences = longer.select(named("genre_ids"), "genre_ids")
        growing = longer.groupBy("sequence").agg(F.collect_list(F.struct("place", named("genre_ids"))).alias("longer"))
        # What a sequence grows into is the same for all customers, so it is added after their rows have moved.
        grown = ends.join(growing, "sequence", "left_semi").join(following, ["customer_id", "position"]).join(growing, "sequence")
        ends = written(
            grown.select("customer_id", F.explode("longer").alias("longer"), "next")
            .select("customer_id", "longer.sequence", F.get("next", F.col("longer.place")).alias("position")).where("position IS NOT NULL"),
            "sequence-ends",
        )
    following.unpersist()
    every = found[0]
    for counts in found[1:]:
        every = every.unionByName(counts)
    before = every.select(F.col("genre_ids").alias("_before"), F.col("customers").alias("_customers"))
    start = F.slice("genre_ids", 1, F.size("genre_ids") - 1)
    titles = F.create_map(*[F.lit(value) for pair in names.items() for value in pair])
    return every.join(before, start == F.col("_before"), "left").select(
        "genre_ids", F.transform("genre_ids", lambda g: F.element_at(titles, g)).alias("genre_names"), "customers",
        (F.col("customers") / buyers).alias("support"), (F.col("customers") / F.coalesce("_customers", F.lit(buyers))).alias("next_rate"),
    )


def run_frequent_genre_sequences(spark: SparkSession, location: str) -> DataFrame:
    return frequent_genre_sequences(load_store(spark, location))
