"""People who were entered as customers more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.operators.components import connected
from storelens.sources.store import Store, load_store

# Characters at the start of a shortened name that settle in which task it is compared.
FRONT = 5

# Names that a task compares at once, whatever the number of customers.
NAMES_PER_TASK = 10_000


def plain_text(value: str | Column) -> Column:
    """Lower case, white space around it removed and inside it made one space; NULL if nothing is left."""
    spaced = F.trim(F.regexp_replace(F.lower(F.col(value) if isinstance(value, str) else value), r"(?U)\s+", " "))
    return F.when(spaced != "", spaced)


def _left_over(text: Column, deletions: int) -> list[Column]:
    """``text``, and what is left of it after each number of deleted characters up to ``deletions``."""
    # Characters are deleted from left to right, so each choice comes up once.
    without = lambda t: F.transform(
        F.sequence(t.start, F.greatest(F.length(t.text), t.start)),
        lambda i: F.struct(F.concat(F.substring(t.text, 1, i - 1), F.substring(t.text, i + 1, F.length(t.text))).alias("text"), i.alias("start")),
    )
    found = [F.array(F.struct(text.alias("text"), F.lit(1).alias("start")))]
    for _ in range(deletions):
        found.append(F.flatten(F.transform(found[-1], without)))
    return [texts.getField("text") for texts in found]


def shortened(text: str, deletions: int) -> Column:
    """``text`` and all that is left of it after up to ``deletions`` deleted characters.

    Two texts at most that many edits apart have one of these in common.
    """
    return F.concat(*_left_over(F.col(text), deletions))


def fronts(text: str, deletions: int) -> Column:
    """All beginnings of the shortened forms of ``text``: ``front``, the ``rest`` of the text and the deletions ``left`` for it.

    Each ``front`` followed by a shortened form of its ``rest`` is a shortened form of ``text``.
    """
    found = []
    for used in range(deletions + 1):
        last = FRONT + used  # this character stays, so that each choice comes up once
        rest = F.substring(text, last + 1, 2**31 - 1)
        begun = _left_over(F.substring(text, 1, last - 1), used)[-1]
        found.append(F.transform(begun, lambda front: F.struct(
            F.concat(front, F.substring(text, last, 1)).alias("front"), rest.alias("rest"), F.lit(deletions - used).alias("left")
        )))
    return F.concat(*found)


def matching_customers(customers: DataFrame, max_edits: int = 2) -> DataFrame:
    """Links ``a``, ``b`` between matching customers; chains of links connect all that match.

    Equal emails, and equal names in one place, link to their first customer.  Different
    names are compared only if they share a shortened form in the same place, so no pair
    within ``max_edits`` is missed and common names don't meet all others.
    """
    rows = customers.select(
        "customer_id", plain_text("email").alias("email"), plain_text("city").alias("city"), plain_text("country").alias("country"),
        F.concat_ws(" ", first := plain_text("first_name"), last := plain_text("last_name")).alias("name"),
        (first.isNotNull() & last.isNotNull()).alias("named"),
    )
    emails = rows.where("email IS NOT NULL").select("customer_id", "email")
    same_email = emails.join(emails.groupBy("email").agg(F.min("customer_id").alias("first")), "email").select("customer_id", "first")

    place = ["city", "country", "name"]
    placed = rows.where("named AND city IS NOT NULL AND country IS NOT NULL").select("customer_id", *place)
    people = placed.groupBy(*place).agg(F.min("customer_id").alias("first"))
    same_name = placed.join(people, place).select("customer_id", "first")
    # There are over a hundred forms for each name, so only their fronts are dealt out, by a hash, and
    # completed where they arrive.  Names that share a whole form there are compared in full.
    parts = max(customers.sparkSession.sparkContext.defaultParallelism, -(-customers.count() // NAMES_PER_TASK))
    spread = people.where("first IS NOT NULL").repartition(parts, "first")
    begun = spread.select("first", "city", "country", F.inline(fronts("name", max_edits))).select(
        "first", F.xxhash64("front", "city", "country").alias("form"), "rest", "left"
    ).repartition(parts, "form")
    endings = F.coalesce(*[F.when(F.col("left") == left, shortened("rest", left)) for left in range(max_edits + 1)])
    forms = begun.select("first", "form", F.explode(endings).alias("ending")).withColumn("ending", F.xxhash64("ending"))
    same_form = Window.partitionBy("form", "ending")
    shared = forms.withColumns({"low": F.min("first").over(same_form), "high": F.max("first").over(same_form)}).where("low < high")
    meeting = shared.groupBy("form", "ending").agg(F.collect_set("first").alias("others"))
    pairs = meeting.select(F.explode("others").alias("first"), "others").select("first", F.explode("others").alias("other")).where("other < first").distinct()
    others = people.select(F.col("first").alias("other"), *[F.col(c).alias(f"other_{c}") for c in place])
    near = pairs.join(people, "first").join(others, "other").where(
        (F.col("city") == F.col("other_city")) & (F.col("country") == F.col("other_country")) & (F.levenshtein("name", "other_name") <= max_edits)
    )
    links = same_email.unionByName(same_name).where("customer_id <> first").select(F.col("customer_id").alias("a"), F.col("first").alias("b"))
    return links.unionByName(near.select(F.col("first").alias("a"), F.col("other").alias("b"))).distinct()


def duplicate_customers(store: Store, max_edits: int = 2) -> DataFrame:
    """Customers that match another one, with the smallest id of the same person and the person's number of entries."""
    people = connected(matching_customers(store["store_customer"], max_edits))
    return people.join(people.groupBy("root").agg(F.count(F.lit(1)).alias("entries")), "root").select(
        F.col("node").alias("customer_id"), F.col("root").alias("person_id"), "entries"
    )


def run_duplicate_customers(spark: SparkSession, location: str) -> DataFrame:
    return duplicate_customers(load_store(spark, location))


# Compares all pairs of customers in a place.
DUPLICATE_CUSTOMERS_SQL = r"""
WITH RECURSIVE plain AS (
    SELECT customer_id, nullif(trim(regexp_replace(lower(email), '\s+', ' ', 'g')), '') AS email,
           nullif(trim(regexp_replace(lower(city), '\s+', ' ', 'g')), '') AS city, nullif(trim(regexp_replace(lower(country), '\s+', ' ', 'g')), '') AS country,
           nullif(trim(regexp_replace(lower(first_name), '\s+', ' ', 'g')), '') || ' ' || nullif(trim(regexp_replace(lower(last_name), '\s+', ' ', 'g')), '') AS name
    FROM store_customer
), pairs AS (
    SELECT a.customer_id AS a, b.customer_id AS b FROM plain a JOIN plain b ON a.customer_id <> b.customer_id AND a.email = b.email
    UNION
    SELECT a.customer_id, b.customer_id FROM plain a JOIN plain b ON a.customer_id <> b.customer_id AND a.city = b.city AND a.country = b.country
    WHERE levenshtein(a.name, b.name) <= 2
), reached AS (
    SELECT a AS customer_id, a AS other FROM pairs UNION SELECT r.customer_id, p.b FROM reached r JOIN pairs p ON r.other = p.a
), people AS (SELECT customer_id, min(other) AS person_id FROM reached GROUP BY customer_id)
SELECT customer_id, person_id, count(*) OVER (PARTITION BY person_id) AS entries FROM people
"""
