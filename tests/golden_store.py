"""A tiny hand-built store whose analysis results are worked out by hand.

Six customers, five tracks and eleven invoices exercise the awkward cases: a header
total spread over several lines, a track name shared by two albums, lower-case genre
text, purchases exactly on churn cutoffs and on a campaign's last day (at midnight and
at noon), a customer billed in another country than their residence, and NULLs in
optional fields.  All names and values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from storelens.sources.schema import SCHEMAS
from storelens.sources.store import Store, store_from_frames

D = Decimal


def _ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


CUSTOMERS = [
    (1, "Ada", "One", "USA", "CA", "Fresno"),
    (2, "Bo", "Two", "USA", "CA", "Fresno"),
    (3, "Cy", "Three", "USA", "NY", "Albany"),
    (4, "Di", "Four", "France", None, "Paris"),
    (5, "Ed", "Five", "France", None, "Lyon"),
    (6, "Flo", "Six", "Chile", None, "Arica"),
]

TRACKS = [(1, "Intro", 1, 1, "x"), (2, "Anthem", 1, 1, None), (3, "Intro", 2, 1, "x"), (4, "Blue", 3, 2, None),
          (5, "Forge", 3, 3, "x")]

INVOICES = [
    (1, 1, "2018-12-31", "USA", "4.00", [(1, "1.00", 1), (2, "1.00", 1), (4, "2.00", 1)]),
    (2, 1, "2019-01-01", "USA", "4.00", [(3, "1.00", 1), (5, "3.00", 1)]),
    (3, 1, "2019-12-31", "USA", "4.00", [(4, "2.00", 2)]),
    (4, 1, "2020-01-01", "Canada", "3.00", [(5, "3.00", 1)]),
    (5, 1, "2020-11-15", "USA", "4.00", [(1, "1.00", 4)]),
    (6, 1, "2020-12-30", "USA", "4.00", [(2, "1.00", 4)]),
    (7, 2, "2019-03-31", "USA", "1.00", [(1, "1.00", 1)]),
    (8, 2, "2020-09-30", "USA", "1.01", [(2, "1.01", 1)]),
    (9, 3, "2020-06-30", "USA", "7.00", [(4, "2.00", 1), (5, "5.00", 1)]),
    (10, 4, "2019-03-31 12:00:00", "France", "2.00", [(1, "1.00", 2)]),
    (11, 5, "2019-12-30", "France", "2.00", [(4, "2.00", 1)]),
]


def golden_store(spark: SparkSession, customers=None, tracks=None, invoices=None) -> Store:
    customers = CUSTOMERS if customers is None else customers
    tracks = TRACKS if tracks is None else tracks
    invoices = INVOICES if invoices is None else invoices
    home = {c[0]: c for c in customers}
    cust_rows = [
        (cid, first, last, "x" if cid == 1 else None, None, city, state, country,
         "x" if cid == 1 else None, "x" if cid == 1 else None, "x" if cid == 1 else None, None, None)
        for cid, first, last, country, state, city in customers
    ]
    inv_rows, line_rows = [], []
    line_id = 0
    for iid, cid, when, country, total, lines in invoices:
        c = home.get(cid)
        inv_rows.append((iid, cid, _ts(when), None, c[5] if c else None, c[4] if c else None, country, None, D(total)))
        for track_id, price, qty in lines:
            line_id += 1
            line_rows.append((line_id, iid, track_id, D(price), qty))
    frames = {
        "store_customer": spark.createDataFrame(cust_rows, SCHEMAS["store_customer"]),
        "invoice": spark.createDataFrame(inv_rows, SCHEMAS["invoice"]),
        "invoice_line": spark.createDataFrame(line_rows, SCHEMAS["invoice_line"]),
        "track": spark.createDataFrame(
            [(tid, name, alb, 1, gen, comp, 1000, 10, D("0.99")) for tid, name, alb, gen, comp in tracks],
            SCHEMAS["track"]),
        "album": spark.createDataFrame([(1, "First", 1), (2, "Second", 1), (3, "Third", 2)], SCHEMAS["album"]),
        "artist": spark.createDataFrame([(1, "Alpha"), (2, "Beta")], SCHEMAS["artist"]),
        "genre": spark.createDataFrame([(1, "Rock"), (2, "Jazz"), (3, "metal")], SCHEMAS["genre"]),
    }
    return store_from_frames(frames)
