"""storelens: Spark-native analytics for a digital music store.

The library binds the store's raw tables (customers, invoices, invoice lines and the
track catalogue), repairs and profiles them, and answers the store's business
questions -- product rankings, regional sales, purchasing behaviour, churn, risk,
lifetime value, basket affinity and campaign effects -- as lazy Spark DataFrames.

Layout:

* ``sources``   -- declared schemas, loading the store, writing tables and reports
* ``functions`` -- column helpers: exact decimal ratios, names, date anchors
* ``operators`` -- reusable relational building blocks (top-n, co-occurrence, ranks)
* ``plans``     -- the analyses and jobs, one function per business question
* ``streaming`` -- Structured Streaming jobs over arriving invoices
"""

from storelens.sources.store import Store, load_store

__all__ = ["Store", "load_store"]
