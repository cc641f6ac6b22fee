"""Groups of rows that chains of links connect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.session import fresh_location
from storelens.sources.sinks import save_table


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for every node of the links ``a``, ``b``.

    Every node takes the smallest root among itself and its neighbours, and then the root
    of that root, so the number of rounds grows with the logarithm of the longest chain.
    Each round is written to shared storage; only a count reaches the driver.
    """
    spark = links.sparkSession
    written = lambda df: spark.read.parquet(save_table(df, fresh_location(spark, "components")))
    both = written(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a <> b").distinct())
    roots = written(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("root")))
    while True:
        near = both.join(roots, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("near"))
        lower = roots.join(near, F.col("node") == F.col("a")).select("node", "root", F.least("root", "near").alias("low"))
        above = roots.select(F.col("node").alias("low"), F.col("root").alias("above"))
        moved = written(lower.join(above, "low").select("node", F.least("low", "above").alias("root"), (F.col("root") != F.least("low", "above")).alias("moved")))
        roots = moved.select("node", "root")
        if moved.where("moved").isEmpty():
            return roots
