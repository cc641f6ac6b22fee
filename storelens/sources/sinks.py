"""Writing tables and reports.

Tables are written as Parquet.  ``save_table`` replaces whatever an earlier run of the
same job wrote at the location (so a rerun never appends twice); callers choose a
location different from the one they read.  ``export_report`` writes CSV with a
header line for spreadsheets and refuses to touch an existing folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def save_table(df: DataFrame, location: str, partition_by: Sequence[str] = (), format: str = "parquet") -> str:
    """Write ``df`` to ``location``, replacing an earlier write there; return the location."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static").format(format)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(location)
    return location


def read_back(spark: SparkSession, location: str, columns: Sequence[str] | None = None, format: str = "parquet") -> DataFrame:
    """Read a written table, with its columns in ``columns`` order (partition columns included)."""
    df = spark.read.format(format).load(location)
    return df.select(*columns) if columns else df


def _exists(spark: SparkSession, location: str) -> bool:
    try:
        spark.read.format("text").load(location).limit(0).collect()
        return True
    except AnalysisException:
        return False


def export_report(df: DataFrame, location: str) -> DataFrame:
    """Write ``df`` as CSV with a header line into a new folder and return what a reader finds there.

    Every value is written as text: NULL as an empty field, empty text as ``""``,
    decimals in plain notation.
    Fields with commas, quotes or line breaks are quoted, so they read back unchanged.
    """
    spark = df.sparkSession
    if _exists(spark, location):
        raise FileExistsError(f"{location} already exists; reports are only written to new folders")
    as_text = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
    (
        as_text.write.mode("errorifexists")
        .option("header", True).option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(location)
    )
    return (
        # An unquoted empty field is NULL and a quoted one ("") is empty text; the
        # reader's NULL marker is set apart from "" so the two stay distinct.
        spark.read.option("header", True).option("escape", '"').option("multiLine", True)
        .option("nullValue", "\u0000").option("emptyValue", "")
        .schema(", ".join(f"`{c}` string" for c in df.columns))
        .csv(location)
    )
