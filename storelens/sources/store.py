"""Binding the store's tables by name.

``load_store`` reads each table from one location, checks it against its declared
schema and returns a ``Store``: an immutable mapping from table name to DataFrame.
Nothing is read beyond file metadata until a query runs.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.sources.schema import OPTIONAL, REQUIRED, SCHEMAS, TABLES, SchemaMismatch, check_columns


@dataclass(frozen=True)
class Store(Mapping[str, DataFrame]):
    """The store's tables by name; every analysis takes one of these first."""

    tables: Mapping[str, DataFrame] = field(default_factory=dict)
    counts: dict[str, int] = field(default_factory=dict, repr=False, compare=False)

    def __getitem__(self, name: str) -> DataFrame:
        try:
            return self.tables[name]
        except KeyError:
            raise KeyError(f"the store has no table {name!r}") from None

    def __iter__(self) -> Iterator[str]:
        return iter(self.tables)

    def __len__(self) -> int:
        return len(self.tables)

    def replace(self, **tables: DataFrame) -> "Store":
        """A store with some tables swapped, e.g. the repaired customer table."""
        return Store({**self.tables, **tables}, {name: rows for name, rows in self.counts.items() if name not in tables})

    def row_count(self, name: str) -> int:
        """How many rows a table has; they are counted only once."""
        if name not in self.counts:
            self.counts[name] = self[name].count()
        return self.counts[name]

    @property
    def spark(self) -> SparkSession:
        return self["invoice"].sparkSession


def _is_missing_path(error: AnalysisException) -> bool:
    text = str(error)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text


def _read_table(spark: SparkSession, location: str, name: str, fmt: str) -> DataFrame | None:
    """Read ``<location>/<name>.<fmt>`` or ``<location>/<name>``; None if neither exists."""
    for path in (f"{location}/{name}.{fmt}", f"{location}/{name}"):
        reader = spark.read.format(fmt)
        if fmt in ("csv", "json"):
            reader = reader.schema(SCHEMAS[name]).option("header", True)
        try:
            return reader.load(path)
        except AnalysisException as error:
            if _is_missing_path(error):
                continue
            raise
    return None


def bind_table(name: str, df: DataFrame) -> DataFrame:
    """Check ``df`` against the declared schema of ``name`` and cast declared columns in place."""
    check_columns(name, df.schema)
    declared = {f.name: f.dataType for f in SCHEMAS[name].fields}
    return df.select(
        *[
            F.col(c).cast(declared[c]).alias(c) if c in declared and df.schema[c].dataType != declared[c] else F.col(c)
            for c in df.columns
        ]
    )


def load_store(spark: SparkSession, location: str, format: str = "parquet", tables: tuple[str, ...] = TABLES) -> Store:
    """Bind the store's tables stored under ``location``.

    The six sales and catalogue tables are required; genre, media_type, employee,
    playlist and playlist_track are optional and simply absent from the result when
    not found.  A missing required table, or a declared column that is absent or of an
    incompatible type, raises ``SchemaMismatch`` naming the table and column.
    """
    bound: dict[str, DataFrame] = {}
    for name in tables:
        df = _read_table(spark, location.rstrip("/"), name, format)
        if df is None:
            if name in REQUIRED:
                raise SchemaMismatch(f"required table {name} not found under {location}")
            continue
        bound[name] = bind_table(name, df)
    return Store(bound)


def store_from_frames(frames: Mapping[str, DataFrame]) -> Store:
    """A store over DataFrames that are already loaded (from a catalog, JDBC or tests)."""
    missing = [name for name in REQUIRED if name not in frames]
    if missing:
        raise SchemaMismatch(f"required table {missing[0]} not given")
    return Store({name: bind_table(name, df) for name, df in frames.items() if name in SCHEMAS})


def table_row_counts(store: Store) -> DataFrame:
    """One row per bound table: ``table_name`` and ``row_count`` (all rows, copies included)."""
    parts = [
        store[name].select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        for name in TABLES
        if name in store
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def scan_table(store: Store, name: str = "invoice") -> DataFrame:
    """Every row and column of one store table, exactly as stored."""
    if name not in SCHEMAS:
        raise ValueError(f"unknown store table {name!r}; expected one of {', '.join(TABLES)}")
    return store[name]


__all__ = ["Store", "load_store", "store_from_frames", "table_row_counts", "scan_table", "OPTIONAL"]
