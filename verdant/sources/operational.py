"""Operational tables of the app, read from a folder of Parquet tables or over JDBC.

Each table sits at ``<root>/<name>.parquet``.  Reads are lazy: filters and column choices
made later reach the Parquet scan (or the JDBC query) through Catalyst.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from verdant.config import CHANGE_COLUMNS
from verdant.sources import storage

# The ten operational tables of the app, as stored.
OPERATIONAL_TABLES = (
    "users",
    "products",
    "product_impact_categories",
    "impact_categories",
    "shop_transactions",
    "transaction_items",
    "challenges",
    "challenge_impact_categories",
    "challenge_logs",
    "challenge_confirmations",
)


# Kept by hand in the app and not part of the daily extract.
NOT_EXTRACTED = ("vouchers",)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """An operational table ``<root>/<name>.parquet`` (lazy)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stream_path(root: str, name: str) -> str:
    """Path by which a stream reads ``<root>/<name>.parquet``, be it one file or a folder of files.

    It is a pattern that only this name fits, since a stream refuses the plain path of a file.
    """
    return f"{root.rstrip('/')}/{name}.parque[t]"


def is_operational_schema(columns: list[str], change_columns=CHANGE_COLUMNS) -> bool:
    """An operational table starts with ``id`` and has every change column."""
    return bool(columns) and columns[0] == "id" and all(c in columns for c in change_columns)


# Column names of Parquet tables already looked at, by (path, modification time, length):
# footers of unchanged files are not read again within a session.
_COLUMNS_SEEN: dict[tuple[str, int, int], list[str]] = {}


def discover_operational_tables(
    spark: SparkSession, root: str, change_columns=CHANGE_COLUMNS, skip: tuple[str, ...] = NOT_EXTRACTED
) -> list[str]:
    """Names of the tables under ``root`` that look operational (read from Parquet footers only,
    several at a time), without those in ``skip``."""
    root = root.rstrip("/")
    entries = [(n[: -len(".parquet")], m, size) for n, m, size in storage.list_status(spark, root) if n.endswith(".parquet") and n[: -len(".parquet")] not in skip]

    def columns(entry: tuple[str, int, int]) -> list[str]:
        name, mtime, size = entry
        key = (f"{root}/{name}.parquet", mtime, size)
        if key not in _COLUMNS_SEEN:
            _COLUMNS_SEEN[key] = read_table(spark, root, name).columns
        return _COLUMNS_SEEN[key]

    with ThreadPoolExecutor(max_workers=8) as pool:
        found = list(pool.map(columns, entries))
    return [e[0] for e, cols in zip(entries, found) if is_operational_schema(cols, change_columns)]


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: str | None = None,
    upper_bound: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read an operational table over JDBC with wall-clock (NTZ) times.

    With a partition column and bounds the read is split into ``num_partitions`` parallel
    range queries; later ``where`` clauses are pushed into each query.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    reader = reader.option("preferTimestampNTZ", "true")
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", str(num_partitions or 8))
        )
    return reader.load()
