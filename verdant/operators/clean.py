"""Profiling and cleaning of change extracts before landing.

Landing a table's rows means: drop whole-row repeats, rename ``id`` to ``<table>_id`` and floor
the known date-time columns to whole seconds (in that order, so rows that differ only in
sub-second times can repeat after flooring).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.config import DATETIME_COLUMNS, app_table_name
from verdant.functions.time import floor_to_second

COUNT = "__rows"


def rename_id_column(df: DataFrame, table: str) -> DataFrame:
    """Rename ``id`` to ``<app table name>_id`` in place; a table without ``id`` is unchanged."""
    if "id" not in df.columns:
        return df
    return df.withColumnRenamed("id", f"{app_table_name(table)}_id")


def normalize_datetimes(df: DataFrame, columns=DATETIME_COLUMNS) -> DataFrame:
    """Floor each known date-time column present to the whole second; others are unchanged."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: floor_to_second(F.col(c)) for c in present})


def drop_duplicates(df: DataFrame) -> DataFrame:
    """One row per distinct full row (NULL equals NULL, exact text and microsecond times)."""
    return df.dropDuplicates()


def landed_rows(df: DataFrame, table: str) -> DataFrame:
    """Rows as landed: repeats dropped, id renamed, date-times floored."""
    return normalize_datetimes(rename_id_column(drop_duplicates(df), table))


def null_profile(df: DataFrame, table: str) -> DataFrame:
    """table_name, column_name, null_count, row_count for every column (one scan, no shuffle)."""
    stats = df.agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)],
    )
    cells = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count")) for i, c in enumerate(df.columns)])
    )
    return stats.select(F.lit(app_table_name(table)).alias("table_name"), cells.alias("c"), "row_count").select(
        "table_name", "c.column_name", "c.null_count", "row_count"
    )


def row_groups(df: DataFrame) -> DataFrame:
    """Distinct full rows with their multiplicity (one shuffle; map-side combine folds repeats)."""
    return df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias(COUNT))


def duplicate_count(df: DataFrame, table: str) -> DataFrame:
    """table_name, row_count, distinct_rows, repeated_rows; rows holding NULLs still repeat."""
    return (
        row_groups(df)
        .agg(F.sum(COUNT).alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .select(
            F.lit(app_table_name(table)).alias("table_name"),
            F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
            F.col("distinct_rows").cast("bigint"),
            (F.coalesce(F.col("row_count"), F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
        )
    )


def union_all(parts: list[DataFrame]) -> DataFrame:
    """Union of DataFrames with the same columns, by name."""
    return reduce(DataFrame.unionByName, parts)
