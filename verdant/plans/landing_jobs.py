"""CSV export, daily landing publication, typed load of a landed file, and inferred scans."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.config import app_table_name
from verdant.functions.time import as_date
from verdant.operators.clean import landed_rows
from verdant.operators.extract import changed_on
from verdant.plans.db_job import land_day, landing_path
from verdant.schemas import WAREHOUSE_SPECS
from verdant.session import scratch_dir
from verdant.sinks.csv import read_csv_inferred, read_csv_typed, write_csv
from verdant.sources import storage
from verdant.sources.operational import discover_operational_tables, read_table


def csv_export(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV with a header and return the files read back with its own types."""
    write_csv(df, path)
    return read_csv_typed(spark, path, df.schema)


def landing_publish(spark: SparkSession, tables_root: str, landing_root: str, day) -> DataFrame:
    """Publish day ``day``'s landed tables and report what the landing root now holds for it."""
    day = as_date(day)
    names = discover_operational_tables(spark, tables_root)
    tables = {n: read_table(spark, tables_root, n) for n in names}
    land_day(spark, tables, landing_root, day)
    parts = []
    for n in names:
        app = app_table_name(n)
        back = read_csv_typed(spark, landing_path(landing_root, day, n), WAREHOUSE_SPECS[app].schema)
        parts.append(
            back.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(day).alias("landing_date"),
                F.lit(app).alias("table_name"),
                F.lit(f"{day.isoformat()}/{app}.csv").alias("relative_path"),
                "row_count",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def csv_inferred_scan(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Every ``*.csv`` entry of ``folder`` (file or part-file folder) as a table named by its stem."""
    return {
        entry[: -len(".csv")]: read_csv_inferred(spark, f"{folder.rstrip('/')}/{entry}")
        for entry in storage.list_names(spark, folder)
        if entry.endswith(".csv")
    }


def inferred_schema_report(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, position, column_name, inferred_type, row_count of every scanned table."""
    parts = []
    for name, df in tables.items():
        cols = F.explode(
            F.array(
                *[
                    F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                             F.lit(f.dataType.simpleString()).alias("inferred_type"))
                    for i, f in enumerate(df.schema.fields)
                ]
            )
        )
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), cols.alias("c"), "row_count"
            ).select("table_name", "c.position", "c.column_name", "c.inferred_type", "row_count")
        )
    return reduce(DataFrame.unionByName, parts)


def run_csv_export(spark: SparkSession, root: str, table="challenge_confirmations") -> DataFrame:
    """Write one operational table as CSV and read it back with its own types."""
    return csv_export(spark, read_table(spark, root, table), scratch_dir(spark, "export") + f"/{table}.csv")


def run_landing_publish(spark: SparkSession, root: str, day="2024-06-19") -> DataFrame:
    """Publish ``day``'s landed tables into a fresh landing folder; counts read back."""
    return landing_publish(spark, root, scratch_dir(spark, "landing"), day)


def run_csv_typed_load(spark: SparkSession, root: str, table="challenge_logs") -> DataFrame:
    """Land the whole table as CSV and load it back against the declared warehouse schema."""
    path = scratch_dir(spark, "typed-load") + f"/{app_table_name(table)}.csv"
    write_csv(landed_rows(read_table(spark, root, table), table), path)
    return read_csv_typed(spark, path, WAREHOUSE_SPECS[app_table_name(table)].schema)


def run_csv_inferred_scan(spark: SparkSession, root: str) -> DataFrame:
    """Export every operational table as CSV into one folder, then scan it with inferred types."""
    folder = scratch_dir(spark, "inferred-scan")
    for name in discover_operational_tables(spark, root):
        write_csv(read_table(spark, root, name), f"{folder}/{name}.csv")
    return inferred_schema_report(csv_inferred_scan(spark, folder))


def run_changed_rows_landed(spark: SparkSession, root: str, day, table: str) -> DataFrame:
    """One table's rows of ``day`` as they are landed."""
    return landed_rows(changed_on(read_table(spark, root, table), day), table)


CSV_EXPORT_SQL = """
SELECT id, created_at, updated_at, deleted_at, NULLIF(challenge_id, '') AS challenge_id, NULLIF(user_id, '') AS user_id,
       NULLIF(description, '') AS description, date_upload, NULLIF(status, '') AS status
FROM challenge_confirmations
"""

CSV_TYPED_LOAD_SQL = """
SELECT DISTINCT id AS challenge_logs_id, date_trunc('second', created_at) AS created_at,
       date_trunc('second', updated_at) AS updated_at, date_trunc('second', deleted_at) AS deleted_at,
       NULLIF(user_id, '') AS user_id, NULLIF(challenge_id, '') AS challenge_id, NULLIF(status, '') AS status
FROM (SELECT DISTINCT * FROM challenge_logs)
"""
