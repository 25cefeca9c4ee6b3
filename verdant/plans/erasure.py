"""Erases the personal data of deleted accounts from the warehouse and from landed files.

Rows stay, with every value that facts and reports use; only what tells who someone is becomes NULL.
Landed files come first, so that no reload can bring back what the warehouse has lost.  Each table's
files are rewritten apart and listed before the first of them is moved into place; an erasure that
stops is finished by the next one, and has lost no row.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.operators.clean import landed_rows
from verdant.plans.db_job import landing_path
from verdant.plans.warehouse_jobs import table_path
from verdant.schemas import WAREHOUSE_SPECS
from verdant.session import scratch_dir
from verdant.sinks import warehouse
from verdant.sinks.csv import read_csv_typed, replace_csv, stage_daily_csv, write_csv
from verdant.sources import storage
from verdant.sources.operational import read_table


@dataclass(frozen=True)
class Personal:
    """Whose row it is, and the columns that say who that is."""

    owner: str
    columns: tuple[str, ...]


PERSONAL = {
    "users": Personal("users_id", ("name", "email", "username", "password", "address", "gender", "phone", "avatar_url")),
    "transactions": Personal("user_id", ("address", "snap_url")),
    "challenge_confirmations": Personal("user_id", ("description",)),
}
STORED_NAMES = {"users": "users", "transactions": "shop_transactions", "challenge_confirmations": "challenge_confirmations"}

ERASURES, READY, DONE = "_erasures", "_READY", "_DONE"
_DAY = re.compile(r"\d{4}-\d{2}-\d{2}")


def deleted_accounts(spark: SparkSession, warehouse_root: str) -> DataFrame:
    """Ids (``gone``) of the accounts that the users table marks as deleted."""
    users = warehouse.read_table(spark, table_path(warehouse_root, "users"), WAREHOUSE_SPECS["users"])
    return users.where("deleted_at IS NOT NULL AND users_id IS NOT NULL").select(F.col("users_id").alias("gone")).distinct()


def _holds_data(table: str) -> Column:
    return reduce(lambda a, b: a | b, (F.col(c).isNotNull() for c in PERSONAL[table].columns))


def to_erase(rows: DataFrame, table: str, gone: DataFrame) -> DataFrame:
    """Rows of deleted accounts that still hold personal data."""
    return rows.where(_holds_data(table)).join(gone, F.col(PERSONAL[table].owner) == F.col("gone"), "left_semi")


def erased(rows: DataFrame, table: str, gone: DataFrame) -> DataFrame:
    """All rows, those of deleted accounts without their personal data."""
    joined = rows.join(gone, F.col(PERSONAL[table].owner) == F.col("gone"), "left")
    return joined.withColumns({c: F.when(F.col("gone").isNull(), F.col(c)) for c in PERSONAL[table].columns}).drop("gone")


def finish_erasures(spark: SparkSession, landing_root: str) -> None:
    """Moves into place what a stopped erasure had already rewritten."""
    root = f"{landing_root.rstrip('/')}/{ERASURES}"
    for name in storage.list_names(spark, root):
        names = storage.list_names(spark, f"{root}/{name}")
        if READY in names and DONE not in names:
            for new, path, aside in json.loads(storage.read_text(spark, f"{root}/{name}/{READY}")):
                replace_csv(spark, new, path, aside)
            storage.write_text(spark, f"{root}/{name}/{DONE}", "")


def erase_landed_files(spark: SparkSession, landing_root: str, table: str, gone: DataFrame) -> None:
    """Erases deleted accounts from a table's landed files of every day; only files with such data
    are rewritten.  Files that a landing run left in its own staging folder are not searched."""
    root, spec = landing_root.rstrip("/"), WAREHOUSE_SPECS[table]
    by_file: dict[str, list[dt.date]] = {}
    for day in filter(_DAY.fullmatch, storage.list_names(spark, root)):
        for file in storage.list_names(spark, f"{root}/{day}"):
            if file.replace("-", "_") == f"{table}.csv":
                by_file.setdefault(file, []).append(dt.date.fromisoformat(day))
    for file, days in by_file.items():
        rows = read_csv_typed(spark, [f"{root}/{d.isoformat()}/{file}" for d in days], spec.schema)
        rows = rows.withColumn("landing_date", F.regexp_extract("_metadata.file_path", rf".*/(\d{{4}}-\d{{2}}-\d{{2}})/{re.escape(file)}", 1).cast("date"))
        affected = sorted(r[0] for r in to_erase(rows, table, gone).select("landing_date").distinct().collect())
        if not affected:
            continue
        staging = f"{root}/{ERASURES}/{uuid.uuid4().hex[:12]}"
        clean = erased(rows.where(F.col("landing_date").isin(*affected)), table, gone)
        moves = stage_daily_csv(spark, clean, "landing_date", affected, lambda day: f"{root}/{day.isoformat()}/{file}", staging)
        storage.write_text(spark, f"{staging}/{READY}", json.dumps(moves))
        finish_erasures(spark, root)


def erase_table(spark: SparkSession, warehouse_root: str, table: str, gone: DataFrame) -> int:
    """Erases deleted accounts from a warehouse table, month by month where there are any, and from
    its earlier states; returns the rows that lost a value."""
    path, spec = table_path(warehouse_root, table), WAREHOUSE_SPECS[table]
    rows = warehouse.read_table(spark, path, spec)
    months = to_erase(rows, table, gone).groupBy(*warehouse.partition_columns(spec)).count().collect()
    if months:
        warehouse.rewrite_partitions(spark, path, spec, [r[:-1] for r in months], lambda part: erased(part, table, gone))
    warehouse.empty_retired_folders(spark, path, spec)
    return sum(r[-1] for r in months)


def erase_deleted_users(spark: SparkSession, warehouse_root: str, landing_root: str) -> DataFrame:
    """Erases every deleted account; one row for each table: its rows, those that lost at least one
    value, and those of deleted accounts that still hold one (none).  A second run erases nothing."""
    ids = f"{scratch_dir(spark, 'erasure')}/gone"
    deleted_accounts(spark, warehouse_root).write.parquet(ids)
    gone = spark.read.schema("gone string").parquet(ids)
    finish_erasures(spark, landing_root)
    for table in PERSONAL:
        erase_landed_files(spark, landing_root, table, gone)
    report = []
    for table in PERSONAL:
        lost = erase_table(spark, warehouse_root, table, gone)
        rows = warehouse.read_table(spark, table_path(warehouse_root, table), WAREHOUSE_SPECS[table])
        report.append((table, rows.count(), lost, to_erase(rows, table, gone).count()))
    return spark.createDataFrame(report, "table_name string, row_count long, erased_rows long, left_rows long")


def load_whole_tables(spark: SparkSession, root: str, warehouse_root: str, landing_root: str, day: dt.date) -> None:
    """Lands every row of the tables with personal data as the files of ``day``, and loads them."""
    for table, stored in STORED_NAMES.items():
        rows = landed_rows(read_table(spark, root, stored), stored)
        write_csv(rows, landing_path(landing_root, day, stored))
        warehouse.merge_upsert(spark, table_path(warehouse_root, table), WAREHOUSE_SPECS[table], rows)


def run_erase_deleted_users(spark: SparkSession, root: str, day: dt.date = dt.date(2024, 7, 14)) -> DataFrame:
    """The erasure over a fresh warehouse and landing folder that hold all rows."""
    work = scratch_dir(spark, "erasure")
    load_whole_tables(spark, root, f"{work}/warehouse", f"{work}/landing", day)
    return erase_deleted_users(spark, f"{work}/warehouse", f"{work}/landing")


def _erased_sql(stored: str, owner: str, columns: tuple[str, ...]) -> str:
    holds = " OR ".join(f"{c} IS NOT NULL" for c in columns)
    table = next(t for t, s in STORED_NAMES.items() if s == stored)
    return (
        f"SELECT '{table}' AS table_name, count(*) AS row_count, "
        f"count(*) FILTER (WHERE ({holds}) AND {owner} IN (SELECT id FROM users WHERE deleted_at IS NOT NULL)) AS erased_rows, 0 AS left_rows "
        f"FROM (SELECT DISTINCT * FROM {stored})"
    )


ERASE_DELETED_USERS_SQL = "\nUNION ALL\n".join(
    _erased_sql(STORED_NAMES[t], "id" if t == "users" else p.owner, p.columns) for t, p in PERSONAL.items()
)
