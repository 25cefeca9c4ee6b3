"""The daily log job: one local day's marked log lines into three landed event tables.

Entries are chosen by their own timestamp (a range pushed into the scan), parsed once per pass
of days, stored for the three writes (one partitioned write per event table) and landed as
``<root>/<day>/<event table>.csv``.  Counts for a range of days come from one aggregation;
days are marked complete in date order, so a stopped backfill resumes where it stopped.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.config import LOCAL_TZ
from verdant.functions.time import as_date, days_between
from verdant.operators.events import EVENT_ROWS_SCHEMA, event_rows, events_of_table, local_days_filter
from verdant.schemas import EVENT_TABLES, WAREHOUSE_SPECS
from verdant.session import scratch_dir
from verdant.sinks.csv import read_csv_typed, write_daily_csv
from verdant.sources import storage
from verdant.sources.logs import read_log_entries

COMPLETE_MARKER = "_LOGS_COMPLETE"


def land_log_days(spark: SparkSession, entries: DataFrame, landing_root: str, days: list[dt.date], tz: str = LOCAL_TZ) -> None:
    """Land the three event files of each of ``days`` (one parse; one partitioned write per
    event table), then mark the days complete in date order."""
    days = sorted(days)
    root = landing_root.rstrip("/")
    staging = f"{root}/_staging-{uuid.uuid4().hex[:12]}"
    runs = {d: storage.begin_run(spark, f"{root}/{d.isoformat()}", COMPLETE_MARKER) for d in days}
    chosen = event_rows(local_days_filter(entries, days[0], days[-1], tz), tz).where(F.col("local_date").isin(*days))
    chosen.write.partitionBy("event_table").parquet(f"{staging}/events")
    events = spark.read.schema(EVENT_ROWS_SCHEMA).parquet(f"{staging}/events")

    def write_one(table: str) -> None:
        rows = events_of_table(events, table, keep_date=True)
        write_daily_csv(spark, rows, "local_date", days, lambda d: f"{root}/{d.isoformat()}/{table}.csv", f"{staging}/{table}")

    with ThreadPoolExecutor(max_workers=len(EVENT_TABLES)) as pool:
        list(pool.map(write_one, EVENT_TABLES))
    storage.remove_own_folder(spark, staging)  # kept after a failure: it may hold the only copy of replaced files
    for day in days:
        storage.finish_run(spark, f"{root}/{day.isoformat()}", COMPLETE_MARKER, runs[day])


def land_log_day(spark: SparkSession, entries: DataFrame, landing_root: str, day, tz: str = LOCAL_TZ) -> None:
    """Land the three event files of one local day (see :func:`land_log_days`)."""
    land_log_days(spark, entries, landing_root, [as_date(day)], tz)


def read_landed_events(spark: SparkSession, landing_root: str, day) -> DataFrame:
    """One day's landed event files as rows (event_table, local_date, timestamp, user_id, argument)."""
    day = as_date(day)
    parts = []
    for table in EVENT_TABLES:
        rows = read_csv_typed(spark, f"{landing_root.rstrip('/')}/{day.isoformat()}/{table}.csv", WAREHOUSE_SPECS[table].schema)
        parts.append(rows.toDF("timestamp", "user_id", "argument").select(F.lit(table).alias("event_table"), F.lit(day).alias("local_date"), "*"))
    return reduce(DataFrame.unionByName, parts)


def log_daily_run(spark: SparkSession, entries: DataFrame, landing_root: str, day, tz: str = LOCAL_TZ) -> DataFrame:
    """Land one local day's three event files and return their rows, read back from the files."""
    land_log_day(spark, entries, landing_root, day, tz)
    return read_landed_events(spark, landing_root, day)


def event_counts(entries: DataFrame, days: list[dt.date], tz: str = LOCAL_TZ) -> DataFrame:
    """local_date, event_table, event_rows for every day and event table, zeros included."""
    spark = entries.sparkSession
    lo = min(days)
    hi = max(days)
    ev = event_rows(local_days_filter(entries, lo, hi, tz), tz)
    counts = ev.groupBy("local_date", "event_table").agg(F.count(F.lit(1)).alias("event_rows"))
    grid = spark.createDataFrame([(d, t) for d in days for t in EVENT_TABLES], "local_date date, event_table string")
    return grid.join(counts, ["local_date", "event_table"], "left").select(
        "local_date", "event_table", F.coalesce(F.col("event_rows"), F.lit(0)).cast("bigint").alias("event_rows")
    )


def log_backfill_days(
    spark: SparkSession, entries: DataFrame, landing_root: str, first, last, tz: str = LOCAL_TZ, days_per_pass: int = 31
) -> DataFrame:
    """Land every day from ``first`` through ``last`` (skipping days already complete,
    ``days_per_pass`` days per parse) and return the per-day, per-table event counts."""
    days = days_between(first, last)
    todo = [d for d in days if not storage.is_complete(spark, f"{landing_root.rstrip('/')}/{d.isoformat()}", COMPLETE_MARKER)]
    for i in range(0, len(todo), days_per_pass):
        land_log_days(spark, entries, landing_root, todo[i : i + days_per_pass], tz)
    return event_counts(entries, days, tz)


def _entries(spark: SparkSession, root: str) -> DataFrame:
    return read_log_entries(spark, f"{root}/app_log_entries.parquet")


def run_log_daily_run(spark: SparkSession, root: str, day="2024-06-19") -> DataFrame:
    """Daily log job for ``day`` into a fresh landing folder; that day's event rows."""
    return log_daily_run(spark, _entries(spark, root), scratch_dir(spark, "log-landing"), day)


def run_log_backfill_days(spark: SparkSession, root: str, first="2024-06-01", last="2024-06-30") -> DataFrame:
    """Daily log job for a range of days into a fresh landing folder; per-day counts."""
    return log_backfill_days(spark, _entries(spark, root), scratch_dir(spark, "log-landing"), first, last)


def _log_events_sql() -> str:
    from verdant.plans.log_steps import LOG_EVENTS_SQL

    return LOG_EVENTS_SQL


LOG_DAILY_RUN_SQL = f"SELECT * FROM ({_log_events_sql()}) WHERE local_date = DATE '2024-06-19'"

LOG_BACKFILL_DAYS_SQL = f"""
WITH days AS (SELECT CAST(d AS DATE) AS local_date FROM range(DATE '2024-06-01', DATE '2024-07-01', INTERVAL 1 DAY) t(d)),
tabs AS (SELECT unnest(['transformed_open_category', 'transformed_open_product', 'transformed_search_product']) AS event_table),
c AS (SELECT local_date, event_table, count(*) AS n FROM ({_log_events_sql()}) GROUP BY ALL)
SELECT days.local_date, tabs.event_table, coalesce(c.n, 0) AS event_rows
FROM days, tabs LEFT JOIN c ON c.local_date = days.local_date AND c.event_table = tabs.event_table
"""
