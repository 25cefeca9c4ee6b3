"""Warehouse jobs: creating month-partitioned tables, loads by mode, the fact refresh, a day's
upsert, a full history replay and daily event loads.

Tables live under a warehouse root, one folder per table (see :mod:`verdant.sinks.warehouse`).
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from verdant.config import app_table_name
from verdant.functions.time import as_date, days_between
from verdant.operators.clean import landed_rows, normalize_datetimes, rename_id_column
from verdant.operators.events import EVENT_ROWS_SCHEMA, event_rows, events_of_table, keyword_cleanup, local_day_filter, local_days_filter
from verdant.operators.extract import changed_on, changed_through, tag_change_days
from verdant.operators.quality import RequiredColumnsViolation, any_null, assert_no_violations, enforce_required, required_columns_profile
from verdant.plans import facts
from verdant.schemas import (
    CHALLENGE_FACT_SCHEMA,
    EVENT_TABLES,
    PARTITION_COLUMN,
    TRANSACTION_FACT_SCHEMA,
    WAREHOUSE_SPECS,
    TableSpec,
    nullable,
)
from verdant.session import scratch_dir
from verdant.sinks import warehouse
from verdant.sinks.warehouse import BATCH_DATE_COLUMN
from verdant.sources.logs import read_log_entries
from verdant.sources.operational import read_table

log = logging.getLogger(__name__)

FACT_SPECS = {
    "transaction_fact_table": TableSpec("transaction_fact_table", nullable(TRANSACTION_FACT_SCHEMA), None, "truncate"),
    "challenge_fact_table": TableSpec("challenge_fact_table", nullable(CHALLENGE_FACT_SCHEMA), None, "truncate"),
}
_FACT_DECLARED = {"transaction_fact_table": TRANSACTION_FACT_SCHEMA, "challenge_fact_table": CHALLENGE_FACT_SCHEMA}


def declared_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Only the declared columns of a stored table (partition columns dropped)."""
    return df.select(*spec.schema.fieldNames())


def table_path(warehouse_root: str, name: str) -> str:
    """Folder of one warehouse table under the warehouse root."""
    return f"{warehouse_root.rstrip('/')}/{name}"


# --- facts ---------------------------------------------------------------------------------


def refresh_fact(spark: SparkSession, warehouse_root: str, name: str, rows: DataFrame, on_violation: str = "raise") -> None:
    """Replace a fact table in full: build the new version apart, check its required columns
    on the written rows, then switch.  A failed build or check leaves the previous table."""
    declared = _FACT_DECLARED[name]
    required = [f.name for f in declared.fields if not f.nullable]
    rows = facts.conform(rows, declared)
    dropped = Observation()
    if on_violation == "drop":
        rows = enforce_required(rows.observe(dropped, F.count_if(any_null(required)).alias("rows")), required, "drop")
    elif on_violation != "raise":
        raise ValueError("on_violation must be 'raise' or 'drop'")
    warehouse.replace_table(
        spark,
        table_path(warehouse_root, name),
        FACT_SPECS[name],
        rows,
        check=lambda written: assert_no_violations(written, required),
    )
    if on_violation == "drop" and dropped.get["rows"]:
        log.warning("%s: left out %d rows that lack one of %s", name, dropped.get["rows"], ", ".join(required))


def read_fact(spark: SparkSession, warehouse_root: str, name: str) -> DataFrame:
    """The current version of a fact table."""
    return warehouse.read_table(spark, table_path(warehouse_root, name), FACT_SPECS[name])


def fact_full_refresh(spark: SparkSession, root: str, warehouse_root: str, times: int = 2) -> DataFrame:
    """Refresh the purchase fact table ``times`` times; returns the table afterwards."""
    for _ in range(times):
        refresh_fact(spark, warehouse_root, "transaction_fact_table", facts.run_transaction_fact(spark, root))
    return read_fact(spark, warehouse_root, "transaction_fact_table")


def checked_refresh(spark: SparkSession, root: str, warehouse_root: str) -> DataFrame:
    """Validate the purchase fact before it is written: NULL counts of its required columns.

    The table is first refreshed without the violating rows; a refresh that must not lose any is
    then tried, and where it is refused the table stays as it was.
    """
    name = "transaction_fact_table"
    path = f"{table_path(warehouse_root, name)}-candidates"
    facts.transaction_fact_candidates(*facts.read_transaction_fact_inputs(spark, root)).write.parquet(path)
    candidates = spark.read.parquet(path)
    refresh_fact(spark, warehouse_root, name, candidates, "drop")
    try:
        refresh_fact(spark, warehouse_root, name, candidates, "raise")
    except RequiredColumnsViolation as refused:
        log.warning("%s keeps its previous rows: %s", name, refused)
    return required_columns_profile(candidates, facts.TRANSACTION_FACT_REQUIRED)


# --- entity tables ---------------------------------------------------------------------------


def month_partitioned_table(spark: SparkSession, path: str, spec: TableSpec, rows: DataFrame) -> DataFrame:
    """Create the table when missing and load ``rows`` into it; returns the stored rows."""
    if warehouse.table_exists(spark, path):
        raise FileExistsError(f"{path} exists; it is never altered")
    warehouse.create_table(spark, path, spec)
    warehouse.append_load(spark, path, spec, rows)
    return warehouse.read_table(spark, path, spec)


def warehouse_day_upsert(spark: SparkSession, root: str, warehouse_root: str, day, table: str = "shop_transactions") -> DataFrame:
    """Bootstrap the table through the day before ``day``, then upsert ``day``'s landed batch."""
    day = as_date(day)
    spec = WAREHOUSE_SPECS[app_table_name(table)]
    path = table_path(warehouse_root, spec.name)
    src = read_table(spark, root, table)
    warehouse.create_table(spark, path, spec)
    warehouse.merge_upsert(spark, path, spec, landed_rows(changed_through(src, day - dt.timedelta(days=1)), table))
    warehouse.merge_upsert(spark, path, spec, landed_rows(changed_on(src, day), table))
    return declared_columns(warehouse.read_table(spark, path, spec), spec)


HISTORY = "history"  # under this name a table records the last daily batch applied to it


def last_applied_day(spark: SparkSession, path: str) -> dt.date | None:
    """Last daily batch a history replay committed, if any."""
    commit = warehouse.last_commit(spark, path)
    day = commit.progress.get(HISTORY) if commit else None
    return dt.date.fromisoformat(day) if day else None


def latest_per_key(batches: DataFrame, keys: list[str], order_col: str = "__day") -> DataFrame:
    """For rows with a complete key, the rows of the latest batch that holds the key (later
    batches win, as when applied one after another); rows with a NULL key all stay."""
    complete = F.lit(True)
    for k in keys:
        complete = complete & F.col(k).isNotNull()
    keyed = batches.where(complete)
    latest = keyed.withColumn("__last", F.max(order_col).over(Window.partitionBy(*keys)))
    kept = latest.where(F.col(order_col) == F.col("__last")).drop("__last")
    return kept.unionByName(batches.where(~complete)).drop(order_col)


def apply_daily_batches(
    spark: SparkSession,
    path: str,
    spec: TableSpec,
    source: DataFrame,
    table: str,
    bootstrap_day,
    last_day,
    days_per_commit: int = 31,
) -> None:
    """Bootstrap through ``bootstrap_day``, then upsert each later day's landed batch in date
    order, committing ``days_per_commit`` days at a time.  The last applied day is committed with
    the rows, so a restart continues after it and repeats nothing.

    Within a commit, later days win key by key, which equals applying the days one by one;
    each commit rewrites only the months its days touch.
    """
    first = as_date(bootstrap_day)
    warehouse.create_table(spark, path, spec)
    done = last_applied_day(spark, path)
    if done is None:
        warehouse.merge_upsert(spark, path, spec, landed_rows(changed_through(source, first), table), {HISTORY: first.isoformat()})
        done = first
    todo = [d for d in days_between(first + dt.timedelta(days=1), last_day) if d > done]
    for i in range(0, len(todo), days_per_commit):
        chunk = todo[i : i + days_per_commit]
        # Every day's landed batch of the chunk from one scan: rows tagged with their change
        # days, repeats dropped within each day, then renamed and floored.
        tagged = tag_change_days(source, chunk, column="__day").dropDuplicates()
        batches = normalize_datetimes(rename_id_column(tagged, table))
        warehouse.merge_upsert(spark, path, spec, latest_per_key(batches, spec.merge_keys), {HISTORY: chunk[-1].isoformat()})


def warehouse_history_load(
    spark: SparkSession,
    root: str,
    warehouse_root: str,
    table: str = "users",
    bootstrap_day="2023-11-30",
    last_day="2024-07-14",
    days_per_commit: int = 31,
) -> DataFrame:
    """Build an entity table from its bootstrap and every later day, in date order."""
    spec = WAREHOUSE_SPECS[app_table_name(table)]
    path = table_path(warehouse_root, spec.name)
    apply_daily_batches(spark, path, spec, read_table(spark, root, table), table, bootstrap_day, last_day, days_per_commit)
    return declared_columns(warehouse.read_table(spark, path, spec), spec)


# --- event tables --------------------------------------------------------------------------


def load_event_days(spark: SparkSession, warehouse_root: str, entries: DataFrame, first, last) -> None:
    """Load the local days ``first`` through ``last`` as daily batches (batch date = local date).

    Each day's rows replace that day's earlier load, also where none are left.  The day range is
    applied to the raw entries, so it reaches the scan; entries are parsed once for all tables.
    """
    path = f"{scratch_dir(spark, 'event-days')}/events"
    event_rows(local_days_filter(entries, first, last)).write.partitionBy("event_table").parquet(path)
    events = spark.read.schema(EVENT_ROWS_SCHEMA).parquet(path)
    for table in EVENT_TABLES:
        spec = WAREHOUSE_SPECS[table]
        rows = events_of_table(events, table).withColumn(BATCH_DATE_COLUMN, F.to_date("timestamp"))
        warehouse.replace_batch(spark, table_path(warehouse_root, table), spec, rows, None, days_between(first, last))


def read_event_tables(spark: SparkSession, warehouse_root: str) -> DataFrame:
    """Rows of the three event tables with their table name and argument."""
    parts = []
    for table in EVENT_TABLES:
        spec = WAREHOUSE_SPECS[table]
        df = warehouse.read_table(spark, table_path(warehouse_root, table), spec)
        arg = spec.schema.fieldNames()[2]
        parts.append(df.select(F.lit(table).alias("event_table"), "timestamp", "user_id", F.col(arg).alias("argument")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def warehouse_event_day_load(
    spark: SparkSession, root: str, warehouse_root: str, first="2024-06-01", last="2024-06-30", reload="2024-06-19"
) -> DataFrame:
    """Load a range of event days, reload one, and return the three tables."""
    entries = read_log_entries(spark, f"{root}/app_log_entries.parquet")
    load_event_days(spark, warehouse_root, entries, first, last)
    load_event_days(spark, warehouse_root, entries, reload, reload)
    return read_event_tables(spark, warehouse_root)


def append_search_days(spark: SparkSession, root: str, warehouse_root: str, days=("2024-06-18", "2024-06-19", "2024-06-19")):
    """Append the cleaned search events of each listed local day, in order, without replacing."""
    spec = WAREHOUSE_SPECS["transformed_search_product"]
    path = table_path(warehouse_root, spec.name)
    entries = read_log_entries(spark, f"{root}/app_log_entries.parquet")
    for d in days:
        day_events = event_rows(local_day_filter(entries, d))
        batch = keyword_cleanup(events_of_table(day_events, spec.name))
        warehouse.append_load(spark, path, spec, batch, as_date(d))
    return declared_columns(warehouse.read_table(spark, path, spec), spec)


def truncate_days(spark: SparkSession, root: str, warehouse_root: str, table="challenge_logs", days=("2024-06-18", "2024-06-19")):
    """Load each day's landed rows in truncate mode; the table holds the last day's batch."""
    spec = WAREHOUSE_SPECS[app_table_name(table)]
    path = table_path(warehouse_root, spec.name)
    src = read_table(spark, root, table)
    for d in days:
        warehouse.load(spark, path, spec, landed_rows(changed_on(src, d), table), mode="truncate")
    return declared_columns(warehouse.read_table(spark, path, spec), spec)


# --- runners -------------------------------------------------------------------------------


def run_month_partitioned_table(spark: SparkSession, root: str, table="challenge_logs") -> DataFrame:
    """Create a month-partitioned table from a table's landed rows; rows read back."""
    spec = WAREHOUSE_SPECS[app_table_name(table)]
    path = table_path(scratch_dir(spark, "warehouse"), spec.name)
    rows = landed_rows(read_table(spark, root, table), table)
    return month_partitioned_table(spark, path, spec, rows).select(*spec.schema.fieldNames(), PARTITION_COLUMN)


def run_append_load(spark: SparkSession, root: str) -> DataFrame:
    """Append the cleaned search events of three daily batches; the table afterwards."""
    return append_search_days(spark, root, scratch_dir(spark, "warehouse"))


def run_truncate_load(spark: SparkSession, root: str) -> DataFrame:
    """Two truncate loads of challenge logs; the table afterwards."""
    return truncate_days(spark, root, scratch_dir(spark, "warehouse"))


def run_transaction_fact_table(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the purchase fact table in a fresh warehouse, without rows that lack a required column."""
    work = scratch_dir(spark, "warehouse")
    rows = facts.transaction_fact_candidates(*facts.read_transaction_fact_inputs(spark, root))
    refresh_fact(spark, work, "transaction_fact_table", rows, "drop")
    return read_fact(spark, work, "transaction_fact_table")


def run_challenge_fact_table(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the challenge fact table in a fresh warehouse, without rows that lack a required column."""
    work = scratch_dir(spark, "warehouse")
    rows = facts.challenge_fact_candidates(*facts.read_challenge_fact_inputs(spark, root))
    refresh_fact(spark, work, "challenge_fact_table", rows, "drop")
    return read_fact(spark, work, "challenge_fact_table")


def run_required_columns_check(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of the purchase fact's required columns, after both kinds of refresh."""
    return checked_refresh(spark, root, scratch_dir(spark, "warehouse"))


def run_fact_full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Two refreshes of the purchase fact table in a fresh warehouse; the table afterwards."""
    return fact_full_refresh(spark, root, scratch_dir(spark, "warehouse"))


def run_warehouse_day_upsert(spark: SparkSession, root: str, day="2024-06-19") -> DataFrame:
    """Bootstrap the transactions table, upsert ``day``; the table afterwards."""
    return warehouse_day_upsert(spark, root, scratch_dir(spark, "warehouse"), day)


def run_warehouse_history_load(spark: SparkSession, root: str) -> DataFrame:
    """Replay the users table's whole history in a fresh warehouse."""
    return warehouse_history_load(spark, root, scratch_dir(spark, "warehouse"))


def run_warehouse_event_day_load(spark: SparkSession, root: str) -> DataFrame:
    """Daily event loads of June with one day reloaded, in a fresh warehouse."""
    return warehouse_event_day_load(spark, root, scratch_dir(spark, "warehouse"))


# --- expected-result SQL (DuckDB) ------------------------------------------------------------------


def _landed_sql(table: str, where: str = "TRUE") -> str:
    from verdant.plans.db_steps import OPERATIONAL_COLUMNS

    app = app_table_name(table)
    floored = {"date_start", "date_end", "date_upload", "created_at", "updated_at", "deleted_at"}
    cols = []
    for c in OPERATIONAL_COLUMNS[table].split():
        if c == "id":
            cols.append(f"id AS {app}_id")
        elif c in floored:
            cols.append(f"date_trunc('second', {c}) AS {c}")
        else:
            cols.append(f'"{c}"')
    return f"SELECT {', '.join(cols)} FROM (SELECT DISTINCT * FROM {table} WHERE {where})"


MONTH_PARTITIONED_TABLE_SQL = (
    f"SELECT *, CAST(date_trunc('month', created_at) AS DATE) AS partition_month FROM ({_landed_sql('challenge_logs')})"
)

_DAY = (
    "(created_at >= TIMESTAMP '{d}' AND created_at < TIMESTAMP '{d}' + INTERVAL 1 DAY) "
    "OR (updated_at >= TIMESTAMP '{d}' AND updated_at < TIMESTAMP '{d}' + INTERVAL 1 DAY)"
)

TRUNCATE_LOAD_SQL = _landed_sql("challenge_logs", _DAY.format(d="2024-06-19"))

WAREHOUSE_DAY_UPSERT_SQL = f"""
WITH t AS ({_landed_sql('shop_transactions', "created_at < TIMESTAMP '2024-06-19' OR updated_at < TIMESTAMP '2024-06-19'")}),
s AS ({_landed_sql('shop_transactions', _DAY.format(d='2024-06-19'))})
SELECT * FROM s
UNION ALL
SELECT * FROM t WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.transactions_id = t.transactions_id AND s.created_at = t.created_at)
"""

WAREHOUSE_HISTORY_LOAD_SQL = _landed_sql("users", "created_at < TIMESTAMP '2024-07-15' OR updated_at < TIMESTAMP '2024-07-15'")


def _events_sql(where: str) -> str:
    from verdant.plans.log_steps import LOG_EVENTS_SQL

    return f"SELECT event_table, \"timestamp\", user_id, argument FROM ({LOG_EVENTS_SQL}) WHERE {where}"


WAREHOUSE_EVENT_DAY_LOAD_SQL = _events_sql("local_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'")

APPEND_LOAD_SQL = " UNION ALL ".join(
    f"SELECT \"timestamp\", user_id, argument AS keyword FROM ({_events_sql(cond)})"
    for cond in (
        "event_table = 'transformed_search_product' AND local_date = DATE '2024-06-18'",
        "event_table = 'transformed_search_product' AND local_date = DATE '2024-06-19'",
        "event_table = 'transformed_search_product' AND local_date = DATE '2024-06-19'",
    )
)
