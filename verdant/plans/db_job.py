"""The daily database job: extract each local day's changed rows of every operational table,
profile and clean them, and land them as dated CSV files.

Each (day, table) is one scan with the day predicate pushed into it and one shuffle: rows are
grouped by all columns with their multiplicity (map-side combining folds repeated rows) and stored
beside the landing files, for the write of the distinct rows and for the counts (NULLs per column,
extracted rows, repeats); a lost executor repeats neither the extract nor the grouping.  The tables of a day are landed
concurrently and days in date order; a day's profile is stored beside its files and the day is
marked complete last, so a stopped backfill resumes at the first incomplete day, still reports
every day, and a rerun of a day replaces its files.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from verdant.config import app_table_name
from verdant.functions.time import as_date, days_between
from verdant.operators.clean import COUNT, normalize_datetimes, rename_id_column
from verdant.operators.extract import changed_through, tag_change_days
from verdant.session import scratch_dir
from verdant.sinks.csv import write_daily_csv
from verdant.sources import storage
from verdant.sources.operational import discover_operational_tables, read_table

COMPLETE_MARKER = "_COMPLETE"
PROFILE_FOLDER = "_profiles"
FIRST, DAILY = "first", "daily"
RUN_STATE = "_state/runs"  # one file for each day landed since the first run, that one included

PROFILE_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("position", LongType()),
        StructField("column_name", StringType()),
        StructField("null_count", LongType()),
        StructField("extracted_rows", LongType()),
        StructField("repeated_rows", LongType()),
        StructField("landed_rows", LongType()),
        StructField("landing_date", DateType()),
    ]
)


def landing_path(landing_root: str, day: dt.date, table: str) -> str:
    """Landing folder of one table's file for one day: ``<root>/<day>/<app table>.csv``."""
    return f"{landing_root.rstrip('/')}/{day.isoformat()}/{app_table_name(table)}.csv"


def _profile_rows(groups: DataFrame, df: DataFrame, name: str, grid: DataFrame) -> DataFrame:
    """Per day and landed column: NULLs in the extract, extracted rows, repeats, landed rows.
    Days without rows get zeros (the day list is a parameter joined on the date)."""
    cols = df.columns
    stats = groups.groupBy("landing_date").agg(
        F.sum(COUNT).alias("extracted"),
        F.count(F.lit(1)).alias("landed"),
        *[F.sum(F.when(F.col(f"`{c}`").isNull(), F.col(COUNT)).otherwise(0)).alias(f"n{i}") for i, c in enumerate(cols)],
    )
    full = grid.join(stats, "landing_date", "left")
    landed_names = rename_id_column(df.limit(0), name).columns
    per_col = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(i + 1).cast("bigint").alias("position"),
                    F.lit(c).alias("column_name"),
                    F.coalesce(F.col(f"n{i}"), F.lit(0)).cast("bigint").alias("null_count"),
                )
                for i, c in enumerate(landed_names)
            ]
        )
    )
    extracted = F.coalesce(F.col("extracted"), F.lit(0)).cast("bigint")
    landed = F.coalesce(F.col("landed"), F.lit(0)).cast("bigint")
    return full.select(
        "landing_date",
        F.lit(app_table_name(name)).alias("table_name"),
        per_col.alias("c"),
        extracted.alias("extracted_rows"),
        (extracted - landed).alias("repeated_rows"),
        landed.alias("landed_rows"),
    ).select("table_name", "c.position", "c.column_name", "c.null_count",
             "extracted_rows", "repeated_rows", "landed_rows", "landing_date")


def land_days(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    landing_root: str,
    days: list[dt.date],
    bootstrap: bool = False,
    workers: int = 8,
) -> None:
    """Land every table's rows of each of ``days`` under ``<root>/<day>/``.

    Per table, the days' extracts come from one scan: rows are tagged with the days they changed on
    and grouped by (day, all columns) with their multiplicity, one shuffle in which repeated rows
    fold on the map side.  The grouped rows are stored for the write of the distinct rows and for the
    profile, kept beside the files in a date-partitioned table.  A table's days are written by one
    partitioned write (:func:`verdant.sinks.csv.write_daily_csv`).  Days are then marked complete in
    date order.
    """
    if bootstrap:
        (day,) = days
        tagged = {n: changed_through(df, day).withColumn("landing_date", F.lit(day)) for n, df in tables.items()}
    else:
        tagged = {n: tag_change_days(df, days) for n, df in tables.items()}
    root = landing_root.rstrip("/")
    staging = f"{root}/_staging-{uuid.uuid4().hex[:12]}"
    runs = {d: storage.begin_run(spark, f"{root}/{d.isoformat()}", COMPLETE_MARKER) for d in days}
    grid = spark.createDataFrame([(d,) for d in days], "landing_date date")

    def land_table(name: str) -> list:
        """All days of one table; returns its profile rows."""
        columns = [F.col(f"`{c}`") for c in tables[name].columns]
        grouped = tagged[name].groupBy("landing_date", *columns).agg(F.count(F.lit(1)).alias(COUNT))
        grouped.write.parquet(f"{staging}/groups/{name}")
        groups = spark.read.schema(grouped.schema).parquet(f"{staging}/groups/{name}")
        rows = normalize_datetimes(rename_id_column(groups.drop(COUNT), name))
        write_daily_csv(spark, rows, "landing_date", days, lambda day: landing_path(root, day, name), f"{staging}/{name}")
        # A few rows per day and column: the profile, collected to be stored with the others.
        return _profile_rows(groups, tables[name], name, grid).collect()

    with ThreadPoolExecutor(max_workers=max(1, workers)) as pool:
        done = list(pool.map(land_table, list(tables)))
    storage.remove_own_folder(spark, staging)  # kept after a failure: it may hold the only copy of replaced files
    profile = spark.createDataFrame([r for rows in done for r in rows], PROFILE_SCHEMA)
    (
        profile.repartition("landing_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("landing_date")
        .parquet(f"{root}/{PROFILE_FOLDER}")
    )
    for day in days:
        storage.finish_run(spark, f"{root}/{day.isoformat()}", COMPLETE_MARKER, runs[day])


def land_day(spark: SparkSession, tables: dict[str, DataFrame], landing_root: str, day: dt.date, bootstrap=False, workers=8):
    """Land every table's rows of one day (see :func:`land_days`)."""
    land_days(spark, tables, landing_root, [day], bootstrap, workers)


def day_is_complete(spark: SparkSession, landing_root: str, day: dt.date) -> bool:
    """Whether the day's last landing was finished."""
    return storage.is_complete(spark, f"{landing_root.rstrip('/')}/{day.isoformat()}", COMPLETE_MARKER)


def saved_runs(spark: SparkSession, landing_root: str) -> dict[dt.date, str]:
    """Days landed since the first run, with what kind of run landed them: ``first`` or ``daily``."""
    folder = f"{landing_root.rstrip('/')}/{RUN_STATE}"
    names = (n.rsplit("-", 1) for n in storage.list_names(spark, folder) if not n.startswith("."))
    return {dt.date.fromisoformat(day): kind for day, kind in sorted(names)}


def _save_runs(spark: SparkSession, landing_root: str, days: list[dt.date], kind: str) -> None:
    for day in days:
        path = f"{landing_root.rstrip('/')}/{RUN_STATE}/{day.isoformat()}-{kind}"
        if not storage.exists(spark, path):
            storage.write_text(spark, path, kind)


def read_profiles(spark: SparkSession, landing_root: str, days: list[dt.date]) -> DataFrame:
    """Stored landing profiles of the given days."""
    profiles = spark.read.schema(PROFILE_SCHEMA).parquet(f"{landing_root.rstrip('/')}/{PROFILE_FOLDER}")
    return profiles.where(F.col("landing_date").isin(*days))


def db_run(
    spark: SparkSession,
    source: str | dict[str, DataFrame],
    landing_root: str,
    days: list[dt.date],
    bootstrap: bool = False,
    resume: bool = False,
    days_per_pass: int = 31,
    again: bool = False,
) -> DataFrame:
    """Run the job for ``days`` in order and return the per-day, per-column profile.

    ``source`` is a folder of Parquet tables, or the operational tables by name, for example read
    over JDBC.  A first run is refused where one is recorded already, unless ``again``.

    Days are landed ``days_per_pass`` at a time.
    With ``resume`` a day already marked complete is not landed again; its recorded profile
    is returned with the others.
    """
    tables = source if isinstance(source, dict) else {n: read_table(spark, source, n) for n in discover_operational_tables(spark, source)}
    if not tables:
        raise FileNotFoundError(f"no operational tables under {source}")
    had_first = bool(saved_runs(spark, landing_root))
    if bootstrap and had_first and not again:
        raise FileExistsError(f"{landing_root} had its first run already; later runs are daily ones")
    todo = [d for d in days if not (resume and day_is_complete(spark, landing_root, d))]
    for i in range(0, len(todo), max(1, days_per_pass)):
        land_days(spark, tables, landing_root, todo[i : i + days_per_pass], bootstrap)
    # Saved once all files are complete, so a first run that failed is repeated as one.
    if bootstrap or had_first:
        _save_runs(spark, landing_root, days, FIRST if bootstrap else DAILY)
    return read_profiles(spark, landing_root, days)


_COLUMNS = ["table_name", "column_name", "null_count", "extracted_rows", "repeated_rows", "landed_rows"]


def db_daily_run(spark: SparkSession, source: str | dict[str, DataFrame], landing_root: str, day) -> DataFrame:
    """One local day: profile per table and landed column (extract NULLs, rows, repeats)."""
    return db_run(spark, source, landing_root, [as_date(day)]).select(*_COLUMNS)


def db_bootstrap_run(spark: SparkSession, source: str | dict[str, DataFrame], landing_root: str, day, again: bool = False) -> DataFrame:
    """First run: land every row changed before the end of ``day`` and record that later runs
    are incremental."""
    return db_run(spark, source, landing_root, [as_date(day)], bootstrap=True, again=again).select(*_COLUMNS)


def db_backfill_days(spark: SparkSession, source: str | dict[str, DataFrame], landing_root: str, first, last) -> DataFrame:
    """Every day from ``first`` through ``last`` in order, resuming after a stop."""
    profile = db_run(spark, source, landing_root, days_between(first, last), resume=True)
    return profile.where(F.col("position") == 1).select(
        "landing_date", "table_name", "extracted_rows", "repeated_rows", "landed_rows"
    )


def db_scheduled_run(
    spark: SparkSession, source: str | dict[str, DataFrame], landing_root: str, day, force_first: bool = False
) -> DataFrame:
    """The run of ``day`` as a scheduler starts it, knowing nothing but the date.

    Where no run is saved for the landing root this is its first run, which lands every row changed
    before the end of the day; otherwise a daily one.  Every operational table takes part, those
    kept by hand too.  ``force_first`` repeats a first run.  Returns the rows of each table.
    """
    day = as_date(day)
    first = force_first or not saved_runs(spark, landing_root)
    tables = source if isinstance(source, dict) else {n: read_table(spark, source, n) for n in discover_operational_tables(spark, source, skip=())}
    profile = db_run(spark, tables, landing_root, [day], bootstrap=first, again=force_first)
    return profile.where("position = 1").select(
        F.col("landing_date").alias("run_date"), F.lit(FIRST if first else DAILY).alias("run_kind"), "table_name", "extracted_rows", "landed_rows"
    )


def run_db_scheduled_runs(spark: SparkSession, root: str, first="2024-06-17", last="2024-06-19") -> DataFrame:
    """Scheduled runs of a few days in a row, into a fresh landing folder."""
    landing = scratch_dir(spark, "landing")
    return reduce(DataFrame.unionByName, [db_scheduled_run(spark, root, landing, day) for day in days_between(first, last)])


def run_db_daily_run(spark: SparkSession, root: str, day="2024-06-19") -> DataFrame:
    """Daily database job for ``day`` into a fresh landing folder; returns its profile."""
    return db_daily_run(spark, root, scratch_dir(spark, "landing"), day)


def run_db_bootstrap_run(spark: SparkSession, root: str, day="2024-06-19") -> DataFrame:
    """First run of the database job through ``day`` into a fresh landing folder."""
    return db_bootstrap_run(spark, root, scratch_dir(spark, "landing"), day)


def run_db_backfill_days(spark: SparkSession, root: str, first="2024-06-01", last="2024-06-30") -> DataFrame:
    """Database job for every day of a range into a fresh landing folder; per-day counts."""
    return db_backfill_days(spark, root, scratch_dir(spark, "landing"), first, last)


def _profile_sql(stored: str, columns: list[str], predicate: str) -> str:
    app = app_table_name(stored)
    landed = [f"{app}_id" if c == "id" else c for c in columns]
    extract = f"(SELECT * FROM {stored} WHERE {predicate})"
    distinct = f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {extract}))"
    return "\nUNION ALL\n".join(
        f"SELECT '{app}' AS table_name, '{lc}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count, "
        f"count(*) AS extracted_rows, count(*) - {distinct} AS repeated_rows, {distinct} AS landed_rows FROM {extract}"
        for c, lc in zip(columns, landed)
    )


def _day_predicate(day: str) -> str:
    nxt = (dt.date.fromisoformat(day) + dt.timedelta(days=1)).isoformat()
    return (
        f"(created_at >= TIMESTAMP '{day}' AND created_at < TIMESTAMP '{nxt}') "
        f"OR (updated_at >= TIMESTAMP '{day}' AND updated_at < TIMESTAMP '{nxt}')"
    )


def _profiles_sql(predicate: str) -> str:
    from verdant.plans.db_steps import OPERATIONAL_COLUMNS

    return "\nUNION ALL\n".join(_profile_sql(t, cols.split(), predicate) for t, cols in OPERATIONAL_COLUMNS.items())


DB_DAILY_RUN_SQL = _profiles_sql(_day_predicate("2024-06-19"))
DB_BOOTSTRAP_RUN_SQL = _profiles_sql("created_at < TIMESTAMP '2024-06-20' OR updated_at < TIMESTAMP '2024-06-20'")


def _scheduled_sql() -> str:
    from verdant.plans.db_steps import OPERATIONAL_COLUMNS

    parts = []
    for day, kind in (("2024-06-17", FIRST), ("2024-06-18", DAILY), ("2024-06-19", DAILY)):
        rows = "created_at < TIMESTAMP '2024-06-18' OR updated_at < TIMESTAMP '2024-06-18'" if kind == FIRST else _day_predicate(day)
        parts += [
            f"SELECT DATE '{day}' AS run_date, '{kind}' AS run_kind, '{app_table_name(t)}' AS table_name, count(*) AS extracted_rows, "
            f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t} WHERE {rows})) AS landed_rows FROM {t} WHERE {rows}"
            for t in (*OPERATIONAL_COLUMNS, "vouchers")
        ]
    return "\nUNION ALL\n".join(parts)


DB_SCHEDULED_RUNS_SQL = _scheduled_sql()


def _backfill_sql(first: str, last: str) -> str:
    from verdant.plans.db_steps import OPERATIONAL_COLUMNS

    days = (
        f"(SELECT CAST(d AS DATE) AS landing_date FROM range(DATE '{first}', DATE '{last}' + 1, INTERVAL 1 DAY) t(d))"
    )
    parts = []
    for t in OPERATIONAL_COLUMNS:
        pairs = (
            f"(SELECT days.landing_date, x.* FROM {days} days JOIN {t} x ON "
            "(x.created_at >= days.landing_date AND x.created_at < days.landing_date + 1) "
            "OR (x.updated_at >= days.landing_date AND x.updated_at < days.landing_date + 1))"
        )
        parts.append(
            f"SELECT days.landing_date, '{app_table_name(t)}' AS table_name, coalesce(e.n, 0) AS extracted_rows, "
            f"coalesce(e.n, 0) - coalesce(d.n, 0) AS repeated_rows, coalesce(d.n, 0) AS landed_rows FROM {days} days "
            f"LEFT JOIN (SELECT landing_date, count(*) AS n FROM {pairs} GROUP BY 1) e USING (landing_date) "
            f"LEFT JOIN (SELECT landing_date, count(*) AS n FROM (SELECT DISTINCT * FROM {pairs}) GROUP BY 1) d "
            "USING (landing_date)"
        )
    return "\nUNION ALL\n".join(parts)


DB_BACKFILL_DAYS_SQL = _backfill_sql("2024-06-01", "2024-06-30")
