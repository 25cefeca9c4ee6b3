"""Operational audits: late log deliveries, landing-file arrivals, daily change volumes, and
references that point to no row.  Each is one aggregation pass per input (no row pairs)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdant.config import LOCAL_TZ, app_table_name
from verdant.functions.time import notification_time, notification_time_sql, utc_text_to_ntz
from verdant.operators.events import marked_entries
from verdant.schemas import WAREHOUSE_SPECS
from verdant.sources.landing import landing_path_parse, read_notifications, route
from verdant.sources.logs import read_log_entries
from verdant.sources.operational import discover_operational_tables, read_table


def _micros_between(a, b):
    return F.timestamp_diff("MICROSECOND", a, b)


def late_log_entries_by_day(spark: SparkSession, root: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Per local day: marked entries, those received after the day ended, and the largest delay."""
    e = marked_entries(read_log_entries(spark, f"{root}/app_log_entries.parquet"))
    ts = utc_text_to_ntz(F.col("timestamp"))
    recv = utc_text_to_ntz(F.col("receive_timestamp"))
    local_ts = F.convert_timezone(F.lit("UTC"), F.lit(tz), ts)
    local_recv = F.convert_timezone(F.lit("UTC"), F.lit(tz), recv)
    rows = e.select(
        F.to_date(local_ts).alias("local_date"),
        local_recv.alias("local_recv"),
        (_micros_between(ts, recv) / F.lit(1e6)).alias("delay"),
    )
    day_end = F.date_add(F.col("local_date"), 1).cast("timestamp_ntz")
    return rows.groupBy("local_date").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("local_recv") >= day_end).alias("late_entries"),
        F.max("delay").alias("max_delay_seconds"),
    )


def landing_file_audit(spark: SparkSession, root: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Per bucket, landing date and table: notifications (redeliveries included), distinct
    events and generations, first creation time (UTC) and whole days late after the landing
    day ended in local time (0 when not after)."""
    parsed = landing_path_parse(read_notifications(spark, root).withColumnRenamed("event_id", "eid"), keep=True)
    target, _, _ = route(F.col("stem"))
    rows = parsed.select(
        "bucket",
        "folder_date",
        target.alias("target_table"),
        "eid",
        "generation",
        notification_time(F.col("time_created")).alias("created"),
    ).where(F.col("target_table").isNotNull())
    agg = rows.groupBy("bucket", "folder_date", "target_table").agg(
        F.count(F.lit(1)).alias("notifications"),
        F.count_distinct("eid").alias("distinct_events"),
        F.count_distinct("generation").alias("generations"),
        F.min("created").alias("first_created"),
    )
    day_end_utc = F.convert_timezone(
        F.lit(tz), F.lit("UTC"), F.date_add(F.expr("try_cast(folder_date AS DATE)"), 1).cast("timestamp_ntz")
    )
    late = F.timestamp_diff("DAY", day_end_utc, F.col("first_created"))
    return agg.select(
        "bucket",
        "folder_date",
        "target_table",
        "notifications",
        "distinct_events",
        "generations",
        "first_created",
        F.greatest(late, F.lit(0)).cast("int").alias("days_late"),
    )


def missing_landing_days(spark: SparkSession, root: str) -> DataFrame:
    """Runs of days on which a table's landing file never arrived, per bucket and warehouse table.

    Days from the bucket's earliest to its latest landing date are checked, for every warehouse table.
    Each table's arrival dates, framed by the day before the first and the day after the last checked
    one, are compared with the next: only a jump of more than a day is a gap, so no list of days is made.
    """
    target, _, _ = route(F.col("stem"))
    day = F.col("folder_date").try_cast("date")
    arrived = landing_path_parse(read_notifications(spark, root)).select("bucket", target.alias("target_table"), day.alias("day"))
    arrived = arrived.where("target_table IS NOT NULL AND day IS NOT NULL").distinct()
    frame = arrived.groupBy("bucket").agg(F.date_sub(F.min("day"), 1).alias("before"), F.date_add(F.max("day"), 1).alias("after"))
    tables = F.explode(F.array(*map(F.lit, WAREHOUSE_SPECS))).alias("target_table")
    frame = frame.select("*", tables).select("bucket", "target_table", F.explode(F.array("before", "after")).alias("day"))
    following = F.lead("day").over(Window.partitionBy("bucket", "target_table").orderBy("day"))
    gaps = arrived.unionByName(frame).withColumn("next", following).where("datediff(next, day) > 1")
    return gaps.select(
        "bucket", "target_table", F.date_add("day", 1).alias("first_missing"), F.date_sub("next", 1).alias("last_missing"),
        (F.datediff("next", "day") - 1).alias("missing_days"),
    )


def entity_change_volume_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per operational table and date: rows created, earlier rows updated, rows changed."""
    parts = []
    for name in discover_operational_tables(spark, root):
        rows = read_table(spark, root, name).select("id", "created_at", "updated_at").dropDuplicates()
        c, u = F.to_date("created_at"), F.to_date("updated_at")
        dated = rows.select(c.alias("c"), u.alias("u")).select(
            "c", "u", F.explode(F.array_distinct(F.array_compact(F.array("c", "u")))).alias("change_date")
        )
        parts.append(
            dated.groupBy("change_date").agg(
                F.count_if(F.col("c") == F.col("change_date")).alias("created_rows"),
                F.count_if(
                    (F.col("u") == F.col("change_date")) & (F.col("c").isNull() | (F.col("c") != F.col("change_date")))
                ).alias("updated_rows"),
                F.count(F.lit(1)).alias("changed_rows"),
            ).select(F.lit(app_table_name(name)).alias("table_name"), "change_date", "created_rows", "updated_rows", "changed_rows")
        )
    return reduce(DataFrame.unionByName, parts)


# Relationships checked for dangling references: (child table, column, parent table).
RELATIONSHIPS = (
    ("transaction_items", "transaction_id", "shop_transactions"),
    ("transaction_items", "product_id", "products"),
    ("shop_transactions", "user_id", "users"),
    ("product_impact_categories", "product_id", "products"),
    ("product_impact_categories", "impact_category_id", "impact_categories"),
    ("challenge_logs", "user_id", "users"),
    ("challenge_logs", "challenge_id", "challenges"),
    ("challenge_confirmations", "challenge_id", "challenges"),
    ("challenge_impact_categories", "impact_category_id", "impact_categories"),
)


def orphan_reference_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per relationship: child rows, NULL references, references to no parent, distinct such values.

    Child values are folded to (value, count) before meeting the parent ids, so the join
    carries one row per distinct reference however hot a value is.
    """
    parts = []
    for child, column, parent in RELATIONSHIPS:
        rows = read_table(spark, root, child).select("id", column).dropDuplicates()
        refs = rows.groupBy(F.col(column).alias("ref")).agg(F.count(F.lit(1)).alias("n"))
        ids = read_table(spark, root, parent).select(F.col("id").alias("pid")).dropDuplicates()
        j = refs.join(ids, refs.ref == ids.pid, "left")
        orphan = F.col("ref").isNotNull() & F.col("pid").isNull()
        parts.append(
            j.agg(
                F.coalesce(F.sum("n"), F.lit(0)).alias("child_rows"),
                F.coalesce(F.sum(F.when(F.col("ref").isNull(), F.col("n"))), F.lit(0)).alias("null_refs"),
                F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).alias("orphan_refs"),
                F.count_if(orphan).alias("distinct_orphans"),
            ).select(
                F.lit(f"{child}.{column}").alias("relationship"),
                F.col("child_rows").cast("bigint"),
                F.col("null_refs").cast("bigint"),
                F.col("orphan_refs").cast("bigint"),
                F.col("distinct_orphans").cast("bigint"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


LATE_LOG_ENTRIES_BY_DAY_SQL = """
WITH e AS (
  SELECT CAST(replace(replace("timestamp", 'T', ' '), 'Z', '') AS TIMESTAMP) AS ts,
         CAST(replace(replace(receive_timestamp, 'T', ' '), 'Z', '') AS TIMESTAMP) AS recv
  FROM app_log_entries WHERE resource.type = 'cloud_run_revision' AND contains(text_payload, '[LOG_DE_START]')
)
SELECT CAST(ts + INTERVAL 7 HOUR AS DATE) AS local_date, count(*) AS entries,
       count(*) FILTER (WHERE recv + INTERVAL 7 HOUR >= CAST(CAST(ts + INTERVAL 7 HOUR AS DATE) + 1 AS TIMESTAMP)) AS late_entries,
       max(epoch_us(recv - ts) / 1e6) AS max_delay_seconds
FROM e GROUP BY 1
"""

LANDING_FILE_AUDIT_SQL = f"""
WITH p AS (SELECT o.*, regexp_extract(name, '^(\\d{{4}}-\\d{{2}}-\\d{{2}})/', 1) AS folder_date,
                  replace(regexp_extract(name, '/([^/]*)\\.csv$', 1), '-', '_') AS t
           FROM object_events o WHERE regexp_matches(name, '^(\\d{{4}}-\\d{{2}}-\\d{{2}})/([^/]*\\.csv)$')),
r AS (SELECT p.*, {notification_time_sql("time_created")} AS created
      FROM p WHERE t IN ({", ".join(repr(n) for n in WAREHOUSE_SPECS)})),
a AS (SELECT bucket, folder_date, t AS target_table, count(*) AS notifications, count(DISTINCT event_id) AS distinct_events,
             count(DISTINCT generation) AS generations, min(created) AS first_created
      FROM r GROUP BY ALL)
SELECT *, CAST(greatest(0, floor(epoch_us(first_created - (CAST(CAST(folder_date AS DATE) + 1 AS TIMESTAMP) - INTERVAL 7 HOUR))
                                 / 86400000000.0)) AS INTEGER) AS days_late
FROM a
"""

MISSING_LANDING_DAYS_SQL = f"""
WITH p AS (SELECT bucket, try_cast(regexp_extract(name, '^(\\d{{4}}-\\d{{2}}-\\d{{2}})/', 1) AS DATE) AS d,
                  replace(regexp_extract(name, '/([^/]*)\\.csv$', 1), '-', '_') AS t
           FROM object_events WHERE regexp_matches(name, '^(\\d{{4}}-\\d{{2}}-\\d{{2}})/([^/]*\\.csv)$')),
names AS (SELECT unnest([{", ".join(repr(n) for n in WAREHOUSE_SPECS)}]) AS target_table),
arrived AS (SELECT DISTINCT bucket, t, d FROM p WHERE d IS NOT NULL AND t IN (SELECT target_table FROM names)),
checked AS (SELECT bucket, CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM arrived GROUP BY bucket),
missing AS (SELECT bucket, target_table, d, row_number() OVER (PARTITION BY bucket, target_table ORDER BY d) AS k
            FROM checked, names
            WHERE NOT EXISTS (SELECT 1 FROM arrived a WHERE a.bucket = checked.bucket AND a.t = target_table AND a.d = checked.d))
SELECT bucket, target_table, min(d) AS first_missing, max(d) AS last_missing, CAST(count(*) AS INTEGER) AS missing_days
FROM missing GROUP BY bucket, target_table, d - CAST(k AS INTEGER)
"""

ENTITY_CHANGE_VOLUME_DAILY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{app_table_name(t)}' AS table_name, d AS change_date,
       count(*) FILTER (WHERE c = d) AS created_rows,
       count(*) FILTER (WHERE u = d AND (c IS NULL OR c <> d)) AS updated_rows,
       count(*) AS changed_rows
FROM (SELECT c, u, unnest(list_distinct(list_filter([c, u], lambda x: x IS NOT NULL))) AS d
      FROM (SELECT CAST(created_at AS DATE) AS c, CAST(updated_at AS DATE) AS u FROM (SELECT DISTINCT * FROM {t})))
GROUP BY d"""
    for t in (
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
)

ORPHAN_REFERENCE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}.{col}' AS relationship, count(*) AS child_rows, count(*) FILTER (WHERE x.{col} IS NULL) AS null_refs,
       count(*) FILTER (WHERE x.{col} IS NOT NULL AND x.{col} NOT IN (SELECT id FROM {p} WHERE id IS NOT NULL)) AS orphan_refs,
       count(DISTINCT x.{col}) FILTER (WHERE x.{col} NOT IN (SELECT id FROM {p} WHERE id IS NOT NULL)) AS distinct_orphans
FROM (SELECT DISTINCT * FROM {c}) x"""
    for c, col, p in RELATIONSHIPS
)
