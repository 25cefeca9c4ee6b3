"""Structured Streaming over application log entries.

* :func:`start_log_stream_ingest` turns arriving entries into the three event tables with the
  same column expressions as the daily job; the Parquet file sink, partitioned by event table
  and local date, commits each micro-batch exactly once through its checkpoint, so a restart
  neither loses nor repeats an entry.  Late entries land in the date of their own timestamp.
* :func:`start_hourly_event_counts` writes each micro-batch's counts per hour, event table and
  user to a folder of the batch's own; reading adds them up.  An entry counts in the hour of its
  own timestamp however late it arrives, there is no state to expire, and a batch that runs again
  after a failure replaces its folder.  Every hundredth batch also sums up all before it, so a
  reader opens few folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from verdant.config import LOCAL_TZ
from verdant.operators.events import EVENT_COLUMNS, event_rows
from verdant.schemas import LOG_ENTRY_SCHEMA, ddl
from verdant.session import scratch_dir
from verdant.sources import storage
from verdant.sources.operational import stream_path

EVENT_SINK_SCHEMA = ddl("timestamp TIMESTAMP_NTZ, user_id STRING, argument STRING, event_table STRING, local_date DATE")

# Per-hour, per-table, per-user event counts of one micro-batch ('' stands for no user).
HOURLY_USER_COUNTS = "hour_start TIMESTAMP_NTZ, event_table STRING, user_key STRING, events BIGINT"
SUM_UP_EVERY = 100


def read_log_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Log entries arriving as Parquet files in ``folder`` (declared schema, arrival order)."""
    reader = spark.readStream.schema(LOG_ENTRY_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def start_log_stream_ingest(
    entries: DataFrame, sink: str, checkpoint: str, tz: str = LOCAL_TZ, available_now: bool = True, trigger_interval: str = "1 minute"
) -> StreamingQuery:
    """Stream log entries into the three event tables, partitioned by table and local date."""
    events = event_rows(entries, tz).select("timestamp", "user_id", "argument", "event_table", "local_date")
    writer = (
        events.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("event_table", "local_date")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)
    return writer.start()


def read_log_event_tables(spark: SparkSession, sink: str) -> DataFrame:
    """Committed rows of the event sink (the sink's log hides files of unfinished batches)."""
    return spark.read.schema(EVENT_SINK_SCHEMA).parquet(sink).select(*EVENT_COLUMNS)


def hourly_user_counts(entries: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Events per local hour, event table and user."""
    return event_rows(entries, tz).groupBy(
        F.date_trunc("hour", "timestamp").cast("timestamp_ntz").alias("hour_start"),
        "event_table",
        F.coalesce(F.col("user_id"), F.lit("")).alias("user_key"),
    ).agg(F.count(F.lit(1)).alias("events"))


def start_hourly_event_counts(
    entries: DataFrame,
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
    tz: str = LOCAL_TZ,
    trigger_interval: str = "1 minute",
    sum_up_every: int = SUM_UP_EVERY,
) -> StreamingQuery:
    """Stream log entries into the hourly counts at ``table_path``."""

    def store(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        hourly_user_counts(batch, tz).write.mode("overwrite").parquet(f"{table_path}/batch-{batch_id:010d}")
        if batch_id % sum_up_every == sum_up_every - 1:
            counts = _stored_user_counts(spark, table_path, batch_id)
            counts.write.mode("overwrite").parquet(f"{table_path}/sum-{batch_id:010d}")

    writer = entries.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)
    return writer.start()


def _stored_user_counts(spark: SparkSession, table_path: str, last: int | None = None) -> DataFrame:
    """Counts of all batches (up to ``last``): the newest finished sum and the batches after it."""
    number = lambda name: int(name.rsplit("-", 1)[1])
    names = storage.list_names(spark, table_path)
    # The newest sum counts only if its write was finished; ``last`` itself is being summed up.
    sums = [n for n in names if n.startswith("sum-") and (last is None or number(n) < last) and storage.exists(spark, f"{table_path}/{n}/_SUCCESS")]
    since = number(sums[-1]) if sums else -1
    parts = sums[-1:] + [n for n in names if n.startswith("batch-") and number(n) > since and (last is None or number(n) <= last)]
    if not parts:
        return spark.createDataFrame([], HOURLY_USER_COUNTS)
    counts = spark.read.schema(HOURLY_USER_COUNTS).parquet(*(f"{table_path}/{n}" for n in parts))
    return counts.groupBy("hour_start", "event_table", "user_key").agg(F.sum("events").alias("events"))


def read_hourly_event_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """Events and distinct users per local hour and event table."""
    return _stored_user_counts(spark, table_path).groupBy("hour_start", "event_table").agg(
        F.sum("events").cast("bigint").alias("events"),
        F.count_if(F.col("user_key") != "").alias("users"),
    )


def run_log_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the log table into fresh event tables; their rows afterwards."""
    work = scratch_dir(spark, "log-stream")
    q = start_log_stream_ingest(
        read_log_stream(spark, stream_path(root, "app_log_entries")), f"{work}/events", f"{work}/checkpoint"
    )
    q.awaitTermination()
    return read_log_event_tables(spark, f"{work}/events")


def run_hourly_event_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the log table into fresh hourly counts; the counts afterwards."""
    work = scratch_dir(spark, "hourly-stream")
    q = start_hourly_event_counts(
        read_log_stream(spark, stream_path(root, "app_log_entries")), f"{work}/hourly_user_counts", f"{work}/checkpoint"
    )
    q.awaitTermination()
    return read_hourly_event_counts(spark, f"{work}/hourly_user_counts")


def _events_sql() -> str:
    from verdant.plans.log_steps import LOG_EVENTS_SQL

    return LOG_EVENTS_SQL


LOG_STREAM_INGEST_SQL = _events_sql()

HOURLY_EVENT_COUNTS_STREAM_SQL = f"""
SELECT date_trunc('hour', "timestamp") AS hour_start, event_table, count(*) AS events, count(DISTINCT user_id) AS users
FROM ({_events_sql()}) GROUP BY ALL
"""
