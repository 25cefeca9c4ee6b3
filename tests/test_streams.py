"""Streams equal their batch definitions, including after a stop and restart."""

import tempfile

import pytest

from tests.helpers import assert_same_rows, duck, rows_of_spark
from verdant.schemas import LOG_ENTRY_SCHEMA, OBJECT_EVENT_SCHEMA, WAREHOUSE_SPECS
from verdant.sources import storage
from verdant.sources.logs import read_log_entries
from verdant.streaming import log_stream


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_log_stream_matches_batch(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert_same_rows(log_stream.run_log_stream_ingest(spark, root), duck(root), log_stream.LOG_STREAM_INGEST_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hourly_counts_match_batch(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = log_stream.run_hourly_event_counts_stream(spark, root)
    assert_same_rows(got, duck(root), log_stream.HOURLY_EVENT_COUNTS_STREAM_SQL)


def _arrival_chunks(spark, root, parts):
    """The log table split by arrival order into ``parts`` files, as a stream would see it."""
    entries = read_log_entries(spark, f"{root}/app_log_entries.parquet")
    from pyspark.sql import functions as F

    ordered = entries.withColumn("__i", F.monotonically_increasing_id())
    n = ordered.count()
    bounds = [ordered.orderBy("__i").limit(n * (k + 1) // parts).agg(F.max("__i")).first()[0] for k in range(parts)]
    chunks, lo = [], -1
    for hi in bounds:
        chunks.append(ordered.where((F.col("__i") > lo) & (F.col("__i") <= hi)).drop("__i"))
        lo = hi
    return chunks


def test_streams_survive_restart(spark, sf001):
    work = tempfile.mkdtemp(prefix="verdant-stream-")
    src = f"{work}/incoming"
    chunks = _arrival_chunks(spark, sf001, 3)
    for k, chunk in enumerate(chunks):
        # Each run sees one more file, then stops; the next run resumes from its checkpoint.
        chunk.coalesce(1).write.mode("overwrite").parquet(f"{src}/part{k}")
        stream = log_stream.read_log_stream(spark, f"{src}/part*", "*.parquet")
        log_stream.start_log_stream_ingest(stream, f"{work}/events", f"{work}/ckpt-events").awaitTermination()
        stream = log_stream.read_log_stream(spark, f"{src}/part*", "*.parquet")
        log_stream.start_hourly_event_counts(stream, f"{work}/hourly", f"{work}/ckpt-hourly").awaitTermination()
    con = duck(sf001)
    assert_same_rows(log_stream.read_log_event_tables(spark, f"{work}/events"), con, log_stream.LOG_STREAM_INGEST_SQL)
    assert_same_rows(log_stream.read_hourly_event_counts(spark, f"{work}/hourly"), con, log_stream.HOURLY_EVENT_COUNTS_STREAM_SQL)
    assert rows_of_spark(log_stream.read_log_event_tables(spark, f"{work}/events"))


def test_log_stream_continuous_trigger(spark, sf001):
    work = tempfile.mkdtemp(prefix="verdant-stream-")
    stream = log_stream.read_log_stream(spark, sf001, "app_log_entries.parquet")
    q = log_stream.start_log_stream_ingest(
        stream, f"{work}/events", f"{work}/ckpt", available_now=False, trigger_interval="1 second"
    )
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    assert_same_rows(log_stream.read_log_event_tables(spark, f"{work}/events"), duck(sf001), log_stream.LOG_STREAM_INGEST_SQL)


def test_late_entries_count_in_their_own_hour(spark):
    """An entry made up for the test arrives eight days late, in a later batch than the others."""
    work = tempfile.mkdtemp(prefix="verdant-stream-")

    def run(name, stamps):
        entries = [(f"{name}{i}", t, t, "INFO", "log", ("cloud_run_revision", "s", "r"), "[LOG_DE_START] u1 OPEN-PRODUCT p1 [LOG_DE_END]") for i, t in enumerate(stamps)]
        if entries:
            spark.createDataFrame(entries, LOG_ENTRY_SCHEMA).coalesce(1).write.parquet(f"{work}/in/{name}")
        stream = log_stream.read_log_stream(spark, f"{work}/in/*")
        log_stream.start_hourly_event_counts(stream, f"{work}/hourly", f"{work}/ckpt", sum_up_every=2).awaitTermination()
        return sorted((r.hour_start.hour, r.events, r.users) for r in log_stream.read_hourly_event_counts(spark, f"{work}/hourly").collect())

    assert run("a", ["2024-06-10T01:10:00Z", "2024-06-10T01:20:00Z"]) == [(8, 2, 1)]
    assert run("b", ["2024-06-18T03:00:00Z"]) == [(8, 2, 1), (10, 1, 1)]
    assert run("c", ["2024-06-10T01:30:00Z"]) == [(8, 3, 1), (10, 1, 1)]
    assert run("d", []) == [(8, 3, 1), (10, 1, 1)]
    assert run("e", ["2024-06-10T01:40:00Z"]) == [(8, 4, 1), (10, 1, 1)]


def _notify(spark, folder, part, rows):
    """Notifications made up for the test: (event id, name, generation, time)."""
    full = [(e, "storage.object.finalized", "b", name, "text/csv", 1, g, 1, t, t) for e, name, g, t in rows]
    spark.createDataFrame(full, OBJECT_EVENT_SCHEMA).coalesce(1).write.parquet(f"{folder}/{part}")
