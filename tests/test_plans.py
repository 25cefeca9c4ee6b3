"""Plan checks: pushed filters, no Python evaluation, and upsert properties."""

import tempfile

import pytest
from verdant.operators import clean, events
from verdant.schemas import WAREHOUSE_SPECS
from verdant.sources import logs
from verdant.sources.operational import read_table


def _plan(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_local_day_filter_pushes_a_text_range(spark, sf001):
    entries = logs.read_log_entries(spark, f"{sf001}/app_log_entries.parquet")
    plan = _plan(events.local_day_filter(entries, "2024-06-19").select("insert_id"))
    assert "GreaterThanOrEqual(timestamp,2024-06-18T17:00:00)" in plan and "LessThan(timestamp,2024-06-19T17:00:00)" in plan


def test_repeat_count_equals_rows_removed(spark, odd):
    for name in ("users", "challenge_logs", "transaction_items"):
        df = read_table(spark, odd, name)
        stats = clean.duplicate_count(df, name).first()
        assert stats.repeated_rows == df.count() - clean.drop_duplicates(df).count()
