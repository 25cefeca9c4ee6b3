"""Raw application log entries, read with a declared schema (never inferred)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.schemas import LOG_ENTRY_SCHEMA


def read_log_entries(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Log entries from Parquet files or exported JSON lines (``fmt='json'``)."""
    return spark.read.schema(LOG_ENTRY_SCHEMA).format(fmt).load(path)


def log_scan(entries: DataFrame) -> DataFrame:
    """insert_id, timestamp (UTC text as stored), resource_type, text_payload ('' when missing)."""
    return entries.select(
        "insert_id",
        "timestamp",
        F.col("resource.type").alias("resource_type"),
        F.coalesce(F.col("text_payload"), F.lit("")).alias("text_payload"),
    )


def run_log_scan(spark: SparkSession, root: str) -> DataFrame:
    """Raw log entries with a declared schema; missing payloads as ''."""
    return log_scan(read_log_entries(spark, f"{root}/app_log_entries.parquet"))


LOG_SCAN_SQL = """
SELECT insert_id, "timestamp", resource.type AS resource_type, coalesce(text_payload, '') AS text_payload
FROM app_log_entries
"""
