"""Shared test helpers: a local session and multiset comparison against DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import tempfile
from collections import Counter

import duckdb
from pyspark.sql import SparkSession

from verdant.session import DEFAULT_CONF

TABLES = (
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
    "app_log_entries",
    "object_events",
    "vouchers",
)


def make_session() -> SparkSession:
    b = SparkSession.builder.master("local[4]").appName("verdant-tests")
    for k, v in DEFAULT_CONF.items():
        b = b.config(k, v)
    b = b.config("spark.sql.shuffle.partitions", "8").config("spark.driver.memory", "4g")
    spark = b.getOrCreate()
    if not spark.sparkContext.getConf().get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="verdant-test-ckpt-"))
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_sql(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def assert_same_rows(df, con, sql: str) -> None:
    got, want = rows_of_spark(df), rows_of_sql(con, sql)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(want.values())} expected;\n extra {extra}\n missing {missing}"
        )
