"""Edge cases on small rows built here: log lines, day boundaries, CSV values, approximations."""

import datetime as dt
import math
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.helpers import duck
from verdant.operators import clean, events
from verdant.plans import reports
from verdant.schemas import LOG_ENTRY_SCHEMA

S, E = "[LOG_DE_START]", "[LOG_DE_END]"


def _entries(spark, payloads, ts="2024-06-19T03:00:00.5Z", rtype="cloud_run_revision"):
    rows = [(str(i), ts, ts, "INFO", "log", (rtype, "svc", "rev"), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, LOG_ENTRY_SCHEMA)


# Made-up log lines for the test (user and product ids are invented).
LINES = {
    f"INFO {S} u1 OPEN-CATEGORY Hemat Air {E} ok": ("transformed_open_category", "u1", "Hemat Air"),
    f"{S} u2 OPEN-PRODUCT p9 {E}": ("transformed_open_product", "u2", "p9"),
    f"{S} u2 OPEN-PRODUCT {E}": ("transformed_open_product", "u2", None),
    f"{S} u3 SEARCH-PRODUCT tas {E}": ("transformed_search_product", "u3", "tas"),
    f"{S} u3 SEARCH-PRODUCT tas [besar] {E}": ("transformed_search_product", "u3", "tas [besar]"),
    f"{S}\tu6\tSEARCH-PRODUCT\tbotol  minum {E}": ("transformed_search_product", "u6", "botol  minum"),
    f"{S} u5 SEARCH-PRODUCT sabun [x": ("transformed_search_product", "u5", "sabun"),
    f"{S} u7 OPEN-PRODUCT a {E} {S} u8 OPEN-PRODUCT b {E}": ("transformed_open_product", "u7", "a"),
    f"{S} u9 SEARCH-PRODUCT kopi ☕ {E}": ("transformed_search_product", "u9", "kopi ☕"),
    # End marker first: the whole payload is kept, and the text between ']' and '[' still parses.
    f"{E} u1 OPEN-PRODUCT p1 {S}": ("transformed_open_product", "u1", "p1"),
}
DROPPED = [
    f"{S} u3 SEARCH-PRODUCT 0 {E}",
    f"{S} u3 SEARCH-PRODUCT ab {E}",
    f"{S} u3 SEARCH-PRODUCT {E}",
    f"{S} u4 open-product p9 {E}",
    f"{S} u4 LOGIN x {E}",
    f"{S} u5 OPEN-PRODUCT p9",
    "plain request log without markers",
]


def test_log_lines_parse_as_specified(spark):
    got = events.event_rows(_entries(spark, list(LINES) + DROPPED + [f"{S} u2 OPEN-PRODUCT p9 {E}"]))
    rows = [(r.event_table, r.user_id, r.argument) for r in got.collect()]
    want = list(LINES.values()) + [("transformed_open_product", "u2", "p9")]
    assert sorted(rows, key=str) == sorted(want, key=str)


def test_other_resource_types_are_ignored(spark):
    got = events.event_rows(_entries(spark, [f"{S} u1 OPEN-PRODUCT p1 {E}"], rtype="gce_instance"))
    assert got.count() == 0


def test_local_day_boundaries(spark):
    stamps = ["2024-06-18T16:59:59.999Z", "2024-06-18T17:00:00.000Z", "2024-06-19T16:59:59.999999999Z", "2024-06-19T17:00:00Z"]
    rows = [(str(i), t, t, "I", "l", ("cloud_run_revision", "s", "r"), f"{S} u OPEN-PRODUCT p {E}") for i, t in enumerate(stamps)]
    df = spark.createDataFrame(rows, LOG_ENTRY_SCHEMA)
    kept = sorted(r.timestamp for r in events.local_day_filter(df, "2024-06-19").collect())
    assert kept == stamps[1:3]
    local = {r.timestamp: r.local_time for r in events.utc_to_local(df).collect()}
    assert local["2024-06-18T17:00:00.000Z"] == dt.datetime(2024, 6, 19, 0, 0, 0)
    assert local["2024-06-19T16:59:59.999999999Z"] == dt.datetime(2024, 6, 19, 23, 59, 59)


def test_profiles_and_flooring(spark):
    d = dt.datetime
    rows = [("x", None, d(2024, 1, 1, 0, 0, 0, 5)), ("x", None, d(2024, 1, 1, 0, 0, 0, 5)), ("y", "v", d(2024, 1, 1, 0, 0, 0, 900))]
    df = spark.createDataFrame(rows, "id string, v string, created_at timestamp_ntz")
    dup = clean.duplicate_count(df, "t").first()
    assert (dup.row_count, dup.distinct_rows, dup.repeated_rows) == (3, 2, 1)
    nulls = {r.column_name: r.null_count for r in clean.null_profile(df, "t").collect()}
    assert nulls == {"id": 0, "v": 2, "created_at": 0}
    floored = [r.created_at for r in clean.landed_rows(df, "t").collect()]
    assert floored == [d(2024, 1, 1)] * 2


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_daily_active_users_within_five_percent(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    exact = {r.local_date: r.active_users for r in reports.daily_active_users(spark, root).collect()}
    approx = {r.local_date: r.estimated_users for r in reports.approx_daily_active_users(spark, root).collect()}
    assert set(exact) == set(approx)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_percentiles_within_one_percent_of_rank(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = {r.impact_category_id: r for r in reports.approx_item_amount_percentiles(spark, root).collect()}
    fact = reports._fact_with_category(spark, root).where(F.col("price_per_transaction_items").isNotNull())
    groups = {}
    for r in fact.select("impact_category_id", "price_per_transaction_items").collect():
        groups.setdefault(r[0], []).append(r[1])
    assert set(groups) == set(got)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key].rows == n
        for q, v in ((0.5, got[key].p50), (0.9, got[key].p90)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)
    assert duck(root) is not None
