"""Facts, their steps and reports on small tables, with the expected rows worked out by hand."""

import datetime as dt
import tempfile

import pytest
from verdant.plans import audits, fact_steps, reports

TAKEN, NOT_TAKEN, NOT_DONE = "Diterima", "Challenge Tidak Diambil", "Challenge Belum Dilakukan"


def day(n):
    return dt.datetime(2024, 6, n, 10)


TABLES = {
    "shop_transactions": (
        "id string, user_id string, voucher_id string, status string, total double, created_at timestamp_ntz",
        [
            ("t1", "u1", "v1", "success", 20.0, day(1)), ("t1", "u1", "v1", "success", 20.0, day(1)),  # a repeat
            ("t2", "u2", None, "failed", 5.0, day(2)), ("t3", None, None, "success", 10.0, day(2)),
            ("t4", "u1", None, "success", 7.0, day(3)),  # without items
        ],
    ),
    "transaction_items": (
        "id string, transaction_id string, product_id string, quantity bigint",
        [
            ("i1", "t1", "p1", 2), ("i2", "t1", "p1", 2),  # the same line twice: one fact row
            ("i3", "t2", "p2", 1), ("i4", "t2", "gone", 3), ("i5", "t3", "p1", 1), ("i6", "t2", None, 1), ("i6", "t2", None, 1),
        ],
    ),
    "products": ("id string, name string, price double", [("p1", "Soap", 10.0), ("p2", "Cup", None)]),
    "product_impact_categories": (
        "id string, product_id string, impact_category_id string, deleted_at timestamp_ntz",
        [("k1", "p1", "c1", None), ("k2", "p1", "c2", day(5)), ("k2", "p1", "c2", day(5))],
    ),
    "impact_categories": ("id string, name string, impact_point bigint", [("c1", "Air", 5), ("c2", "Water", 3)]),
    "challenges": ("id string, title string", [("h1", "Walk"), ("h3", "Swim")]),
    "challenge_impact_categories": (
        "id string, challenge_id string, impact_category_id string, deleted_at timestamp_ntz",
        [("x1", "h1", "c1", None), ("x2", "h1", "c2", day(1)), ("x3", "h2", "c1", None), ("x4", "h3", "gone", None)],
    ),
    "challenge_logs": (
        "id string, challenge_id string, user_id string, status string, created_at timestamp_ntz",
        [
            ("l1", "h1", "u1", "Ditolak", day(1)), ("l2", "h2", "u1", TAKEN, day(2)), ("l3", "h1", "u2", TAKEN, day(3)),
            ("l3", "h1", "u2", TAKEN, day(3)), ("l4", "h1", "u3", None, day(4)), ("l5", "h3", "u4", TAKEN, day(9)), ("l6", "h1", None, "Ditolak", day(6)),
        ],
    ),
    "challenge_confirmations": (
        "id string, challenge_id string, user_id string, status string, created_at timestamp_ntz",
        [
            ("f1", "h1", "u2", TAKEN, day(4)), ("f2", "h1", "u2", "Ditolak", day(5)), ("f1", "h1", "u2", TAKEN, day(4)),
            ("f3", "h3", "u4", TAKEN, day(8)),  # sent before the challenge was taken
            ("f4", "h1", "u9", TAKEN, day(8)),  # of a user who never took it
        ],
    ),
}


@pytest.fixture(scope="module")
def root(spark):
    folder = tempfile.mkdtemp(prefix="verdant-small-")
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df, *columns):
    return sorted(map(tuple, (df.select(*columns) if columns else df).collect()), key=str)


def expect(*want):
    return sorted(want, key=str)


PURCHASES = expect(
    ("t1", "u1", "v1", "p1", "k1", 10.0, 2, 20.0), ("t1", "u1", "v1", "p1", "k2", 10.0, 2, 20.0),
    ("t2", "u2", None, "p2", None, None, 1, None), ("t2", "u2", None, "gone", None, None, 3, None),
)
PARTICIPATION = expect(
    ("h1", "u1", "c1", NOT_TAKEN, day(1), "Walk", "Air", 5), ("h2", "u1", "c1", NOT_DONE, day(2), None, "Air", 5),
    ("h1", "u2", "c1", TAKEN, day(4), "Walk", "Air", 5), ("h1", "u2", "c1", "Ditolak", day(5), "Walk", "Air", 5),
    ("h1", "u3", "c1", None, None, "Walk", "Air", 5),
)


def test_fact_steps(spark, root):
    status = rows(fact_steps.run_challenge_status_case(spark, root).dropDuplicates())
    want = expect(
        ("l1", None, NOT_TAKEN, day(1)), ("l2", None, NOT_DONE, day(2)), ("l3", "f1", TAKEN, day(4)), ("l3", "f2", "Ditolak", day(5)),
        ("l4", None, None, None), ("l5", "f3", TAKEN, day(8)), ("l6", None, NOT_TAKEN, day(6)),
    )
    assert status == want
    dates = rows(fact_steps.run_confirmation_date_case(spark, root).dropDuplicates())
    assert dates == expect(*((log, conf, date) for log, conf, _, date in want))
    amounts = rows(fact_steps.run_line_amount(spark, root).dropDuplicates(), "item_id", "amount")
    assert amounts == expect(("i1", 20.0), ("i2", 20.0), ("i3", None), ("i4", None), ("i5", 10.0), ("i6", None))
    links = rows(fact_steps.run_soft_delete_bridge_join(spark, root).dropDuplicates(), "log_id", "link_id")
    assert links == expect(("l1", "x1"), ("l2", "x3"), ("l3", "x1"), ("l4", "x1"), ("l5", "x4"), ("l6", "x1"))
    assert rows(fact_steps.run_matched_only_join(spark, root), "link_id", "category_name") == expect(("x1", "Air"), ("x3", "Air"))
    items = rows(fact_steps.run_one_to_many_left_join(spark, root).dropDuplicates(), "transactions_id", "item_id")
    assert items == expect(("t1", "i1"), ("t1", "i2"), ("t2", "i3"), ("t2", "i4"), ("t2", "i6"), ("t3", "i5"), ("t4", None))


def test_purchase_reports(spark, root):
    assert rows(reports.revenue_by_impact_category(spark, root)) == expect(
        ("c1", "Air", 1, 2, 20.0, 1), ("c2", "Water", 1, 2, 20.0, 1), (None, None, 2, 4, None, 1)
    )
    assert rows(reports.product_sales_ranking(spark, root), "rank", "product_id", "units", "amount") == expect(
        (1, "p1", 5, 50.0), (2, "gone", 3, None), (3, "p2", 1, None)
    )
    assert rows(reports.user_purchase_summary(spark, root), "user_id", "transactions", "item_rows", "units", "spend") == expect(
        ("u1", 2, 2, 4, 40.0), ("u2", 1, 3, 5, 0.0)
    )
    assert rows(reports.voucher_usage(spark, root)) == [("v1", 1, 1, 20.0, day(1), day(1))]
    assert rows(reports.daily_revenue_by_status(spark, root)) == expect(
        (day(1).date(), "success", 1, 4, 40.0, 20.0), (day(2).date(), "failed", 1, 5, None, 5.0),
        (day(2).date(), "success", 1, 1, 10.0, 10.0), (day(3).date(), "success", 1, None, None, 7.0),
    )


def test_challenge_reports(spark, root):
    assert rows(reports.challenge_status_by_category(spark, root)) == expect(
        *(("Air", s, 1, 1, 1) for s in (NOT_TAKEN, NOT_DONE, TAKEN, "Ditolak", None))
    )
    assert rows(reports.user_impact_points(spark, root)) == [("u2", 1, 1, 5)]
    assert rows(reports.confirmation_latency(spark, root)) == expect(("h1", 1, 1, 24.0, 24.0), ("h2", 1, 0, None, None), ("h3", 1, 0, None, None))
    # u4 confirmed only before taking h3; u9 never took h1.
    assert rows(reports.challenge_funnel(spark, root)) == expect(
        ("h1", 3, 1, 1, 1, 1 / 3, 1.0, 1.0), ("h2", 1, 1, 0, 0, 1.0, 0.0, None), ("h3", 1, 1, 0, 0, 1.0, 0.0, None)
    )


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_funnel_steps_never_grow(spark, data_dir, folder):
    bad = "accept_rate > 1 OR upload_rate > 1 OR confirm_rate > 1"
    funnel = reports.challenge_funnel(spark, f"{data_dir}/{folder}")
    assert funnel.where(bad).count() == 0 and funnel.count() > 0


def test_reports_read_only_what_they_need(spark, sf001):
    for report in (reports.voucher_usage, reports.payment_method_daily, reports.new_users_daily, audits.orphan_reference_counts):
        plan = report(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "address" not in plan and "description" not in plan, report.__name__


@pytest.fixture
def no_broadcast(spark):
    """Joins shuffle, as they do for large tables."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
