"""Behaviour reports against plain Python over the same events, and on hand-worked rows."""

import datetime as dt
import tempfile
from collections import defaultdict

import pytest

from verdant.operators.events import event_rows
from verdant.plans import behaviour, reports
from verdant.sources.logs import read_log_entries

OPEN, SEARCH = behaviour.OPEN_PRODUCT_TABLE, behaviour.SEARCH_TABLE


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_visits_and_searches_match_plain_python(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    events = behaviour._events(spark, root).collect()
    bought = {(r.id, r.user_id, r.created_at) for r in spark.read.parquet(f"{root}/shop_transactions.parquet").select("id", "user_id", "created_at").collect()}
    by_user, buys = defaultdict(list), defaultdict(list)
    for e in events:
        if e.user_id is not None:
            by_user[e.user_id].append((e.timestamp, e.event_table))
    for i, u, t in bought:
        if u is not None and t is not None:
            buys[u].append((t, i))
    half_hour, want = dt.timedelta(minutes=30), set()
    for user, rows in by_user.items():
        rows.sort()
        visits = [[rows[0]]]
        for row in rows[1:]:
            if row[0] - visits[-1][-1][0] > half_hour:
                visits.append([])
            visits[-1].append(row)
        for v in visits:
            ids = {i for t, i in buys[user] if v[0][0] <= t <= v[-1][0] + half_hour}
            kinds = [k for _, k in v]
            want.add((user, v[0][0], v[-1][0], len(v), kinds.count(behaviour.OPEN_CATEGORY_TABLE), kinds.count(OPEN), kinds.count(SEARCH), len(ids)))
    got = [tuple(r) for r in behaviour.app_sessions(spark, root).collect()]
    assert len(got) == len(want) and set(got) == want

    opens = {u: [t for t, k in rows if k == OPEN] for u, rows in by_user.items()}
    searches, users, viewers = defaultdict(int), defaultdict(set), defaultdict(set)
    for e in events:
        if e.event_table == SEARCH:
            key = (e.local_date, e.argument)
            searches[key] += 1
            if e.user_id is not None:
                users[key].add(e.user_id)
                if any(0 <= (t - e.timestamp).total_seconds() <= 3600 for t in opens[e.user_id]):
                    viewers[key].add(e.user_id)
    want = {(*k, n, len(users[k]), len(viewers[k])) for k, n in searches.items()}
    assert {tuple(r)[:5] for r in behaviour.search_to_view(spark, root).collect()} == want


def test_points_add_up(spark, sf001):
    daily = behaviour.impact_points_daily(spark, sf001).agg({"impact_points": "sum"}).first()[0]
    assert daily == reports.user_impact_points(spark, sf001).agg({"impact_points": "sum"}).first()[0] > 0


def test_baskets_and_vouchers(spark):
    root = tempfile.mkdtemp(prefix="verdant-small-")
    day = lambda n: dt.datetime(2024, 6, n)
    items = [("t1", "a"), ("t1", "b"), ("t1", "b"), ("t2", "a"), ("t2", "b"), ("t2", "c"), ("t3", "a"), ("t4", None), (None, "a"), ("t5", "c")]
    spark.createDataFrame(items, "transaction_id string, product_id string").write.parquet(f"{root}/transaction_items.parquet")
    got = {tuple(r) for r in behaviour.product_affinity(spark, root).collect()}
    assert got == {("a", "b", 2, 3, 2, 2 * 4 / 6), ("a", "c", 1, 3, 2, 4 / 6), ("b", "c", 1, 2, 2, 1.0)}
    vouchers = [("v1", "A", None, day(20), day(1)), ("v2", "B", day(5), day(4), day(1)), ("v3", "C", None, None, None)]
    spark.createDataFrame(vouchers, "id string, code string, deleted_at timestamp_ntz, expired_at timestamp_ntz, created_at timestamp_ntz").write.parquet(f"{root}/vouchers.parquet")
    used = [("t1", "v1", day(10)), ("t2", "v1", day(21)), ("t2", "v1", day(21)), ("t3", "v2", day(6)), ("t4", "gone", None), ("t5", "v3", day(1)), ("t6", None, day(1)), ("t7", "v1", dt.datetime(2024, 5, 1)), ("t8", "v2", None)]
    rows = [(i, v, "u", t, "success", 1.0) for i, v, t in used]
    spark.createDataFrame(rows, "id string, voucher_id string, user_id string, created_at timestamp_ntz, status string, total double").write.parquet(f"{root}/shop_transactions.parquet")
    reasons = [(r.transaction_id, r.code, r.reason) for r in behaviour.invalid_voucher_redemptions(spark, root).orderBy("transaction_id").collect()]
    assert reasons == [("t2", "A", "expired"), ("t3", "B", "deleted"), ("t4", None, "unknown"), ("t7", "A", "not created")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_unanswered_keywords_match_plain_python(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    events = event_rows(read_log_entries(spark, f"{root}/search_log_entries.parquet")).collect()
    searches, times, answered = defaultdict(list), defaultdict(set), set()
    for e in events:
        if e.event_table == SEARCH:
            searches[e.argument].append(e.user_id)
            times[e.user_id, e.timestamp].add(e.argument)
    by_user = defaultdict(list)
    for user, time in times:
        by_user[user].append(time)
    for e in events:
        earlier = [t for t in by_user[e.user_id] if t <= e.timestamp] if e.event_table == OPEN and e.user_id is not None else []
        if earlier and e.timestamp - max(earlier) <= dt.timedelta(hours=1):
            answered |= times[e.user_id, max(earlier)]
    want = {(k, len(users), len(set(users) - {None})) for k, users in searches.items() if k not in answered}
    got = behaviour.keyword_without_result(spark, root).collect()
    assert want and answered and {tuple(r) for r in got} == want and len(got) == len(want)
