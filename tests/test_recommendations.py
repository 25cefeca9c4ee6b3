"""Recommendations: their rules on every row, and their hits against the best sellers'."""

import datetime as dt
from collections import defaultdict

import pytest

from verdant.plans import recommendations as rec

T = rec.MOMENT


@pytest.fixture(scope="module")
def history(spark, data_dir):
    def rows(root):
        purchases = [tuple(r) for r in rec.read_purchases(spark, root).collect()]
        views = [tuple(r) for r in rec.read_views(spark, root).collect()]
        products = {r.id: r.deleted_at for r in rec.read_table(spark, root, "products").collect()}
        return purchases, views, products

    return lambda folder: rows(f"{data_dir}/{folder}")


def offered(purchases, views, products):
    active = {p for _, p, t in purchases + views if t and t < T}
    return {p for p in active if p in products and not (products[p] and products[p] < T)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_user_gets_open_products_only(spark, data_dir, history, folder):
    purchases, views, products = history(folder)
    out = rec.product_recommendations(spark, f"{data_dir}/{folder}").collect()
    lists = defaultdict(list)
    for r in sorted(out, key=lambda r: (r.user_id, r.rank)):
        lists[r.user_id].append(r)
    bought = defaultdict(set)
    for u, p, t in purchases:
        if t and t < T:
            bought[u].add(p)
    open_now = offered(purchases, views, products)
    assert set(lists) == {u for u, _, t in purchases + views if u is not None and t and t < T and open_now - bought[u]}
    for user, rows in lists.items():
        chosen = [r.product_id for r in rows]
        assert [r.rank for r in rows] == list(range(1, min(10, len(open_now - bought[user])) + 1))
        assert len(set(chosen)) == len(chosen) and set(chosen) <= open_now - bought[user]
        assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))


def test_hits_reach_at_least_half_of_the_best_sellers(spark, data_dir, history):
    purchases, views, products = history("sf0.1")
    sales, bought, later = defaultdict(int), defaultdict(set), set()
    for u, p, t in purchases:
        if t and t < T:
            sales[p] += 1
            bought[u].add(p)
        elif t and t < T + dt.timedelta(days=7):
            later.add((u, p))
    best = sorted(offered(purchases, views, products), key=lambda p: (-sales[p], p))
    users = {u for u, _, t in purchases + views if u is not None and t and t < T}
    baseline = 0
    for u in users:
        baseline += sum((u, p) in later for p in [p for p in best[: 10 + len(bought[u])] if p not in bought[u]][:10])
    out = rec.product_recommendations(spark, f"{data_dir}/sf0.1").collect()
    hits = sum((r.user_id, r.product_id) in later for r in out)
    assert baseline < 50 or hits >= baseline / 2
