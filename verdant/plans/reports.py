"""Dashboards on the facts, the clickstream and the operational tables.

Every report aggregates before it joins (partial aggregation on each task folds the hot user,
product and challenge before any shuffle), and joins dimension rows only to aggregated keys.
Clickstream reports read the event rows that the log job and the log stream produce
(:func:`verdant.operators.events.event_rows`), computed here from the raw log table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdant.config import STATUS_ACCEPTED
from verdant.functions.time import ntz
from verdant.operators.events import event_rows, local_days_filter
from verdant.plans.facts import run_challenge_fact, run_transaction_fact
from verdant.plans.log_steps import LOG_EVENTS_SQL
from verdant.sources.logs import read_log_entries
from verdant.sources.operational import read_table


def _distinct_table(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """``id`` and ``columns`` of an operational table, repeats dropped (soft deletes are not filtered).
    Rows with equal ids are copies, so the other columns need not be read to tell repeats."""
    return read_table(spark, root, name).select("id", *columns).dropDuplicates()


def _events(spark: SparkSession, root: str) -> DataFrame:
    return event_rows(read_log_entries(spark, f"{root}/app_log_entries.parquet"))


# --- purchase reports -----------------------------------------------------------------


def _fact_with_category(spark: SparkSession, root: str) -> DataFrame:
    fact = run_transaction_fact(spark, root)
    links = (
        read_table(spark, root, "product_impact_categories")
        .select(F.col("id").alias("link_id"), "impact_category_id")
        .dropDuplicates()
    )
    return fact.join(links, fact.product_impact_categories_id == links.link_id, "left")


def revenue_by_impact_category(spark: SparkSession, root: str) -> DataFrame:
    """Units, line amounts and transactions per impact category of purchased products."""
    agg = _fact_with_category(spark, root).groupBy("impact_category_id").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("quantity").alias("units"),
        F.sum("price_per_transaction_items").alias("amount"),
        F.count_distinct("transactions_id").alias("transactions"),
    )
    names = read_table(spark, root, "impact_categories").select(F.col("id").alias("c_id"), F.col("name").alias("category_name"))
    return agg.join(names, agg.impact_category_id == names.c_id, "left").select(
        "impact_category_id", "category_name", "fact_rows", "units", "amount", "transactions"
    )


def product_sales_ranking(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """Top products by units sold, with line amount at the current price."""
    items = _distinct_table(spark, root, "transaction_items", "product_id", "quantity").where(F.col("product_id").isNotNull())
    per_product = items.groupBy("product_id").agg(
        F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("item_rows")
    )
    products = _distinct_table(spark, root, "products", "name", "price").select(
        F.col("id").alias("p_id"), F.col("name").alias("product_name"), "price"
    )
    j = per_product.join(products, per_product.product_id == products.p_id, "left")
    ranked = j.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("units").desc_nulls_last(), F.col("product_id").asc()))
    )
    return ranked.where(F.col("rank") <= top).select(
        F.col("rank").cast("int"), "product_id", "product_name", "units", "item_rows",
        (F.col("units").cast("double") * F.col("price")).alias("amount"),
    )


def user_purchase_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per user: transactions, item rows, units, spend at current prices, first and last purchase."""
    t = _distinct_table(spark, root, "shop_transactions", "user_id", "created_at").where(F.col("user_id").isNotNull())
    items = _distinct_table(spark, root, "transaction_items", "transaction_id", "product_id", "quantity")
    prices = _distinct_table(spark, root, "products", "price").select(F.col("id").alias("p_id"), "price")
    priced = items.join(prices, items.product_id == prices.p_id, "left")
    # Items are folded per transaction before meeting the transactions.
    per_tx = priced.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("item_rows"),
        F.sum("quantity").alias("units"),
        F.sum(F.col("quantity") * F.col("price")).alias("spend"),
    )
    tx_users = t.select("id", "user_id").dropDuplicates()
    spend = (
        tx_users.join(per_tx, tx_users.id == per_tx.transaction_id, "inner")
        .groupBy("user_id")
        .agg(F.sum("item_rows").alias("item_rows"), F.sum("units").alias("units"), F.sum("spend").alias("spend"))
    )
    head = t.groupBy("user_id").agg(
        F.count_distinct("id").alias("transactions"),
        F.min("created_at").alias("first_purchase_at"),
        F.max("created_at").alias("last_purchase_at"),
    )
    s = spend.withColumnRenamed("user_id", "s_user_id")
    j = head.join(s, head.user_id == s.s_user_id, "left")
    return j.select(
        "user_id",
        "transactions",
        "first_purchase_at",
        "last_purchase_at",
        F.coalesce(F.col("item_rows"), F.lit(0)).cast("bigint").alias("item_rows"),
        F.col("units").cast("bigint").alias("units"),
        F.coalesce(F.col("spend"), F.lit(0.0)).alias("spend"),
    )


def payment_method_daily(spark: SparkSession, root: str) -> DataFrame:
    """Transactions and totals per created date, payment method and status."""
    t = _distinct_table(spark, root, "shop_transactions", "created_at", "payment_method", "status", "total")
    return t.groupBy(F.to_date("created_at").alias("created_date"), "payment_method", "status").agg(
        F.count_distinct("id").alias("transactions"), F.sum("total").alias("total")
    )


def voucher_usage(spark: SparkSession, root: str) -> DataFrame:
    """Per voucher: transactions, users, totals, first and last use."""
    t = _distinct_table(spark, root, "shop_transactions", "voucher_id", "user_id", "total", "created_at").where(F.col("voucher_id").isNotNull())
    return t.groupBy("voucher_id").agg(
        F.count_distinct("id").alias("transactions"),
        F.count_distinct("user_id").alias("users"),
        F.sum("total").alias("total"),
        F.min("created_at").alias("first_used_at"),
        F.max("created_at").alias("last_used_at"),
    )


def approx_item_amount_percentiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of line amounts per impact category.

    ``percentile_approx`` keeps a mergeable sketch per group, so the work is one partial
    aggregation per task; rank error is at most ``1/accuracy`` of the group's rows.
    """
    f = _fact_with_category(spark, root).where(F.col("price_per_transaction_items").isNotNull())
    q = F.percentile_approx("price_per_transaction_items", [0.5, 0.9], accuracy)
    return f.groupBy("impact_category_id").agg(F.count(F.lit(1)).alias("rows"), q.alias("q")).select(
        "impact_category_id", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def daily_revenue_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Per created date and transaction status: transactions, item units, line amounts at the
    current price and the recorded totals, so failed and expired purchases show next to
    successful ones.  Items are folded per transaction before meeting the transactions."""
    t = _distinct_table(spark, root, "shop_transactions", "created_at", "status", "total")
    items = _distinct_table(spark, root, "transaction_items", "transaction_id", "product_id", "quantity")
    prices = _distinct_table(spark, root, "products", "price").select(F.col("id").alias("p_id"), "price")
    per_tx = (
        items.join(prices, items.product_id == prices.p_id, "left")
        .groupBy("transaction_id")
        .agg(F.sum("quantity").alias("units"), F.sum(F.col("quantity") * F.col("price")).alias("amount"))
    )
    j = t.join(per_tx, t.id == per_tx.transaction_id, "left")
    return j.groupBy(F.to_date("created_at").alias("created_date"), "status").agg(
        F.count_distinct("id").alias("transactions"),
        F.sum("units").alias("item_units"),
        F.sum("amount").alias("line_amount"),
        F.sum("total").alias("recorded_total"),
    )


# --- challenge reports ----------------------------------------------------------------


def challenge_status_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Challenge fact rows, users and challenges per category and status."""
    f = run_challenge_fact(spark, root)
    return f.groupBy("category_name", F.col("challenge_confirmations_status").alias("status")).agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("challenge_id").alias("challenges"),
    )


def user_impact_points(spark: SparkSession, root: str) -> DataFrame:
    """Each user's impact points from challenges with an accepted confirmation."""
    f = run_challenge_fact(spark, root).where(F.col("challenge_confirmations_status") == STATUS_ACCEPTED)
    combos = f.select("user_id", "challenge_id", "impact_categories_id", "impact_point").dropDuplicates()
    return combos.groupBy("user_id").agg(
        F.count_distinct("challenge_id").alias("accepted_challenges"),
        F.count_distinct("impact_categories_id").alias("categories"),
        F.coalesce(F.sum("impact_point"), F.lit(0)).cast("bigint").alias("impact_points"),
    )


def challenge_participation_daily(spark: SparkSession, root: str) -> DataFrame:
    """Challenge take-ups per created date and log status."""
    logs = _distinct_table(spark, root, "challenge_logs", "created_at", "status", "user_id", "challenge_id")
    return logs.groupBy(F.to_date("created_at").alias("created_date"), "status").agg(
        F.count(F.lit(1)).alias("logs"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("challenge_id").alias("challenges"),
    )


def confirmation_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per challenge, hours from an accepted log to the first confirmation at or after it.

    Logs and confirmations of a (challenge, user) form one timeline, ordered by time with a log
    before a confirmation of the same instant.  The timeline is cut into days so that a hot
    pair spreads over many tasks: within a day, the earliest confirmation in the following rows
    answers; otherwise the earliest confirmation of a later day does, found by a window over one
    row per (pair, day).  No log x confirmation pairs are formed.
    """
    keys = ["challenge_id", "user_id"]
    logs = _distinct_table(spark, root, "challenge_logs", "challenge_id", "user_id", "status", "created_at").where(F.col("status") == STATUS_ACCEPTED)
    logs = logs.select(*keys, F.col("created_at").alias("t"), F.lit(0).alias("kind"))
    confs = _distinct_table(spark, root, "challenge_confirmations", "challenge_id", "user_id", "created_at").where(
        F.col("challenge_id").isNotNull() & F.col("user_id").isNotNull() & F.col("created_at").isNotNull()
    )
    confs = confs.select(*keys, F.col("created_at").alias("t"), F.lit(1).alias("kind"))
    both = logs.unionByName(confs).withColumn("day", F.to_date("t"))
    conf_t = F.when(F.col("kind") == 1, F.col("t"))
    in_day = Window.partitionBy(*keys, "day").orderBy("t", "kind").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    both = both.withColumn("next_in_day", F.min(conf_t).over(in_day))
    first_per_day = both.where(F.col("kind") == 1).groupBy(*keys, "day").agg(F.min("t").alias("first_conf"))
    later = Window.partitionBy(*keys).orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    days = (
        both.select(*keys, "day").dropDuplicates()
        .join(first_per_day, [*keys, "day"], "left")
        .withColumn("next_day_conf", F.min("first_conf").over(later))
        .select(*keys, "day", "next_day_conf")
    )
    timed = (
        both.where(F.col("kind") == 0)
        .join(days, [*keys, "day"], "left")
        .withColumn("next_conf", F.when(F.col("t").isNotNull(), F.coalesce("next_in_day", "next_day_conf")))
        .withColumn("delay_h", F.expr("timestampdiff(MICROSECOND, t, next_conf)") / F.lit(3.6e9))
    )
    return timed.groupBy("challenge_id").agg(
        F.count(F.lit(1)).alias("accepted_logs"),
        F.count("delay_h").alias("confirmed_logs"),
        F.avg("delay_h").alias("avg_delay_hours"),
        F.max("delay_h").alias("max_delay_hours"),
    )


def new_users_daily(spark: SparkSession, root: str) -> DataFrame:
    """Sign-ups per day and the running total of distinct users.

    The running total is a window over one row per date (a few hundred rows), after all
    user rows have been folded by aggregation.
    """
    users = _distinct_table(spark, root, "users", "created_at").where(F.col("created_at").isNotNull())
    users = users.select("id", F.to_date("created_at").alias("d"))
    daily = users.groupBy(F.col("d").alias("created_date")).agg(F.count_distinct("id").alias("new_users"))
    first = users.groupBy("id").agg(F.min("d").alias("first_d")).groupBy("first_d").agg(F.count(F.lit(1)).alias("n"))
    j = daily.join(first, daily.created_date == first.first_d, "left")
    running = F.sum(F.coalesce(F.col("n"), F.lit(0))).over(
        Window.orderBy("created_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return j.select("created_date", "new_users", running.cast("bigint").alias("cumulative_users"))


def challenge_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per challenge: users who took it, were accepted, uploaded a confirmation at or after their
    acceptance, and had such a confirmation accepted, with the step-to-step rates.  Each step
    counts users of the one before.

    Logs are folded to one row per (challenge, user) before they meet the confirmations, so no
    log x confirmation pairs are formed."""
    keys = ["challenge_id", "user_id"]
    known = F.col("challenge_id").isNotNull() & F.col("user_id").isNotNull()
    logs = _distinct_table(spark, root, "challenge_logs", "challenge_id", "user_id", "status", "created_at").where(known)
    accepted = F.col("status") == STATUS_ACCEPTED
    took = logs.groupBy(*keys).agg(F.max(F.coalesce(accepted, F.lit(False))).alias("accepted"), F.min(F.when(accepted, F.col("created_at"))).alias("since"))
    confs = _distinct_table(spark, root, "challenge_confirmations", "challenge_id", "user_id", "status", "created_at").where(known)
    sent = (
        confs.join(took.where("since IS NOT NULL").select(*keys, "since"), keys)
        .where("created_at >= since")
        .groupBy(*keys)
        .agg(F.max(F.coalesce(accepted, F.lit(False))).alias("confirmed"))
    )
    per = took.join(sent, keys, "left").groupBy("challenge_id").agg(
        F.count(F.lit(1)).alias("takers"),
        F.count_if("accepted").alias("accepted_users"),
        F.count("confirmed").alias("uploaders"),
        F.count_if("confirmed").alias("confirmed_users"),
    )

    def rate(a: str, b: str):
        return F.when(F.col(b) > 0, F.col(a) / F.col(b))

    return per.select(
        "challenge_id", "takers", "accepted_users", "uploaders", "confirmed_users",
        rate("accepted_users", "takers").alias("accept_rate"),
        rate("uploaders", "accepted_users").alias("upload_rate"),
        rate("confirmed_users", "uploaders").alias("confirm_rate"),
    )


# --- clickstream reports --------------------------------------------------------------


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Events, distinct users and per-table events per local day."""
    e = _events(spark, root)
    return e.groupBy("local_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("active_users"),
        F.count_if(F.col("event_table") == "transformed_open_category").alias("category_opens"),
        F.count_if(F.col("event_table") == "transformed_open_product").alias("product_opens"),
        F.count_if(F.col("event_table") == "transformed_search_product").alias("searches"),
    )


def approx_daily_active_users(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct active users per day (mergeable, order-independent)."""
    e = _events(spark, root)
    return e.groupBy("local_date").agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("estimated_users"))


def top_search_keywords(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The ten most searched keywords of each local day."""
    e = _events(spark, root).where(F.col("event_table") == "transformed_search_product")
    per_kw = e.groupBy("local_date", F.col("argument").alias("keyword")).agg(
        F.count(F.lit(1)).alias("searches"), F.count_distinct("user_id").alias("users")
    )
    w = Window.partitionBy("local_date").orderBy(F.col("searches").desc(), F.col("keyword").asc())
    ranked = per_kw.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= top).select(
        "local_date", F.col("rank").cast("int"), "keyword", "searches", "users"
    )


def category_opens_daily(spark: SparkSession, root: str) -> DataFrame:
    """Opens and users per local day and impact category page."""
    e = _events(spark, root).where(F.col("event_table") == "transformed_open_category")
    return e.groupBy("local_date", F.col("argument").alias("category")).agg(
        F.count(F.lit(1)).alias("opens"), F.count_distinct("user_id").alias("users")
    )


def product_view_conversion(
    spark: SparkSession, root: str, first_day: str = "2024-06-01", last_day: str = "2024-06-30"
) -> DataFrame:
    """Per product opened in the period: viewers, buyers and viewers who also bought."""
    a, b = dt.date.fromisoformat(first_day), dt.date.fromisoformat(last_day)
    e = event_rows(local_days_filter(read_log_entries(spark, f"{root}/app_log_entries.parquet"), a, b))
    viewers = (
        e.where(
            (F.col("event_table") == "transformed_open_product")
            & F.col("user_id").isNotNull()
            & F.col("argument").isNotNull()
        )
        .select(F.col("argument").alias("product_id"), "user_id")
        .dropDuplicates()
    )
    t = read_table(spark, root, "shop_transactions").where(
        (F.col("created_at") >= ntz(dt.datetime.combine(a, dt.time())))
        & (F.col("created_at") < ntz(dt.datetime.combine(b + dt.timedelta(days=1), dt.time())))
        & F.col("user_id").isNotNull()
    ).select(F.col("id").alias("t_id"), F.col("user_id").alias("buyer_id")).dropDuplicates()
    items = read_table(spark, root, "transaction_items").select("transaction_id", F.col("product_id").alias("b_product_id"))
    buyers = (
        items.join(t, items.transaction_id == t.t_id, "inner")
        .select("b_product_id", "buyer_id")
        .dropDuplicates()
    )
    viewed_products = viewers.select(F.col("product_id").alias("vp")).dropDuplicates()
    buyer_counts = (
        buyers.join(viewed_products, buyers.b_product_id == viewed_products.vp, "left_semi")
        .groupBy("b_product_id")
        .agg(F.count(F.lit(1)).alias("buyers"))
    )
    both = viewers.join(
        buyers, (viewers.product_id == buyers.b_product_id) & (viewers.user_id == buyers.buyer_id), "left"
    )
    per_product = both.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("viewers"), F.count("buyer_id").alias("viewer_buyers")
    )
    j = per_product.join(buyer_counts, per_product.product_id == buyer_counts.b_product_id, "left")
    return j.select(
        "product_id",
        "viewers",
        F.coalesce(F.col("buyers"), F.lit(0)).cast("bigint").alias("buyers"),
        "viewer_buyers",
        (F.col("viewer_buyers") / F.col("viewers")).alias("conversion"),
    )


def weekly_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Users by the week (Monday) of their first event, and their activity in later weeks.

    One scan of the events: distinct (user, week) rows, each user's first week by a window over
    that user's few weeks, then counts per (cohort week, offset).  Every user is active in their
    cohort week, so a cohort's size is its count at offset 0.
    """
    e = _events(spark, root).where(F.col("user_id").isNotNull())
    weeks = e.select("user_id", F.to_date(F.date_trunc("week", F.col("local_date"))).alias("week")).dropDuplicates()
    cohorts = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    active = cohorts.groupBy(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    ).agg(F.count(F.lit(1)).alias("active_users"))
    # A cohort has one row per offset: the window sees a handful of aggregated rows.
    size = F.max(F.when(F.col("week_offset") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    return active.withColumn("cohort_users", size).select(
        "cohort_week", "week_offset", "cohort_users", "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"),
    )


# --- expected-result SQL (DuckDB) -------------------------------------------------------------

PRODUCT_SALES_RANKING_SQL = """
WITH ti AS (SELECT DISTINCT * FROM transaction_items), p AS (SELECT DISTINCT * FROM products),
agg AS (SELECT ti.product_id, sum(ti.quantity) AS units, count(*) AS item_rows, sum(ti.quantity * p.price) AS amount,
               any_value(p.name) AS product_name
        FROM ti LEFT JOIN p ON p.id = ti.product_id WHERE ti.product_id IS NOT NULL GROUP BY ti.product_id),
r AS (SELECT *, row_number() OVER (ORDER BY units DESC NULLS LAST, product_id ASC) AS rank FROM agg)
SELECT CAST(rank AS INTEGER) AS rank, product_id, product_name, units, item_rows, amount FROM r WHERE rank <= 20
"""

USER_PURCHASE_SUMMARY_SQL = """
WITH t AS (SELECT DISTINCT * FROM shop_transactions WHERE user_id IS NOT NULL),
ti AS (SELECT DISTINCT * FROM transaction_items), p AS (SELECT DISTINCT id, price FROM products),
tu AS (SELECT DISTINCT id, user_id FROM t),
it AS (SELECT tu.user_id, ti.quantity, ti.quantity * p.price AS amt
       FROM tu JOIN ti ON ti.transaction_id = tu.id LEFT JOIN p ON p.id = ti.product_id),
s AS (SELECT user_id, count(*) AS item_rows, sum(quantity) AS units, sum(amt) AS spend FROM it GROUP BY user_id),
h AS (SELECT user_id, count(DISTINCT id) AS transactions, min(created_at) AS first_purchase_at,
             max(created_at) AS last_purchase_at FROM t GROUP BY user_id)
SELECT h.user_id, h.transactions, h.first_purchase_at, h.last_purchase_at, coalesce(s.item_rows, 0) AS item_rows,
       s.units, coalesce(s.spend, 0) AS spend
FROM h LEFT JOIN s ON s.user_id = h.user_id
"""

PAYMENT_METHOD_DAILY_SQL = """
SELECT CAST(created_at AS DATE) AS created_date, payment_method, status, count(DISTINCT id) AS transactions,
       sum(total) AS total
FROM (SELECT DISTINCT * FROM shop_transactions) GROUP BY ALL
"""

VOUCHER_USAGE_SQL = """
SELECT voucher_id, count(DISTINCT id) AS transactions, count(DISTINCT user_id) AS users, sum(total) AS total,
       min(created_at) AS first_used_at, max(created_at) AS last_used_at
FROM (SELECT DISTINCT * FROM shop_transactions) WHERE voucher_id IS NOT NULL GROUP BY voucher_id
"""

CHALLENGE_PARTICIPATION_DAILY_SQL = """
SELECT CAST(created_at AS DATE) AS created_date, status, count(*) AS logs, count(DISTINCT user_id) AS users,
       count(DISTINCT challenge_id) AS challenges
FROM (SELECT DISTINCT * FROM challenge_logs) GROUP BY ALL
"""

CONFIRMATION_LATENCY_SQL = """
WITH cl AS (SELECT DISTINCT * FROM challenge_logs), cc AS (SELECT DISTINCT * FROM challenge_confirmations),
acc AS (SELECT * FROM cl WHERE status = 'Diterima'),
timed AS (SELECT acc.id, acc.challenge_id, acc.created_at,
                 (SELECT min(cc.created_at) FROM cc WHERE cc.challenge_id = acc.challenge_id AND cc.user_id = acc.user_id
                  AND cc.created_at >= acc.created_at) AS first_conf
          FROM acc),
d AS (SELECT challenge_id, epoch_us(first_conf - created_at) / 3600000000.0 AS h, first_conf FROM timed)
SELECT challenge_id, count(*) AS accepted_logs, count(first_conf) AS confirmed_logs, avg(h) AS avg_delay_hours,
       max(h) AS max_delay_hours
FROM d GROUP BY challenge_id
"""

NEW_USERS_DAILY_SQL = """
WITH u AS (SELECT DISTINCT id, CAST(created_at AS DATE) AS d FROM (SELECT DISTINCT * FROM users) WHERE created_at IS NOT NULL),
days AS (SELECT d, count(DISTINCT id) AS new_users FROM u GROUP BY d)
SELECT days.d AS created_date, new_users,
       (SELECT count(DISTINCT id) FROM u WHERE u.d <= days.d) AS cumulative_users
FROM days
"""

DAILY_ACTIVE_USERS_SQL = f"""
SELECT local_date, count(*) AS events, count(DISTINCT user_id) AS active_users,
       count(*) FILTER (WHERE event_table = 'transformed_open_category') AS category_opens,
       count(*) FILTER (WHERE event_table = 'transformed_open_product') AS product_opens,
       count(*) FILTER (WHERE event_table = 'transformed_search_product') AS searches
FROM ({LOG_EVENTS_SQL}) GROUP BY local_date
"""

TOP_SEARCH_KEYWORDS_SQL = f"""
WITH k AS (SELECT local_date, argument AS keyword, count(*) AS searches, count(DISTINCT user_id) AS users
           FROM ({LOG_EVENTS_SQL}) WHERE event_table = 'transformed_search_product' GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY local_date ORDER BY searches DESC, keyword ASC) AS rank FROM k)
SELECT local_date, CAST(rank AS INTEGER) AS rank, keyword, searches, users FROM r WHERE rank <= 10
"""

CATEGORY_OPENS_DAILY_SQL = f"""
SELECT local_date, argument AS category, count(*) AS opens, count(DISTINCT user_id) AS users
FROM ({LOG_EVENTS_SQL}) WHERE event_table = 'transformed_open_category' GROUP BY ALL
"""

PRODUCT_VIEW_CONVERSION_SQL = f"""
WITH v AS (SELECT DISTINCT argument AS product_id, user_id FROM ({LOG_EVENTS_SQL})
           WHERE event_table = 'transformed_open_product' AND local_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'
             AND user_id IS NOT NULL AND argument IS NOT NULL),
b AS (SELECT DISTINCT ti.product_id, t.user_id FROM shop_transactions t JOIN transaction_items ti ON ti.transaction_id = t.id
      WHERE t.created_at >= TIMESTAMP '2024-06-01' AND t.created_at < TIMESTAMP '2024-07-01' AND t.user_id IS NOT NULL),
vc AS (SELECT product_id, count(*) AS viewers FROM v GROUP BY product_id),
bc AS (SELECT product_id, count(*) AS buyers FROM b GROUP BY product_id),
vb AS (SELECT v.product_id, count(*) AS viewer_buyers FROM v JOIN b ON b.product_id = v.product_id AND b.user_id = v.user_id
       GROUP BY v.product_id)
SELECT vc.product_id, vc.viewers, coalesce(bc.buyers, 0) AS buyers, coalesce(vb.viewer_buyers, 0) AS viewer_buyers,
       coalesce(vb.viewer_buyers, 0) / vc.viewers AS conversion
FROM vc LEFT JOIN bc ON bc.product_id = vc.product_id LEFT JOIN vb ON vb.product_id = vc.product_id
"""

WEEKLY_RETENTION_COHORTS_SQL = f"""
WITH w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', local_date) AS DATE) AS week FROM ({LOG_EVENTS_SQL})
           WHERE user_id IS NOT NULL),
c AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY user_id),
s AS (SELECT cohort_week, count(*) AS cohort_users FROM c GROUP BY cohort_week),
a AS (SELECT c.cohort_week, CAST((w.week - c.cohort_week) / 7 AS INTEGER) AS week_offset, count(*) AS active_users
      FROM w JOIN c USING (user_id) GROUP BY ALL)
SELECT a.cohort_week, a.week_offset, s.cohort_users, a.active_users, a.active_users / s.cohort_users AS retention
FROM a JOIN s USING (cohort_week)
"""

DAILY_REVENUE_BY_STATUS_SQL = """
WITH t AS (SELECT DISTINCT * FROM shop_transactions), ti AS (SELECT DISTINCT * FROM transaction_items),
p AS (SELECT DISTINCT id, price FROM products),
per_tx AS (SELECT ti.transaction_id, sum(ti.quantity) AS units, sum(ti.quantity * p.price) AS amount
           FROM ti LEFT JOIN p ON p.id = ti.product_id GROUP BY ti.transaction_id)
SELECT CAST(t.created_at AS DATE) AS created_date, t.status, count(DISTINCT t.id) AS transactions,
       sum(per_tx.units) AS item_units, sum(per_tx.amount) AS line_amount, sum(t.total) AS recorded_total
FROM t LEFT JOIN per_tx ON per_tx.transaction_id = t.id GROUP BY ALL
"""
