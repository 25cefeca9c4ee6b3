"""Reports on how people use the app and the shop: visits, searches, points, baskets, vouchers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdant.config import ACTION_EVENT_TABLES, STATUS_ACCEPTED
from verdant.operators.events import SEARCH_TABLE, event_rows
from verdant.plans.facts import run_challenge_fact
from verdant.sources.logs import read_log_entries
from verdant.sources.operational import read_table

OPEN_PRODUCT_TABLE = ACTION_EVENT_TABLES["OPEN-PRODUCT"][0]
OPEN_CATEGORY_TABLE = ACTION_EVENT_TABLES["OPEN-CATEGORY"][0]


def _seconds(time: str) -> F.Column:
    """A wall-clock time as whole seconds, rounded down."""
    return F.unix_seconds(F.col(time).cast("timestamp"))


def _events(spark: SparkSession, root: str) -> DataFrame:
    return event_rows(read_log_entries(spark, f"{root}/app_log_entries.parquet"))


def impact_points_daily(spark: SparkSession, root: str) -> DataFrame:
    """Impact points earned per day and category: a user earns a category's points once per
    challenge, on the day of the first accepted confirmation."""
    accepted = run_challenge_fact(spark, root).where(F.col("challenge_confirmations_status") == STATUS_ACCEPTED)
    earned = accepted.groupBy("user_id", "challenge_id", "impact_categories_id").agg(
        F.to_date(F.min("confirmation_upload_date")).alias("local_date"),
        F.max("category_name").alias("category_name"), F.max("impact_point").alias("impact_point"),
    )
    return earned.groupBy("local_date", "impact_categories_id").agg(
        F.max("category_name").alias("category_name"),
        F.count_distinct("user_id").alias("users"),
        F.count(F.lit(1)).alias("completions"),
        F.coalesce(F.sum("impact_point"), F.lit(0)).alias("impact_points"),
    )


def search_to_view(spark: SparkSession, root: str, within_seconds: int = 3600) -> DataFrame:
    """Per keyword and day: searches, searching users, and those of them who opened a product soon after.

    Each search looks ahead for the user's next product open, one window over the user's events of
    the same and the next hour-long slot, so no search x open pairs are formed.
    """
    e = _events(spark, root).where(F.col("event_table").isin(SEARCH_TABLE, OPEN_PRODUCT_TABLE)).withColumn("s", _seconds("timestamp"))
    slot = F.floor(F.col("s") / within_seconds)
    search = F.col("event_table") == SEARCH_TABLE
    # An open counts for searches of its own slot and of the one before.
    spread = e.withColumn("slot", F.explode(F.when(search, F.array(slot)).otherwise(F.array(slot, slot - 1))))
    ahead = Window.partitionBy("user_id", "slot").orderBy("s").rangeBetween(0, within_seconds)
    opens = F.count(F.when(~search, 1)).over(ahead)
    viewed = spread.withColumn("viewed", F.col("user_id").isNotNull() & (opens > 0)).where(search)
    per_user = viewed.groupBy("local_date", F.col("argument").alias("keyword"), "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("viewed").alias("viewed"))
    return per_user.groupBy("local_date", "keyword").agg(
        F.sum("n").alias("searches"), F.count("user_id").alias("searching_users"), F.count_if("viewed").alias("viewing_users")
    ).withColumn("view_rate", F.when(F.col("searching_users") > 0, F.col("viewing_users") / F.col("searching_users")))


def app_sessions(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Each user's visits, ended by ``gap_minutes`` without an event, with the purchases made
    during a visit or within ``gap_minutes`` after it."""
    gap = gap_minutes * 60
    e = _events(spark, root).where("user_id IS NOT NULL").select("user_id", "timestamp", "event_table", F.lit(None).cast("string").alias("id"))
    bought = read_table(spark, root, "shop_transactions").where("user_id IS NOT NULL AND created_at IS NOT NULL")
    bought = bought.select("user_id", F.col("created_at").alias("timestamp"), F.lit("purchase").alias("event_table"), "id").dropDuplicates()
    # Purchases join the timeline but neither begin nor prolong a visit.
    event = F.col("event_table") != "purchase"
    order = [F.col("timestamp"), event.desc()]
    user = Window.partitionBy("user_id").orderBy(*order)
    before = user.rowsBetween(Window.unboundedPreceding, -1)
    line = e.unionByName(bought).withColumn("last", F.max(F.when(event, F.col("timestamp"))).over(before))
    idle = F.timestamp_diff("MICROSECOND", F.col("last"), F.col("timestamp"))
    line = line.withColumn("idle", idle).withColumn("new", (event & (F.col("last").isNull() | (F.col("idle") > gap * 1_000_000))).cast("int"))
    line = line.withColumn("visit", F.sum("new").over(user.rowsBetween(Window.unboundedPreceding, 0)))
    inside = event | (F.col("idle") <= gap * 1_000_000)
    of = lambda table: F.count_if(F.col("event_table") == table)
    visits = line.where(inside & (F.col("visit") > 0)).groupBy("user_id", "visit").agg(
        F.min(F.when(event, F.col("timestamp"))).alias("session_start"), F.max(F.when(event, F.col("timestamp"))).alias("session_end"),
        F.count_if(event).alias("events"), of(OPEN_CATEGORY_TABLE).alias("category_opens"), of(OPEN_PRODUCT_TABLE).alias("product_opens"),
        of(SEARCH_TABLE).alias("searches"), F.count_distinct("id").alias("transactions"),
    )
    return visits.drop("visit")


def invalid_voucher_redemptions(spark: SparkSession, root: str) -> DataFrame:
    """Transactions whose voucher was unknown, deleted, expired or not yet created at that time."""
    t = read_table(spark, root, "shop_transactions").where("voucher_id IS NOT NULL").select(
        F.col("id").alias("transaction_id"), "voucher_id", "user_id", F.col("created_at").alias("redeemed_at"), "status", "total"
    ).dropDuplicates()
    v = read_table(spark, root, "vouchers").select(F.col("id").alias("v_id"), "code", "deleted_at", "expired_at", F.col("created_at").alias("v_created_at"))
    reason = (
        F.when(F.col("v_id").isNull(), "unknown")
        .when(F.col("deleted_at") < F.col("redeemed_at"), "deleted")
        .when(F.col("expired_at") < F.col("redeemed_at"), "expired")
        .when(F.col("v_created_at") > F.col("redeemed_at"), "not created")
    )
    return t.join(v, t.voucher_id == v.v_id, "left").withColumn("reason", reason).where("reason IS NOT NULL").select(
        "transaction_id", "voucher_id", "code", "user_id", "redeemed_at", "status", "total", "reason"
    )


def product_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Products bought together: shared baskets of each pair, and how much more often than by chance."""
    lines = read_table(spark, root, "transaction_items").where("transaction_id IS NOT NULL AND product_id IS NOT NULL")
    baskets = lines.groupBy("transaction_id").agg(F.array_sort(F.collect_set("product_id")).alias("products"))
    alone = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    # Pairs are formed within a basket, whose size is what one customer buys at once.
    later = F.transform("products", lambda a, i: F.transform(
        F.slice("products", i + 2, F.size("products")), lambda b: F.struct(a.alias("product_a"), b.alias("product_b"))))
    pairs = baskets.where(F.size("products") > 1).select(F.inline(F.flatten(later))).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets_both"))
    total = baskets.agg(F.count(F.lit(1)).alias("total")).first()["total"]
    a, b = alone.toDF("product_a", "baskets_a"), alone.toDF("product_b", "baskets_b")
    lift = F.col("baskets_both") * F.lit(float(total)) / (F.col("baskets_a") * F.col("baskets_b"))
    return pairs.join(a, "product_a").join(b, "product_b").select("product_a", "product_b", "baskets_both", "baskets_a", "baskets_b", lift.alias("lift"))


def keyword_without_result(spark: SparkSession, root: str, within_seconds: int = 3600) -> DataFrame:
    """Keywords after which nobody ever opened a product: gaps in the shop's range.

    A product open answers the user's latest search before it, if that was at most ``within_seconds``
    earlier.  Each user's events are read backwards in slots of that length, so that one very active
    user is spread over many tasks.
    """
    e = event_rows(read_log_entries(spark, f"{root}/search_log_entries.parquet"))
    e = e.where(F.col("event_table").isin(SEARCH_TABLE, OPEN_PRODUCT_TABLE)).withColumn("s", _seconds("timestamp"))
    search, slot = F.col("event_table") == SEARCH_TABLE, F.floor(F.col("s") / within_seconds)
    # Each slot also sees the next one's events.
    spread = e.select("user_id", "argument", "s", search.alias("search"), F.posexplode(F.array(slot, slot - 1)).alias("ahead", "slot"))
    backwards = Window.partitionBy("user_id", "slot").orderBy(-F.col("s"))
    until = lambda end: backwards.rangeBetween(Window.unboundedPreceding, end)
    seen = spread.withColumns({
        "next_open": F.min(F.when(~F.col("search"), F.col("s"))).over(until(Window.currentRow)),
        "next_search": F.min(F.when(F.col("search"), F.col("s"))).over(until(-1)),
    })
    soon = (F.col("next_open") - F.col("s") <= within_seconds) & (F.col("next_search").isNull() | (F.col("next_open") < F.col("next_search")))
    answered = F.col("user_id").isNotNull() & F.coalesce(soon, F.lit(False))
    per_user = seen.where("search AND ahead = 0").groupBy(F.col("argument").alias("keyword"), "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.max(answered).alias("answered"))
    keywords = per_user.groupBy("keyword").agg(F.sum("n").alias("searches"), F.count("user_id").alias("users"), F.max("answered").alias("answered"))
    return keywords.where("NOT answered").drop("answered")
