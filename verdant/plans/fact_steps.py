"""The building blocks of the facts as queries of their own, with expected-result SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from verdant.operators import derive, joins
from verdant.sources.operational import read_table


def run_composite_key_left_join(spark: SparkSession, root: str) -> DataFrame:
    """Challenge logs with their confirmations (same challenge and user), or none."""
    return joins.composite_key_left_join(
        read_table(spark, root, "challenge_logs"), read_table(spark, root, "challenge_confirmations")
    )


def run_dimension_lookup_join(spark: SparkSession, root: str) -> DataFrame:
    """Transaction items with their product's name and price, or NULLs."""
    return joins.dimension_lookup_join(read_table(spark, root, "transaction_items"), read_table(spark, root, "products"))


def run_soft_delete_bridge_join(spark: SparkSession, root: str) -> DataFrame:
    """Challenge logs with their challenge's live category links, or none."""
    return joins.soft_delete_bridge_join(
        read_table(spark, root, "challenge_logs"), read_table(spark, root, "challenge_impact_categories")
    )


def run_matched_only_join(spark: SparkSession, root: str) -> DataFrame:
    """Live challenge-category links resolved to existing impact categories."""
    return joins.matched_only_join(
        read_table(spark, root, "challenge_impact_categories"), read_table(spark, root, "impact_categories")
    )


def run_one_to_many_left_join(spark: SparkSession, root: str) -> DataFrame:
    """Transactions with their items, or one row of NULL item fields."""
    return joins.one_to_many_left_join(read_table(spark, root, "shop_transactions"), read_table(spark, root, "transaction_items"))


def run_challenge_status_case(spark: SparkSession, root: str) -> DataFrame:
    """Participation status and date of every log and confirmation pairing."""
    return derive.challenge_status_case(
        read_table(spark, root, "challenge_logs"), read_table(spark, root, "challenge_confirmations")
    )


def run_confirmation_date_case(spark: SparkSession, root: str) -> DataFrame:
    """Participation date of every log and confirmation pairing."""
    return derive.confirmation_date_case(
        read_table(spark, root, "challenge_logs"), read_table(spark, root, "challenge_confirmations")
    )


def run_line_amount(spark: SparkSession, root: str) -> DataFrame:
    """Each item's quantity times its product's current price."""
    return derive.line_amount(read_table(spark, root, "transaction_items"), read_table(spark, root, "products"))


_LOG_CONFIRMATION_PAIRS = """
FROM challenge_logs cl
LEFT JOIN challenge_confirmations cc ON cc.challenge_id = cl.challenge_id AND cc.user_id = cl.user_id
"""

COMPOSITE_KEY_LEFT_JOIN_SQL = (
    "SELECT cl.id AS log_id, cl.challenge_id, cl.user_id, cl.status AS log_status, cl.created_at AS log_created_at, "
    "cc.id AS confirmation_id, cc.status AS confirmation_status, cc.created_at AS confirmation_created_at"
    + _LOG_CONFIRMATION_PAIRS
)

DIMENSION_LOOKUP_JOIN_SQL = """
SELECT ti.id AS item_id, ti.transaction_id, ti.product_id, ti.quantity, p.name AS product_name, p.price
FROM transaction_items ti LEFT JOIN products p ON p.id = ti.product_id
"""

SOFT_DELETE_BRIDGE_JOIN_SQL = """
SELECT cl.id AS log_id, cl.challenge_id, cl.user_id, cic.id AS link_id, cic.impact_category_id
FROM challenge_logs cl
LEFT JOIN challenge_impact_categories cic ON cic.challenge_id = cl.challenge_id AND cic.deleted_at IS NULL
"""

MATCHED_ONLY_JOIN_SQL = """
SELECT cic.id AS link_id, cic.challenge_id, ic.id AS impact_categories_id, ic.name AS category_name, ic.impact_point
FROM challenge_impact_categories cic JOIN impact_categories ic ON ic.id = cic.impact_category_id
WHERE cic.deleted_at IS NULL
"""

ONE_TO_MANY_LEFT_JOIN_SQL = """
SELECT t.id AS transactions_id, t.user_id, t.status, ti.id AS item_id, ti.product_id, ti.quantity
FROM shop_transactions t LEFT JOIN transaction_items ti ON ti.transaction_id = t.id
"""

LINE_AMOUNT_SQL = """
SELECT ti.id AS item_id, ti.product_id, ti.quantity, p.price, ti.quantity * p.price AS amount
FROM transaction_items ti LEFT JOIN products p ON p.id = ti.product_id
"""
