"""Each step of the daily database job as a query over the operational tables, with expected-result SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from verdant.config import app_table_name
from verdant.operators import clean
from verdant.sources.operational import OPERATIONAL_TABLES, discover_operational_tables, read_table


def run_rename_id_column(spark: SparkSession, root: str, table="challenge_logs") -> DataFrame:
    """One operational table with ``id`` renamed to ``<app table>_id``."""
    return clean.rename_id_column(read_table(spark, root, table), table)


def run_drop_duplicates(spark: SparkSession, root: str, table="challenge_logs") -> DataFrame:
    """One operational table without whole-row repeats."""
    return clean.drop_duplicates(read_table(spark, root, table))


def run_normalize_datetimes(spark: SparkSession, root: str, table="challenge_confirmations") -> DataFrame:
    """One operational table with its known date-time columns floored to the second."""
    return clean.normalize_datetimes(read_table(spark, root, table))


def run_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of every column of every operational table, repeats included."""
    tables = discover_operational_tables(spark, root)
    return clean.union_all([clean.null_profile(read_table(spark, root, t), t) for t in tables])


def run_duplicate_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct rows and repeats of every operational table."""
    tables = discover_operational_tables(spark, root)
    return clean.union_all([clean.duplicate_count(read_table(spark, root, t), t) for t in tables])


# Columns of each operational table, as stored (for the expected-result SQL).
OPERATIONAL_COLUMNS = {
    "users": "id created_at updated_at deleted_at name email username password address gender phone coin exp avatar_url membership",
    "products": "id created_at updated_at deleted_at name description price coin stock",
    "product_impact_categories": "id created_at updated_at deleted_at product_id impact_category_id",
    "impact_categories": "id created_at updated_at deleted_at name impact_point image_url description icon_url",
    "shop_transactions": "id created_at updated_at deleted_at voucher_id user_id address total status payment_method snap_url coin",
    "transaction_items": "id created_at updated_at deleted_at transaction_id product_id quantity",
    "challenges": "id created_at updated_at deleted_at title difficulty description exp coin image_url date_start date_end",
    "challenge_impact_categories": "id created_at updated_at deleted_at challenge_id impact_category_id",
    "challenge_logs": "id created_at updated_at deleted_at user_id challenge_id status",
    "challenge_confirmations": "id created_at updated_at deleted_at challenge_id user_id description date_upload status",
}
assert tuple(OPERATIONAL_COLUMNS) == OPERATIONAL_TABLES

RENAME_ID_COLUMN_SQL = (
    "SELECT id AS challenge_logs_id, created_at, updated_at, deleted_at, user_id, challenge_id, status FROM challenge_logs"
)
DROP_DUPLICATES_SQL = "SELECT DISTINCT * FROM challenge_logs"
NORMALIZE_DATETIMES_SQL = """
SELECT id, date_trunc('second', created_at) AS created_at, date_trunc('second', updated_at) AS updated_at,
       date_trunc('second', deleted_at) AS deleted_at, challenge_id, user_id, description,
       date_trunc('second', date_upload) AS date_upload, status
FROM challenge_confirmations
"""

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{app_table_name(t)}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count, "
    f"count(*) AS row_count FROM {t}"
    for t, cols in OPERATIONAL_COLUMNS.items()
    for c in cols.split()
)

DUPLICATE_COUNT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{app_table_name(t)}' AS table_name, (SELECT count(*) FROM {t}) AS row_count, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows"
    for t in OPERATIONAL_TABLES
)
