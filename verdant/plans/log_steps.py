"""Each step of the log flow as a query over the raw log table, with expected-result SQL.

The steps are the same expressions the daily log job and the log stream use
(:mod:`verdant.operators.events`); these runners expose each one on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from verdant.functions.logtext import staged_parse
from verdant.operators import events
from verdant.sources.logs import read_log_entries


def _entries(spark: SparkSession, root: str) -> DataFrame:
    return read_log_entries(spark, f"{root}/app_log_entries.parquet")


def run_log_marker_filter(spark: SparkSession, root: str) -> DataFrame:
    """Marked entries of the app's service revisions."""
    return events.marked_entries(_entries(spark, root)).select("insert_id", "timestamp", "text_payload")


def run_local_day_filter(spark: SparkSession, root: str, day="2024-06-19") -> DataFrame:
    """Entries whose UTC instant falls on local day ``day``."""
    return events.local_day_filter(_entries(spark, root), day).select("insert_id", "timestamp", "text_payload")


def run_utc_to_local(spark: SparkSession, root: str) -> DataFrame:
    """Local wall time and local date of every entry."""
    return events.utc_to_local(_entries(spark, root))


def _steps(spark: SparkSession, root: str) -> DataFrame:
    """Marked entries with every parse step as a column (each computed once per row)."""
    marked = events.marked_entries(_entries(spark, root)).select("insert_id", "text_payload")
    return staged_parse(marked, "text_payload", keep_steps=True)


def run_marker_extract(spark: SparkSession, root: str) -> DataFrame:
    """Marked payloads cut to their first envelope."""
    return _steps(spark, root).select("insert_id", "extracted")


def run_envelope_strip(spark: SparkSession, root: str) -> DataFrame:
    """Envelope bodies of the marked payloads."""
    return _steps(spark, root).select("insert_id", "body")


def run_payload_tokenize(spark: SparkSession, root: str) -> DataFrame:
    """User id, action and argument of every marked payload."""
    return _steps(spark, root).select("insert_id", "user_id", "action", "argument")


def run_open_category_events(spark: SparkSession, root: str) -> DataFrame:
    """Category-open events (local time, user, category)."""
    return events.action_events(_entries(spark, root), "OPEN-CATEGORY")


def run_open_product_events(spark: SparkSession, root: str) -> DataFrame:
    """Product-open events (local time, user, product id)."""
    return events.action_events(_entries(spark, root), "OPEN-PRODUCT")


def run_search_product_events(spark: SparkSession, root: str) -> DataFrame:
    """Product-search events (local time, user, keyword), keywords not cleaned."""
    return events.action_events(_entries(spark, root), "SEARCH-PRODUCT")


def run_keyword_cleanup(spark: SparkSession, root: str) -> DataFrame:
    """Product-search events with usable keywords."""
    return events.keyword_cleanup(events.action_events(_entries(spark, root), "SEARCH-PRODUCT"))


# --- Expected-result SQL (DuckDB).  The parse is restated with RE2: W is Unicode whitespace, N its
# complement; local time is the UTC text cut to whole seconds plus seven hours.
_W = r"[\s\x{0B}\x{85}\p{Z}]"
_N = r"[^\s\x{0B}\x{85}\p{Z}]"

PARSED_LOGS_SQL = f"""
WITH marked AS (
  SELECT insert_id, "timestamp", receive_timestamp, text_payload AS p
  FROM app_log_entries
  WHERE resource.type = 'cloud_run_revision' AND contains(text_payload, '[LOG_DE_START]')
), cut AS (
  SELECT *, CASE WHEN instr(p, '[LOG_DE_START]') > 0 AND instr(p, '[LOG_DE_END]') > instr(p, '[LOG_DE_START]')
                 THEN substring(p, instr(p, '[LOG_DE_START]'), instr(p, '[LOG_DE_END]') - instr(p, '[LOG_DE_START]') + 12)
                 ELSE p END AS extracted
  FROM marked
), body AS (
  SELECT *, substring(extracted, instr(extracted, ']') + 1,
                      greatest(length(extracted) - greatest(instr(reverse(extracted), '['), 1) - instr(extracted, ']'), 0)) AS body
  FROM cut
), trimmed AS (
  SELECT *, regexp_replace(body, '^{_W}+|{_W}+$', '', 'g') AS t FROM body
)
SELECT insert_id, "timestamp", receive_timestamp, extracted, body,
       CAST(left("timestamp", 19) AS TIMESTAMP) + INTERVAL 7 HOUR AS local_time,
       NULLIF(regexp_extract(t, '^({_N}+)', 1), '') AS user_id,
       NULLIF(regexp_extract(t, '^{_N}+{_W}+({_N}+)', 1), '') AS action,
       NULLIF(regexp_extract(t, '(?s)^{_N}+{_W}+{_N}+{_W}+(.*)$', 1), '') AS argument
FROM trimmed
"""

LOG_MARKER_FILTER_SQL = """
SELECT insert_id, "timestamp", text_payload FROM app_log_entries
WHERE resource.type = 'cloud_run_revision' AND contains(text_payload, '[LOG_DE_START]')
"""

LOCAL_DAY_FILTER_SQL = """
SELECT insert_id, "timestamp", text_payload FROM app_log_entries
WHERE CAST(replace(replace("timestamp", 'T', ' '), 'Z', '') AS TIMESTAMP) >= TIMESTAMP '2024-06-18 17:00:00'
  AND CAST(replace(replace("timestamp", 'T', ' '), 'Z', '') AS TIMESTAMP) <  TIMESTAMP '2024-06-19 17:00:00'
"""

UTC_TO_LOCAL_SQL = """
SELECT insert_id, "timestamp", CAST(left("timestamp", 19) AS TIMESTAMP) + INTERVAL 7 HOUR AS local_time,
       CAST(CAST(left("timestamp", 19) AS TIMESTAMP) + INTERVAL 7 HOUR AS DATE) AS local_date
FROM app_log_entries
"""

MARKER_EXTRACT_SQL = f"SELECT insert_id, extracted FROM ({PARSED_LOGS_SQL})"
ENVELOPE_STRIP_SQL = f"SELECT insert_id, body FROM ({PARSED_LOGS_SQL})"
PAYLOAD_TOKENIZE_SQL = f"SELECT insert_id, user_id, action, argument FROM ({PARSED_LOGS_SQL})"
OPEN_CATEGORY_EVENTS_SQL = (
    f"SELECT local_time AS \"timestamp\", user_id, argument AS category FROM ({PARSED_LOGS_SQL}) WHERE action = 'OPEN-CATEGORY'"
)
OPEN_PRODUCT_EVENTS_SQL = (
    f"SELECT local_time AS \"timestamp\", user_id, argument AS product_id FROM ({PARSED_LOGS_SQL}) WHERE action = 'OPEN-PRODUCT'"
)
SEARCH_PRODUCT_EVENTS_SQL = (
    f"SELECT local_time AS \"timestamp\", user_id, argument AS keyword FROM ({PARSED_LOGS_SQL}) WHERE action = 'SEARCH-PRODUCT'"
)
KEYWORD_CLEANUP_SQL = (
    f"SELECT \"timestamp\", user_id, keyword FROM ({SEARCH_PRODUCT_EVENTS_SQL}) "
    "WHERE NULLIF(NULLIF(keyword, '0'), '') IS NOT NULL AND length(keyword) > 2"
)

# Every kept event of every day, as the log job and the log stream produce them.
LOG_EVENTS_SQL = f"""
SELECT CASE action WHEN 'OPEN-CATEGORY' THEN 'transformed_open_category'
                   WHEN 'OPEN-PRODUCT' THEN 'transformed_open_product'
                   ELSE 'transformed_search_product' END AS event_table,
       CAST(local_time AS DATE) AS local_date, local_time AS "timestamp", user_id, argument
FROM ({PARSED_LOGS_SQL})
WHERE action IN ('OPEN-CATEGORY', 'OPEN-PRODUCT')
   OR (action = 'SEARCH-PRODUCT' AND NULLIF(NULLIF(argument, '0'), '') IS NOT NULL AND length(argument) > 2)
"""
