"""Application log lines -> clickstream events (category opens, product opens, searches).

One scan of the log entries yields all three event tables: entries are filtered to marked
lines of the app's service, parsed with built-in string functions, and routed by their
action.  Entries belong to the local day of their own timestamp, never of their arrival.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.config import (
    ACTION_EVENT_TABLES,
    KEYWORD_MIN_LENGTH,
    KEYWORD_PLACEHOLDERS,
    LOCAL_TZ,
    LOG_END_MARKER,
    LOG_RESOURCE_TYPE,
    LOG_START_MARKER,
)
from verdant.functions.logtext import staged_parse
from verdant.functions.time import as_date, ntz, utc_text_to_instant, utc_text_to_local, utc_text_to_ntz

EVENT_COLUMNS = ["event_table", "local_date", "timestamp", "user_id", "argument"]
EVENT_ROWS_SCHEMA = "local_date DATE, timestamp TIMESTAMP_NTZ, user_id STRING, argument STRING, event_table STRING"
SEARCH_TABLE = ACTION_EVENT_TABLES["SEARCH-PRODUCT"][0]


def marked_entries(entries: DataFrame, resource_type=LOG_RESOURCE_TYPE, start=LOG_START_MARKER) -> DataFrame:
    """Entries of the app's service whose payload contains the start marker (case-sensitive)."""
    return entries.where((F.col("resource.type") == resource_type) & F.col("text_payload").contains(start))


def local_day_filter(entries: DataFrame, day, tz: str = LOCAL_TZ) -> DataFrame:
    """Entries whose UTC instant falls on local calendar day ``day``."""
    return local_days_filter(entries, day, day, tz)


def local_days_filter(entries: DataFrame, first, last, tz: str = LOCAL_TZ) -> DataFrame:
    """Entries whose UTC instant falls on a local calendar day from ``first`` through ``last``.

    A range on the raw text (exact for ``YYYY-MM-DDTHH:MM:SS...Z`` text, whose order is time
    order at whole seconds) is pushed into the scan; the parsed comparison keeps it exact.
    """
    lo = dt.datetime.combine(as_date(first), dt.time())
    hi = dt.datetime.combine(as_date(last), dt.time()) + dt.timedelta(days=1)
    # Offsets of the local zone at both bounds, via the JVM-independent zoneinfo database.
    from zoneinfo import ZoneInfo

    zone = ZoneInfo(tz)
    lo_utc = lo.replace(tzinfo=zone).astimezone(dt.timezone.utc).replace(tzinfo=None)
    hi_utc = hi.replace(tzinfo=zone).astimezone(dt.timezone.utc).replace(tzinfo=None)
    text = F.col("timestamp")
    coarse = (text >= lo_utc.strftime("%Y-%m-%dT%H:%M:%S")) & (text < hi_utc.strftime("%Y-%m-%dT%H:%M:%S"))
    ts = utc_text_to_ntz(text)
    exact = (ts >= ntz(lo_utc)) & (ts < ntz(hi_utc))
    return entries.where(coarse & exact)


def utc_to_local(entries: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """insert_id, timestamp text, local wall time (whole seconds) and local date of each entry."""
    local = utc_text_to_local(F.col("timestamp"), tz)
    return entries.select("insert_id", "timestamp", local.alias("local_time"), F.to_date(local).alias("local_date"))


def parsed_entries(entries: DataFrame, tz: str = LOCAL_TZ, start=LOG_START_MARKER, end=LOG_END_MARKER) -> DataFrame:
    """Marked entries with local time, local date, user_id, action and argument."""
    base = entries.select(
        "insert_id",
        utc_text_to_instant(F.col("timestamp")).alias("event_time"),
        utc_text_to_local(F.col("timestamp"), tz).alias("local_time"),
        "text_payload",
    )
    parsed = staged_parse(base, "text_payload", start, end)
    return parsed.select(
        "insert_id",
        "event_time",
        F.col("local_time").alias("timestamp"),
        F.to_date("local_time").alias("local_date"),
        "user_id",
        "action",
        "argument",
    )


def keep_rows(df: DataFrame, keep: F.Column, columns: list) -> DataFrame:
    """Rows of ``df`` where ``keep`` holds, projected to ``columns``.

    A plain ``where`` on parsed columns is pushed below the parse, which then runs again inside
    the filter for every column it mentions.  Emitting each row as a zero- or one-element
    array through ``inline`` keeps the condition above the parse, so a row is parsed once.
    """
    row = F.struct(*[c if isinstance(c, F.Column) else F.col(c) for c in columns])
    return df.select(F.inline(F.filter(F.array(row), lambda _: keep)))


def keyword_kept(keyword) -> F.Column:
    """Keyword is present, not a placeholder, and longer than two characters."""
    cleaned = F.when(keyword.isin(*KEYWORD_PLACEHOLDERS), F.lit(None)).otherwise(keyword)
    return cleaned.isNotNull() & (F.length(cleaned) >= KEYWORD_MIN_LENGTH)


def keyword_cleanup(searches: DataFrame, column: str = "keyword") -> DataFrame:
    """Search events without missing, placeholder or short keywords; keywords unchanged."""
    return keep_rows(searches, keyword_kept(F.col(column)), searches.columns)


def event_rows(entries: DataFrame, tz: str = LOCAL_TZ, clean_keywords: bool = True, with_instant: bool = False) -> DataFrame:
    """Every kept event of the entries: event_table, local_date, timestamp, user_id, argument
    (and ``event_time``, the zoned instant, when ``with_instant``).

    Actions match exactly; unknown actions are dropped; search events lose missing,
    placeholder and short keywords.  Repeated entries stay.
    """
    parsed = parsed_entries(marked_entries(entries), tz)
    table = F.element_at(
        F.create_map(*[x for a, (t, _) in ACTION_EVENT_TABLES.items() for x in (F.lit(a), F.lit(t))]),
        F.col("action"),
    )
    keep = table.isNotNull()
    if clean_keywords:
        keep = keep & ((table != SEARCH_TABLE) | keyword_kept(F.col("argument")))
    columns = [table.alias("event_table"), "local_date", "timestamp", "user_id", "argument"]
    return keep_rows(parsed, keep, columns + (["event_time"] if with_instant else []))


def action_events(entries: DataFrame, action: str, tz: str = LOCAL_TZ) -> DataFrame:
    """(timestamp, user_id, <argument name>) events of one action, keywords not cleaned."""
    _, arg_name = ACTION_EVENT_TABLES[action]
    parsed = parsed_entries(marked_entries(entries), tz)
    return keep_rows(parsed, F.col("action") == action, ["timestamp", "user_id", F.col("argument").alias(arg_name)])


def events_of_table(events: DataFrame, table: str, keep_date: bool = False) -> DataFrame:
    """The rows of one event table in its landed form (timestamp, user_id, argument name),
    plus ``local_date`` when ``keep_date``."""
    arg_name = {t: a for t, a in ACTION_EVENT_TABLES.values()}[table]
    return events.where(F.col("event_table") == table).select(
        "timestamp", "user_id", F.col("argument").alias(arg_name), *(["local_date"] if keep_date else [])
    )
