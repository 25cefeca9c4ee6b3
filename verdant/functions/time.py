"""Wall-clock and UTC time expressions, all JVM-side and independent of the session time zone.

Operational times are wall-clock ``TIMESTAMP_NTZ`` values.  Log times are UTC text such as
``2024-06-18T17:00:00.123456Z`` (0 to 9 fraction digits; digits past the microsecond are cut,
which is a floor).  Conversions go through ``convert_timezone`` on NTZ values, so the session
zone never shifts a result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from verdant.config import LOCAL_TZ


def ntz(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal.  Built from ISO text: a Python datetime literal would be a zoned
    timestamp whose cast to NTZ shifts with the session time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def floor_to_second(c: Column) -> Column:
    """Drop the fraction of a TIMESTAMP_NTZ (toward the earlier time); NULL stays NULL.

    Subtracting the fractional seconds keeps the NTZ type; ``date_trunc`` would return a
    zoned timestamp.
    """
    return c - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.extract(F.lit("SECOND"), c) % 1)


def utc_text_to_ntz(text: Column) -> Column:
    """UTC text ending in ``Z`` as a UTC wall-clock TIMESTAMP_NTZ (microseconds)."""
    return text.cast("timestamp_ntz")


def notification_time(text: Column) -> Column:
    """UTC text of a file notification as UTC wall-clock TIMESTAMP_NTZ.

    Some notifications hold microseconds since 1970 written as if they were milliseconds, which gives
    years far beyond 9999; those are read as the microseconds they are.
    """
    written, epoch = utc_text_to_ntz(text), ntz(dt.datetime(1970, 1, 1))
    millis = F.timestamp_diff("MILLISECOND", epoch, written)
    seconds = (millis / F.lit(1_000_000)).cast("decimal(18,6)")
    far = F.year(written) > 9999
    return F.when(far, epoch + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.when(far, seconds))).otherwise(written)


def notification_time_sql(column: str) -> str:
    """The same as DuckDB SQL, for expected results."""
    written = f"CAST(replace(replace({column}, 'T', ' '), 'Z', '') AS TIMESTAMP)"
    return f"CASE WHEN year({written}) > 9999 THEN make_timestamp(epoch_ms({written})) ELSE {written} END"


def utc_text_to_local(text: Column, tz: str = LOCAL_TZ) -> Column:
    """UTC text as local wall time, floored to the whole second."""
    return floor_to_second(F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_text_to_ntz(text)))


def utc_text_to_instant(text: Column) -> Column:
    """UTC text as a zoned TIMESTAMP (an instant), for event-time windows and watermarks."""
    return text.cast("timestamp")


def instant_to_local(ts: Column, tz: str = LOCAL_TZ) -> Column:
    """A zoned TIMESTAMP as local wall-clock NTZ, computed from epoch microseconds so the
    session time zone plays no part."""
    epoch = ntz(dt.datetime(1970, 1, 1))
    utc_wall = epoch + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), (F.unix_micros(ts) / 1_000_000).cast("decimal(18,6)"))
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)


def day_start(day: dt.date) -> Column:
    """Midnight starting ``day`` as a TIMESTAMP_NTZ literal."""
    return ntz(dt.datetime.combine(day, dt.time()))


def in_day(c: Column, day: dt.date) -> Column:
    """``c`` lies in the half-open wall-clock day ``[day 00:00, day+1 00:00)``; NULL never does."""
    return (c >= day_start(day)) & (c < day_start(day + dt.timedelta(days=1)))


def as_date(value: str | dt.date) -> dt.date:
    """A date from a date or ISO text."""
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def days_between(first: str | dt.date, last: str | dt.date) -> list[dt.date]:
    """Every date from ``first`` through ``last``, in order."""
    a, b = as_date(first), as_date(last)
    return [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]
