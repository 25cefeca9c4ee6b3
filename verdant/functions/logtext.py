"""Column expressions that parse marked application log lines, all built-in (no Python UDF).

A marked line looks like ``<prefix>[LOG_DE_START] <user_id> <ACTION> <argument> [LOG_DE_END]<suffix>``.
Parsing keeps the text from the first start marker through the first end marker, then what lies
between the first ``]`` and the last ``[``, then splits it on whitespace runs into at most
three fields.  Lines without an end marker, with brackets inside the argument or with two
envelopes follow the same rules, so results are defined for every line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from verdant.config import LOG_END_MARKER, LOG_START_MARKER

# Unicode-aware whitespace (spaces, tabs, newlines and Unicode space separators).
_TRIM = r"(?U)^\s+|\s+$"
_SPLIT = r"(?U)\s+"


def marker_extract(payload: Column, start: str = LOG_START_MARKER, end: str = LOG_END_MARKER) -> Column:
    """From the first start marker through the first end marker; the whole payload when
    either is missing or the end marker comes first."""
    s = F.instr(payload, start)
    e = F.instr(payload, end)
    return F.when((s > 0) & (e > s), payload.substr(s, e - s + F.lit(len(end)))).otherwise(payload)


def envelope_strip(text: Column) -> Column:
    """Characters after the first ``]`` and before the last ``[``.

    No ``]``: from the first character; no ``[``: the final character is dropped; last ``[``
    before the first ``]``: empty.
    """
    first_close = F.instr(text, "]")
    last_open_from_end = F.instr(F.reverse(text), "[")
    length = F.greatest(F.length(text) - F.greatest(last_open_from_end, F.lit(1)) - first_close, F.lit(0))
    return text.substr(first_close + 1, length)


def staged_parse(df, payload: str, start: str = LOG_START_MARKER, end: str = LOG_END_MARKER, keep_steps: bool = False):
    """``df`` with ``user_id``, ``action`` and ``argument`` parsed from column ``payload``
    (and the intermediate ``extracted`` and ``body`` texts when ``keep_steps``).

    Each step is its own column, so Catalyst evaluates it once per row instead of inlining it
    into every later expression that refers to it (the same rules as the functions above).
    """
    df = df.withColumn("_extracted", marker_extract(F.col(payload), start, end))
    df = df.withColumn("_body", envelope_strip(F.col("_extracted")))
    df = df.withColumn("_trimmed", F.regexp_replace(F.col("_body"), _TRIM, ""))
    df = df.withColumn("_parts", F.split(F.col("_trimmed"), _SPLIT, 3))
    df = df.withColumns(
        {
            "user_id": F.when(F.col("_trimmed") == "", F.lit(None).cast("string")).otherwise(F.get(F.col("_parts"), 0)),
            "action": F.get(F.col("_parts"), 1),
            "argument": F.get(F.col("_parts"), 2),
        }
    )
    if keep_steps:
        df = df.withColumnsRenamed({"_extracted": "extracted", "_body": "body"})
    return df.drop("_extracted", "_body", "_trimmed", "_parts")

