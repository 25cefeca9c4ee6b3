"""Quality rules for documents: a table of thresholds compiled into one Spark projection.

``MEASURES`` says how each ratio is computed from the counts of a text, ``QUALITY_RULES`` which
range it must lie in.  Everything is a built-in function; no row leaves the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm.shared import free_name, lower_ascii, read_table

SPACES = "\x20\t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
WINDOW = 8  # words in a repeated passage

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a", "and", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on", "or", "that", "the", "this", "to", "was", "with",
    "auf", "das", "dem", "den", "der", "des", "die", "ein", "eine", "für", "im", "ist", "mit", "nicht", "sich", "und", "von", "zu",
    "au", "aux", "dans", "de", "du", "en", "est", "et", "la", "le", "les", "par", "pas", "pour", "que", "qui", "sur", "un", "une",
    "con", "del", "el", "es", "las", "los", "no", "para", "por", "se", "y",
)


@dataclass(frozen=True)
class Rule:
    """``measure`` must lie between ``low`` and ``high``; texts below ``from_words`` words are
    too short to judge by it."""

    measure: str
    low: float | None = None
    high: float | None = None
    from_words: int = 0


# Each measure as SQL over the counts.
MEASURES = {
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "stop_word_share": "n_stop_words / greatest(n_words, 1)",
    "repeated_line_share": "n_dup_lines / greatest(n_lines, 1)",
}
QUALITY_RULES = (
    Rule("mean_word_length", low=2.5, high=12.0),
    Rule("symbols_per_word", high=0.1),
    Rule("stop_word_share", low=0.02, from_words=50),
    Rule("repeated_line_share", high=0.5),
)


def _covered(hashes: Column) -> Column:
    """Words inside windows whose hash occurs twice or more, from the hashes of all windows in order."""
    spots = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # In hash order, a repeated window has an equal neighbour.
    neighbours = F.zip_with(
        F.zip_with(spots, F.concat(F.array(F.lit(None)), F.slice(spots.h, 1, F.size(spots) - 1)), lambda s, before: F.struct(s.h.alias("h"), s.i.alias("i"), before.alias("before"))),
        F.concat(F.slice(spots.h, 2, F.size(spots)), F.array(F.lit(None))),
        lambda s, after: F.when(s.h.eqNullSafe(s.before) | s.h.eqNullSafe(after), s.i),
    )
    starts = F.array_sort(F.array_compact(neighbours))
    # Each window adds its words up to the start of the next one.
    steps = F.zip_with(F.slice(starts, 2, F.size(starts)), F.slice(starts, 1, F.greatest(F.size(starts) - 1, F.lit(0))), lambda b, a: F.least(b - a, F.lit(WINDOW)))
    return F.aggregate(steps, F.lit(WINDOW), lambda total, x: total + x)


def text_counts(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with the counts that the measures use; a NULL text counts as empty.

    Words are runs of anything but space, tab, newline, vertical tab, form feed and return.
    ``n_repeat_words`` compares windows by 64-bit hashes.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(body, F.lit(SPACES))
    words, lines, windows = (free_name(df, c) for c in ("_words", "_lines", "_windows"))
    # Each array is a column of its own, so that later columns read it instead of computing it again.
    df = df.withColumns({
        words: F.when(F.length(trimmed) > 0, F.split(trimmed, SPACE_RUN, -1)).otherwise(F.array().cast("array<string>")),
        lines: F.filter(F.split(body, "\n", -1), lambda line: F.length(F.btrim(line, F.lit(SPACES))) > 0),
    })
    df = df.withColumns({
        "n_words": F.size(words).cast("long"),
        windows: F.when(
            F.size(words) > WINDOW,
            F.transform(F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(words, i, WINDOW))),
        ),
    })
    stop = F.array(*map(F.lit, STOP_WORDS))
    return df.withColumns({
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_symbols": F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_lines": F.size(lines).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "n_repeat_words": F.when(F.size(F.array_distinct(windows)) < F.size(windows), _covered(F.col(windows))).otherwise(0).cast("long"),
        "n_stop_words": F.regexp_count(lower_ascii(body), F.lit(r"(?<![^\x20\x09-\x0D])(?:" + "|".join(STOP_WORDS) + r")(?![^\x20\x09-\x0D.,;:!?])")).cast("long"),
    }).drop(words, lines, windows)


def apply_rules(df: DataFrame, rules: tuple[Rule, ...] = QUALITY_RULES, text: str = "text") -> DataFrame:
    """``df`` with its counts, ``base_failed``, ``failed_rules`` and ``kept``.

    ``base_failed``: under 20 words, or over 30 % of the words in repeated windows.  ``kept``: not
    that, and within every rule.  NULL and empty texts fail.  Repeated rows are judged alike;
    columns of ``df`` with the name of an output column are replaced.
    """
    counted = text_counts(df, text)
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    broken = []
    for r in rules:
        measure = F.expr(MEASURES[r.measure])
        outside = F.lit(False)
        if r.low is not None:
            outside |= measure < r.low
        if r.high is not None:
            outside |= measure > r.high
        broken.append(F.when(outside & (F.col("n_words") >= r.from_words), r.measure))
    judged = counted.withColumns({"base_failed": base_failed, "failed_rules": F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return apply_rules(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "failed_rules", "n_lines", "n_stop_words",
    )
