"""How filters interact: what each removes first, what others would have removed anyway.

Each document gets a bit for each filter it fails.  Once documents are counted by their bits, every
order of the filters follows from at most 2^n counts, without reading a text again.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdant.llm.shared import UPPER, read_table, stored, word_list

# When a text fails, as SQL over its ``words`` and its ``body`` (the text, NULL as empty).
TEXT_FILTERS = {
    "A": "size(words) < 200",
    "B": "100 * size(array_distinct(words)) < 50 * size(words)",
    "C": f"100 * (length(body) - length(translate(body, '{UPPER}', ''))) > 2 * length(body)",
    "D": "body rlike '[#$%&*|]'",
}
COPY_FILTER = "E"  # fails documents whose whole text a smaller key has too


def later_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Keys of the documents whose text equals that of a document with a smaller key.

    A semi-join of the documents with themselves on the texts' hash, the texts and a smaller key.
    Only documents whose hash occurs again take part, and of equal texts only the smallest key is
    joined against, so a text that a third of all documents share is one row there.  NULL texts
    are empty texts; a row without a key is no copy and has none.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    texts = docs.select(F.col(key).alias("key"), body.alias("body"), F.xxhash64(body).alias("hash")).where("key IS NOT NULL")
    # Written, so that Spark knows their sizes: small ones are broadcast, for others it joins by shuffle.
    shared = stored(texts.groupBy("hash").agg(F.min("key").alias("a"), F.max("key").alias("b")).where("a < b").select("hash"), "shared-hashes")
    candidates = texts.join(shared, "hash", "left_semi")
    first = stored(candidates.groupBy("hash", "body").agg(F.min("key").alias("first")), "first-copies")
    a, b = candidates.alias("a"), first.alias("b")
    smaller = (F.col("a.hash") == F.col("b.hash")) & (F.col("a.body") == F.col("b.body")) & (F.col("b.first") < F.col("a.key"))
    return a.join(b, smaller, "left_semi").select(F.col("key").alias(key))


def failure_counts(
    docs: DataFrame, labels: DataFrame, filters: dict[str, str] = TEXT_FILTERS, key: str = "doc_id", text: str = "text", part: str = "source"
) -> DataFrame:
    """Documents by ``part`` and ``failed`` (bit i: the i-th filter fails; the last bit: a copy),
    with how many of them are labelled good and toxic.

    Rows with one key count as one document, which fails what any of them fails, under the smallest
    part; each row without a key is a document of its own.  A NULL part is the empty string.  Labels
    without a document are ignored.
    """
    rows = docs.select(
        F.col(key).alias("key"),
        F.when(F.col(key).isNull(), F.monotonically_increasing_id()).alias("row"),
        F.coalesce(F.col(part), F.lit("")).alias("part"),
        F.coalesce(F.col(text), F.lit("")).alias("body"),
    ).withColumn("words", word_list(F.col("body")))
    bits = " + ".join(f"IF({sql}, {1 << i}, 0)" for i, sql in enumerate(filters.values()))
    none = {"good": F.lit(False), "toxic": F.lit(False)}
    failing = rows.select("key", "row", "part", F.expr(bits).alias("failed")).withColumns(none)
    nowhere = {"row": F.lit(None).cast("long"), "part": F.lit(None).cast("string")}
    copies = later_copies(docs, key, text).select(F.col(key).alias("key")).withColumns({**nowhere, "failed": F.lit(1 << len(filters)), **none})
    marks = labels.select(F.col(key).alias("key"), (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic")).where("key IS NOT NULL AND (good OR toxic)")
    marks = marks.withColumns({**nowhere, "failed": F.lit(0)}).fillna(False)
    whole = failing.unionByName(copies).unionByName(marks).groupBy("key", "row").agg(
        F.min("part").alias("part"), F.bit_or("failed").alias("failed"), F.max("good").alias("good"), F.max("toxic").alias("toxic")
    )
    return whole.where("part IS NOT NULL").groupBy("part", "failed").agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )


def audit_orders(counts: DataFrame, names: list[str]) -> DataFrame:
    """Every order of the filters ``names``, step by step, from ``failure_counts``.

    One row for each part, order and step, with zeros: documents kept after the step, removed at it,
    redundant (failing its filter, but removed before), failing only its filter, good and toxic ones
    removed at it, and ``shapley``: the filter's removals summed over all orders.  No documents, no rows.
    """
    bit = {name: 1 << i for i, name in enumerate(names)}
    steps = [
        ("".join(order), k + 1, bit[name], sum(bit[x] for x in order[:k]))
        for order in permutations(names) for k, name in enumerate(order)
    ]
    spark = counts.sparkSession
    steps_df = spark.createDataFrame(steps, "filter_order string, step int, own int, before int")
    # What a step does depends on its filter and on the set before it, not on that set's order.
    states = F.array(*(F.struct(F.lit(own).alias("own"), F.lit(before).alias("before")) for own, before in sorted({s[2:] for s in steps})))
    removed, fails, gone = "failed & before = 0 AND failed & own != 0", "failed & own != 0", "failed & before != 0"
    effects = counts.withColumn("state", F.explode(states)).select("*", "state.*").groupBy("part", "own", "before").agg(*(
        F.coalesce(F.sum(F.when(F.expr(when), F.col(what))), F.lit(0)).alias(name)
        for name, what, when in (
            ("kept", "n", "failed & (before | own) = 0"), ("removed", "n", removed), ("redundant", "n", f"{fails} AND {gone}"),
            ("unique_fails", "n", "failed = own"), ("good_lost", "good", removed), ("toxic_lost", "toxic", removed),
        )
    ))
    whole = effects.join(steps_df, ["own", "before"])
    return whole.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "own"))).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def audit_documents(spark: SparkSession, root: str) -> DataFrame:
    """The audit of all documents, by source."""
    counts = failure_counts(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return audit_orders(counts, [*TEXT_FILTERS, COPY_FILTER])
