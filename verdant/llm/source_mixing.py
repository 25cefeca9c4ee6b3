"""Choosing documents so that domains, languages and sources meet target token shares.

The token budget flows down a tree (say domain, then language, then source) by weight.  A node
that has fewer tokens than its share gets all it has; what is left over goes to its siblings by
their weights, and only when they are full as well does it go to the parent's siblings.  Each
leaf then reads its documents in a seeded random order, epoch after epoch, up to the end of the
document that comes closest to its budget.  Where a long document makes a leaf stop well short of
it, the remainder is handed to the other leaves in the same way as any shortage, siblings first.

Only DataFrame functions are used.  No leaf is ordered as a whole: its order is cut into ranges,
their token sums show which range holds the end of the budget, and only that range is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from verdant.llm.shared import free_name, read_table, stored

# Ranges of a leaf's order: the top bits of a signed 64-bit hash.
RANGE_SHIFT = 52

# A leaf that misses more than this share of its budget hands the remainder on.
SHORT_BY = 0.01

# Production mix: the tree's levels, with weights by path (1 where a path is not listed).
CORPUS_LEVELS = {
    "domain": "CASE WHEN source = 'src0' THEN 'crawl' ELSE 'curated' END",
    "lang": "lang",
    "source": "source",
}
CORPUS_WEIGHTS = {
    "crawl": 0.3, "curated": 0.7,
    "crawl/en": 0.5, "crawl/de": 0.2, "crawl/fr": 0.2, "crawl/es": 0.1,
    "curated/en": 0.55, "curated/de": 0.15, "curated/fr": 0.15, "curated/es": 0.15,
}
CORPUS_SHARE = 0.8  # budget as a share of all tokens
MIX_SEED = 20240601


def word_count(text: Column) -> Column:
    """Words between white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_budget(leaves: DataFrame, levels: list[str], weights: dict[str, float], total: Column, max_epochs: int, room: Column | None = None) -> DataFrame:
    """``leaves`` (one row each, with ``tokens``) plus ``budget``, the tokens the leaf may use: at most
    ``room``, or all its tokens ``max_epochs`` times."""
    room = F.col("tokens") * max_epochs if room is None else room
    table = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair)) if weights else None

    def weight(depth: int) -> Column:
        path = F.concat_ws("/", *(F.col(c) for c in levels[: depth + 1]))
        return F.coalesce(table[path], F.lit(1.0)) if weights else F.lit(1.0)

    # A leaf under a node of weight 0 may use nothing, so it offers nothing to its ancestors either.
    allowed = F.lit(True)
    for depth in range(len(levels)):
        allowed &= weight(depth) > 0
    tree = leaves.withColumn("_room", F.when(allowed, room).otherwise(0).cast("double"))
    everything = Window.partitionBy(F.lit(0))
    tree = tree.withColumn("budget", F.least(total.cast("double"), F.sum("_room").over(everything)))
    for depth in range(len(levels)):
        node = Window.partitionBy(*levels[: depth + 1])
        siblings = Window.partitionBy(*levels[:depth]) if depth else everything
        tree = tree.withColumns({
            "_first": F.row_number().over(node.orderBy(*levels)) == 1,
            "_cap": F.sum("_room").over(node),
            "_weight": weight(depth),
        })
        tree = tree.withColumn("_level", F.when(F.col("_weight") > 0, F.col("_cap") / F.when(F.col("_weight") > 0, F.col("_weight"))).otherwise(0.0))
        once = lambda c: F.when(F.col("_first"), c).otherwise(0.0)
        poorer = siblings.orderBy("_level", levels[depth])  # this node and those that fill up before it
        all_weight = F.sum(once(F.col("_weight"))).over(siblings)
        tree = tree.withColumns({
            "_caps": F.sum(once(F.col("_cap"))).over(poorer),
            "_weights": F.sum(once(F.col("_weight"))).over(poorer),
            "_all": all_weight,
        })
        full = F.col("_caps") - F.col("_cap") + F.col("_level") * (F.col("_all") - F.col("_weights") + F.col("_weight")) <= F.col("budget") + 1e-6
        tree = tree.withColumn("_full", full)
        used = F.when(F.col("_full"), F.col("_cap")).otherwise(0.0)
        gone = F.when(F.col("_full"), F.col("_weight")).otherwise(0.0)
        tree = tree.withColumns({"_used": F.sum(once(used)).over(siblings), "_gone": F.sum(once(gone)).over(siblings)})
        rest = (F.col("budget") - F.col("_used")) * F.col("_weight") / F.when(~F.col("_full"), F.col("_all") - F.col("_gone"))
        tree = tree.withColumn("budget", F.when(F.col("_full"), F.col("_cap")).otherwise(rest))
    return tree.select(*levels, "tokens", F.floor(F.col("budget") + 1e-6).cast("long").alias("budget"))


def _readings(leaves: DataFrame, levels: list[str]) -> DataFrame:
    """``leaves`` with how often each is read whole (``whole``) and the budget left after that (``rest``)."""
    whole = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.when(F.col("tokens") > 0, F.col("tokens")))).otherwise(0)
    return leaves.select(*levels, "tokens", "budget", whole.cast("int").alias("whole")).withColumn("rest", F.col("budget") - F.col("whole") * F.col("tokens"))


def _place(seed: int, whole: Column, identity: Column) -> Column:
    """A document's place in its leaf's order during the reading after ``whole`` complete ones."""
    return F.xxhash64(F.lit(seed), whole, identity)


def _prefix_ends(measured: DataFrame, readings: DataFrame, levels: list[str], seed: int) -> DataFrame:
    """``readings`` with the last place of each leaf's order that it takes in its last reading (``last``,
    NULL if it takes none) and the tokens up to there (``taken``)."""
    leaf = Window.partitionBy(*levels)
    ordered = (
        measured.join(readings.select(*levels, "whole", "rest"), levels)
        .withColumn("order", _place(seed, F.col("whole"), F.col("identity")))
        .withColumn("range", F.shiftright("order", RANGE_SHIFT))
    )
    ranges = (
        ordered.groupBy(*levels, "range", "rest").agg(F.sum("tokens").alias("tokens"))
        .withColumn("before", F.sum("tokens").over(leaf.orderBy("range")) - F.col("tokens"))
        .where("rest > 0 AND before <= rest AND before + tokens > rest")
        .select(*levels, "range", "before")
    )
    ends = (
        ordered.join(ranges, [*levels, "range"])
        .groupBy(*levels, "range", "before", "rest", "order").agg(F.sum("tokens").alias("tokens"))
        .withColumn("until", F.col("before") + F.sum("tokens").over(leaf.orderBy("order")))
        # All that fit, and the first that doesn't if the budget is nearer to its end than to its start.
        .where((F.col("until") <= F.col("rest")) | ((F.col("until") - F.col("tokens") <= F.col("rest")) & (2 * F.col("rest") > 2 * F.col("until") - F.col("tokens"))))
        .groupBy(*levels).agg(F.max("order").alias("last"), F.max("until").alias("taken"))
    )
    # Where nothing of the range itself is taken, the prefix ends with the range before it.
    edge = F.when(F.col("range") > -1 << (63 - RANGE_SHIFT), F.shiftleft("range", RANGE_SHIFT) - 1)
    before = ranges.select(*levels, edge.alias("edge"), "before")
    return (
        readings.join(before, levels, "left").join(ends, levels, "left")
        .select(*readings.columns, F.coalesce("last", "edge").alias("last"), F.coalesce("taken", "before", F.lit(0)).alias("taken"))
    )


def mix_sources(
    docs: DataFrame,
    levels: dict[str, str],
    weights: dict[str, float],
    share: float = 1.0,
    total_tokens: int | None = None,
    seed: int = 0,
    max_epochs: int = 1,
    key: str = "doc_id",
    text: str = "text",
    tokens: Column | None = None,
) -> DataFrame:
    """The chosen rows of ``docs``, all columns, plus ``_epoch`` (0 for the first reading).

    ``levels`` names the tree's levels from the top, each with the SQL expression that gives a row's
    node; ``weights`` maps paths like ``"crawl/en"`` to weights.  The budget is ``total_tokens`` or
    ``share`` of all tokens; ``tokens`` counts a row's tokens (default: its words).  A leaf takes whole
    documents in the order of the hash of seed, reading and key, without leaving any out, and ends with
    the one that brings it closest to its budget.  No document is taken more than ``max_epochs`` times.

    NULL in a level counts as the empty name; a NULL key is replaced by the text.  Rows with equal
    keys have equal places in the order and are taken or left together.  Texts without words cost
    nothing and are taken where the order reaches them.  An empty table gives an empty result.
    Columns of ``docs`` may have any name; one named ``_epoch`` is replaced.
    """
    names = [free_name(docs, f"_mix{i}") for i in range(len(levels))]
    place = {n: F.coalesce(F.expr(e).cast("string"), F.lit("")) for n, e in zip(names, levels.values())}
    identity = F.when(F.col(key).isNull(), F.xxhash64(F.col(text))).otherwise(F.xxhash64(F.col(key)))
    cost = (tokens if tokens is not None else word_count(F.col(text))).cast("long")
    measured = stored(docs.select(*(e.alias(n) for n, e in place.items()), identity.alias("identity"), cost.alias("tokens")), "mix-measured")

    leaves = measured.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    total = F.lit(total_tokens) if total_tokens is not None else F.sum("tokens").over(Window.partitionBy(F.lit(0))) * share
    leaves = stored(leaves.withColumn("total", total.cast("double")), "mix-leaves")
    readings = stored(_readings(share_budget(leaves, names, weights, F.col("total"), max_epochs), names), "mix-readings")
    ends = stored(_prefix_ends(measured, readings, names, seed), "mix-ends")
    # Leaves that stopped well short have room for no more than they took; the others share what that leaves.
    used = F.col("whole") * F.col("tokens") + F.col("taken")
    short = ends.where(used < F.col("budget") * (1 - SHORT_BY)).select(*names, used.alias("used"))
    room = F.coalesce("used", F.col("tokens") * max_epochs)
    again = share_budget(leaves.join(short, names, "left"), names, weights, F.col("total"), max_epochs, room)
    ends = _prefix_ends(measured, stored(_readings(again, names), "mix-readings"), names, seed)

    # One row per leaf, with its true size known from the stored file, so Spark can choose to broadcast it.
    whole, last, times = (free_name(docs, c) for c in ("_mix_whole", "_mix_last", "_mix_times"))
    picks = stored(ends.select(*names, F.col("whole").alias(whole), F.col("last").alias(last)), "mix-picks")
    within = F.coalesce(_place(seed, F.col(whole), identity) <= F.col(last), F.lit(False))
    return (
        docs.withColumns(place).join(picks, names)
        .withColumn(times, F.col(whole) + within.cast("int"))
        .where(F.col(times) > 0)
        .withColumn("_epoch", F.explode(F.sequence(F.lit(0), F.col(times) - 1)))
        .select(*(F.col(f"`{c}`") for c in docs.columns if c.lower() != "_epoch"), "_epoch")
    )


def mix_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Documents chosen for the production mix, with up to two readings of scarce sources."""
    docs = read_table(spark, root, "documents")
    chosen = mix_sources(docs, CORPUS_LEVELS, CORPUS_WEIGHTS, share=CORPUS_SHARE, seed=MIX_SEED, max_epochs=2)
    return chosen.select("doc_id", *(F.expr(e).alias(n) for n, e in CORPUS_LEVELS.items()), F.col("_epoch").alias("epoch"), "n_chars")
