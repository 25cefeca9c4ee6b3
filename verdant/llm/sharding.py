"""Placement of rows on training shards through a lookup table that shards fill in turns.

Each shard has its own order of preference over the slots of a prime-sized table.  Shards take
turns; each claims the first slot of its order that is still free.  So all shards own almost
equally many slots, and adding or removing a shard moves few others.  A row is placed by one
lookup: hash of its key, modulo the table size.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm.shared import read_table

TABLE_SIZE = 65537  # prime; slots per shard should be 100 or more
TRAINING_SHARDS = tuple(f"shard-{i:04d}" for i in range(256))


def _preference(shard: str, size: int) -> tuple[int, int]:
    """First slot and step of the shard's walk through the table (any step reaches every slot,
    because the size is prime)."""
    digest = hashlib.sha256(shard.encode()).digest()
    return int.from_bytes(digest[:8], "big") % size, int.from_bytes(digest[8:16], "big") % (size - 1) + 1


def fill_slots(shards: tuple[str, ...], size: int = TABLE_SIZE) -> list[int]:
    """For each slot, the index in ``shards`` of the shard that claimed it."""
    if not shards or len(set(shards)) != len(shards) or len(shards) > size:
        raise ValueError("need one or more distinct shards, and no more than slots")
    if size < 2 or any(size % k == 0 for k in range(2, int(size**0.5) + 1)):
        raise ValueError("the table size must be prime")
    walks = [_preference(s, size) for s in shards]
    at = [first for first, _ in walks]
    owner = [-1] * size
    left = size
    while left:
        for i, (_, step) in enumerate(walks[: left]):
            while owner[at[i]] >= 0:
                at[i] = (at[i] + step) % size
            owner[at[i]] = i
            left -= 1
    return owner


def assign_shards(df: DataFrame, shards: tuple[str, ...], key: str, spread: str | None = None, size: int = TABLE_SIZE) -> DataFrame:
    """``df`` with ``slot`` and ``shard`` of each row, chosen by the hash of ``key``.

    Rows with equal keys share a shard, repeated rows included.  Rows with a NULL key are placed by
    the hash of ``spread`` (if given), so that they do not all meet on one shard.  Columns of
    ``df`` named ``slot`` or ``shard`` are replaced.  The table has ``size`` rows, so it is
    broadcast whatever the size of ``df``; no row of ``df`` is shuffled.
    """
    df = df.drop("slot", "shard")
    owners = ",".join(map(str, fill_slots(shards, size)))
    table = (
        df.sparkSession.range(1)
        .select(F.posexplode(F.split(F.lit(owners), ",")).alias("slot", "owner"))
        .select("slot", F.element_at(F.array(*map(F.lit, shards)), F.col("owner").cast("int") + 1).alias("shard"))
    )
    keyed = F.xxhash64(F.col(key))
    if spread is not None:
        keyed = F.when(F.col(key).isNull(), F.xxhash64(F.col(spread))).otherwise(keyed)
    placed = df.withColumn("slot", F.pmod(keyed, F.lit(size)).cast("int"))
    return placed.join(F.broadcast(table), "slot").select(*df.columns, "slot", "shard")


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Slot and training shard of every document."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    return assign_shards(documents, TRAINING_SHARDS, "doc_id", spread="text").select("doc_id", "slot", "shard")
