"""From raw documents to token files: the steps that prepare a training corpus, in order.

Each stage takes (spark, docs, root) and returns what it keeps; ``root`` is the folder of the
corpus's tables.  Between stages the documents are written to the shared scratch folder, so a lost
executor never sets the pipeline back by more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from verdant.llm import decontamination, simhash, source_mixing, token_files, toxicity
from verdant.llm.shared import read_table, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that do not score as toxic."""
    return toxicity.drop_toxic(docs, toxicity.fit_on_corpus(spark, root))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_leaks(docs, read_table(spark, root, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents chosen so that domains, languages and sources meet their target shares; none twice."""
    chosen = source_mixing.mix_sources(
        docs, source_mixing.CORPUS_LEVELS, source_mixing.CORPUS_WEIGHTS, share=source_mixing.CORPUS_SHARE, seed=source_mixing.MIX_SEED
    )
    return chosen.drop("_epoch")


def write_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token files of the chosen documents; returns each document's place in them."""
    return token_files.write_and_read(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
