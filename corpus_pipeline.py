"""From raw documents to training tokens.

Each stage takes the documents that the one before kept, and its result is
written and read again before the next one starts, so a stage can be repeated
by itself. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedstats.llm.decontaminate import drop_contaminated
from feedstats.llm.mixing import mix, plan_mix
from feedstats.llm.near_duplicates import drop_near_duplicates
from feedstats.llm.quality_rules import keep_good_documents
from feedstats.llm.storage import RunTables, read_corpus_table, stored_place
from feedstats.llm.token_store import store_tokens


def filter_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return keep_good_documents(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return drop_near_duplicates(spark, docs)


def remove_benchmark_items(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that hold an item of the table ``benchmark``."""
    return drop_contaminated(spark, docs, read_corpus_table(spark, root, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat documents so that the sources reach their tempered weights; every document stays.

    The rows are put in the order of the mix.
    """
    place = "reading.place"
    return mix(docs, plan_mix(spark, docs)).repartitionByRange(place).sortWithinPartitions(place).select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write the documents' token ids in the order in which ``docs`` is stored, and list what was written."""
    return store_tokens(spark, docs, order=stored_place())


STAGES = [
    ("quality rules", filter_quality),
    ("near-duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_items),
    ("source mixing", mix_sources),
    ("token output", write_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents`` under ``root``."""
    tables = RunTables(spark, "corpus")
    docs = read_corpus_table(spark, root, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = tables.keep(stage(spark, docs, root), f"stage-{i}")
    return docs
