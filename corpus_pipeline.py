"""Corpus pipeline: filter, clean, de-duplicate and decontaminate documents, then mix their sources.

``run(spark, data_dir)`` applies the stages to the folder's ``documents`` table.  Each stage takes
what the one before kept, written as Parquet and read back, so a lost executor repeats one stage at
most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortcast.llm import decontamination, line_dedup, near_duplicates, quality_rules, queries
from cohortcast.session import stored


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality_rules.keep_good(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that their source repeats on many pages."""
    return line_dedup.drop_boilerplate(docs).select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return decontamination.drop_leaks(docs, queries.read(spark, data_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of the training mixture, with ``n_tokens`` and ``epochs``."""
    return queries.mix_documents(docs)


STAGES = [
    ("quality rules", filter_quality),
    ("line dedup", remove_boilerplate),
    ("near-duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("source mixing", mix_to_weights),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mixture of the folder's documents."""
    docs = queries.read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
