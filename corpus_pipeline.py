"""Turns a raw document table into encoded training data, stage by stage.

Each stage takes (spark, docs, folder) and returns a DataFrame.  docs is what
the stage before kept, as a stored table; folder holds the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.llm import decontamination, near_duplicates, pieces, quality, repeated_lines
from logloom.llm.arrow import table, tokenizer_file
from logloom.runtime import stored


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules reject go."""
    return quality.good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Later copies of runs of lines are deleted from the texts."""
    return repeated_lines.without_repeated_lines(docs)


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return near_duplicates.one_of_each_group(docs)


def benchmark_removal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item go."""
    return decontamination.without_benchmark_documents(docs, table(spark, folder, "benchmark"))


def piece_encoding(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document gets its piece ids, checked by decoding them."""
    return pieces.encoded_and_decoded(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicate_removal),
    ("benchmark decontamination", benchmark_removal),
    ("piece encoding", piece_encoding),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table in folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, folder)
