"""Prepare a corpus for training: from raw documents to token ids, in five stages.

Each stage takes the documents that the one before left, and its result is
written as Parquet and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleskit.llm import bpe, decontamination, language_id, near_duplicates, repeated_passages
from saleskit.llm.common import stored
from saleskit.llm.queries import vocabulary_file


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with letters, the only ones whose language can be told; without any labelled text they stay all the same."""
    model = language_id.learn_languages(docs)
    if model is None:
        return language_id.with_letters(docs)
    return language_id.identify_languages(docs, model).where(F.col("lang_pred") != language_id.UNDETERMINED).select(docs.columns)


def near_copies_removed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.one_of_each_group(docs)


def repeats_removed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier one has too.

    What a cut leaves of a character that it splits becomes the replacement character.
    """
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    kept = repeated_passages.remove_repeats(docs).withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(docs.columns)


def benchmark_leaks_removed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.without_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their token ids."""
    return bpe.encode(docs, vocabulary_file()).withColumn("n_tokens", (F.length("token_ids") / 4).cast("long"))


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", near_copies_removed),
    ("repeated-passage removal", repeats_removed),
    ("benchmark decontamination", benchmark_leaks_removed),
    ("token encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder and return what the last one stored."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
