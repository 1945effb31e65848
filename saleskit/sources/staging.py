"""Readers of the staged sales table and the stored cleaned table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saleskit.plans.cleaning import stage


def read_staging(spark: SparkSession, path: str) -> DataFrame:
    """The staged export rows: ``_ingest_seq`` and the 13 columns as text."""
    return stage(spark.read.parquet(path))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet file or folder written by another system."""
    return spark.read.parquet(path)
