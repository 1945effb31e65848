"""Published tables, and tables that a stream appends to.

A published table is a view over one folder of plain Parquet files. Every run
writes a folder of its own and then points the view at it, which the catalog
does in one step: readers see all of the old rows or all of the new ones, a
run stopped part-way changes nothing, and a restart needs no clean-up. Older
folders stay until their owner archives them. With a persistent metastore the
view outlives the session.

A stream's tables lie below one folder and take the rows of each micro-batch
once: they go to folders of their own (``part=<commit>``), and those of all
tables count from the moment one small record under ``_commits`` names them.
A micro-batch that is replayed after a stop finds its record and adds nothing.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from saleskit.sources.sinks import fresh

COMMITS = "_commits"
_RECORD = T.StructType([T.StructField("commit", T.StringType()), T.StructField("part", T.StringType()), T.StructField("batch", T.StringType())])


def publish(df: DataFrame, table: str, folder: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to a new folder below ``folder`` and make it what ``table`` shows; return the rows read back."""
    path = fresh(folder, table)
    df.write.partitionBy(*partition_by).parquet(path)
    show(df.sparkSession, table, path)
    return df.sparkSession.table(table)


def show(spark: SparkSession, table: str, path: str) -> None:
    """Make ``table`` show the Parquet files in ``path`` from now on."""
    spark.sql(f"CREATE OR REPLACE VIEW `{table}` AS SELECT * FROM parquet.`{path}`")


def _records(spark: SparkSession, folder: str) -> list:
    """Commit records of a stream's folder, oldest first (one small row per micro-batch)."""
    try:
        rows = spark.read.schema(_RECORD).json(f"{folder}/{COMMITS}/*").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return sorted((r for r in rows if r.commit), key=lambda r: r.commit)


def recorded(spark: SparkSession, folder: str, batch: str) -> bool:
    """Whether a micro-batch has added its rows."""
    return any(r.batch == batch for r in _records(spark, folder))


def append_batch(frames: Mapping[str, DataFrame], folder: str, batch: str) -> None:
    """Add the rows of a micro-batch to the tables below ``folder`` that ``frames`` names; they become visible together."""
    commit = f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"
    part = f"part={commit}"
    for table, df in frames.items():
        df.write.parquet(f"{folder}/{table}/{part}")
    spark = next(iter(frames.values())).sparkSession
    spark.createDataFrame([(commit, part, batch)], _RECORD).coalesce(1).write.json(f"{folder}/{COMMITS}/{commit}")


def read_batches(spark: SparkSession, folder: str, table: str, schema: T.StructType) -> DataFrame:
    """All rows that micro-batches have added to ``table``; without any it is empty."""
    first_of_batch = {r.batch: f"{folder}/{table}/{r.part}" for r in reversed(_records(spark, folder))}
    if not first_of_batch:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*first_of_batch.values())
