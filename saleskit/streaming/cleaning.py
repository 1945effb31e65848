"""Continuous cleaning of staged rows and of arriving CSV export files.

Staged rows: each micro-batch keeps the earliest-loaded row of every raw id in
it, leaves out the ids that earlier micro-batches held, and cleans the rest
with the batch plan. What it needs to know of the past is the ids alone, so
they are kept as a table beside the results and no row stays in memory. Since
the stream arrives in load order, the first batch that sees an id also holds
its earliest copy, and a re-send seen later cannot add a second row. Every
micro-batch reads the ids once, one narrow column, so a few large batches cost
less than many small ones.

Each micro-batch writes its cleaned rows, its rejects, its per-month revenue
and its new ids under the batch id (``saleskit.sources.tables``), and one record
makes them visible together. Only the first batch after a start can be a
replay; if its id is recorded, it writes nothing. The query's checkpoint holds
the source offsets, so a restart neither loses nor repeats rows. Late rows need
no watermark: no id is ever dropped, and monthly revenue is summed over every
batch's part.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from saleskit.operators.dedup import deduplicate, raw_key
from saleskit.operators.reports import month_start
from saleskit.operators.typing import MISSING, RAW, TOO_LONG, type_rows
from saleskit.plans.cleaning import Cleaning
from saleskit.schema import CLEANED_COLUMNS, CLEANED_SCHEMA, SEQ, TEXT_COLUMNS, Rules
from saleskit.sources import csv_export, sinks, tables

_KEY = "_key"

STAGED_STREAM_SCHEMA = T.StructType(
    [T.StructField(SEQ, T.LongType())]
    + [T.StructField(c, T.StringType()) for c in TEXT_COLUMNS]
    + [T.StructField("source_file", T.StringType()), T.StructField("loaded_at", T.TimestampType())]
)
_BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modificationTime", T.TimestampType(), False),
        T.StructField("length", T.LongType(), False),
        T.StructField("content", T.BinaryType(), True),
    ]
)
MONTHLY_SCHEMA = T.StructType(
    [T.StructField("month_start", T.DateType()), T.StructField("net_revenue", T.DecimalType(22, 2))]
)
REJECTS_SCHEMA = T.StructType(
    [T.StructField(SEQ, T.LongType())] + [T.StructField(c, T.StringType()) for c in (*TEXT_COLUMNS, "reason")]
)
SEEN_SCHEMA = T.StructType([T.StructField(_KEY, T.StringType())])


#: Tables below a cleaning stream's folder.
CLEANED, REJECTS, MONTHLY, SEEN = "cleaned", "rejects", "monthly_revenue_parts", "seen_ids"
#: Tables below a CSV ingest's folder.
RECORDS, MALFORMED = "records", "malformed"


def once_each(write: Callable[[DataFrame, int], None], out_root: str) -> Callable[[DataFrame, int], None]:
    """Make a function for micro-batches skip the one that was written before the stream stopped."""
    started = False

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal started
        if started or not tables.recorded(batch.sparkSession, out_root, str(batch_id)):
            write(batch, batch_id)
        started = True

    return each_batch


#: Files dated further back than this from the newest one are skipped, and their names forgotten;
#: far above any real delay, so late files are read and no file is read twice.
MAX_FILE_AGE = "36500d"
#: Bytes of export files that one micro-batch takes, however many files hold them.
BATCH_BYTES = 256 << 20


def read_staged_stream(spark: SparkSession, path: str, files_per_batch: int | None = 1) -> DataFrame:
    """Staged Parquet files under ``path`` as a stream, oldest file first.

    Without ``files_per_batch`` a micro-batch takes all files that have
    arrived. Files of one delivery that were written side by side need this,
    as their rows come in load order only together.
    """
    reader = spark.readStream.schema(STAGED_STREAM_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _seen_key(raw_id: str) -> Column:
    """The grouping key of a raw id as text that is never NULL, so that ids without text are joined as well."""
    return F.coalesce(F.concat(F.lit("="), raw_key(raw_id)), F.lit(""))


@dataclass(frozen=True)
class NewIds(Cleaning):
    """The cleaning plan over one micro-batch, without the ids whose keys are in ``seen``.

    Rows are typed where they are read. Only rows that break a constraint keep
    their raw text after that, as rejects alone show it; so little text is
    sorted, shuffled and held, and ``deduped`` has none for the other rows.
    """

    seen: DataFrame | None = None

    @cached_property
    def typed(self) -> DataFrame:
        failed = F.col(MISSING).isNotNull() | F.col(TOO_LONG).isNotNull()
        rows = type_rows(self.raw, self.rules).withColumns(
            {_KEY: _seen_key(f"{RAW}.transaction_id"), RAW: F.when(failed, F.col(RAW))}
        )
        return deduplicate(rows, [F.col(_KEY)]).join(self.seen, _KEY, "left_anti")


def clean_batch(staged: DataFrame, out_root: str, batch_id: int, rules: Rules) -> None:
    """Clean the new ids of one micro-batch and add its rows to the four tables.

    The typed survivors are persisted once; ids, rejects, cleaned rows and the
    month totals are projections and one small aggregation over them.
    """
    seen = tables.read_batches(staged.sparkSession, out_root, SEEN, SEEN_SCHEMA)
    plan = NewIds(staged, rules, seen=seen)
    typed = plan.typed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cleaned = sinks.conform(plan.cleaned)
        monthly = cleaned.groupBy(month_start().alias("month_start")).agg(F.sum("total_amount").alias("net_revenue"))
        tables.append_batch({SEEN: typed.select(_KEY), REJECTS: plan.rejects, MONTHLY: monthly, CLEANED: cleaned}, out_root, str(batch_id))
    finally:
        typed.unpersist()


def start_cleaning(
    staged: DataFrame,
    out_root: str,
    rules: Rules | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start cleaning a stream of staged rows into ``out_root``.

    ``available_now`` processes what has arrived and stops; otherwise the
    query runs until stopped, one micro-batch per ``processing_time``.
    """
    rules = rules or Rules()

    def write(batch: DataFrame, batch_id: int) -> None:
        clean_batch(batch, out_root, batch_id, rules)

    writer = staged.writeStream.option("checkpointLocation", f"{out_root}/_checkpoint").foreachBatch(once_each(write, out_root))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def cleaned_rows(spark: SparkSession, out_root: str) -> DataFrame:
    """The cleaned rows a cleaning stream has written so far."""
    return tables.read_batches(spark, out_root, CLEANED, CLEANED_SCHEMA).select(*CLEANED_COLUMNS)


def stream_rejects(spark: SparkSession, out_root: str) -> DataFrame:
    return tables.read_batches(spark, out_root, REJECTS, REJECTS_SCHEMA)


def monthly_revenue(spark: SparkSession, out_root: str) -> DataFrame:
    """Net revenue per purchase month over everything cleaned so far.

    Sums the per-batch parts; a month touched by late rows in many batches
    gets each batch's share. The parts hold one row per month and batch.
    """
    parts = tables.read_batches(spark, out_root, MONTHLY, MONTHLY_SCHEMA)
    return parts.groupBy("month_start").agg(
        F.sum("net_revenue").try_cast(T.DecimalType(22, 2)).alias("net_revenue")
    )


# ------------------------------------------------------------ CSV export files


def start_csv_ingest(
    spark: SparkSession,
    landing: str,
    out_root: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    bytes_per_batch: int = BATCH_BYTES,
) -> StreamingQuery:
    """Stage export files as they land in ``landing``.

    The file source records every file it has handed out in the checkpoint,
    so each file name is read once, even across restarts. Each micro-batch
    holds whole files (read as bytes and decoded as UTF-8) and is parsed
    with the batch reader. Exports are many small files, so a micro-batch takes
    files up to ``bytes_per_batch``, however many they are, unless
    ``files_per_batch`` limits their number instead.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", bytes_per_batch)
    files = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .option(*limit)
        .option("maxFileAge", MAX_FILE_AGE)
        .load(landing)
        .select(
            F.col("_metadata.file_name").alias("file_name"),
            F.decode(F.col("content"), "UTF-8").alias("content"),
        )
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        records = csv_export.split_records(csv_export.numbered_lines(batch)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            read = csv_export.parse_records(records)
            tables.append_batch({MALFORMED: read.malformed, RECORDS: read.records}, out_root, str(batch_id))
        finally:
            records.unpersist()

    writer = files.writeStream.option("checkpointLocation", f"{out_root}/_checkpoint").foreachBatch(once_each(write, out_root))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingested_records(spark: SparkSession, out_root: str) -> DataFrame:
    return tables.read_batches(spark, out_root, RECORDS, csv_export.RECORD_SCHEMA)


def ingested_malformed(spark: SparkSession, out_root: str) -> DataFrame:
    return tables.read_batches(spark, out_root, MALFORMED, csv_export.MALFORMED_SCHEMA)
