"""Take export files back out of the stage that cleaning reads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleskit.operators.dedup import deduplicate, raw_key
from saleskit.operators.typing import RAW, text_if_failed, type_rows
from saleskit.schema import SEQ

_KEY = "_key"


def without_files(rows: DataFrame, files: DataFrame) -> DataFrame:
    """``rows`` that came from none of the ``files`` (one column ``source_file``); names are compared exactly, and rows without one stay."""
    return rows.join(files, "source_file", "left_anti")


def largest_files(rows: DataFrame, most: int = 20) -> Sequence[str]:
    """Names of the files with the most rows, the first names of equals."""
    sizes = rows.where("source_file IS NOT NULL").groupBy("source_file").count()
    return [r.source_file for r in sizes.orderBy(F.desc("count"), "source_file").limit(most).collect()]


def first_copies(staged: DataFrame, files: Sequence[str]) -> DataFrame:
    """What cleaning needs of ``staged`` both with and without ``files``, typed: of each raw id the first copy in these files and the first in all others.

    The rows keep their ``source_file``, and those that break a constraint
    their raw text. Without those of ``files`` they are the survivors of the
    other files; ``first_loaded`` gives the survivors of all.
    """
    # the load position carries the file through the typing
    rows = type_rows(staged.withColumn(SEQ, F.struct(SEQ, "source_file")))
    rows = rows.withColumns(
        {_KEY: raw_key(f"{RAW}.transaction_id"), RAW: text_if_failed(), "source_file": F.col(f"{SEQ}.source_file"), SEQ: F.col(f"{SEQ}.{SEQ}")}
    )
    return deduplicate(rows, [F.col(_KEY), F.coalesce(F.col("source_file").isin([*files]), F.lit(False))])


def later_copies(copies: DataFrame) -> DataFrame:
    """Load positions of ``first_copies`` that have an earlier copy among them."""
    return copies.groupBy(_KEY).agg(F.count(F.lit(1)).alias("copies"), F.max(SEQ).alias(SEQ)).where("copies > 1").select(SEQ)


def first_loaded(copies: DataFrame, later: DataFrame) -> DataFrame:
    """``first_copies`` without the ``later`` ones: one row for each raw id."""
    return copies.join(later, SEQ, "left_anti")
