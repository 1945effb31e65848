"""Load the cleaned table under enforced constraints: the whole batch or nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation

from saleskit.operators import profile
from saleskit.plans.cleaning import Cleaning
from saleskit.schema import Rules
from saleskit.sources import sinks, tables


class ConstraintViolation(ValueError):
    """A batch was refused; ``constraints`` names what it breaks."""

    def __init__(self, constraints: list[str]) -> None:
        super().__init__(f"load refused, constraints violated: {'; '.join(constraints)}")
        self.constraints = constraints


def strict_load(raw: DataFrame, table: str, folder: str, rules: Rules | None = None) -> DataFrame:
    """Clean ``raw`` and make it the content of ``table``, or raise and leave the table as it is.

    The batch is refused if any row that survives deduplication lacks a
    required value or has a text that is too long, or if a transaction id
    occurs twice among the cleaned rows. It is written to a folder of its own
    below ``folder``, checked there, and only then shown under the table's
    name, so readers never see an unchecked row. The rows are counted against
    the constraints while they are written; only the test for repeated ids
    reads them again, one column of them.
    """
    rules = rules or Rules()
    found = Observation()
    path = sinks.fresh(folder, table)
    sinks.write_cleaned(Cleaning(raw, rules, violations=found).cleaned, path)
    broken = [name for name, rows in found.get.items() if rows]
    spark = raw.sparkSession
    if not profile.primary_key_violations(spark.read.parquet(path)).isEmpty():
        broken.append("transaction_id is unique")
    if broken:
        raise ConstraintViolation(broken)
    tables.show(spark, table, path)
    return spark.table(table)
