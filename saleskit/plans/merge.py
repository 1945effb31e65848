"""Merge of a newly cleaned batch into a stored cleaned table, and its preview."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleskit.operators.dedup import deduplicate
from saleskit.schema import CLEANED_SCHEMA, SEQ


def _columns(df: DataFrame, key: str) -> DataFrame:
    fields = {f.name: f.dataType for f in CLEANED_SCHEMA.fields} | {key: "bigint"}
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in fields.items()])


def one_row_per_key(batch_with_seq: DataFrame, key: str = "transaction_id") -> DataFrame:
    """The batch as it is merged: of each typed key, the row of its earliest-loaded survivor."""
    return _columns(deduplicate(batch_with_seq.where(F.col(key).isNotNull()), [F.col(key)], SEQ), key)


def upsert(stored: DataFrame, batch_with_seq: DataFrame, key: str = "transaction_id") -> DataFrame:
    """New keys are added; keys already stored are replaced by the batch row.

    Stored rows whose key is not in the batch stay as they are. The key is
    widened to bigint. One full join on the key reads the batch once and
    takes every row whole, from the batch where that has the key.
    """
    batch = one_row_per_key(batch_with_seq, key)
    row = lambda df, name: df.select(F.col(key).alias(f"_{name}_key"), F.struct(*df.columns).alias(name))
    joined = row(_columns(stored, key), "stored").join(row(batch, "batch"), F.col("_stored_key") == F.col("_batch_key"), "full")
    return joined.select(F.coalesce("batch", "stored").alias("row")).select("row.*")


def merge_preview(stored: DataFrame, batch_with_seq: DataFrame, key: str = "transaction_id") -> DataFrame:
    """What ``upsert`` would do: one row per key that it would add or alter.

    ``change`` is 'added' or 'changed', and ``changed_columns`` names the
    columns of a changed row whose values differ. NULL equals only NULL, and
    text is compared exactly. Only the batch's keys can be listed, so stored
    rows without a partner are dropped by the join.
    """
    batch = one_row_per_key(batch_with_seq, key)
    others = [c for c in batch.columns if c != key]
    before = _columns(stored, key).select(F.col(key), F.struct(*others).alias("_before"))
    differs = F.concat_ws(",", *[F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in others])
    is_new = F.col("_before").isNull()
    compared = batch.join(before, key, "left").select(
        key, F.when(is_new, "added").otherwise("changed").alias("change"), F.when(~is_new, differs).alias("changed_columns")
    )
    return compared.where(F.col("changed_columns").isNull() | (F.col("changed_columns") != ""))
