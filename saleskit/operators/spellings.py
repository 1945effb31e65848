"""Forms in which values are written, and one spelling for values that differ only in how they are written."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleskit.schema import SEQ, TEXT_COLUMNS, Rules


def form(value: Column) -> Column:
    """A text with 9 for each digit and one A for each run of letters."""
    return F.regexp_replace(F.regexp_replace(value, "[0-9]", "9"), r"\p{L}+", "A")


def value_forms(staged: DataFrame, columns: Sequence[str] = TEXT_COLUMNS, seq: str = SEQ) -> DataFrame:
    """(column_name, form, cnt, example) for every form in each column; NULLs count as one form, NULL.

    The example is the first loaded value. Only its position is aggregated
    with the counts, which keeps them in hash maps; the few rows that hold
    examples are looked up after.
    """
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), form(F.col(c)).alias("form")) for c in columns]))
    forms = staged.select(F.col(seq).alias("_first"), each.alias("_value")).groupBy("_value.column_name", "_value.form")
    counts = forms.agg(F.count(F.lit(1)).alias("cnt"), F.min("_first").alias("_first"))
    example = F.coalesce(*[F.when(F.col("column_name") == c, F.col(c)) for c in columns])
    return counts.join(staged.select(seq, *columns), F.col("_first") == F.col(seq), "left").select("column_name", "form", "cnt", example.alias("example"))


def folded(value: Column) -> Column:
    """Lower-case text without white space and ASCII punctuation."""
    return F.regexp_replace(F.lower(value), r"[\s\p{Z}\p{Punct}]", "")


def labels_of(rules: Rules) -> dict[str, list[str]]:
    """Labels that cleaning assigns itself, by column."""
    return {
        "category": [rules.unknown_label],
        "payment_method": [rules.unknown_label, *dict.fromkeys(rules.payment_synonyms.values())],
        "delivery_status": [rules.unknown_label, rules.returned_label],
    }


def unified_spellings(cleaned: DataFrame, labels: Mapping[str, Sequence[str]]) -> DataFrame:
    """(column_name, value, cnt, unified) for every distinct value of the columns that ``labels`` names.

    Values that are equal once folded get one spelling: the column's label
    among them, also where no row holds it, or else the most frequent one,
    on a tie the first in code-point order. A value without anything but
    white space and punctuation keeps its own. NULLs are left out.
    """
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in labels]))
    counts = cleaned.select(each.alias("_v")).where("_v.value IS NOT NULL").groupBy("_v.column_name", "_v.value").agg(F.count(F.lit(1)).alias("cnt"))
    key = folded(F.col("value"))
    label = F.coalesce(*[F.when((F.col("column_name") == c) & (key == folded(F.lit(own))), F.lit(own)) for c, all_own in labels.items() for own in all_own])
    group = Window.partitionBy("column_name", key, F.when(key == "", F.col("value"))).orderBy(F.desc("cnt"), "value")
    return counts.select("column_name", "value", "cnt", F.coalesce(label, F.first("value").over(group)).alias("unified"))


def with_unified(cleaned: DataFrame, spellings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``cleaned`` with the unified values of ``unified_spellings`` in ``columns``; only values that change are joined."""
    changes = spellings.where("value <> unified")

    def one(rows: DataFrame, column: str) -> DataFrame:
        own = changes.where(F.col("column_name") == column).select(F.col("value").alias(column), F.col("unified").alias("_unified"))
        return rows.join(own, column, "left").withColumn(column, F.coalesce("_unified", column)).drop("_unified")

    return reduce(one, columns, cleaned).select(cleaned.columns)
