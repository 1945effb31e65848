"""The sales cleaning plan, with every named stage exposed.

Stages, in order:

- ``deduped``: one staged row per raw id, the first loaded.
- ``typed``: typed values, the raw text, and the constraint findings.
- ``valid``: typed rows that meet the required-column and width constraints.
- ``signed``: returns repaired.
- ``reconciled``: totals recomputed where missing or off.
- ``filled``: labels filled and prices imputed, before zero rows go.
- ``cleaned``: zero rows removed, name, address and email standardised.

The order is part of the semantics: returns before the status fill (so a
return is marked 'Returned', not 'Unknown'), totals before price imputation
and before the zero-row filter. All of it is one lazy plan with one shuffle
(the dedup); every other step is a projection or filter fused into the same
codegen stages. Typing runs before the shuffle, so the exchange carries the
typed values next to the raw text and the filters after it test columns.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from saleskit.functions import columns as C
from saleskit.operators import repair
from saleskit.operators.dedup import deduplicate, raw_key
from saleskit.operators.typing import RAW, constraint_breaks, rejects, type_rows, valid_rows
from saleskit.schema import CLEANED_COLUMNS, SEQ, TEXT_COLUMNS, Rules


def stage(df: DataFrame, columns: tuple[str, ...] = TEXT_COLUMNS, seq: str = SEQ) -> DataFrame:
    """Hold the export columns as nullable text with their load position."""
    return df.select(F.col(seq).cast("long").alias(SEQ), *[F.col(c).cast("string") for c in columns])


@dataclass(frozen=True)
class Cleaning:
    """The cleaning plan over one staged frame (``_ingest_seq`` + 13 text columns).

    With ``deduplicated`` set, ``raw`` already holds the rows to clean and the
    dedup step is skipped. A given
    ``violations`` counts the survivors that break each constraint while any
    stage is computed.

    The load position may be any value that orders the rows. A struct that
    begins with the position carries further columns of the staged row
    through the plan, without a join.
    """

    raw: DataFrame
    rules: Rules = Rules()
    deduplicated: bool = False
    violations: Observation | None = None

    @cached_property
    def typed(self) -> DataFrame:
        """Survivors with typed values, raw text and constraint findings.

        Rows are typed before the dedup shuffle. Typing is a per-row
        projection, so this keeps exactly the survivors dedup would keep,
        and every later filter then tests plain columns instead of
        repeating the parsing.
        """
        rows = type_rows(self.raw, self.rules)
        if not self.deduplicated:
            rows = deduplicate(rows, [raw_key(f"{RAW}.transaction_id")])
        return rows.observe(self.violations, *constraint_breaks(self.rules)) if self.violations else rows

    @cached_property
    def deduped(self) -> DataFrame:
        """One staged row per raw id: _ingest_seq and the 13 text columns."""
        return self.typed.select(SEQ, *[F.col(f"{RAW}.{c}").alias(c) for c in TEXT_COLUMNS])

    @cached_property
    def valid(self) -> DataFrame:
        return valid_rows(self.typed)

    @cached_property
    def rejects(self) -> DataFrame:
        return rejects(self.typed, self.rules)

    @cached_property
    def signed(self) -> DataFrame:
        return repair.normalize_returns(self.valid, returned_label=self.rules.returned_label)

    @cached_property
    def reconciled(self) -> DataFrame:
        return repair.reconcile_total(self.signed, self.rules.total_tolerance)

    @cached_property
    def filled(self) -> DataFrame:
        label = self.rules.unknown_label
        filled = repair.fill_defaults(
            self.reconciled,
            {"category": label, "payment_method": label, "delivery_status": label},
        )
        return repair.impute_price(filled)

    @cached_property
    def cleaned_with_seq(self) -> DataFrame:
        """Cleaned rows with the load position of their surviving staged row."""
        kept = repair.drop_zero_rows(self.filled)
        kept = repair.trim_columns(kept, ["customer_name", "customer_address"])
        return kept.withColumn("email", C.normalize_email("email"))

    @cached_property
    def cleaned(self) -> DataFrame:
        """The 13 cleaned columns."""
        return self.cleaned_with_seq.select(*CLEANED_COLUMNS)


@dataclass(frozen=True)
class Survivors(Cleaning):
    """The cleaning plan over rows that are typed and deduplicated already, as ``typed`` gives them."""

    @cached_property
    def typed(self) -> DataFrame:
        return self.raw


def clean_sales(raw: DataFrame, rules: Rules | None = None) -> DataFrame:
    """Staged text rows to typed, deduplicated, repaired, standardised rows."""
    return Cleaning(raw, rules or Rules()).cleaned
