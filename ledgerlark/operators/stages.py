"""The three table-to-table stages of the sales job: clean, validate, model.

Each stage is a ``DataFrame -> DataFrame`` transformation built from the
operators in this package; the jobs in ``ledgerlark.plans`` read inputs and
write the results.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlark import sales
from ledgerlark.operators import rules
from ledgerlark.operators.duplicates import flag_duplicate_keys, with_order_key
from ledgerlark.operators.impute import REPAIRS, blank_invalid, fill_many_with_medians
from ledgerlark.operators.kpis import Star
from ledgerlark.operators.numbering import sequential_ids
from ledgerlark.operators.reconcile import reconcile_revenue
from ledgerlark.operators.standardize import flag_defects, typed_sales
from ledgerlark.operators.star import calendar_dimension, dim_channel, dim_product, dim_region, fact_sales
from ledgerlark.session import materialize


def _typed(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Standardized, typed and flagged rows with invalid values blanked, and the columns ``keep`` as they are.

    Text work runs on the scan's partitions, before any shuffle: after one,
    adaptive execution may merge small partitions into a few tasks.
    """
    keyed = with_order_key(raw.select(*sales.LINEAGE, *sales.RAW_FIELDS, *keep))
    return blank_invalid(flag_defects(typed_sales(keyed)))


def _repaired(base: DataFrame, store: Callable[[DataFrame, str], DataFrame] | None) -> DataFrame:
    """Median repairs of units, prices and discounts, then the recomputed revenue."""
    return reconcile_revenue(fill_many_with_medians(base, REPAIRS, store=store))


def clean(raw: DataFrame, materialize_base: bool = True, keep: Sequence[str] = (),
          once: bool = False) -> DataFrame:
    """Raw sale rows -> the 24-column cleaned table.

    In order: number rows in input order (Sales_ID), standardize text, type
    measures and dates, flag defects, blank invalid values, repair units,
    prices and discounts with medians, and reconcile revenue.

    The typed, flagged rows feed six medians and the final projection, so
    with ``materialize_base`` they are stored once (in the session's shared
    folder) instead of being recomputed for each.  Columns of ``raw`` named in
    ``keep`` are added to the result.  With ``once`` a line delivered twice counts once.
    """
    base = sequential_ids(_typed(raw, keep), "Sales_ID", once=once)
    if materialize_base:
        base = materialize(base, "clean-base")
    repaired = _repaired(base, materialize if materialize_base else None)
    return repaired.select(*sales.CLEANED_COLUMNS, *sales.LINEAGE, "order_key", *keep)


def flag_repeats(cleaned: DataFrame) -> DataFrame:
    """Add Duplicate_Order_ID to repaired rows, unless they have it: the order number is used on another row too."""
    if "Duplicate_Order_ID" in cleaned.columns:
        return cleaned
    # Order numbers that are no numbers have no typed Order_ID, only a key.
    key = "order_key" if "order_key" in cleaned.columns else "Order_ID"
    return flag_duplicate_keys(cleaned, key).drop("order_rows")


def with_status(cleaned: DataFrame) -> DataFrame:
    """Add reasons, notes, the repeat and mismatch flags and Record_Status to repaired rows.

    An order number used on more than one row warns every such row; the flag
    is counted before rows are split, so no copy of a repeated order is valid.
    """
    with_mismatch = flag_repeats(cleaned).withColumn(
        "Revenue_Mismatch",
        F.coalesce(F.abs(F.col("Revenue_Difference")) > 0.01, F.lit(False)))
    return (with_mismatch
            .withColumns({"rejection_reason": rules.rejection_reason(),
                          "warning_reason": rules.warning_reason(),
                          "audit_note": rules.audit_note()})
            .withColumn("Record_Status", rules.record_status()))


def validate(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows -> 30 columns with reasons, notes, flags and Record_Status."""
    keep = [c for c in sales.LINEAGE if c in cleaned.columns]
    return with_status(cleaned).select(*sales.CLEANED_COLUMNS, *sales.VALIDATION_COLUMNS, *keep)


def valid_sales(raw: DataFrame) -> DataFrame:
    """The repaired rows that a star built from ``raw`` would hold, without a Sales_ID.

    For reports that need revenue and repair flags but no keys: the rows are
    not numbered, which saves ordering the whole input.
    """
    base = materialize(_typed(raw), "typed")
    repaired = materialize(_repaired(base, materialize), "repaired")
    return with_status(repaired).where(F.col("Record_Status") == sales.VALID)


@dataclass(frozen=True)
class ModelTables:
    """The star tables built from validated rows."""

    product: DataFrame
    region: DataFrame
    channel: DataFrame
    date: DataFrame
    fact: DataFrame

    def star(self) -> Star:
        return Star(fact=self.fact, product=self.product, region=self.region,
                    channel=self.channel, date=self.date)


def model(validated: DataFrame, store: Callable[[DataFrame, str], DataFrame] | None = None) -> ModelTables:
    """Valid rows only -> product, region, channel and date dimensions and facts.

    Dimension keys follow the first Sales_ID of each value.  Pass
    materialized valid rows (a written table): five tables read them.
    ``store`` (a write and read back) is applied to each dimension before the
    fact lookups use it, so the valid rows are scanned once per dimension
    and the lookups see stored, sized tables the planner can broadcast.
    """
    store = store or (lambda frame, _name: frame)
    valid = validated.where(F.col("Record_Status") == sales.VALID)
    products = store(dim_product(valid), "dim_product")
    regions = store(dim_region(valid), "dim_region")
    channels = store(dim_channel(valid), "dim_channel")
    dates = store(calendar_dimension(valid), "dim_date")
    facts = fact_sales(valid, products, regions, channels, dates)
    return ModelTables(product=products, region=regions, channel=channels, date=dates, fact=facts)
