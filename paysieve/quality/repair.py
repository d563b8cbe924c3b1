"""Repair rows that would be dropped during cleaning or split across report groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import alias_columns, null_cells
from paysieve.operators.cleaning import filter_valid
from paysieve.operators.combining import union_by_name
from paysieve.operators.joins import Lookup, filter_by_matching_keys
from paysieve.operators.ordered import with_latest_values
from paysieve.quality.profile import LABEL_COLUMNS, spelling_variants
from paysieve.schema import COLUMNS, SENDER_ATTRIBUTES

_SENDER_COLUMN = "sending_address"


def repair(raw: DataFrame) -> DataFrame:
    """Return the clean rows after ``normalize_label_spellings`` and ``forward_fill_attributes``.

    ``filled_cells`` is the minimum number of filled nulls among the raw rows that were
    deduplicated into each output row.
    """
    filled = filter_valid(forward_fill_attributes(normalize_label_spellings(raw)))
    return filled.groupBy(COLUMNS).agg(F.min("filled_cells").alias("filled_cells"))


def normalize_label_spellings(raw: DataFrame) -> DataFrame:
    """Replace each label with its most frequent spelling."""
    variants = Lookup(spelling_variants(raw).filter("spelling <> preferred")).join_side
    normalized = raw
    for label in LABEL_COLUMNS:
        mapping = variants.filter(F.col("column_name") == label).select(
            "spelling", "preferred"
        )
        joined = normalized.join(mapping.toDF(label, "preferred"), label, "left")
        normalized = joined.withColumn(label, F.coalesce("preferred", label)).select(
            raw.columns
        )
    return normalized


def forward_fill_attributes(raw: DataFrame) -> DataFrame:
    """Fill each null attribute with the sender's latest value at or before the row's timestamp.

    Ties resolve to the smallest value. Rows without a timestamp or sender are neither filled
    nor used as a source. ``filled_cells`` counts the attributes that were null. Only rows with
    null attributes, plus one row per timestamp for each of their senders, are sorted.
    """
    rows = raw.withColumn("filled_cells", null_cells(SENDER_ATTRIBUTES))
    has_keys = null_cells([_SENDER_COLUMN, "timestamp"]) == 0
    needs_fill = has_keys & (F.col("filled_cells") > 0)
    targets = rows.filter(needs_fill)
    sources = (
        filter_by_matching_keys(rows.filter(has_keys), targets, [_SENDER_COLUMN])
        .groupBy(_SENDER_COLUMN, "timestamp")
        .agg(
            *alias_columns(
                filled_cells=F.lit(0),
                **{name: F.min(name) for name in SENDER_ATTRIBUTES},
            )
        )
    )
    is_source = F.col("filled_cells") == 0
    fill_values = {
        f"latest_{name}": F.when(is_source, F.col(name)) for name in SENDER_ATTRIBUTES
    }
    order_by = ["timestamp", "filled_cells"]
    filled = (
        with_latest_values(
            union_by_name([targets, sources]), [_SENDER_COLUMN], order_by, fill_values
        )
        .filter(~is_source)
        .withColumns(
            {name: F.coalesce(name, f"latest_{name}") for name in SENDER_ATTRIBUTES}
        )
    )
    return rows.filter(~needs_fill).union(filled.select(rows.columns))
