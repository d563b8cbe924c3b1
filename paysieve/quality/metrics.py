"""Quality metrics: null, duplicate, invalid and valid counts for tables with an amount column."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.functions.columns import alias_columns, null_cells
from paysieve.functions.utc import utc_day
from paysieve.operators.cleaning import amount_value, count_occurrences
from paysieve.schema import COLUMNS

Mode = Literal["row_exact", "as_written"]

COUNTS = [
    "total_records",
    "null_counts",
    "duplicate_count",
    "invalid_count",
    "valid_records",
]
METRICS = [*COUNTS, "conformity_percentage"]

_COPIES_COLUMN = "_copies"


def is_invalid(table: DataFrame, amount: str = "amount") -> Column:
    """Check whether the amount is non-null but negative, NaN or non-numeric. Zero is valid."""
    parsed_amount = F.nanvl(amount_value(table, amount), F.lit(-1.0))
    return F.coalesce(parsed_amount < 0, null_cells([amount]) == 0)


def conformity_percentage(
    valid: Column | str = "valid_records", total: Column | str = "total_records"
) -> Column:
    """Return the unrounded percentage of valid records, or null if the total is zero."""
    return F.try_divide(valid, total) * 100


def quality_report(
    table: DataFrame,
    amount: str = "amount",
    mode: Mode = "row_exact",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the six ``METRICS`` on unmodified values, as one row overall or per ``by`` group.

    ``total_records`` counts rows, ``null_counts`` null cells and ``duplicate_count`` each
    row's occurrences after the first. The remaining metrics depend on ``mode``:

    * ``row_exact``: ``invalid_count`` counts rows with an invalid amount, and
      ``valid_records`` counts distinct rows with no nulls and a valid amount.
    * ``as_written``: the legacy formula, kept for comparison with metrics from earlier runs.
      It counts every numeric amount as invalid and negative ones twice, and subtracts all
      three counts from the total, so its percentage is usually negative.

    Requires one scan and one large shuffle: identical rows are grouped, and each metric is a
    sum weighted by the occurrence count.
    """
    return quality_report_from_counts(
        count_occurrences(table, _COPIES_COLUMN), _COPIES_COLUMN, amount, mode, by
    )


def quality_report_from_counts(
    table: DataFrame,
    count_col: str = "copies",
    amount: str = "amount",
    mode: Mode = "row_exact",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``quality_report`` from distinct rows with occurrence counts in ``count_col``."""
    if mode not in get_args(Mode):
        raise ValueError(f"mode must be one of {get_args(Mode)}, not {mode!r}")
    copies = F.col(count_col)
    nulls = null_cells(name for name in table.columns if name not in [*by, count_col])
    total = _sum_or_zero(copies)
    null_count = _sum_or_zero(copies * nulls)
    duplicates = _sum_or_zero(copies - 1)
    if mode == "row_exact":
        has_invalid_amount = is_invalid(table, amount)
        invalid = _sum_or_zero(F.when(has_invalid_amount, copies))
        valid = F.count_if((nulls == 0) & ~has_invalid_amount)
    else:
        parsed_amount = amount_value(table, amount)
        invalid = _sum_or_zero(copies * ((parsed_amount < 0).cast("int") + 1))
        valid = total - null_count - duplicates - invalid
    values = [
        total,
        null_count,
        duplicates,
        invalid,
        valid,
        conformity_percentage(valid, total),
    ]
    return table.groupBy(*by).agg(*alias_columns(**dict(zip(METRICS, values))))


def quality_by_delivery(feed: DataFrame) -> DataFrame:
    """Compute quality metrics independently for each ``batch_no`` in a feed."""
    return quality_report(feed.select("batch_no", *COLUMNS), by=["batch_no"])


def quality_by_day(raw: DataFrame) -> DataFrame:
    """Compute daily quality metrics and conformity over the preceding seven calendar days.

    Rows without a timestamp are grouped under a null day, which has no prior-week value.
    """
    daily = quality_report(raw.withColumn("day", utc_day()), by=["day"])
    # An unpartitioned window is safe here: it holds only one row per calendar day.
    prior_week = Window.orderBy(F.unix_date("day")).rangeBetween(-7, -1)
    prior_pct = conformity_percentage(
        F.sum("valid_records").over(prior_week), F.sum("total_records").over(prior_week)
    )
    return daily.withColumn(
        "prior_week_percentage", F.when(F.col("day").isNotNull(), prior_pct)
    )


def _sum_or_zero(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))
