"""Rankings, top-N selection and exact order statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.operators.ordered import with_running_totals


def mean_by(
    table: DataFrame, key: str = "location_region", value: str = "risk_score"
) -> DataFrame:
    """Compute the unweighted mean of ``value`` per ``key`` as ``avg_<value>``, ignoring nulls."""
    return table.groupBy(key).agg(F.avg(value).alias(f"avg_{value}"))


def sort_by_metric_desc(table: DataFrame, metric: str, key: str) -> DataFrame:
    """Sort by ``metric`` descending with nulls last, breaking ties by ``key``."""
    return table.orderBy(F.desc_nulls_last(metric), key)


def rank_by_mean(
    table: DataFrame, key: str = "location_region", value: str = "risk_score"
) -> DataFrame:
    """Return the result of ``mean_by`` sorted by descending mean."""
    return sort_by_metric_desc(mean_by(table, key, value), f"avg_{value}", key)


def rows_at_max(table: DataFrame, value: Column) -> DataFrame:
    """Return the rows where ``value`` equals its global maximum."""
    return table.filter(value == table.agg(F.max(value)).scalar())


def top_n(table: DataFrame, n: int, order_by: Sequence[Column | str]) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``. Spark uses per-task heaps, not a full sort."""
    return table.orderBy(*order_by).limit(n)


def top_n_with_position(
    table: DataFrame, n: int, order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the result of ``top_n`` with a 1-based ``position`` column."""
    position = F.row_number().over(Window.orderBy(*order_by))
    return top_n(table, n, order_by).withColumn("position", position)


def top_n_per_group(
    table: DataFrame, keys: Sequence[str], n: int, order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first ``n`` rows of each group with a 1-based ``position`` column.

    Spark also applies the row-number limit before the shuffle, so each task shuffles at most
    ``n`` rows per group, regardless of group size.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return table.withColumn("position", position).filter(F.col("position") <= n)


def ranked_values(
    table: DataFrame, keys: Sequence[str], value: str, *aggs: Column
) -> DataFrame:
    """Return each group's distinct values with cumulative row counts, for ``value_at_rank``.

    ``overall_rows`` is the group size. Unlike Spark's exact percentile, which collects a
    group's values in one task's memory, this stays distributed for groups of any size.
    """
    histogram = table.groupBy(*keys, value).agg(F.count("*").alias("rows"), *aggs)
    return with_running_totals(histogram, keys, [value], ["rows"])


def value_at_rank(value: str, rank: Column) -> Column:
    """Aggregate ``ranked_values`` output to the group's value at the 1-based ``rank``."""
    return F.min(F.when(F.col("running_rows") >= rank, F.col(value)))


def interpolated_percentile(value: str, quantile: float) -> Column:
    """Aggregate ``ranked_values`` output to an exact percentile, using linear interpolation."""
    position = (F.col("overall_rows") - 1) * quantile
    lower = value_at_rank(value, F.floor(position) + 1)
    upper = value_at_rank(value, F.ceil(position) + 1)
    weight = F.max(position - F.floor(position))
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - weight) + upper * weight
    )
