"""Helpers for combining tables or aggregates into a single DataFrame."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame

from paysieve.functions.columns import alias_columns


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union ``tables`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def summarize(table: DataFrame, **aggregates: Column) -> DataFrame:
    """Return named aggregates of ``table`` as a single row, computed lazily in one pass."""
    return table.agg(*alias_columns(**aggregates))
