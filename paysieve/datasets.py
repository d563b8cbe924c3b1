"""Readers for the cleaned transaction datasets used by most analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysieve.operators.cleaning import clean, filter_valid
from paysieve.sources.parquet import read_transactions


def clean_rows(spark: SparkSession, data_dir: str, in_place: bool = False) -> DataFrame:
    """Return deduplicated, complete transactions with a positive amount. See ``clean``."""
    return clean(read_transactions(spark, data_dir), in_place=in_place)


def read_valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid rows without deduplicating, to avoid a shuffle when duplicates are harmless."""
    return filter_valid(read_transactions(spark, data_dir))
