"""Individual steps of the core jobs, runnable on a data directory to inspect their output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.datasets import clean_rows, read_valid_rows
from paysieve.functions.payments import is_type
from paysieve.functions.utc import utc_day
from paysieve.operators import cleaning, ranking
from paysieve.operators.combining import summarize
from paysieve.schema import COLUMNS, SALE
from paysieve.sources.parquet import read_transactions


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw rows that contain a null or NaN."""
    return cleaning.drop_incomplete(read_transactions(spark, data_dir))


def filter_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows with a positive numeric amount."""
    return cleaning.keep_positive(read_transactions(spark, data_dir))


def filter_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows whose amount parses as a number."""
    return cleaning.keep_numeric(read_transactions(spark, data_dir))


def filter_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows with a negative numeric amount."""
    return cleaning.keep_negative(read_transactions(spark, data_dir))


def dedupe_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicates from the raw rows."""
    return read_transactions(spark, data_dir).distinct()


def filter_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean sale transactions."""
    return clean_rows(spark, data_dir).filter(is_type(SALE))


def max_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest timestamp among the clean rows."""
    return summarize(read_valid_rows(spark, data_dir), max_timestamp=F.max("timestamp"))


def rows_at_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean rows with the latest timestamp."""
    return ranking.rows_at_max(
        read_valid_rows(spark, data_dir), F.col("timestamp")
    ).distinct()


def avg_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean risk score of the clean rows per region, unsorted."""
    return ranking.mean_by(clean_rows(spark, data_dir))


def sort_by_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort regions by descending mean risk score without writing the result."""
    return ranking.rank_by_mean(clean_rows(spark, data_dir))


def cast_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw amount with its parsed numeric value."""
    raw = read_transactions(spark, data_dir)
    return raw.select("amount", cleaning.amount_value(raw).alias("amount_value"))


def cast_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw timestamp with its UTC date."""
    return read_transactions(spark, data_dir).select(
        "timestamp", utc_day().alias("data")
    )


def null_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a null indicator per column for each raw row."""
    flags = [F.isnull(name).alias(f"{name}_is_null") for name in COLUMNS]
    return read_transactions(spark, data_dir).select(flags)
