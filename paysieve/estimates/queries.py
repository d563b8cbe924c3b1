"""Approximate queries over a data directory.

If ``output`` is omitted, summaries are written to scratch space and kept until the application ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysieve.datasets import clean_rows, read_valid_rows
from paysieve.estimates import membership, sampling, sketches
from paysieve.sources.parquet import read_feed, read_transactions, store
from paysieve.sources.scratch import new_scratch_path


def approx_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quickly profile the raw table with approximate counts of distinct values and rows."""
    return sketches.approximate_profile(read_transactions(spark, data_dir))


def approx_active_senders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a sketch per region and day, then estimate daily and 30-day active senders."""
    daily = sketches.build_daily_sender_sketches(read_valid_rows(spark, data_dir))
    return sketches.estimate_active_senders(
        store(daily, output or new_scratch_path(spark, "sender_sketches"))
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles per transaction type, for limits and alert thresholds."""
    return sketches.estimate_amount_quantiles(clean_rows(spark, data_dir))


def approx_heavy_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent receiving addresses (heavy hitters) in the raw data."""
    return sketches.find_frequent_receivers(read_transactions(spark, data_dir))


def approx_region_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate mean risk per region from a 10% sample, with a margin of error."""
    return sampling.estimate_region_risk(read_valid_rows(spark, data_dir))


def approx_feed_seen_before(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a Bloom filter of the export and use it to flag likely duplicates in the feed."""
    bloom_filter = membership.build_bloom_filter(read_transactions(spark, data_dir))
    stored_filter = store(bloom_filter, output or new_scratch_path(spark, "row_filter"))
    return membership.probe_bloom_filter(read_feed(spark, data_dir), stored_filter)


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of 20 transactions per region and anomaly label."""
    return sampling.draw_stratified_sample(clean_rows(spark, data_dir))
