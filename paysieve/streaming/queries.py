"""Entry points that run each streaming job over all available feed data in a data directory.

Rerunning a job with the same ``output`` resumes it and processes only new feed files. If
``output`` is omitted, the job writes to a temporary directory that lasts until the application
ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysieve.datasets import clean_rows
from paysieve.sources.parquet import table_path
from paysieve.sources.scratch import new_scratch_path
from paysieve.streaming.intake import QualityMonitor
from paysieve.streaming.job import feed_stream
from paysieve.streaming.risk import AmountAlerts, HourlyRegionRisk, SenderSessions
from paysieve.streaming.sales import (
    LatestSalePerReceiver,
    LatestTopSales,
    RefundMatcher,
)


def stream_quality_by_batch(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute data quality metrics per feed batch, detecting duplicates across batches."""
    job = QualityMonitor(spark, output or new_scratch_path(spark, "quality_monitor"))
    return job.catch_up(_read_feed_stream(spark, data_dir))


def stream_region_risk_hourly(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the hourly mean risk score per region, excluding messages over a day late."""
    job = HourlyRegionRisk(spark, output or new_scratch_path(spark, "hourly_risk"))
    return job.catch_up(_read_feed_stream(spark, data_dir))


def stream_latest_top_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the three largest sales at the feed's latest timestamp."""
    job = LatestTopSales(spark, output or new_scratch_path(spark, "top_sales"))
    return job.catch_up(_read_feed_stream(spark, data_dir))


def stream_latest_sale_per_receiver(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the latest sale for each receiving address."""
    job = LatestSalePerReceiver(
        spark, output or new_scratch_path(spark, "latest_sales")
    )
    return job.catch_up(_read_feed_stream(spark, data_dir))


def stream_sender_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each sender's sessions with their totals and maximum risk score."""
    job = SenderSessions(spark, output or new_scratch_path(spark, "sessions"))
    return job.catch_up(_read_feed_stream(spark, data_dir))


def stream_amount_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return streamed payments that exceed their sender's maximum in the historical export."""
    job = AmountAlerts(
        spark, output or new_scratch_path(spark, "alerts"), clean_rows(spark, data_dir)
    )
    return job.catch_up(_read_feed_stream(spark, data_dir))


def stream_refund_match(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match refunds to the sales they reverse, keeping unmatched refunds."""
    job = RefundMatcher(spark, output or new_scratch_path(spark, "refunds"))
    return job.catch_up(_read_feed_stream(spark, data_dir))


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    # A file stream source cannot be a single file. The braces turn the path into a glob, which
    # matches the table whether it is a file or a directory.
    return feed_stream(spark, table_path(data_dir, "{txn_feed}"))
