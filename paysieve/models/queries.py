"""Queries that train and apply models using the clean transactions in a data directory.

If ``output`` is omitted, models are saved to scratch storage and kept until the application ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysieve.datasets import clean_rows
from paysieve.models import forecast, segments, supervised, unusual
from paysieve.models.scorecard import Scorecard
from paysieve.sources.parquet import read_feed
from paysieve.sources.scratch import new_scratch_path


def anomaly_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a classifier for flagged transactions, then score the feed with it."""
    path = output or new_scratch_path(spark, "flag_model")
    supervised.train_flag_model(clean_rows(spark, data_dir)).save(spark, path)
    return supervised.predict_flags(
        read_feed(spark, data_dir), Scorecard.load(spark, path)
    )


def risk_score_imputation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a risk score model, then predict risk scores for the feed."""
    path = output or new_scratch_path(spark, "risk_model")
    supervised.train_risk_model(clean_rows(spark, data_dir)).save(spark, path)
    return supervised.predict_risk(
        read_feed(spark, data_dir), Scorecard.load(spark, path)
    )


def sender_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster senders into five segments by spending, login behavior and risk."""
    return segments.cluster_senders(clean_rows(spark, data_dir))


def region_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's expected and actual sales for the latest 14 days."""
    return forecast.forecast_sales(clean_rows(spark, data_dir))


def unusual_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each clean transaction by how unusual it is for its sender and region."""
    return unusual.score_unusual_transactions(clean_rows(spark, data_dir))
