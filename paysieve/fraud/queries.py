"""Fraud detection queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysieve.datasets import clean_rows, read_valid_rows
from paysieve.fraud import outliers, rules, timing


def repeated_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments repeated within a minute, which exact deduplication does not catch."""
    return timing.repeated_payments(read_valid_rows(spark, data_dir))


def sender_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each sender's busiest one-hour window."""
    return timing.sender_velocity(clean_rows(spark, data_dir))


def region_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find senders that change region within an hour."""
    return timing.region_hops(read_valid_rows(spark, data_dir))


def pass_through_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments sent within an hour of receiving funds, with the matching incoming payment."""
    return timing.pass_through_payments(clean_rows(spark, data_dir))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions with an unusually high amount for their region and type."""
    return outliers.amount_outliers(read_valid_rows(spark, data_dir))


def flagged_attribute_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent attribute combinations and their lift for the flagged label."""
    return rules.flagged_attribute_rules(clean_rows(spark, data_dir))
