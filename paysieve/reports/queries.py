"""Run reports on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysieve.datasets import clean_rows, read_valid_rows
from paysieve.operators.cleaning import clean, filter_valid
from paysieve.reports import addresses, risk
from paysieve.sources.parquet import read_archive


def risk_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean risk and volume by region, transaction type and age group, with subtotals."""
    return risk.risk_cube(clean_rows(spark, data_dir))


def region_risk_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's daily mean risk and seven-day rolling mean."""
    return risk.rolling_risk(clean_rows(spark, data_dir))


def region_risk_monthly_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by monthly mean risk across the archive and the current export."""
    combined = filter_valid(read_archive(spark, data_dir)).unionByName(
        read_valid_rows(spark, data_dir)
    )
    return risk.monthly_rank(combined.distinct())


def risk_percentiles_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's exact risk percentiles and amount-weighted mean risk."""
    return risk.risk_percentiles(clean_rows(spark, data_dir))


def risk_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each region's monthly risk score drift against the archive."""
    return risk.risk_drift(
        clean_rows(spark, data_dir), clean(read_archive(spark, data_dir))
    )


def anomaly_share_by_risk_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate anomaly labels and risk bands per region to check whether they agree."""
    return risk.anomaly_share_by_risk_band(clean_rows(spark, data_dir))


def address_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each address's daily inflow, outflow and running balance."""
    return addresses.daily_balance(clean_rows(spark, data_dir))


def address_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each address's activity, counterparties, risk and most frequent region."""
    return addresses.address_profile(clean_rows(spark, data_dir))
