"""Queries that read and write the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysieve.datasets import clean_rows
from paysieve.functions.utc import utc_month
from paysieve.operators.ranking import top_n
from paysieve.schema import COLUMNS
from paysieve.sources.parquet import (
    read_archive,
    read_transactions,
    read_typed,
    store,
    table_path,
)
from paysieve.sources.scratch import new_scratch_path


def archive_read_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive, stored with inferred types, and cast it to the transaction schema."""
    return read_archive(spark, data_dir)


def scan_parquet_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw transactions cast to the transaction schema; malformed amounts become null."""
    return read_typed(spark, table_path(data_dir, "transactions"))


def sink_parquet(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the clean rows to Parquet, partitioned by month."""
    clean_df = clean_rows(spark, data_dir).withColumn("month", utc_month())
    return store(
        clean_df, output or new_scratch_path(spark, "monthly"), partition_by=["month"]
    )
