"""Queries that apply a data directory's feed to a table initialized from its clean transactions.

If ``output`` is omitted, tables are written to scratch space and kept until the application ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysieve.datasets import clean_rows, read_valid_rows
from paysieve.incremental.attributes import AttributeHistory
from paysieve.incremental.corrections import CorrectedTable
from paysieve.incremental.merge import MergedTable, backfill
from paysieve.incremental.reconcile import reconcile
from paysieve.incremental.region_risk import RegionRiskHistory
from paysieve.sources.parquet import read_feed
from paysieve.sources.scratch import new_scratch_path


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts and amounts of known, changed and new feed rows."""
    return reconcile(read_valid_rows(spark, data_dir), read_feed(spark, data_dir))


def feed_merge_clean(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the clean table and merge the feed's batches into it, skipping duplicates."""
    table = MergedTable(spark, output or new_scratch_path(spark, "merged"))
    table.create(clean_rows(spark, data_dir))
    table.merge(read_feed(spark, data_dir))
    return table.read().drop("day")


def feed_upsert_corrections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the clean table and upsert the feed's new, corrected and cancelled payments."""
    table = CorrectedTable(spark, output or new_scratch_path(spark, "corrected"))
    table.create(clean_rows(spark, data_dir))
    table.apply(read_feed(spark, data_dir))
    return table.read()


def region_risk_incremental(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a snapshot of the region risk report as of each feed batch."""
    history = RegionRiskHistory(
        spark, output or new_scratch_path(spark, "risk_history")
    )
    history.create(clean_rows(spark, data_dir))
    history.update(read_feed(spark, data_dir))
    return history.read()


def sender_attribute_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each sender's attribute history and update it from the feed."""
    history = AttributeHistory(spark, output or new_scratch_path(spark, "attributes"))
    history.create(read_valid_rows(spark, data_dir))
    history.update(read_feed(spark, data_dir))
    return history.read()
