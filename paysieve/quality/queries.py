"""Run data quality checks on a data directory.

If ``output`` is omitted, tables are written to scratch storage and kept until the application ends.
If ``database`` is omitted, the quality log uses an in-memory database, which needs a local session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.datasets import read_valid_rows
from paysieve.functions.columns import null_cells
from paysieve.operators.combining import summarize, union_by_name
from paysieve.quality import csv_checks, metrics, profile, rejects, repair
from paysieve.schema import COLUMNS
from paysieve.sources.parquet import read_feed, read_table, read_transactions, store
from paysieve.sources.scratch import new_scratch_path

# Additional tables to check, mapped to their amount columns.
AMOUNT_COLUMNS = {
    "txn_archive": "amount",
    "events": "value",
    "orders": "o_totalprice",
    "lineitem": "l_extendedprice",
}


def quality_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write quality metrics for the raw transactions, counting each row once."""
    report = metrics.quality_report(read_transactions(spark, data_dir))
    return store(report, output or new_scratch_path(spark, "quality"))


def quality_report_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics with the legacy formula, for comparison with earlier runs."""
    return metrics.quality_report(read_transactions(spark, data_dir), mode="as_written")


def quality_report_any_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for four tables with different schemas."""
    return union_by_name(
        metrics.quality_report(
            read_table(spark, data_dir, name, [amount_col]), amount_col
        ).select(F.lit(name).alias("table_name"), "*")
        for name, amount_col in AMOUNT_COLUMNS.items()
    )


def quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily quality metrics with the prior week to detect bad batches."""
    return metrics.quality_by_day(read_transactions(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls in each column of the raw transactions."""
    return profile.null_profile(read_transactions(spark, data_dir))


def null_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and flagged rows for each combination of null columns."""
    return profile.null_patterns(read_transactions(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column's distinct count, most common value, range and maximum length."""
    return profile.column_profile(read_transactions(spark, data_dir))


def label_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels that split report groups by differing only in case, spacing or Unicode form."""
    return profile.spelling_variants(read_transactions(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows that occur more than once."""
    return rejects.duplicate_rows(read_transactions(spark, data_dir))


def invalid_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize raw amounts that are negative, zero or non-numeric."""
    return rejects.invalid_amounts(read_transactions(spark, data_dir))


def rejected_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every row dropped during cleaning, with its rejection reason."""
    rejected = rejects.rejected_rows(read_transactions(spark, data_dir))
    return store(rejected, output or new_scratch_path(spark, "rejected"))


def cleaning_bias_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's row count and mean risk before and after cleaning."""
    return rejects.cleaning_bias(read_transactions(spark, data_dir))


def conflicting_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments that still have multiple versions after cleaning."""
    return rejects.conflicting_records(read_valid_rows(spark, data_dir))


def metrics_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three quality metrics that need a scan but no shuffle, as a quick check."""
    raw = read_transactions(spark, data_dir)
    return summarize(
        raw,
        total_records=F.count("*"),
        null_counts=F.coalesce(F.sum(null_cells(COLUMNS)), F.lit(0)),
        invalid_count=F.count_if(metrics.is_invalid(raw)),
    )


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows."""
    return metrics_record(spark, data_dir).select("total_records")


def count_null_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null cells in the raw rows."""
    return metrics_record(spark, data_dir).select("null_counts")


def count_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows with an invalid amount."""
    return metrics_record(spark, data_dir).select("invalid_count")


def count_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate raw rows, excluding the first occurrence of each."""
    return metrics.quality_report(read_transactions(spark, data_dir)).select(
        "duplicate_count"
    )


def count_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct raw rows with no nulls and a valid amount."""
    return metrics.quality_report(read_transactions(spark, data_dir)).select(
        "valid_records"
    )


def conformity_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of raw rows that are valid."""
    raw = read_transactions(spark, data_dir)
    return metrics.quality_report(raw).select("conformity_percentage")


def repair_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the clean rows after normalizing labels and forward-filling sender attributes."""
    repaired = repair.repair(read_transactions(spark, data_dir))
    return store(repaired, output or new_scratch_path(spark, "repaired"))
