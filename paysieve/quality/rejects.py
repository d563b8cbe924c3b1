"""Audits of the cleaning step: rejected rows, rejection reasons and remaining conflicts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.functions.columns import is_complete
from paysieve.operators.cleaning import amount_value, count_occurrences, is_positive
from paysieve.operators.joins import Lookup
from paysieve.schema import PAYMENT_DETAILS, PAYMENT_KEY
from paysieve.sources.scratch import materialize

_COPIES_PER_CHUNK = 10_000


def duplicate_rows(raw: DataFrame) -> DataFrame:
    """Return exact duplicates among the raw rows, with their occurrence count in ``copies``."""
    return count_occurrences(raw).filter(F.col("copies") > 1)


def invalid_amounts(raw: DataFrame) -> DataFrame:
    """List each non-numeric or non-positive amount with its problem, row count and time range."""
    parsed_amount = amount_value(raw)
    problem = (
        F.when(parsed_amount.isNull(), "not_numeric")
        .when(F.isnan(parsed_amount), "nan")
        .when(parsed_amount < 0, "negative")
        .otherwise("zero")
    )
    return (
        raw.filter(
            F.col("amount").isNotNull()
            & ~F.coalesce(is_positive(parsed_amount), F.lit(False))
        )
        .groupBy("amount", problem.alias("problem"))
        .agg(
            F.count("*").alias("row_count"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Return every raw row dropped during cleaning, unchanged, with the first matching ``reason``.

    The reasons are ``missing_value``, ``not_numeric``, ``not_positive`` and ``duplicate``.
    Among rows that differ at most in amount formatting, one row with the lexicographically
    smallest amount is retained. The rejected and clean row counts add up to the raw row count.
    """
    parsed_amount = amount_value(raw)
    other_fields = [field for field in raw.schema if field.name != "amount"]
    reason = (
        F.when(~is_complete(other_fields) | F.col("amount").isNull(), "missing_value")
        .when(parsed_amount.isNull() | F.isnan(parsed_amount), "not_numeric")
        .when(parsed_amount <= 0, "not_positive")
    )
    dedup_keys = [*[field.name for field in other_fields], parsed_amount]
    is_invalid = "reason IS NOT NULL"
    candidates = materialize(
        _find_duplicate_candidates(
            raw.withColumn("reason", reason), dedup_keys, is_invalid
        )
    )
    invalid_rows = candidates.filter(is_invalid)

    # Exact duplicates are aggregated first, so each window partition has one row per amount format.
    dedup_window = Window.partitionBy(dedup_keys).orderBy("amount")
    retained_count = (F.row_number().over(dedup_window) == 1).cast("int")
    row_counts = count_occurrences(candidates.filter("reason IS NULL").drop("reason"))
    duplicates = row_counts.withColumn("copies", F.col("copies") - retained_count)
    return invalid_rows.unionByName(
        _replicate_rows(duplicates, "copies").withColumn("reason", F.lit("duplicate"))
    )


def cleaning_bias(raw: DataFrame) -> DataFrame:
    """Compare each region's row count and mean risk before and after cleaning, in one scan."""
    typed = raw.withColumn("amount", amount_value(raw))
    is_valid = is_complete(typed.schema) & (F.col("amount") > 0)
    risk = F.col("risk_score")
    copies = F.col("copies")
    weight = F.when(risk.isNotNull() & ~F.isnan(risk), copies)
    return (
        count_occurrences(typed)
        .groupBy("location_region")
        .agg(
            F.sum(copies).alias("raw_rows"),
            F.count_if(is_valid).alias("clean_rows"),
            (F.sum(risk * weight) / F.sum(weight)).alias("raw_avg_risk"),
            F.avg(F.when(is_valid, risk)).alias("clean_avg_risk"),
        )
    )


def conflicting_records(transactions: DataFrame) -> DataFrame:
    """Find payments with multiple ``versions`` and list the columns that differ.

    Exact duplicates in the input count as a single version.
    """
    differing_columns = [
        F.when(F.min(name) != F.max(name), name) for name in PAYMENT_DETAILS
    ]
    return (
        _find_duplicate_candidates(transactions, PAYMENT_KEY)
        .distinct()
        .groupBy(PAYMENT_KEY)
        .agg(
            F.count("*").alias("versions"),
            F.array_compact(F.array(*differing_columns)).alias("differing_columns"),
        )
        .filter(F.col("versions") > 1)
    )


def _find_duplicate_candidates(
    table: DataFrame, keys: Sequence[Column | str], include_condition: str = "false"
) -> DataFrame:
    """Return rows that share a hash of ``keys`` with another row or match ``include_condition``.

    Counting hashes is cheap and limits the exact comparison to a small subset of the table.
    """
    hashed = table.withColumn("digest", F.xxhash64(*keys))
    duplicate_hashes = Lookup(
        hashed.groupBy("digest").count().filter(F.col("count") > 1)
    )
    joined = duplicate_hashes.attach(hashed, ["digest"], "left")
    return joined.filter(f"count IS NOT NULL OR {include_condition}").select(
        table.columns
    )


def _replicate_rows(table: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, in chunks distributed evenly across tasks."""
    chunk_starts = F.sequence(F.lit(0), F.col(count_col) - 1, F.lit(_COPIES_PER_CHUNK))
    chunk_size = F.least(F.col(count_col) - F.col("start"), F.lit(_COPIES_PER_CHUNK))
    return (
        table.filter(F.col(count_col) > 0)
        .withColumn("start", F.explode(chunk_starts))
        # Use an explicit partition count, or AQE would coalesce these small rows into one task.
        .repartition(table.sparkSession.sparkContext.defaultParallelism)
        .withColumn("copy", F.explode(F.sequence(F.lit(1), chunk_size)))
        .drop(count_col, "start", "copy")
    )
