"""Estimates from fixed-size sketches that are built per task and then merged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysieve.functions.columns import column, record, row_hash
from paysieve.functions.utc import utc_day

# 2**14 registers: at most 16 KiB per sketch, and a standard error of 0.8%.
_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000
# Keeps the count error below 0.05% of the total row count.
_MAX_TRACKED_ITEMS = 10_000


def approximate_profile(df: DataFrame) -> DataFrame:
    """Compute each column's exact non-null count and approximate distinct count.

    The ``*`` entry describes whole rows. Runs in a single scan without shuffling input rows.
    """
    hashes = [
        F.when(column(name).isNotNull(), F.xxhash64(column(name)))
        for name in df.columns
    ]
    # Hash in a separate projection, since expressions inside sketch aggregates do not use codegen.
    names_by_hash_col = {f"hash_{i}": name for i, name in enumerate([*df.columns, "*"])}
    hashed = df.select(*hashes, row_hash(df.columns)).toDF(*names_by_hash_col)
    entries = [
        record(
            column_name=F.lit(name),
            filled_count=F.count(hash_col),
            distinct_estimate=F.hll_sketch_estimate(
                F.hll_sketch_agg(hash_col, _REGISTER_BITS)
            ),
        )
        for hash_col, name in names_by_hash_col.items()
    ]
    return hashed.agg(F.array(*entries).alias("entries")).select(F.inline("entries"))


def build_daily_sender_sketches(transactions: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of senders per region and day. Duplicates have no effect."""
    # Hash the address first, because the sketch ignores empty strings.
    return (
        transactions.withColumn("sender", F.xxhash64("sending_address"))
        .groupBy("location_region", utc_day().alias("day"))
        .agg(F.hll_sketch_agg("sender", _REGISTER_BITS).alias("sketch"))
    )


def estimate_active_senders(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 30-day distinct senders from ``build_daily_sender_sketches``."""
    window_30d = (
        Window.partitionBy("location_region")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-29, 0)
    )
    return sketches.select(
        "location_region",
        "day",
        F.hll_sketch_estimate("sketch").alias("senders_1d"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window_30d)).alias(
            "senders_30d"
        ),
    )


def estimate_amount_quantiles(
    clean_df: DataFrame, percents: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate amount percentiles per transaction type. Each estimate is an observed amount."""
    fractions = [percent / 100 for percent in percents]
    quantiles_by_type = clean_df.groupBy("transaction_type").agg(
        F.count("*").alias("txn_count"),
        F.percentile_approx("amount", fractions, _QUANTILE_ACCURACY).alias("amounts"),
    )
    return quantiles_by_type.select("*", F.posexplode("amounts")).select(
        "transaction_type",
        F.get(F.lit(list(percents)), F.col("pos")).alias("percent"),
        "txn_count",
        F.col("col").alias("amount_estimate"),
    )


def find_frequent_receivers(raw_df: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find receivers that appear in at least ``min_share`` of rows, with estimated row counts.

    Addresses slightly below that share may also be returned. Runs in a single scan without
    shuffling by address.
    """
    # Lower the threshold by the sketch's error bound so no address at ``min_share`` is missed.
    threshold = min_share - 5 / _MAX_TRACKED_ITEMS
    if threshold * _MAX_TRACKED_ITEMS < 5:
        raise ValueError(
            f"A share of {min_share} is too small to tell from the sketch's error"
        )
    top_k = F.expr(
        f"approx_top_k(receiving_address, {int(1 / threshold) + 1}, {_MAX_TRACKED_ITEMS})"
    )
    return (
        raw_df.filter(F.col("receiving_address").isNotNull())
        .agg(top_k.alias("leaders"), F.count("*").alias("total_rows"))
        .select(
            F.inline("leaders").alias("receiving_address", "row_estimate"), "total_rows"
        )
        .filter(F.col("row_estimate") >= F.col("total_rows") * threshold)
    )
