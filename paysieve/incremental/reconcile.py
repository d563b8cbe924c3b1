"""Reconcile a feed against the clean table before merging it."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import record
from paysieve.functions.utc import DAY, to_micros, period_index, utc_day
from paysieve.operators.cleaning import filter_valid
from paysieve.operators.joins import filter_by_matching_keys
from paysieve.schema import COLUMNS, PAYMENT_KEY

_MAX_SKIPPED_GAPS = 32


def reconcile(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the count and total amount of distinct clean feed rows by day and ``status``.

    A row is ``known`` if it exists in ``history``, ``changed`` if ``history`` has another version
    of the payment, and ``new`` otherwise. Duplicates in ``history`` are ignored. The inputs are
    unioned and aggregated to avoid join fan-out on payments with many versions. ``history`` is
    scanned only for the feed's days, and only versions of the feed's payments are shuffled.
    """
    incoming_df = filter_valid(feed.select(COLUMNS))
    days = [
        day
        for (day,) in incoming_df.select(period_index("timestamp", DAY))
        .distinct()
        .collect()
    ]
    existing_df = filter_by_matching_keys(
        history.filter(_build_day_range_filter(days)), incoming_df, PAYMENT_KEY
    )
    combined_df = (
        incoming_df.withColumn("from_feed", F.lit(True))
        .unionByName(existing_df.withColumn("from_feed", F.lit(False)))
        .groupBy(COLUMNS)
        .agg(
            F.bool_or("from_feed").alias("arrived"),
            (~F.bool_and("from_feed")).alias("stored"),
        )
    )
    known_amount = F.when(F.col("arrived") & F.col("stored"), F.col("amount"))
    unmatched_amount = F.when(~F.col("stored"), F.col("amount"))
    unmatched_status = F.when(F.bool_or("stored"), "changed").otherwise("new")
    status_totals = F.array(
        record(
            status=F.lit("known"),
            rows=F.count(known_amount),
            amount=F.sum(known_amount),
        ),
        record(
            status=unmatched_status,
            rows=F.count(unmatched_amount),
            amount=F.sum(unmatched_amount),
        ),
    )
    return (
        combined_df.groupBy(PAYMENT_KEY)
        .agg(status_totals.alias("outcomes"))
        .select(utc_day().alias("day"), F.inline("outcomes"))
        .filter(F.col("rows") > 0)
        .groupBy("day", "status")
        .agg(F.sum("rows").alias("row_count"), F.sum("amount").alias("total_amount"))
    )


def _build_day_range_filter(days: list[int]) -> Column:
    """Build a ``timestamp`` filter covering all the day indices in ``days``.

    Uses simple ranges to allow predicate pushdown, and excludes the longest gaps between days.
    """

    def day_to_timestamp(day: int) -> Column:
        return F.timestamp_micros(F.lit(day * to_micros(DAY)))

    if not days:
        return F.lit(False)
    timestamp = F.col("timestamp")
    predicate = (timestamp >= day_to_timestamp(min(days))) & (
        timestamp < day_to_timestamp(max(days) + 1)
    )
    gaps = [
        (day + 1, next_day)
        for day, next_day in pairwise(sorted(days))
        if next_day > day + 1
    ]
    for start, end in sorted(gaps, key=lambda gap: gap[0] - gap[1])[:_MAX_SKIPPED_GAPS]:
        predicate &= (timestamp < day_to_timestamp(start)) | (
            timestamp >= day_to_timestamp(end)
        )
    return predicate
