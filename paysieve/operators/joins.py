"""Joins between per-key lookup tables and large, possibly skewed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import column, estimate_decoded_bytes, row_hash
from paysieve.sources.scratch import materialize_with_metrics

BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 32 * 1024 * 1024
HOT_KEY_ROWS = 1_000_000


class Lookup:
    """A lookup table, materialized so that its size is known before a join.

    A small lookup is broadcast, so the large side is not shuffled. Otherwise, both sides feed
    the join directly from a shuffle, the plan shape that adaptive query execution (AQE) needs
    to split a hot key across tasks; it cannot do so with an aggregate in between.

    ``measured`` holds the row count (``rows``), the decoded size that determines broadcast
    cost (``bytes``), and any additional ``aggregates``.
    """

    def __init__(self, lookup_df: DataFrame, **aggregates: Column):
        row_bytes = sum(
            estimate_decoded_bytes(column(f.name), f.dataType) for f in lookup_df.schema
        )
        self.table, self.measured = materialize_with_metrics(
            lookup_df,
            rows=F.count("*"),
            bytes=F.coalesce(F.sum(row_bytes), F.lit(0)),
            **aggregates,
        )
        self.is_small = (
            self.measured["rows"] <= BROADCAST_MAX_ROWS
            and self.measured["bytes"] <= BROADCAST_MAX_BYTES
        )

    @property
    def join_side(self) -> DataFrame:
        """The lookup table, with a broadcast hint if it is small enough."""
        return F.broadcast(self.table) if self.is_small else self.table

    def attach(
        self, rows: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` to the lookup table."""
        return rows.join(self.join_side, list(on), how)

    def attach_to_stored(
        self, rows: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join like ``attach``, but handle skew without relying on AQE. ``rows`` should be cheap
        to rescan, and ``how`` must be an inner join or any kind of left join.

        If the lookup is too large to broadcast, keys with over ``HOT_KEY_ROWS`` rows get a
        separate, much smaller lookup, so their rows are joined without a shuffle.
        """
        if self.is_small:
            return self.attach(rows, on, how)
        key_hash = F.xxhash64(*map(column, on))
        key_counts = rows.groupBy(key_hash.alias("hot_key_hash")).count()
        hot_keys = Lookup(
            key_counts.filter(F.col("count") > HOT_KEY_ROWS).drop("count")
        )
        if not hot_keys.measured["rows"]:
            return self.attach(rows, on, how)
        is_hot = key_hash == F.col("hot_key_hash")
        # Cast the join keys first: equal values only hash the same if their types match.
        left_schema = rows.schema.toNullable()
        lookup_key_hash = F.xxhash64(
            *[column(key).try_cast(left_schema[key].dataType) for key in on]
        )
        hot_lookup_df = self.table.join(
            hot_keys.join_side, lookup_key_hash == F.col("hot_key_hash"), "left_semi"
        )
        hot_joined_df = Lookup(hot_lookup_df).attach(
            rows.join(hot_keys.join_side, is_hot, "left_semi"), on, how
        )
        return hot_joined_df.union(
            self.attach(rows.join(hot_keys.join_side, is_hot, "left_anti"), on, how)
        )


def join_skewed(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join an aggregated ``lookup_df`` to ``rows`` when a ``Lookup`` is not worth materializing.

    The rebalance hint gives the join its own shuffle on both sides, so AQE can split a hot key
    in ``rows``, or broadcast ``lookup_df`` if it turns out to be small at runtime.
    """
    return rows.join(lookup_df.hint("rebalance"), list(on), how)


def filter_by_matching_keys(
    existing_df: DataFrame, incoming_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Keep the rows of ``existing_df`` whose ``on`` keys appear in ``incoming_df`` (null-safe).

    A small incoming batch filters a large table at the scan, so only matching rows are shuffled.
    Keys are compared by hash, so a collision may include an extra key, always with all its rows.
    """
    if not existing_df.inputFiles():
        return existing_df
    incoming_keys = Lookup(
        incoming_df.select(row_hash(on).alias("key_hash")).distinct()
    )
    return existing_df.join(
        incoming_keys.join_side, row_hash(on) == F.col("key_hash"), "left_semi"
    )
