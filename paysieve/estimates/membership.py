"""A row-level Bloom filter stored as a table, so it need not fit in one process's memory.

This is a blocked Bloom filter: each row sets a few bits within one 64-bit word. The filter is
built with a grouped bitwise OR and probed with a join on the word index.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import row_hash
from paysieve.schema import COLUMNS

# About four bytes per row, with a false positive rate of about 0.15%.
_ROWS_PER_WORD = 3
_BITS_PER_ROW = 7


def build_bloom_filter(history: DataFrame) -> DataFrame:
    """Build a Bloom filter over ``history`` with columns ``word_no``, ``bits``, ``word_count``."""
    word_count = max(1, math.ceil(history.count() / _ROWS_PER_WORD))
    return (
        _compute_probe_masks(history, history.columns, word_count)
        .groupBy("word_no")
        .agg(F.bit_or("mask").alias("bits"))
        .withColumn("word_count", F.lit(word_count).cast("bigint"))
    )


def probe_bloom_filter(feed: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Flag messages that may be in the history as ``maybe_seen``, with no false negatives."""
    first_row = bloom_filter.select("word_count").first()
    probes = _compute_probe_masks(
        feed, COLUMNS, first_row.word_count if first_row else 1, "message_id"
    ).distinct()
    all_bits_set = F.col("bits").bitwiseAND(F.col("mask")).eqNullSafe(F.col("mask"))
    return probes.join(bloom_filter, "word_no", "left").select(
        "message_id", all_bits_set.alias("maybe_seen")
    )


def _compute_probe_masks(
    df: DataFrame, hash_cols: Sequence[str], word_count: int, *keep_cols: str
) -> DataFrame:
    hashed = df.select(
        *keep_cols,
        F.pmod(row_hash(hash_cols, seed=1), F.lit(word_count)).alias("word_no"),
        row_hash(hash_cols, seed=2).alias("choices"),
    )
    # Each 6-bit chunk of the second hash selects one bit position in the word.
    bits = [
        f"shiftleft(1L, int(shiftright(choices, {6 * n}) & 63))"
        for n in range(_BITS_PER_ROW)
    ]
    return hashed.select(*keep_cols, "word_no", F.expr(" | ".join(bits)).alias("mask"))
