"""Aggregate per-turn rows into conversations, split into parts with a bounded number of turns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import column, alias_columns, record
from paysieve.llm.columns import sanitize_text
from paysieve.operators.joins import Lookup
from paysieve.operators.ordered import POSITION_COLUMN, with_ordered_slices
from paysieve.sources.scratch import materialize

TURNS_PER_PART = 256


def collect_turns(
    df: DataFrame, key: str = "conv_id", turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Group rows of ``turn``, ``role`` and ``text`` into rows of ``key``, ``part`` and ``turns``.

    Each part holds at most ``turns_per_part`` turns, regardless of turn numbering, so a very long
    conversation is spread over many rows and tasks. Sorting by part reconstructs the conversation.
    Part numbers are not contiguous, and part boundaries may differ between runs.

    Null roles and texts become empty strings, null keys form one conversation, and null turn
    numbers sort last. Duplicate rows are kept as separate turns; ties are broken by role and
    text. Other columns are ignored, and empty input produces empty output.
    """
    single_part_df, multipart_df = collect_single_and_multipart_turns(
        df, key, turns_per_part
    )
    return single_part_df.union(multipart_df)


def collect_single_and_multipart_turns(
    df: DataFrame, key: str = "conv_id", turns_per_part: int = TURNS_PER_PART
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of ``collect_turns``, split into single-part and multipart conversations.

    Operations that need a conversation in one partition only have to shuffle the second DataFrame.
    """
    turns_df = df.select(
        alias_columns(
            # Wrap the key in a struct to make joins null-safe.
            conversation=record(key=column(key)),
            turn=F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1)),
            said=record(role=sanitize_text("role"), text=sanitize_text("text")),
        )
    )
    counts_df = turns_df.groupBy("conversation").count()
    multipart_keys = Lookup(
        counts_df.filter(F.col("count") > turns_per_part).drop("count")
    )
    short_df = multipart_keys.attach(turns_df, ["conversation"], "left_anti")
    single_part_df = _aggregate_turns(short_df, F.lit(0).cast("long"), key)
    if not multipart_keys.measured["rows"]:
        return single_part_df, single_part_df.limit(0)
    # A unique ID lets slices split duplicate rows. Materializing keeps it stable across retries.
    long_df = multipart_keys.attach(turns_df, ["conversation"], "left_semi")
    numbered_df = materialize(
        long_df.withColumn("copy", F.monotonically_increasing_id())
    )
    sliced_df = with_ordered_slices(
        numbered_df, ["conversation", "turn", "said", "copy"]
    )
    return single_part_df, _aggregate_turns(
        sliced_df, F.expr(f"{POSITION_COLUMN} div {turns_per_part}"), key
    )


def _aggregate_turns(turns_df: DataFrame, part: Column, key: str) -> DataFrame:
    turns = F.sort_array(F.collect_list(F.struct("turn", "said")))["said"]
    return turns_df.groupBy(
        F.col("conversation.key").alias(key), part.alias("part")
    ).agg(turns.alias("turns"))
