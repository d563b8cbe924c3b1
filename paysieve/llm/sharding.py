"""Dealing records out to weighted shards by rendezvous hashing, with built-in functions only.

Every shard draws a lot for every key, and the key goes to the shard with the best one. A lot
depends on nothing but the key, the shard and its weight. So a new shard takes records only into
itself, and a shard that goes gives up only its own.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.functions.columns import column, alias_columns, quote_identifier, record
from paysieve.llm.columns import bind
from paysieve.operators.joins import Lookup
from paysieve.operators.ordered import ROW_NUMBER_BITS, before_here
from paysieve.sources.parquet import store
from paysieve.sources.scratch import materialize

# A number of equal shards, counted from 0, or the weight of each shard by its number.
ShardSpec = int | Mapping[int, float]


def shard_of(key: Column, shards: ShardSpec) -> Column:
    """The shard of a key; each gets keys in proportion to its weight.

    Keys are hashed as text, so widening their type moves nothing. Null is a key like any other.
    """
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError("There must be shards, each with a positive, finite weight")
    listed = F.array(
        *[
            record(shard=F.lit(shard), weight=F.lit(float(w)))
            for shard, w in weights.items()
        ]
    )

    def lot(hashed_key: Column, entry: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(hashed_key, entry["shard"]), 12) + 0.5
        ) / 2**52
        return record(lot=F.log(uniform) / entry["weight"], shard=entry["shard"])

    def winner(hashed_key: Column) -> Column:
        return F.array_max(F.transform(listed, lambda entry: lot(hashed_key, entry)))[
            "shard"
        ]

    return bind(F.xxhash64(key.cast("string")), winner)


def assign_shards(
    records: DataFrame, shards: ShardSpec, key: str = "doc_id"
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` there, gapless from 0 in a hashed order.

    Rows of one key, or of null keys, share a shard and take a slot each, in the order of a hash
    of their content. An empty table stays empty. No task numbers a whole shard or key: the rows
    are sorted in ranges, and each range is told how many rows of its shard come before it.
    Every column is shuffled once, so leave out those that are not needed.
    """
    others = [
        f"row.{quote_identifier(name)}"
        for name in records.drop("shard", "slot").columns
    ]
    order = {
        "shard": shard_of(column(key), shards),
        "key_hash": F.xxhash64(column(key).cast("string")),
        "row_hash": F.xxhash64(F.to_json(F.struct("*"))),
        # Lets ranges cut between identical rows. Being written, it is the same on a retry.
        "copy": F.monotonically_increasing_id(),
    }
    placed = materialize(
        materialize(records.select(*alias_columns(row=F.struct("*"), **order)))
        .orderBy(*order)
        .select("row", "shard", F.monotonically_increasing_id().alias("place"))
    ).withColumn("range", F.shiftright("place", ROW_NUMBER_BITS))
    earlier = F.sum("rows").over(
        before_here(Window.partitionBy("shard").orderBy("range"))
    )
    offsets = Lookup(
        placed.groupBy("shard", "range")
        .agg(*alias_columns(rows=F.count("*"), first=F.min("place")))
        .select(
            "shard",
            "range",
            (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("offset"),
        )
    )
    slot = (F.col("place") + F.col("offset")).alias("slot")
    return offsets.attach(placed, ["shard", "range"]).select(*others, "shard", slot)


def write_shards(
    records: DataFrame, path: str, shards: ShardSpec, key: str = "doc_id"
) -> DataFrame:
    """Store the rows as Parquet with one folder per ``shard``, and return the stored rows."""
    return store(
        records.withColumn("shard", shard_of(column(key), shards)), path, ["shard"]
    )
