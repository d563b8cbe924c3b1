"""Exact nearest neighbour search on binary codes with multi-index hashing (Norouzi et al., 2012).

Codes are split into ``m`` segments, each with its own hash table. A code that no probe has returned
differs from the query, in every segment, by more bits than that segment's search radius. The radii
grow one segment at a time, and the search stops once the k-th distance is below this lower bound.

Codes and queries are hash-partitioned into blocks of bounded size. Each task indexes one block of
codes and searches it for one block of queries, and only each query's top candidates are shuffled.
"""

from __future__ import annotations

import math
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paysieve.functions.columns import column, alias_columns
from paysieve.sources.scratch import materialize_with_metrics

WORD_BITS = 64

_MIN_CODES_PER_BLOCK = 8192


def sign_code(vector: Column) -> Column:
    """Binarize a vector into an array of longs, with a bit set for each positive component.

    Null and NaN components give a zero bit. A null or empty vector has a null code.
    """

    def shift_in(bits: Column, component: Column) -> Column:
        is_set = (component > 0) & ~F.isnan(component)
        return F.shiftleft(bits, 1).bitwiseOR(F.when(is_set, 1).otherwise(0))

    def pack_word(start: Column) -> Column:
        components = F.reverse(F.slice(vector, start, WORD_BITS))
        return F.aggregate(components, F.lit(0).cast("long"), shift_in)

    starts = F.sequence(F.lit(1), F.size(vector), F.lit(WORD_BITS))
    return F.when(F.size(vector) > 0, F.transform(starts, pack_word))


def nearest_codes(
    items: DataFrame,
    queries: DataFrame,
    k: int = 10,
    key: str = "vec_id",
    code: str = "code",
    exclude_self: bool = True,
    codes_per_block: int = 1_000_000,
    queries_per_block: int = 50_000,
) -> DataFrame:
    """Find each query's ``k`` nearest items by Hamming distance, breaking ties by the smaller
    key. Returns ``query_id``, a one-based ``rank``, ``neighbor_id`` and ``distance``.

    Both inputs need a ``key`` and a ``code`` (an array of longs); shorter codes are zero-padded.
    Other columns are ignored, as are rows with a null key or code. Rows are deduplicated by key,
    keeping the smallest code. With ``exclude_self``, a query never matches the item with the same
    key. Fewer rows are returned if there are fewer than ``k`` items. Block sizes bound per-task
    memory and do not affect the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    search_k = k + exclude_self
    # Among items with the same code, only the first ``search_k`` by key can be neighbours.
    candidates_df = _top_k_per_group(
        _select_codes(items, key, code), search_k, "code", "id"
    ).drop("rank")
    item_codes_df, item_metrics = materialize_with_metrics(
        candidates_df, rows=F.count("*")
    )
    query_codes_df, query_metrics = materialize_with_metrics(
        _select_codes(queries, key, code), rows=F.count("*")
    )
    parallelism = items.sparkSession.sparkContext.defaultParallelism
    block_counts = {
        "code_block": max(
            min(parallelism, item_metrics["rows"] // _MIN_CODES_PER_BLOCK + 1),
            math.ceil(item_metrics["rows"] / codes_per_block),
        ),
        "query_block": query_metrics["rows"] // queries_per_block + 1,
    }

    def group_by_block_pair(df: DataFrame, block_col: str, other_col: str):
        other_block_ids = F.explode(
            F.sequence(F.lit(0), F.lit(block_counts[other_col] - 1))
        )
        block_id = F.pmod(F.xxhash64("id"), F.lit(block_counts[block_col])).cast("int")
        return df.select(
            "*", block_id.alias(block_col), other_block_ids.alias(other_col)
        ).groupBy(*block_counts)

    schema = (
        StructType()
        .add("query_id", query_codes_df.schema["id"].dataType)
        .add("neighbor_id", item_codes_df.schema["id"].dataType)
        .add("distance", "integer")
    )
    matches_df = (
        group_by_block_pair(item_codes_df, "code_block", "query_block")
        .cogroup(group_by_block_pair(query_codes_df, "query_block", "code_block"))
        .applyInArrow(
            lambda codes, query_codes: _search_block(codes, query_codes, search_k),
            schema,
        )
    )
    if exclude_self:
        matches_df = matches_df.filter("query_id <> neighbor_id")
    top_k_df = _top_k_per_group(matches_df, k, "query_id", "distance", "neighbor_id")
    return top_k_df.select("query_id", "rank", "neighbor_id", "distance")


class MultiIndex:
    """Hash tables for one block of codes, given as the rows of an array of unsigned words.

    Only the first ``bits`` bits of codes and queries may be set. Segment width is roughly the
    logarithm of the number of codes, so each probe returns about one code.
    """

    def __init__(self, codes: np.ndarray, bits: int):
        self._codes = codes
        num_segments = math.ceil(bits / max(len(codes).bit_length(), 4))
        self._segments = [
            range(first, bits, num_segments) for first in range(num_segments)
        ]
        values = np.arange(2 ** len(self._segments[0]))
        popcounts = np.bitwise_count(values)
        self._flips = [
            values[popcounts == radius] for radius in range(len(self._segments[0]) + 1)
        ]
        self._tables = []
        for keys in self._keys(codes):
            sizes = np.bincount(keys, minlength=len(values))
            self._tables.append((np.argsort(keys), sizes.cumsum() - sizes, sizes))

    def search(
        self, queries: np.ndarray, k: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the row indices and distances of the ``k`` nearest codes for each query."""
        keys = np.stack(self._keys(queries), axis=1)
        seen = np.zeros(len(self._codes), bool)
        return [
            self._search(*query, min(k, len(seen)), seen)
            for query in zip(queries, keys)
        ]

    def _search(
        self, query: np.ndarray, keys: np.ndarray, k: int, seen: np.ndarray
    ) -> tuple:
        rows, distances = [], []
        histogram = np.zeros(query.size * WORD_BITS + 1, np.int64)
        # After each iteration, every code within ``max_distance`` has been visited.
        for max_distance in count():
            radius, segment = divmod(max_distance, len(self._tables))
            candidates = self._probe(segment, keys[segment] ^ self._flips[radius])
            candidates = candidates[~seen[candidates]]
            seen[candidates] = True
            rows.append(candidates)
            distances.append(
                np.bitwise_count(self._codes[candidates] ^ query).sum(
                    axis=1, dtype=np.int32
                )
            )
            histogram += np.bincount(distances[-1], minlength=len(histogram))
            if histogram[: max_distance + 1].sum() >= k:
                break
        rows = np.concatenate(rows)
        distances = np.concatenate(distances)
        seen[rows] = False
        rows = rows[distances <= max_distance]
        distances = distances[distances <= max_distance]
        top_k = np.lexsort((rows, distances))[:k]
        return rows[top_k], distances[top_k]

    def _probe(self, segment: int, keys: np.ndarray) -> np.ndarray:
        """Look up ``keys`` in a segment's hash table and return the matching row indices."""
        rows, starts, sizes = self._tables[segment]
        starts, sizes = starts[keys], sizes[keys]
        ends = sizes.cumsum()
        return rows[(starts + sizes - ends).repeat(sizes) + np.arange(ends[-1])]

    def _keys(self, codes: np.ndarray) -> list[np.ndarray]:
        def get_bit(bit_idx: int) -> np.ndarray:
            word_idx, offset = divmod(bit_idx, WORD_BITS)
            return (codes[:, word_idx] >> offset & 1).astype(np.int32)

        return [
            sum(get_bit(b) << offset for offset, b in enumerate(bits))
            for bits in self._segments
        ]


def _select_codes(df: DataFrame, key: str, code: str) -> DataFrame:
    codes_df = df.select(*alias_columns(id=column(key), code=column(code)))
    return codes_df.groupBy("id").agg(F.min("code").alias("code")).dropna()


def _top_k_per_group(
    df: DataFrame, k: int, group_col: str, *order_cols: str
) -> DataFrame:
    """Keep the top ``k`` rows per group. Spark also applies the limit map-side, avoiding skew."""
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_cols))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def _search_block(items: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    items = items.sort_by("id")
    query_rows = item_rows = distances = np.empty(0, np.int32)
    if len(items) and len(queries):
        words = _to_word_matrix(
            pa.concat_arrays([*items["code"].chunks, *queries["code"].chunks])
        )
        used_bits = int.from_bytes(
            np.bitwise_or.reduce(words).astype("<u8").tobytes(), "little"
        )
        index = MultiIndex(words[: len(items)], max(used_bits.bit_length(), 1))
        item_rows, distances = map(
            np.concatenate, zip(*index.search(words[len(items) :], k))
        )
        query_rows = np.arange(len(queries)).repeat(min(k, len(items)))
    columns = [
        queries["id"].take(query_rows),
        items["id"].take(item_rows),
        pa.array(distances),
    ]
    return pa.table(columns, ["query_id", "neighbor_id", "distance"])


def _to_word_matrix(codes: pa.ListArray) -> np.ndarray:
    """Convert codes to a zero-padded matrix of unsigned words, with one row per code."""
    lengths = pc.list_value_length(codes).to_numpy()
    words = np.zeros((len(codes), max(lengths.max(), 1)), np.int64)
    words[np.arange(words.shape[1]) < lengths[:, None]] = (
        codes.flatten().fill_null(0).to_numpy()
    )
    return words.view(np.uint64)
