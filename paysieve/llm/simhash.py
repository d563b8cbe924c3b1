"""Near-duplicate document detection using SimHash with pigeonhole blocking.

If 64 bits are split into ``d + k`` blocks, two fingerprints within Hamming distance ``d`` match in
at least ``k`` blocks (Manku, Jain and Das Sarma, 2007). Each combination of ``k`` blocks therefore
defines a bucket key, and distances are only verified for fingerprints that share a bucket.

Fingerprints are deduplicated first. Very large buckets are split recursively in the same way, on
the bits that vary among their members. Other oversized buckets are hash-partitioned into a few
cells that are joined pairwise. This spreads hot buckets across tasks without losing any matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import column, alias_columns, record
from paysieve.graph.components import compute_component_ids
from paysieve.llm.columns import make_scalar_udf, sanitize_text
from paysieve.operators.combining import union_by_name
from paysieve.operators.joins import Lookup
from paysieve.sources.scratch import materialize, materialize_with_metrics

BITS = 64
HASH_SEED = 42
# Buckets with more fingerprints than this are partitioned into cells of roughly this size.
CELL_SIZE = 1024
# A bucket that would have more cells than this is split into smaller buckets instead.
MAX_CELLS = 32

_MAX_PENDING_EDGES = 500_000


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Return the SimHash of a text's word shingles as a signed long. Only A to Z are lowercased.

    Text shorter than ``shingle_words`` forms one shingle. Null text or text with no words yields 0.
    """
    simhash_udf = make_scalar_udf(
        partial(_compute_simhash, shingle_words=shingle_words), "long"
    )
    return simhash_udf(sanitize_text(text).cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``component_id``, ignoring other columns.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest key in the connected component. Texts with no words count as
    duplicates of each other. Duplicate input rows are preserved. Rows with null keys are matched
    normally, and a component with only null keys has a null ID. Empty input yields empty output.
    """
    fingerprints = materialize(
        docs.select(
            *alias_columns(id=column(key), bits=fingerprint(text, shingle_words))
        )
    )
    grouped = _find_duplicate_components(fingerprints, max_distance).attach_to_stored(
        fingerprints, ["bits"], "left"
    )
    return grouped.select(
        F.col("id").alias(key),
        *alias_columns(fingerprint="bits", component_id=F.coalesce("first", "id")),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per ``find_near_duplicate_groups`` group.

    The row with the smallest key is kept, with nulls sorted last. Ties are broken by text hash,
    then arbitrarily among rows with the same key and text. Text is shuffled only if the set of
    rows to drop is too large to broadcast.
    """
    row_id = record(
        no_key=column(key).isNull(),
        key=column(key),
        text=F.xxhash64(sanitize_text(text)),
    )
    fingerprints = materialize(
        docs.select(*alias_columns(id=row_id, bits=fingerprint(text, shingle_words)))
    )
    duplicate_ids = Lookup(
        _find_duplicate_components(fingerprints, max_distance)
        .attach_to_stored(fingerprints, ["bits"])
        .groupBy("id", (F.col("id") == F.col("first")).alias("is_first"))
        .count()
        .filter("count > 1 OR NOT is_first")
        .drop("count"),
        repeated=F.count_if("is_first"),
    )
    keyed_docs = docs.select(*alias_columns(id=row_id, row=F.struct("*")))
    deduplicated = duplicate_ids.attach(keyed_docs, ["id"], "left_anti")
    if duplicate_ids.measured["repeated"]:
        tied_docs = keyed_docs.join(
            duplicate_ids.join_side.filter("is_first"), "id", "left_semi"
        )
        deduplicated = deduplicated.union(tied_docs.dropDuplicates(["id"]))
    return deduplicated.select("row.*")


def build_bucket_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Build bit masks such that fingerprints within ``max_distance`` match under at least one.

    Each key uses enough blocks to give more buckets than ``num_fingerprints``, which keeps random
    collisions proportional to the input size. The block count does not affect which pairs match.
    """
    if not 0 <= max_distance < BITS // 4:
        raise ValueError(f"max_distance must be from 0 to {BITS // 4 - 1}")
    blocks_per_key = 2
    while (
        BITS * blocks_per_key / (blocks_per_key + max_distance)
        < num_fingerprints.bit_length()
    ):
        blocks_per_key += 1
    num_blocks = blocks_per_key + max_distance
    blocks = [
        sum(1 << bit for bit in range(offset, BITS, num_blocks))
        for offset in range(num_blocks)
    ]
    masks = [sum(key_blocks) for key_blocks in combinations(blocks, blocks_per_key)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def find_near_duplicate_edges(
    fingerprints: DataFrame, count: int, max_distance: int
) -> DataFrame:
    """Return (``src``, ``dst``) edges over the ``count`` distinct ``bits`` values. They form the
    same connected components as all near-duplicate pairs, with far fewer edges in dense clusters.
    """
    masks = F.array(
        *[F.lit(mask).cast("long") for mask in build_bucket_masks(count, max_distance)]
    )
    bucketed = fingerprints.select("bits", F.explode(masks).alias("mask")).selectExpr(
        "bits", "xxhash64(mask, bits & mask) AS bucket"
    )
    cells_by_level, has_oversized_buckets = [], False
    needs_split = F.col("blocks").isNotNull()
    while True:
        oversized_buckets = Lookup(
            _find_oversized_buckets(bucketed, max_distance), huge=F.count("blocks")
        )
        marked = oversized_buckets.attach(bucketed, ["bucket"], "left")
        cells_by_level.append(
            materialize(_build_comparison_cells(marked.filter(~needs_split)))
        )
        has_oversized_buckets |= oversized_buckets.measured["rows"] > 0
        if not oversized_buckets.measured["huge"]:
            break
        exploded_blocks = marked.select(
            "bits", "bucket", F.explode("blocks").alias("mask")
        )
        bucketed = materialize(
            exploded_blocks.selectExpr(
                "bits", "xxhash64(bucket, mask, bits & mask) AS bucket"
            )
        )
    cells = union_by_name(cells_by_level)
    cell_pairs = cells.selectExpr("members AS these", "members AS those")
    if has_oversized_buckets:
        left_cells = cells.filter("cell < cells - 1").selectExpr(
            "bucket",
            "cell AS low",
            "explode(sequence(cell + 1, cells - 1)) AS high",
            "members",
        )
        right_cells = cells.filter("cell > 0").selectExpr(
            "bucket",
            "explode(sequence(0, cell - 1)) AS low",
            "cell AS high",
            "members AS those",
        )
        cross_cell_pairs = left_cells.join(right_cells, ["bucket", "low", "high"])
        cell_pairs = cell_pairs.union(cross_cell_pairs.select("members", "those"))
    return cell_pairs.mapInArrow(
        partial(_verify_candidate_pairs, max_distance=max_distance),
        "src long, dst long",
    )


def _find_oversized_buckets(bucketed: DataFrame, max_distance: int) -> DataFrame:
    """Find buckets that need multiple ``cells``. Those to be split again also get ``blocks``:
    masks that partition the varying bits so that near-duplicates match in at least one block.
    """
    varying_bits = F.bit_or("bits").bitwiseXOR(F.bit_and("bits"))
    blocks_sql = f"""transform(sequence(0, {max_distance}), block -> aggregate(
        filter(single_bits, (bit, place) -> place % {max_distance + 1} = block), 0L, (a, b) -> a | b
    ))"""
    single_bits_sql = (
        f"transform(sequence(0, {BITS - 1}), place -> varying & shiftleft(1L, place))"
    )
    needs_split = (F.col("cells") > MAX_CELLS) & (F.size("single_bits") > max_distance)
    return (
        bucketed.groupBy("bucket")
        .agg(
            *alias_columns(cells=F.ceil(F.count("*") / CELL_SIZE), varying=varying_bits)
        )
        .filter("cells > 1")
        .withColumn("single_bits", F.array_remove(F.expr(single_bits_sql), 0))
        .select(
            "bucket", "cells", F.when(needs_split, F.expr(blocks_sql)).alias("blocks")
        )
    )


def _build_comparison_cells(marked: DataFrame) -> DataFrame:
    """Collect the ``members`` of each cell, skipping buckets with a single fingerprint."""
    return (
        marked.groupBy(
            "bucket", "cells", F.pmod(F.xxhash64("bits"), "cells").alias("cell")
        )
        .agg(F.collect_list("bits").alias("members"))
        .filter("size(members) > 1 OR cells > 1")
    )


def _find_duplicate_components(rows: DataFrame, max_distance: int) -> Lookup:
    """Map ``bits`` to its component's minimum ID (``first``), for components with multiple rows."""
    distinct_fingerprints, metrics = materialize_with_metrics(
        rows.groupBy("bits").agg(
            *alias_columns(first=F.min("id"), copies=F.count("*"))
        ),
        rows=F.count("*"),
    )
    components = compute_component_ids(
        find_near_duplicate_edges(distinct_fingerprints, metrics["rows"], max_distance)
    )
    members = materialize(
        distinct_fingerprints.join(components.toDF("bits", "group"), "bits", "left")
        .filter("copies > 1 OR group IS NOT NULL")
        .selectExpr("bits", "first", "coalesce(group, bits) AS group")
    )
    min_ids = Lookup(members.groupBy("group").agg(F.min("first").alias("first")))
    return Lookup(
        min_ids.attach_to_stored(members.drop("first"), ["group"]).drop("group")
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Check Hamming distances for each cell pair, periodically compacting matches to star edges."""
    for batch in batches:
        edges = [np.empty((2, 0), np.uint64)]
        num_pending = 0
        for cell_pair in zip(batch["these"], batch["those"]):
            left, right = (cell.values.to_numpy().view(np.uint64) for cell in cell_pair)
            distances = np.bitwise_count(left[:, None] ^ right)
            left_idx, right_idx = np.nonzero(
                (distances > 0) & (distances <= max_distance)
            )
            if len(left_idx):
                edges.append(np.stack([left[left_idx], right[right_idx]]))
                num_pending += len(left_idx)
            if num_pending > _MAX_PENDING_EDGES:
                edges = [_to_star_edges(np.hstack(edges))]
                num_pending = 0
        yield pa.record_batch(
            list(_to_star_edges(np.hstack(edges)).view(np.int64)), ["src", "dst"]
        )


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce a 2 x N edge array to one edge from each non-root node to its component's minimum."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = roots != np.arange(len(nodes))
    return np.stack([nodes[is_leaf], nodes[roots[is_leaf]]])
