"""Test multi-index Hamming search against a brute-force reference."""

from __future__ import annotations

from random import Random
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from paysieve.llm import queries
from paysieve.llm.hamming_search import MultiIndex, nearest_codes, sign_code
from paysieve.sources.parquet import read_table
from tests.llm.support import with_extra_columns
from tests.support import NAN, assert_same_rows, data_dir, table, collect_tuples

CODES_SCHEMA = "vec_id BIGINT, code ARRAY<BIGINT>"


def brute_force_neighbors(codes: dict[int, int], query_ids, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        distances = {
            vec_id: (codes[query_id] ^ code).bit_count()
            for vec_id, code in codes.items()
        }
        ranked = sorted(
            (distance, vec_id)
            for vec_id, distance in distances.items()
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(ranked[:k], 1)
        ]
    return rows


def create_codes_df(spark, rows):
    return table(
        spark, [{"vec_id": vec_id, "code": code} for vec_id, code in rows], CODES_SCHEMA
    )


@pytest.mark.parametrize("bits", [1, 7, 64, 100])
@pytest.mark.parametrize("size", [1, 5, 700])
def test_single_block_search_matches_brute_force(bits, size):
    rng = Random(bits + size)
    codes = [rng.getrandbits(bits) for _ in range(size + 20)]
    codes.append(codes[0] ^ (2**bits - 1))
    words = np.array([[code % 2**64, code >> 64] for code in codes], np.uint64)
    results = MultiIndex(words[:size], bits).search(words[size:], 10)
    for query, (rows, distances) in zip(codes[size:], results, strict=True):
        ranked = sorted(
            ((query ^ code).bit_count(), i) for i, code in enumerate(codes[:size])
        )
        assert list(zip(distances, rows)) == ranked[:10]


def test_search_stops_once_radius_covers_nearest_neighbor():
    codes = np.random.default_rng(0).integers(2**64, size=(50_000, 1), dtype=np.uint64)
    with patch.object(
        MultiIndex, "_probe", autospec=True, side_effect=MultiIndex._probe
    ) as probe:
        ((rows, distances),) = MultiIndex(codes, 64).search(codes[[7]] ^ 0b11111, 1)
    assert (list(rows), list(distances), probe.call_count) == ([7], [5], 6)


def test_multi_block_search_handles_skewed_codes(spark, like_a_cluster):
    rng = Random(1)
    codes = {i: 5 if i % 3 == 0 else rng.getrandbits(12) for i in range(900)}
    codes_df = with_extra_columns(
        create_codes_df(spark, [(i, [code]) for i, code in codes.items()]), "id", "rank"
    )
    query_df = codes_df.filter("vec_id % 10 = 0")
    actual = nearest_codes(
        codes_df.union(codes_df), query_df, 4, codes_per_block=100, queries_per_block=40
    )
    assert_same_rows(actual, brute_force_neighbors(codes, range(0, 900, 10), 4))


def test_nearest_codes_handles_edge_case_rows(spark):
    codes_df = create_codes_df(
        spark, [(1, [-1]), (2, [-1, 1]), (3, []), (4, [None]), (5, None), (None, [-1])]
    )
    query_df = codes_df.filter("vec_id IN (1, 5)")
    expected = [(1, 1, 1, 0), (1, 2, 2, 1), (1, 3, 3, 64), (1, 4, 4, 64)]
    assert_same_rows(
        nearest_codes(codes_df, query_df.union(query_df), exclude_self=False), expected
    )
    assert nearest_codes(codes_df.limit(0), query_df).isEmpty()
    assert nearest_codes(codes_df, query_df.limit(0)).isEmpty()


def test_sign_code_sets_bits_for_positive_values(spark):
    vectors = [None, [], [1.0, -1.0, 0.0, None, NAN, 2.0], [1.0] * 65]
    df = table(spark, [{"vector": vector} for vector in vectors], "vector ARRAY<FLOAT>")
    codes = [code for (code,) in collect_tuples(df.select(sign_code(F.col("vector"))))]
    assert codes == [None, None, [0b100001], [-1, 1]]


def test_neighbors_match_brute_force_on_sample_data(spark):
    sample_dir = data_dir("sf0.1")
    vectors = collect_tuples(
        read_table(spark, sample_dir, "embeddings").select("vec_id", "embedding")
    )
    codes = {
        vec_id: sum((x > 0) << bit for bit, x in enumerate(vector))
        for vec_id, vector in vectors
    }
    expected = brute_force_neighbors(
        codes, [vec_id for vec_id in codes if vec_id % 100 == 0], 10
    )
    assert_same_rows(queries.nearest_embeddings(spark, sample_dir), expected)
