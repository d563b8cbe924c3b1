"""Test community detection shuffle volume and that large-graph plans give the same results."""

from __future__ import annotations

from random import Random

import pytest

from paysieve.graph import communities, network, queries
from paysieve.operators import cleaning, joins
from paysieve.schema import RAW_SCHEMA
from paysieve.sources.parquet import read_transactions
from tests.support import (
    NAN,
    assert_same_rows,
    payment,
    settings,
    table,
    collect_tuples,
    work_done,
    write_parquet,
)


def generate_community_payments() -> list[dict]:
    """Generate a payment graph with 20 communities, cross-community edges, a hub and duplicates."""
    rng, rows = Random(5), []
    for i in range(8000):
        src_community = rng.randrange(20)
        dst_community = src_community if rng.random() < 0.8 else rng.randrange(20)
        receiver = "hub" if i % 25 == 0 else f"{dst_community}-{rng.randrange(25)}"
        rows.append(
            payment(f"{src_community}-{rng.randrange(25)}", receiver, str(i + 1))
        )
    return rows + rows[::50]


def test_non_broadcast_plan_finds_same_communities_with_bounded_shuffle(
    spark, tmp_path, monkeypatch
):
    rows = generate_community_payments()
    write_parquet(tmp_path / "transactions.parquet", rows, RAW_SCHEMA)
    expected = collect_tuples(queries.address_communities(spark, str(tmp_path)))
    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", 0)
    monkeypatch.setattr(network, "BROADCAST_MAX_EDGES", 0)
    monkeypatch.setattr(communities, "HUB_WEIGHT", 100, raising=False)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}), work_done(
        spark
    ) as metrics:
        assert_same_rows(queries.address_communities(spark, str(tmp_path)), expected)
    assert metrics["shuffled"] < 45 * len(rows)


@pytest.mark.parametrize("words", [1, 2**19])
def test_in_place_cleaning_matches_default_cleaning(
    spark, awkward_dir, monkeypatch, words
):
    monkeypatch.setattr(cleaning, "_BITMAP_WORDS", words)
    raw_df = read_transactions(spark, str(awkward_dir))
    assert_same_rows(cleaning.clean(raw_df, in_place=True), cleaning.clean(raw_df))


def test_bitmap_deduplication_handles_nulls_nans_and_signed_zeros(spark):
    pairs = [
        (None, 1.0),
        (1.0, None),
        (None, 1.0),
        (NAN, 2.0),
        (NAN, 2.0),
        (0.0, 3.0),
        (-0.0, 3.0),
    ]
    df = table(
        spark, [{"hash": a, "row": b} for a, b in pairs], "hash double, row double"
    )
    assert_same_rows(cleaning.deduplicate_with_bitmap(df), df.distinct())
