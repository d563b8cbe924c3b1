"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from paysieve.llm import corpus, queries, simhash
from paysieve.operators import joins
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    generate_prose,
    with_extra_columns,
    split_words,
)
from tests.support import (
    assert_same_rows,
    data_dir,
    collect_dicts,
    table,
    collect_tuples,
)


def plain_fingerprint(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def brute_force_groups(fingerprints: dict, max_distance: int = 4) -> dict:
    def is_near_duplicate(pair) -> bool:
        return (
            (fingerprints[pair[0]] ^ fingerprints[pair[1]]) % 2**64
        ).bit_count() <= max_distance

    return reference_connected_components(
        fingerprints, filter(is_near_duplicate, combinations(fingerprints, 2))
    )


def test_fingerprints_match_reference_on_edge_case_texts(spark):
    texts = [*EDGE_CASE_TEXTS, generate_prose(Random(1), 30_000)]
    actual = (
        documents(spark, texts).orderBy("doc_id").select(simhash.fingerprint("text"))
    )
    assert [bits % 2**64 for (bits,) in collect_tuples(actual)] == list(
        map(plain_fingerprint, texts)
    )


@pytest.mark.parametrize("count", [0, 10**5, 10**8, 3 * 10**10])
def test_near_duplicate_fingerprints_always_share_a_bucket(count):
    masks = simhash.build_bucket_masks(count, 4)
    rng = Random(count)
    assert np.mean([2.0 ** -(mask % 2**64).bit_count() for mask in masks]) * count < 2
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not flipped_bits & mask for mask in masks)


@pytest.mark.parametrize(
    ("cell_size", "cells", "distance"),
    [(1024, 32, 4), (16, 32, 4), (8, 3, 4), (4, 2, 2)],
)
def test_edges_yield_same_components_as_brute_force(
    spark, monkeypatch, cell_size, cells, distance
):
    monkeypatch.setattr(simhash, "CELL_SIZE", cell_size)
    monkeypatch.setattr(simhash, "MAX_CELLS", cells)
    rng, fingerprints = Random(2), set()
    for _ in range(300):
        fingerprints.add(
            sum(1 << bit for bit in rng.sample(range(30), rng.randint(2, 7)))
        )
    for _ in range(20):
        current_bits = rng.getrandbits(64)
        for _ in range(15):
            current_bits ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(2, 5))
            )
            fingerprints.add(current_bits - 2**63)
    df = table(spark, [{"bits": bits} for bits in fingerprints], "bits BIGINT")
    edges = collect_tuples(
        simhash.find_near_duplicate_edges(df, len(fingerprints), distance)
    )
    assert reference_connected_components(fingerprints, edges) == brute_force_groups(
        {fp: fp for fp in fingerprints}, distance
    )


def test_dense_cluster_produces_few_edges(spark):
    edges = simhash.find_near_duplicate_edges(spark.range(2048).toDF("bits"), 2048, 4)
    assert edges.count() < 10 * 2048


def test_groups_match_brute_force_on_sample_data(spark):
    sample_dir = data_dir("sf0.01")
    docs = collect_dicts(corpus.read_documents(spark, sample_dir))
    fingerprints = {doc["doc_id"]: plain_fingerprint(doc["text"]) for doc in docs}
    groups = brute_force_groups(fingerprints)
    assert len(set(groups.values())) < len(set(fingerprints.values()))
    expected = [
        (doc_id, f"{bits:016x}", groups[doc_id])
        for doc_id, bits in fingerprints.items()
    ]
    assert_same_rows(queries.near_duplicates(spark, sample_dir), expected)


def test_groups_and_deduplicates_edge_case_rows(spark, like_a_cluster):
    long_text = generate_prose(Random(3), 3000)
    short_text = generate_prose(Random(4), 100)
    cases = [
        (7, long_text, 5),
        (5, long_text + " more", 5),
        (None, long_text, 5),
        *[(9, short_text, 9)] * 2,
        (9, short_text.upper(), 9),
        (9, "another text under the same key", 9),
        *[(None, "nobody has a key", None)] * 2,
        (2, None, 1),
        (1, " ", 1),
    ]
    df = table(
        spark,
        [{"doc_id": doc_id, "text": text} for doc_id, text, _ in cases],
        DOCUMENTS_SCHEMA,
    )
    docs = with_extra_columns(
        df, "id", "row", "bits", "fingerprint", "component_id", "count"
    )
    groups = simhash.find_near_duplicate_groups(docs).drop("fingerprint")
    assert_same_rows(groups, [(doc_id, group_id) for doc_id, _, group_id in cases])
    deduped = simhash.drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert_same_rows(deduped.select("doc_id"), [(5,), (9,), (9,), (None,), (1,)])


def test_handles_skewed_groups_above_broadcast_threshold(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", 5)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 50)
    texts = [generate_prose(Random(seed), 60) for seed in range(40)]
    docs = documents(spark, texts * 2 + texts[:1] * 200)
    groups = simhash.find_near_duplicate_groups(docs).drop("fingerprint")
    assert_same_rows(groups, [(i, i % 40 if i < 80 else 0) for i in range(280)])
    assert_same_rows(
        simhash.drop_near_duplicates(docs).select("doc_id"), zip(range(40))
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).isEmpty()
    assert simhash.drop_near_duplicates(documents(spark, [])).isEmpty()
