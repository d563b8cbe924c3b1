from __future__ import annotations

import math
from collections import Counter
from random import Random

import pytest

from paysieve.llm import corpus, queries
from paysieve.llm.mixing import MixConfig, mix_sources, compute_source_weights
from paysieve.operators import joins
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_no_python_udfs,
    documents,
    with_extra_columns,
    split_words,
)
from tests.support import assert_same_rows, data_dir, collect_dicts, table

SOURCE_SIZES = {"web": 900_000, "books": 80_000, "code": 19_000, "poems": 1_000}


def weights_of(spark, config: MixConfig, sizes=SOURCE_SIZES) -> dict[str, dict]:
    rows = [{"source": name, "tokens": tokens} for name, tokens in sizes.items()]
    weights_df = compute_source_weights(
        table(spark, rows, "source STRING, tokens BIGINT"), config
    )
    return {row["source"]: row for row in collect_dicts(weights_df)}


def entropy(sources: dict[str, dict]) -> float:
    weights = [source["weight"] for source in sources.values()]
    assert sum(weights) == pytest.approx(1)
    return -sum(weight * math.log(weight, len(weights)) for weight in weights)


def test_exponent_achieves_target_entropy(spark):
    sources = weights_of(spark, MixConfig(target_entropy=0.8))
    assert entropy(sources) == pytest.approx(0.8, abs=1e-6)
    ratio = sources["web"]["weight"] / sources["poems"]["weight"]
    assert ratio == pytest.approx(900 ** sources["web"]["exponent"])


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    sources = weights_of(spark, MixConfig(target_entropy=0.8, max_epochs=4, budget=0.5))
    assert sources["poems"]["quota"] == 4000 and entropy(sources) < 0.8


@pytest.mark.parametrize(("target", "exponent"), [(0.1, 1.0), (1.0, 0.0)])
def test_exponent_reaches_bounds_at_extreme_entropy_targets(spark, target, exponent):
    sources = weights_of(spark, MixConfig(target), SOURCE_SIZES | {"blank": 0})
    assert sources.keys() == SOURCE_SIZES.keys()
    assert sources["web"]["exponent"] == pytest.approx(exponent, abs=1e-6)


@pytest.mark.parametrize(
    "options", [{"target_entropy": 2}, {"budget": 3, "max_epochs": 2}]
)
def test_rejects_invalid_config(options):
    with pytest.raises(ValueError):
        MixConfig(**options)


def test_fills_quotas_by_block_regardless_of_partitioning(spark, like_a_cluster):
    rng = Random(1)
    config = MixConfig(target_entropy=0.97, block_documents=8)
    source_names = rng.choices(["web", "books", None], [90, 8, 2], k=3000)
    rows = [
        {"doc_id": i, "text": "word " * rng.randint(0, 40), "source": name}
        for i, name in enumerate(source_names)
    ]
    docs = with_extra_columns(
        table(spark, rows, DOCUMENTS_SCHEMA), "epoch", "origin", "draw", "row", "tokens"
    )
    mixed = mix_sources(docs, config)
    assert_no_python_udfs(mixed)
    assert_same_rows(mix_sources(docs.repartition(5), config), mixed)

    sampled = collect_dicts(mixed.orderBy("position"))
    total_tokens = sum(len(split_words(r["text"])) for r in rows)
    copies = Counter(row["doc_id"] for row in sampled)
    assert len({(row["doc_id"], row["epoch"]) for row in sampled}) == len(sampled)
    assert {row["tokens"] for row in sampled} == {"extra"} and max(copies.values()) > 2
    for name in set(source_names):
        source_rows = [row for row in sampled if row["source"] == name]
        assert (
            abs(
                sum(row["n_tokens"] for row in source_rows)
                - source_rows[0]["weight"] * total_tokens
            )
            <= 20.5
        )
        counts = {copies[i] for i, source in enumerate(source_names) if source == name}
        assert max(counts) - min(counts) <= 1
        assert [row["epoch"] for row in source_rows] == sorted(
            row["epoch"] for row in source_rows
        )
        assert source_rows[len(source_rows) // 2]["position"] == pytest.approx(
            0.5, abs=0.15
        )

    books = [row for row in sampled if row["source"] == "books"]
    first_epoch, second_epoch, *_, last_epoch = (
        Counter(row["block"] for row in books if row["epoch"] == epoch)
        for epoch in range(books[-1]["epoch"] + 1)
    )
    assert first_epoch == second_epoch and list(first_epoch) != list(second_epoch)
    assert sum(size != first_epoch[block] for block, size in last_epoch.items()) <= 1


def test_integer_budget_with_single_source_preserves_edge_case_rows(spark):
    cases = [
        (1, "a b"),
        (1, "a b"),
        (None, "c"),
        (2, None),
        (3, ""),
        (4, "long " * 300_000),
    ]
    docs = table(
        spark,
        [{"doc_id": doc_id, "text": text} for doc_id, text in cases],
        DOCUMENTS_SCHEMA,
    )
    assert_same_rows(
        mix_sources(docs, MixConfig(budget=2)).select(docs.columns), docs.union(docs)
    )


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_corpus_without_tokens_returns_no_rows(spark, texts):
    assert mix_sources(documents(spark, texts), MixConfig()).isEmpty()


def test_mix_matches_token_budget_on_sample_data(spark):
    sample_dir = data_dir("sf0.01")
    total_tokens = sum(
        len(split_words(doc["text"]))
        for doc in collect_dicts(corpus.read_documents(spark, sample_dir))
    )
    sampled_tokens = sum(
        row["n_tokens"] for row in collect_dicts(queries.source_mix(spark, sample_dir))
    )
    assert sampled_tokens == pytest.approx(
        corpus.MIX_CONFIG.budget * total_tokens, rel=0.02
    )


def test_handles_skewed_sources_above_broadcast_threshold(spark, monkeypatch):
    docs = spark.range(900).selectExpr(
        "id AS doc_id",
        "repeat('word ', int(1 + id % 7)) AS text",
        "CASE id % 3 WHEN 0 THEN 'web' WHEN 1 THEN string(id % 40) END AS source",
    )
    config = MixConfig(target_entropy=0.9, block_documents=8)
    columns = ["doc_id", "epoch"]
    expected = mix_sources(docs, config).select(columns).collect()
    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", 5)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 100)
    mixed = mix_sources(docs, config)
    assert_no_python_udfs(mixed)
    assert_same_rows(mixed.select(columns), expected)
