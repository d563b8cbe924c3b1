"""Tests for the attention model's gradients and its accuracy on held-out documents."""

from __future__ import annotations

import zlib
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from paysieve.llm import classifier, corpus, queries
from paysieve.llm.attention import AttentionNetwork, fit_network
from paysieve.llm.classifier import fit_classifier
from paysieve.llm.passages import NUM_RATIO_FEATURES, extract_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_extra_columns,
)
from tests.support import (
    assert_same_rows,
    data_dir,
    collect_dicts,
    table,
    collect_tuples,
)

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def generate_text_with_spam(rng: Random, spam_index: int | None) -> str:
    """Generate twelve synthetic passages, turning the one at ``spam_index`` into spam if set."""
    passages = [generate_prose(rng, 64) for _ in range(12)]
    if spam_index is not None:
        passages[spam_index] = passages[spam_index].upper().replace(" ", "!! ")
    return "\n".join(passages)


def test_gradients_equal_finite_differences():
    rng = np.random.default_rng(0)
    initial_params = vars(AttentionNetwork.untrained(np.zeros(NUM_RATIO_FEATURES), rng))
    network = AttentionNetwork(
        **{name: value.astype(float) for name, value in initial_params.items()}
    )
    network.embeddings += rng.normal(size=network.embeddings.shape)
    passages = extract_passages(generate_prose(Random(0), 500).encode())
    sizes = np.array([1, 4, 3])
    labels = np.array([1, 0, 1])

    def compute_perturbed_loss(weight: np.ndarray, delta: np.ndarray) -> float:
        weight += delta
        scores = network.forward(passages, sizes).scores
        weight -= delta
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in network.gradients(passages, sizes, labels).items():
        weight, delta = getattr(network, name), 1e-6 * rng.normal(size=gradient.shape)
        central_difference = (
            compute_perturbed_loss(weight, delta)
            - compute_perturbed_loss(weight, -delta)
        ) / 2
        assert central_difference == pytest.approx((gradient * delta).sum(), rel=1e-4)


def test_passages_cover_entire_text():
    text = generate_prose(Random(1), 1000).encode()
    original, with_suffix = extract_passages(text), extract_passages(text + b"###")
    assert np.count_nonzero(original["words"]) == 1000
    assert ((0 <= original["shares"]) & (original["shares"] <= 1)).all()
    assert (original != with_suffix).tolist() == [False] * 15 + [True]


def test_learns_from_word_identity_alone():
    rng = Random(4)
    signal_words = ["thanen", "erorhe", "tiesnd", "hareon"]

    def generate_bag(is_good: bool) -> np.ndarray:
        injected_words = [] if is_good else rng.choices(signal_words, k=4)
        return extract_passages(
            " ".join(
                [generate_prose(rng, 150), *injected_words, generate_prose(rng, 150)]
            ).encode()
        )

    labels = np.array([i % 3 > 0 for i in range(1200)], np.float32)
    bags = list(map(generate_bag, labels))
    network = fit_network(bags[:1000], labels[:1000], steps=400, seed=0)
    output = network.forward(
        np.concatenate(bags[1000:]), np.array(list(map(len, bags[1000:])))
    )
    assert np.mean((output.scores >= 0.7) == labels[1000:]) > 0.95


def test_attention_identifies_spam_passage(spark):
    rng = Random(2)
    spam_indices = [rng.randrange(12) if i % 3 == 0 else None for i in range(400)]
    docs_df = documents(
        spark, [generate_text_with_spam(rng, spam_index) for spam_index in spam_indices]
    )
    labels = [
        {"doc_id": i, "quality": int(spam_indices[i] is None)} for i in range(300)
    ]
    model = fit_classifier(docs_df, table(spark, labels, LABELS_SCHEMA))
    for row in collect_dicts(model.score(docs_df.filter("doc_id >= 300"))):
        spam_index = spam_indices[row["doc_id"]]
        assert (row["score"] >= 0.7) == (spam_index is None)
        assert spam_index in (None, row["top_passage"])


def test_per_class_recall_on_held_out_sample(spark):
    sample_dir = data_dir("sf0.01")
    scores_df = queries.quality_scores(spark, sample_dir)
    rows = collect_dicts(
        scores_df.join(corpus.read_labels(spark, sample_dir), "doc_id")
    )
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2) for row in rows
    )
    for label in (0, 1):
        class_rows = [
            row for row in rows if row["held_out"] and row["quality"] == label
        ]
        assert np.mean([row["predicted"] == label for row in class_rows]) > 0.94


def test_edge_case_scores_are_independent_of_partitioning_and_duplicates(spark):
    texts = [*EDGE_CASE_TEXTS, generate_prose(Random(3), 200_000)]
    docs_df = with_extra_columns(
        documents(spark, texts), "score", "label", "draw", "quality"
    )
    label_rows = [(i, i % 2) for i in range(len(EDGE_CASE_TEXTS))] + [
        (None, 1),
        (1, None),
        (1, 1),
        (3, 0),
    ]
    labels_df = table(
        spark,
        [dict(zip(["doc_id", "quality"], row)) for row in label_rows],
        LABELS_SCHEMA,
    )
    model = fit_classifier(docs_df, labels_df, steps=50)
    scores = collect_tuples(model.score(docs_df).select("doc_id", "score"))
    assert len(scores) == len(texts) and all(0 <= score <= 1 for _, score in scores)
    refit_model = fit_classifier(
        docs_df.union(docs_df).repartition(5), labels_df.repartition(3), steps=50
    )
    assert_same_rows(refit_model.score(docs_df).select("doc_id", "score"), scores)
    assert (
        model.filter(docs_df, 0.0).columns == docs_df.columns
        and model.score(docs_df.limit(0)).isEmpty()
    )


@pytest.mark.parametrize(
    ("label", "score"), [("1", 1.0), ("int(NULL)", 1.0), ("0", 0.0)]
)
def test_single_class_or_null_labels_give_constant_score(spark, label, score):
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    model = fit_classifier(
        docs_df, docs_df.select("doc_id", F.expr(label).alias("quality"))
    )
    assert set(collect_tuples(model.score(docs_df).select("score"))) == {(score,)}


@pytest.mark.parametrize(
    ("bounds", "bags"), [({"max_documents": 7}, 7), ({"max_passages": 9}, 4)]
)
def test_training_sample_respects_size_limits(spark, monkeypatch, bounds, bags):
    monkeypatch.setattr(classifier, "fit_network", lambda sample, *_: len(sample))
    docs_df = documents(
        spark, [generate_prose(Random(seed), 128) for seed in range(30)]
    )
    assert (
        fit_classifier(
            docs_df, docs_df.withColumn("quality", F.lit(1)), **bounds
        ).network
        == bags
    )
