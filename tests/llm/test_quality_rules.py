"""Test text statistics against a brute-force reference and learned rules against ground truth."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from paysieve.llm import corpus, queries
from paysieve.llm.quality_rules import Condition, DecisionList, learn_rules
from paysieve.llm.text_statistics import text_statistics
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    documents,
    generate_prose,
    with_extra_columns,
    split_words,
)
from tests.support import data_dir, collect_dicts, table, collect_tuples

BASE_FEATURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def plain_statistics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def generate_labeled_examples(spark, count: int, seed: int, noise: float):
    """Generate examples where many symbols, or both many capitals and digits, mean low quality."""
    rng, rows = Random(seed), []
    for _ in range(count):
        row = {"n_words": 1000, "word_chars": 5000, "n_lines": 50, "n_repeat_words": 0}
        row |= {name: rng.randint(1, 40) for name in ("n_stops", "n_dup_lines")}
        row |= {"n_distinct_words": rng.randint(500, 900)}
        for name in ("n_symbols", "n_capitals", "n_digits"):
            row[name] = (
                rng.randint(400, 900) if rng.random() < 0.3 else rng.randint(0, 99)
            )
        is_low_quality = (
            row["n_symbols"] > 200 or min(row["n_capitals"], row["n_digits"]) > 200
        )
        rows.append(row | {"quality": int(is_low_quality == (rng.random() < noise))})
    return table(spark, rows, ", ".join(f"{name} BIGINT" for name in rows[0]))


def test_statistics_match_reference_on_edge_case_and_repetitive_texts(
    spark, either_ansi_mode
):
    rng = Random(1)
    texts = ["".join(rng.choices("ab  \n", k=rng.randrange(60))) for _ in range(300)]
    texts += [*EDGE_CASE_TEXTS, "again " * 100_000, generate_prose(rng, 200_000)]
    stats_df = (
        documents(spark, texts)
        .orderBy("doc_id")
        .select(text_statistics("text").alias("of"))
    )
    rows = [row["of"] for row in collect_dicts(stats_df)]
    assert [tuple(row[name] for name in BASE_FEATURES) for row in rows] == list(
        map(plain_statistics, texts)
    )


def test_base_rules_at_threshold_boundaries(spark):
    unique_words = [f"w{i}" for i in range(50)]
    texts = [
        unique_words[:49],
        unique_words,
        unique_words[:25] + ["x"] * 25,
        unique_words[:24] + ["x"] * 26,
    ]
    verdicts = (
        DecisionList().judge(documents(spark, map(" ".join, texts))).orderBy("doc_id")
    )
    assert collect_tuples(verdicts.select("base_failed", "kept", "reason")) == [
        (True, False, "too short"),
        (False, True, None),
        (False, True, None),
        (True, False, "too repetitive"),
    ]


@pytest.mark.parametrize("noise", [0.0, 0.05])
def test_recovers_ground_truth_rules_and_prunes_noise(spark, noise):
    statistics = F.struct(F.col("*")).dropFields("quality")
    model = learn_rules(generate_labeled_examples(spark, 3000, 1, noise), statistics)
    if not noise:
        rule_features = [
            sorted(condition.feature for condition in rule) for rule in model.rules
        ]
        assert rule_features == [["symbols_per_word"], ["capital_share", "digit_share"]]
    is_correct = model.verdict(statistics)["kept"] == (F.col("quality") == 1)
    assert (
        generate_labeled_examples(spark, 1000, 2, 0.0).filter(is_correct).count() >= 990
    )


@pytest.mark.parametrize("label", ["1", "int(NULL)"])
def test_learns_no_rules_without_low_quality_examples(spark, label):
    docs = documents(spark, [generate_prose(Random(seed), 80) for seed in range(20)])
    for examples in (docs, docs.limit(0)):
        labeled = with_extra_columns(
            examples.withColumn("quality", F.expr(label)), "counts", "is_bad"
        )
        assert learn_rules(labeled, text_statistics("text")) == DecisionList()


def test_rejection_reason_is_first_matching_rule(spark):
    many_symbols = Condition("symbols_per_word", True, -16)
    many_digits = Condition("digit_share", True, -64)
    rules = DecisionList(((many_symbols,), (many_digits,)))
    numbers = [str(i) for i in range(60)]
    texts = [" #".join(numbers), " ".join(numbers), generate_prose(Random(1), 60), None]
    docs = with_extra_columns(documents(spark, texts), "kept", "Reason")
    verdicts = rules.judge(docs)
    assert collect_tuples(verdicts.orderBy("doc_id").select("reason")) == [
        ("symbols_per_word >= 0.5",),
        ("digit_share >= 0.0625",),
        (None,),
        ("too short",),
    ]
    filtered = rules.filter(docs.union(docs))
    assert filtered.columns == docs.columns
    assert collect_tuples(filtered.select("doc_id", "kept")) == [(2, "extra")] * 2
    assert rules.filter(docs.limit(0)).isEmpty()
    assert_no_python_udfs(verdicts)


def test_verdicts_match_reference_statistics_and_labels_on_sample_data(spark):
    sample_dir = data_dir("sf0.01")
    verdicts = queries.rule_verdicts(spark, sample_dir)
    for row in collect_dicts(
        verdicts.join(corpus.read_documents(spark, sample_dir), "doc_id")
    ):
        assert tuple(row[name] for name in BASE_FEATURES) == plain_statistics(
            row["text"]
        )
    labeled = verdicts.join(corpus.read_labels(spark, sample_dir), "doc_id").filter(
        "NOT base_failed"
    )
    assert labeled.filter("kept <> (quality = 1)").count() <= 0.01 * labeled.count()
