"""Test the corpus pipeline end to end and stage by stage. Malformed texts are synthetic."""

from __future__ import annotations

from random import Random

import pytest

import corpus_pipeline
from paysieve.llm import corpus, queries
from paysieve.sources.scratch import materialize
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_prose,
    with_extra_columns,
)
from tests.support import (
    assert_same_rows,
    data_dir,
    table,
    collect_tuples,
    write_parquet,
)

STAGES = dict(corpus_pipeline.STAGES)


def ids(df) -> set[int]:
    return {doc_id for (doc_id,) in collect_tuples(df.select("doc_id"))}


def test_each_stage_takes_effect_on_sample_data(spark):
    sample_dir = data_dir("sf0.01")
    docs = original = corpus.read_documents(spark, sample_dir)
    outputs = {}
    for name, stage in STAGES.items():
        assert docs.dtypes == original.dtypes
        docs = outputs[name] = materialize(stage(spark, docs, sample_dir))

    passed_rules = ids(queries.rule_verdicts(spark, sample_dir).filter("kept"))
    passed_classifier = ids(
        queries.quality_scores(spark, sample_dir).filter("predicted = 1")
    )
    assert ids(outputs["quality_rules"]) == passed_rules < ids(original)
    assert ids(outputs["quality_classifier"]) == passed_rules & passed_classifier
    assert len(passed_rules - passed_classifier) <= 0.01 * len(passed_rules)
    deduped = outputs["simhash_near_dedup"]
    assert (
        deduped.select("text").distinct().count()
        == deduped.count()
        < len(passed_rules & passed_classifier)
    )
    assert ids(outputs["source_mixing"]) < ids(deduped)
    round_tripped = docs.filter("round_trips").select("doc_id")
    assert_same_rows(round_tripped, outputs["source_mixing"].select("doc_id"))


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows(spark, name):
    sample_dir = data_dir("sf0.001")
    labeled = corpus.read_documents(spark, sample_dir).join(
        corpus.read_labels(spark, sample_dir), "doc_id"
    )
    clean_text = (
        labeled.filter("quality = 1 AND n_chars > 2000").orderBy("doc_id").first().text
    )
    texts = [*EDGE_CASE_TEXTS, generate_prose(Random(1), 100_000)]
    rows = [{"doc_id": i, "text": text} for i, text in enumerate(texts)]
    rows += [{"doc_id": None, "text": clean_text, "source": "web"}] * 2
    conflicting_columns = ["score", "kept", "epoch", "document", "decoded"]
    docs = with_extra_columns(
        table(spark, rows, DOCUMENTS_SCHEMA), *conflicting_columns
    )

    result = materialize(STAGES[name](spark, docs, sample_dir))
    assert result.columns == docs.columns or name == "bpe_encoding"
    assert set(collect_tuples(result.select("score", "kept", "epoch", "document"))) == {
        ("extra",) * 4
    }
    expected_copies = {"simhash_near_dedup": 1, "source_mixing": 4}.get(name, 2)
    assert result.filter("doc_id IS NULL").count() == expected_copies


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_parquet(tmp_path / "documents.parquet", [], DOCUMENTS_SCHEMA)
    write_parquet(tmp_path / "labels.parquet", [], "doc_id BIGINT, quality INT")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
