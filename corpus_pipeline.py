"""Prepare a training corpus: quality filtering, near-deduplication, mixing and tokenization.

Each stage takes the session, the previous stage's output and the data directory. The two quality
stages train on the directory's labelled documents rather than on their input, since an earlier
filter may have removed all negative examples. See each operator for its edge-case handling.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from paysieve.llm import bpe, corpus, mixing, quality_rules, simhash
from paysieve.llm.columns import sanitize_text
from paysieve.llm.text_statistics import text_statistics
from paysieve.operators.joins import Lookup
from paysieve.session import build_session
from paysieve.sources.parquet import overwrite_table
from paysieve.sources.scratch import materialize, release


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or have null or empty text. Columns are unchanged."""
    labels = Lookup(corpus.read_labels(spark, sf_dir))
    texts = corpus.read_documents(spark, sf_dir).select("doc_id", "text")
    rules = quality_rules.learn_rules(
        labels.attach(texts, ["doc_id"]), text_statistics("text")
    )
    return rules.filter(docs)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter documents by quality score, treating null text as empty. Columns are unchanged."""
    return corpus.train_corpus_classifier(spark, sf_dir).filter(
        docs, corpus.MIN_QUALITY_SCORE
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest ``doc_id`` in each group."""
    return simhash.drop_near_duplicates(
        docs, corpus.SHINGLE_WORDS, corpus.MAX_BIT_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents to match the configured source mix. Columns are unchanged."""
    wrapped = docs.selectExpr("doc_id", "text", "source", "struct(*) AS document")
    return mixing.mix_sources(wrapped, corpus.MIX_CONFIG).select("document.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``n_tokens`` and ``packed_ids``, and flag whether decoding restores
    the text. Null text produces no tokens.
    """
    encoded = bpe.round_trip(docs, corpus.load_tokenizer())
    round_trips = encoded["decoded"] == sanitize_text("text").cast("binary")
    return encoded.withColumn("round_trips", round_trips).drop("text", "decoded")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared storage."""
    docs = corpus.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data_dir", help="holds documents.parquet and labels.parquet")
    parser.add_argument("output", help="the Parquet table to write or replace")
    options = parser.parse_args()
    overwrite_table(
        run(build_session("corpus pipeline"), options.data_dir), options.output
    )


if __name__ == "__main__":
    main()
