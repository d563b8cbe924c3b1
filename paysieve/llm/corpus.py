"""Readers for the corpus tables, plus the settings and models shared by corpus jobs."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.llm.bpe import Tokenizer
from paysieve.llm.classifier import QualityClassifier, fit_classifier
from paysieve.llm.mixing import MixConfig
from paysieve.sources.parquet import read_table

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
MIN_QUALITY_SCORE = 0.7
MIX_CONFIG = MixConfig(target_entropy=0.97, max_epochs=2.0, budget=0.8)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus documents."""
    return read_table(spark, data_dir, "documents", ["doc_id", "text"])


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the annotated ``quality`` labels (0 or 1), dropping rows with a null ID or label."""
    required = ["doc_id", "quality"]
    return read_table(spark, data_dir, "labels", required).select(required).dropna()


def is_held_out() -> Column:
    """Return whether a row's ``doc_id`` is in the 25% holdout excluded from classifier training."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def train_corpus_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Train a classifier on the labelled documents in ``data_dir``, excluding the holdout set."""
    labels = read_labels(spark, data_dir).filter(~is_held_out())
    return fit_classifier(read_documents(spark, data_dir), labels)


def load_tokenizer(directory: str | None = None) -> Tokenizer:
    """Load the tokenizer from ``VOCABULARY_FILE`` in ``directory`` (default ``$TOKENIZER_DIR``)."""
    return Tokenizer.from_file(
        Path(directory or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
