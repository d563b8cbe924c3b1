"""A document quality classifier with attention pooling over all passages.

Labels are per document, but a few bad passages can make a long text low quality. Each document is
therefore modelled as a bag of passages weighted by attention (multiple-instance learning). The
model is fitted on a bounded sample of labelled documents; scoring is one pass with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import column, alias_columns
from paysieve.llm.attention import AttentionNetwork, fit_network
from paysieve.llm.columns import make_scalar_udf, sanitize_text, with_struct_fields
from paysieve.llm.passages import PASSAGE_DTYPE, extract_passages
from paysieve.sources.scratch import materialize


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted quality model. Scores depend only on the input text."""

    network: AttentionNetwork

    def assess(self, text: Column | str) -> Column:
        """Return a struct of ``score`` (0 to 1), ``n_passages``, the zero-based ``top_passage``
        index and its attention weight, ``top_attention``. Ties go to the first passage.
        """

        def predict(value: bytes) -> tuple:
            bag = extract_passages(value)
            result = self.network.forward(bag, np.array([len(bag)]))
            top_idx = int(result.attention.argmax())
            return (
                float(result.scores[0]),
                len(bag),
                top_idx,
                float(result.attention[top_idx]),
            )

        result_type = (
            "score double, n_passages long, top_passage long, top_attention double"
        )
        return make_scalar_udf(predict, result_type)(sanitize_text(text).cast("binary"))

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add the fields of ``assess`` as columns, scoring each text without truncation.

        A null or empty text is scored as one passage without features. Rows are scored
        independently, so duplicates get the same score and empty input produces empty output.
        """
        return with_struct_fields(docs, self.assess(text))

    def filter(
        self, docs: DataFrame, threshold: float, text: str = "text"
    ) -> DataFrame:
        """Return the rows that score at least ``threshold``, with their columns unchanged."""
        return docs.filter(self.assess(text)["score"] >= threshold)


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_documents: int = 8_000,
    max_passages: int = 100_000,
    steps: int = 800,
    seed: int = 0,
) -> QualityClassifier:
    """Fit a binary classifier for ``label``, joining ``docs`` to ``labels`` on ``key``.

    Sampling uses a hash of the key, so it does not depend on row order or partitioning. The sample
    has at most ``max_documents`` complete documents and ``max_passages`` passages in total, at
    270 bytes each. Null keys and labels are ignored, and a key with conflicting labels counts as 0.
    If the sample has no label 0, every score is 1; if it has only label 0, every score is 0.
    """
    sampled_labels_df = (
        labels.select(*alias_columns(id=column(key), label=column(label).cast("int")))
        .dropna()
        .groupBy("id")
        .agg(F.min("label").alias("label"))
        .withColumn("draw", F.xxhash64("id", F.lit(seed)))
        .orderBy("draw")
        .limit(max_documents)
    )
    labelled_df = docs.select(*alias_columns(id=column(key), text=column(text))).join(
        F.broadcast(sampled_labels_df), "id"
    )
    featurize = make_scalar_udf(
        lambda value: extract_passages(value).tobytes(), "binary"
    )
    sample_df = materialize(
        labelled_df.select(
            "label",
            F.xxhash64("draw", sanitize_text("text")).alias("draw"),
            featurize(sanitize_text("text").cast("binary")).alias("bag"),
        ).dropDuplicates(["draw"])
    )
    bags, targets = _collect_training_sample(sample_df, max_documents, max_passages)
    return QualityClassifier(fit_network(bags, targets, steps, seed))


def _collect_training_sample(
    df: DataFrame, max_documents: int, max_passages: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Collect bags and labels within both limits, ordered by the sampling hash ``draw``."""
    passage_count = F.octet_length("bag") / PASSAGE_DTYPE.itemsize
    selected_hashes = []
    remaining_passages = max_passages
    for sample_hash, size in (
        df.select("draw", passage_count).orderBy("draw").take(max_documents)
    ):
        if size <= remaining_passages:
            selected_hashes.append(sample_hash)
            remaining_passages -= size
    selected_df = df.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(selected_hashes, pa.int64())})
    )
    rows = sorted(
        df.join(F.broadcast(selected_df), "draw").collect(), key=lambda row: row.draw
    )
    bags = [np.frombuffer(row.bag, PASSAGE_DTYPE) for row in rows]
    return bags, np.array([row.label != 0 for row in rows], np.float32)
