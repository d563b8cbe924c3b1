"""Linear transaction models, fitted with MLlib and stored as plain coefficients.

Scoring is a plain column expression, so it also works on streams and needs no ML runtime.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.ml import Predictor
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.columns import alias_columns
from paysieve.functions.utc import hour_of_day
from paysieve.sources.folder import Folder
from paysieve.sources.scratch import materialize_with_metrics

NUMERIC_FEATURES = ["amount", "login_frequency", "session_duration"]
CATEGORICAL_FEATURES = [
    "transaction_type",
    "location_region",
    "purchase_pattern",
    "age_group",
    "hour",
]

# Hash buckets per categorical feature. This bounds the model size regardless of cardinality
# and stays within the normal equation solver's limit of 4096 features.
NUM_BUCKETS = 811
# Numeric features are clamped from 0 to this, so negative and infinite values have a finite log.
MAX_FEATURE_VALUE = 1e12


@dataclass(frozen=True)
class Scorecard:
    """Linear model over log-scaled ``NUMERIC_FEATURES`` and bucketed ``CATEGORICAL_FEATURES``.

    Buckets unseen in training have zero weight. ``trained_until`` is the latest training
    timestamp in epoch microseconds, or ``None`` if the training set was empty.
    """

    intercept: float
    slopes: dict[str, float]
    points: dict[str, dict[str, float]]
    trained_until: int | None

    @classmethod
    def fit(cls, clean_df: DataFrame, label: Column, estimator: Predictor) -> Scorecard:
        """Fit a linear MLlib ``estimator`` on the rows of ``clean_df`` with a non-null ``label``."""
        category_tokens = {
            name: F.concat_ws(" ", F.lit(name), _bucketize_category(name))
            for name in CATEGORICAL_FEATURES
        }
        features_df, metrics = materialize_with_metrics(
            clean_df.select(
                "timestamp",
                *alias_columns(
                    **_log_transform_features(),
                    **category_tokens,
                    label=label.cast("double"),
                ),
            ),
            rows=F.count("label"),
            newest=F.max(F.unix_micros("timestamp")),
            flags=F.concat(*map(F.collect_set, CATEGORICAL_FEATURES)),
        )
        if not metrics["rows"]:
            return cls(0.0, {}, {}, metrics["newest"])
        vocabulary = sorted(metrics["flags"])
        labeled_df = features_df.filter("label IS NOT NULL").withColumn(
            "flags", F.array(*CATEGORICAL_FEATURES)
        )
        encoded_df = CountVectorizerModel.from_vocabulary(
            vocabulary, "flags", "ones"
        ).transform(labeled_df)
        assembler = VectorAssembler(
            inputCols=[*NUMERIC_FEATURES, "ones"], outputCol="features"
        )
        model = estimator.fit(assembler.transform(encoded_df))

        weights = model.coefficients.toArray().tolist()
        bucket_weights: dict[str, dict[str, float]] = {}
        for (category, bucket), weight in zip(
            map(str.split, vocabulary), weights[len(NUMERIC_FEATURES) :]
        ):
            bucket_weights.setdefault(category, {})[bucket] = weight
        return cls(
            model.intercept,
            dict(zip(NUMERIC_FEATURES, weights)),
            bucket_weights,
            metrics["newest"],
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scorecard:
        """Load the latest scorecard version from ``path``."""
        folder = Folder(spark, path)
        version = folder.highest_number()
        if version < 0:
            raise FileNotFoundError(f"No model is stored at {path}")
        return cls(**json.loads(folder.read_text(str(version))))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the scorecard as JSON under the next version number, keeping earlier versions."""
        folder = Folder(spark, path)
        folder.publish_text(
            str(folder.highest_number() + 1), json.dumps(asdict(self), indent=2)
        )

    def score(self) -> Column:
        """Return the linear predictor: the intercept plus the weighted sum of features."""
        log_features = _log_transform_features()
        terms = [log_features[name] * slope for name, slope in self.slopes.items()]
        for category, bucket_weights in self.points.items():
            weight_map = F.from_json(
                F.lit(json.dumps(bucket_weights)), "map<string, double>"
            )
            terms.append(
                F.coalesce(
                    F.try_element_at(weight_map, _bucketize_category(category)),
                    F.lit(0.0),
                )
            )
        return sum(terms, F.lit(self.intercept))

    def is_after_training(self) -> Column:
        """Return whether a transaction's timestamp is after the training cutoff."""
        if self.trained_until is None:
            return F.lit(True)
        return F.unix_micros("timestamp") > self.trained_until


def _log_transform_features() -> dict[str, Column]:
    return {
        n: F.expr(f"log1p(least(greatest({n}, 0), {MAX_FEATURE_VALUE}D))")
        for n in NUMERIC_FEATURES
    }


def _bucketize_category(category: str) -> Column:
    bucket = (
        hour_of_day()
        if category == "hour"
        else F.pmod(F.xxhash64(category), F.lit(NUM_BUCKETS))
    )
    return bucket.cast("string")
