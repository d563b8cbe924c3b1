"""Supervised models for the two upstream fields: the anomaly label and the risk score.

Neither field is used as a feature, and neither model is trained on the feed.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import is_finite
from paysieve.functions.payments import is_flagged
from paysieve.models.scorecard import Scorecard
from paysieve.operators.cleaning import filter_valid


def train_flag_model(clean_df: DataFrame) -> Scorecard:
    """Train a logistic regression model to predict whether a transaction is flagged."""
    estimator = LogisticRegression(
        family="binomial", regParam=1e-4, maxIter=50, tol=1e-4
    )
    return Scorecard.fit(clean_df, is_flagged(), estimator)


def predict_flags(feed: DataFrame, model: Scorecard) -> DataFrame:
    """Predict the flag ``probability`` for each valid message after the training cutoff."""
    return (
        filter_valid(feed.filter(model.is_after_training()))
        .select(
            "message_id",
            is_flagged().alias("is_flagged"),
            (1 / (1 + F.exp(-model.score()))).alias("probability"),
        )
        .distinct()
    )


def train_risk_model(clean_df: DataFrame) -> Scorecard:
    """Train a ridge regression model for the risk score in a single pass."""
    risk = F.col("risk_score")
    estimator = LinearRegression(solver="normal", regParam=1e-3)
    return Scorecard.fit(clean_df, F.when(is_finite(risk), risk), estimator)


def predict_risk(feed: DataFrame, model: Scorecard) -> DataFrame:
    """Return ``predicted_risk`` (0 to 100) and the upstream ``given_risk`` (null if missing).

    Scores each message after the training cutoff that is valid apart from the upstream fields.
    """
    given_risk = F.when(~F.isnan("risk_score"), F.col("risk_score"))
    # Wrap the score in a struct so rows with a missing score pass the null filter.
    messages = feed.withColumn("upstream", F.struct(given_risk.alias("given_risk")))
    predicted_risk = F.least(F.greatest(model.score(), F.lit(0.0)), F.lit(100.0))
    return (
        filter_valid(
            messages.drop("risk_score", "anomaly").filter(model.is_after_training())
        )
        .select(
            "message_id", "upstream.given_risk", predicted_risk.alias("predicted_risk")
        )
        .distinct()
    )
