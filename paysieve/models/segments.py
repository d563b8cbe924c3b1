"""Sender segmentation by spending, login behavior and risk."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import is_finite, alias_columns
from paysieve.sources.scratch import materialize_with_metrics


def cluster_senders(
    clean_df: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each sender's four averaged features and its k-means ``segment``.

    Features are standardized to give them equal weight. Rows with infinite values are excluded.
    """
    features = {
        "avg_log_amount": F.avg(F.log("amount")),
        "avg_logins": F.avg("login_frequency"),
        "avg_session": F.avg("session_duration"),
        "avg_risk_score": F.avg("risk_score"),
    }
    max_abs_value = F.greatest("amount", F.abs("session_duration"), F.abs("risk_score"))
    senders, metrics = materialize_with_metrics(
        clean_df.filter(is_finite(max_abs_value))
        .groupBy("sending_address")
        .agg(*alias_columns(**features)),
        different=F.approx_count_distinct(F.xxhash64(*features)),
        means=F.array(*map(F.avg, features)),
        spreads=F.array(*map(F.stddev_pop, features)),
    )
    # K-means fails when k exceeds the number of distinct points.
    if metrics["different"] < 2 * num_segments:
        num_segments = min(num_segments, senders.select(*features).distinct().count())
    if num_segments < 2:
        return senders.withColumn("segment", F.lit(0))
    scaled_features = [
        (F.col(name) - mean) / (stddev or 1.0)
        for name, mean, stddev in zip(features, metrics["means"], metrics["spreads"])
    ]
    features_df = senders.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(k=num_segments, seed=seed, tol=0.01, predictionCol="segment").fit(
        features_df
    )
    return model.transform(features_df).drop("features")
