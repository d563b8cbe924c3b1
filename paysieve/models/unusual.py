"""Unsupervised anomaly scoring of transactions against sender and region baselines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.functions.columns import alias_columns, record
from paysieve.functions.utc import hour_of_day
from paysieve.operators.joins import Lookup
from paysieve.reports.risk import REGION_COLUMN
from paysieve.sources.scratch import materialize

# Maps each log-transformed behavioral feature to its source column.
_BEHAVIOR_FEATURES = {"log_amount": "amount", "log_session": "session_duration"}
# A sender's own history outweighs the regional prior once it has more payments than this.
_PRIOR_ROWS = 5
_MIN_VARIANCE = 0.01
_DEGREES_OF_FREEDOM = 8


def score_unusual_transactions(clean_df: DataFrame) -> DataFrame:
    """Add ``unusual_score``, its components and ``main_reason`` to each transaction.

    The score is the sum of four components, each a negative log-likelihood of 0 or more:

    * ``amount`` and ``session``: deviation from the sender's typical amount and session length;
    * ``region``: how rarely the sender pays from this region;
    * ``hour``: how low this hour's volume is relative to the region's peak hour.

    Sender means and variances are leave-one-out, so an outlier cannot mask itself, and are
    shrunk toward the region's when the sender has little history. The upstream label and risk
    score are not used.
    """
    log_features = {
        feature: F.expr(f"log1p(least(greatest({name}, 0), 1e12))")
        for feature, name in _BEHAVIOR_FEATURES.items()
    }
    features_df = materialize(
        clean_df.withColumns({**log_features, "hour": hour_of_day()})
    )
    region_keys = [REGION_COLUMN, "hour"]
    sender_keys = ["sending_address", REGION_COLUMN]
    region_baselines = Lookup(_compute_baselines(features_df, "region", *region_keys))
    sender_baselines = Lookup(_compute_baselines(features_df, "sender", *sender_keys))
    enriched_df = region_baselines.attach(
        sender_baselines.attach_to_stored(features_df, sender_keys), region_keys
    )

    score_exprs = {
        "amount": _deviation_score("log_amount"),
        "session": _deviation_score("log_session"),
        "region": F.log(F.col("sender_rows") / F.col("sender_rows_here")),
        "hour": F.log(F.col("region_rows_peak") / F.col("region_rows_here")),
    }
    components = {reason: F.col(f"{reason}_surprise") for reason in score_exprs}
    top_component = F.greatest(
        *[record(size=score, reason=F.lit(name)) for name, score in components.items()]
    )
    return enriched_df.select(
        *clean_df.columns,
        *[expr.alias(f"{name}_surprise") for name, expr in score_exprs.items()],
    ).select(
        "*",
        *alias_columns(
            unusual_score=sum(components.values()), main_reason=top_component["reason"]
        ),
    )


def _compute_baselines(df: DataFrame, prefix: str, key: str, subkey: str) -> DataFrame:
    """Compute row counts per (``key``, ``subkey``), plus counts and feature moments per ``key``."""
    moments = {"rows": F.count("*")}
    for feature in _BEHAVIOR_FEATURES:
        moments |= {
            f"{feature}_sum": F.sum(feature),
            f"{feature}_squares": F.sum(F.col(feature) ** 2),
        }
    # Each window partition has one row per hour or region, regardless of the key's payment count.
    key_window = Window.partitionBy(key)
    return (
        df.groupBy(key, subkey)
        .agg(*alias_columns(**moments))
        .select(
            key,
            subkey,
            F.col("rows").alias(f"{prefix}_rows_here"),
            F.max("rows").over(key_window).alias(f"{prefix}_rows_peak"),
            *[
                F.sum(name).over(key_window).alias(f"{prefix}_{name}")
                for name in moments
            ],
        )
    )


def _deviation_score(feature: str) -> Column:
    """Score a value's deviation under a Student's t-distribution of the sender's other values."""

    def estimate_moment(name: str, row_contribution: Column) -> Column:
        region_prior = F.col(f"region_{feature}_{name}") / F.col("region_rows")
        leave_one_out_sum = F.col(f"sender_{feature}_{name}") - row_contribution
        return (leave_one_out_sum + _PRIOR_ROWS * region_prior) / (
            F.col("sender_rows") - 1 + _PRIOR_ROWS
        )

    value = F.col(feature)
    mean = estimate_moment("sum", value)
    variance = F.greatest(
        estimate_moment("squares", value**2) - mean**2, F.lit(_MIN_VARIANCE)
    )
    return (
        (_DEGREES_OF_FREEDOM + 1)
        / 2
        * F.log1p((value - mean) ** 2 / variance / _DEGREES_OF_FREEDOM)
    )
