"""Deterministic sampling based on a hash of the whole row.

Duplicate rows have the same hash, and the sample is independent of row order and partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import row_hash
from paysieve.operators.ranking import top_n_per_group

_STRATUM_COLUMNS = ["location_region", "anomaly"]
_Z_FOR_95_PERCENT = 1.96


def estimate_region_risk(
    transactions: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate mean risk per region from a sample of distinct rows, with a 95% ``margin`` of error.

    The input may contain duplicates. They are dropped after sampling, so only the sample is shuffled.
    """
    uniform_hash = row_hash(transactions.columns, seed) / 2.0**64 + 0.5
    row_count = F.count("*")
    return (
        transactions.filter(uniform_hash < fraction)
        .distinct()
        .groupBy("location_region")
        .agg(
            row_count.alias("sample_rows"),
            F.avg("risk_score").alias("risk_estimate"),
            (_Z_FOR_95_PERCENT * F.stddev_samp("risk_score") / F.sqrt(row_count)).alias(
                "margin"
            ),
        )
    )


def draw_stratified_sample(df: DataFrame, size: int = 20, seed: int = 1) -> DataFrame:
    """Sample ``size`` rows of a clean table per region and anomaly label, adding stratum sizes."""
    sample = top_n_per_group(
        df, _STRATUM_COLUMNS, size, [row_hash(df.columns, seed), *df.columns]
    )
    stratum_sizes = df.groupBy(_STRATUM_COLUMNS).agg(F.count("*").alias("stratum_rows"))
    return sample.join(stratum_sizes, _STRATUM_COLUMNS).select(
        *df.columns, F.col("position").alias("draw_no"), "stratum_rows"
    )
