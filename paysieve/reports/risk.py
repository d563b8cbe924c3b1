"""Risk score reports. Windows run over daily or monthly aggregates, never individual payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.functions.payments import RISK_BANDS, is_flagged, risk_band
from paysieve.functions.utc import utc_day, utc_month
from paysieve.operators.ranking import interpolated_percentile, ranked_values
from paysieve.schema import FLAGGED

REGION_COLUMN = "location_region"

_ANOMALY_LABELS = ["normal", "watch", FLAGGED]
_PERCENTILES = {"median_risk": 0.5, "p90_risk": 0.9, "p99_risk": 0.99}


def risk_totals(clean: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute ``txn_count`` and ``risk_sum`` per group. Unlike means, these are additive."""
    return clean.groupBy(*keys).agg(
        F.count("*").alias("txn_count"), F.sum("risk_score").alias("risk_sum")
    )


def mean_risk() -> Column:
    """Derive ``avg_risk_score`` from the columns produced by ``risk_totals``."""
    return (F.col("risk_sum") / F.col("txn_count")).alias("avg_risk_score")


def merge_risk_totals(totals: DataFrame, *keys: str) -> DataFrame:
    """Re-aggregate ``risk_totals`` output by ``keys`` and add the mean risk."""
    sums = [F.sum(name).alias(name) for name in ("txn_count", "risk_sum")]
    return totals.groupBy(*keys).agg(*sums).select("*", mean_risk())


def risk_cube(clean: DataFrame) -> DataFrame:
    """Build a cube of volume, exact sender counts and mean risk by region, type and age group.

    Rows are pre-aggregated per sender, so only those totals are expanded for each grouping set.
    """
    dimensions = [REGION_COLUMN, "transaction_type", "age_group"]
    per_sender = clean.groupBy(*dimensions, "sending_address").agg(
        F.count("*").alias("rows"),
        F.sum("amount").alias("amount"),
        F.sum("risk_score").alias("risk_sum"),
    )
    return per_sender.cube(*dimensions).agg(
        F.sum("rows").alias("txn_count"),
        F.count_distinct("sending_address").alias("sender_count"),
        F.sum("amount").alias("total_amount"),
        (F.sum("risk_sum") / F.sum("rows")).alias("avg_risk_score"),
    )


def rolling_risk(clean: DataFrame) -> DataFrame:
    """Compute each region's daily mean risk and seven-day rolling mean, weighted by row count."""
    window_7d = (
        Window.partitionBy(REGION_COLUMN)
        .orderBy(F.unix_date("day"))
        .rangeBetween(-6, 0)
    )
    txn_count_7d = F.sum("txn_count").over(window_7d)
    return risk_totals(clean, REGION_COLUMN, utc_day().alias("day")).select(
        REGION_COLUMN,
        "day",
        "txn_count",
        mean_risk(),
        txn_count_7d.alias("txn_count_7d"),
        (F.sum("risk_sum").over(window_7d) / txn_count_7d).alias("avg_risk_7d"),
    )


def monthly_rank(clean: DataFrame) -> DataFrame:
    """Rank regions by mean risk per month, including their rank in the previous calendar month."""
    monthly = risk_totals(clean, utc_month().alias("month"), REGION_COLUMN)
    # Round to six decimals so floating-point summation order cannot break ties between means.
    rank_window = Window.partitionBy("month").orderBy(
        F.round("avg_risk_score", 6).desc(), REGION_COLUMN
    )
    region_window = Window.partitionBy(REGION_COLUMN).orderBy("month")
    is_consecutive = F.lag("month").over(region_window) == F.add_months("month", -1)
    return (
        monthly.select("month", REGION_COLUMN, "txn_count", mean_risk())
        .withColumn("risk_rank", F.row_number().over(rank_window))
        .withColumn(
            "previous_rank",
            F.when(is_consecutive, F.lag("risk_rank").over(region_window)),
        )
    )


def risk_percentiles(clean: DataFrame) -> DataFrame:
    """Compute each region's exact median, p90 and p99 risk, and its amount-weighted mean risk."""
    scores = ranked_values(
        clean, [REGION_COLUMN], "risk_score", F.sum("amount").alias("amount")
    )
    return scores.groupBy(REGION_COLUMN).agg(
        F.sum("rows").alias("txn_count"),
        *[
            interpolated_percentile("risk_score", p).alias(name)
            for name, p in _PERCENTILES.items()
        ],
        (F.sum(F.col("amount") * F.col("risk_score")) / F.sum("amount")).alias(
            "weighted_avg_risk"
        ),
    )


def risk_drift(clean: DataFrame, baseline: DataFrame) -> DataFrame:
    """Compute each region's monthly population stability index (PSI) against ``baseline``.

    Add-one smoothing of both risk band distributions keeps the index finite for empty bands.
    Regions missing from the baseline are excluded.
    """
    current = _band_shares(clean, "current", REGION_COLUMN, utc_month().alias("month"))
    psi_terms = F.zip_with(
        "current_shares", "baseline_shares", lambda p, q: (p - q) * F.log(p / q)
    )
    return current.join(
        _band_shares(baseline, "baseline", REGION_COLUMN), REGION_COLUMN
    ).select(
        REGION_COLUMN,
        "month",
        "current_rows",
        "baseline_rows",
        F.aggregate(psi_terms, F.lit(0.0), lambda acc, term: acc + term).alias(
            "stability_index"
        ),
    )


def anomaly_share_by_risk_band(clean: DataFrame) -> DataFrame:
    """Compute anomaly label counts and the flagged share per region and risk band."""
    anomaly = F.col("anomaly")
    return clean.groupBy(REGION_COLUMN, risk_band().alias("risk_band")).agg(
        *[
            F.count_if(anomaly == label).alias(f"{label}_count")
            for label in _ANOMALY_LABELS
        ],
        F.count_if(~anomaly.isin(_ANOMALY_LABELS)).alias("other_count"),
        (F.count_if(is_flagged()) / F.count("*")).alias("flagged_share"),
    )


def _band_shares(clean: DataFrame, prefix: str, *keys: Column | str) -> DataFrame:
    band_counts = F.array(
        *[F.expr(f"count_if(band = {band})") for band in range(RISK_BANDS)]
    )
    count_col = f"{prefix}_rows"
    shares_col = f"{prefix}_shares"
    return (
        clean.withColumn("band", risk_band())
        .groupBy(*keys)
        .agg(F.count("*").alias(count_col), band_counts.alias(shares_col))
        .withColumn(
            shares_col,
            F.transform(
                shares_col, lambda n: (n + 1) / (F.col(count_col) + RISK_BANDS)
            ),
        )
    )
