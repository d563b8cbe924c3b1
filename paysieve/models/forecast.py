"""Daily sales count forecasts by region."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import alias_columns
from paysieve.functions.payments import is_type
from paysieve.functions.utc import DAY, period_index
from paysieve.reports.risk import REGION_COLUMN
from paysieve.schema import SALE
from paysieve.sources.scratch import materialize_with_metrics


def forecast_sales(
    clean_df: DataFrame, days: int = 14, half_life_days: float = 14
) -> DataFrame:
    """Return each region's ``expected_sales`` and ``actual_sales`` for the last ``days`` days.

    Only earlier days are used for training, with exponentially decaying weights. The forecast is
    the overall mean for that weekday times the region's share of sales, so weekly seasonality is
    pooled across small and large regions. Actuals far below it suggest an incomplete data load.
    """
    daily_sales, metrics = materialize_with_metrics(
        clean_df.groupBy(
            REGION_COLUMN, period_index("timestamp", DAY).cast("int").alias("day_no")
        ).agg(F.count_if(is_type(SALE)).alias("sales")),
        last_day=F.coalesce(F.max("day_no"), F.lit(0)),
    )
    holdout_start = metrics["last_day"] - days + 1
    day_no = F.col("day_no")
    weekday = F.pmod("day_no", F.lit(7)).alias("weekday")
    weight = F.pow(0.5, (holdout_start - day_no) / half_life_days)
    weighted_sales = F.sum(weight * F.col("sales"))
    mean_sales = F.try_divide(weighted_sales, F.sum(weight))

    train_df = daily_sales.filter(day_no < holdout_start)
    daily_totals = train_df.groupBy("day_no").agg(F.sum("sales").alias("sales"))
    weekday_means = daily_totals.groupBy(weekday).agg(mean_sales.alias("weekday_sales"))
    region_volumes = (
        train_df.filter(F.col("sales") > 0)
        .groupBy(REGION_COLUMN)
        .agg(weighted_sales.alias("volume"))
    )

    region_share = F.try_divide("volume", daily_totals.agg(weighted_sales).scalar())
    # With less than a week of history, unseen weekdays fall back to the overall daily mean.
    baseline = F.coalesce("weekday_sales", daily_totals.agg(mean_sales).scalar())
    holdout_days = F.explode(
        F.sequence(F.lit(holdout_start), F.lit(metrics["last_day"]))
    )
    output_columns = alias_columns(
        day=F.date_from_unix_date(day_no),
        actual_sales=F.coalesce("sales", F.lit(0)),
        expected_sales=F.coalesce(region_share * baseline, F.lit(0.0)),
    )
    return (
        region_volumes.withColumn("day_no", holdout_days)
        .select("*", weekday)
        .join(weekday_means, "weekday", "left")
        .join(daily_sales, [REGION_COLUMN, "day_no"], "left")
        .select(REGION_COLUMN, *output_columns)
    )
