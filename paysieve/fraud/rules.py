"""Association rules between transaction attributes and the flagged label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.payments import is_flagged
from paysieve.sources.scratch import materialize_with_metrics

ATTRIBUTES = [
    "transaction_type",
    "location_region",
    "ip_prefix",
    "purchase_pattern",
    "age_group",
]


def flagged_attribute_rules(clean: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return every rule with at least ``min_percent`` percent support, along with its ``lift``.

    A rule sets values for one or more ``ATTRIBUTES`` and leaves the rest null. Lift is the rule's
    flagged rate divided by the overall flagged rate. Rows are pre-aggregated by all attributes,
    so the 31 grouping sets are computed from those counts rather than from individual payments.
    """
    combination_counts, metrics = materialize_with_metrics(
        clean.groupBy(ATTRIBUTES).agg(
            F.count("*").alias("rows"), F.count_if(is_flagged()).alias("flagged")
        ),
        rows=F.sum("rows"),
        flagged_share=F.sum("flagged") / F.sum("rows"),
    )
    rules = combination_counts.cube(ATTRIBUTES).agg(
        F.sum("rows").alias("row_count"), F.sum("flagged").alias("flagged_count")
    )
    flagged_rate = F.col("flagged_count") / F.col("row_count")
    return (
        rules.dropna(how="all", subset=ATTRIBUTES)
        .filter(F.col("row_count") * 100 >= F.lit(metrics["rows"]) * min_percent)
        .withColumn(
            "lift",
            F.try_divide(flagged_rate, F.lit(metrics["flagged_share"]).cast("double")),
        )
    )
