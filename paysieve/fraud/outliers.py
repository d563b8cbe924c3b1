"""Detection of unusually high amounts per region and transaction type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.operators.joins import Lookup
from paysieve.operators.ranking import ranked_values, value_at_rank
from paysieve.schema import PAYMENT_KEY

_PEER_GROUP_COLUMNS = ["location_region", "transaction_type"]


def compute_upper_fences(clean_df: DataFrame, reach: float = 3.0) -> DataFrame:
    """Compute the upper fence, Q3 + ``reach`` * IQR, per region and type using exact quartiles."""
    group_size = F.col("overall_rows")
    q1 = value_at_rank("amount", F.ceil(group_size / 4))
    q3 = value_at_rank("amount", F.ceil(group_size * 3 / 4))
    return (
        ranked_values(clean_df, _PEER_GROUP_COLUMNS, "amount")
        .groupBy(_PEER_GROUP_COLUMNS)
        .agg(F.round(q3 + reach * (q3 - q1), 2).alias("upper_fence"))
    )


def amount_outliers(transactions: DataFrame, reach: float = 3.0) -> DataFrame:
    """Return distinct transactions whose amount exceeds their group's upper fence.

    See ``compute_upper_fences``. The input may contain duplicates; the second pass deduplicates
    only the few outlier rows.
    """
    fences = Lookup(compute_upper_fences(transactions.distinct(), reach))
    return (
        fences.attach(transactions, _PEER_GROUP_COLUMNS)
        .filter(F.col("amount") > F.col("upper_fence"))
        .distinct()
        .select(*PAYMENT_KEY, *_PEER_GROUP_COLUMNS, "amount", "upper_fence")
    )
