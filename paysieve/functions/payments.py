"""Business logic expressions shared across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paysieve.schema import FLAGGED, SALE

RISK_BANDS = 10
_BAND_WIDTH = 10


def is_type(transaction_type: str = SALE) -> Column:
    """Check for an exact match on ``transaction_type``, including case and whitespace."""
    return F.col("transaction_type") == transaction_type


def is_flagged() -> Column:
    """Check whether the upstream anomaly label is exactly ``flagged``."""
    return F.col("anomaly") == FLAGGED


def is_self_payment() -> Column:
    """Check whether the sending and receiving addresses are the same."""
    return F.col("sending_address") == F.col("receiving_address")


def risk_band() -> Column:
    """Bucket the 0 to 100 risk score into ten equal-width bands, clamping out-of-range scores."""
    band = F.floor(F.col("risk_score") / _BAND_WIDTH)
    return F.least(F.greatest(band, F.lit(0)), F.lit(RISK_BANDS - 1)).cast("int")
