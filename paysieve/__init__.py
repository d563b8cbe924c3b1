"""Quality checks, cleaning and risk analytics for payment transactions, on Apache Spark."""

from paysieve.operators.cleaning import clean
from paysieve.operators.ranking import rank_by_mean
from paysieve.quality.metrics import quality_report
from paysieve.schema import TRANSACTION_SCHEMA, MissingColumnsError, conform
from paysieve.session import build_session

__all__ = [
    "TRANSACTION_SCHEMA",
    "MissingColumnsError",
    "build_session",
    "clean",
    "conform",
    "quality_report",
    "rank_by_mean",
]
