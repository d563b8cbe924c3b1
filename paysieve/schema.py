"""Transaction schemas, and helpers to validate DataFrames and cast them to a schema."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from paysieve.functions.columns import column, quote_identifier
from paysieve.functions.parsing import convert


def _build_schema(types: dict[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# The 13 transaction columns, in schema order. All are nullable.
_DECLARED_TYPES = {
    "timestamp": TimestampType(),
    "sending_address": StringType(),
    "receiving_address": StringType(),
    "amount": DoubleType(),
    "transaction_type": StringType(),
    "location_region": StringType(),
    "ip_prefix": StringType(),
    "login_frequency": IntegerType(),
    "session_duration": DoubleType(),
    "purchase_pattern": StringType(),
    "age_group": StringType(),
    "risk_score": DoubleType(),
    "anomaly": StringType(),
}
_RAW_TYPES = _DECLARED_TYPES | {"amount": StringType()}
_ENVELOPE_TYPES = {
    "message_id": LongType(),
    "batch_no": IntegerType(),
    "arrived_at": TimestampType(),
}

COLUMNS = list(_DECLARED_TYPES)
TRANSACTION_SCHEMA = _build_schema(_DECLARED_TYPES)
# An export before cleaning: the amount is still a string.
RAW_SCHEMA = _build_schema(_RAW_TYPES)
# A feed message: a raw transaction plus its delivery metadata.
FEED_SCHEMA = _build_schema(_ENVELOPE_TYPES | _RAW_TYPES)

# Business key: rows with the same values in these columns are versions of one payment.
PAYMENT_KEY = ["timestamp", "sending_address", "receiving_address"]
PAYMENT_DETAILS = [name for name in COLUMNS if name not in PAYMENT_KEY]
# Columns that describe the sender rather than the payment.
SENDER_ATTRIBUTES = ["location_region", "ip_prefix", "purchase_pattern", "age_group"]

SALE = "sale"
REFUND = "refund"
FLAGGED = "flagged"


class MissingColumnsError(ValueError):
    """Raised when a table or file is missing required columns."""

    def __init__(self, source: str, missing: Iterable[str]):
        self.missing = list(missing)
        super().__init__(f"{source} lacks required columns: {', '.join(self.missing)}")


def require_columns(
    df: DataFrame, columns: Iterable[str], source: str = "The table"
) -> None:
    """Raise ``MissingColumnsError`` if ``df`` is missing any of ``columns``."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise MissingColumnsError(source, missing)


def conform(
    df: DataFrame,
    schema: StructType = TRANSACTION_SCHEMA,
    passthrough: Iterable[str] = (),
) -> DataFrame:
    """Match columns to ``schema`` by name and cast them to its types.

    Values that cannot be cast become null and no rows are dropped. The ``passthrough`` columns
    come first, unchanged; all other columns outside the schema are dropped.
    """
    require_columns(df, schema.names)

    def cast_field(field: StructField) -> Column | str:
        source_type = df.schema[field.name].dataType
        if source_type == field.dataType:
            return quote_identifier(field.name)
        return convert(column(field.name), source_type, field.dataType).alias(
            field.name
        )

    return df.select(*passthrough, *map(cast_field, schema))
