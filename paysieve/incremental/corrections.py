"""Upsert a feed's new, corrected and cancelled payments into the stored clean table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paysieve.functions.columns import is_complete
from paysieve.functions.utc import utc_day
from paysieve.operators.joins import Lookup
from paysieve.schema import (
    COLUMNS,
    FEED_SCHEMA,
    PAYMENT_DETAILS,
    PAYMENT_KEY,
    TRANSACTION_SCHEMA,
    conform,
)
from paysieve.sources.versioned_table import VersionedTable

# Messages for the same payment are ordered by these columns; the greatest takes precedence.
_PRECEDENCE_COLUMNS = ["batch_no", "arrived_at", "message_id"]
_SCHEMA = StructType(
    [*TRANSACTION_SCHEMA, *[FEED_SCHEMA[name] for name in _PRECEDENCE_COLUMNS]]
)


def get_latest_messages(messages: DataFrame) -> DataFrame:
    """Return the latest message for each payment."""
    return (
        messages.groupBy(PAYMENT_KEY)
        .agg(F.max(F.struct(*_PRECEDENCE_COLUMNS, *PAYMENT_DETAILS)).alias("message"))
        .select(*PAYMENT_KEY, "message.*")
    )


class CorrectedTable:
    """A clean table in which each payment's latest message replaces all its earlier rows.

    If the latest message fails validation, the payment is deleted. The message is kept as a
    tombstone so that replaying an older message cannot restore the payment.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, _SCHEMA, part=utc_day())

    def create(self, clean_df: DataFrame) -> None:
        """Initialize the table from ``clean_df``, replacing any existing data."""
        null_columns = {
            name: F.lit(None).cast(_SCHEMA[name].dataType)
            for name in _PRECEDENCE_COLUMNS
        }
        version = self._table.latest()
        self._table.commit(
            version + 1, clean_df.withColumns(null_columns), self._table.parts(version)
        )

    def apply(self, feed: DataFrame) -> None:
        """Upsert the messages in ``feed``. Feeds can be applied in any order and safely replayed.

        Only the affected day partitions are rewritten, and the commit is atomic.
        """
        version = self._table.latest()
        incoming_df = conform(feed, _SCHEMA).dropna(subset=PAYMENT_KEY)
        days = self._table.parts_hit_by(incoming_df, version)
        existing_df = self._table.read(version, days)
        has_message_id = F.col("message_id").isNotNull()
        latest = Lookup(
            get_latest_messages(
                incoming_df.unionByName(existing_df.filter(has_message_id))
            )
        )
        unchanged_df = latest.attach(
            existing_df.filter(~has_message_id), PAYMENT_KEY, "left_anti"
        )
        self._table.commit(
            version + 1, unchanged_df.unionByName(latest.table), replacing=days
        )

    def read(self) -> DataFrame:
        """Return the clean rows with their source ``message_id`` (null for initial rows)."""
        is_valid = is_complete(TRANSACTION_SCHEMA) & (F.col("amount") > 0)
        return self._table.read().filter(is_valid).select(*COLUMNS, "message_id")
