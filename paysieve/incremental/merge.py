"""Insert-only merge of a feed's new rows into the stored clean table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from paysieve.functions.utc import utc_day
from paysieve.operators.cleaning import clean, filter_valid
from paysieve.schema import COLUMNS, TRANSACTION_SCHEMA
from paysieve.sources.daily_table import DailyTable
from paysieve.sources.folder import Folder
from paysieve.sources.scratch import materialize, materialize_with_metrics

_MERGED_SCHEMA = StructType(
    [*TRANSACTION_SCHEMA, StructField("first_batch", IntegerType())]
)


class BatchOrderError(ValueError):
    """Raised when a late batch cannot be applied with the same result as in-order processing."""


class BatchLedger:
    """Tracks a job's completed batches by batch number, message count and checksum.

    A batch becomes pending again if its messages change, for example when a second file arrives.
    """

    def __init__(self, spark: SparkSession, table_path: str, job: str):
        self._notes = Folder(spark, f"{table_path}/_batches/{job}")

    def pending(self, feed: DataFrame) -> dict[int, str]:
        """Map each pending batch in ``feed`` to its completion marker name, in ascending order."""
        checksum = F.sum(F.xxhash64("message_id").cast("decimal(38, 0)"))
        marker = F.concat_ws("_", "batch_no", F.count("*"), checksum)
        completed_markers = set(self._notes.names())
        batches = sorted(feed.groupBy("batch_no").agg(marker).collect())
        return {
            batch_no: marker
            for batch_no, marker in batches
            if marker not in completed_markers
        }

    def finish(self, batches: Mapping[int, str]) -> None:
        """Write completion markers for batches returned by ``pending``."""
        for marker in batches.values():
            self._notes.publish_text(marker, "")


class MergedTable(DailyTable):
    """The clean table with the ``first_batch`` each row appeared in (null for initial rows)."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, _MERGED_SCHEMA)
        self._ledger = BatchLedger(spark, path, "merged")

    def create(self, clean_df: DataFrame) -> None:
        """Initialize the table from ``clean_df``, clearing existing data and batch history."""
        super().create(clean_df.withColumn("first_batch", F.lit(None).cast("int")))

    def merge(self, feed: DataFrame) -> list[int]:
        """Merge the feed's new and changed batches, and return their numbers.

        Batches are merged in one pass, with the same result as merging them in ascending order.
        A batch is marked complete only after its rows are written, and a retry inserts only the
        missing rows. Stored rows are immutable, so if a late batch contains a row already
        attributed to a later batch, nothing is written and ``BatchOrderError`` is raised.
        """
        pending = self._ledger.pending(feed)
        if pending:
            incoming_df = feed.filter(F.col("batch_no").isin(*pending)).select(
                *COLUMNS, "batch_no"
            )
            deduplicated_df = materialize(
                filter_valid(incoming_df)
                .groupBy(COLUMNS)
                .agg(F.min("batch_no").alias("first_batch"))
            )
            existing_df = self.held(deduplicated_df).select(
                *COLUMNS, F.struct("first_batch").alias("held")
            )
            is_late = F.col("first_batch") < F.col("held.first_batch")
            joined_df, late_metrics = materialize_with_metrics(
                deduplicated_df.join(existing_df, COLUMNS, "left"),
                batch=F.min(F.when(is_late, F.col("first_batch"))),
            )
            if late_metrics["batch"] is not None:
                raise BatchOrderError(
                    f"Batch {late_metrics['batch']} has rows that {self.path} credits to a later batch; "
                    "start the table afresh and merge the batches together"
                )
            self.append(joined_df.filter("held IS NULL"))
        self._ledger.finish(pending)
        return list(pending)


def backfill(table: DailyTable, feed: DataFrame) -> DataFrame:
    """Append the feed's new clean rows, regardless of age, and return a summary for every day.

    A day is ``touched`` if rows were added to it; all other day partitions are left unchanged.
    """
    new_rows = materialize(table.unseen(clean(feed.select(COLUMNS))))
    table.append(new_rows)
    inserted_counts = new_rows.groupBy(utc_day().alias("day")).agg(
        F.count("*").alias("gained")
    )
    daily_totals = (
        table.read()
        .groupBy("day")
        .agg(F.count("*").alias("rows_after"), F.sum("amount").alias("total_amount"))
    )
    return daily_totals.join(inserted_counts, "day", "left").select(
        "day",
        (F.col("rows_after") - F.coalesce("gained", F.lit(0))).alias("rows_before"),
        "rows_after",
        "total_amount",
        F.col("gained").isNotNull().alias("touched"),
    )
