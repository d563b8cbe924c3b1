"""Per-batch snapshots of the region risk report, updated incrementally from stored totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.incremental.merge import BatchLedger, BatchOrderError, MergedTable
from paysieve.reports.risk import REGION_COLUMN, merge_risk_totals, risk_totals
from paysieve.sources.versioned_table import DEFAULT_PARTITION, VersionedTable

_SCHEMA = "batch_no INT, location_region STRING, txn_count BIGINT, risk_sum DOUBLE, avg_risk_score DOUBLE"
_KEY = ["batch_no", REGION_COLUMN]


class RegionRiskHistory:
    """Stores a clean table and each region's cumulative totals per batch under ``base_path``."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.table = MergedTable(spark, f"{base_path}/clean")
        self._reports = VersionedTable(
            spark, f"{base_path}/reports", _SCHEMA, F.col("batch_no")
        )
        self._ledger = BatchLedger(spark, self.table.path, "reported")

    def create(self, clean_df: DataFrame) -> None:
        """Reset the history from ``clean_df``, storing its totals under a null batch number."""
        self.table.create(clean_df)
        initial_df = merge_risk_totals(_totals_by_batch(self.table.read()), *_KEY)
        self._reports.commit(
            self._reports.latest() + 1, initial_df, replacing=self._reports.parts()
        )

    def update(self, feed: DataFrame) -> None:
        """Write a report for each new batch by adding its new rows to the last stored totals.

        If a reported batch receives more messages, its report and all later ones are recomputed.
        Raises ``BatchOrderError`` if a batch first arrives after a later batch has been reported.
        """
        pending = self._ledger.pending(feed)
        if not pending:
            return
        version = self._reports.latest()
        first_pending = min(pending)
        reported = {
            int(partition)
            for partition in self._reports.parts(version)
            if partition != DEFAULT_PARTITION
        }
        for batch_no in pending.keys() - reported:
            if batch_no < max(reported, default=batch_no):
                raise BatchOrderError(
                    f"Batch {batch_no} comes after the report on {max(reported)}"
                )

        incoming_df = feed.filter(F.col("batch_no").isin(*pending))
        # Rows merged by earlier runs may be in any day partition; file statistics prune the scan.
        is_all_new = (
            self.table.merge(incoming_df) == list(pending)
            and first_pending not in reported
        )
        merged_df = (
            self.table.read_days_of(incoming_df) if is_all_new else self.table.read()
        )
        previous_batch = max(
            (batch_no for batch_no in reported if batch_no < first_pending),
            default=DEFAULT_PARTITION,
        )
        previous_totals = self._reports.read(version, [str(previous_batch)]).drop(
            "avg_risk_score"
        )
        partial_totals = _totals_by_batch(
            merged_df.filter(F.col("first_batch") >= first_pending)
        ).unionByName(previous_totals.withColumn("batch_no", F.lit(first_pending)))
        batches_to_report = [
            batch_no
            for batch_no in reported | pending.keys()
            if batch_no >= first_pending
        ]
        target_batches = F.filter(
            F.lit(batches_to_report), lambda batch_no: batch_no >= F.col("batch_no")
        )
        reports = merge_risk_totals(
            partial_totals.withColumn("batch_no", F.explode(target_batches)), *_KEY
        )
        self._reports.commit(
            version + 1, reports, replacing=map(str, batches_to_report)
        )
        self._ledger.finish(pending)

    def read(self) -> DataFrame:
        """Return each region's transaction count and average risk score as of each batch."""
        return (
            self._reports.read().filter(F.col("batch_no").isNotNull()).drop("risk_sum")
        )


def _totals_by_batch(df: DataFrame) -> DataFrame:
    return risk_totals(df, F.col("first_batch").alias("batch_no"), REGION_COLUMN)
