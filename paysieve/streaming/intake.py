"""Streaming jobs that clean incoming data and monitor its quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paysieve.functions.columns import alias_columns, null_cells
from paysieve.functions.utc import utc_day
from paysieve.operators.combining import union_by_name
from paysieve.operators.joins import filter_by_matching_keys
from paysieve.plans.jobs import store_refusals
from paysieve.quality.metrics import COUNTS, conformity_percentage, is_invalid
from paysieve.schema import COLUMNS, RAW_SCHEMA
from paysieve.sources.csv_files import CsvDelivery, EmptyDeliveryError
from paysieve.sources.daily_table import DailyTable
from paysieve.sources.text_files import escape_glob_path, naming_unreadable_files
from paysieve.streaming.job import StreamJob

_ORIGINALS_SCHEMA = (
    StructType([*RAW_SCHEMA]).add("batch_no", "integer").add("ousted", "integer")
)
_METRICS_SCHEMA = ", ".join(
    [
        "batch_no INT",
        *[f"{name} BIGINT" for name in COUNTS],
        "conformity_percentage DOUBLE",
    ]
)


class CsvCleaner(StreamJob):
    """Appends cleaned, deduplicated records from incoming CSV files to a Parquet table.

    Files missing a required column are skipped and logged in ``refused_files``. The output table
    also serves as the job's state: a replayed micro-batch appends only rows not already written.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = DailyTable(spark, f"{self.folder}/clean")

    def absorb(self, batch_df: DataFrame, version: int) -> None:
        # Safe to collect: there is one row per file, and the stream caps the files per micro-batch.
        paths = [escape_glob_path(file_id) for (file_id,) in batch_df.collect()]
        try:
            delivery = CsvDelivery(self.spark, paths).screen()
        except EmptyDeliveryError:
            return
        with naming_unreadable_files():
            self.table.append(self.table.unseen(delivery.clean()))
        store_refusals(delivery, f"{self.folder}/refused_files/batch={version}")

    def result(self) -> DataFrame:
        return self.table.read().select(COLUMNS)


class QualityMonitor(StreamJob):
    """Maintains data quality metrics per delivery, counting duplicates of any earlier row.

    A row's original is its first occurrence, in the lowest ``batch_no`` containing it. If the row
    arrives late in a lower batch, the original is reassigned and both batches are corrected.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._originals = self._table("originals", _ORIGINALS_SCHEMA, utc_day())
        self._metrics = self._table("metrics", _METRICS_SCHEMA)

    def absorb(self, batch_df: DataFrame, version: int) -> None:
        originals_df = self._originals.commit(
            version, self._new_originals(batch_df, version)
        ).rows
        null_count = null_cells(COLUMNS)
        invalid = is_invalid(batch_df)
        # Count every row as a duplicate first, then subtract one for each original.
        batch_counts_df = batch_df.groupBy("batch_no").agg(
            F.count("*").alias("total_records"),
            F.sum(null_count).alias("null_counts"),
            F.count("*").alias("duplicate_count"),
            F.count_if(invalid).alias("invalid_count"),
        )
        delta = F.col("gain")
        adjustments_df = originals_df.select(
            ((null_count == 0) & ~invalid).cast("int").alias("valid"),
            F.expr("stack(2, batch_no, 1, ousted, -1) AS (batch_no, gain)"),
        ).select(
            "batch_no",
            *alias_columns(
                duplicate_count=-delta, valid_records=delta * F.col("valid")
            ),
        )
        metrics_df = (
            union_by_name(
                [
                    self._metrics.read(version - 1),
                    batch_counts_df,
                    adjustments_df.dropna(),
                ]
            )
            .groupBy("batch_no")
            .agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in COUNTS])
            .withColumn("conformity_percentage", conformity_percentage())
        )
        self._metrics.commit(
            version, metrics_df, replacing=self._metrics.parts(version - 1)
        )

    def result(self) -> DataFrame:
        return self._metrics.read()

    def _new_originals(self, batch_df: DataFrame, version: int) -> DataFrame:
        """Return rows that are new, or whose ``batch_no`` is below the stored one (``ousted``)."""
        day_parts = self._originals.parts_hit_by(batch_df, version - 1)
        matched_df = filter_by_matching_keys(
            self._originals.read(version - 1, day_parts), batch_df, COLUMNS
        )
        previous_df = matched_df.select(*COLUMNS, *alias_columns(ousted="batch_no"))
        return (
            union_by_name([batch_df.select(*COLUMNS, "batch_no"), previous_df])
            .groupBy(COLUMNS)
            .agg(F.min("batch_no").alias("batch_no"), F.min("ousted").alias("ousted"))
            .filter(F.col("ousted").isNull() | (F.col("batch_no") < F.col("ousted")))
        )
