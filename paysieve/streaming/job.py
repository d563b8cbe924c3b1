"""Streaming sources and the base class that starts, stops and resumes streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from paysieve.operators.cleaning import filter_valid
from paysieve.schema import COLUMNS, FEED_SCHEMA
from paysieve.sources.scratch import scratch_scope
from paysieve.sources.versioned_table import ChangelogTable, VersionedTable

# Limits how much is reprocessed after a restart, regardless of backlog size.
MAX_FILES_PER_BATCH = 10_000


def feed_stream(
    spark: SparkSession, path: str, max_files: int = MAX_FILES_PER_BATCH
) -> DataFrame:
    """Stream feed messages from Parquet files that land in a directory or match a glob."""
    return _build_stream_reader(spark, max_files).schema(FEED_SCHEMA).parquet(path)


def csv_stream(
    spark: SparkSession, path: str, max_files: int = MAX_FILES_PER_BATCH
) -> DataFrame:
    """Stream the ``file_id`` of each non-empty file landing in a directory, without opening it."""
    schema = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
    files_df = _build_stream_reader(spark, max_files).load(
        path, "binaryFile", schema, recursiveFileLookup=True
    )
    return files_df.filter("length > 0").selectExpr("_metadata.file_path AS file_id")


def filter_valid_transactions(messages_df: DataFrame) -> DataFrame:
    """Return the valid transactions in ``messages_df``, without deduplicating them."""
    return filter_valid(messages_df.select(COLUMNS))


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint, state and output in ``folder``.

    Micro-batch ``n`` reads version ``n - 1`` of the job's tables and commits version ``n``.
    On restart, Spark replays the unfinished micro-batch with the same batch ID, and versions
    that were already committed are skipped. This gives exactly-once semantics.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    @abstractmethod
    def absorb(self, batch_df: DataFrame, version: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored output as of the last completed micro-batch."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Trigger a micro-batch every ``interval``; if omitted, process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            stream_df.writeStream.foreachBatch(self._absorb_and_tidy_up)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def _absorb_and_tidy_up(self, batch_df: DataFrame, version: int) -> None:
        with scratch_scope(self.spark):
            self.absorb(batch_df, version)

    def _changing_table(
        self, name: str, schema: str, part: Column | None = None
    ) -> ChangelogTable:
        return ChangelogTable(self.spark, f"{self.folder}/{name}", schema, part)

    def _table(
        self, name: str, schema: StructType | str, part: Column | None = None
    ) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/{name}", schema, part)


def _build_stream_reader(spark: SparkSession, max_files: int) -> DataStreamReader:
    # By default, Spark silently skips files more than a week older than the newest one.
    return spark.readStream.options(maxFilesPerTrigger=max_files, maxFileAge="36500d")
