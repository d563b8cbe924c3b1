"""Read and write Parquet tables, and resolve their paths in a data directory."""

from __future__ import annotations

import re
from collections.abc import Sequence
from pathlib import PurePosixPath
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from paysieve.schema import (
    COLUMNS,
    FEED_SCHEMA,
    TRANSACTION_SCHEMA,
    conform,
    require_columns,
)
from paysieve.sources.folder import Folder

# Matches Parquet part files, success markers, checksums, metadata on merged batches, and
# temporary files left by an interrupted write.
_TABLE_FILE = re.compile(
    r"(\w+=[^/]*/)*(part-[^/]*\.parquet|_SUCCESS|\.[^/]*\.crc)|(_temporary|\w*_batches)/.*"
)


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path in ``data_dir``, which may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    required_columns: Sequence[str] = (),
) -> DataFrame:
    """Read a table with its stored schema and validate that it has ``required_columns``."""
    path = table_path(data_dir, table_name)
    df = spark.read.parquet(path)
    require_columns(df, required_columns, path)
    return df


def read_typed(
    spark: SparkSession, path: str, schema: StructType = TRANSACTION_SCHEMA
) -> DataFrame:
    """Read Parquet and cast it to ``schema``, regardless of the stored types.

    Passing the schema to the reader would fail on type mismatches and read a missing column as
    nulls. Instead, values are cast after the scan, and a missing column raises an error naming it.
    """
    source_df = spark.read.parquet(path)
    require_columns(source_df, schema.names, path)
    return conform(source_df, schema)


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw transaction export, parsed but not cleaned."""
    return read_table(spark, data_dir, "transactions", COLUMNS).select(COLUMNS)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed messages that arrived after the export."""
    return read_table(spark, data_dir, "txn_feed", FEED_SCHEMA.names)


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived, uncleaned transactions and cast them to the transaction schema."""
    return read_typed(spark, table_path(data_dir, "txn_archive"))


def build_partitioned_writer(
    df: DataFrame, partition_by: Sequence[str]
) -> DataFrameWriter:
    """Return a writer that rebalances to avoid small files and split up skewed partitions."""
    if not partition_by:
        return df.write
    return df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)


def overwrite_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as Parquet, overwriting the previous run's output.

    Overwriting clears the directory, so this raises ``FileExistsError`` if any file under ``path``
    is not part of a table written by Spark, or if ``df`` reads from ``path``.
    """
    folder = Folder(df.sparkSession, path)
    for name in folder.files():
        if not _TABLE_FILE.fullmatch(name):
            raise FileExistsError(
                f"{path} holds {name}, so it is not a table to replace"
            )
    if folder.exists() and any(
        is_within_folder(file, folder.address) for file in df.inputFiles()
    ):
        raise FileExistsError(
            f"{path} holds the input of the table that would replace it"
        )
    build_partitioned_writer(df, partition_by).mode("overwrite").parquet(path)


def store(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` with ``overwrite_table`` and read the result back."""
    overwrite_table(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_within_folder(uri: str, folder_uri: str) -> bool:
    """Return whether the fully qualified ``uri`` equals ``folder_uri`` or is nested under it."""
    child = urlsplit(uri)
    parent = urlsplit(folder_uri)
    return child[:2] == parent[:2] and PurePosixPath(child.path).is_relative_to(
        parent.path
    )


def is_plain_table(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` directly contains Parquet files or partition directories."""
    return any(
        "=" in name or name.endswith(".parquet") for name in Folder(spark, path).names()
    )


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the last ``store`` to ``path`` completed and left a ``_SUCCESS`` marker."""
    return Folder(spark, path).exists("_SUCCESS")
