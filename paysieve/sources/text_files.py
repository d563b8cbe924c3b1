"""Read text files as lines tagged with their source file. ``file_id`` is the file's URI.

Nothing here assumes that two scans produce the same input splits, so executors can be added or lost.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark import RDD
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysieve.functions.columns import alias_columns
from paysieve.operators.joins import Lookup
from paysieve.operators.ordered import ROW_NUMBER_BITS, before_here
from paysieve.sources.scratch import materialize

Paths = str | list[str]

# Files up to this size can be numerous, so they share tasks when their first lines are read.
SMALL_FILE_BYTES = 4 * 2**20
# Limits open file handles: a partially read file stays open until its task ends.
_FILES_PER_TASK = 32

_SPLIT_KEY = ["file_id", "split_start"]
_WHOLE_FILE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "64g",
    "spark.sql.files.openCostInBytes": "64g",
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
}


class UnreadableInputError(OSError):
    """Raised when an input file cannot be read in full."""


@contextmanager
def naming_unreadable_files() -> Iterator[None]:
    """Re-raise file read failures as ``UnreadableInputError`` with the path and root cause."""
    try:
        yield
    except (Py4JJavaError, PySparkException) as error:
        if match := re.search(r"while reading file (\S+?)\.?\s", str(error)):
            raise UnreadableInputError(
                f"Cannot read {match[1]}: {root_cause(error)}"
            ) from error
        raise


def root_cause(error: BaseException) -> str:
    """Return the innermost cause in the Java stack trace, or else the error's first line."""
    causes = re.findall(r"^(?:Caused by)?: (.+)", str(error), re.MULTILINE)
    return causes[-1] if causes else str(error).partition("\n")[0]


class TextFiles:
    """Reader for the text files at or under ``paths``, which are listed once.

    ``lines`` contains each ``line`` with its ``file_id``, ``file_size`` and ``split_start``.
    """

    def __init__(self, spark: SparkSession, paths: Paths):
        self._spark, self._paths = spark, paths
        self.lines = _scan(spark, paths)

    def tops(self, count: int, file_ids: Sequence[str] | None = None) -> DataFrame:
        """Return the first ``count`` lines, with ``line_no``, of every file or just ``file_ids``.

        Reading stops after these lines, so the cost scales with the number of files rather than
        their size.
        """
        is_selected = (
            F.lit(True) if file_ids is None else F.col("file_id").isin(file_ids)
        )
        is_small = F.col("file_size") <= SMALL_FILE_BYTES
        large_df = self._read_tops(is_selected & ~is_small, count)
        if _has_partition_per_file(self._by_file.sparkSession):
            small_df = self._read_tops(is_selected & is_small, count)
            return small_df.coalesce(
                small_df.rdd.getNumPartitions() // _FILES_PER_TASK + 1
            ).union(large_df)
        # Small files share partitions here, so a per-partition limit would skip some of them.
        file_window = Window.partitionBy("file_id").orderBy("split_start", "row_id")
        return (
            self.lines.filter(is_selected & is_small)
            .withColumn("row_id", F.monotonically_increasing_id())
            .select(
                "file_id",
                F.row_number().over(file_window).cast("long").alias("line_no"),
                "line",
            )
            .filter(F.col("line_no") <= count)
            .union(large_df)
        )

    def numbered(self) -> DataFrame:
        """Return all lines with their ``line_no``. This materializes a copy in scratch storage.

        Line numbers are derived from positions within each split, so no task needs a whole file.
        """
        indexed_df = materialize(
            self.lines.withColumn("row_id", F.monotonically_increasing_id())
        )
        preceding_splits = before_here(
            Window.partitionBy("file_id").orderBy("split_start")
        )
        offset = F.coalesce(F.sum("lines").over(preceding_splits), F.lit(0)) - F.col(
            "first"
        )
        split_offsets = Lookup(
            indexed_df.groupBy(_SPLIT_KEY)
            .agg(*alias_columns(lines=F.count("*"), first=F.min("row_id")))
            .select(*_SPLIT_KEY, offset.alias("offset"))
        )
        joined_df = split_offsets.attach(indexed_df, _SPLIT_KEY)
        return joined_df.selectExpr("file_id", "row_id + offset + 1 AS line_no", "line")

    @cached_property
    def _by_file(self) -> DataFrame:
        """``lines`` with one partition per file. Input splits follow the configuration of the
        session that created the scan, regardless of which session executes it.
        """
        return _scan(_with_one_file_per_task(self._spark), self._paths)

    def _read_tops(self, file_filter: Column, count: int) -> DataFrame:
        line_no = F.monotonically_increasing_id() % 2**ROW_NUMBER_BITS + 1
        head_df = _local_limit(self._spark, self._by_file.filter(file_filter), count)
        numbered_df = head_df.withColumn("line_no", line_no).filter("split_start = 0")
        return numbered_df.select("file_id", "line_no", "line")


def escape_glob_path(address: str) -> str:
    """URL-decode a ``file_id`` and escape glob characters so the path matches only that file."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(address))


def _scan(spark: SparkSession, paths: Paths) -> DataFrame:
    try:
        df = spark.read.option("ignoreCorruptFiles", False).text(
            paths, recursiveFileLookup=True
        )
    except AnalysisException as error:
        raise FileNotFoundError(f"Cannot read CSV input at {paths}: {error}") from error
    return df.selectExpr(
        "_metadata.file_path AS file_id",
        "_metadata.file_size AS file_size",
        "_metadata.file_block_start AS split_start",
        "value AS line",
    )


def _with_one_file_per_task(spark: SparkSession) -> SparkSession:
    """Create a session that reads one file per task, leaving the caller's config unchanged."""
    original_to_df = RDD.toDF
    scan_session = spark.newSession()
    # Every new session monkey-patches RDD.toDF; keep it bound to the caller's session.
    RDD.toDF = original_to_df
    inherited_conf = dict(spark.conf.getAll.items() - scan_session.conf.getAll.items())
    for key, value in (inherited_conf | _WHOLE_FILE_SETTINGS).items():
        scan_session.conf.set(key, value)
    return scan_session


def _has_partition_per_file(spark: SparkSession) -> bool:
    """Return whether each file gets its own partition. Some platforms pin these settings."""
    return all(
        spark.conf.get(key) == value for key, value in _WHOLE_FILE_SETTINGS.items()
    )


def _local_limit(spark: SparkSession, rows: DataFrame, count: int) -> DataFrame:
    """Apply only the per-partition ``LocalLimit`` step of ``limit``. The DataFrame API does not
    expose it, and Spark feeds a Python function its whole partition even after it has returned.
    """
    local_limit_plan = rows.limit(count)._jdf.queryExecution().analyzed().child()
    dataset_class = spark._jvm.org.apache.spark.sql.classic.Dataset
    return DataFrame(
        dataset_class.ofRows(spark._jsparkSession, local_limit_plan), spark
    )
