"""Helpers for building small inputs and comparing results. All rows are synthetic."""

from __future__ import annotations

import math
import os
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from paysieve.schema import COLUMNS, TRANSACTION_SCHEMA
from paysieve.sources.folder import Folder

NAN = float("nan")
INF = float("inf")
START = datetime(2024, 3, 1, tzinfo=UTC)
HEADER = ",".join(COLUMNS)


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def at(**offset: float) -> datetime:
    return START + timedelta(**offset)


def payment(sender="a", receiver="b", amount=10.0, timestamp=START, **changes) -> dict:
    values = [timestamp, sender, receiver, amount, "sale", "north", "10.10", 3, 20.0]
    return dict(zip(COLUMNS, [*values, "steady", "25-34", 40.0, "normal"])) | changes


def message(
    number: int, batch_no: int, sender="a", receiver="b", amount="10", **changes
) -> dict:
    envelope = {"message_id": number, "batch_no": batch_no, "arrived_at": START}
    return envelope | payment(sender, receiver, amount, **changes)


def csv_line(columns=tuple(COLUMNS), **changes) -> str:
    row = payment(timestamp="2024-03-01 00:00:00") | changes
    return ",".join(str(row[name]) for name in columns)


def table(
    spark: SparkSession, rows: Iterable[dict], schema=TRANSACTION_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema))


def write_parquet(path: Path, rows: Iterable[dict], schema: StructType | str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)


def write_lines(path: Path, *lines: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def get_parquet_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each Parquet file under a directory."""
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC regardless of the system time zone."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row.values()) for row in collect_dicts(df)]


def run_duckdb_sql(query: str, directory: str | Path) -> pa.Table:
    connection = duckdb.connect()
    for path in Path(directory).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{source}'")
    return connection.sql(query).to_arrow_table()


def assert_matches_duckdb(df: DataFrame, query: str, directory: str | Path) -> int:
    """Assert that column names, types and rows match DuckDB's result, and return the row count."""
    actual = df.toArrow()
    expected = run_duckdb_sql(query, directory)
    assert _schema_signature(actual) == _schema_signature(expected)
    assert_same_rows(
        *[[row.values() for row in result.to_pylist()] for result in (actual, expected)]
    )
    return len(actual)


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that two multisets of rows are equal within floating-point tolerance."""
    actual = _normalize_and_sort_rows(actual)
    expected = _normalize_and_sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan")[0]
    )


@contextmanager
def work_done(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of metrics for the Spark jobs run in the block, populated on exit with
    ``read``, ``shuffled`` and ``written`` row counts and ``shuffled_bytes``.
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {sid for job in jobs for sid in job.stageIds}:
        # Long sessions evict skipped stages from the status store. They did no work, so ignore them.
        with suppress(Py4JJavaError):
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            metrics.update(read=stage.inputRecords(), written=stage.outputRecords())
            metrics.update(shuffled=stage.shuffleWriteRecords())
            metrics.update(shuffled_bytes=stage.shuffleWriteBytes())


@contextmanager
def settings(spark: SparkSession, changes: dict[str, object]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def failing_publication(after: int = 0) -> Iterator[None]:
    """Inject a failure when a job commits its progress, letting the first ``after`` commits succeed."""
    original_publish = Folder.publish_text
    allowed_calls = iter(range(after))

    def publish_or_fail(*args) -> None:
        if next(allowed_calls, None) is None:
            raise OSError("made-up fault")
        original_publish(*args)

    with patch.object(Folder, "publish_text", publish_or_fail):
        yield


def _to_arrow_table(rows: Iterable[dict], schema: StructType | str) -> pa.Table:
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema))


def _schema_signature(arrow_table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        if pa.types.is_list(dtype):
            return f"list of {format_type(dtype.value_type)}"
        return "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)

    return [(field.name, format_type(field.type)) for field in arrow_table.schema]


def _normalize_and_sort_rows(rows: DataFrame | Iterable) -> list[tuple]:
    def normalize_value(value: object) -> object:
        if isinstance(value, datetime) and value.tzinfo:
            return value.astimezone(UTC).replace(tzinfo=None)
        return value

    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            "" if isinstance(value, float) else repr(value) for value in row
        ]
        return non_float_key, [
            f"{value + 0.0:.7g}" for value in row if isinstance(value, float)
        ]

    rows = collect_tuples(rows) if isinstance(rows, DataFrame) else rows
    return sorted((tuple(map(normalize_value, row)) for row in rows), key=sort_key)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
