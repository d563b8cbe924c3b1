"""Validation checks for incoming CSV files, run before loading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from paysieve.functions.columns import pushdown_barrier
from paysieve.functions.parsing import (
    convert,
    parse_iso_timestamp,
    is_number,
    to_integer,
)
from paysieve.schema import TRANSACTION_SCHEMA
from paysieve.sources.csv_files import (
    ORIGIN,
    CsvFiles,
    CsvLines,
    split_fields,
    with_declared_fields,
)

# The first three types are in widening order: each accepts the values of the preceding ones.
_TYPES = ["int", "bigint", "double", "timestamp", "string"]
_INT, _BIGINT, _DOUBLE, _TIMESTAMP, _STRING = range(len(_TYPES))


def check_headers(csv: CsvLines) -> DataFrame:
    """Report each file's missing and extra columns, record count and field count mismatches."""
    is_ragged = F.size(split_fields(F.col("line"))) != F.col("width")
    counts = csv.lines.groupBy("file_id").agg(
        F.count("*").alias("filled"), F.count_if(is_ragged).alias("ragged_count")
    )
    extra_columns = F.filter(
        "header", lambda name: ~name.isin(TRANSACTION_SCHEMA.names)
    )
    files = csv.files.join(counts, "file_id", "left").fillna(
        0, ["filled", "ragged_count"]
    )
    return files.select(
        "file_id",
        "accepted",
        "missing_columns",
        extra_columns.alias("extra_columns"),
        (F.col("filled") - (F.size("header") > 0).cast("int")).alias("record_count"),
        "ragged_count",
    )


def quarantine(csv: CsvFiles) -> DataFrame:
    """Return the records that cannot be loaded correctly, with their original line.

    ``reason`` is the first of ``refused_file``, ``field_count`` and ``bad_value`` that
    applies. For ``bad_value``, ``bad_column`` is the first column that fails type conversion.
    """
    conversion_failures = [
        F.when(_fails_to_convert(field), field.name)
        for field in TRANSACTION_SCHEMA
        if not isinstance(field.dataType, StringType)
    ]
    schema_error = F.when(~F.col("accepted"), "refused_file").when(
        F.size("fields") != F.col("width"), "field_count"
    )
    bad_column = F.when(schema_error.isNull(), F.coalesce(*conversion_failures))
    checked = with_declared_fields(csv.records).select(
        *ORIGIN,
        pushdown_barrier(schema_error.alias("reason"), bad_column.alias("bad_column")),
        "line",
    )
    invalid_records = checked.dropna(how="all", subset=["reason", "bad_column"])
    return invalid_records.fillna({"reason": "bad_value"})


def infer_types(csv: CsvFiles) -> DataFrame:
    """Infer the narrowest type that fits each column of each file, including rejected files.

    A column falls back to ``string`` if it has any unparseable value or no values at all.
    """
    fields = csv.records.select("file_id", F.posexplode(split_fields(F.col("line"))))
    observed_types = (
        fields.filter(F.col("col") != "")
        .select("file_id", "pos", _narrowest_type(F.col("col")).alias("kind"))
        .groupBy("file_id", "pos")
        .agg(
            F.min("kind").alias("low"),
            F.max("kind").alias("high"),
            F.count("*").alias("filled"),
        )
    )
    low, high = F.col("low"), F.col("high")
    common_type = F.when((high <= _DOUBLE) | (low == high), high).otherwise(_STRING)
    header_columns = csv.files.select("file_id", F.posexplode("header"))
    return header_columns.join(observed_types, ["file_id", "pos"], "left").select(
        "file_id",
        (F.col("pos") + 1).alias("position"),
        F.col("col").alias("column_name"),
        F.get(F.lit(_TYPES), common_type).alias("inferred_type"),
        F.coalesce("filled", F.lit(0)).alias("filled_count"),
    )


def _fails_to_convert(field: StructField) -> Column:
    text = F.col(field.name)
    return text.isNotNull() & convert(text, StringType(), field.dataType).isNull()


def _narrowest_type(text: Column) -> Column:
    integer_value = to_integer(text, "bigint")
    numeric_type = (
        F.when(integer_value.isNull(), _DOUBLE)
        .when(integer_value.between(-(2**31), 2**31 - 1), _INT)
        .otherwise(_BIGINT)
    )
    return (
        F.when(is_number(text), numeric_type)
        .when(parse_iso_timestamp(text).isNotNull(), _TIMESTAMP)
        .otherwise(_STRING)
    )
