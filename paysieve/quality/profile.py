"""Column-level profiling of raw tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    LongType,
    NumericType,
    StringType,
    StructField,
    TimestampType,
)

from paysieve.functions.columns import column, quote_identifier, record
from paysieve.functions.payments import is_flagged

LABEL_COLUMNS = [
    "transaction_type",
    "location_region",
    "purchase_pattern",
    "age_group",
    "anomaly",
]


def null_profile(table: DataFrame) -> DataFrame:
    """Compute each column's null count and percentage. NaN and empty strings are not null."""
    non_null_counts = F.array(
        *[F.count(quote_identifier(name)) for name in table.columns]
    )
    counts_by_column = F.map_from_arrays(F.lit(table.columns), non_null_counts)
    counts = table.agg(F.count("*").alias("rows"), counts_by_column.alias("filled"))
    null_count = F.col("rows") - F.col("value")
    return counts.select("rows", F.explode("filled")).select(
        F.col("key").alias("column_name"),
        null_count.alias("null_count"),
        F.try_divide(null_count * 100.0, "rows").alias("null_percentage"),
    )


def null_patterns(raw: DataFrame) -> DataFrame:
    """Count total and flagged rows for each combination of null columns."""
    null_columns = [F.when(column(name).isNull(), name) for name in raw.columns]
    return raw.groupBy(F.concat_ws(",", *null_columns).alias("missing_columns")).agg(
        F.count("*").alias("row_count"), F.count_if(is_flagged()).alias("flagged_count")
    )


def column_profile(table: DataFrame) -> DataFrame:
    """Compute each column's exact distinct count and the frequency of its most common value.

    Also reports that value and the maximum length for string columns, and the min and max
    (ignoring NaN) for numeric columns. All columns share one scan and one shuffle of value counts.
    """
    cells = table.select(F.inline(F.array(*map(_to_cell_struct, table.schema))))
    value_counts = cells.groupBy(cells.columns).agg(F.count("*").alias("rows"))
    has_value = F.expr("text IS NOT NULL OR number IS NOT NULL OR exact IS NOT NULL")
    frequency = F.when(has_value, F.col("rows"))
    mode = F.min(
        F.when(F.col("text").isNotNull(), record(rarity=-F.col("rows"), text="text"))
    )
    numeric_value = F.when(~F.isnan("number"), F.col("number"))
    profile = value_counts.groupBy("column_name").agg(
        F.count(frequency).alias("distinct_count"),
        F.max(frequency).alias("top_count"),
        mode["text"].alias("top_value"),
        F.max(F.length("text")).alias("max_length"),
        F.min(numeric_value).alias("min_number"),
        F.max(numeric_value).alias("max_number"),
    )
    names = table.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(table.columns)).alias("column_name")
    )
    return names.join(profile, "column_name", "left").fillna(
        0, ["distinct_count", "top_count"]
    )


def spelling_variants(
    raw: DataFrame, labels: Sequence[str] = tuple(LABEL_COLUMNS)
) -> DataFrame:
    """Find label spellings that differ only in case, leading or trailing spaces, or Unicode form.

    ``preferred`` is the most frequent spelling in each group. Rows are aggregated first, so
    only distinct spellings are normalized and compared.
    """
    spelling_counts = (
        raw.unpivot([], list(labels), "column_name", "spelling")
        .filter(F.col("spelling").isNotNull())
        .groupBy("column_name", "spelling")
        .agg(F.count("*").alias("row_count"))
    )
    normalized = F.lower(_normalize_nfc(F.trim("spelling")))
    window = Window.partitionBy("column_name", "plain")
    mode = F.min(record(rarity=-F.col("row_count"), text="spelling")).over(window)
    return (
        spelling_counts.withColumn("plain", normalized)
        .withColumns({"preferred": mode["text"], "variants": F.count("*").over(window)})
        .filter(F.col("variants") > 1)
        .select("column_name", "spelling", "row_count", "preferred")
    )


def _normalize_nfc(text: Column) -> Column:
    """Normalize to Unicode NFC with Spark's bundled ICU library, as Spark has no built-in."""
    return F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False)
    )


def _to_cell_struct(field: StructField) -> Column:
    """Wrap a column value in a struct with the same schema for all data types.

    ``exact`` distinguishes values that a double cannot represent exactly.
    """
    quoted_name = quote_identifier(field.name)
    text = number = exact = "NULL"
    match field.dataType:
        case StringType():
            text = quoted_name
        case LongType() | DecimalType():
            number = exact = quoted_name
        case NumericType():
            number = quoted_name
        case TimestampType():
            exact = f"unix_micros({quoted_name})"
        case _:
            exact = quoted_name
    return record(
        column_name=F.lit(field.name),
        text=F.expr(f"string({text})"),
        number=F.expr(f"double({number})"),
        exact=F.expr(f"string({exact})"),
    )
