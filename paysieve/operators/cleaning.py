"""Validation filters and deduplication for any table with an amount column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from paysieve.functions.columns import column, quote_identifier, row_hash
from paysieve.functions.parsing import convert
from paysieve.operators.joins import Lookup
from paysieve.schema import conform, require_columns

_BITMAP_WORDS = 2**19


def amount_value(table: DataFrame, amount: str = "amount") -> Column:
    """Convert a string or numeric amount column to double. Unparseable values become null."""
    require_columns(table, [amount])
    return convert(column(amount), table.schema[amount].dataType, DoubleType())


def is_positive(number: Column) -> Column:
    """Return whether a number is positive. False for NaN, which Spark sorts above all numbers."""
    return F.nanvl(number, F.lit(0.0)) > 0


def drop_incomplete(table: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN in any column."""
    return table.dropna(subset=[quote_identifier(name) for name in table.columns])


def keep_numeric(table: DataFrame, amount: str = "amount") -> DataFrame:
    """Keep rows whose amount parses as a number, preserving the column type."""
    return table.filter(amount_value(table, amount).isNotNull())


def keep_positive(table: DataFrame, amount: str = "amount") -> DataFrame:
    """Keep rows with a positive amount, preserving the column type."""
    return table.filter(is_positive(amount_value(table, amount)))


def keep_negative(table: DataFrame, amount: str = "amount") -> DataFrame:
    """Keep rows with a negative amount, preserving the column type."""
    return table.filter(amount_value(table, amount) < 0)


def filter_valid(table: DataFrame, amount: str = "amount") -> DataFrame:
    """Keep complete rows with a positive amount, casting string amounts to double.

    Skips deduplication and its shuffle, which results like a maximum or a set of pairs do not need.
    """
    valid_df = keep_positive(drop_incomplete(table), amount)
    if isinstance(table.schema[amount].dataType, StringType):
        return valid_df.withColumn(amount, column(amount).try_cast("double"))
    return valid_df


def clean(
    table: DataFrame,
    amount: str = "amount",
    schema: StructType | None = None,
    in_place: bool = False,
) -> DataFrame:
    """Return distinct, complete rows with a positive amount, converted to ``schema`` if given.

    Rows are compared after conversion, so the amounts ``5`` and ``5.0`` are equal. Text is
    never trimmed, case-folded or normalized. Filtering and map-side deduplication precede the
    single shuffle, so each task shuffles one copy of a duplicated row. With ``in_place``,
    ``deduplicate_with_bitmap`` gives the same result with more scans and less shuffling.
    """
    valid_df = filter_valid(conform(table, schema) if schema else table, amount)
    return deduplicate_with_bitmap(valid_df) if in_place else valid_df.distinct()


def deduplicate_with_bitmap(table: DataFrame) -> DataFrame:
    """Deduplicate a ``table`` that is cheap to rescan, shuffling only candidate duplicates.

    The first scan records repeated hashes in a fixed-size bitmap. Rows not in the bitmap are unique
    and skip the shuffle. Candidates are compared in full, so false positives cause no data loss.
    """
    word_index = F.pmod(F.shiftright("hash", 6), F.lit(_BITMAP_WORDS))
    bit_mask = F.expr("shiftleft(1L, int(hash & 63))")
    hashed_df = table.select(
        F.struct("*").alias("row"), row_hash(table.columns).alias("hash")
    )
    duplicate_hashes = hashed_df.groupBy("hash").count().filter(F.col("count") > 1)
    bitmap = Lookup(
        duplicate_hashes.groupBy(word_index.alias("word")).agg(
            F.bit_or(bit_mask).alias("marks")
        )
    )
    joined_df = bitmap.attach(
        hashed_df.withColumn("word", word_index), ["word"], "left"
    )
    is_candidate = F.coalesce("marks", F.lit(0)).bitwiseAND(bit_mask) != 0
    return (
        joined_df.filter(~is_candidate)
        .select("row.*")
        .union(joined_df.filter(is_candidate).select("row.*").distinct())
    )


def count_occurrences(table: DataFrame, name: str = "copies") -> DataFrame:
    """Count the occurrences of each distinct row. Nulls compare equal, as do NaNs."""
    return table.groupBy(
        [quote_identifier(col_name) for col_name in table.columns]
    ).agg(F.count("*").alias(name))
