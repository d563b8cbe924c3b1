"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

from paysieve.functions.columns import column

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BYTES_PER_SLICE = 2**20


def sanitize_text(text: Column | str) -> Column:
    """Cast to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    value = column(text) if isinstance(text, str) else text
    return F.make_valid_utf8(F.coalesce(value.cast("string"), F.lit("")))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def make_scalar_udf(
    func: Callable[[Any], Any], result_type: str
) -> Callable[[Column], Column]:
    """Wrap ``func`` in a scalar Arrow UDF. Results are yielded for about a megabyte of input at a
    time, so worker memory usage does not depend on Spark's batch size.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows_per_slice = len(batch) * _BYTES_PER_SLICE // (batch.nbytes + 1) + 1
            for start in range(0, len(batch), rows_per_slice):
                values = batch.slice(start, rows_per_slice).to_pylist()
                yield pa.array([func(value) for value in values], arrow_type)

    return F.arrow_udf(apply, result_type)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields to ``df`` as columns, replacing any columns with the same names.

    The struct is evaluated once: its expression is not copied into later filters or projections.
    """
    fields = F.inline(F.array(struct_col))
    return df.select(*map(column, df.drop(*df.select(fields).columns).columns), fields)
