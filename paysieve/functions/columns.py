"""Row-level expressions and helpers that support arbitrary column names."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StringType,
    StructField,
    StructType,
)

_SLOT_BYTES = 8


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col(quote_identifier(name))


def null_cells(names: Iterable[str]) -> Column:
    """Count nulls per row across the named columns. NaN and empty strings are not null."""
    return F.expr(
        " + ".join(f"int({quote_identifier(name)} IS NULL)" for name in names)
    )


def is_complete(fields: Iterable[StructField]) -> Column:
    """Check that none of ``fields`` is null or NaN."""
    checks = []
    for field in fields:
        checks.append(f"{quote_identifier(field.name)} IS NOT NULL")
        if isinstance(field.dataType, (FloatType, DoubleType)):
            checks.append(f"NOT isnan({quote_identifier(field.name)})")
    return F.expr(" AND ".join(checks))


def is_finite(number: Column) -> Column:
    """Check that a number is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(number) < float("inf")


def row_hash(names: Sequence[str], seed: int = 0) -> Column:
    """Compute a deterministic 64-bit row hash for sketches and reproducible sampling.

    Spark's hash skips nulls, so null flags are included to distinguish (x, null) from (null, x).
    """
    hash_args = ", ".join(
        f"{quote_identifier(name)}, {quote_identifier(name)} IS NULL" for name in names
    )
    return F.expr(f"xxhash64({int(seed)}L, {hash_args})")


def estimate_decoded_bytes(value: Column, dtype: DataType) -> Column:
    """Estimate the in-memory size of ``value`` in a row, regardless of on-disk compression."""
    if isinstance(dtype, StructType):
        size = sum(
            (estimate_decoded_bytes(value[f.name], f.dataType) for f in dtype), F.lit(0)
        )
    elif isinstance(dtype, MapType):
        size = estimate_decoded_bytes(F.map_keys(value), ArrayType(dtype.keyType))
        size += estimate_decoded_bytes(F.map_values(value), ArrayType(dtype.valueType))
    elif isinstance(dtype, ArrayType):
        zero = F.lit(0).cast("long")
        size = F.aggregate(
            value,
            zero,
            lambda acc, x: acc + estimate_decoded_bytes(x, dtype.elementType),
        )
    elif isinstance(dtype, (StringType, BinaryType)):
        size = F.octet_length(value)
    else:
        size = F.lit(0)
    return F.coalesce(size, F.lit(0)).cast("long") + _SLOT_BYTES


def pushdown_barrier(*columns: Column | str) -> Column:
    """Project the given columns while blocking predicate pushdown.

    A pushed-down filter duplicates every expression it references. That is expensive for
    parsing expressions and has no benefit on a source that cannot skip rows.
    """
    return F.inline(F.array(F.struct(*columns)))


def record(**fields: Column | str) -> Column:
    """Build a struct from named fields. Structs compare field by field, in the order given."""
    return F.struct(*alias_columns(**fields))


def alias_columns(**fields: Column | str) -> list[Column]:
    """Alias each column to its keyword argument name."""
    return [
        (F.col(value) if isinstance(value, str) else value).alias(name)
        for name, value in fields.items()
    ]
