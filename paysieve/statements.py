"""Reference DuckDB SQL that the tests validate query results against.

Each query's SQL is in a file of the same name in the ``sql`` directory next to its module. It can
use the shared CTEs in this package's own ``sql`` directory, and the ``$`` macros below.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib.resources import files
from pathlib import Path

# Shared CTEs in dependency order: each may reference those before it.
_RELATIONS = [
    "raw_rows",
    "checked_rows",
    "clean_rows",
    "payment_edges",
    "raw_feed",
    "checked_feed",
    "usable_feed",
    "clean_feed",
    "merged_rows",
    "typed_archive",
    "clean_archive",
    "csv_fields",
    "csv_headers",
    "csv_text",
    "csv_typed",
    "csv_clean",
    "csv_quality",
]
_MACROS = {
    r"\$number\((\w+)\)": r"""CASE WHEN regexp_full_match(
        \1, ' *([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|-?Infinity|NaN) *'
    ) THEN try_cast(trim(\1) AS DOUBLE) END""",
    r"\$with_seconds\((\w+)\)": r"""if(
        regexp_matches(\1, '^.{10}[T ][0-9]{2}:[0-9]{2}($|[Z+-])'), \1[:16] || ':00' || \1[17:], \1
    )""",
    r"\$passes_cleaning": """COLUMNS(*) IS NOT NULL AND amount > 0
        AND NOT (isnan(amount) OR isnan(session_duration) OR isnan(risk_score))""",
    r"\$quality_metrics": """
        count(copy_no) AS total_records,
        coalesce(sum(null_cells), 0)::BIGINT AS null_counts,
        count(*) FILTER (copy_no > 1) AS duplicate_count,
        count(*) FILTER (invalid) AS invalid_count,
        count(*) FILTER (copy_no = 1 AND null_cells = 0 AND NOT invalid) AS valid_records,
        100 * valid_records / nullif(total_records, 0) AS conformity_percentage
    """,
}


def get_query_sql(query: Callable) -> str | None:
    """Return a query function's self-contained SQL, or ``None`` if it has no SQL equivalent."""
    sql_path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return expand_sql(sql_path.read_text()) if sql_path.is_file() else None


def expand_sql(body: str) -> str:
    """Prepend the CTEs that ``body`` depends on and expand all macros."""
    ctes: list[str] = []
    for name in reversed(_RELATIONS):
        if any(re.search(rf"\b{name}\b", sql) for sql in [body, *ctes]):
            cte_sql = (files(__package__) / "sql" / f"{name}.sql").read_text()
            ctes.insert(0, f"{name} AS (\n{cte_sql})")
    sql = f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{body})" if ctes else body
    for pattern, expansion in _MACROS.items():
        sql = re.sub(pattern, expansion, sql)
    return sql
