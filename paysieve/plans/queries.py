"""Run the core jobs on a data directory of already parsed transactions.

If ``output`` is omitted, tables are written to scratch storage and kept until the application ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysieve.datasets import clean_rows
from paysieve.sources.parquet import overwrite_table
from paysieve.sources.scratch import new_scratch_path


def _write_scratch_clean_table(spark: SparkSession, data_dir: str) -> str:
    """Write the clean rows to an unpartitioned scratch table and return its path.

    Partitioning by day is not worth the shuffle for a single report that reads all days.
    """
    path = new_scratch_path(spark, "clean")
    overwrite_table(clean_rows(spark, data_dir), path)
    return path
