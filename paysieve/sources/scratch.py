"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a table there truncates its lineage, protects it from executor loss, and gives the
optimizer an actual size rather than an estimate.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from paysieve.functions.columns import alias_columns
from paysieve.sources.folder import Folder

_application_folders: dict[str, Folder] = {}
_scope: ContextVar[Folder | None] = ContextVar("scratch_scope", default=None)
_materialized_locations: WeakKeyDictionary[DataFrame, tuple[Folder, str]] = (
    WeakKeyDictionary()
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="paysieve-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage. Its contents are deleted when the application or
    the enclosing ``scratch_scope`` exits.
    """
    folder = _current_folder(spark)
    return f"{folder.path}/{folder.new_name(prefix)}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that this thread created inside the block."""
    folder = _current_folder(spark)
    name = folder.new_name("scope")
    token = _scope.set(Folder(spark, f"{folder.path}/{name}"))
    try:
        yield
    finally:
        _scope.reset(token)
        folder.discard(name)


def materialize(table: DataFrame) -> DataFrame:
    """Compute ``table`` once, write it to scratch storage and read it back."""
    folder = _current_folder(table.sparkSession)
    name = folder.new_name("table")
    table.write.parquet(f"{folder.path}/{name}")
    materialized_df = table.sparkSession.read.schema(table.schema).parquet(
        f"{folder.path}/{name}"
    )
    _materialized_locations[materialized_df] = folder, name
    return materialized_df


def materialize_with_metrics(
    table: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``table`` and compute ``aggregates`` over all rows in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        table.observe(observation, *alias_columns(**aggregates))
    )
    return materialized_df, observation.get


def release(*tables: DataFrame) -> None:
    """Delete the files backing any ``tables`` returned by ``materialize``, so they do not
    accumulate in a loop. No later action may read these tables.
    """
    for table in tables:
        if table in _materialized_locations:
            folder, name = _materialized_locations.pop(table)
            folder.discard(name)


def _current_folder(spark: SparkSession) -> Folder:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        checkpoint_folder = Folder(spark, get_checkpoint_dir(spark))
        _application_folders[app_id] = Folder(
            spark, checkpoint_folder.make_temporary("paysieve")
        )
    return _scope.get() or _application_folders[app_id]
