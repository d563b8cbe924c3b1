from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from paysieve.schema import MissingColumnsError
from paysieve.sources import versioned_table
from paysieve.sources.folder import Folder
from paysieve.sources.parquet import read_typed, store
from paysieve.sources.scratch import (
    materialize,
    release,
    scratch_scope,
    get_checkpoint_dir,
)
from paysieve.sources.versioned_table import ChangelogTable, VersionedTable
from tests.support import get_parquet_mtimes, payment, table, write_lines


@pytest.fixture
def numbers(spark, tmp_path) -> VersionedTable:
    return VersionedTable(spark, str(tmp_path), "id BIGINT", F.col("id") % 2)


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_store_overwrites_previous_output(spark, tmp_path):
    store(spark.range(5), str(tmp_path))
    assert ids(store(spark.range(2), str(tmp_path))) == [0, 1]


@pytest.mark.parametrize("target", ["", "delivery.csv"])
def test_store_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    (tmp_path / "delivery.csv").write_text("precious")
    with pytest.raises(FileExistsError, match="delivery.csv"):
        store(spark.range(2), str(tmp_path / target))
    assert (tmp_path / "delivery.csv").read_text() == "precious"


@pytest.mark.parametrize(
    "name", ["a.csv", "day=1/a.csv", "day=1/_notes", "day=1.csv", ".git/HEAD"]
)
def test_markers_and_directory_names_do_not_bypass_overwrite_check(
    spark, tmp_path, name
):
    store(spark.range(2), str(tmp_path))
    write_lines(tmp_path / name, "precious")
    with pytest.raises(FileExistsError, match=name):
        store(spark.range(2), str(tmp_path))
    assert (tmp_path / name).exists()


def test_store_does_not_overwrite_its_own_input(spark, tmp_path):
    input_df = store(spark.range(2), str(tmp_path / "a b" / "day=1"))
    with pytest.raises(FileExistsError, match="holds the input"):
        store(input_df, str(tmp_path / "a b"))
    assert ids(input_df) == [0, 1]


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(2))
    with scratch_scope(spark):
        inner_path = materialize(outer_df).inputFiles()[0]
    assert ids(outer_df) == [0, 1] and not Folder(spark, inner_path).exists()


def test_release_deletes_only_scratch_tables(spark, tmp_path):
    stored_df = store(spark.range(2), str(tmp_path))
    scratch_df = materialize(stored_df)
    scratch_file = Folder(spark, scratch_df.inputFiles()[0])
    release(stored_df, scratch_df.select("id"))
    assert ids(stored_df) == ids(scratch_df) == [0, 1]
    release(scratch_df)
    assert not scratch_file.exists()


def test_folder_discards_only_files_it_created(spark, tmp_path):
    owner = Folder(spark, str(tmp_path))
    non_owner = Folder(spark, str(tmp_path))
    owner.publish_text("note", "")
    non_owner.discard("note")
    owner.discard("")
    assert owner.names() == ["note"]
    owner.discard("note")
    assert owner.names() == []


def test_read_typed_raises_on_missing_column(spark, tmp_path):
    store(table(spark, [payment()]).drop("ip_prefix"), str(tmp_path))
    with pytest.raises(MissingColumnsError, match="ip_prefix"):
        read_typed(spark, str(tmp_path))


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=sc, conf={}))
    session = SimpleNamespace(
        sparkContext=sc, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_checkpoint_dir(session) == "hdfs:///shared"


def test_publish_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("note", "first é")
    with pytest.raises(FileExistsError):
        folder.publish_text("note", "second")
    assert folder.read_text("note") == "first é"


def test_commits_append_to_and_overwrite_partitions(spark, numbers):
    assert (numbers.latest(), ids(numbers.read())) == (-1, [])
    numbers.commit(0, spark.range(4))
    assert numbers.commit(1, spark.range(10, 11)).parts == ["0"]
    numbers.commit(2, spark.range(0), replacing=["1"])
    assert ids(numbers.read()) == [0, 2, 10]
    assert ids(numbers.read(1, ["1", "unknown"])) == [1, 3]


def test_replaying_version_returns_originally_committed_rows(spark, numbers):
    numbers.commit(0, spark.range(2))
    for _ in range(2):
        assert ids(
            numbers.commit_unseen(1, spark.range(4).union(spark.range(4))).rows
        ) == [2, 3]
    assert ids(numbers.read()) == [0, 1, 2, 3]


def test_failed_commit_preserves_previous_version(spark, numbers):
    numbers.commit(0, spark.range(2))
    failing_df = spark.range(9).selectExpr(
        "if(id = 8, raise_error('made-up fault'), id) AS id"
    )
    with pytest.raises(Exception, match="made-up fault"):
        numbers.commit(1, failing_df, replacing=["0", "1"])
    assert (numbers.latest(), ids(numbers.read())) == (0, [0, 1])


def test_fragmented_partitions_are_compacted(spark, numbers, monkeypatch):
    monkeypatch.setattr(versioned_table, "MAX_FOLDERS_PER_PART", 3)
    for version in range(6):
        reopened_table = VersionedTable(
            spark, numbers.path, "id BIGINT", F.col("id") % 2
        )
        reopened_table.commit(version, spark.range(2 * version, 2 * version + 1))
    assert ids(numbers.read()) == [0, 2, 4, 6, 8, 10]
    active_files = numbers.read().inputFiles()
    assert len(active_files) <= 3
    unused_folders = numbers.unused_folders()
    assert unused_folders and all(Path(folder).is_dir() for folder in unused_folders)
    assert not any(folder in path for folder in unused_folders for path in active_files)


def test_changelog_stores_net_changes_and_bounds_file_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned_table, "MAX_FOLDERS_PER_PART", 2)
    changelog = ChangelogTable(spark, str(tmp_path), "id BIGINT")
    changelog.change(0, spark.range(0), spark.range(100))
    for version in range(1, 16):
        commit = changelog.change(
            version, changelog.current(), spark.range(version, version + 100)
        )
    assert ids(commit.rows) == [14, 114] and ids(changelog.current()) == list(
        range(15, 115)
    )
    assert changelog.read().count() == 100 and not changelog.unused_folders()
    assert (
        len(get_parquet_mtimes(tmp_path)) < 10
        and len(list((tmp_path / "versions").glob("[0-9]*"))) == 3
    )


def test_versioned_table_can_be_reopened_as_changelog_table(spark, numbers):
    numbers.commit(0, spark.range(3))
    changelog = ChangelogTable(spark, numbers.path, "id BIGINT")
    changelog.change(1, spark.range(1), spark.range(7, 8))
    assert ids(changelog.current()) == [1, 2, 7]
