"""Tests for CSV ingestion. All malformed lines are synthetic."""

from __future__ import annotations

import csv
import gzip
import io

import pytest
from paysieve.sources import text_files
from tests.support import (
    assert_same_rows,
    settings,
    table,
    work_done,
    write_lines,
)

FILE_NAME_EXPR = "substring_index(file_id, '/', -1)"


@pytest.fixture(params=["small", "large"])
def any_file_size(request, monkeypatch):
    if request.param == "large":
        monkeypatch.setattr(text_files, "SMALL_FILE_BYTES", 0)


def test_small_files_share_partitions_and_only_leading_lines_are_read(spark, tmp_path):
    for i in range(70):
        write_lines(tmp_path / f"{i}.csv", *map(str, range(1, 101)))
    leading_lines_df = text_files.TextFiles(spark, str(tmp_path)).tops(2)
    with work_done(spark) as metrics:
        assert_same_rows(
            leading_lines_df.select("line_no", "line"), [(1, "1"), (2, "2")] * 70
        )
    assert metrics["read"] == 140 and leading_lines_df.rdd.getNumPartitions() == 3


@pytest.mark.parametrize("pinned", [False, True])
def test_reads_leading_lines_of_all_edge_case_files(
    spark, tmp_path, monkeypatch, pinned
):
    if pinned:
        monkeypatch.setattr(
            text_files, "_with_one_file_per_task", lambda session: session
        )
    cases = {"empty": [], "blank": ["", "x"], "short": ["x"], "copies": ["x", "x", "x"]}
    files = {
        f"{label}{i}.csv": lines for label, lines in cases.items() for i in range(12)
    }
    for name, lines in files.items():
        write_lines(tmp_path / name, *lines)
    with settings(spark, {"spark.sql.files.minPartitionNum": 1}):
        leading_lines_df = text_files.TextFiles(spark, str(tmp_path)).tops(2)
        expected = [
            (name, *entry) for name in files for entry in enumerate(files[name][:2], 1)
        ]
        assert_same_rows(
            leading_lines_df.selectExpr(FILE_NAME_EXPR, "line_no", "line"), expected
        )
