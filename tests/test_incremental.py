"""Tests for incremental feed ingestion, replay and recovery. All failures are simulated."""

from __future__ import annotations

import pytest

from paysieve.datasets import clean_rows
from paysieve.incremental.corrections import CorrectedTable
from paysieve.incremental.merge import BatchOrderError, MergedTable
from paysieve.incremental.region_risk import RegionRiskHistory
from paysieve.schema import FEED_SCHEMA, TRANSACTION_SCHEMA
from paysieve.sources.parquet import read_feed
from tests.support import (
    assert_same_rows,
    at,
    get_parquet_mtimes,
    message,
    payment,
    table,
    collect_tuples,
    write_parquet,
)


@pytest.fixture
def history(spark, awkward_dir):
    return clean_rows(spark, str(awkward_dir))


@pytest.fixture
def feed(spark, awkward_dir):
    return read_feed(spark, str(awkward_dir))


def test_cancelling_last_payment_empties_day_partition(spark, tmp_path):
    corrected_table = CorrectedTable(spark, str(tmp_path))
    corrected_table.create(table(spark, [payment(), payment(risk_score=1.0)]))
    corrected_table.apply(table(spark, [message(1, 1, amount="0")], FEED_SCHEMA))
    assert corrected_table.read().isEmpty()


def test_batch_without_valid_rows_still_produces_report(spark, tmp_path):
    risk_history = RegionRiskHistory(spark, str(tmp_path))
    risk_history.create(table(spark, [payment()]))
    risk_history.update(table(spark, [message(1, 4, timestamp=None)], FEED_SCHEMA))
    assert collect_tuples(risk_history.read()) == [(4, "north", 1, 40.0)]


def test_second_file_of_batch_is_merged_and_reported(spark, tmp_path):
    risk_history = RegionRiskHistory(spark, str(tmp_path))
    risk_history.create(table(spark, [payment(risk_score=0.0)]))
    for message_id, (batch_no, score) in enumerate(
        [(1, 10.0), (2, 70.0), (1, 20.0)], 1
    ):
        feed_row = message(
            message_id, batch_no, timestamp=at(days=message_id), risk_score=score
        )
        risk_history.update(table(spark, [feed_row], FEED_SCHEMA))
    assert_same_rows(
        risk_history.table.read().select("first_batch"), [(None,), (1,), (1,), (2,)]
    )
    assert_same_rows(
        risk_history.read(), [(1, "north", 3, 10.0), (2, "north", 4, 25.0)]
    )


def test_rejects_out_of_order_batch_that_overlaps_later_batch(spark, tmp_path):
    merged_table = MergedTable(spark, str(tmp_path))
    merged_table.create(table(spark, [payment()]))
    merged_table.merge(table(spark, [message(1, 3, amount="7")], FEED_SCHEMA))
    late_rows = [message(2, 2), message(3, 2, amount="8")]
    mtimes = get_parquet_mtimes(tmp_path)
    with pytest.raises(BatchOrderError, match="Batch 2"):
        merged_table.merge(
            table(spark, [*late_rows, message(4, 2, amount="7")], FEED_SCHEMA)
        )
    assert get_parquet_mtimes(tmp_path) == mtimes
    assert merged_table.merge(table(spark, late_rows, FEED_SCHEMA)) == [2]
    result_df = merged_table.read().select("amount", "first_batch")
    assert_same_rows(result_df, [(10.0, None), (7.0, 3), (8.0, 2)])


@pytest.mark.parametrize(("kind", "update"), [(MergedTable, MergedTable.merge)])
def test_rejects_table_not_partitioned_by_day(spark, tmp_path, kind, update):
    write_parquet(tmp_path / "part-0.parquet", [payment()], TRANSACTION_SCHEMA)
    with pytest.raises(FileExistsError, match="not stored by day"):
        update(
            kind(spark, str(tmp_path)),
            table(spark, [message(1, 1, amount="7")], FEED_SCHEMA),
        )
    assert [path.name for path in tmp_path.iterdir()] == ["part-0.parquet"]
