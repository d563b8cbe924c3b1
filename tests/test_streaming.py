"""Tests for streaming jobs with out-of-order data, simulated failures and restarts."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from paysieve.schema import COLUMNS, FEED_SCHEMA
from paysieve.sources.folder import Folder
from paysieve.sources.scratch import new_scratch_path
from paysieve.streaming.intake import CsvCleaner, QualityMonitor
from paysieve.streaming.job import csv_stream, feed_stream
from paysieve.streaming.risk import HourlyRegionRisk, SenderSessions
from paysieve.streaming.sales import (
    LatestSalePerReceiver,
    LatestTopSales,
    RefundMatcher,
)
from tests.support import (
    HEADER,
    assert_same_rows,
    at,
    csv_line,
    message,
    table,
    collect_tuples,
    work_done,
    write_lines,
    write_parquet,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that writes messages to a new source file and returns the feed stream."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def write_messages(*messages: dict):
        write_parquet(
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
            messages,
            FEED_SCHEMA,
        )
        return feed_stream(spark, str(input_dir), max_files=1)

    return write_messages


def test_late_row_merges_two_sessions_across_midnight(spark, tmp_path, deliver):
    job = SenderSessions(spark, str(tmp_path / "job"))
    timestamps = [at(minutes=-30), at(minutes=30), at(minutes=60, microseconds=1)]
    assert (
        job.catch_up(
            deliver(*[message(1, 1, timestamp=ts) for ts in timestamps])
        ).count()
        == 3
    )
    sessions_df = job.catch_up(deliver(message(2, 9, timestamp=at())))
    expected = [(timestamps[0], timestamps[1], 3), (timestamps[2], timestamps[2], 1)]
    assert_same_rows(sessions_df.select("first_at", "last_at", "txn_count"), expected)


def test_late_sale_matches_previously_unmatched_refund(spark, tmp_path, deliver):
    job = RefundMatcher(spark, str(tmp_path / "job"))
    refund = message(
        1, 1, "shop", "buyer", timestamp=at(hours=24), transaction_type="refund"
    )
    sale_before_window = message(2, 1, "buyer", "shop", timestamp=at(microseconds=-1))
    unmatched_df = job.catch_up(deliver(refund, sale_before_window))
    assert collect_tuples(unmatched_df) == [("shop", "buyer", 10.0, at(hours=24), None)]
    matched_df = job.catch_up(deliver(message(3, 9, "buyer", "shop")))
    assert collect_tuples(matched_df) == [("shop", "buyer", 10.0, at(hours=24), at())]


def test_newer_transfer_supersedes_existing_and_late_sales(spark, tmp_path, deliver):
    job = LatestTopSales(spark, str(tmp_path / "job"))
    assert job.catch_up(deliver(message(1, 1))).count() == 1
    deliver(message(2, 1, timestamp=at(seconds=2), transaction_type="transfer"))
    assert job.catch_up(deliver(message(3, 1, timestamp=at(seconds=1)))).isEmpty()


def test_file_with_old_mtime_is_still_ingested(spark, tmp_path, deliver):
    job = LatestSalePerReceiver(spark, str(tmp_path / "job"))
    job.catch_up(deliver(message(1, 1, receiver="first")))
    stream_df = deliver(message(2, 1, receiver="copied from a backup"))
    os.utime(tmp_path / "inbox" / "1.parquet", (1e9, 1e9))
    assert job.catch_up(stream_df).count() == 2


def test_late_messages_are_routed_to_side_table(spark, tmp_path, deliver):
    job = HourlyRegionRisk(spark, str(tmp_path / "job"))
    on_time = message(1, 1) | {"arrived_at": at(hours=24)}
    late = message(2, 1, amount="7") | {"arrived_at": at(hours=24, microseconds=1)}
    assert collect_tuples(job.catch_up(deliver(on_time, late))) == [
        (at(), "north", 1, 40.0)
    ]
    assert collect_tuples(job.late_messages.read().select("message_id")) == [(2,)]


def test_csv_files_are_cleaned_exactly_once(spark, tmp_path, caplog):
    class FailAfterWriteCleaner(CsvCleaner):
        def absorb(self, batch, version):
            super().absorb(batch, version)
            raise OSError("power cut")

    input_dir = tmp_path / "inbox"
    job_dir = str(tmp_path / "job")
    reversed_cols = COLUMNS[::-1]
    write_lines(input_dir / "1.csv", HEADER, csv_line(amount=5), csv_line(amount=6))
    stream_df = csv_stream(spark, str(input_dir), max_files=1)
    with pytest.raises(StreamingQueryException):
        FailAfterWriteCleaner(spark, job_dir).catch_up(stream_df)

    job = CsvCleaner(spark, job_dir)
    query = job.start(stream_df, "100 milliseconds")
    try:
        write_lines(tmp_path / "2.csv", "amount", "8")
        lines = [csv_line(reversed_cols, amount=amount) for amount in ("5.0", "7")]
        write_lines(tmp_path / "3.csv", ",".join(reversed_cols), *lines)
        for name in ("2.csv", "3.csv"):
            (tmp_path / name).rename(input_dir / name)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(job.catch_up(stream_df).select("amount"), [(5.0,), (6.0,), (7.0,)])
    assert "2.csv lacks required columns: timestamp" in caplog.text


@pytest.mark.parametrize(
    "kind",
    [
        QualityMonitor,
        HourlyRegionRisk,
        LatestSalePerReceiver,
        SenderSessions,
        RefundMatcher,
    ],
)
def test_micro_batch_shuffles_and_writes_only_affected_rows(
    spark, tmp_path, like_a_cluster, kind
):
    def build_batch(sale_ids: range, minutes: int):
        rows = []
        for i in sale_ids:
            overrides = {
                "timestamp": at(minutes=minutes),
                "location_region": f"region {i}",
            }
            rows.append(message(i, 1, f"buyer {i}", f"shop {i}", **overrides))
            refund = message(i, 1, f"shop {i}", f"buyer {i}", **overrides)
            rows.append(refund | {"transaction_type": "refund"})
        return table(spark, rows, FEED_SCHEMA)

    job = kind(spark, str(tmp_path))
    job.absorb(build_batch(range(20_000), 0), 0)
    with work_done(spark) as metrics:
        job.absorb(build_batch(range(0, 20_000, 200), 1), 1)
    assert 0 < metrics["written"] < 2_000 and 0 < metrics["shuffled"] < 4_000


def test_csv_cleaner_avoids_history_shuffle_and_cleans_up_scratch(
    spark, tmp_path, like_a_cluster
):
    job = CsvCleaner(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "in"
    history_lines = [csv_line(amount=i) for i in range(20_000)]
    write_lines(input_dir / "odd [name] 100%.csv", HEADER, *history_lines)
    write_lines(input_dir / "empty.csv")
    scratch_dir = Folder(spark, new_scratch_path(spark, "probe").rpartition("/")[0])
    entries_before = scratch_dir.names()
    assert (
        job.catch_up(csv_stream(spark, str(input_dir), max_files=1)).count() == 19_999
    )
    assert sorted(scratch_dir.names()) == sorted(entries_before)

    write_lines(
        input_dir / "new.csv",
        HEADER,
        *[csv_line(amount=i) for i in range(19_900, 20_100)],
    )
    with work_done(spark) as metrics:
        job.absorb(
            table(
                spark, [{"file_id": (input_dir / "new.csv").as_uri()}], "file_id STRING"
            ),
            1,
        )
    assert (
        job.result().count() == 20_099
        and 0 < metrics["written"] + metrics["shuffled"] < 2_000
    )
