"""Tests for the shuffle volume and completeness of repeated payment detection on synthetic data."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

import pytest

from paysieve.fraud import timing
from tests.support import (
    NAN,
    assert_same_rows,
    at,
    payment,
    table,
    collect_tuples,
    work_done,
)


def test_isolated_payments_are_filtered_out_before_sorting(spark, like_a_cluster):
    rows = [
        payment(f"s{i % 500}", timestamp=at(days=i // 500, seconds=i))
        for i in range(2000)
    ]
    rows += [payment("s0", timestamp=at(seconds=30))]
    with work_done(spark) as metrics:
        repeats = collect_tuples(timing.repeated_payments(table(spark, rows)))
    assert repeats == [("s0", "b", 10.0, at(seconds=30), at())]
    assert metrics["shuffled"] < 2.1 * len(rows) and metrics["written"] < 100


@pytest.mark.parametrize("seconds", [0, 1, 60, 300, 10**11])
def test_detects_repeats_across_time_bucket_boundaries(spark, monkeypatch, seconds):
    monkeypatch.setattr(timing, "_GAPS_PER_PERIOD", 4)
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    max_gap = timedelta(seconds=seconds)
    starts = [
        epoch + timedelta(seconds=offset)
        for offset in [*range(-300, 301, 20), -1, -1e-6]
    ]
    gaps = [timedelta(seconds=gap) for gap in (0, 1e-6, 1, 60, 60.000001, 300)]
    pairs = [(f"{start} {gap}", start + gap, start) for start in starts for gap in gaps]
    rows = [
        payment(sender, timestamp=ts)
        for sender, *timestamps in pairs
        for ts in timestamps
    ]
    repeats = [
        (sender, end, start)
        for sender, end, start in pairs
        if start < end <= start + max_gap
    ]
    expected = [(sender, "b", 10.0, *timestamps) for sender, *timestamps in repeats]
    assert_same_rows(timing.repeated_payments(table(spark, rows), max_gap), expected)


def test_key_matching_is_null_safe_and_ignores_exact_duplicates(spark):
    keys = [
        (None, "b", 1.0),
        ("b", None, 1.0),
        ("a", "b", None),
        ("a", "b", NAN),
        ("", "", 0.0),
    ]
    rows = [
        payment(*key, ts) for key in keys for ts in (None, at(), at(), at(seconds=5))
    ]
    rows += [payment("copied")] * 3
    rows += [payment("zero", "b", 0.0), payment("zero", "b", -0.0, at(seconds=5))]
    expected = [(*key, at(seconds=5), at()) for key in [*keys, ("zero", "b", 0.0)]]
    assert_same_rows(timing.repeated_payments(table(spark, rows)), expected)
    assert timing.repeated_payments(table(spark, [])).isEmpty()
