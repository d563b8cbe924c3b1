"""Tests that approximate queries match exact results within their stated error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from statistics import fmean, pstdev

import pytest

from paysieve.datasets import clean_rows, read_valid_rows
from paysieve.estimates import queries, sampling
from paysieve.schema import COLUMNS
from paysieve.sources.parquet import read_feed, read_transactions
from tests.support import (
    assert_same_rows,
    data_dir,
    collect_dicts,
    get_parquet_mtimes,
    payment,
    table,
    collect_tuples,
)


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request, awkward_dir) -> str:
    return data_dir("sf0.1") if request.param == "sample" else str(awkward_dir)


@pytest.fixture(scope="module")
def raw(spark, folder) -> list[dict]:
    return collect_dicts(read_transactions(spark, folder))


@pytest.fixture(scope="module")
def clean(spark, folder) -> list[dict]:
    return collect_dicts(clean_rows(spark, folder))


def content(row: dict) -> tuple:
    """Return a transaction as a tuple, normalizing NaN values so they compare equal."""
    return tuple(
        "NaN" if row[column] != row[column] else row[column] for column in COLUMNS
    )


def group_values_by_key(rows: list[dict], key_fn, value_col: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key_fn(row)].append(row[value_col])
    return groups


def test_approx_quality_profile_is_within_tolerance(spark, folder, raw):
    values_by_column = {"*": [content(row) for row in raw]}
    for column, values in zip(COLUMNS, zip(*values_by_column["*"])):
        values_by_column[column] = [value for value in values if value is not None]
    profile = collect_tuples(queries.approx_quality_profile(spark, folder))
    assert [column for column, _, _ in profile] == [*COLUMNS, "*"]
    for column, non_null_count, approx_distinct in profile:
        assert non_null_count == len(values_by_column[column])
        assert approx_distinct == pytest.approx(
            len(set(values_by_column[column])), rel=0.03, abs=1
        )


def test_approx_active_senders_are_within_tolerance(spark, folder, clean):
    senders = group_values_by_key(
        clean,
        lambda row: (row["location_region"], row["timestamp"].date()),
        "sending_address",
    )
    estimates = collect_tuples(queries.approx_active_senders(spark, folder))
    assert sorted(row[:2] for row in estimates) == sorted(senders)
    for region, day, estimate_1d, estimate_30d in estimates:
        senders_30d = set().union(
            *(senders[region, day - timedelta(lag)] for lag in range(30))
        )
        assert estimate_1d == pytest.approx(
            len(set(senders[region, day])), rel=0.03, abs=1
        )
        assert estimate_30d == pytest.approx(len(senders_30d), rel=0.03, abs=1)


def test_approx_amount_quantiles_are_within_rank_tolerance(spark, folder, clean):
    amounts = group_values_by_key(clean, lambda row: row["transaction_type"], "amount")
    estimates = collect_tuples(queries.approx_amount_quantiles(spark, folder))
    assert len(estimates) == 5 * len(amounts)
    for transaction_type, percentile, count, estimate in estimates:
        ordered = sorted(amounts[transaction_type])
        tolerance = count / 1000 + 1
        min_rank = bisect_left(ordered, estimate) + 1
        max_rank = bisect_right(ordered, estimate)
        assert count == len(ordered) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_approx_heavy_receivers_are_within_tolerance(spark, folder, raw):
    counts = Counter(row["receiving_address"] for row in raw)
    del counts[None]
    total = counts.total()
    estimates = collect_tuples(queries.approx_heavy_receivers(spark, folder))
    assert {a for a, count in counts.items() if count >= total / 200} <= {
        row[0] for row in estimates
    }
    for address, estimate, total_rows in estimates:
        assert total_rows == total and counts[address] >= total * 0.004
        assert abs(estimate - counts[address]) <= total * 0.0005


def test_approx_region_risk_is_deterministic_and_within_sampling_error(
    spark, folder, clean
):
    scores = group_values_by_key(
        clean, lambda row: row["location_region"], "risk_score"
    )
    estimates = collect_tuples(queries.approx_region_risk(spark, folder))
    assert {region for region in scores if len(scores[region]) >= 200} <= {
        r[0] for r in estimates
    }
    for region, sample_size, estimate, _ in estimates:
        population_size = len(scores[region])
        assert (
            abs(sample_size - population_size / 10)
            <= 4 * (population_size * 0.09) ** 0.5 + 2
        )
        if sample_size >= 30:
            assert (
                abs(estimate - fmean(scores[region]))
                <= 4 * pstdev(scores[region]) / sample_size**0.5
            )
    duplicated_df = (
        read_valid_rows(spark, folder)
        .union(read_valid_rows(spark, folder))
        .repartition(5)
    )
    assert_same_rows(sampling.estimate_region_risk(duplicated_df), estimates)


def test_region_risk_margin_of_error(spark):
    rows = [
        payment(risk_score=10.0),
        payment(risk_score=30.0),
        payment(location_region="south"),
    ]
    assert_same_rows(
        sampling.estimate_region_risk(table(spark, rows), fraction=1),
        [("north", 2, 20.0, 19.6), ("south", 1, 40.0, None)],
    )


def test_seen_before_has_no_false_negatives_and_few_false_positives(
    spark, folder, raw, tmp_path
):
    history = {content(row) for row in raw}
    seen = {
        row["message_id"]: content(row) in history
        for row in collect_dicts(read_feed(spark, folder))
    }
    results = collect_tuples(
        queries.approx_feed_seen_before(spark, folder, str(tmp_path))
    )
    assert sorted(message_id for message_id, _ in results) == sorted(seen)
    outcomes = Counter(
        (seen[message_id], maybe_seen) for message_id, maybe_seen in results
    )
    assert (
        set(outcomes) <= {(True, True), (False, True), (False, False)}
        and outcomes[True, True]
    )
    assert outcomes[False, True] <= outcomes[False, False] / 200 + 2
    assert (
        sum(path.stat().st_size for path in get_parquet_mtimes(tmp_path))
        <= 5 * len(raw) + 2000
    )


def test_audit_sample_is_stratified_unbiased_and_deterministic(spark, folder, clean):
    def get_stratum(row: dict) -> tuple:
        return row["location_region"], row["anomaly"]

    sizes = Counter(map(get_stratum, clean))
    sample = collect_dicts(queries.audit_sample(spark, folder))
    assert len(set(map(content, sample)) & set(map(content, clean))) == len(sample)
    assert all(row["stratum_rows"] == sizes[get_stratum(row)] for row in sample)
    draw_numbers = group_values_by_key(sample, get_stratum, "draw_no")
    for stratum, size in sizes.items():
        assert sorted(draw_numbers[stratum]) == list(range(1, min(size, 20) + 1))

    for column in ("timestamp", "amount"):
        deviation, sampled_values = 0.0, group_values_by_key(
            sample, get_stratum, column
        )
        for stratum, values in group_values_by_key(clean, get_stratum, column).items():
            median = sorted(values)[len(values) // 2]
            p_above_median = fmean(value > median for value in values)
            deviation += sum(
                (value > median) - p_above_median for value in sampled_values[stratum]
            )
        assert abs(deviation) <= 4 * (len(sample) / 4) ** 0.5

    resampled_df = sampling.draw_stratified_sample(
        clean_rows(spark, folder).repartition(5)
    )
    assert_same_rows(resampled_df, [row.values() for row in sample])
