"""Boundary-case tests for the analyses. All expected rows were calculated by hand."""

from __future__ import annotations

from datetime import date
from math import log

import pytest

from paysieve.fraud import outliers, rules, timing
from paysieve.incremental.attributes import attribute_versions
from paysieve.incremental.reconcile import reconcile
from paysieve.quality import metrics, profile, rejects
from paysieve.quality.repair import repair
from paysieve.reports import addresses, risk
from paysieve.schema import FEED_SCHEMA, RAW_SCHEMA, TRANSACTION_SCHEMA
from tests.support import INF, NAN, START, assert_same_rows, at, message, payment, table


def march_date(day: int) -> date:
    return date(2024, 3, day)


@pytest.fixture
def run(spark):
    return lambda analysis, rows, schema=TRANSACTION_SCHEMA: analysis(
        table(spark, rows, schema)
    )


def test_repeated_payments_includes_gap_of_exactly_sixty_seconds(run):
    times = [
        at(seconds=120),
        at(seconds=180),
        at(seconds=240, microseconds=1),
        at(seconds=241),
    ]
    rows = [payment(timestamp=time) for time in times]
    rows += [
        payment(timestamp=times[0], risk_score=1.0),
        payment(amount=9.0, timestamp=times[1]),
    ]
    assert_same_rows(
        run(timing.repeated_payments, rows),
        [("a", "b", 10.0, times[1], times[0]), ("a", "b", 10.0, times[3], times[2])],
    )


def test_sender_velocity_excludes_window_start_and_returns_earliest_peak(run):
    before_hour = at(hours=1, microseconds=-1)
    payments = [("a", 1.0, at()), ("a", 2.0, at(hours=1)), ("c", 1.0, at())]
    payments += [
        ("c", 2.0, before_hour),
        ("c", 4.0, before_hour),
        ("c", 8.0, at(hours=1)),
    ]
    rows = [payment(sender, "b", amount, time) for sender, amount, time in payments]
    expected = [("a", 1, at(), 1.0), ("c", 3, before_hour, 7.0)]
    assert_same_rows(run(timing.sender_velocity, rows), expected)


def test_region_hops_includes_equal_timestamps_and_gap_of_exactly_one_hour(run):
    events = [(at(hours=2), "north"), (at(hours=2), "North"), (at(hours=3), "south")]
    events.append((at(hours=4, microseconds=1), "east"))
    rows = [payment(timestamp=time, location_region=region) for time, region in events]
    assert_same_rows(
        run(timing.region_hops, rows),
        [
            ("a", "North", at(hours=2), "north", at(hours=2)),
            ("a", "north", at(hours=2), "south", at(hours=3)),
        ],
    )


def test_pass_through_requires_strictly_later_payment_within_one_hour(run):
    rows = [payment("y", "m", 8.0), payment("x", "m", 8.0), payment("a", "m", 4.0)]
    rows += [payment("m", "same instant"), payment("m", "m", 99.0, at(minutes=5))]
    rows += [payment("m", "in time", 2.0, at(hours=1))]
    rows += [payment("m", "late", 2.0, at(hours=1, microseconds=1))]
    expected = [("m", "x", at(), 8.0, "in time", at(hours=1), 2.0, 0.25)]
    assert_same_rows(run(timing.pass_through_payments, rows), expected)


def test_outliers_are_strictly_above_finite_upper_fence(run):
    # Q1 and Q3 are ranks 2 and 6 of eight, so the upper fence is 6 + 3 * (6 - 2) = 18.
    rows = [payment(amount=float(amount)) for amount in (1, 2, 3, 4, 5, 6, 18, 18.01)]
    south_amounts = {"x": 1.0, "y": INF, "z": INF}
    rows += [
        payment(sender, "b", amount, location_region="south")
        for sender, amount in south_amounts.items()
    ]
    expected = [(START, "a", "b", "north", "sale", 18.01, 18.0)]
    assert_same_rows(run(outliers.amount_outliers, rows), expected)


@pytest.mark.parametrize(("size", "expected"), [(200, [(2, 1, 100.0)] * 16), (201, [])])
def test_rules_require_minimum_support_of_one_percent(run, size, expected):
    rows = [payment(str(i)) for i in range(size - 2)]
    rows += [
        payment(age_group="rare", anomaly=label) for label in ("flagged", "Flagged")
    ]
    rules_df = run(rules.flagged_attribute_rules, rows).filter("age_group = 'rare'")
    assert_same_rows(rules_df.select("row_count", "flagged_count", "lift"), expected)


def test_rolling_risk_window_spans_seven_calendar_days_despite_gaps(run):
    scores = [(0, 10.0), (0, 20.0), (6, 60.0), (7, 80.0)]
    rows = [payment(timestamp=at(days=day), risk_score=score) for day, score in scores]
    assert_same_rows(
        run(risk.rolling_risk, rows),
        [
            ("north", march_date(1), 2, 15.0, 2, 15.0),
            ("north", march_date(7), 1, 60.0, 3, 30.0),
            ("north", march_date(8), 1, 80.0, 2, 70.0),
        ],
    )


def test_monthly_rank_has_no_previous_rank_after_gap_and_breaks_near_ties_by_name(run):
    scores = [(0, "a", 5.0), (0, "b", 5.0000001), (31, "b", 1.0), (92, "b", 2.0)]
    rows = [
        payment(timestamp=at(days=d), location_region=r, risk_score=s)
        for d, r, s in scores
    ]
    assert_same_rows(
        run(risk.monthly_rank, rows),
        [
            (march_date(1), "a", 1, 5.0, 1, None),
            (march_date(1), "b", 1, 5.0000001, 2, None),
            (date(2024, 4, 1), "b", 1, 1.0, 1, 2),
            (date(2024, 6, 1), "b", 1, 2.0, 1, None),
        ],
    )


def test_percentiles_interpolate_and_keep_duplicate_scores(run):
    amounts_and_scores = [(1.0, 0.0), (2.0, 10.0), (3.0, 10.0), (4.0, 110.0)]
    rows = [
        payment(amount=amount, risk_score=score) for amount, score in amounts_and_scores
    ]
    assert_same_rows(
        run(risk.risk_percentiles, rows), [("north", 4, 10.0, 80.0, 107.0, 49.0)]
    )


def test_risk_drift_when_single_row_changes_band(spark):
    current_df = table(
        spark, [payment(risk_score=150.0), payment(location_region="new")]
    )
    drift_df = risk.risk_drift(current_df, table(spark, [payment(risk_score=-5.0)]))
    assert_same_rows(drift_df, [("north", march_date(1), 1, 1, 2 / 11 * log(2))])


def test_anomaly_share_counts_labels_per_risk_band(run):
    scores_and_labels = [
        (9.99, "flagged"),
        (-1.0, "Flagged"),
        (10.0, "watch"),
        (100.0, "normal"),
    ]
    rows = [
        payment(risk_score=score, anomaly=label) for score, label in scores_and_labels
    ]
    assert_same_rows(
        run(risk.anomaly_share_by_risk_band, rows).drop("location_region"),
        [(0, 0, 0, 1, 1, 0.5), (1, 0, 1, 0, 0, 0.0), (9, 1, 0, 0, 0, 0.0)],
    )


def test_risk_cube_counts_multi_region_sender_once_in_grand_total(run):
    cube_df = run(
        risk.risk_cube, [payment(), payment(location_region="south", risk_score=0.0)]
    )
    assert cube_df.count() == 12
    assert_same_rows(
        cube_df.filter("transaction_type IS NULL AND age_group IS NULL"),
        [
            (None, None, None, 2, 1, 20.0, 20.0),
            ("north", None, None, 1, 1, 10.0, 40.0),
            ("south", None, None, 1, 1, 10.0, 0.0),
        ],
    )


def test_self_payment_counts_as_both_sent_and_received(run):
    later = at(days=2)
    rows = [
        payment(),
        payment("a", "a", 3.0, later, location_region="east", risk_score=0.0),
    ]
    assert_same_rows(
        run(addresses.daily_balance, rows),
        [
            ("a", march_date(1), 0.0, 10.0, -10.0),
            ("a", march_date(3), 3.0, 3.0, -10.0),
            ("b", march_date(1), 10.0, 0.0, 10.0),
        ],
    )
    assert_same_rows(
        run(addresses.address_profile, rows),
        [
            ("a", 2, 13.0, 1, 3.0, 1, START, later, 20.0, "east"),
            ("b", 0, 0.0, 1, 10.0, 1, START, START, None, None),
        ],
    )


def test_reconcile_assigns_one_status_to_feed_row_with_multiple_matches(spark):
    history_df = table(
        spark, [payment(), payment(risk_score=1.0), payment(timestamp=at(days=5))]
    )
    feed = [message(1, 1), message(2, 2, amount="10.0"), message(3, 1, amount="7")]
    feed += [
        message(4, 1, amount="0"),
        message(5, 1, timestamp=at(days=10, microseconds=-1)),
    ]
    assert_same_rows(
        reconcile(history_df, table(spark, feed, FEED_SCHEMA)),
        [
            (march_date(1), "known", 1, 10.0),
            (march_date(1), "changed", 1, 7.0),
            (march_date(10), "new", 1, 10.0),
        ],
    )


def test_quality_by_day_baseline_covers_previous_seven_calendar_days(run):
    amounts = [(0, "5"), (0, "5"), (7, "-1"), (8, "0"), (16, "5")]
    rows = [payment(amount=amount, timestamp=at(days=day)) for day, amount in amounts]
    assert_same_rows(
        run(
            metrics.quality_by_day,
            [*rows, payment(amount="5", timestamp=None)],
            RAW_SCHEMA,
        ),
        [
            (march_date(1), 2, 0, 1, 0, 1, 50.0, None),
            (march_date(8), 1, 0, 0, 1, 0, 0.0, 50.0),
            (march_date(9), 1, 0, 0, 0, 1, 100.0, 0.0),
            (march_date(17), 1, 0, 0, 0, 1, 100.0, None),
            (None, 1, 1, 0, 0, 0, 0.0, None),
        ],
    )


def test_column_profile_handles_ties_nan_and_all_null_columns(run):
    rows = [{"s": "b", "x": NAN}, {"s": "a\U0001f600", "x": NAN}, {"x": -2.0}]
    assert_same_rows(
        run(profile.column_profile, rows, "s STRING, x DOUBLE, none INT"),
        [
            ("s", 2, 1, "a\U0001f600", 2, None, None),
            ("x", 2, 2, None, None, -2.0, -2.0),
            ("none", 0, 0, None, None, None, None),
        ],
    )


def test_null_patterns_treats_nan_and_empty_string_as_non_null(run):
    rows = [
        payment(amount="", risk_score=NAN),
        *[payment(None, "b", None, anomaly="flagged")] * 2,
    ]
    expected = [("", 1, 0), ("sending_address,amount", 2, 2)]
    assert_same_rows(run(profile.null_patterns, rows, RAW_SCHEMA), expected)


def test_spelling_variants_breaks_frequency_ties_lexicographically(run):
    regions = ["S\u00e3o", "Sa\u0303o", " s\u00e3o ", "s\u00e3o\t"]
    rows = [payment(amount="5", location_region=region) for region in regions]
    expected = [("location_region", region, 1, " s\u00e3o ") for region in regions[:3]]
    assert_same_rows(run(profile.spelling_variants, rows, RAW_SCHEMA), expected)


def test_cleaning_bias_reports_regional_mean_before_and_after_cleaning(run):
    amounts_and_scores = [("5", 10.0), ("5.0", 10.0), ("0", 70.0), ("5", NAN)]
    rows = [
        payment(amount=amount, risk_score=score) for amount, score in amounts_and_scores
    ]
    rows.append(payment(amount="5", location_region=None, risk_score=None))
    expected = [("north", 4, 1, 30.0, 10.0), (None, 1, 0, None, None)]
    assert_same_rows(run(rejects.cleaning_bias, rows, RAW_SCHEMA), expected)


def test_conflicting_records_ignores_exact_duplicates(run):
    rows = [
        payment(),
        payment(),
        payment(amount=9.0, anomaly="watch"),
        *[payment("c")] * 2,
    ]
    expected = [(START, "a", "b", 2, ["amount", "anomaly"])]
    assert_same_rows(run(rejects.conflicting_records, rows), expected)


def test_repair_fills_nulls_from_same_or_earlier_timestamp(run):
    rows = [
        payment("a", "too early", "5", at(seconds=-1), ip_prefix=None),
        payment("a", "unclean", "0", ip_prefix="10.1", age_group=None),
        payment("a", "whole", "5", ip_prefix="10.2"),
        payment("a", "whole", "5.0", ip_prefix="10.2", age_group=None),
        payment(
            "a", "tie", "5", ip_prefix=None, age_group=None, location_region=" NORTH"
        ),
        payment("b", "stranger", "5", ip_prefix=None),
    ]
    columns = [
        "receiving_address",
        "location_region",
        "ip_prefix",
        "age_group",
        "filled_cells",
    ]
    assert_same_rows(
        run(repair, rows, RAW_SCHEMA).select(columns),
        [("whole", "north", "10.2", "25-34", 0), ("tie", "north", "10.1", "25-34", 2)],
    )


def test_reverting_to_earlier_attribute_value_creates_new_version(run):
    events = [(0, "north"), (1, "north"), (1, "south"), (2, "south"), (3, "north")]
    rows = [
        payment(timestamp=at(days=day), location_region=region)
        for day, region in events
    ]
    columns = ["version_no", "location_region", "valid_from", "valid_to"]
    assert_same_rows(
        run(attribute_versions, rows).select(columns),
        [
            (1, "north", at(), at(days=2)),
            (2, "south", at(days=2), at(days=3)),
            (3, "north", at(days=3), None),
        ],
    )
