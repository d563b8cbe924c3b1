"""Test attribute history I/O volume and late-arriving updates. All rows are synthetic."""

from __future__ import annotations

from pyspark.sql import functions as F

from paysieve.incremental.attributes import AttributeHistory, attribute_versions
from paysieve.operators import ordered
from paysieve.schema import FEED_SCHEMA
from tests.support import (
    assert_same_rows,
    at,
    message,
    payment,
    table,
    collect_tuples,
    work_done,
)

OUTPUT_COLUMNS = [
    "sending_address",
    "version_no",
    "location_region",
    "valid_from",
    "valid_to",
]
UNCHANGED_ATTRIBUTE_ROWS = [payment(timestamp=at(minutes=i)) for i in range(5000)]


def test_unchanged_observations_are_not_materialized(spark):
    with work_done(spark) as metrics:
        versions = collect_tuples(
            attribute_versions(table(spark, UNCHANGED_ATTRIBUTE_ROWS)).select(
                OUTPUT_COLUMNS
            )
        )
    assert versions == [("a", 1, "north", at(), None)]
    assert metrics["read"] + metrics["written"] < 100


def test_update_scans_stored_observations_once(spark, tmp_path):
    history = AttributeHistory(spark, str(tmp_path))
    history.create(table(spark, UNCHANGED_ATTRIBUTE_ROWS))
    changed_at = at(days=9)
    feed = table(
        spark,
        [message(1, 1, timestamp=changed_at, location_region="south")],
        FEED_SCHEMA,
    )
    with work_done(spark) as metrics:
        history.update(feed)
    assert (
        len(UNCHANGED_ATTRIBUTE_ROWS)
        <= metrics["read"]
        < len(UNCHANGED_ATTRIBUTE_ROWS) + 100
    )
    expected = [
        ("a", 1, "north", at(), changed_at),
        ("a", 2, "south", changed_at, None),
    ]
    assert_same_rows(history.read().select(OUTPUT_COLUMNS), expected)


def test_late_rows_split_and_merge_versions_but_edge_case_rows_do_not(spark, tmp_path):
    stored = [(sender, day, "north") for sender in "abc" for day in (0, 2, 4)]
    stored += [("b", 1, "south"), ("c", 6, None), (None, 0, "north")]
    late = [("a", 3, "south")] * 2 + [
        ("b", 1, "north"),
        ("c", 2, "west"),
        ("c", 4, "north"),
    ]
    late += [("d", 1, ""), ("d", 0, None), (None, 1, "east")]
    rows = [
        payment(sender, timestamp=at(days=day), location_region=region)
        for sender, day, region in stored
    ]
    feed = [
        message(1, 1, sender, timestamp=at(days=day), location_region=region)
        for sender, day, region in late
    ]
    history = AttributeHistory(spark, str(tmp_path))
    history.create(table(spark, rows * 2))
    history.update(table(spark, [], FEED_SCHEMA))
    history.update(table(spark, [*feed, message(2, 1, timestamp=None)], FEED_SCHEMA))
    assert_same_rows(
        history.read().select(OUTPUT_COLUMNS),
        [
            ("a", 1, "north", at(), at(days=3)),
            ("a", 2, "south", at(days=3), at(days=4)),
            ("a", 3, "north", at(days=4), None),
            ("b", 1, "north", at(), None),
            ("c", 1, "north", at(), at(days=6)),
            ("c", 2, None, at(days=6), None),
            ("d", 1, "", at(days=1), None),
        ],
    )


def test_skip_repeats_detects_same_changes_across_slices(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(ordered, "ROWS_PER_SLICE", 8)
    df = spark.range(600).selectExpr(
        "id",
        "nullif(id % 3, 0) AS key",
        "named_struct('v', nullif(id div 20 % 3, 0)) AS state",
    )
    without_repeats, with_repeats = (
        ordered.with_previous(df, ["key"], ["id"], F.col("state"), skip_repeats)
        for skip_repeats in (True, False)
    )
    is_changed = "previous IS DISTINCT FROM state"
    assert_same_rows(
        without_repeats.filter(is_changed), with_repeats.filter(is_changed)
    )
