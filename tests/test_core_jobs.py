"""Tests for cleaning, the quality report and the two core reports against hand-computed results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import settings as search
from hypothesis import strategies as st

from paysieve import MissingColumnsError, clean, quality_report, rank_by_mean
from paysieve.quality.rejects import rejected_rows
from paysieve.schema import RAW_SCHEMA, TRANSACTION_SCHEMA
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    at,
    collect_dicts,
    payment,
    table,
    collect_tuples,
)

pytestmark = pytest.mark.usefixtures("either_ansi_mode")

LATEST_TIMESTAMP = at(days=1, hours=18)
LAST_DAY = date(2024, 3, 2)


def row(
    receiver, amount, region, risk_score, timestamp=LATEST_TIMESTAMP, **overrides
) -> dict:
    overrides |= {"location_region": region, "risk_score": risk_score}
    return payment("s", receiver, amount, timestamp, **overrides)


ROWS = [
    row("r01", "900", "north", 10, at(hours=9)),
    row("r02", "500", "north", 20, at(days=1, hours=8)),
    row("r03", "70", "south", 60),
    row("r03", "70", "south", 60),
    row("r04", "70", "south", 80),
    row("r05", "9", "north", 30),
    row("r06", "0.5", "north", 40),
    row("r07", "999", "south", 70, transaction_type="transfer"),
    row("r08", "0", "north", 50, at(days=2, hours=10)),
    row("r09", "-0.5", "north", 50),
    row("r10", "n/a", "south", 50),
    row("r11", None, None, 50),
    row("r12", "NaN", "south", 50),
]


@pytest.fixture
def raw(spark):
    return table(spark, ROWS, RAW_SCHEMA)


def test_clean_keeps_distinct_complete_rows_with_positive_amounts(raw):
    receivers = sorted(row["receiving_address"] for row in collect_dicts(clean(raw)))
    assert receivers == [f"r0{i}" for i in range(1, 8)]


def test_clean_compares_amounts_numerically_and_strings_exactly(spark):
    rows = [payment(amount=amount) for amount in ["5", "5.0", "Infinity"]]
    rows += [payment("a ", amount="5"), payment("", amount="5")]
    rows.append(payment(amount="5", risk_score=NAN))
    clean_df = clean(table(spark, rows, RAW_SCHEMA)).select("sending_address", "amount")
    assert_same_rows(clean_df, [("a", 5.0), ("a", INF), ("a ", 5.0), ("", 5.0)])


def test_clean_casts_to_schema_before_deduplicating(spark):
    raw_df = table(spark, [payment()]).selectExpr(
        "* EXCEPT (timestamp)",
        "explode(array('1709251200', '2024-03-01 00:00:00', '?')) timestamp",
    )
    assert collect_dicts(clean(raw_df, schema=TRANSACTION_SCHEMA)) == [payment()]


def test_clean_and_quality_report_support_custom_amount_column(spark):
    prices = [Decimal("1.10"), Decimal("1.10"), Decimal("-2"), None]
    df = table(
        spark, [{"net.price": price} for price in prices], "`net.price` DECIMAL(9, 2)"
    )
    assert collect_tuples(clean(df, "net.price")) == [(Decimal("1.10"),)]
    assert collect_tuples(quality_report(df, "net.price")) == [(4, 1, 1, 1, 1, 25.0)]


@pytest.mark.parametrize("job", [clean, quality_report])
def test_missing_amount_column_raises_with_column_name(raw, job):
    with pytest.raises(MissingColumnsError, match="price"):
        job(raw, "price")


def test_quality_report_in_both_modes(raw):
    assert_same_rows(quality_report(raw), [(13, 2, 1, 3, 8, 800 / 13)])
    assert_same_rows(
        quality_report(raw, mode="as_written"), [(13, 2, 1, 12, -2, -200 / 13)]
    )


@pytest.mark.parametrize("mode", ["row_exact", "as_written"])
def test_quality_report_handles_empty_input(raw, mode):
    assert collect_tuples(quality_report(raw.limit(0), mode=mode)) == [
        (0, 0, 0, 0, 0, None)
    ]


def test_regions_are_ranked_by_mean_then_name(spark):
    raw_df = table(spark, [*ROWS, row("r13", "1", "east", 25)], RAW_SCHEMA)
    assert collect_tuples(rank_by_mean(clean(raw_df))) == [
        ("south", 70.0),
        ("east", 25.0),
        ("north", 25.0),
    ]


ROW_STRATEGY = st.builds(
    payment,
    sender=st.sampled_from(["a", "A", None]),
    amount=st.sampled_from(["5", "5.0", "0", "-1", "x", "NaN", None]),
    risk_score=st.sampled_from([1.0, 1.0, NAN]),
)


def test_clean_is_idempotent_and_deterministic_and_row_counts_reconcile(spark):
    @search(max_examples=5, deadline=None, database=None, derandomize=True)
    @given(st.lists(ROW_STRATEGY, min_size=10, max_size=40))
    def check_invariants(rows):
        raw_df = table(spark, rows, RAW_SCHEMA)
        clean_rows = collect_tuples(clean(raw_df))
        assert_same_rows(clean(clean(raw_df)), clean_rows)
        assert_same_rows(
            clean(table(spark, rows[::-1] * 2, RAW_SCHEMA).repartition(3)), clean_rows
        )
        assert rejected_rows(raw_df).count() + len(clean_rows) == len(rows)

    check_invariants()
