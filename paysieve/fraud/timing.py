"""Time-based fraud checks: repeated payments, velocity, region hops and pass-through payments."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import alias_columns, record
from paysieve.functions.payments import is_self_payment
from paysieve.functions.utc import (
    DAY,
    HOUR,
    MINUTE,
    to_micros,
    micros_between,
    period_index,
)
from paysieve.operators.joins import join_skewed
from paysieve.operators.ordered import with_latest, with_previous, with_running_totals
from paysieve.reports.addresses import to_payment_legs
from paysieve.sources.scratch import materialize

# The period length does not affect the result. Longer periods put fewer rows near a boundary.
_GAPS_PER_PERIOD = 1000


def repeated_payments(transactions: DataFrame, within: timedelta = MINUTE) -> DataFrame:
    """Find payments made at most ``within`` after one with the same sender, receiver and amount.

    Rows are deduplicated on sender, receiver, amount and timestamp, so duplicates have no effect.
    """
    keys = ["sending_address", "receiving_address", "amount"]
    payments = _drop_isolated_rows(
        transactions.select(*keys, "timestamp"), keys, within
    ).distinct()
    return _find_consecutive_within(payments, keys, ["timestamp"], within).select(
        *keys, "timestamp", F.col("previous.timestamp").alias("previous_at")
    )


def region_hops(transactions: DataFrame, within: timedelta = HOUR) -> DataFrame:
    """Find a sender's consecutive transactions in different regions, at most ``within`` apart.

    Rows are deduplicated on sender, timestamp and region, so duplicates have no effect.
    """
    order_by = ["timestamp", "location_region"]
    sender_locations = transactions.select("sending_address", *order_by).distinct()
    hop_cols = alias_columns(
        from_region="previous.location_region",
        from_at="previous.timestamp",
        to_region="location_region",
        to_at="timestamp",
    )
    return (
        _find_consecutive_within(
            sender_locations, ["sending_address"], order_by, within
        )
        .select("sending_address", *hop_cols)
        .filter(F.col("from_region") != F.col("to_region"))
    )


def sender_velocity(clean: DataFrame, span: timedelta = HOUR) -> DataFrame:
    """Return the payment count, end time and total amount of each sender's busiest window.

    Windows cover the trailing ``span``, and ties go to the earliest. A sliding window frame would
    re-aggregate a busy sender's whole window for every row. Instead, each payment increments a
    running count at its timestamp and decrements it one ``span`` later. The count is computed in
    slices, so even a burst within one second is distributed across tasks.
    """
    keys = ["sending_address"]
    ts_micros = F.unix_micros("timestamp")
    span_micros = to_micros(span)
    totals_by_timestamp = materialize(
        clean.groupBy(*keys, "timestamp").agg(
            *alias_columns(rows=F.count("*"), amount=F.sum("amount"))
        )
    )
    deltas = F.array(
        record(at=ts_micros, change="rows"),
        record(at=ts_micros + span_micros, change=-F.col("rows")),
    )
    changes = totals_by_timestamp.select(*keys, F.inline(deltas))
    peaks = (
        with_running_totals(changes, keys, ["at", "change"], ["change"])
        .groupBy(keys)
        .agg(F.min(record(negated=-F.col("running_change"), at="at")).alias("peak"))
    )
    peak_count = -F.col("peak.negated")
    peak_end = F.col("peak.at")
    return (
        join_skewed(totals_by_timestamp, peaks, keys)
        .filter((ts_micros > peak_end - span_micros) & (ts_micros <= peak_end))
        .groupBy(
            *keys,
            *alias_columns(peak_count=peak_count, peak_at=F.timestamp_micros(peak_end)),
        )
        .agg(F.sum("amount").alias("peak_amount"))
    )


def pass_through_payments(clean: DataFrame, within: timedelta = HOUR) -> DataFrame:
    """Match each payment to its sender's latest incoming payment, at most ``within`` earlier.

    Timestamp ties between incoming payments are broken by largest amount, then smallest address.
    Self-payments are excluded. Incoming and outgoing payments are merged into one sequence per
    address, which avoids a pairwise join.
    """
    is_outgoing = F.col("outgoing")
    receipt = record(paid_by="counterparty", in_at="timestamp", in_amount="amount")
    events = to_payment_legs(clean.filter(~is_self_payment())).select(
        "address", "timestamp", "outgoing", "amount", "counterparty"
    )
    # For equal timestamps, sort outgoing payments first and the preferred incoming payment last.
    order_by = ["timestamp", is_outgoing.desc(), "amount", F.desc("counterparty")]
    return (
        with_latest(
            events, ["address"], order_by, "receipt", F.when(~is_outgoing, receipt)
        )
        .filter(
            is_outgoing
            & (micros_between("receipt.in_at", "timestamp") <= to_micros(within))
        )
        .select(
            "address",
            "receipt.*",
            *alias_columns(
                paid_to="counterparty", out_at="timestamp", out_amount="amount"
            ),
            (F.col("amount") / F.col("receipt.in_amount")).alias("forwarded_ratio"),
        )
    )


def _drop_isolated_rows(
    rows: DataFrame, keys: list[str], within: timedelta
) -> DataFrame:
    """Drop rows whose key cannot have another timestamp at most ``within`` away.

    A row is kept if its key has multiple timestamps in the row's period, or if it is near a
    period boundary. A separate pass over a narrow projection finds those keys by hash; a hash
    collision only retains extra rows.
    """
    period = min(max(within, MINUTE), DAY) * _GAPS_PER_PERIOD
    bucket = F.xxhash64(*keys, period_index("timestamp", period))
    multi_timestamp_buckets = (
        rows.groupBy(bucket.alias("shared_cell"))
        .agg((F.min("timestamp") < F.max("timestamp")).alias("several"))
        .filter("several")
    )
    # A shuffle hash join avoids sorting hot keys, which can be split as in ``join_skewed``.
    build_side = multi_timestamp_buckets.hint("rebalance").hint("shuffle_hash")
    offset = F.pmod(F.unix_micros("timestamp"), F.lit(to_micros(period)))
    near_boundary = F.least(offset, to_micros(period) - offset) <= to_micros(within)
    joined = rows.join(build_side, bucket == F.col("shared_cell"), "left")
    return joined.filter(F.col("several") | near_boundary).select(rows.columns)


def _find_consecutive_within(
    rows: DataFrame, keys: list[str], order_by: list[str], within: timedelta
) -> DataFrame:
    """Return rows that occur at most ``within`` after the ``previous`` row with the same key."""
    lagged = with_previous(rows, keys, order_by, F.struct(*order_by))
    return lagged.filter(
        micros_between("previous.timestamp", "timestamp") <= to_micros(within)
    )
