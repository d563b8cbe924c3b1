"""Streaming risk jobs: hourly regional aggregates, sender sessions and amount alerts."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paysieve.functions.columns import alias_columns
from paysieve.functions.utc import (
    DAY,
    MINUTE,
    hour_start,
    to_micros,
    micros_between,
    period_index,
    utc_day,
)
from paysieve.operators.joins import Lookup
from paysieve.operators.ordered import before_here, up_to_here
from paysieve.reports.risk import REGION_COLUMN, merge_risk_totals, risk_totals
from paysieve.schema import FEED_SCHEMA, PAYMENT_KEY, TRANSACTION_SCHEMA
from paysieve.streaming.job import StreamJob, filter_valid_transactions

ALLOWED_LATENESS = DAY
SESSION_GAP = 30 * MINUTE

_HOURLY_RISK_SCHEMA = (
    "hour_start TIMESTAMP, location_region STRING, txn_count BIGINT, risk_sum DOUBLE, "
    "avg_risk_score DOUBLE"
)
_SESSIONS_SCHEMA = (
    "sending_address STRING, first_at TIMESTAMP, last_at TIMESTAMP, txn_count BIGINT, "
    "total_amount DOUBLE, max_risk_score DOUBLE"
)
_HISTORY_FIELDS = StructType().add("history_max", "double").add("history_count", "long")


class HourlyRegionRisk(StreamJob):
    """Maintains the mean risk score per region and clock hour.

    Messages that arrive more than a day after their timestamp go to ``late_messages`` instead.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.late_messages = self._table(
            "late_messages", FEED_SCHEMA, utc_day("arrived_at")
        )
        self._seen = self._table("seen", TRANSACTION_SCHEMA, utc_day())
        self._hours = self._changing_table(
            "hours", _HOURLY_RISK_SCHEMA, utc_day("hour_start")
        )

    def absorb(self, batch_df: DataFrame, version: int) -> None:
        is_late = micros_between("timestamp", "arrived_at") > to_micros(
            ALLOWED_LATENESS
        )
        self.late_messages.commit(version, batch_df.filter(is_late))
        inserted = self._seen.commit_unseen(
            version, filter_valid_transactions(batch_df.filter(~is_late))
        )
        key_cols = ["hour_start", REGION_COLUMN]
        batch_totals_df = risk_totals(
            inserted.rows, hour_start().alias("hour_start"), REGION_COLUMN
        )
        existing_df = self._hours.concerned_by(
            batch_totals_df, key_cols, version - 1, inserted.parts
        )
        merged_df = merge_risk_totals(
            batch_totals_df.unionByName(existing_df.drop("avg_risk_score")), *key_cols
        )
        self._hours.change(version, existing_df, merged_df)

    def result(self) -> DataFrame:
        return self._hours.current().drop("risk_sum")


class SenderSessions(StreamJob):
    """Sessionizes payments by sender; a gap of more than 30 minutes ends a session.

    Sessions are partitioned by their first and last day, so a late row reopens only its sender's
    sessions that overlap the same or an adjacent day. A late row can merge two sessions.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        day_range = F.concat_ws(
            "_", period_index("first_at", DAY), period_index("last_at", DAY)
        )
        self._seen = self._table(
            "seen", TRANSACTION_SCHEMA, period_index("timestamp", DAY)
        )
        self._sessions = self._changing_table("sessions", _SESSIONS_SCHEMA, day_range)

    def absorb(self, batch_df: DataFrame, version: int) -> None:
        inserted = self._seen.commit_unseen(
            version, filter_valid_transactions(batch_df)
        )
        days = sorted(map(int, inserted.parts))
        partitions = [
            day_range
            for day_range in self._sessions.parts(version - 1)
            if _overlaps_or_adjoins(day_range, days)
        ]
        existing_df = self._sessions.concerned_by(
            inserted.rows, ["sending_address"], version - 1, partitions
        )
        partial_sessions_df = _build_partial_sessions(inserted.rows).unionByName(
            existing_df
        )
        self._sessions.change(version, existing_df, _join_pieces(partial_sessions_df))

    def result(self) -> DataFrame:
        return self._sessions.current()


class AmountAlerts(StreamJob):
    """Stores an alert for each payment that exceeds its sender's historical maximum.

    The cleaned ``history`` is aggregated when the output directory is first used and is never
    refreshed. Senders without history raise no alerts, and duplicate rows alert only once.
    """

    def __init__(self, spark: SparkSession, output_dir: str, history: DataFrame):
        super().__init__(spark, output_dir)
        sender_stats_df = history.groupBy("sending_address").agg(
            F.max("amount").alias("history_max"), F.count("*").alias("history_count")
        )
        self._history = Lookup(
            self._table("history", sender_stats_df.schema)
            .commit(0, sender_stats_df)
            .rows
        )
        schema = StructType([*TRANSACTION_SCHEMA, *_HISTORY_FIELDS])
        self._alerts = self._table("alerts", schema, utc_day())

    def absorb(self, batch_df: DataFrame, version: int) -> None:
        enriched_df = self._history.attach(
            filter_valid_transactions(batch_df), ["sending_address"]
        )
        self._alerts.commit_unseen(
            version, enriched_df.filter(F.col("amount") > F.col("history_max"))
        )

    def result(self) -> DataFrame:
        return self._alerts.read().select(
            *PAYMENT_KEY, "amount", *_HISTORY_FIELDS.names
        )


def _overlaps_or_adjoins(day_range: str, days: Sequence[int]) -> bool:
    """Return whether any of the sorted ``days`` is in or adjacent to a ``first_last`` day range."""
    first_day, last_day = map(int, day_range.split("_"))
    return bisect_left(days, first_day - 1) < bisect_left(days, last_day + 2)


def _build_partial_sessions(valid_df: DataFrame) -> DataFrame:
    """Pre-aggregate transactions into one partial session per sender and 30-minute bucket.

    Rows in the same bucket always share a session. This limits skew: even the busiest sender has
    at most 48 partial sessions per day to sort.
    """
    session_cols = alias_columns(
        first_at="timestamp",
        last_at="timestamp",
        txn_count=F.lit(1),
        total_amount="amount",
        max_risk_score="risk_score",
    )
    return _merge_partial_sessions(
        valid_df.select("sending_address", *session_cols),
        period_index("first_at", SESSION_GAP),
    )


def _join_pieces(partial_sessions_df: DataFrame) -> DataFrame:
    sender_window = Window.partitionBy("sending_address").orderBy("first_at", "last_at")
    gap_micros = micros_between(
        F.max("last_at").over(before_here(sender_window)), "first_at"
    )
    flagged_df = partial_sessions_df.withColumn(
        "after_gap", gap_micros > to_micros(SESSION_GAP)
    )
    return _merge_partial_sessions(
        flagged_df, F.count_if("after_gap").over(up_to_here(sender_window))
    )


def _merge_partial_sessions(
    partial_sessions_df: DataFrame, group_key: Column
) -> DataFrame:
    return (
        partial_sessions_df.withColumn("group", group_key)
        .groupBy("sending_address", "group")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("txn_count").alias("txn_count"),
            F.sum("total_amount").alias("total_amount"),
            F.max("max_risk_score").alias("max_risk_score"),
        )
        .drop("group")
    )
