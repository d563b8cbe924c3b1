"""Streaming reports on sales and refunds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.columns import alias_columns
from paysieve.functions.payments import is_type
from paysieve.functions.utc import DAY, to_micros, micros_between, period_index
from paysieve.operators.joins import filter_by_matching_keys
from paysieve.operators.ranking import rows_at_max, top_n
from paysieve.reports.sales import TOP_SALES, sale_lines
from paysieve.schema import REFUND, SALE, TRANSACTION_SCHEMA
from paysieve.sources.scratch import materialize
from paysieve.streaming.job import StreamJob, filter_valid_transactions

_REPORT_SCHEMA = "data DATE, amount DOUBLE, receiving_address STRING"
_LATEST_SCHEMA = "receiving_address STRING, timestamp TIMESTAMP, amount DOUBLE, sending_address STRING"
_MATCH_KEY = ["seller", "buyer", "amount"]
_MATCH_KEY_SCHEMA = "seller STRING, buyer STRING, amount DOUBLE"


class LatestTopSales(StreamJob):
    """Maintains the three largest sales at the feed's latest timestamp.

    The state holds up to three full rows at that timestamp, with sales ranked first. Other
    transaction types fill the remaining slots, so a newer timestamp without sales still evicts
    earlier sales.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._leaders = self._table("leaders", TRANSACTION_SCHEMA)
        self._report = self._table("report", _REPORT_SCHEMA)

    def absorb(self, batch_df: DataFrame, version: int) -> None:
        candidates_df = filter_valid_transactions(batch_df).unionByName(
            self._leaders.read(version - 1)
        )
        latest_df = rows_at_max(candidates_df, F.col("timestamp")).distinct()
        top_df = top_n(
            latest_df,
            TOP_SALES,
            [~is_type(SALE), F.desc("amount"), "receiving_address"],
        )
        state_df = self._leaders.commit(
            version, top_df, self._leaders.parts(version - 1)
        ).rows
        report_df = sale_lines(state_df.filter(is_type(SALE)))
        self._report.commit(
            version, report_df, replacing=self._report.parts(version - 1)
        )

    def result(self) -> DataFrame:
        return self._report.read().orderBy(F.desc("amount"), "receiving_address")


class LatestSalePerReceiver(StreamJob):
    """Maintains each receiver's latest sale, breaking ties by highest amount, then by sender."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._latest = self._changing_table("latest_sales", _LATEST_SCHEMA)

    def absorb(self, batch_df: DataFrame, version: int) -> None:
        value_cols = ["timestamp", "amount", "sending_address"]
        sales_df = filter_valid_transactions(batch_df).filter(is_type(SALE))
        existing_df = self._latest.concerned_by(
            sales_df, ["receiving_address"], version - 1
        )
        sort_key = F.struct(
            -F.unix_micros("timestamp"), -F.col("amount"), "sending_address"
        )
        latest_df = (
            sales_df.select("receiving_address", *value_cols)
            .unionByName(existing_df)
            .groupBy("receiving_address")
            .agg(F.min_by(F.struct(*value_cols), sort_key).alias("sale"))
            .select("receiving_address", "sale.*")
        )
        self._latest.change(version, existing_df, latest_df)

    def result(self) -> DataFrame:
        return self._latest.current()


class RefundMatcher(StreamJob):
    """Matches refunds to the sales they reverse; ``sale_at`` is null until a match is found.

    A sale matches if it has the same amount, has the sender and receiver swapped, and occurs 0 to
    24 hours before the refund. The two events may arrive in either order, with any delay.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._events = self._table(
            "events",
            f"{_MATCH_KEY_SCHEMA}, is_refund BOOLEAN, timestamp TIMESTAMP",
            period_index("timestamp", DAY),
        )
        self._pairs = self._changing_table(
            "pairs",
            f"{_MATCH_KEY_SCHEMA}, refund_at TIMESTAMP, sale_at TIMESTAMP",
            period_index("refund_at", DAY),
        )

    def absorb(self, batch_df: DataFrame, version: int) -> None:
        inserted = self._events.commit_unseen(
            version, _select_sales_and_refunds(filter_valid_transactions(batch_df))
        )
        refund_days = {int(day) + offset for day in inserted.parts for offset in (0, 1)}
        sale_days = {day - offset for day in refund_days for offset in (0, 1)}
        events_df = self._events.read(version, map(str, sale_days))
        candidates_df = materialize(
            filter_by_matching_keys(events_df, inserted.rows, _MATCH_KEY)
        )
        refunds_df = candidates_df.filter(
            F.col("is_refund") & period_index("timestamp", DAY).isin(refund_days)
        )
        existing_df = self._pairs.concerned_by(
            inserted.rows, _MATCH_KEY, version - 1, map(str, refund_days)
        )
        self._pairs.change(
            version,
            existing_df,
            _match_refunds_to_sales(refunds_df, candidates_df.filter("NOT is_refund")),
        )

    def result(self) -> DataFrame:
        return self._pairs.current()


def _select_sales_and_refunds(transactions_df: DataFrame) -> DataFrame:
    is_refund = is_type(REFUND)
    payer = F.col("sending_address")
    payee = F.col("receiving_address")
    role_cols = alias_columns(
        seller=F.when(is_refund, payer).otherwise(payee),
        buyer=F.when(is_refund, payee).otherwise(payer),
        is_refund=is_refund,
    )
    return transactions_df.filter(is_refund | is_type(SALE)).select(
        *role_cols, "amount", "timestamp"
    )


def _match_refunds_to_sales(refunds_df: DataFrame, sales_df: DataFrame) -> DataFrame:
    """Left join on the match key and refund day, exploding each sale to its day and the next."""
    day = period_index("timestamp", DAY)
    keyed_refunds_df = refunds_df.select(
        *_MATCH_KEY, *alias_columns(refund_at="timestamp", day=day)
    ).alias("refund")
    keyed_sales_df = sales_df.select(
        *_MATCH_KEY,
        *alias_columns(sale_at="timestamp", day=F.explode(F.array(day, day + 1))),
    )
    key_conditions = [
        F.col(f"refund.{name}") == F.col(f"sale.{name}")
        for name in [*_MATCH_KEY, "day"]
    ]
    within_window = micros_between("sale_at", "refund_at").between(0, to_micros(DAY))
    return keyed_refunds_df.join(
        keyed_sales_df.alias("sale"), [*key_conditions, within_window], "left"
    ).select("refund.*", "sale_at")
