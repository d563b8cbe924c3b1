"""Address-level reports. Payments are pre-aggregated before being grouped by address."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysieve.functions.columns import record
from paysieve.functions.utc import utc_day
from paysieve.operators.ordered import up_to_here


def to_payment_legs(transactions: DataFrame) -> DataFrame:
    """Explode each payment into two legs, adding ``address``, ``counterparty`` and ``outgoing``."""
    legs = F.array(
        record(
            address="sending_address",
            counterparty="receiving_address",
            outgoing=F.lit(True),
        ),
        record(
            address="receiving_address",
            counterparty="sending_address",
            outgoing=F.lit(False),
        ),
    )
    return transactions.select("*", F.inline(legs))


def daily_balance(clean: DataFrame) -> DataFrame:
    """Compute each address's inflow, outflow and closing balance per active day."""
    is_outgoing = F.col("outgoing")
    amount = F.col("amount")
    daily = (
        to_payment_legs(clean)
        .groupBy("address", utc_day().alias("day"))
        .agg(
            F.sum(F.when(is_outgoing, 0.0).otherwise(amount)).alias("received"),
            F.sum(F.when(is_outgoing, amount).otherwise(0.0)).alias("sent"),
        )
    )
    cumulative_window = up_to_here(Window.partitionBy("address").orderBy("day"))
    balance = F.sum(F.col("received") - F.col("sent")).over(cumulative_window)
    return daily.withColumn("balance", F.round(balance, 2))


def address_profile(clean: DataFrame) -> DataFrame:
    """Summarize each address's inflow, outflow, counterparties, time span, risk and top region.

    Each payment expands to three fact rows: one per party for its counterparty, and one for
    the sender's region. Aggregating these in two stages avoids joining three summaries.
    """
    regions = F.expr("if(outgoing, array(NULL, location_region), array(NULL))")
    facts = to_payment_legs(clean).withColumn("region", F.explode(regions))
    # Sender totals are computed from the region rows only.
    is_sent = F.col("region").isNotNull()
    is_received = ~F.col("outgoing")
    counterparty = F.when(~is_sent, F.nullif("counterparty", "address"))
    partial_aggs = facts.groupBy("address", counterparty.alias("other"), "region").agg(
        F.count_if(is_sent).alias("sent_count"),
        F.sum(F.when(is_sent, F.col("amount")).otherwise(0.0)).alias("sent_amount"),
        F.count_if(is_received).alias("received_count"),
        F.sum(F.when(is_received, F.col("amount")).otherwise(0.0)).alias(
            "received_amount"
        ),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.sum(F.when(is_sent, F.col("risk_score"))).alias("risk_sum"),
    )
    sum_columns = ["sent_count", "sent_amount", "received_count", "received_amount"]
    top_region = F.min(
        F.when(is_sent, record(rarity=-F.col("sent_count"), region="region"))
    )
    return partial_aggs.groupBy("address").agg(
        *[F.sum(name).alias(name) for name in sum_columns],
        F.count("other").alias("counterparties"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.try_divide(F.sum("risk_sum"), F.sum("sent_count")).alias("avg_risk_score"),
        top_region["region"].alias("usual_region"),
    )
