"""Address exposure to flagged payments. Duplicate input rows do not affect the results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import alias_columns, record
from paysieve.functions.payments import is_flagged, is_self_payment
from paysieve.graph.codes import AddressEncoder
from paysieve.graph.shortcuts import PropagationRule
from paysieve.graph.spreading import propagate_labels


def compute_exposure_hops(transactions: DataFrame) -> DataFrame:
    """Return the minimum hop count from any sender of a flagged payment to each address.

    ``nearest_source`` is that sender, with ties broken by smallest address. Timestamps are
    ignored, and unreachable addresses are omitted.
    """
    encoder = AddressEncoder.of(transactions)
    sender = encoder.encode("sending_address")
    receiver = encoder.encode("receiving_address")
    sources = transactions.filter(is_flagged()).select("sending_address").distinct()
    seeds = sources.select(
        *alias_columns(
            id=sender, label=record(hops=F.lit(0), nearest_source="sending_address")
        )
    )
    edges = transactions.filter(~is_self_payment()).select(
        *alias_columns(src=sender, dst=receiver, length=F.lit(1))
    )
    rule = PropagationRule(
        offer=F.col("label").withField("hops", F.col("label.hops") + F.col("length")),
        shortcut=lambda in_edge, out_edge: {
            "length": in_edge["length"] + out_edge["length"]
        },
        beats=lambda a, b: a["length"] <= b["length"],
    )
    return encoder.with_addresses(
        propagate_labels(seeds, edges.distinct(), rule)
    ).select("address", "label.*")


def trace_flagged_funds(transactions: DataFrame) -> DataFrame:
    """Return the earliest time at which flagged funds could have reached each address.

    A path starts with a flagged payment and continues with any strictly later payment by its
    receiver. ``direct`` is true if the address received a flagged payment at exactly that time.
    """
    encoder = AddressEncoder.of(transactions)
    sender = encoder.encode("sending_address")
    receiver = encoder.encode("receiving_address")
    seeds = (
        transactions.filter(is_flagged())
        .groupBy(*alias_columns(id=receiver))
        .agg(record(reached_at=F.min("timestamp"), relayed=F.lit(False)).alias("label"))
    )
    payments = transactions.filter(~is_self_payment()).select(
        *alias_columns(src=sender, dst=receiver, leaves="timestamp")
    )
    edges = payments.distinct().withColumn("lands", F.col("leaves"))
    relayed_label = record(reached_at="lands", relayed=F.lit(True))
    rule = PropagationRule(
        offer=F.when(F.col("leaves") > F.col("label.reached_at"), relayed_label),
        connects=lambda in_edge, out_edge: out_edge["leaves"] > in_edge["lands"],
        shortcut=lambda in_edge, out_edge: {
            "leaves": in_edge["leaves"],
            "lands": out_edge["lands"],
        },
        beats=lambda a, b: (a["leaves"] >= b["leaves"]) & (a["lands"] <= b["lands"]),
    )
    return encoder.with_addresses(propagate_labels(seeds, edges, rule)).select(
        "address",
        *alias_columns(reached_at="label.reached_at", direct=~F.col("label.relayed")),
    )
