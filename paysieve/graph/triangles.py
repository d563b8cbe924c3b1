"""Count three-party payment cycles, an indicator of wash trading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import alias_columns
from paysieve.graph.network import PaymentGraph
from paysieve.operators.joins import Lookup


def count_payment_triangles(transactions: DataFrame) -> DataFrame:
    """Count directed triangles (A -> B -> C -> A) per address, omitting addresses with none.

    Each triangle is found once, at the edge opposite its highest-degree vertex: that vertex is a
    payee of the edge's ``dst`` and a payer of its ``src``. Adjacency lists therefore need only
    neighbors that rank higher by degree. A hub's lists are nearly empty, and no list is longer
    than the square root of twice the number of edges.
    """
    graph = PaymentGraph.of(transactions)
    edges = graph.edges_between_others()
    src, dst = F.col("src"), F.col("dst")
    neighbors = Lookup(
        edges.groupBy(F.greatest(src, dst).alias("id")).agg(
            F.collect_list(F.when(src < dst, src)).alias("payers"),
            F.collect_list(F.when(dst < src, dst)).alias("payees"),
        )
    ).join_side
    payers = neighbors.filter(F.size("payers") > 0).select(
        *alias_columns(src="id"), "payers"
    )
    payees = neighbors.filter(F.size("payees") > 0).select(
        *alias_columns(dst="id"), "payees"
    )
    triangles = (
        edges.join(payers, "src")
        .join(payees, "dst")
        .select(
            "src",
            "dst",
            F.explode(F.array_intersect("payers", "payees")).alias("third"),
        )
    )
    members = triangles.select(F.explode(F.array("src", "dst", "third")).alias("id"))
    return graph.with_addresses(
        members.groupBy("id").agg(F.count("*").alias("circle_count"))
    )
