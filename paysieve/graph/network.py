"""Payment graph and partitioned edge representations used by the iterative algorithms."""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import alias_columns, record
from paysieve.graph.codes import AddressEncoder
from paysieve.operators.joins import Lookup
from paysieve.sources.scratch import materialize

# Number of iterations chained into one query plan before the state is materialized.
STEPS_PER_CHECKPOINT = 5
BROADCAST_MAX_EDGES = 200_000

_MIN_EDGES_PER_TASK = 50_000
_MAX_EDGES_PER_TASK = 4_000_000
_SHARDS_PER_TASK = 4


@dataclass(frozen=True)
class PaymentGraph:
    """Directed payment graph with integer ids, which join and shuffle far faster than addresses.

    ``addresses`` maps ``address`` to ``id``. Ids are unique but not consecutive; their order
    is deterministic, with the highest-degree address first. ``edges`` has one row per
    payer ``src`` and payee ``dst``. ``size`` is the number of addresses.
    """

    addresses: DataFrame
    edges: DataFrame
    size: int

    @classmethod
    def of(cls, transactions: DataFrame, **aggregates: Column) -> PaymentGraph:
        """Build the graph of ``transactions``, with a ``rows`` count and ``aggregates`` per edge."""
        endpoints = alias_columns(src="sending_address", dst="receiving_address")
        pairs = materialize(
            transactions.groupBy(endpoints).agg(
                *alias_columns(rows=F.count("*"), **aggregates)
            )
        )
        addresses = Lookup(
            pairs.selectExpr("explode(array(src, dst)) AS address")
            .groupBy("address")
            .count()
            .orderBy(F.desc("count"), F.xxhash64("address"), "address")
            .select("address", F.monotonically_increasing_id().alias("id"))
        )
        join_key = "address"
        if not addresses.is_small:
            encoder = AddressEncoder(addresses.table)
            pairs = pairs.withColumns(
                {endpoint: encoder.encode(endpoint) for endpoint in ("src", "dst")}
            )
            join_key = encoder.sql("address")
        edges = relabel_edges(pairs, addresses, join_key, "id")
        return cls(addresses.table, edges, addresses.measured["rows"])

    def edges_between_others(self) -> DataFrame:
        """Return the edges excluding self-payments."""
        return self.edges.filter(F.col("src") != F.col("dst"))

    def with_addresses(self, table: DataFrame) -> DataFrame:
        """Replace the ``id`` column of ``table`` with the corresponding ``address``."""
        other_cols = [name for name in table.columns if name != "id"]
        return table.join(self.addresses, "id").select("address", *other_cols)


class PartitionedEdges:
    """Edges from ``src`` to ``dst``, partitioned once for repeated joins on ``src``.

    The edges stay cached, partitioned and sorted, so a join shuffles only the vertex values. To
    limit skew, a source with more than a fraction of one task's edges is sharded in proportion
    to its out-degree, and its value is replicated to each shard. Lost partitions are recomputed
    from the materialized ``edges``. Small edge tables are broadcast instead.
    """

    def __init__(self, edges: DataFrame):
        materialized = Lookup(edges)
        self.edges = materialized.table
        self.size = materialized.measured["rows"]
        self.are_few = materialized.is_small and self.size <= BROADCAST_MAX_EDGES
        if self.are_few:
            self._shards_of_id = F.lit(0)
            self._laid_out = F.broadcast(self.edges.withColumn("src_shard", F.lit(0)))
        else:
            self._partition()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._laid_out.unpersist()

    def leaving(
        self, vertices: DataFrame, how: str = "inner", where: str = "true"
    ) -> DataFrame:
        """Join the ``vertices`` matching ``where`` to their outgoing edges by ``id``."""
        join_condition = F.expr(f"id = src AND shard = src_shard AND ({where})")
        replicated_vertices = vertices.withColumn("shard", self._shards_of_id).hint(
            "merge"
        )
        return replicated_vertices.join(self._laid_out, join_condition, how)

    def exchange(
        self, vertices: DataFrame, message: Column, agg_func: str, where: str = "true"
    ) -> DataFrame:
        """Send ``message`` along the outgoing edges of the ``vertices`` matching ``where``.

        Return each vertex with its messages aggregated by ``agg_func`` as ``received``. Newly
        reached vertices have nulls in their other attributes. The input is referenced only
        once, so chained exchanges produce a linear query plan.
        """
        state_aggs = [
            F.expr(f"min(if(stays, {name}, NULL)) AS {name}")
            for name in vertices.columns
            if name != "id"
        ]
        has_no_message = "dst IS NULL OR message IS NULL"
        return (
            self.leaving(vertices, "left", where)
            .withColumn("message", message)
            .selectExpr(
                "*",
                f"explode(if({has_no_message}, array(true), array(true, false))) AS stays",
            )
            .groupBy(F.expr("if(stays, id, dst) AS id"))
            .agg(
                *state_aggs, F.expr(f"{agg_func}(if(stays, NULL, message)) AS received")
            )
        )

    def _partition(self) -> None:
        parallelism = self.edges.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            min(parallelism, self.size // _MIN_EDGES_PER_TASK + 1),
            math.ceil(self.size / _MAX_EDGES_PER_TASK),
        )
        num_shards = num_partitions * _SHARDS_PER_TASK
        # Fewer than ``num_shards`` sources can exceed this threshold, so the collect is bounded.
        hot_keys = (
            self.edges.groupBy("src")
            .count()
            .filter(F.col("count") * num_shards > self.size)
        )
        hubs_by_shard_count = defaultdict(list)
        for hub, degree in hot_keys.collect():
            hubs_by_shard_count[
                2 ** (degree * num_shards // self.size).bit_length()
            ].append(hub)

        def get_shard_count(id_col: str) -> Column:
            cases = [
                F.when(F.col(id_col).isin(ids), count)
                for count, ids in hubs_by_shard_count.items()
            ]
            return F.coalesce(*cases, F.lit(1))

        src_shard = F.pmod(F.hash(*self.edges.columns), get_shard_count("src"))
        self._shards_of_id = F.explode(F.sequence(F.lit(0), get_shard_count("id") - 1))
        self._laid_out = (
            self.edges.withColumn("src_shard", src_shard)
            .repartition(num_partitions, "src", "src_shard")
            .sortWithinPartitions("src", "src_shard")
            .persist()
        )
        # Populate the cache eagerly, or every step of the first plan would do so concurrently.
        self._laid_out.count()


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge along with its reverse."""
    both_directions = F.array(
        record(src="src", dst="dst"), record(src="dst", dst="src")
    )
    return edges.select(
        F.inline(both_directions),
        *[name for name in edges.columns if name not in ("src", "dst")],
    )


def relabel_edges(edges: DataFrame, vertices: Lookup, old: str, new: str) -> DataFrame:
    """Map both endpoints of ``edges`` from column ``old`` of ``vertices`` to column ``new``."""
    for endpoint in ("src", "dst"):
        mapping = vertices.join_side.selectExpr(
            f"{old} AS {endpoint}", f"{new} AS translated"
        )
        edges = (
            edges.join(mapping, endpoint)
            .withColumn(endpoint, F.col("translated"))
            .select(edges.columns)
        )
    return edges


def label_groups(members: DataFrame, name: str, size: str) -> DataFrame:
    """Replace ``group`` with the group's smallest ``address`` and its number of members."""
    members = materialize(members)
    groups = members.groupBy("group").agg(
        F.min("address").alias(name), F.count("*").alias(size)
    )
    return Lookup(groups).attach_to_stored(members, ["group"]).drop("group")
