"""Louvain community detection on the payment graph."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.functions.columns import alias_columns
from paysieve.functions.payments import is_self_payment
from paysieve.graph.network import (
    PartitionedEdges,
    PaymentGraph,
    add_reverse_edges,
    label_groups,
    relabel_edges,
)
from paysieve.operators.combining import union_by_name
from paysieve.operators.joins import Lookup
from paysieve.sources.scratch import materialize, materialize_with_metrics, release

# A vertex up to this weight has few enough edges to aggregate in a single task.
HUB_WEIGHT = 100_000

_LINKS_PER_TASK = 300_000
_EXACT_DECIMAL_TYPE = "decimal(38, 0)"


def detect_communities(clean_df: DataFrame, tolerance: float = 0.002) -> DataFrame:
    """Return the ``link_weight`` and ``community`` of each address that has a neighbor.

    Communities are labeled by their smallest address. Edges are weighted by the payment count in
    both directions, excluding self-payments. Each sweep moves vertices to the neighboring
    community with the largest modularity gain, and each level's communities become the vertices
    of the next. Sweeps and levels stop once the gain falls below ``tolerance``. The result is
    deterministic regardless of input partitioning.
    """
    if tolerance <= 0:
        raise ValueError("tolerance must be positive")
    graph = PaymentGraph.of(clean_df.filter(~is_self_payment()))
    edges, totals = materialize_with_metrics(
        _to_undirected(graph.edges), weight=2 * F.sum("rows")
    )
    weights = (
        add_reverse_edges(edges)
        .groupBy(*alias_columns(id="src"))
        .agg(F.sum("rows").alias("weight"))
    )
    seeds = graph.addresses.select("id", F.xxhash64("address").alias("seed"))
    vertices = Lookup(weights.join(seeds, "id"))
    members = vertices.table.select(
        "id", *alias_columns(link_weight="weight", group="id")
    )
    while totals["weight"]:
        with _links(edges, vertices) as adjacency:
            assignment, gain = _optimize_modularity(
                vertices.table, adjacency, totals["weight"], tolerance
            )
        moves = assignment.join_side.selectExpr("id AS group", "group AS moved_to")
        reassigned = (
            members.join(moves, "group")
            .drop("group")
            .withColumnRenamed("moved_to", "group")
        )
        members = materialize(reassigned)
        release(adjacency.edges)
        if gain < tolerance:
            break
        seeded_vertices = assignment.attach(vertices.table.select("id", "seed"), ["id"])
        vertices = Lookup(
            seeded_vertices.groupBy(*alias_columns(id="group")).agg(
                *alias_columns(weight=F.sum("weight"), seed=F.xxhash64(F.min("seed")))
            )
        )
        edges = materialize(
            _to_undirected(relabel_edges(edges, assignment, "id", "group"))
        )
    return label_groups(graph.with_addresses(members), "community", "community_size")


class _CommunityAssignment:
    """Materialized ``vertices`` with their ``group``, plus community weights in ``groups``."""

    def __init__(self, vertices: DataFrame):
        self.vertices = Lookup(vertices)
        weight = F.col("group_weight").cast(_EXACT_DECIMAL_TYPE)
        self.groups = Lookup(
            self.vertices.table.groupBy("group").agg(
                F.sum("weight").alias("group_weight")
            ),
            squares=F.sum(weight * weight),
        )
        self.squared_weights = int(self.groups.measured["squares"])

    def release(self) -> None:
        release(self.vertices.table, self.groups.table)


def _to_undirected(edges: DataFrame) -> DataFrame:
    """Merge both directions into one edge per pair, summing ``rows`` and dropping self-loops."""
    endpoints = alias_columns(src=F.least("src", "dst"), dst=F.greatest("src", "dst"))
    return (
        edges.filter("src <> dst").groupBy(endpoints).agg(F.sum("rows").alias("rows"))
    )


def _links(edges: DataFrame, vertices: Lookup) -> PartitionedEdges:
    """Build bidirectional edges plus a self-loop with zero ``rows`` for each vertex.

    The self-loop keeps a vertex's current community among its candidates. Each edge carries its
    target's seed, so it can be skipped while that target is inactive. The target's ``weight``
    is set on its self-loop and, for a hub, on every incoming edge; elsewhere it is zero.
    """
    hub_weight = f"if(weight > {HUB_WEIGHT}, weight, 0) AS weight"
    targets = vertices.join_side.selectExpr("id AS dst", hub_weight, "seed")
    self_loops = vertices.table.selectExpr(
        "id AS src", "id AS dst", "0L AS rows", "weight", "seed"
    )
    return PartitionedEdges(
        add_reverse_edges(edges).join(targets, "dst").unionByName(self_loops)
    )


def _optimize_modularity(
    vertices: DataFrame,
    adjacency: PartitionedEdges,
    total_weight: int,
    tolerance: float,
) -> tuple[Lookup, float]:
    """Sweep until the gain is below ``tolerance``; return the best assignment and its total gain.

    Modularity excludes the internal weight of each vertex, which no move can change. Its sums
    are integers, so the result does not depend on summation order.
    """
    assignment = _CommunityAssignment(
        vertices.selectExpr("id", "weight", "id AS group")
    )
    internal_weight = 0
    initial_modularity = best_modularity = -assignment.squared_weights / total_weight**2
    for sweep in count():
        # Split vertices by seed and move one half at a time, or neighbors would swap communities.
        in_first_half = F.pmod(F.xxhash64("seed", F.lit(sweep)), F.lit(2)) == 0
        intermediate = _move_vertices(
            assignment, adjacency, total_weight, in_first_half
        )
        trial = _move_vertices(intermediate, adjacency, total_weight, ~in_first_half)
        deltas = _compute_internal_weight_deltas(
            intermediate, adjacency, in_first_half
        ).union(_compute_internal_weight_deltas(trial, adjacency, ~in_first_half))
        internal_weight += deltas.agg(F.sum("change")).first()[0] or 0
        gain = (
            internal_weight * total_weight - trial.squared_weights
        ) / total_weight**2 - best_modularity
        if gain > 0:
            assignment, trial, best_modularity = (
                trial,
                assignment,
                best_modularity + gain,
            )
        intermediate.release()
        trial.release()
        if gain < tolerance:
            return assignment.vertices, best_modularity - initial_modularity


def _move_vertices(
    assignment: _CommunityAssignment,
    adjacency: PartitionedEdges,
    total_weight: int,
    is_active: Column,
) -> _CommunityAssignment:
    """Assign each active vertex to the community with the largest modularity gain.

    For a vertex that moves, ``left`` is its previous community and ``closer`` is its edge weight
    to the new community minus its edge weight to the previous one.
    """
    weight_excluding_self = F.expr("group_weight - if(is_home, weight, 0)")
    loss = F.col("weight") / total_weight * weight_excluding_self - F.col("tie")
    best_candidates = union_by_name(
        candidates.groupBy("id").agg(
            F.max("weight").alias("weight"),
            F.min(F.struct(loss, "group", "tie")).alias("best"),
            F.min(F.when(F.col("is_home"), F.struct("group", "tie"))).alias("home"),
        )
        for candidates in _get_candidate_communities(assignment, adjacency, is_active)
    )
    return _CommunityAssignment(
        best_candidates.selectExpr(
            "id",
            "weight",
            "best.group AS group",
            "nullif(home.group, best.group) AS left",
            "best.tie - home.tie AS closer",
        )
    )


def _get_candidate_communities(
    assignment: _CommunityAssignment, adjacency: PartitionedEdges, is_active: Column
) -> list[DataFrame]:
    """Return each vertex's candidate communities, with its edge weight to each as ``tie``.

    Community weights are sent with the messages when there are too many to broadcast, so one
    shuffle is enough. Hubs are returned in a separate DataFrame, and their messages are
    partitioned by community as well to avoid skew.
    """
    groups, senders = assignment.groups, assignment.vertices.table.select("id", "group")
    if not groups.is_small:
        senders = groups.attach(senders, ["group"])
    messages = (
        adjacency.leaving(senders)
        .filter(is_active | (F.col("rows") == 0))
        .withColumn("id", F.col("dst"))
        .select(*senders.columns, "rows", "weight")
    )

    def aggregate_messages(messages: DataFrame) -> DataFrame:
        candidates = messages.groupBy(senders.columns).agg(
            *alias_columns(
                tie=F.sum("rows"), is_home=F.min("rows") == 0, weight=F.max("weight")
            )
        )
        return groups.attach(candidates, ["group"]) if groups.is_small else candidates

    def repartition_and_aggregate(messages: DataFrame) -> DataFrame:
        candidates = aggregate_messages(
            messages.repartition(adjacency.size // _LINKS_PER_TASK + 1, "id")
        )
        return candidates.withColumn(
            "weight", F.max("weight").over(Window.partitionBy("id"))
        )

    if adjacency.size <= HUB_WEIGHT:
        return [repartition_and_aggregate(messages)]
    is_hub = F.col("weight") > HUB_WEIGHT
    return [
        repartition_and_aggregate(messages.filter(~is_hub)),
        aggregate_messages(messages.filter(is_hub)),
    ]


def _compute_internal_weight_deltas(
    assignment: _CommunityAssignment, adjacency: PartitionedEdges, is_active: Column
) -> DataFrame:
    """Return ``change`` terms that sum to the latest moves' effect on intra-community weight.

    Each vertex's delta assumed that its neighbors did not move, so only edges between two moved
    vertices need a correction.
    """
    moves = assignment.vertices.table.filter(F.col("left").isNotNull())
    neighbors = moves.select(
        *alias_columns(dst="id", dst_group="group", dst_left="left")
    )
    correction = (
        "int(group = dst_group) - int(group = dst_left) "
        "- int(`left` = dst_group) + int(`left` = dst_left)"
    )
    return (
        adjacency.leaving(moves.select("id", "group", "left"))
        .filter(is_active & (F.col("rows") > 0))
        .join(neighbors, "dst")
        .selectExpr(f"rows * ({correction}) AS change")
        .union(moves.selectExpr("2 * closer"))
    )
