"""Connected components of the payment graph. Duplicate input rows do not affect the results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import record
from paysieve.graph.network import (
    PartitionedEdges,
    PaymentGraph,
    add_reverse_edges,
    label_groups,
    relabel_edges,
)
from paysieve.graph.shortcuts import PropagationRule
from paysieve.graph.spreading import run_propagation_pass, propagate_labels
from paysieve.operators.combining import union_by_name
from paysieve.operators.joins import Lookup, join_skewed
from paysieve.sources.scratch import materialize, materialize_with_metrics


def connected_components(transactions: DataFrame) -> DataFrame:
    """Return each address's weakly connected ``component``, labeled by its smallest address.

    Each vertex is merged into the lowest id within a few hops, and the process repeats on the
    contracted graph. Vertices of equal degree are ordered pseudorandomly, so even a chain
    shrinks by a constant factor per pass, and each pass has fewer edges than the last.
    """
    graph = PaymentGraph.of(transactions)
    components = _contract_components(
        graph.addresses.select("id"), add_reverse_edges(graph.edges.drop("rows"))
    )
    return label_groups(graph.with_addresses(components), "component", "component_size")


def strongly_connected_components(transactions: DataFrame) -> DataFrame:
    """Return the strongly connected components that contain at least two addresses.

    Each round finds the minimum ancestor and descendant id of every vertex. If they are equal,
    the vertex's component is resolved. Members of a component share both values, so edges whose
    endpoints differ are dropped before the next round. The highest-degree address has the lowest
    id, which resolves the giant component in the first round.
    """
    graph = PaymentGraph.of(transactions)
    edges = graph.edges_between_others().select("src", "dst")
    resolved_dfs = []
    is_resolved = F.col("ancestor") == F.col("descendant")
    while True:
        labels = Lookup(_find_min_ancestor_and_descendant(edges))
        resolved_dfs.append(
            labels.table.filter(is_resolved).selectExpr("id", "ancestor AS group")
        )
        unresolved = labels.join_side.filter(~is_resolved).select(
            "id", F.struct("ancestor", "descendant")
        )
        same_label_edges = (
            edges.join(unresolved.toDF("src", "src_ends"), "src")
            .join(unresolved.toDF("dst", "dst_ends"), "dst")
            .filter(F.col("src_ends") == F.col("dst_ends"))
            .select("src", "dst")
        )
        edges, metrics = materialize_with_metrics(
            _trim_dead_ends(same_label_edges), rows=F.count("*")
        )
        if not metrics["rows"]:
            break
    members = graph.with_addresses(union_by_name(resolved_dfs))
    return label_groups(members, "group_id", "group_size").filter(
        F.col("group_size") > 1
    )


def compute_component_ids(pairs: DataFrame) -> DataFrame:
    """Return each ``src`` and ``dst`` as ``id``, with its component's smallest id as ``group``.

    This converges fastest when id order is uncorrelated with the graph structure.
    """
    edges = materialize(add_reverse_edges(pairs).distinct())
    return _contract_components(edges.selectExpr("src AS id").distinct(), edges)


def _contract_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Map each ``id`` to its component's smallest id as ``group``. Edges must be bidirectional."""
    with PartitionedEdges(edges) as adjacency:
        initial_labels = vertices.selectExpr("id", "id AS label", "true AS improved")
        labels = run_propagation_pass(initial_labels, adjacency, F.col("label"))
    if not labels.measured["improved"]:
        return labels.table.selectExpr("id", "label AS group")
    contracted_edges = materialize(
        relabel_edges(adjacency.edges, labels, "id", "label")
        .filter("src <> dst")
        .distinct()
    )
    components = _contract_components(
        contracted_edges.selectExpr("src AS id").distinct(), contracted_edges
    )
    return (
        Lookup(components.toDF("label", "group"))
        .attach_to_stored(labels.table, ["label"], "left")
        .selectExpr("id", "coalesce(group, label) AS group")
    )


def _trim_dead_ends(edges: DataFrame) -> DataFrame:
    """Drop edges with no predecessor or no successor, since they cannot be part of a cycle."""
    with_incoming = edges.selectExpr("dst AS src")
    with_outgoing = edges.selectExpr("src AS dst")
    trimmed_edges = join_skewed(edges, with_incoming.distinct(), ["src"], "left_semi")
    return join_skewed(trimmed_edges, with_outgoing.distinct(), ["dst"], "left_semi")


def _find_min_ancestor_and_descendant(edges: DataFrame) -> DataFrame:
    """Return the minimum ``ancestor`` and ``descendant`` id of each vertex, including itself.

    The forward and backward searches run in one propagation: the reversed edges connect a
    mirrored copy of the vertices, in which vertex ``v`` has id ``-v - 1``.
    """
    vertex_id = F.col("id")
    original_id = F.when(vertex_id >= 0, vertex_id).otherwise(-vertex_id - 1)
    mirrored_edge = record(src=-F.col("dst") - 1, dst=-F.col("src") - 1)
    combined_edges = edges.select(
        F.inline(F.array(record(src="src", dst="dst"), mirrored_edge))
    )
    vertices = combined_edges.select(
        F.explode(F.array("src", "dst")).alias("id")
    ).distinct()
    labels = propagate_labels(
        vertices.withColumn("label", original_id),
        combined_edges,
        PropagationRule(offer=F.col("label")),
    )
    return labels.groupBy(original_id.alias("id")).agg(
        F.min(F.when(vertex_id >= 0, F.col("label"))).alias("ancestor"),
        F.min(F.when(vertex_id < 0, F.col("label"))).alias("descendant"),
    )
