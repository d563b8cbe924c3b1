"""Propagate labels along edges until every vertex has the minimum label that can reach it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.graph.network import STEPS_PER_CHECKPOINT, PartitionedEdges
from paysieve.graph.shortcuts import PropagationRule, contract_vertices
from paysieve.operators.combining import union_by_name
from paysieve.operators.joins import Lookup
from paysieve.sources.scratch import materialize, release

SHORT_SEARCH_PASSES = 4

_TABLES_PER_COMPACTION = 16


def propagate_labels(
    seeds: DataFrame, edges: DataFrame, rule: PropagationRule
) -> DataFrame:
    """Return the minimum ``label`` of each ``id`` that is in ``seeds`` or reachable from them.

    Between passes, edges that can no longer improve a label are pruned and isolated vertices are
    finalized, so the long tail of a search runs on a small subgraph. Deep searches also use
    vertex contraction, which lets them finish in far fewer steps than their path lengths.
    """
    state = seeds.withColumn("improved", F.lit(True))
    finalized_dfs = []
    passes_done = 0
    to_release: list[DataFrame] = []
    while True:
        with PartitionedEdges(edges) as adjacency:
            if passes_done:
                endpoints = adjacency.edges.selectExpr(
                    "explode(array(src, dst)) AS id"
                ).distinct()
                finalized_dfs = _append_or_compact(
                    finalized_dfs, state.join(endpoints, "id", "left_anti")
                )
                state = state.join(endpoints, "id", "left_semi")
            for _ in range(_passes_until_pruning(adjacency, passes_done)):
                labels = run_propagation_pass(state, adjacency, rule.offer)
                release(*to_release)
                state, to_release, passes_done = (
                    labels.table,
                    [labels.table],
                    passes_done + 1,
                )
                if not labels.measured["improved"]:
                    release(adjacency.edges)
                    return union_by_name([*finalized_dfs, state]).select("id", "label")
        edges = _filter_improving_edges(adjacency.edges, labels, rule)
        to_release.append(adjacency.edges)
        if passes_done >= SHORT_SEARCH_PASSES:
            edges = contract_vertices(
                edges, state.filter("improved").select("id"), rule
            )
            to_release.append(edges)


def run_propagation_pass(
    state: DataFrame, adjacency: PartitionedEdges, message: Column
) -> Lookup:
    """Run ``STEPS_PER_CHECKPOINT`` steps, each sending only the labels that just ``improved``.

    Return the materialized state, with a metric counting the labels ``improved`` in the last step.
    """
    min_label = "least(label, received)"
    for _ in range(STEPS_PER_CHECKPOINT):
        state = adjacency.exchange(state, message, "min", where="improved").selectExpr(
            "id",
            f"{min_label} AS label",
            f"{min_label} IS DISTINCT FROM label AS improved",
        )
    return Lookup(state, improved=F.count_if("improved"))


def _append_or_compact(tables: list[DataFrame], df: DataFrame) -> list[DataFrame]:
    """Materialize ``df`` as an additional table, or compact all into one if there are too many."""
    if len(tables) < _TABLES_PER_COMPACTION:
        return [*tables, materialize(df)]
    compacted = materialize(union_by_name([*tables, df]))
    release(*tables)
    return [compacted]


def _passes_until_pruning(adjacency: PartitionedEdges, passes_done: int) -> int:
    """Return the number of passes to run before pruning edges.

    Pruning a small edge table costs more than a pass over it, so short searches skip it.
    """
    return max(1, SHORT_SEARCH_PASSES - passes_done) if adjacency.are_few else 1


def _filter_improving_edges(
    edges: DataFrame, state: Lookup, rule: PropagationRule
) -> DataFrame:
    """Keep the edges that would improve their ``dst`` given the minimum label in the frontier."""
    min_frontier_label = state.table.filter("improved").agg(F.min("label")).scalar()
    return (
        edges.join(
            state.join_side.selectExpr("id AS dst", "label AS held"), "dst", "left"
        )
        .withColumn("label", min_frontier_label)
        .filter(~F.least(rule.offer, "held").eqNullSafe(F.col("held")))
        .select(edges.columns)
    )
