"""Reduce graph depth by contracting low-degree vertices into shortcut edges.

A contracted vertex keeps its incoming edges, so it still receives its label, but it forwards
nothing: each path through it becomes a single edge. Repeatedly contracting a fixed fraction of
the vertices leaves paths of logarithmic length in chains, ladders and other narrow graphs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import alias_columns, record
from paysieve.operators.combining import union_by_name
from paysieve.operators.joins import Lookup, join_skewed
from paysieve.sources.scratch import materialize, materialize_with_metrics, release

# Higher-degree vertices are not contracted: they would need more shortcuts than they have edges.
# They still take part in propagation as usual.
_MAX_NEIGHBORS = 6
_MAX_EDGES = 64
_MIN_CONTRACTED_FRACTION = 0.05
_MIN_CONTRACTED_VERTICES = 4


@dataclass(frozen=True)
class PropagationRule:
    """Defines how labels propagate along edges.

    ``offer`` is the label an edge sends to its ``dst``, computed from the ``label`` of its
    ``src`` and the edge's own columns, or null to send nothing. It must never be smaller than
    ``label`` and must be monotonic: a smaller label never yields a worse result.

    The callables each take two edge structs. For consecutive edges, ``connects`` checks whether
    a label can traverse both, and ``shortcut`` returns the attribute columns of the edge that
    replaces them. For parallel edges, ``beats`` checks whether the first dominates the second.
    """

    offer: Column
    connects: Callable[[Column, Column], Column] = lambda in_edge, out_edge: F.lit(True)
    shortcut: Callable[[Column, Column], dict[str, Column]] = (
        lambda in_edge, out_edge: {}
    )
    beats: Callable[[Column, Column], Column] = lambda a, b: F.lit(True)


def contract_vertices(
    edges: DataFrame, frontier: DataFrame, rule: PropagationRule
) -> DataFrame:
    """Return materialized edges that propagate ``frontier`` labels equally far in fewer steps."""
    core_edges = materialize(edges)
    contracted_dfs = []
    shortcuts = F.inline(_build_shortcuts(rule))
    for iteration in count():
        candidates, candidate_metrics = materialize_with_metrics(
            _find_contraction_candidates(core_edges, frontier, iteration),
            rows=F.count("*"),
        )
        selected = Lookup(_select_independent_set(candidates))
        release(candidates)
        if selected.measured["rows"] < max(
            _MIN_CONTRACTED_VERTICES,
            _MIN_CONTRACTED_FRACTION * candidate_metrics["rows"],
        ):
            break
        contracted_dfs.append(selected.table)
        ids = selected.join_side.select("id")
        previous_edges = core_edges
        unaffected_edges = core_edges.join(ids.toDF("src"), "src", "anti").join(
            ids.toDF("dst"), "dst", "anti"
        )
        core_edges = materialize(
            selected.table.select(shortcuts).unionByName(unaffected_edges)
        )
        release(previous_edges)
    in_edge_dfs = [vertices.select(F.inline("entering")) for vertices in contracted_dfs]
    contracted_edges = materialize(union_by_name([core_edges, *in_edge_dfs]))
    release(core_edges, selected.table, *contracted_dfs)
    return contracted_edges


def _find_contraction_candidates(
    edges: DataFrame, frontier: DataFrame, seed: int
) -> DataFrame:
    """Return contractible vertices with their edges, ranked in ``turn`` by fewest neighbors."""
    incident_edges = edges.select(
        *alias_columns(
            id=F.explode(F.array("src", "dst")), edge=F.struct(*edges.columns)
        )
    )
    low_degree_ids = (
        incident_edges.groupBy("id")
        .count()
        .filter(F.col("count") <= _MAX_EDGES)
        .select("id")
    )
    edge = F.col("edge")
    neighbors = F.array_union("entering.src", "leaving.dst")
    return (
        join_skewed(
            incident_edges,
            low_degree_ids.join(frontier, "id", "anti"),
            ["id"],
            "left_semi",
        )
        .groupBy("id")
        .agg(
            F.collect_list(F.when(edge["dst"] == F.col("id"), edge)).alias("entering"),
            F.collect_list(F.when(edge["src"] == F.col("id"), edge)).alias("leaving"),
        )
        .withColumn("neighbors", neighbors)
        .filter(F.size("neighbors") <= _MAX_NEIGHBORS)
        .withColumn(
            "turn", F.struct(F.size("neighbors"), F.xxhash64("id", F.lit(seed)), "id")
        )
    )


def _select_independent_set(candidates: DataFrame) -> DataFrame:
    """Return the candidates whose ``turn`` is lower than that of every neighboring candidate."""
    neighbor_ranks = candidates.select(F.explode("neighbors").alias("id"), "turn")
    min_neighbor_ranks = neighbor_ranks.groupBy("id").agg(F.min("turn").alias("rival"))
    return candidates.join(min_neighbor_ranks, "id", "left").filter(
        "rival IS NULL OR turn < rival"
    )


def _build_shortcuts(rule: PropagationRule) -> Column:
    """Build a vertex's non-dominated shortcuts. For timestamped payments, this is an as-of join."""

    def extend_edge(in_edge: Column) -> Column:
        out_edges = F.filter(
            "leaving",
            lambda e: (e["dst"] != in_edge["src"]) & rule.connects(in_edge, e),
        )
        return F.transform(
            out_edges,
            lambda e: record(
                src=in_edge["src"], dst=e["dst"], **rule.shortcut(in_edge, e)
            ),
        )

    def dominates(a: Column, b: Column) -> Column:
        return (a["src"] == b["src"]) & (a["dst"] == b["dst"]) & rule.beats(a, b)

    def merge_shortcut(acc: Column, shortcut: Column) -> Column:
        updated = F.array_append(
            F.filter(acc, lambda existing: ~dominates(shortcut, existing)), shortcut
        )
        return F.when(
            F.exists(acc, lambda existing: dominates(existing, shortcut)), acc
        ).otherwise(updated)

    shortcuts = F.flatten(F.transform("entering", extend_edge))
    empty_array = F.slice(F.array(F.get(shortcuts, 0)), 1, 0)
    return F.aggregate(shortcuts, empty_array, merge_shortcut)
