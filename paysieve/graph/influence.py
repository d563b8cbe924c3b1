"""Fixed-iteration PageRank and risk propagation on the payment graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import alias_columns, record
from paysieve.graph.network import STEPS_PER_CHECKPOINT, PartitionedEdges, PaymentGraph
from paysieve.operators.combining import union_by_name
from paysieve.sources.scratch import materialize, materialize_with_metrics


def pagerank(
    clean_df: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each address's PageRank ``score``, with edges weighted by payment count.

    Dangling addresses (no outgoing payments) redistribute their score evenly, so scores sum to 1.

    The mass redistributed in each iteration propagates just like the uniform initial scores.
    The result is therefore a weighted sum of one random walk's distributions after 0, 1, 2, ...
    steps, and no step has to wait for a global aggregate.
    """
    graph = PaymentGraph.of(clean_df)
    sent_counts = F.array(
        record(id="src", sent="rows"), record(id="dst", sent=F.lit(0).cast("bigint"))
    )
    with PartitionedEdges(graph.edges) as adjacency:
        out_degrees = (
            adjacency.edges.select(F.inline(sent_counts))
            .groupBy("id")
            .agg(F.sum("sent").alias("sent"))
        )
        distributions, total_masses = _run_random_walk(
            out_degrees, adjacency, iterations, damping
        )
    weights = _compute_step_weights(graph.size, total_masses)
    weighted_mass = F.sum(F.col("mass") * F.get(F.lit(weights), F.col("step")))
    score = weights[0] + F.coalesce(weighted_mass, F.lit(0.0))
    return graph.with_addresses(distributions.groupBy("id").agg(score.alias("score")))


def propagate_risk(
    clean_df: DataFrame, iterations: int = 10, own_weight: float = 0.5
) -> DataFrame:
    """Return each address's ``own_risk`` and a ``network_risk`` that includes its payers' risk.

    Own risk is the mean score of the payments an address takes part in. Each iteration blends
    it with the mean of the payers' previous values, weighted by payments received from others.
    """
    graph = PaymentGraph.of(clean_df, risk_sum=F.sum("risk_score"))
    own_risk = F.col("own_risk")
    incoming_count = F.when(F.col("id") != F.col("src"), F.col("rows"))
    blended_risk = own_weight * own_risk + (1 - own_weight) * F.col("received") / F.col(
        "receipts"
    )
    risk_message = F.when(
        F.col("src") != F.col("dst"), F.col("rows") * F.col("network_risk")
    )
    with PartitionedEdges(graph.edges) as adjacency:
        state = (
            adjacency.edges.withColumn(
                "id", F.explode(F.array_distinct(F.array("src", "dst")))
            )
            .groupBy("id")
            .agg(
                *alias_columns(
                    own_risk=F.sum("risk_sum") / F.sum("rows"),
                    receipts=F.sum(incoming_count),
                )
            )
            .withColumn("network_risk", own_risk)
        )
        for step in range(1, iterations + 1):
            state = adjacency.exchange(state, risk_message, "sum").select(
                "id",
                own_risk,
                "receipts",
                F.coalesce(blended_risk, own_risk).alias("network_risk"),
            )
            if step % STEPS_PER_CHECKPOINT == 0 or step == iterations:
                state = materialize(state)
    return graph.with_addresses(state.drop("receipts"))


def _run_random_walk(
    out_degrees: DataFrame, adjacency: PartitionedEdges, num_steps: int, damping: float
) -> tuple[DataFrame, list]:
    """Run a damped random walk that starts with unit mass on every address.

    Return rows of ``id``, ``step`` and ``mass``, and the total mass after each step. The most
    recent distributions are kept as extra columns until the next checkpoint.
    """
    history_cols = [f"back_{lag}" for lag in range(STEPS_PER_CHECKPOINT)]
    contribution = damping * F.col(history_cols[0]) * F.col("rows") / F.col("sent")
    shifted_cols = alias_columns(**dict(zip(history_cols, ["received", *history_cols])))
    state = out_degrees.withColumns(dict.fromkeys(history_cols, F.lit(1.0)))
    distributions = []
    total_masses = []
    while len(total_masses) < num_steps:
        batch_cols = history_cols[: num_steps - len(total_masses)][::-1]
        for _ in batch_cols:
            state = adjacency.exchange(state, contribution, "sum").select(
                "id", "sent", *shifted_cols
            )
        state, totals = materialize_with_metrics(
            state, **{name: F.sum(name) for name in batch_cols}
        )
        step_cols = enumerate(batch_cols, start=len(total_masses) + 1)
        entries = F.array(
            *[record(step=F.lit(step), mass=name) for step, name in step_cols]
        )
        distributions.append(state.select("id", F.inline(entries)))
        total_masses += [totals[name] or 0.0 for name in batch_cols]
    return union_by_name(distributions), total_masses


def _compute_step_weights(num_vertices: int, total_masses: list[float]) -> list[float]:
    """Return the weights of the random walk's distributions after 0, 1, 2, ... steps.

    Each iteration uniformly redistributes the mass needed to bring the total score back to 1.
    """
    weights: list[float] = []
    for _ in range(len(total_masses) + 1):
        propagated_mass = sum(
            weight * mass for weight, mass in zip(weights, total_masses)
        )
        weights.insert(0, (1 - propagated_mass) / max(num_vertices, 1))
    return weights
