"""Mixing sources by temperature, with built-in functions only.

A source's weight is its share of the tokens raised to an exponent, normalised: 1 keeps the
natural mix and 0 makes all sources equal. The exponent is found by bisection. Each source then
fills its part of the token budget from blocks of documents, which are permuted anew for every
pass (epoch) over the source.

A place in a permutation is a hash, so the whole plan is one row per source that says where its
last pass stops. Texts are read but neither sorted nor grouped, and nothing is collected per source.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.functions.columns import column, alias_columns, quote_identifier, record
from paysieve.llm.columns import WORD_PATTERN, sanitize_text
from paysieve.operators.joins import Lookup
from paysieve.operators.ordered import up_to_here, with_running_totals
from paysieve.sources.scratch import materialize, materialize_with_metrics

# One aggregation tries every midpoint that the next few halvings could ask for.
_BISECTIONS_PER_PASS = 6
_PASSES = 4


@dataclass(frozen=True)
class MixConfig:
    """What a mix should be like.

    ``target_entropy`` is the entropy of the weights as a share of that of equal weights; a mix
    that is already more even is left as it is. ``max_epochs`` limits how often a source is
    repeated, and wins over the entropy. With only that limit, the mix is as even as it allows.
    ``budget`` is the size of the mix as a multiple of the input's tokens. Blocks hold about
    ``block_documents`` documents.
    """

    target_entropy: float = 1.0
    max_epochs: float = math.inf
    budget: float = 1.0
    block_documents: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.target_entropy <= 1 or self.block_documents < 1:
            raise ValueError(
                "target_entropy must be from 0 to 1, and block_documents positive"
            )
        if not 0 <= self.budget <= self.max_epochs:
            raise ValueError("The budget must be from 0 to max_epochs")


def word_count(text: Column | str) -> Column:
    """A stand-in for the number of tokens that needs no tokenizer."""
    return F.regexp_count(sanitize_text(text), F.lit(WORD_PATTERN))


def compute_source_weights(sources: DataFrame, recipe: MixConfig) -> DataFrame:
    """Add the ``exponent``, the ``weight`` and the ``quota`` of tokens to a table of sources and
    their ``tokens``. Sources without tokens are left out.
    """
    sources, whole = materialize_with_metrics(
        sources.filter("tokens > 0"), count=F.count("*"), tokens=F.sum("tokens")
    )
    total = whole["tokens"] or 0
    exponent, norm = (
        _bisect_exponent(sources, whole["count"], total, recipe)
        if total
        else (1.0, 1.0)
    )
    weight = F.pow("tokens", exponent) / norm
    quota = F.round(weight * recipe.budget * total).cast("long")
    return sources.withColumns(
        {"exponent": F.lit(exponent), "weight": weight, "quota": quota}
    )


def mix_sources(
    docs: DataFrame,
    recipe: MixConfig,
    tokens: Column | None = None,
    source: str = "source",
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """The mix: each row once for every ``epoch`` (from 0) that takes it, which may be none.

    Also adds ``n_tokens`` (``tokens``, by default the words of the whole text), the source's
    ``weight``, the ``exponent``, the row's ``block`` and that block's ``position`` in the epoch.
    Read by ascending position, every source is spread evenly over the mix, pass after pass.

    A source misses its quota by at most half a document, and its documents' numbers of copies
    differ by at most one. Rows that are equal in source, key and text are taken or left together,
    like one long document. A null source is a source, and a null key a key. Null and empty texts
    cost nothing and go with their block; a source of nothing else is left out, so a table
    without tokens gives no rows. The result does not depend on how the rows are laid out.
    """
    cost = word_count(text) if tokens is None else tokens
    described = alias_columns(
        # As a struct, a null source is equal to itself in joins.
        origin=record(name=column(source)),
        draw=F.xxhash64(F.lit(recipe.seed), column(key), column(text)),
        n_tokens=F.greatest(cost.cast("long"), F.lit(0)),
    )
    units = materialize(docs.select(described))
    sources = units.groupBy("origin").agg(
        *alias_columns(
            tokens=F.sum("n_tokens"),
            blocks=F.ceil(F.count("*") / recipe.block_documents),
        )
    )
    quotas = Lookup(compute_source_weights(sources, recipe))
    plan = Lookup(
        quotas.attach(_compute_epoch_cutoffs(units, quotas, recipe.seed), ["origin"])
    )

    last_epoch = F.expr("quota div tokens")
    turn = _block_position(last_epoch, recipe.seed)
    stop = F.col("stop_turn")
    in_last_epoch = (turn < stop) | (
        (turn == stop) & (F.col("draw") <= F.col("stop_draw"))
    )
    copies = last_epoch + F.when(in_last_epoch, 1).otherwise(0)
    epochs = F.when(copies > 0, F.sequence(F.lit(0), copies - 1))
    progress = (
        F.col("epoch") + _block_position(F.col("epoch"), recipe.seed) / 2.0**64 + 0.5
    )
    added = {
        name: F.col(name) for name in ("n_tokens", "weight", "exponent", "epoch")
    } | {
        "block": F.pmod("draw", "blocks"),
        "position": F.try_divide(progress * F.col("tokens"), "quota"),
    }
    others = [f"row.{quote_identifier(name)}" for name in docs.drop(*added).columns]
    return (
        plan.attach_to_stored(
            docs.select(F.struct("*").alias("row"), *described), ["origin"]
        )
        .withColumn("epoch", F.explode(epochs))
        .select(*others, *alias_columns(**added))
    )


def _bisect_exponent(
    sources: DataFrame, count: int, total: int, recipe: MixConfig
) -> tuple[float, float]:
    """The smallest exponent up to 1 whose mix is not too even, and the sum of tokens raised to it.

    Both the entropy and the epochs of the smallest source fall as the exponent grows.
    """
    raised = F.pow("tokens", "exponent")
    norm = F.sum(raised)
    entropy = F.log(norm) - F.sum(raised * F.log(raised)) / norm
    epochs = F.max(raised / F.col("tokens")) / norm * recipe.budget * total
    too_even = (entropy > recipe.target_entropy * math.log(count) + 1e-12) | (
        epochs > recipe.max_epochs
    )
    low, high, parts = 0.0, 1.0, 2**_BISECTIONS_PER_PASS
    for _ in range(_PASSES):
        midpoints = F.lit(
            [low + (high - low) * part / parts for part in range(parts + 1)]
        )
        trials = sources.select("tokens", F.explode(midpoints).alias("exponent"))
        outcomes = trials.groupBy("exponent").agg(
            *alias_columns(too_even=too_even, norm=norm)
        )
        tried = {row.exponent: row for row in outcomes.collect()}
        for _ in range(_BISECTIONS_PER_PASS):
            middle = (low + high) / 2
            low, high = (middle, high) if tried[middle].too_even else (low, middle)
    return high, tried[high].norm


def _block_position(epoch: Column, seed: int) -> Column:
    """The place of a row's block in the permutation of an epoch."""
    return F.xxhash64(F.lit(seed), "origin", F.pmod("draw", "blocks"), epoch)


def _compute_epoch_cutoffs(units: DataFrame, quotas: Lookup, seed: int) -> DataFrame:
    """Where each source's last, partial epoch ends: in the block of ``stop_turn``, after the
    document of ``stop_draw``, which is null if none of that block is taken.
    """
    placed = quotas.attach_to_stored(units, ["origin"]).withColumns(
        {
            "turn": _block_position(F.expr("quota div tokens"), seed),
            "rest": F.expr("quota % tokens"),
        }
    )
    blocks = placed.groupBy("origin", "rest", "turn").agg(
        F.sum("n_tokens").alias("size")
    )
    last_blocks = Lookup(
        with_running_totals(blocks, ["origin"], ["turn"], ["size"])
        .selectExpr("origin", "turn", "size", "rest - (running_size - size) AS room")
        .filter("0 <= room AND room < size")
    )
    within = up_to_here(Window.partitionBy("origin").orderBy("draw"))
    mostly_fits = F.sum("n_tokens").over(within) - F.col("n_tokens") / 2 < F.col("room")
    return (
        last_blocks.attach(placed, ["origin", "turn"])
        .groupBy("origin", "turn", "room", "draw")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .withColumn("taken", F.when(mostly_fits, F.col("draw")))
        .groupBy("origin", F.col("turn").alias("stop_turn"))
        .agg(F.max("taken").alias("stop_draw"))
    )
