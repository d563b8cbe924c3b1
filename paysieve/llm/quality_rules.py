"""Learn interpretable quality rules from labelled documents by sequential covering.

Each rule is a conjunction of thresholds on text statistics. It is grown on two thirds of the
examples and pruned on the rest, and the examples it covers are then removed (Cohen, 1995).
Spark aggregates over all examples; only histograms are collected to the driver. The result is a
single ``CASE WHEN``, so neither training nor filtering runs Python on the executors.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import column, alias_columns, record
from paysieve.llm.columns import bind, with_struct_fields
from paysieve.llm.text_statistics import text_statistics
from paysieve.sources.scratch import materialize_with_metrics

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Features available to rules, each defined as a (numerator, denominator) pair of statistics.
FEATURES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "mean_word_length": ("word_chars", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "stops_per_word": ("n_stops", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}

# Thresholds are quantized to log-scale levels. Zero maps to a level below any nonzero count ratio.
_LEVELS_PER_DOUBLING = 16
_ZERO_LEVEL = -32 * _LEVELS_PER_DOUBLING


@dataclass(frozen=True)
class Condition:
    """A predicate: ``feature >= threshold`` if ``at_least``, otherwise ``feature < threshold``."""

    feature: str
    at_least: bool
    level: int

    @property
    def threshold(self) -> float:
        return 2 ** (self.level / _LEVELS_PER_DOUBLING)

    def on_statistics(self, statistics: Column) -> Column:
        return (
            _compute_feature(statistics, self.feature) >= self.threshold
        ) == self.at_least

    def on_levels(self) -> Column:
        return (F.col(self.feature) >= self.level) == self.at_least

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.at_least else '<'} {self.threshold:.4g}"


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rules. A document is rejected by the first rule it matches."""

    rules: tuple[tuple[Condition, ...], ...] = ()

    def verdict(self, statistics: Column) -> Column:
        """Return a struct of ``base_failed``, ``kept`` and the rejection ``reason``.

        Two fixed base rules run before the learned ones: a document needs at least ``MIN_WORDS``
        words, with at most ``MAX_REPEAT_PERCENT`` percent of them in repeated runs.
        """
        n_words = statistics["n_words"]
        is_short = n_words < MIN_WORDS
        is_repetitive = (
            100 * statistics["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
        )
        reason = F.when(is_short, "too short").when(is_repetitive, "too repetitive")
        for rule in self.rules:
            matches_rule = _all_of(
                [condition.on_statistics(statistics) for condition in rule]
            )
            reason = reason.when(matches_rule, " and ".join(map(str, rule)))
        return record(
            base_failed=is_short | is_repetitive, kept=reason.isNull(), reason=reason
        )

    def judge(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Evaluate the rules on each document's full text and add the ``verdict`` fields.

        Null or empty text is rejected as too short. Rows are evaluated independently, so duplicate
        rows get the same result and empty input produces empty output.
        """
        return with_struct_fields(docs, bind(text_statistics(text_col), self.verdict))

    def filter(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Return the rows that ``judge`` marks as kept, with the schema unchanged."""
        return docs.filter(
            bind(text_statistics(text_col), self.verdict)["kept"].eqNullSafe(True)
        )


def learn_rules(
    examples: DataFrame,
    statistics: Column,
    label_col: str = "quality",
    min_precision: float = 0.8,
    min_recall: float = 0.005,
) -> DecisionList:
    """Learn rules that reject bad (label 0) ``examples`` based on their ``text_statistics``.

    Examples that have a null label or fail the base rules are excluded, and the rest are
    deduplicated. Training stops when the next rule's Laplace-smoothed precision is below
    ``min_precision``, or when the fraction of all bad examples it covers is below ``min_recall``.
    No rules are learned if there are no bad examples. Ties between conditions are broken by the
    widest margin around the threshold.
    """
    stats_df = with_struct_fields(
        examples.filter(column(label_col).isNotNull()),
        record(counts=statistics, is_bad=column(label_col).cast("int") == 0),
    )
    counts = F.col("counts")
    subset = F.when(F.pmod(F.xxhash64(counts), F.lit(3)) == 0, "prune").otherwise(
        "grow"
    )
    levels = {name: _quantize_feature(counts, name) for name in FEATURES}
    uncovered_df, metrics = materialize_with_metrics(
        stats_df.filter(DecisionList().verdict(counts)["kept"])
        .select("counts", "is_bad")
        .distinct()
        .select("is_bad", *alias_columns(part=subset, **levels)),
        bad=F.count_if("is_bad"),
    )
    rules = []
    while steps := list(_grow_rule(uncovered_df)):
        rule, coverage = _prune_rule(steps)
        num_bad = coverage["grow", True] + coverage["prune", True]
        if (num_bad + 1) / (
            coverage.total() + 2
        ) < min_precision or num_bad < min_recall * metrics["bad"]:
            break
        rules.append(rule)
        uncovered_df = uncovered_df.filter(
            ~_all_of([condition.on_levels() for condition in rule])
        )
    return DecisionList(tuple(rules))


def _grow_rule(examples: DataFrame) -> Iterator[tuple[Condition, Counter]]:
    """Greedily grow a rule, yielding each condition and the coverage so far by (part, is_bad)."""
    while True:
        splits = _iter_candidate_splits(_build_histograms(examples))
        best_split = max(splits, key=lambda split: split[0], default=None)
        if best_split is None:
            return
        _, condition, coverage = best_split
        yield condition, coverage
        if not coverage["grow", False]:
            return
        examples = examples.filter(condition.on_levels())


def _prune_rule(
    steps: Sequence[tuple[Condition, Counter]],
) -> tuple[tuple[Condition, ...], Counter]:
    """Return the shortest rule prefix that scores best on the pruning set, with its coverage."""

    def score_prefix(length: int) -> float:
        coverage = steps[length - 1][1]
        return (coverage["prune", True] + 1) / (
            coverage["prune", True] + coverage["prune", False] + 2
        )

    length = max(range(1, len(steps) + 1), key=score_prefix)
    return tuple(condition for condition, _ in steps[:length]), steps[length - 1][1]


def _build_histograms(examples: DataFrame) -> dict[str, dict[int, Counter]]:
    """Count examples by feature and level. Each feature has at most about a thousand levels."""
    unpivoted_df = examples.unpivot(
        ["part", "is_bad"], list(FEATURES), "feature", "level"
    )
    histograms = {name: defaultdict(Counter) for name in FEATURES}
    for subset, is_bad, feature, level, count in (
        unpivoted_df.groupBy(unpivoted_df.columns).count().collect()
    ):
        histograms[feature][level][subset, is_bad] = count
    return histograms


def _iter_candidate_splits(
    histograms: dict[str, dict[int, Counter]],
) -> Iterator[tuple]:
    """Yield ``((gain, margin), condition, coverage)`` for splits with positive information gain."""
    for feature, histogram in histograms.items():
        total_counts = sum(histogram.values(), Counter())
        left_counts = Counter()
        for low, high in pairwise(sorted(histogram)):
            left_counts = left_counts + histogram[low]
            margin = 2 * _LEVELS_PER_DOUBLING if low == _ZERO_LEVEL else high - low
            for at_least, coverage in (
                (False, left_counts),
                (True, total_counts - left_counts),
            ):
                if (gain := _information_gain(total_counts, coverage)) > 0:
                    yield (gain, margin), Condition(
                        feature, at_least, high - margin // 2
                    ), coverage


def _information_gain(before: Counter, after: Counter) -> float:
    def precision(coverage: Counter) -> float:
        return coverage["grow", True] / (
            coverage["grow", True] + coverage["grow", False]
        )

    num_bad = after["grow", True]
    return num_bad * math.log2(precision(after) / precision(before)) if num_bad else 0.0


def _compute_feature(statistics: Column, name: str) -> Column:
    numerator, denominator = FEATURES[name]
    return statistics[numerator] / F.greatest(statistics[denominator], F.lit(1))


def _quantize_feature(statistics: Column, name: str) -> Column:
    level = F.floor(F.log2(_compute_feature(statistics, name)) * _LEVELS_PER_DOUBLING)
    return F.coalesce(level, F.lit(_ZERO_LEVEL)).cast("int")


def _all_of(conditions: Sequence[Column]) -> Column:
    return reduce(lambda acc, condition: acc & condition, conditions)
