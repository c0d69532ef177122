"""Learn a list of threshold rules by sequential covering (Fürnkranz and Widmer, ICML 1994).

Each rule is grown on two thirds of the examples, one condition at a time, and pruned on the
remaining third. The examples it covers are then removed before the next rule is learned. Each step
is a single aggregation over the remaining examples, and only its histogram reaches the driver.
"""

import math
import operator
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    floor,
    greatest,
    lit,
    log2,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from newsloom.llm.rows import store
from newsloom.scratch import release

# Histograms use log-scale bins: this many per power of two, starting at 2**-_LEAST_POWER.
_BINS_PER_DOUBLING = 16
_LEAST_POWER = 16


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = col(self.feature)
        return value >= self.threshold if self.above else value < self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.above else '<'} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions. An empty rule matches every row."""

    conditions: tuple[Condition, ...] = ()

    def column(self) -> Column:
        return reduce(operator.and_, (c.column() for c in self.conditions), lit(True))

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """Rules for the positive class, in the order learned. Unmatched rows are negative."""

    rules: tuple[Rule, ...] = ()

    def first_match(self) -> Column:
        """Build a ``CASE`` expression that returns the first matching rule as a string, or null."""
        cases = when(lit(False), lit(""))
        for rule in self.rules:
            cases = cases.when(rule.column(), str(rule))
        return cases


def _bin(value: Column) -> Column:
    return floor(log2(greatest(value, lit(2.0**-_LEAST_POWER))) * _BINS_PER_DOUBLING)


def _histograms(examples: DataFrame, features: Sequence[str]) -> dict[str, list[tuple]]:
    """Return each feature's non-empty bins as sorted (bin, positive count, row count) entries."""
    bin_counts = (
        examples.select("target", posexplode(array(*(_bin(col(f)) for f in features))))
        .groupBy("pos", "col")
        .agg(count_if("target"), count("*"))
    )
    histograms = defaultdict(list)
    for feature_idx, *entry in sorted(bin_counts.collect()):
        histograms[features[feature_idx]].append(entry)
    return histograms


def _candidates(feature: str, histogram: list[tuple]) -> Iterator[tuple]:
    """Yield (FOIL gain, gap width, is pure, condition) for each split with positive gain."""
    total_pos, total_rows = (sum(entry[i] for entry in histogram) for i in (1, 2))
    cum_pos = cum_rows = 0
    for (low_bin, bin_pos, bin_rows), (high_bin, _, _) in pairwise(histogram):
        cum_pos = cum_pos + bin_pos
        cum_rows = cum_rows + bin_rows
        lo, hi = (2 ** (edge / _BINS_PER_DOUBLING) for edge in (low_bin + 1, high_bin))
        sides = (False, cum_pos, cum_rows), (
            True,
            total_pos - cum_pos,
            total_rows - cum_rows,
        )
        for above, pos, n in sides:
            if pos * total_rows > total_pos * n:
                gain = pos * math.log2(pos * total_rows / (n * total_pos))
                yield gain, high_bin - low_bin, pos == n, Condition(
                    feature, above, (lo + hi) / 2
                )


def _grow_rule(examples: DataFrame, features: Sequence[str]) -> Rule:
    rule, is_pure = Rule(), False
    while not is_pure:
        histograms = _histograms(examples.filter(rule.column()), features)
        candidates = [c for item in histograms.items() for c in _candidates(*item)]
        if not candidates:
            break
        _, _, is_pure, best_condition = max(
            candidates, key=lambda candidate: candidate[:2]
        )
        rule = Rule((*rule.conditions, best_condition))
    return rule


def _prune_rule(rule: Rule, examples: DataFrame) -> Rule | None:
    """Return the shortest rule prefix that reduces errors the most, or None if none reduces any."""
    prefixes = [Rule(rule.conditions[: n + 1]) for n in range(len(rule.conditions))]
    if not prefixes:
        return None
    score = when(col("target"), 1).otherwise(-1)
    totals = examples.agg(
        *(F.sum(when(prefix.column(), score)) for prefix in prefixes)
    ).first()
    reductions = [total or 0 for total in totals]
    return prefixes[reductions.index(max(reductions))] if max(reductions) > 0 else None


def learn_decision_list(
    df: DataFrame, features: Sequence[str], target: Column
) -> DecisionList:
    """Learn rules that predict ``target`` from non-negative ``features``.

    Rows with a null feature or target are dropped. Ties in gain are broken by the widest gap
    between bins, then by feature order. Training stops at the first rule that does not reduce
    errors on the pruning set, so the list is empty unless both classes are present.
    """
    holdout = pmod(xxhash64(*features), lit(3)) == 0
    examples = store(
        df.select(*features, target.alias("target"), holdout.alias("prunes")).dropna()
    )
    remaining, rules = examples, []
    while True:
        unpruned_rule = _grow_rule(remaining.filter("NOT prunes"), features)
        if (rule := _prune_rule(unpruned_rule, remaining.filter("prunes"))) is None:
            break
        rules.append(rule)
        remaining = remaining.filter(~rule.column())
    release(examples)
    return DecisionList(tuple(rules))
