"""Gradient-boosted trees for binary classification, trained and scored in pure Spark SQL.

Implements histogram-based second-order boosting (Chen and Guestrin, "XGBoost", 2016). Each tree
level takes one aggregation over all examples. Only the histograms are collected to the driver, and
their size depends on the number of nodes, features and bins, not examples. Gradients are summed as
fixed-point integers, so the trees are deterministic regardless of partitioning.
"""

import json
import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    floor,
    log2,
    posexplode,
    rint,
)

_FIXED_POINT_SCALE = 1 << 20
# Bins are log-scaled so that the same binning works for both ratios and counts.
_BINS_PER_DOUBLING = 32
_FINEST_SCALE = 1 / 64


class GradientStats(NamedTuple):
    """Gradient and Hessian of the logistic loss, summed over a set of examples."""

    gradient: float
    curvature: float


class Split(NamedTuple):
    gain: float
    feature: str
    threshold: float
    left: GradientStats
    right: GradientStats


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters. Training stops after `n_trees`, or when no split's gain exceeds `min_gain`.

    Gain is twice the estimated loss reduction. `l2` regularizes leaves that have few examples.
    """

    n_trees: int = 12
    depth: int = 3
    learning_rate: float = 0.5
    l2: float = 1.0
    min_gain: float = 6.0

    def merit(self, stats: GradientStats) -> float:
        return stats.gradient**2 / (stats.curvature + self.l2)

    def leaf_value(self, stats: GradientStats) -> float:
        return -self.learning_rate * stats.gradient / (stats.curvature + self.l2)


@dataclass
class Tree:
    """Decision tree with root 1. Node `i` routes values <= threshold to `2i`, else to `2i + 1`."""

    splits: dict[int, Split] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def sql(self, leaf_to_sql: Callable[[int], str], node: int = 1) -> str:
        if (split := self.splits.get(node)) is None:
            return leaf_to_sql(node)
        left = self.sql(leaf_to_sql, 2 * node)
        right = self.sql(leaf_to_sql, 2 * node + 1)
        return f"IF(`{split.feature}` <= {split.threshold!r}D, {left}, {right})"

    def value_sql(self) -> str:
        return self.sql(lambda leaf: f"{self.values[leaf]!r}D")


@dataclass
class Ensemble:
    """Tree ensemble whose leaf values are added to the `prior` log odds of the positive class."""

    prior: float
    trees: list[Tree] = field(default_factory=list)

    def sql(self) -> str:
        """Return the positive class probability as a SQL expression over the feature columns."""
        log_odds = " + ".join(
            [f"{self.prior!r}D", *(tree.value_sql() for tree in self.trees)]
        )
        return f"1 / (1 + exp(-({log_odds})))"

    def probability(self) -> Column:
        return expr(self.sql())

    def to_json(self) -> str:
        trees = [
            [[*tree.splits.items()], [*tree.values.items()]] for tree in self.trees
        ]
        return json.dumps({"prior": self.prior, "trees": trees})

    @classmethod
    def from_json(cls, text: str) -> "Ensemble":
        def parse_split(
            gain: float, feature: str, threshold: float, left: list, right: list
        ) -> Split:
            return Split(
                gain, feature, threshold, GradientStats(*left), GradientStats(*right)
            )

        payload = json.loads(text)
        trees = [
            Tree({node: parse_split(*split) for node, split in splits}, dict(values))
            for splits, values in payload["trees"]
        ]
        return cls(payload["prior"], trees)


def train(
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    params: BoostingParams = BoostingParams(),
) -> Ensemble:
    """Fit a boolean `label` on all rows of a materialized table. `features` must be numbers >= 0.

    If either class is missing, the returned model always predicts a probability of 0.5.
    """
    n_positive, n_negative = train_df.agg(
        count_if(label), count_if(~col(label))
    ).first()
    if not (n_positive and n_negative):
        return Ensemble(0.0)
    model = Ensemble(math.log(n_positive / n_negative))
    for _ in range(params.n_trees):
        predictions_df = train_df.select(
            *features, label, model.probability().alias("_p")
        )
        p = col("_p")
        derivatives = {
            "_gradient": p - col(label).cast("double"),
            "_curvature": p * (1 - p),
        }
        fixed_point_cols = {
            name: rint(value * _FIXED_POINT_SCALE).cast("bigint")
            for name, value in derivatives.items()
        }
        tree = _grow_tree(
            predictions_df.withColumns(fixed_point_cols), features, params
        )
        if not tree.splits:
            break
        model.trees.append(tree)
    return model


def _grow_tree(
    train_df: DataFrame, features: Sequence[str], params: BoostingParams
) -> Tree:
    tree = Tree()
    for level in range(params.depth):
        best_splits = {}
        for (node, feature_idx), bins in _build_histograms(
            train_df, features, tree, level
        ).items():
            for split in _candidate_splits(features[feature_idx], bins, params):
                if split.gain > (
                    best_splits[node].gain if node in best_splits else params.min_gain
                ):
                    best_splits[node] = split
        if not best_splits:
            break
        tree.splits |= best_splits
        for node, split in best_splits.items():
            tree.values[2 * node] = params.leaf_value(split.left)
            tree.values[2 * node + 1] = params.leaf_value(split.right)
    return tree


def _build_histograms(
    train_df: DataFrame, features: Sequence[str], tree: Tree, level: int
) -> dict[tuple[int, int], list[Row]]:
    """Return the histogram bins in ascending order for each (node, feature index) at `level`."""
    values = array(*(col(name).cast("double") for name in features))
    bin_idx = floor(log2(1 + col("value") / _FINEST_SCALE) * _BINS_PER_DOUBLING).alias(
        "bin"
    )
    bins_df = (
        train_df.withColumn("_node", expr(tree.sql(str)))
        .filter(col("_node") >= 2**level)
        .select(
            "_node",
            "_gradient",
            "_curvature",
            posexplode(values).alias("feature", "value"),
        )
        .groupBy("_node", "feature", bin_idx)
        .agg(
            F.min("value").alias("least"),
            F.max("value").alias("most"),
            (F.sum("_gradient") / _FIXED_POINT_SCALE).alias("gradient"),
            (F.sum("_curvature") / _FIXED_POINT_SCALE).alias("curvature"),
        )
    )
    histograms = defaultdict(list)
    for row in sorted(bins_df.collect()):
        histograms[row[:2]].append(row)
    return histograms


def _candidate_splits(
    feature: str, bins: list[Row], params: BoostingParams
) -> Iterator[Split]:
    """Yield a candidate split between each pair of adjacent bins."""
    total = GradientStats(
        sum(row.gradient for row in bins), sum(row.curvature for row in bins)
    )
    left = GradientStats(0.0, 0.0)
    for lower_bin, upper_bin in pairwise(bins):
        left = GradientStats(
            left.gradient + lower_bin.gradient, left.curvature + lower_bin.curvature
        )
        right = GradientStats(
            total.gradient - left.gradient, total.curvature - left.curvature
        )
        gain = params.merit(left) + params.merit(right) - params.merit(total)
        yield Split(gain, feature, (lower_bin.most + upper_bin.least) / 2, left, right)
