"""Tree ensembles trained on a bounded labelled sample and evaluated as Spark expressions."""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmill.llm.common.arrays import typed_literal, let
from lexmill.llm.common.spans import SpanPattern, find_all

_BINS = 64


@dataclass(frozen=True)
class Sample:
    """Training data: each candidate's features, binary label and source text hash."""

    features: np.ndarray
    labels: np.ndarray
    origins: np.ndarray

    @classmethod
    def draw(
        cls,
        labelled_docs: DataFrame,
        patterns: list[SpanPattern],
        extract_features: Callable[[Column], Column],
        key_fields: list[str],
        max_rows: int,
    ) -> Sample:
        """Collect a deterministic sample of at most ``max_rows`` candidates from ``text``.

        A candidate is labelled positive if it matches an entry in ``spans`` on all ``key_fields``.
        """
        candidate = F.col("found")

        def matches_candidate(span: Column) -> Column:
            return reduce(
                operator.and_, [span[name] == candidate[name] for name in key_fields]
            )

        rows = (
            labelled_docs.withColumn(
                "found", F.explode(find_all(F.col("text"), patterns))
            )
            .select(
                extract_features(candidate).alias("features"),
                F.coalesce(F.exists("spans", matches_candidate), F.lit(False)).alias(
                    "label"
                ),
                F.xxhash64("text").alias("origin"),
            )
            .orderBy("origin", "features", "label")
            .take(max_rows)
        )
        if len({row.label for row in rows}) < 2:
            raise ValueError(
                "The labelled rows must give both true and false candidates."
            )
        features, labels, text_hashes = zip(*rows)
        return cls(
            np.array(features, float), np.array(labels, float), np.array(text_hashes)
        )

    def __getitem__(self, index: np.ndarray) -> Sample:
        return Sample(self.features[index], self.labels[index], self.origins[index])


@dataclass
class Node:
    """A tree node. Rows whose feature exceeds the threshold go to ``high``; a leaf points to itself."""

    feature: int
    threshold: float
    low: int
    high: int
    value: float


@dataclass(frozen=True)
class Ensemble:
    """An ensemble of trees with maximum depth ``depth``, scored by summing leaf values."""

    trees: list[list[Node]]
    depth: int

    def score(self, features: Column) -> Column:
        """Score an ``array<double>`` column. Trees are encoded as data to keep the query plan small."""
        node_type = "struct<feature: int, threshold: double, low: int, high: int, value: double>"
        trees = typed_literal(
            [list(map(vars, tree)) for tree in self.trees], f"array<array<{node_type}>>"
        )

        def score_tree(tree: Column, row: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                is_high = row[node["feature"]] > node["threshold"]
                return tree[F.when(is_high, node["high"]).otherwise(node["low"])]

            return F.aggregate(F.array_repeat(F.lit(0), self.depth), tree[0], descend)[
                "value"
            ]

        return let(
            features,
            lambda row: F.aggregate(
                trees, F.lit(0.0), lambda acc, tree: acc + score_tree(tree, row)
            ),
        )

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Compute :meth:`score` locally for each row of a NumPy feature matrix."""
        return sum(_leaf_values(tree, features, self.depth) for tree in self.trees)


def boosted_trees(sample: Sample, trees: int, depth: int, rate: float) -> Ensemble:
    """Train gradient-boosted trees with Newton steps on the logistic loss. Scores are log odds."""
    builder = _TreeBuilder(sample.features, depth, smoothing=1.0)
    margins = np.zeros(len(sample.labels))
    fitted_trees = []
    for _ in range(trees):
        probs = sigmoid(margins)
        fitted_trees.append(
            builder.grow(sample.labels - probs, probs * (1 - probs), rate)
        )
        margins += _leaf_values(fitted_trees[-1], sample.features, depth)
    return Ensemble(fitted_trees, depth)


def random_forest(sample: Sample, trees: int, depth: int, seed: int) -> Ensemble:
    """Train trees on bootstrap samples with feature subsampling. Scores are probabilities."""
    random = np.random.default_rng(seed)
    n_rows = len(sample.labels)
    builder = _TreeBuilder(sample.features, depth, smoothing=1e-9, random=random)
    bootstrap_counts = random.multinomial(
        n_rows, np.full(n_rows, 1 / n_rows), trees
    ).astype(float)
    return Ensemble(
        [builder.grow(n * sample.labels, n, 1 / trees) for n in bootstrap_counts], depth
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return (1 + np.tanh(log_odds / 2)) / 2


class _TreeBuilder:
    """Builds regression trees on binned features. With ``random``, each split samples a third of them."""

    def __init__(
        self,
        features: np.ndarray,
        depth: int,
        smoothing: float,
        random: np.random.Generator | None = None,
    ):
        self._cuts = [_cuts(column) for column in features.T]
        self._bins = np.column_stack(list(map(np.searchsorted, self._cuts, features.T)))
        self._depth = depth
        self._smoothing = smoothing
        self._random = random

    def grow(
        self, weighted_targets: np.ndarray, weights: np.ndarray, scale: float
    ) -> list[Node]:
        """Build a tree whose leaves hold ``scale`` times their rows' smoothed weighted mean target."""
        nodes: list[Node] = []

        def add_node(rows: np.ndarray, depth: int) -> int:
            node_id = len(nodes)
            value = weighted_targets[rows].sum() / (
                weights[rows].sum() + self._smoothing
            )
            nodes.append(node := Node(0, 0.0, node_id, node_id, float(scale * value)))
            if depth and (
                split := self._best_split(rows, weighted_targets[rows], weights[rows])
            ):
                node.feature, split_bin = split
                node.threshold = float(self._cuts[node.feature][split_bin])
                is_low = self._bins[rows, node.feature] <= split_bin
                node.low, node.high = add_node(rows[is_low], depth - 1), add_node(
                    rows[~is_low], depth - 1
                )
            return node_id

        add_node(np.flatnonzero(weights > 0), self._depth)
        return nodes

    def _best_split(
        self, rows: np.ndarray, weighted_targets: np.ndarray, weights: np.ndarray
    ) -> tuple[int, int] | None:
        n_features = len(self._cuts)
        flat_bins = (self._bins[rows] + _BINS * np.arange(n_features)).ravel()

        def cumulative_histogram(values: np.ndarray) -> np.ndarray:
            histogram = np.bincount(
                flat_bins, np.repeat(values, n_features), n_features * _BINS
            )
            return histogram.reshape(n_features, _BINS).cumsum(axis=1)

        def score(total: np.ndarray, weight: np.ndarray) -> np.ndarray:
            return total**2 / (weight + self._smoothing)

        low_total = cumulative_histogram(weighted_targets)
        low_weight = cumulative_histogram(weights)
        total = low_total[:, -1:]
        weight = low_weight[:, -1:]
        gains = (
            score(low_total, low_weight)
            + score(total - low_total, weight - low_weight)
            - score(total, weight)
        )
        candidate_features = np.flatnonzero(gains.max(axis=1) > 1e-6)
        if not len(candidate_features):
            return None
        if self._random is not None:
            candidate_features = self._random.permutation(candidate_features)[
                : -(-n_features // 3)
            ]
        feature = int(
            candidate_features[gains[candidate_features].max(axis=1).argmax()]
        )
        # Break ties with the middle split point, which leaves the widest margin on both sides.
        best_bins = np.flatnonzero(gains[feature] == gains[feature].max())
        return feature, int(best_bins[len(best_bins) // 2])


def _cuts(values: np.ndarray) -> np.ndarray:
    distinct = np.unique(values)
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    return midpoints[:: len(midpoints) // (_BINS - 1) + 1]


def _leaf_values(tree: list[Node], features: np.ndarray, depth: int) -> np.ndarray:
    feature, threshold, low, high, value = map(
        np.array, zip(*(vars(n).values() for n in tree))
    )
    rows = np.arange(len(features))
    node_ids = np.zeros(len(features), int)
    for _ in range(depth):
        node_ids = np.where(
            features[rows, feature[node_ids]] > threshold[node_ids],
            high[node_ids],
            low[node_ids],
        )
    return value[node_ids]
