"""An engine-independent representation of a fitted model that can be stored as a single table row."""

import sys
from collections.abc import Container, Mapping
from dataclasses import dataclass
from itertools import accumulate
from typing import Any, NamedTuple

import numpy as np
from pyspark import cloudpickle

# Large models are evaluated inside tasks. Pickle by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class BoostingParams(NamedTuple):
    """Hyperparameters: tree depth, boosting rounds, and the fraction of rows sampled for each tree."""

    max_depth: int
    max_iter: int
    subsampling_rate: float = 1.0

    def for_mllib(self) -> dict[str, float]:
        """Return the parameters keyed by the names that MLlib and the run log use."""
        return {
            "maxDepth": self.max_depth,
            "maxIter": self.max_iter,
            "subsamplingRate": self.subsampling_rate,
        }


# Used when training without a hyperparameter search.
DEFAULT_BOOSTING_PARAMS = BoostingParams(max_depth=5, max_iter=20)


class Node(NamedTuple):
    """A split that sends rows left if the scaled feature is at most the threshold, or a leaf if ``feature`` is None."""

    feature: int | None = None
    threshold: float | None = None
    left_node: int | None = None
    right_node: int | None = None
    leaf_value: float | None = None


class Tree(NamedTuple):
    """A weighted regression tree whose root is ``nodes[0]``."""

    weight: float
    nodes: tuple[Node, ...]

    def leaf_values(self, scaled_features: np.ndarray) -> np.ndarray:
        """Return the leaf value for each column of a features-by-rows matrix."""
        # Vectorised traversal: all rows descend one level per iteration. Leaves point to themselves.
        transitions = [
            (
                (0, index, index)
                if node.feature is None
                else (node.feature, node.left_node, node.right_node)
            )
            for index, node in enumerate(self.nodes)
        ]
        feature_indices, left, right = np.array(transitions, np.int64).T
        node_values = np.array(
            [
                node.leaf_value if node.feature is None else node.threshold
                for node in self.nodes
            ],
            float,
        )
        row_ids = np.arange(scaled_features.shape[1])
        node_ids = np.zeros(scaled_features.shape[1], np.int64)
        values = scaled_features.ravel()
        offsets = feature_indices * len(row_ids)
        for _ in self.nodes:
            next_ids = np.where(
                values[offsets[node_ids] + row_ids] <= node_values[node_ids],
                left[node_ids],
                right[node_ids],
            )
            if np.array_equal(next_ids, node_ids):
                return node_values[node_ids]
            node_ids = next_ids
        raise ValueError("The nodes of a tree must not form a cycle.")


@dataclass(frozen=True)
class FraudModel:
    """A scaler and boosted trees. ``path`` is set once the model is saved, ``threshold`` once it is tuned."""

    feature_std: tuple[float, ...]
    trees: tuple[Tree, ...]
    threshold: float | None = None
    path: str | None = None

    def margins(
        self, scaled_features: np.ndarray, tree_counts: Container[int]
    ) -> list[np.ndarray]:
        """Return the weighted sum of leaf values over the first n trees, for each n in ``tree_counts`` in ascending order."""
        contributions = (
            tree.weight * tree.leaf_values(scaled_features) for tree in self.trees
        )
        cumulative_margins = accumulate(
            contributions, initial=np.zeros(scaled_features.shape[1])
        )
        return [
            margin
            for n_trees, margin in enumerate(cumulative_margins)
            if n_trees in tree_counts
        ]

    def cuts(self, feature: int) -> tuple[float, ...]:
        """Return a feature's distinct finite split thresholds across all trees, in ascending order."""
        thresholds = {
            node.threshold
            for tree in self.trees
            for node in tree.nodes
            if node.feature == feature
        }
        return tuple(sorted(filter(np.isfinite, thresholds)))

    def to_record(self) -> dict[str, Any]:
        trees = [
            {"weight": tree.weight, "nodes": [node._asdict() for node in tree.nodes]}
            for tree in self.trees
        ]
        return {
            "model_path": self.path,
            "feature_std": self.feature_std,
            "trees": trees,
            "threshold": self.threshold,
        }

    @classmethod
    def from_record(cls, record: Mapping[str, Any]) -> "FraudModel":
        trees = tuple(
            Tree(
                tree["weight"],
                tuple(
                    Node(*(node[name] for name in Node._fields))
                    for node in tree["nodes"]
                ),
            )
            for tree in record["trees"]
        )
        return cls(
            tuple(record["feature_std"]),
            trees,
            record["threshold"],
            record["model_path"],
        )
