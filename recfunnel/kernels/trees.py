"""Regression tree traversal and histogram-based tree growing."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

LEAF = -1
MIN_SPLIT_GAIN = 1e-6


class TreeNode(NamedTuple):
    """One row of a saved ranker model. Missing values and values below ``threshold`` go to the left child."""

    tree_no: int
    node_no: int
    feature_no: int = LEAF
    threshold: float = 0.0
    left_node: int = -1
    right_node: int = -1
    leaf_value: float = 0.0


class Tree:
    """A tree stored as node arrays, for vectorised traversal of a batch of rows."""

    def __init__(self, nodes: Sequence[TreeNode]):
        node_index = {node.node_no: i for i, node in enumerate(nodes)}
        # Leaves point to themselves, so further traversal steps are no-ops for rows that have reached one.
        child_pairs = [
            (
                (n.node_no, n.node_no)
                if n.feature_no == LEAF
                else (n.left_node, n.right_node)
            )
            for n in nodes
        ]
        if not {0}.union(*child_pairs) <= node_index.keys():
            raise ValueError(f"Tree {nodes[0].tree_no} is incomplete")
        self.root = node_index[0]
        self.children = np.array(
            [node_index[child] for pair in child_pairs for child in pair]
        )
        self.features = np.array([max(node.feature_no, 0) for node in nodes])
        self.thresholds = np.array([node.threshold for node in nodes])
        self.values = np.array([node.leaf_value for node in nodes])

        self.depth, level = 0, {0}
        while level := {
            child
            for no in level
            if nodes[node_index[no]].feature_no != LEAF
            for child in child_pairs[node_index[no]]
        }:
            self.depth += 1
            if self.depth > len(nodes):
                raise ValueError(f"Tree {nodes[0].tree_no} has a cycle")

    def leaf_values(self, inputs: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row of ``inputs``. NaN is treated as missing."""
        return self.values[self.leaves(inputs)]

    def leaves(self, inputs: np.ndarray) -> np.ndarray:
        """Return the node array index of the leaf that each row of ``inputs`` reaches."""
        flat_inputs = inputs.ravel()
        row_offsets = np.arange(len(inputs)) * inputs.shape[1]
        node = np.full(len(inputs), self.root)
        for _ in range(self.depth):
            node = self.children[
                2 * node
                + (
                    flat_inputs[row_offsets + self.features[node]]
                    >= self.thresholds[node]
                )
            ]
        return node


def grow_tree(
    tree_no: int,
    compute_histograms: Callable[[Tree, Sequence[int]], np.ndarray],
    max_depth: int,
    learning_rate: float,
    l2: float,
    min_child_weight: float,
) -> list[TreeNode]:
    """Grow a tree level-wise on binned features, splitting by second-order gain (Chen and Guestrin, 2016).

    ``compute_histograms`` returns gradient and hessian sums per feature and bin for the given leaves of the current
    tree. It is called only for the child with the smaller hessian sum; the sibling's histogram is derived by
    subtracting that child's from the parent's.
    """
    nodes, smaller_children, siblings = [TreeNode(tree_no, 0)], [0], {}
    for _ in range(max_depth):
        if not smaller_children:
            break
        histograms = dict(
            zip(smaller_children, compute_histograms(Tree(nodes), smaller_children))
        )
        histograms |= {
            larger: parent_hist - histograms[smaller]
            for smaller, (larger, parent_hist) in siblings.items()
        }
        siblings = {}
        for node_no, hist in sorted(histograms.items()):
            if split := _find_best_split(hist, l2, min_child_weight):
                children = len(nodes), len(nodes) + 1
                nodes[node_no] = TreeNode(tree_no, node_no, *split, *children)
                gradients, hessians = np.add.reduceat(
                    hist[:, split[0]], [0, split[1]], axis=1
                )
                values = -learning_rate * gradients / (hessians + l2)
                nodes += [
                    TreeNode(tree_no, child, leaf_value=float(value))
                    for child, value in zip(children, values)
                ]
                smaller, larger = (
                    children if hessians[0] <= hessians[1] else children[::-1]
                )
                siblings[smaller] = larger, hist
        smaller_children = list(siblings)
    return nodes


def _find_best_split(
    hist: np.ndarray, l2: float, min_child_weight: float
) -> tuple[int, int] | None:
    """Return the feature index and left bin count of the highest-gain split, if any. Near ties resolve to the first."""
    left = hist.cumsum(axis=-1)
    right = left[..., -1:] - left
    scores = left[0] ** 2 / (left[1] + l2) + right[0] ** 2 / (right[1] + l2)
    gains = np.where(
        np.minimum(left[1], right[1]) >= min_child_weight, scores - scores[:, -1:], 0
    ).astype(np.float32)
    feature, last_left_bin = divmod(int(gains.argmax()), gains.shape[1])
    return (feature, last_left_bin + 1) if gains.max() > MIN_SPLIT_GAIN else None
