"""Find the splits and leaf values for several boosting rounds from aggregates over all training rows.

Launching a pass costs far more than evaluating one more tree in it, so several tree structures are grown together,
one level per pass. A final pass computes how an update from any of them changes the residuals in the others' leaves.
"""

import math
from collections.abc import Sequence
from itertools import batched

import numpy as np

from beckon.models.forest import TreeStructure, Tree
from beckon.models.histograms import BinnedRows

_ROUNDING_TOLERANCE = 1e-12
# Nodes are evaluated in batches of about this many histogram cells, which still fit in the CPU cache.
_BATCH_CELLS = 8192


def grow_tree_structures(
    rows: BinnedRows, count: int, max_depth: int, min_leaf_rows: int
) -> list[TreeStructure]:
    """Greedily grow up to ``count`` tree structures, each with a different top-gain feature as its root split."""
    offsets = np.cumsum([0, *rows.sizes[:-1]])
    cell_features = np.repeat(np.arange(len(offsets)), rows.sizes)

    def compute_bin_gains(histograms: np.ndarray) -> np.ndarray:
        cumulative = histograms.cumsum(axis=-1)
        left = cumulative - (
            cumulative[..., offsets] - histograms[..., offsets]
        ).repeat(rows.sizes, axis=-1)
        return _gains(left, cumulative[..., [rows.sizes[0] - 1]] - left, min_leaf_rows)

    def make_split(node: int, cell: int) -> tuple[int, int, int]:
        return node, int(cell_features[cell]), int(cell - offsets[cell_features[cell]])

    def find_best_splits(
        histograms: dict[int, np.ndarray],
    ) -> list[tuple[int, int, int]]:
        splits = []
        for nodes in batched(histograms, math.ceil(_BATCH_CELLS / len(cell_features))):
            gains = compute_bin_gains(np.array([histograms[node] for node in nodes]))
            best = zip(nodes, gains.argmax(axis=1), gains.any(axis=1), strict=True)
            splits += [
                make_split(node, cell) for node, cell, has_gain in best if has_gain
            ]
        return splits

    def get_smaller_child(
        histogram: np.ndarray, node: int, feature: int, threshold: int
    ) -> int:
        counts = histogram[offsets[feature] :][: rows.sizes[feature]].imag
        return 2 * node + int(2 * counts[: threshold + 1].sum() > counts.sum())

    gains = compute_bin_gains(rows.root)
    by_feature = zip(offsets, np.split(gains, offsets[1:]), strict=True)
    root_candidates = [
        offset + feature_gains.argmax()
        for offset, feature_gains in by_feature
        if feature_gains.any()
    ]
    if not root_candidates or not max_depth:
        return [[]]
    structures = [
        [[make_split(0, cell)]]
        for cell in sorted(root_candidates, key=lambda cell: -gains[cell])[:count]
    ]
    parent_hists = [{0: rows.root} for _ in structures]
    while len(structures[0]) < max_depth and any(
        structure[-1] for structure in structures
    ):
        # Histogram subtraction: compute only the smaller child of each split and derive its sibling from the parent.
        requests = [
            (
                structure,
                [get_smaller_child(hists[split[0]], *split) for split in structure[-1]],
            )
            for structure, hists in zip(structures, parent_hists, strict=True)
        ]
        for i, ((structure, nodes), child_hists) in enumerate(
            zip(requests, rows.histograms(requests), strict=True)
        ):
            smaller = dict(zip(nodes, child_hists, strict=True))
            parent_hists[i] = smaller | {
                node ^ 1: parent_hists[i][node // 2] - hist
                for node, hist in smaller.items()
            }
            structure.append(find_best_splits(parent_hists[i]))
    return structures


def fit_leaves(
    rows: BinnedRows, structures: Sequence[TreeStructure], num_rounds: int, step: float
) -> list[Tree]:
    """Fit one tree per round, using the structure that best fits the residuals from previous rounds.

    Each leaf value is ``step`` times the mean residual of its rows. Residual updates use a first-order approximation.
    """
    cells, hessian = rows.leaf_sums(structures)
    trees = []
    for _ in range(num_rounds):
        means = _means(cells)
        best = int((means * cells.real).sum(axis=1).argmax())
        gains = []
        for level, splits in enumerate(structures[best]):
            node_gains = _gains(*cells[best].reshape(2**level, 2, -1).sum(axis=2).T)
            gains += [(feature, float(node_gains[node])) for node, feature, _ in splits]
        leaf_values = step * means[best]
        trees.append(Tree(structures[best], leaf_values.tolist(), gains))
        cells = cells - (hessian[:, :, best] * leaf_values).sum(axis=2)
    return trees


def _gains(left: np.ndarray, right: np.ndarray, min_leaf_rows: int = 1) -> np.ndarray:
    """Return each split's reduction in squared residuals, or 0 if a child has fewer than ``min_leaf_rows`` rows."""
    num_rows = np.maximum(left.imag + right.imag, 1)
    gains = left.imag * right.imag / num_rows * (_means(left) - _means(right)) ** 2
    return gains * (
        (np.minimum(left.imag, right.imag) >= min_leaf_rows)
        & (gains > _ROUNDING_TOLERANCE * num_rows)
    )


def _means(cells: np.ndarray) -> np.ndarray:
    return cells.real / np.maximum(cells.imag, 1)
