"""Boosted trees as plain numbers that tasks can apply to a batch of rows."""

from collections.abc import Iterable, Sequence
from functools import cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The stand-in for null. It is below any real value, so one split sets missing values apart.
MISSING = -1e18

_BINS = 32

# The splits of each level of a tree, as (node, feature, bin). A row of node n goes on to node 2n + 1 of the next
# level if its feature lies above that bin, and otherwise, or if n has no split, to node 2n.
TreeStructure = Sequence[Sequence[tuple[int, int, int]]]


class Router:
    """Sends binned rows down any number of shapes. A set of rows has a bit for each, and no comparison is repeated."""

    def __init__(self, bins: np.ndarray):
        self._count = bins.shape[1]
        self._everyone = np.packbits(np.ones(self._count, bool))
        self._above = cache(
            lambda feature, last_left: np.packbits(bins[feature] > last_left)
        )

    def members(self, shape: TreeStructure, nodes: Sequence[int]) -> list[np.ndarray]:
        """The sets of rows of some nodes below the last level."""
        members, _ = self._descend(shape)
        return [members[node] for node in nodes]

    def nodes(self, shape: TreeStructure) -> np.ndarray:
        """Each row's node below the last level."""
        nodes = np.zeros(self._count, np.min_scalar_type(2 ** len(shape) - 1))
        for turned in self._descend(shape)[1]:
            nodes += nodes
            if turned:
                nodes += np.unpackbits(reduce(np.bitwise_or, turned), count=self._count)
        return nodes

    def _descend(
        self, shape: TreeStructure
    ) -> tuple[dict[int, np.ndarray], list[list[np.ndarray]]]:
        """The sets of the last nodes, and for each level those that its splits sent to the right."""
        members, turns = {0: self._everyone}, []
        for splits in shape:
            members = {2 * node: rows for node, rows in members.items()}
            for node, feature, last_left in splits:
                right = members[2 * node] & self._above(feature, last_left)
                members[2 * node], members[2 * node + 1] = (
                    members[2 * node] ^ right,
                    right,
                )
            turns.append([members[2 * node + 1] for node, _, _ in splits])
        return members, turns


class Tree(NamedTuple):
    """A shape, what each of its leaves adds to the log-odds, and the gain of each split as (feature, gain)."""

    shape: TreeStructure = ()
    values: Sequence[float] = (0.0,)
    gains: Sequence[tuple[int, float]] = ()

    def steps(self, router: Router) -> np.ndarray:
        return np.array(self.values).take(router.nodes(self.shape))


class Forest(NamedTuple):
    """The edges between each feature's bins, the log-odds before the first tree, and the trees."""

    edges: Sequence[Sequence[float]]
    start: float
    trees: tuple[Tree, ...] = ()

    def first(self, count: int) -> "Forest":
        return self._replace(trees=self.trees[:count])

    def binned(self, features: Iterable[np.ndarray]) -> np.ndarray:
        """The bins of each feature's values, with one matrix row per feature."""
        columns = zip(self.edges, features, strict=True)
        return np.array(
            [
                _bin_indices(np.array(edges), np.ascontiguousarray(values))
                for edges, values in columns
            ]
        )

    def margins(self, bins: np.ndarray) -> np.ndarray:
        margins = np.full(bins.shape[1], self.start)
        router = Router(bins)
        for tree in self.trees:
            margins += tree.steps(router)
        return margins


def bin_edges(vectors: pa.Array, size: int) -> list[list[float]]:
    """For each feature, edges that cut its values into about equally full bins. Missing values get their own."""
    edges = []
    for column in to_feature_matrix(vectors, size):
        values, counts = np.unique(column, return_counts=True)
        cuts = np.arange(len(values) - 1)
        if len(values) > _BINS:
            # However common a value is, it can fill only one bin.
            filled = np.cumsum(np.minimum(counts, len(column) / _BINS))
            even = np.searchsorted(filled, np.linspace(0, filled[-1], _BINS)[1:-1])
            cuts = cuts[np.isin(cuts, even) | (values[:-1] == MISSING)]
        edges.append((values[cuts] / 2 + values[cuts + 1] / 2).tolist())
    return edges


def to_feature_matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """The vectors' values, with one matrix row per feature."""
    return vectors.flatten().to_numpy().reshape(len(vectors), size).T


def _bin_indices(edges: np.ndarray, values: np.ndarray) -> np.ndarray:
    """What ``searchsorted`` gives, with NaN last. Comparing with all of so few edges is faster than searching."""
    edges = edges[~np.isnan(edges), np.newaxis]
    return len(edges) - (values <= edges).view(np.uint8).sum(axis=0, dtype=np.uint8)
