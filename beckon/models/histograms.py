"""Distributed passes for gradient boosting: Spark caches the binned rows and sums the per-task statistics."""

import gc
import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from functools import cache, partial, reduce
from itertools import chain, combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from beckon.models.epochs import sigmoid
from beckon.models.forest import (
    MISSING,
    Forest,
    Router,
    TreeStructure,
    Tree,
    to_feature_matrix,
)
from beckon.storage.library import ship_library
from beckon.storage.scratch import enable_checkpoints

_BLOCK_ROWS = 150_000
# Features are aggregated as one combined code as long as their bins have at most this many combinations.
_CODES = 1024
# Nodes are aggregated in batches, limited by row count and by the cell indices having to fit in uint16.
_BATCH_ROWS = 80_000
_BATCH_NODES = 2**16 // _CODES
# Number of 64-row bitset words used to estimate node similarity. Affects aggregation order only, never the counts.
_SIMILARITY_WORDS = 64
# Maximum number of task results merged by one reducer in treeReduce.
_FAN_IN = 32
# Every pass serializes the blocks' lineage, so they are rebuilt from the checkpoint after this many updates.
_LONGEST_LINEAGE = 40


class _Block(NamedTuple):
    """A block of either training or held-out rows. Held-out blocks store their total loss after each new tree."""

    held_out: bool
    labels: np.ndarray
    bins: np.ndarray
    margins: np.ndarray | None = None
    losses: np.ndarray | float = 0.0


class BinnedRows:
    """Caches the features at indices ``places`` of :func:`checkpoint_blocks`, with the current forest's log-odds.

    A histogram has one cell per bin, ordered by feature. Cells are complex numbers so that one addition updates
    two sums: the real part is the sum of the training rows' residuals, and the imaginary part is their count.
    """

    def __init__(self, checkpointed_blocks: RDD, places: Sequence[int], forest: Forest):
        self.forest = forest
        self.sizes = [len(edges) + 1 for edges in forest.edges]
        self._stored = checkpointed_blocks
        self._places = places
        self._updates = 0
        self._blocks = self._anew()
        self.add([])

    def add(self, trees: Sequence[Tree]) -> list[float]:
        """Extend the forest, recompute the ``root`` histogram and return the total held-out loss after each tree."""
        previous_blocks, sizes = self._blocks, self.sizes
        self._updates += 1
        source = previous_blocks if self._updates % _LONGEST_LINEAGE else self._anew()
        # Blocks are already bytes. With a serialized storage level, every pass would decompress and copy them first.
        self._blocks = source.map(partial(_apply_trees, trees)).persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )
        self.forest = self.forest._replace(trees=(*self.forest.trees, *trees))

        def compute_stats(block: _Block) -> list:
            if block.held_out:
                return [0.0, block.losses]
            return [*_histograms(sizes, [([], [0])], block), np.zeros(len(trees))]

        (self.root,), losses = _sum_over_blocks(self._blocks, compute_stats)
        previous_blocks.unpersist()
        return losses.tolist()

    def histograms(
        self, wanted: Sequence[tuple[TreeStructure, Sequence[int]]]
    ) -> list[np.ndarray]:
        """Compute the histograms of the requested leaf nodes for each tree structure."""
        return _sum_over_blocks(
            self._fitted(), partial(_histograms, self.sizes, wanted)
        )

    def leaf_sums(
        self, shapes: Sequence[TreeStructure]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return one cell per leaf and the Hessian of the loss over leaf pairs, for structures of equal depth.

        The cells are indexed by (structure, leaf), and the Hessian by two such pairs.
        """
        cells, *pair_hessians = _sum_over_blocks(
            self._fitted(), partial(_leaf_sums, shapes)
        )
        hessian = np.zeros(2 * cells.shape)
        for (i, j), submatrix in zip(
            combinations_with_replacement(range(len(shapes)), 2),
            pair_hessians,
            strict=True,
        ):
            hessian[i, :, j], hessian[j, :, i] = submatrix, submatrix.T
        return cells, hessian

    def close(self) -> None:
        self._blocks.unpersist()

    def _anew(self) -> RDD:
        return self._stored.map(partial(_rebase_block, self._places, self.forest))

    def _fitted(self) -> RDD:
        return self._blocks.filter(lambda block: not block.held_out)


def feature_vector(features: Sequence[str]) -> Column:
    """Assemble the features into an array column, replacing nulls with ``MISSING``."""
    values = ", ".join(f"coalesce(double(`{name}`), {MISSING})" for name in features)
    return expr(f"array({values})")


def with_bins(
    rows: DataFrame, features: Sequence[str], forest: Forest, keep_cols: Sequence[str]
) -> DataFrame:
    """Select ``keep_cols`` and add ``_bins``, which holds a one-byte bin index per feature."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = forest.binned(to_feature_matrix(batch["_features"], len(features)))
            row_bins = pa.Array.from_buffers(
                pa.binary(len(bins)), len(batch), [None, pa.py_buffer(bins.T.tobytes())]
            )
            yield batch.select(keep_cols).append_column(
                "_bins", row_bins.cast(pa.binary())
            )

    ship_library(rows.sparkSession)
    schema = rows.select(*keep_cols, lit(None).cast("binary").alias("_bins")).schema
    return rows.select(
        *keep_cols, feature_vector(features).alias("_features")
    ).mapInArrow(encode, schema)


def checkpoint_blocks(examples: DataFrame) -> RDD:
    """Checkpoint ``label``, ``held_out`` and ``_bins`` as blocks to avoid serializing the query plan in every pass."""
    enable_checkpoints(examples.sparkSession)
    blocks = _blocks(examples).persist(StorageLevel.DISK_ONLY)
    blocks.checkpoint()
    blocks.count()
    return blocks.unpersist()


def mean_losses(examples: DataFrame, forest: Forest) -> list[float]:
    """Return the mean log-loss after each tree, for examples with ``label`` and ``_bins``."""
    init_margins = partial(_rebase_block, range(len(forest.edges)), forest.first(0))
    blocks = _blocks(examples.withColumn("held_out", lit(True))).map(init_margins)
    losses, num_rows = _sum_over_blocks(
        blocks,
        lambda block: [_apply_trees(forest.trees, block).losses, len(block.labels)],
    )
    return (losses / num_rows).tolist()


def _blocks(examples: DataFrame) -> RDD:
    def serialize_blocks(buffer: list) -> Iterator[pa.RecordBatch]:
        held_out, labels, bins = (
            np.concatenate(arrays, axis=-1) for arrays in zip(*buffer, strict=True)
        )
        for flag in np.unique(held_out).tolist():
            block = _Block(
                flag,
                labels[held_out == flag].astype(np.int8),
                bins.compress(held_out == flag, axis=1),
            )
            yield pa.record_batch({"block": [pickle.dumps(block)]})

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, num_rows = [], 0
        for batch in batches:
            flags = [
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("held_out", "label")
            ]
            row_bins = np.frombuffer(
                b"".join(batch["_bins"].to_numpy(zero_copy_only=False)), np.uint8
            )
            buffer.append((*flags, row_bins.reshape(len(batch), -1).T.copy()))
            if (num_rows := num_rows + len(batch)) >= _BLOCK_ROWS:
                yield from serialize_blocks(buffer)
                buffer, num_rows = [], 0
        if buffer:
            yield from serialize_blocks(buffer)

    blocks_df = examples.select("held_out", "label", "_bins").mapInArrow(
        build_blocks, "block binary"
    )
    return blocks_df.rdd.map(lambda row: pickle.loads(row.block))


def _rebase_block(places: Sequence[int], forest: Forest, block: _Block) -> _Block:
    bins = block.bins.take(places, axis=0)
    return block._replace(bins=bins, margins=forest.margins(bins))


def _sum_over_blocks(
    blocks: RDD, compute_stats: Callable[[_Block], list]
) -> list[np.ndarray]:
    """Sum the arrays that ``compute_stats`` returns for each block. Tasks send their cells in single precision."""

    def merge_stats(acc: list, stats: list) -> list:
        return [
            _to_double_precision(total) + value
            for total, value in zip(acc, stats, strict=True)
        ]

    def sum_partition(partition: Iterator[_Block]) -> Iterator[list]:
        _freeze_gc()
        block_stats = map(compute_stats, partition)
        if first := next(block_stats, None):
            totals = reduce(merge_stats, block_stats, first)
            yield [
                sums.astype(np.complex64) if np.iscomplexobj(sums) else sums
                for sums in totals
            ]

    depth = max(1, math.ceil(math.log(blocks.getNumPartitions(), _FAN_IN)))
    return [
        _to_double_precision(sums)
        for sums in blocks.mapPartitions(sum_partition).treeReduce(merge_stats, depth)
    ]


@cache
def _freeze_gc() -> None:
    """Exclude existing objects from garbage collection.

    Workers run the collector after every task, and scanning the loaded modules takes as long as the task itself.
    """
    gc.collect()
    gc.freeze()


def _to_double_precision(sums: np.ndarray) -> np.ndarray:
    return np.asarray(sums, np.result_type(sums, np.float64))


def _apply_trees(trees: Sequence[Tree], block: _Block) -> _Block:
    margins = block.margins.copy()
    signs = 1.0 - 2 * block.labels
    losses = np.zeros(len(trees))
    router = Router(block.bins)
    for i, tree in enumerate(trees):
        margins += tree.steps(router)
        if block.held_out:
            losses[i] = np.logaddexp(0, signs * margins).sum()
    return block._replace(margins=margins, losses=losses)


def _histograms(
    sizes: Sequence[int],
    wanted: Sequence[tuple[TreeStructure, Sequence[int]]],
    block: _Block,
) -> list:
    terms = block.labels - sigmoid(block.margins) + 1j
    groups = _combined(sizes, block.bins)
    router = Router(block.bins)
    ends = np.cumsum([len(nodes) for _, nodes in wanted])
    # Deduplicate nodes: structures that apply the same splits in a different order produce identical row sets.
    distinct: dict[bytes, int] = {}
    indices = [
        distinct.setdefault(bits.tobytes(), len(distinct))
        for spec in wanted
        for bits in router.members(*spec)
    ]
    num_bytes = 8 * math.ceil(len(terms) / 64)
    bitsets = np.array(
        [
            np.frombuffer(bits.ljust(num_bytes, b"\0"), np.uint64)
            for bits in (*distinct, b"")
        ]
    )

    def diff_rows(node: int, base_node: int) -> np.ndarray:
        """Return the row indices to add to ``base_node``, then those to subtract (offset by the block length)."""
        changes = bitsets[[node, base_node]] & ~bitsets[[base_node, node]]
        return np.flatnonzero(
            np.unpackbits(changes.view(np.uint8), axis=1, count=len(terms)).view(bool)
        )

    # Many other nodes have nearly identical rows, so aggregate only the delta from an already computed node.
    visit_order = _nearest_neighbour_order(bitsets)
    signed_terms = np.concatenate([terms, -terms])
    batches = _batches(diff_rows(*pair) for pair in visit_order)
    deltas = chain.from_iterable(
        _counted(groups, signed_terms, batch) for batch in batches
    )
    histograms = np.zeros((len(bitsets), sum(sizes)), complex)
    for (node, base_node), delta in zip(visit_order, deltas, strict=True):
        np.add(histograms[base_node], delta, out=histograms[node])
    # Zero out empty cells so that rounding errors cannot break ties between splits.
    histograms[histograms.imag == 0] = 0
    return np.split(histograms[indices], ends[:-1])


def _nearest_neighbour_order(bitsets: np.ndarray) -> list[tuple[int, int]]:
    """Return (index, most similar visited index) pairs in traversal order, starting from the last bitset."""
    prefixes = bitsets[:, :_SIMILARITY_WORDS]
    visit_order = []
    *unvisited, current = range(len(bitsets))
    nearest = np.full(len(bitsets), current)
    min_distances = np.full(len(bitsets), np.inf)
    while unvisited:
        distances = np.bitwise_count(prefixes ^ prefixes[current]).sum(axis=1)
        nearest[distances < min_distances] = current
        min_distances = np.minimum(min_distances, distances)
        current = unvisited.pop(min_distances[unvisited].argmin())
        visit_order.append((current, nearest[current]))
    return visit_order


def _batches(by_node: Iterator[np.ndarray]) -> Iterator[list[np.ndarray]]:
    batch = []
    for rows in by_node:
        if batch and (
            len(batch) == _BATCH_NODES or sum(map(len, batch)) + len(rows) > _BATCH_ROWS
        ):
            yield batch
            batch = []
        batch.append(rows)
    yield batch


def _counted(
    groups: list[tuple[list[int], np.ndarray]],
    terms: np.ndarray,
    by_node: list[np.ndarray],
) -> np.ndarray:
    """Build the histograms for a batch of nodes from each node's row indices."""
    rows = np.concatenate(by_node)
    num_nodes = len(by_node)
    offsets = (np.arange(num_nodes, dtype=np.uint16) * _CODES).repeat(
        [len(node_rows) for node_rows in by_node]
    )
    row_terms = terms.take(rows)
    feature_histograms = []
    for radixes, codes in groups:
        cells = np.zeros((num_nodes, _CODES), complex)
        # Indices of rows to subtract are offset by the block length, so they wrap around to the row's code.
        np.add.at(
            cells.ravel(),
            (offsets + codes.take(rows, mode="wrap")).astype(np.intp),
            row_terms,
        )
        cells = cells[:, : math.prod(radixes)]
        for radix in radixes[:-1]:
            cells = cells.reshape(num_nodes, radix, -1)
            feature_histograms.append(cells.sum(axis=2))
            cells = cells.sum(axis=1)
        feature_histograms.append(cells)
    return np.hstack(feature_histograms)


def _combined(
    sizes: Sequence[int], bins: np.ndarray
) -> list[tuple[list[int], np.ndarray]]:
    """Group consecutive features, returning each group's bin counts and a mixed-radix code of each row's bins."""
    groups = []
    for size, column in zip(sizes, bins, strict=True):
        if groups and math.prod(groups[-1][0]) * size <= _CODES:
            radixes, codes = groups.pop()
            codes *= size
            codes += column
            groups.append(([*radixes, size], codes))
        else:
            groups.append(([size], column.astype(np.uint16)))
    return groups


def _leaf_sums(shapes: Sequence[TreeStructure], block: _Block) -> list:
    probs = sigmoid(block.margins)
    width = 2 ** len(shapes[0])
    router = Router(block.bins)
    terms = block.labels - probs + 1j
    hessians = probs * (1 - probs)
    leaf_indices = [
        router.nodes(structure).astype(np.min_scalar_type(width**2 - 1))
        for structure in shapes
    ]
    cells = np.zeros((len(shapes), width), complex)
    pair_hessians = []
    for i, leaves in enumerate(leaf_indices):
        np.add.at(cells[i], leaves.astype(np.intp), terms)
        offsets = leaves * width
        for other in leaf_indices[i:]:
            pair_hessians.append(
                np.bincount(
                    (offsets + other).astype(np.intp), hessians, width**2
                ).reshape(width, -1)
            )
    return [cells, *pair_hessians]
