"""Tests for how gradient boosting scans its training data, using synthetic rows."""

from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from beckon.models import histograms, splits, trees
from beckon.models.epochs import sigmoid
from beckon.models.forest import MISSING, Forest, Router, Tree, bin_edges
from beckon.models.trees import BoostingConfig, TreeDataset, TreeModel
from beckon.storage.scratch import pin

FEATURES = ["a", "b", "c", "d"]


@pytest.fixture(scope="module")
def rows(spark):
    feature_exprs = [
        f"pmod(hash(id, '{name}'), {size}) AS {name}"
        for name, size in zip(FEATURES, (2, 7, 30, 20), strict=True)
    ]
    df = spark.range(4000, numPartitions=2).selectExpr(
        "id AS line_no", "id % 4 = 0 AS later", *feature_exprs
    )
    return pin(
        df.selectExpr(
            "*",
            "int(rand(3) < 0.05 + 0.5 * int(a = 1 AND b > 2) + c * d / 1500) AS label",
        )
    )


def test_boosting_runs_fewer_spark_jobs_than_rounds(spark, rows):
    context = spark.sparkContext
    context.setLocalProperty("spark.jobGroup.id", "boosting")
    try:
        model = TreeDataset(rows, FEATURES, "later").boost(
            True, BoostingConfig(max_rounds=40, patience=40)
        )
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert (
        len(context.statusTracker().getJobIdsForGroup("boosting"))
        < len(model.held_out_losses)
        == 40
    )
    assert (np.diff(model.losses(rows.where("NOT later"))) < 0).all()


def test_tree_selects_best_splits_across_all_tasks(rows):
    train_df = rows.where("NOT later")
    with mock.patch.object(trees, "_MIN_ROWS_PER_TASK", 1000):
        model = TreeDataset(rows, FEATURES, "later").fit(
            True, BoostingConfig(rate=1, max_depth=3, max_rounds=1)
        )
    predictions = model.score(train_df).toPandas()

    def split_into_leaves(node_df, depth):
        masks = (
            [
                node_df[name] <= value
                for name in FEATURES
                for value in node_df[name].unique()
            ]
            if depth
            else []
        )
        valid_masks = [
            left
            for left in masks
            if BoostingConfig.min_leaf_rows <= min(left.sum(), (~left).sum())
        ]
        if not valid_masks:
            return [node_df]
        left = max(
            valid_masks,
            key=lambda left: sum(
                node_df.label[side].sum() ** 2 / side.sum() for side in (left, ~left)
            ),
        )
        return split_into_leaves(node_df[left], depth - 1) + split_into_leaves(
            node_df[~left], depth - 1
        )

    base_margin = np.array([model.booster.start])
    for leaf_df in split_into_leaves(predictions, 3):
        assert np.allclose(
            leaf_df.probability,
            sigmoid(base_margin + 8 * (leaf_df.label.mean() - sigmoid(base_margin))),
        )


def test_partitioning_and_lineage_truncation_do_not_change_losses(rows):
    def compute_losses():
        return (
            TreeDataset(rows, FEATURES, "later")
            .boost(True, BoostingConfig(max_depth=2, max_rounds=30))
            .held_out_losses
        )

    expected = compute_losses()
    limits = {"_BLOCK_ROWS": 1, "_FAN_IN": 3, "_LONGEST_LINEAGE": 3}
    with mock.patch.object(trees, "_MIN_ROWS_PER_TASK", 500), mock.patch.multiple(
        histograms, **limits
    ):
        assert compute_losses() == pytest.approx(expected)


def test_missing_and_frequent_values_do_not_exhaust_bins():
    values = [MISSING, *[0.0] * 9000, *range(1, 1000)]
    (edges,) = bin_edges(pa.array([[float(value)] for value in values]), 1)
    assert MISSING < edges[0] < 0 < edges[1] < 1 and 20 < len(edges) < 32


def test_scoring_supports_features_derived_from_arrays(rows):
    model = TreeDataset(rows, FEATURES, "later").fit(
        True, BoostingConfig(max_depth=2, max_rounds=2)
    )
    array_df = rows.selectExpr(
        "line_no", "a", "c", "d", "filter(array(b, -1), x -> x >= 0) AS own"
    )
    derived_df = array_df.selectExpr(
        "*", "aggregate(own, 0, (total, x) -> total + x) AS b"
    )
    scores = [
        sorted(model.score(df).select("line_no", "probability").collect())
        for df in (derived_df, rows)
    ]
    assert scores[0] == scores[1]


def test_trees_reuse_comparisons_and_match_row_by_row_traversal():
    bins = np.random.default_rng(1).integers(0, 8, (3, 101), np.uint8)
    levels = [
        [(0, 0, 3)],
        [(1, 1, 2)],
        [],
        [(0, 2, 5), (6, 1, 4)],
        *[[]] * 4,
        [(0, 0, 1)],
    ]

    def find_leaf(row):
        node = 0
        for splits in levels:
            node = 2 * node + any(
                split_node == node and row[feature] > threshold
                for split_node, feature, threshold in splits
            )
        return node

    leaves = [find_leaf(row) for row in bins.T]
    assert Router(bins).nodes(levels).tolist() == leaves
    bins_spy = mock.MagicMock(shape=bins.shape)
    bins_spy.__getitem__.side_effect = bins.__getitem__
    margins = Forest([], 0.0, (Tree(levels, list(range(512))),) * 20).margins(bins_spy)
    assert (margins / 20).tolist() == leaves and bins_spy.__getitem__.call_count == 5


def test_histogram_is_computed_once_for_nodes_with_identical_rows():
    rng = np.random.default_rng(2)
    bin_counts = [30, 30, 4]
    bins = np.array(
        [rng.integers(0, num_bins, 1001) for num_bins in bin_counts], np.uint8
    )
    block = histograms._Block(
        False, rng.integers(0, 2, 1001), bins, rng.normal(size=1001)
    )
    threshold_pairs = [
        (threshold_a, threshold_b)
        for threshold_a in range(9)
        for threshold_b in range(9)
    ]
    requests = [
        (
            [
                [(0, root_feature, pair[root_feature])],
                [(1, 1 - root_feature, pair[1 - root_feature])],
            ],
            [3],
        )
        for root_feature in (0, 1)
        for pair in threshold_pairs
    ]
    with mock.patch.object(
        histograms, "_counted", wraps=histograms._counted
    ) as count_spy:
        *results, empty_result = histograms._histograms(
            bin_counts, [*requests, ([[(0, 0, 3)], []], [])], block
        )
    assert sum(len(call.args[2]) for call in count_spy.call_args_list) == len(
        threshold_pairs
    ) and not len(empty_result)
    for (threshold_a, threshold_b), (histogram,) in zip(
        2 * threshold_pairs, results, strict=True
    ):
        terms = (block.labels - sigmoid(block.margins) + 1j) * (
            (bins[0] > threshold_a) & (bins[1] > threshold_b)
        )
        expected = [
            terms[bins[feature] == value].sum()
            for feature, num_bins in enumerate(bin_counts)
            for value in range(num_bins)
        ]
        assert np.allclose(histogram, expected)


def test_fit_each_stores_training_set_once_and_matches_individual_fits(rows):
    feature_sets = [["c"], ["d", "a", "c"]]
    config = BoostingConfig(max_depth=2, max_rounds=3)
    with mock.patch.object(
        trees, "training_set", wraps=trees.training_set
    ) as training_set_spy:
        models = TreeModel.fit_each(rows, feature_sets, config)
    assert training_set_spy.call_count == 1 and models == [
        TreeModel.fit(rows, features, config) for features in feature_sets
    ]


def test_histograms_of_overlapping_nodes_aggregate_only_differing_rows():
    rng = np.random.default_rng(3)
    bin_counts = [30, 30, 2]
    bins = np.array(
        [rng.integers(0, num_bins, 5003) for num_bins in bin_counts], np.uint8
    )
    block = histograms._Block(
        False, rng.integers(0, 2, 5003), bins, rng.normal(size=5003)
    )
    root_splits = [(feature, threshold) for feature in (0, 1) for threshold in range(5)]
    requests = [([[(0, *root_split)], [(1, 2, 0)]], [3]) for root_split in root_splits]
    with mock.patch.object(
        histograms, "_counted", wraps=histograms._counted
    ) as count_spy:
        results = histograms._histograms(bin_counts, requests, block)
    assert (
        sum(
            len(node_rows)
            for call in count_spy.call_args_list
            for node_rows in call.args[2]
        )
        < 5003
    )
    for (root_feature, threshold), (histogram,) in zip(
        root_splits, results, strict=True
    ):
        terms = (block.labels - sigmoid(block.margins) + 1j) * (
            (bins[root_feature] > threshold) & (bins[2] > 0)
        )
        expected = [
            terms[bins[feature] == value].sum()
            for feature, num_bins in enumerate(bin_counts)
            for value in range(num_bins)
        ]
        assert np.allclose(histogram, expected, rtol=1e-12, atol=0)


def test_batched_split_evaluation_matches_per_node_evaluation(rows):
    def fit_and_count_calls():
        with mock.patch.object(splits, "_gains", wraps=splits._gains) as gains_spy:
            return (
                dataset.fit(
                    True, BoostingConfig(max_depth=6, min_leaf_rows=5, max_rounds=3)
                ),
                gains_spy.call_count,
            )

    dataset = TreeDataset(rows, FEATURES, "later")
    batched_model, batched_calls = fit_and_count_calls()
    with mock.patch.object(splits, "_BATCH_CELLS", 1):
        per_node_model, per_node_calls = fit_and_count_calls()
    assert batched_model == per_node_model and batched_calls < per_node_calls / 3


def test_fit_each_bins_rows_once_and_checkpoints_blocks(rows):
    with mock.patch.object(
        trees, "BinnedRows", wraps=trees.BinnedRows
    ) as binned_rows_spy:
        TreeModel.fit_each(
            rows,
            [["c"], ["d", "a"], FEATURES],
            BoostingConfig(max_depth=1, max_rounds=1),
        )
    (blocks,) = {call.args[0] for call in binned_rows_spy.call_args_list}
    assert binned_rows_spy.call_count == 3 and blocks.isCheckpointed()
