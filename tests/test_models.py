"""Tests for models on small synthetic datasets with a known labelling rule."""

from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, when

from beckon.models import trees
from beckon.models.holdout import RoleBooster
from beckon.models.trees import (
    BoostingConfig,
    TreeDataset,
    TreeModel,
    find_stopping_round,
)
from beckon.operators.metrics import log_loss
from beckon.operators.sampling import with_split_roles
from beckon.session import create_local_dataframe
from beckon.storage.scratch import pin
from tests.support import auc, mean_log_loss, collect_sorted_rows

CODES, NUMBERS = ["a", "b", "c"], ["x"]
SMALL_BOOSTING_CONFIG = BoostingConfig(patience=3, max_rounds=8, min_leaf_rows=5)


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(8)
    values = [
        (n, *rng.integers(0, 2, 3).tolist(), rng.random(), rng.random())
        for n in range(2000)
    ]
    return pin(
        create_local_dataframe(
            spark, values, "line_no bigint, a int, b int, c int, x double, luck double"
        )
    )


def labelled(df, label_expr):
    """Return a 50/50 train/validation split, labelled by ``label_expr`` with 10% label noise."""
    labelled_df = df.withColumn(
        "label", (expr(label_expr) != (col("luck") < 0.1)).cast("int")
    )
    return labelled_df.where("line_no < 1000"), labelled_df.where("line_no >= 1000")


def test_trees_learn_from_missing_values(rows):
    train_df, valid_df = labelled(
        rows.withColumn("x", when(col("a") == 1, col("x") - 0.5)), "a = 1"
    )
    assert (
        auc(
            TreeModel.fit(train_df, ["x"], SMALL_BOOSTING_CONFIG)
            .score(valid_df)
            .toPandas()
        )
        > 0.85
    )


def test_reloaded_tree_model_produces_same_scores(rows, store):
    train_df, valid_df = labelled(rows, "x > 0.5")
    model = TreeModel.load_or_fit(
        store, lambda: TreeModel.fit(train_df, ["a", "x"], SMALL_BOOSTING_CONFIG)
    )
    loaded = TreeModel.load_or_fit(store, lambda: pytest.fail("the model is saved"))
    assert loaded.features == ("a", "x") and list(loaded.importances()) == ["x", "a"]
    assert collect_sorted_rows(loaded.score(valid_df)) == collect_sorted_rows(
        model.score(valid_df)
    )
    assert model.losses(valid_df)[-1] == pytest.approx(
        model.score(valid_df).agg(log_loss("probability")).first()[0]
    )


def test_boosting_stops_early_when_validation_loss_does_not_improve(rows):
    noise_df = rows.withColumn("label", (col("luck") < 0.5).cast("int"))
    model = TreeDataset(
        noise_df.withColumn("odd", col("line_no") % 2), ["x"], "odd"
    ).fit(0, SMALL_BOOSTING_CONFIG)
    assert model.summary()["best_round"] < SMALL_BOOSTING_CONFIG.max_rounds


def test_boosting_continues_until_patience_is_exhausted():
    losses = [0.5, 0.6, 0.4, 0.4, 0.45, 0.3]
    assert [
        find_stopping_round(losses, BoostingConfig(patience=patience))
        for patience in (1, 2, 3)
    ] == [2, 5, None]
    assert find_stopping_round(losses, BoostingConfig(patience=3, max_rounds=6)) == 6


def test_boosting_adds_rounds_while_loss_improves_and_keeps_best_round(rows):
    train_df, valid_df = labelled(rows, "a + x > 1.2")
    combined_df = (
        train_df.where("line_no < 120")
        .withColumn("later", lit(False))
        .union(valid_df.withColumn("later", lit(True)))
    )
    with mock.patch.object(trees, "_grow", wraps=trees._grow) as grow_spy:
        model = TreeDataset(combined_df, ["a", "x"], "later").fit(
            True, BoostingConfig(max_depth=1, min_leaf_rows=1, patience=4)
        )
    losses = model.held_out_losses
    summary = model.summary()
    assert (
        grow_spy.call_count > 1
        and summary["rounds_trained"] == summary["best_round"] + 4
    )
    assert model.score(valid_df).agg(log_loss("probability")).first()[
        0
    ] == pytest.approx(min(losses))


def test_fit_on_feature_subset_matches_dataset_with_only_those_features(rows):
    train_df, _ = labelled(rows, "a = 1 OR x < 0.3")
    subset_model = TreeDataset(train_df, ["a", "b", "x"], "c").fit(
        1, SMALL_BOOSTING_CONFIG, ["x", "a"]
    )
    reference_model = TreeDataset(train_df, ["x", "a"], "c").fit(
        1, SMALL_BOOSTING_CONFIG
    )
    assert subset_model.held_out_losses == pytest.approx(
        reference_model.held_out_losses
    )
    assert subset_model.importances() == pytest.approx(reference_model.importances())


def test_scores_are_calibrated_for_negative_downsampling(rows, store):
    downsampled = with_split_roles(
        rows.withColumn("label", (col("luck") < 0.2).cast("int")), 0.4
    )
    model = RoleBooster(downsampled, ["a"], SMALL_BOOSTING_CONFIG, 0.4).fit(store)
    for scorer in (model, TreeModel.load(store)):
        assert scorer.score(rows).toPandas().probability.mean() == pytest.approx(
            0.2, abs=0.03
        )


def test_trees_handle_single_class_and_empty_input(rows):
    negatives = rows.withColumn("label", lit(0))
    for train_df, expected in (
        (negatives, pytest.approx(0.1, abs=0.1)),
        (negatives.limit(0), 0.5),
    ):
        model = TreeDataset(train_df, ["x"], "a").fit(1, SMALL_BOOSTING_CONFIG)
        assert collect_sorted_rows(
            model.score(rows).select("probability").distinct()
        ) == [(expected,)]
        assert model.importances() == {"x": 0.0}


def assert_best_epoch_restored(model, valid_df, schedule):
    """Assert that training followed the early stopping rule and JVM scoring reproduces the best epoch's metrics."""
    aucs = [epoch["valid_auc"] for epoch in model.notes["epochs"]]
    not_improved = [
        epoch_auc <= max(aucs[:index]) for index, epoch_auc in enumerate(aucs) if index
    ]
    assert sum(not_improved[:-1]) < schedule.max_misses
    assert len(aucs) == schedule.max_epochs or sum(not_improved) == schedule.max_misses
    best = model.notes["epochs"][np.argmax(aucs)]
    scored = model.score(valid_df).toPandas()
    assert model.notes["best_epoch"] == best["epoch"] and auc(scored) == pytest.approx(
        best["valid_auc"], abs=1e-4
    )
    assert mean_log_loss(scored.label, scored.probability) == pytest.approx(
        best["valid_loss"], abs=1e-5
    )
    assert auc(scored) > 0.85
