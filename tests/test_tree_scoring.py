"""Tests for tree model predictions and data movement during scoring, using synthetic data."""

from types import SimpleNamespace

import numpy as np
import pytest
from beckon.models.epochs import sigmoid
from beckon.models.forest import MISSING, Forest, Tree
from beckon.models.holdout import RoleBooster, score_by_role, score_with_roles
from beckon.models.trees import BoostingConfig, TreeModel, score_models
from beckon.operators.sampling import with_split_roles
from beckon.storage.scratch import pin
from tests.support import get_query_plan, collect_sorted_rows, measure_shuffle_bytes

NUM_ROWS = 4000
FEATURES = [f"x{i}" for i in range(60)]
FEATURE_BYTES = 8 * NUM_ROWS * len(FEATURES)


@pytest.fixture(scope="module")
def rows(spark):
    keys = "id % 3000 AS line_no", "if(id < 3000, 'train', 'eval') AS snapshot"
    ids = "string(id % 700) AS uid", "string(id % 90) AS qid"
    feature_exprs = [f"rand({10 * i}) AS {name}" for i, name in enumerate(FEATURES)]
    label = "if(id < 3000, int(id % 4 = 0), NULL) AS label"
    return pin(
        spark.range(NUM_ROWS, numPartitions=2).selectExpr(
            *keys, *ids, label, *feature_exprs
        )
    )


def make_decision_stump(features):
    """Build a single-tree model that splits on the first feature at 0.5."""
    return TreeModel(
        tuple(features),
        Forest([[0.5]] * len(features), 0.0, (Tree([[(0, 0, 0)]], [-1.0, 1.0]),)),
    )


def test_scoring_passes_features_as_separate_columns(rows):
    scored_df = make_decision_stump(FEATURES).score(
        rows.withColumn("x0", rows.x0 * rows.label)
    )
    (generate_node,) = [
        line
        for line in get_query_plan(scored_df, "simple").splitlines()
        if "Generate" in line
    ]
    assert "explode([0])" in generate_node
    result = scored_df.toPandas()
    assert list(result) == [*rows.columns, "probability"] and result.x0.isna().any()
    assert np.allclose(
        result.probability, sigmoid(np.where(result.x0 > 0.5, 1.0, -1.0))
    )


@pytest.mark.parametrize(
    "edges", [[], [np.nan], [MISSING / 2, 0.0, 1.5], [-np.inf, 1.5, np.inf, np.nan]]
)
def test_binning_matches_searchsorted_for_special_values(edges):
    values = np.array([MISSING, -np.inf, -0.0, 0.0, 1.5, 2.0, np.inf, np.nan])
    assert Forest([edges], 0.0).binned([values]).tolist() == [
        np.searchsorted(edges, values).tolist()
    ]


def test_multiple_models_share_one_arrow_eval_node(rows):
    models = {
        "wide": make_decision_stump(FEATURES),
        "narrow": make_decision_stump(FEATURES[3:6]),
    }
    scored_df = score_models(models, rows)
    assert get_query_plan(scored_df, "simple").count("ArrowEvalPython") == 1
    for name, model in models.items():
        assert collect_sorted_rows(scored_df, "x0", name) == collect_sorted_rows(
            model.score(rows), "x0", "probability"
        )


def test_score_with_roles_does_not_shuffle_features(spark, rows, many_partitions):
    model = make_decision_stump(FEATURES)
    columns = ("snapshot", "line_no", "label", "role", "probability")
    results = []
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: results.extend(
            collect_sorted_rows(score_with_roles(model, rows, 0.5), *columns)
        ),
    )
    assert shuffle_bytes < FEATURE_BYTES / 5 and results == collect_sorted_rows(
        score_by_role(model, with_split_roles(rows, 0.5)), *columns
    )


def test_features_are_binned_before_training_shuffle(
    spark, rows, store, many_partitions
):
    def fit(df, name):
        return RoleBooster(
            df, FEATURES, BoostingConfig(max_depth=2, max_rounds=2), 0.9
        ).fit(store.folder(name))

    results = []
    assert (
        measure_shuffle_bytes(spark, lambda: results.append(fit(rows, "late")))
        < FEATURE_BYTES / 2
    )
    assert results == [fit(with_split_roles(rows, 0.9), "early")]


def test_scoring_combines_arrow_batches_and_preserves_row_alignment(spark):
    df = spark.range(130_000, numPartitions=1).selectExpr("id % 7 AS x")
    model = make_decision_stump(["x"])
    # The stub returns log(batch size) as its log-odds, exposing how many rows were scored per call.
    batch_size_stub = SimpleNamespace(
        binned=model.booster.binned,
        margins=lambda bins: np.log(np.full(bins.size, bins.size)),
    )
    result = (
        score_models(
            {"chance": model, "together": TreeModel(("x",), batch_size_stub)}, df
        )
        .toArrow()
        .to_pandas()
    )
    assert np.allclose(result.chance, sigmoid(np.where(result.x > 0.5, 1.0, -1.0)))
    assert set((result.together / (1 - result.together)).round()) == {100_000, 30_000}
