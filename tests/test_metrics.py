"""Tests for evaluation metrics against hand-computed and brute-force values."""

import math
import random

import pytest

from beckon.operators.metrics import area_under_roc, log_loss, build_evaluation_report
from tests.support import collect_sorted_rows

SCORED_SCHEMA = "part string, label int, probability double"


def test_evaluation_report_matches_hand_computed_values(frame):
    scored = frame(
        SCORED_SCHEMA,
        ("a", 0, 0.1),
        ("a", 0, 0.5),
        ("a", 1, 0.5),
        ("a", 1, 0.8),
        ("a", None, 0.9),
    )
    expected = {
        "row_count": 4,
        "positives": 2,
        "negatives": 2,
        "auc": 0.875,
        "accuracy": 0.75,
    }
    expected |= {"log_loss": 0.428700, "mse": 0.1375, "mae": 0.325}
    assert build_evaluation_report(scored, "part") == {
        "a": pytest.approx(expected, abs=1e-6)
    }


def test_auc_equals_fraction_of_concordant_pairs(frame, many_partitions):
    rng = random.Random(3)
    scores = {
        label: [round(rng.random() + label / 4, 2) for _ in range(300)]
        for label in (0, 1)
    }
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in scores[1] for neg in scores[0]
    )
    rows = [("mixed", label, score) for label in scores for score in scores[label]]
    scored = frame(SCORED_SCHEMA, *rows, ("mixed", 1, None), ("one label", 1, 0.5))
    expected = [
        ("mixed", 300, 300, pytest.approx(u_statistic / 300**2)),
        ("one label", 1, 0, None),
    ]
    assert (
        collect_sorted_rows(area_under_roc(scored, "probability", ["part"])) == expected
    )


def test_log_loss_is_finite_for_fully_confident_wrong_predictions(frame):
    loss = (
        frame(SCORED_SCHEMA, ("a", 1, 0.0), ("a", 0, 1.0))
        .agg(log_loss("probability"))
        .first()[0]
    )
    assert loss == pytest.approx(-math.log(1e-15))
