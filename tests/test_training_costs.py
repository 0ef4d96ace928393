"""Tests for data movement and memory usage during training, using synthetic data."""

import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, rand
from beckon.models.epochs import sigmoid
from beckon.models.training import training_set
from beckon.storage.scratch import pin
from tests.support import mean_log_loss

NUM_ROWS = 40_000


@pytest.fixture(scope="module")
def rows(spark):
    categorical_cols = [
        pmod(F.hash("id", lit(i)), lit(3)).alias(f"c{i}") for i in range(16)
    ]
    label = (rand(1) < 0.3).cast("int").alias("label")
    df = spark.range(NUM_ROWS, numPartitions=2)
    return pin(
        df.select(
            col("id").alias("line_no"), label, rand(20).alias("x"), *categorical_cols
        )
    )


def check_gradient_and_measure_memory(model, *inputs):
    """Check the unregularized gradient against finite differences and return its peak memory usage in bytes."""
    rng = np.random.default_rng(4)
    labels, (weights, direction) = rng.integers(0, 2, len(inputs[0])), rng.normal(
        0, 0.1, (2, len(model.start()))
    )
    tracemalloc.start()
    gradient = model.gradient(weights, labels, 10**30, *inputs)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    loss_plus, loss_minus = (
        mean_log_loss(
            labels, sigmoid(model.margins(weights + eps * direction, *inputs))
        )
        for eps in (1e-5, -1e-5)
    )
    assert gradient @ direction == pytest.approx(
        (loss_plus - loss_minus) / 2e-5, rel=1e-4
    )
    return peak_bytes


def test_partition_count_grows_sublinearly_with_training_size(rows):
    training_dfs = [
        training_set(rows.select("line_no"), 50_000, count)
        for count in (200_000, 2_000_000, 20_000_000)
    ]
    assert [(df.rdd.getNumPartitions(), df.count()) for df in training_dfs] == [
        (4, NUM_ROWS),
        (12, NUM_ROWS),
        (20, NUM_ROWS),
    ]
