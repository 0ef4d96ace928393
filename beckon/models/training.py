"""Shared training data preparation and the interface for fitted models."""

import logging
import math
from collections.abc import Callable, Sequence
from typing import Protocol

from pyspark.ml import Estimator, Pipeline, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_repeat, col, lit, xxhash64
from pyspark.sql.types import StructField

from beckon.operators.slots import vector_metadata, vector_size
from beckon.storage.scratch import enable_checkpoints
from beckon.storage.store import Store

log = logging.getLogger(__name__)

_MAX_ROWS_PER_TASK = 1_000_000
# Soft cap on the task count. Beyond it, tasks grow to _MAX_ROWS_PER_TASK before more are added.
_SMALL_TASKS = 256
# Soft cap for MLlib estimators. Their iterations are so short that scheduling overhead dominates small tasks.
_SMALL_MLLIB_TASKS = 12

# A row-wise transform that adds the input columns that are too wide to shuffle.
Completion = Callable[[DataFrame], DataFrame]


class Model(Protocol):
    def score(self, rows: DataFrame, name: str = "probability") -> DataFrame:
        """Add the predicted probability of label 1 as the column ``name``."""

    def save(self, store: Store) -> None:
        """Save all artifacts required for scoring."""

    def summary(self) -> dict:
        """Return a summary of the model for reporting."""


def skip_input_completion(rows: DataFrame) -> DataFrame:
    """Return ``rows`` unchanged. A no-op ``Completion`` for data that already has all its input columns."""
    return rows


def with_placeholders_if_empty(rows: DataFrame) -> DataFrame:
    """Return ``rows``, or one placeholder row per label if it is empty, so that the fitted model predicts 0.5."""
    if not rows.isEmpty():
        return rows
    log.warning(
        "There are no rows to learn from; the model will give every row a probability of 0.5"
    )
    return rows.sparkSession.range(2).select(
        *[_placeholder_column(field) for field in rows.schema]
    )


def get_partition_count(
    count: int, min_rows_per_task: int, max_small_tasks: int = _SMALL_TASKS
) -> int:
    """Return the partition count for ``count`` rows. Small datasets get few, to limit task overhead per pass."""
    return max(
        1,
        min(count // min_rows_per_task, max_small_tasks),
        math.ceil(count / _MAX_ROWS_PER_TASK),
    )


def shuffle_into_partitions(rows: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition the rows evenly and sort each partition in pseudorandom order.

    Estimators sample and update per partition, so the layout depends only on each row's ``line_no``: the same
    rows produce the same model on any cluster.
    """
    return rows.repartition(num_partitions, "line_no").sortWithinPartitions(
        xxhash64("line_no")
    )


def training_set(rows: DataFrame, min_rows_per_task: int, count: int) -> DataFrame:
    """Repartition and checkpoint ``count`` rows, to avoid serializing their lineage on every training pass."""
    enable_checkpoints(rows.sparkSession)
    return shuffle_into_partitions(
        rows, get_partition_count(count, min_rows_per_task, _SMALL_MLLIB_TASKS)
    ).checkpoint()


def prepare_training_data(
    rows: DataFrame,
    stages: Sequence[Estimator | Transformer],
    features_col: str,
    min_rows_per_task: int,
) -> tuple[list[Transformer], DataFrame]:
    """Fit the stages that build the vector column ``features_col``; return them and the training set."""
    rows = with_placeholders_if_empty(rows)
    pipeline_model = Pipeline(stages=list(stages)).fit(rows)
    features_df = pipeline_model.transform(rows).select(
        "line_no", "label", features_col
    )
    # Estimators need the vector size, but not the per-slot metadata.
    train_df = features_df.withMetadata(
        features_col, vector_metadata(vector_size(features_df.schema[features_col]))
    )
    return pipeline_model.stages, training_set(
        train_df, min_rows_per_task, rows.count()
    )


def _placeholder_column(field: StructField) -> Column:
    if isinstance(field.dataType, VectorUDT):
        value = array_to_vector(array_repeat(lit(0.0), vector_size(field)))
    else:
        value = (col("id") if field.name == "label" else lit(0)).cast(field.dataType)
    return value.alias(field.name, metadata=field.metadata)
