"""Epoch-based training with per-epoch validation, for models that MLlib cannot train incrementally.

Each epoch is one Spark job: every task starts from the same weights and runs mini-batch updates on its partition,
then the results are averaged (iterative parameter mixing; McDonald, Hall and Mann, 2010).
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from itertools import chain
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from beckon.models.training import shuffle_into_partitions, get_partition_count
from beckon.operators.metrics import (
    SCORE_HISTOGRAM_SCHEMA,
    compute_log_loss_and_auc,
    build_score_histogram,
)
from beckon.storage.library import ship_library
from beckon.storage.scratch import enable_checkpoints

_MIN_ROWS_PER_TASK = 25_000
# Target number of steps per task in an epoch, and the minimum and maximum batch size in rows.
_STEPS = 100
_LEAST_BATCH = 16
_LARGEST_BATCH = 1024
# Per-task weights are shuffled and averaged in slices of this size.
_WEIGHTS_PER_SLICE = 8192


@dataclass(frozen=True)
class Schedule:
    """Training stops after ``max_epochs``, or early once ``max_misses`` epochs have not improved validation AUC."""

    max_epochs: int = 20
    max_misses: int = 6


class EpochMetrics(NamedTuple):
    epoch: int
    fit_loss: float | None
    valid_loss: float | None
    valid_auc: float | None


class Architecture(Protocol):
    """A model's initialization, forward pass and gradient. ``inputs`` has one matrix per array column."""

    rate: float

    def start(self) -> np.ndarray:
        """Return the initial weights, which predict a probability of about 0.5 for every row."""

    def margins(self, weights: np.ndarray, *inputs: np.ndarray) -> np.ndarray:
        """Return the log-odds of each row."""

    def gradient(
        self,
        weights: np.ndarray,
        labels: np.ndarray,
        total_rows: int,
        *inputs: np.ndarray,
    ) -> np.ndarray:
        """Return the gradient of a batch's mean log-loss, with regularization scaled for ``total_rows`` examples."""


def train(
    model: Architecture,
    fit_df: DataFrame,
    valid_df: DataFrame,
    encode: Callable[[DataFrame], DataFrame],
    schedule: Schedule,
) -> tuple[np.ndarray, dict]:
    """Train a model and return the weights with the best AUC on ``valid_df``, plus metadata with the epoch history.

    ``encode`` maps rows to ``label`` followed by the inputs, each a fixed-length array. Encoded rows are wider
    than the source rows, so it is applied after repartitioning by ``line_no``.
    """
    ship_library(fit_df.sparkSession)
    enable_checkpoints(fit_df.sparkSession)
    total_rows = fit_df.count()
    fit_blocks = _checkpoint_blocks(
        encode(
            shuffle_into_partitions(
                fit_df, get_partition_count(total_rows, _MIN_ROWS_PER_TASK)
            )
        )
    )
    valid_blocks = _checkpoint_blocks(encode(valid_df))
    eval_blocks = fit_blocks.withColumn("role", lit("fit")).union(
        valid_blocks.withColumn("role", lit("valid"))
    )
    weights = model.start() if total_rows else np.zeros_like(model.start())
    history = []
    bad_epochs = 0
    while len(history) < schedule.max_epochs and bad_epochs < schedule.max_misses:
        if total_rows:
            weights = _run_epoch(
                model, weights, fit_blocks, total_rows, len(history) + 1
            )
        history.append(_evaluate_epoch(model, weights, eval_blocks, len(history) + 1))
        if all(
            (history[-1].valid_auc or 0) > (previous.valid_auc or 0)
            for previous in history[:-1]
        ):
            best, best_weights = history[-1], weights
        else:
            bad_epochs += 1
    epochs = [epoch._asdict() for epoch in history]
    return best_weights, {
        "settings": asdict(model) | asdict(schedule),
        "best_epoch": best.epoch,
        "epochs": epochs,
    }


def sigmoid(margins: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    """Compute the logistic function without allocating intermediate arrays."""
    probs = np.multiply(margins, 0.5, out=out)
    np.tanh(probs, out=probs)
    probs *= 0.5
    probs += 0.5
    return probs


def _run_epoch(
    model: Architecture,
    weights: np.ndarray,
    blocks: DataFrame,
    total_rows: int,
    epoch: int,
) -> np.ndarray:
    weights_bc = blocks.sparkSession.sparkContext.broadcast(weights)
    batch_size = int(
        np.clip(
            total_rows // blocks.rdd.getNumPartitions() // _STEPS,
            _LEAST_BATCH,
            _LARGEST_BATCH,
        )
    )
    learning_rate = model.rate / math.sqrt(epoch)
    dtype = weights.dtype

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Run Adam and yield a running average of the weights that favours later steps, which reduces noise."""
        params = weights_bc.value.copy()
        avg_params, first_moment, second_moment = (
            np.zeros_like(params) for _ in range(3)
        )
        step = num_rows = 0
        for labels, inputs in chain.from_iterable(map(_decode_blocks, batches)):
            order = np.random.default_rng(epoch).permutation(len(labels))
            for indices in np.array_split(order, math.ceil(len(labels) / batch_size)):
                step += 1
                gradient = model.gradient(
                    params,
                    labels[indices],
                    total_rows,
                    *(matrix[indices] for matrix in inputs),
                )
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += max(0.001, 1 / step) * (
                    gradient * gradient - second_moment
                )
                params -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
                avg_params += 3 / (step + 2) * (params - avg_params)
            num_rows += len(labels)
        starts = range(0, len(avg_params), _WEIGHTS_PER_SLICE)
        slices = [
            avg_params[start : start + _WEIGHTS_PER_SLICE].tobytes() for start in starts
        ]
        yield pa.record_batch(
            {"start": starts, "rows": [num_rows] * len(starts), "weights": slices}
        )

    def average_weights(slices: pa.Table) -> pa.Table:
        task_weights = np.array(
            [np.frombuffer(data, dtype) for data in slices["weights"].to_pylist()],
            np.float64,
        )
        mean = slices["rows"].to_numpy() @ task_weights / total_rows
        return pa.table(
            {"start": slices["start"][:1], "weights": [mean.astype(dtype).tobytes()]}
        )

    by_slice = blocks.mapInArrow(
        train_partition, "start long, rows long, weights binary"
    ).groupBy("start")
    averaged_slices = sorted(
        by_slice.applyInArrow(average_weights, "start long, weights binary").collect()
    )
    weights_bc.destroy()
    return np.concatenate([np.frombuffer(data, dtype) for _, data in averaged_slices])


def _evaluate_epoch(
    model: Architecture, weights: np.ndarray, eval_blocks: DataFrame, epoch: int
) -> EpochMetrics:
    weights_bc = eval_blocks.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for role in batch["role"].unique().to_pylist():
                blocks = _decode_blocks(batch.filter(pc.field("role") == role))
                scored = [
                    (labels, _predict_margins(model, weights_bc.value, inputs))
                    for labels, inputs in blocks
                ]
                labels, margins = map(np.concatenate, zip(*scored, strict=True))
                histogram = build_score_histogram(
                    labels, sigmoid(margins.astype(np.float64)), ranked=role == "valid"
                )
                yield histogram.append_column("role", pa.repeat(role, len(histogram)))

    metrics = compute_log_loss_and_auc(
        eval_blocks.mapInArrow(score, f"{SCORE_HISTOGRAM_SCHEMA}, role string"), "role"
    )
    weights_bc.destroy()
    return EpochMetrics(
        epoch, metrics.get("fit", (None,))[0], *metrics.get("valid", (None, None))
    )


def _predict_margins(
    model: Architecture, weights: np.ndarray, inputs: list[np.ndarray]
) -> np.ndarray:
    """Predict margins in mini-batches so that intermediate results stay in the CPU cache."""
    chunks = [
        np.split(matrix, range(_LARGEST_BATCH, len(matrix), _LARGEST_BATCH))
        for matrix in inputs
    ]
    return np.concatenate(
        [model.margins(weights, *batch) for batch in zip(*chunks, strict=True)]
    )


def _checkpoint_blocks(df: DataFrame) -> DataFrame:
    """Checkpoint each Arrow batch as one compressed ``block`` to avoid converting the rows in every epoch."""

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(
                sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
            ) as writer:
                writer.write_batch(batch)
            yield pa.record_batch({"block": [sink.getvalue().to_pybytes()]})

    return df.mapInArrow(serialize_batches, "block binary").checkpoint()


def _decode_blocks(
    blocks: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Yield the labels and input matrices of each block."""
    for block in blocks["block"]:
        labels, *arrays = (
            pa.ipc.open_stream(block.as_buffer()).read_next_batch().columns
        )
        yield labels.to_numpy(), [
            column.flatten().to_numpy().reshape(len(labels), -1) for column in arrays
        ]
