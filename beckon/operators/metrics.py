"""Binary classification metrics that evaluate a score against the 0/1 column ``label``."""

from collections.abc import Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    log,
    size,
    try_divide,
    when,
)

from beckon.operators.ranking import with_exclusive_cumsum

# The true label's probability is clipped to this minimum, so that log-loss stays finite when it is 0.
_MIN_PROBABILITY = 1e-15
_PROBABILITY_BUCKETS = 4096

SCORE_HISTOGRAM_SCHEMA = "range int, loss double, probability array<double>, positives array<int>, negatives array<int>"


def area_under_roc(
    scored_df: DataFrame, score_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and the exact ``auc`` of each group, without binning.

    AUC is the fraction of positive-negative pairs in which the positive scores higher, with ties counting half.
    The pairs are never materialized: each distinct score only needs the number of negatives below it. Rows
    with a null score are excluded, and a group that lacks either class has a null AUC.
    """
    counts_df = (
        scored_df.filter(col(score_col).isNotNull())
        .groupBy(*group_cols, score_col)
        .agg(*label_counts())
    )
    return auc_from_counts(counts_df, score_col, group_cols)


def label_counts() -> list[Column]:
    """Return aggregate expressions that count ``positives`` and ``negatives``."""
    return [
        count_if(col("label") == 1).alias("positives"),
        count_if(col("label") == 0).alias("negatives"),
    ]


def auc_from_counts(
    counts_df: DataFrame, score_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Compute :func:`area_under_roc` from the :func:`label_counts` per group and distinct score."""
    cumulative_df = with_exclusive_cumsum(
        counts_df, group_cols, score_col, "negatives", "below"
    )
    u_statistic = F.sum(col("positives") * (col("below") + col("negatives") / 2))
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    return cumulative_df.groupBy(*group_cols).agg(
        positives.alias("positives"),
        negatives.alias("negatives"),
        try_divide(u_statistic, positives.cast("double") * negatives).alias("auc"),
    )


def build_score_histogram(
    labels: np.ndarray, probabilities: np.ndarray, ranked: bool = True
) -> pa.RecordBatch:
    """Build a ``SCORE_HISTOGRAM_SCHEMA`` batch with each bucket's total loss and label counts per distinct score.

    If ``ranked`` is false, all scores are treated as tied, which produces one compact row with the total loss.
    """
    losses = -np.log(
        np.maximum(
            np.where(labels == 1, probabilities, 1 - probabilities), _MIN_PROBABILITY
        )
    )
    scores, indices = np.unique(
        probabilities if ranked else np.zeros_like(probabilities), return_inverse=True
    )
    buckets, starts = np.unique(
        (scores * _PROBABILITY_BUCKETS).astype(np.int32), return_index=True
    )
    counts = [
        np.bincount(indices[labels == label], minlength=len(scores)).astype(np.int32)
        for label in (1, 0)
    ]
    list_arrays = [
        pa.ListArray.from_arrays(np.append(starts, len(scores)), values)
        for values in (scores, *counts)
    ]
    loss = np.add.reduceat(np.bincount(indices, losses), starts)
    return pa.record_batch(
        [buckets, loss, *list_arrays],
        ["range", "loss", "probability", "positives", "negatives"],
    )


def compute_log_loss_and_auc(
    histogram_df: DataFrame, group_col: str
) -> dict[str, tuple[float, float | None]]:
    """Compute log-loss and exact AUC per group from ``SCORE_HISTOGRAM_SCHEMA`` rows, with a single shuffle.

    Probabilities have known bounds, so they are ranked within fixed buckets. The bucket totals are combined
    on the driver, so ``group_col`` must have low cardinality.
    """
    entries = inline(arrays_zip("probability", "positives", "negatives"))
    entry_loss = (col("loss") / size("probability")).alias("loss")
    exploded_df = (
        histogram_df.withColumn("loss", entry_loss)
        .repartition(group_col, "range")
        .select(group_col, "range", "loss", entries)
    )
    sums = [F.sum(name).alias(name) for name in ("positives", "negatives", "loss")]
    counts_df = exploded_df.groupBy(group_col, "range", "probability").agg(*sums)
    negatives_below = (
        F.sum("negatives").over(
            Window.partitionBy(group_col, "range").orderBy("probability")
        )
        - col("negatives") / 2
    )
    by_bucket = counts_df.withColumn(
        "wins", col("positives") * negatives_below
    ).groupBy(group_col, "range")
    bucket_totals = sorted(
        by_bucket.sum("positives", "negatives", "wins", "loss").collect()
    )
    metrics = {}
    for group, buckets in groupby(bucket_totals, lambda row: row[0]):
        positives = negatives = u_statistic = loss = 0
        for (
            *_,
            bucket_positives,
            bucket_negatives,
            bucket_u_statistic,
            bucket_loss,
        ) in buckets:
            u_statistic += bucket_u_statistic + bucket_positives * negatives
            positives = positives + bucket_positives
            negatives = negatives + bucket_negatives
            loss = loss + bucket_loss
        auc = u_statistic / positives / negatives if positives and negatives else None
        metrics[group] = (loss / (positives + negatives), auc)
    return metrics


def log_loss(probability_col: str) -> Column:
    """Return an aggregate expression for the mean negative natural log of the true label's probability."""
    return avg(_log_loss(probability_col))


def error_metrics(probability_col: str, declined_share: float = 1.0) -> list[Column]:
    """Return aggregate expressions for row count, log-loss, MSE, MAE and accuracy at a 0.5 threshold.

    If declined invitations were downsampled to the fraction ``declined_share``, they are weighted by its inverse.
    """
    error = col(probability_col) - col("label")
    is_correct = ((col(probability_col) > 0.5) == (col("label") == 1)).cast("int")
    weight = when(col("label") == 1, 1.0).otherwise(1 / declined_share)
    values = {
        "log_loss": _log_loss(probability_col),
        "mse": error * error,
        "mae": F.abs(error),
        "accuracy": is_correct,
    }
    means = [
        (F.sum(weight * value) / F.sum(weight)).alias(name)
        for name, value in values.items()
    ]
    return [count("*").alias("row_count"), *means]


def build_evaluation_report(
    scored_df: DataFrame, group_col: str, declined_share: float = 1.0
) -> dict:
    """Compute error metrics and AUC of ``probability`` by a low-cardinality ``group_col``, such as fold or role."""
    eval_df = scored_df.filter(
        col("label").isNotNull() & col("probability").isNotNull()
    )
    errors_df = eval_df.groupBy(group_col).agg(
        *error_metrics("probability", declined_share)
    )
    report_df = errors_df.join(
        area_under_roc(eval_df, "probability", [group_col]), group_col
    )
    return {
        row[group_col]: {
            name: value for name, value in row.asDict().items() if name != group_col
        }
        for row in sorted(report_df.collect())
    }


def _log_loss(probability_col: str) -> Column:
    true_label_probability = when(col("label") == 1, col(probability_col)).otherwise(
        1 - col(probability_col)
    )
    return -log(greatest(true_label_probability, lit(_MIN_PROBABILITY)))
