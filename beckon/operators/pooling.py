"""Pooling of item embeddings into a single vector."""

from collections.abc import Mapping, Sequence
from functools import cached_property
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, arrow_udf, broadcast, col, inline, lit

from beckon.functions.arrays import explode_items
from beckon.functions.fields import VECTOR_SIZE
from beckon.functions.vectors import array_from_template, normalise_vectors
from beckon.operators.joins import lookup_join, join_tables

# Corresponds to a broadcast size of about 130 MB.
MAX_BROADCAST_VECTORS = 250_000

# SQL templates that aggregate one vector dimension for each pooling mode.
_WEIGHTED_SUM = "sum(weight * get(embedding, {i}))"
_AGGREGATES = {
    "sum": _WEIGHTED_SUM,
    "direction": _WEIGHTED_SUM,
    "mean": f"try_divide({_WEIGHTED_SUM}, sum(weight))",
    "max": "max(get(embedding, {i}))",
}


class PoolingSpec(NamedTuple):
    """An array column of ids and how to pool their vectors. ``direction`` is the L2-normalised sum.

    Duplicate items count each time. Items without a vector are skipped, along with their entries in ``weights``.
    The result is null if no items remain, if the weights sum to 0, or if the norm is 0 in ``direction`` mode.
    """

    items: str | Column
    mode: Literal["mean", "sum", "max", "direction"] = "mean"
    weights: str | None = None


class VectorTable:
    """An embedding table keyed by ``id``. It is counted once, then broadcast if within the limit or joined otherwise."""

    def __init__(
        self, vectors_df: DataFrame, broadcast_threshold: int = MAX_BROADCAST_VECTORS
    ):
        self._vectors = vectors_df.select("id", "embedding")
        self.is_broadcast = 0 < vectors_df.count() <= broadcast_threshold

    def with_pooled(
        self, df: DataFrame, keys: Sequence[str], specs: Mapping[str, PoolingSpec]
    ) -> DataFrame:
        """Add one pooled column per spec to rows with unique ``keys``. A broadcast table needs no shuffle."""
        if self.is_broadcast:
            return df.withColumns(
                {name: self._from_matrix(spec) for name, spec in specs.items()}
            )
        pooled_dfs = [
            self.pool_groups(df, keys, name, spec) for name, spec in specs.items()
        ]
        return join_tables([df, *pooled_dfs], keys, "left").drop("total_weight")

    def pool_groups(
        self, df: DataFrame, keys: Sequence[str], output_col: str, spec: PoolingSpec
    ) -> DataFrame:
        """Pool item vectors across all rows of each key, omitting keys whose result is null.

        ``total_weight`` is the number of items used or the sum of their weights. Each dimension uses a
        built-in aggregate, so skewed keys benefit from partial aggregation before the shuffle.
        """
        if spec.weights:
            items_df = df.select(*keys, inline(arrays_zip(spec.items, spec.weights)))
        else:
            items_df = df.select(*keys, explode_items(spec.items), lit(1))
        items_df = items_df.toDF(*keys, "id", "weight")
        if self.is_broadcast:
            matched_df = items_df.join(broadcast(self._vectors), "id")
        else:
            weights_df = items_df.groupBy(*keys, "id").agg(
                F.sum("weight").alias("weight")
            )
            matched_df = lookup_join(weights_df, self._vectors, ["id"], "inner")
        pooled_df = (
            matched_df.groupBy(*keys)
            .agg(
                F.sum("weight").alias("total_weight"),
                array_from_template(_AGGREGATES[spec.mode]).alias(output_col),
            )
            .filter(col("total_weight") != 0)
        )
        return (
            normalise_vectors(pooled_df, output_col)
            if spec.mode == "direction"
            else pooled_df
        )

    @cached_property
    def _matrix(self) -> Broadcast:
        """A broadcast of the sorted ids and a matrix with their vectors as columns."""
        table = self._vectors.toArrow().sort_by("id")
        embeddings = (
            table["embedding"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, VECTOR_SIZE)
        )
        return self._vectors.sparkSession.sparkContext.broadcast(
            (table["id"].to_numpy(), embeddings.T.copy())
        )

    def _from_matrix(self, spec: PoolingSpec) -> Column:
        broadcast_matrix, mode = self._matrix, spec.mode

        @arrow_udf("array<double>")
        def pool_vectors(id_lists: pa.Array, *weight_lists: pa.Array) -> pa.Array:
            ids, matrix = broadcast_matrix.value
            item_ids = id_lists.flatten().to_numpy()
            id_indices = np.searchsorted(ids, item_ids).clip(max=len(ids) - 1)
            has_vector = ids[id_indices] == item_ids
            id_indices = id_indices[has_vector]
            row_indices = id_lists.value_parent_indices().to_numpy()[has_vector]
            weights = (
                weight_lists[0].flatten().to_numpy()[has_vector]
                if weight_lists
                else np.ones(len(id_indices))
            )

            result = np.zeros((len(id_lists), len(matrix)))
            nonempty_rows, starts = np.unique(row_indices, return_index=True)
            reducer = np.maximum if mode == "max" else np.add
            # Process one dimension at a time to keep memory usage proportional to the number of items.
            for dim, coordinates in enumerate(matrix):
                result[nonempty_rows, dim] = reducer.reduceat(
                    coordinates[id_indices] * weights, starts
                )

            total_weights = np.bincount(row_indices, weights, len(id_lists))
            divisors = {
                "mean": total_weights,
                "direction": np.linalg.norm(result, axis=1),
            }.get(mode, 1.0)
            is_null = (total_weights == 0) | (divisors == 0)
            result /= np.where(is_null, 1.0, divisors)[:, np.newaxis]
            offsets = np.arange(len(id_lists) + 1, dtype=np.int32) * len(matrix)
            return pa.ListArray.from_arrays(
                offsets, result.ravel(), mask=pa.array(is_null)
            )

        return (
            pool_vectors(spec.items, spec.weights)
            if spec.weights
            else pool_vectors(spec.items)
        )
