"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from beckon.llm.arrays import splitmix64
from beckon.llm.runtime import configure_session
from beckon.operators.joins import lookup_join
from beckon.storage.scratch import pin, checkpoint_result

EDGES_PER_TASK = 500_000
_LABEL_SCHEMA = "node long, component long"


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` connected to another node with its ``component``, identified by a representative node.

    ``edges`` has two long columns. Each iteration range-partitions the edges into about ``links_per_task`` per task,
    merges the nodes connected within each partition, and relabels the edges with the merged nodes. The edges of
    a high-degree node are spread over many partitions. Each iteration removes a constant fraction of the nodes in
    expectation, even on long chains.
    """
    spark = configure_session(edges.sparkSession)
    return checkpoint_result(
        spark, lambda: _contract_graph(edges.toDF("node", "other"), links_per_task, 0)
    )


def with_component_id(
    nodes: DataFrame, edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Add the ``component`` of each ``node``, and that component's minimum ``first_id`` as ``component_id``."""
    components = connected_components(edges, links_per_task)
    connected_nodes = nodes.select("node", "first_id").join(components, "node")
    min_ids = connected_nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return nodes.join(
        lookup_join(components, min_ids, ["component"]), "node", "left"
    ).withColumns(
        {
            "component": coalesce("component", "node"),
            "component_id": coalesce("component_id", "first_id"),
        }
    )


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of ``left[i]`` and ``right[i]`` in place. ``roots`` maps each index to its set's minimum."""
    while True:
        left, right = roots[left], roots[right]
        roots_differ = left != right
        if not roots_differ.any():
            return
        left = left[roots_differ]
        right = right[roots_differ]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _contract_graph(edges: DataFrame, links_per_task: int, iteration: int) -> DataFrame:
    canonical_edges = edges.select(
        least("node", "other").alias("node"), greatest("node", "other").alias("other")
    )
    edges = pin(canonical_edges.filter(col("node") != col("other")).distinct())
    edge_count = edges.count()
    symmetric_edges = edges.union(edges.select("other", "node"))
    label_fn = partial(_label_local_components, seed=iteration)
    if edge_count <= links_per_task:
        return symmetric_edges.coalesce(1).mapInArrow(label_fn, _LABEL_SCHEMA)

    partitioned = symmetric_edges.repartitionByRange(
        math.ceil(edge_count / links_per_task), "node", "other"
    )
    labels = pin(
        partitioned.mapInArrow(label_fn, _LABEL_SCHEMA)
        .groupBy("node")
        .agg(F.min("component").alias("merged"))
    )
    relabelled = lookup_join(
        lookup_join(edges, labels, ["node"]),
        labels.toDF("other", "other_merged"),
        ["other"],
    )
    components = pin(
        _contract_graph(
            relabelled.select("merged", "other_merged").toDF("node", "other"),
            links_per_task,
            iteration + 1,
        )
    )
    resolved = lookup_join(labels, components.toDF("merged", "component"), ["merged"])
    return resolved.select("node", coalesce("component", "merged").alias("component"))


def _label_local_components(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Label each source node with the minimum-hash node of its connected component within this partition."""
    batch_list = list(batches)
    if not batch_list:
        return
    edges = pa.Table.from_batches(batch_list)
    endpoints = np.concatenate([edges["node"].to_numpy(), edges["other"].to_numpy()])
    _, first_indices, inverse = np.unique(
        splitmix64(endpoints, seed), return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    roots = np.arange(len(first_indices))
    left, right = np.split(inverse, 2)
    union_sets(roots, left, right)
    source_indices = np.unique(left)
    yield pa.record_batch(
        {"node": nodes[source_indices], "component": nodes[roots[source_indices]]}
    )
