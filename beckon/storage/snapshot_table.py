"""Incremental materialization of feature tables, with one partition per snapshot."""

from collections.abc import Callable, Collection
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from beckon.session import map_concurrently
from beckon.snapshots import Snapshot, Snapshots
from beckon.storage.store import Store


def materialize_snapshots(
    store: Store,
    table_name: str,
    build_func: Callable[[Snapshots], DataFrame],
    snapshots: Snapshots,
    rebuild: Collection[Snapshot] = (),
) -> DataFrame:
    """Return the given snapshots of a stored table, reusing existing partitions where possible.

    A snapshot is built if it is missing, incomplete, stored with a different cutoff or listed in ``rebuild``.
    Each has its own partition and completion marker, so building one never affects the others.
    """

    def get_or_build_partition(snapshot: Snapshot) -> DataFrame:
        partition = f"{table_name}/snapshot={snapshot.name}"
        if snapshot in rebuild or store.version(partition) != snapshot.cutoff:
            store.write(
                partition,
                build_func([snapshot]).drop("snapshot"),
                version=snapshot.cutoff,
            )
        return store.read(partition).select(lit(snapshot.name).alias("snapshot"), "*")

    return reduce(
        DataFrame.unionByName,
        map_concurrently(store.spark, get_or_build_partition, snapshots),
    )
