"""Split rows into contiguous, size-balanced shards using a global prefix sum. No Python runs on the executors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    spark_partition_id,
    struct,
)

from beckon.session import create_local_dataframe
from beckon.storage.scratch import pin

PLACEMENT_COLUMNS = ("shard", "slot", "byte_offset")


def stored_size(text: str | Column) -> Column:
    """Return the UTF-8 byte length of ``text`` plus one separator byte. Null and empty texts have size 1."""
    return coalesce(octet_length(text), lit(0)).cast("long") + 1


def assign_shards(
    df: DataFrame, num_shards: int, size: Column, order_by: Sequence[str]
) -> DataFrame:
    """Add each row's zero-based ``shard``, plus its consecutive ``slot`` and ``byte_offset`` within that shard.

    Rows are ordered by ``order_by`` and their cumulative size is split into equal ranges. Each row is assigned to
    the shard containing its midpoint, so shard sizes deviate from the mean by at most the largest row's size.
    Only keys and sizes are sorted. Each range partition computes a local prefix sum, offset by the totals of the
    preceding partitions.

    Null keys sort first, and null or negative sizes count as 0. Rows that tie on ``order_by``, such as duplicates,
    get consecutive positions and may straddle a shard boundary. Some shards stay empty if rows are too few or too
    large. Input columns named like the three output columns are replaced; all others are preserved. Empty input
    produces empty output.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    staged = pin(
        df.select(
            struct("*").alias("values"),
            struct(*order_by).alias("key"),
            greatest(size.cast("long"), lit(0)).alias("size"),
            monotonically_increasing_id().alias("row"),
        )
    )
    partitioned = staged.drop("values").repartitionByRange("key", "row")
    partitioned = pin(partitioned.withColumn("part", spark_partition_id()))
    offsets, total_bytes = _partition_offsets(partitioned)

    running_window = (
        Window.partitionBy("part")
        .orderBy("key", "row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    indexed = partitioned.join(broadcast(offsets), "part").withColumns(
        {
            "start": col("bytes_before")
            + F.sum("size").over(running_window)
            - col("size"),
            "place": col("rows_before") + row_number().over(running_window),
        }
    )
    midpoint_shard = expr(
        f"CAST(2 * start + size AS DECIMAL(20, 0)) * {num_shards} div {2 * max(total_bytes, 1)}"
    )
    shard = least(midpoint_shard, lit(num_shards - 1)).cast("int")
    sharded = pin(indexed.select("row", "start", "place", shard.alias("shard")))
    shard_starts = sharded.groupBy("shard").agg(
        F.min("place").alias("first_place"), F.min("start").alias("first_byte")
    )
    placements = sharded.join(broadcast(shard_starts), "shard").withColumns(
        {
            "slot": col("place") - col("first_place"),
            "byte_offset": col("start") - col("first_byte"),
        }
    )
    input_cols = [
        col("values")[name].alias(name)
        for name in df.columns
        if name.lower() not in PLACEMENT_COLUMNS
    ]
    return staged.join(placements, "row").select(*input_cols, *PLACEMENT_COLUMNS)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by shard.

    Large shards are written by multiple tasks. Reading a shard's files in name order yields its rows in slot order.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _partition_offsets(partitioned: DataFrame) -> tuple[DataFrame, int]:
    """Return each partition's byte and row offsets, and the total bytes. Collects only one row per partition."""
    offsets, total_bytes, total_rows = [], 0, 0
    for partition_id, size, count in sorted(
        partitioned.groupBy("part").agg(F.sum("size"), F.count("*")).collect()
    ):
        offsets.append((partition_id, total_bytes, total_rows))
        total_bytes += size
        total_rows += count
    return (
        create_local_dataframe(
            partitioned.sparkSession,
            offsets,
            "part int, bytes_before long, rows_before long",
        ),
        total_bytes,
    )
