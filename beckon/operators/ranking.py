"""Distributed global ranks and cumulative sums.

An unpartitioned window would send every row through one task. These operators range-partition by the sort
order and then offset each partition by the total of the preceding ones. The offset table has one row per
task, so it is safe to broadcast.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from beckon.session import create_local_dataframe
from beckon.storage.scratch import pin


def with_row_number(
    df: DataFrame, block_keys: Mapping[str, Column], output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers, sorting by block key and preserving row order within each block.

    ``block_keys`` holds named expressions that identify a block of consecutive rows within one partition.
    """
    # The IDs depend on the partitioning, so materialize them before they are read twice.
    indexed = pin(
        df.withColumns({**block_keys, output_col: monotonically_increasing_id()})
    )
    block_stats = indexed.groupBy(*block_keys).agg(
        F.min(output_col).alias("_shift"), count("*").alias("_size")
    )
    offsets = []
    for *block_key, first_id, row_count in sorted(block_stats.collect()):
        offsets.append((*block_key, start - first_id))
        start += row_count
    offsets_df = create_local_dataframe(
        df.sparkSession, offsets, block_stats.drop("_size").schema
    )
    joined = indexed.join(broadcast(offsets_df), list(block_keys))
    return joined.select(
        *df.columns, (col(output_col) + col("_shift")).alias(output_col)
    )


def with_rank(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str, start: int = 0
) -> DataFrame:
    """Add each row's global rank according to ``order_by``, which must have no ties."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return with_row_number(
        sorted_df, {"_range": spark_partition_id()}, output_col, start
    )


def with_exclusive_cumsum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: str,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the sum of ``value_col`` over the group's preceding rows. ``order_by`` must be unique per group."""
    partitioned = pin(
        df.repartitionByRange(*group_cols, order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    # Wrap the keys in a struct to make the join null-safe.
    join_key = struct(*group_cols, "_range").alias("_block")

    def sum_preceding(partition_cols: Sequence[str], sort_col: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(sort_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum(value_col).over(window), lit(0))

    totals = partitioned.groupBy(*group_cols, "_range").agg(
        F.sum(value_col).alias(value_col)
    )
    offsets = totals.select(
        join_key, sum_preceding(group_cols, "_range").alias("_shift")
    )
    joined = partitioned.select("*", join_key).join(offsets, "_block")
    return joined.select(
        *df.columns,
        (col("_shift") + sum_preceding(["_block"], order_by)).alias(output_col)
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    n: int,
    output_col: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows for each key, with their 1-based row number.

    For ``n`` up to 1,000, Spark applies the limit in every task before the shuffle, so a hot key sends
    only ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(col(output_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the entire first row according to ``order_by``."""
    return top_n_per_key(df, keys, order_by, 1, "_position").drop("_position")
