"""Weighted mode per group, with ties averaged."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    floor,
    inline,
    lit,
    max_by,
    struct,
    when,
)


def weighted_modes(
    df: DataFrame, keys: Sequence[str], specs: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """Compute weighted modes per key. ``specs`` maps each output column to an (integer value, weight) pair.

    The result is the mean of the values with the highest total weight, rounded down, or null if no weight is
    positive. Spark's built-in ``mode`` does not support weights and picks just one of the tied values.
    """
    entries = [
        struct(lit(index).alias("poll"), value.alias("choice"), weight.alias("votes"))
        for index, (value, weight) in enumerate(specs.values())
    ]
    unpivoted_df = df.select(*keys, inline(array(*entries))).filter(col("votes") > 0)
    weights_df = unpivoted_df.groupBy(*keys, "poll", "choice").agg(
        F.sum("votes").alias("votes")
    )
    # Each key now has only one row per spec and value, so both remaining aggregations can share one shuffle.
    tie_means_df = (
        weights_df.repartition(*keys)
        .groupBy(*keys, "poll", "votes")
        .agg(avg("choice").alias("mean"))
    )
    mode_cols = [
        floor(max_by("mean", when(col("poll") == index, col("votes"))))
        .cast("int")
        .alias(name)
        for index, name in enumerate(specs)
    ]
    return tie_means_df.groupBy(*keys).agg(*mode_cols)
