"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from beckon.operators.columns import select_columns


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join the non-key columns of ``lookup_df`` to ``df``, whose keys may be skewed or null. ``how`` is the join type.

    Spark broadcasts ``lookup_df`` if its measured size is small. Otherwise adaptive query execution (AQE) splits
    skewed partitions across tasks, but only if both sides come directly from a shuffle and nothing relies on
    the output partitioning. A plain join breaks those conditions in the two cases that matter most here:
    ``lookup_df`` is aggregated by the join keys, or a downstream step uses the same keys.
    The join therefore also compares a hash of the keys, seeded per lookup table. This leaves the result
    unchanged and gives the join its own partitioning, which AQE is always free to split.
    """
    value_cols = [name for name in lookup_df.columns if name not in keys]
    key_hash = xxhash64(
        lit(",".join(value_cols)), *[col(key).cast("string") for key in keys]
    )
    joined_df = df.withColumn("_route", key_hash).join(
        lookup_df.withColumn("_route", key_hash), ["_route", *keys], how
    )
    return select_columns(joined_df, [*df.columns, *value_cols])


def join_tables(
    tables: Sequence[DataFrame], keys: Sequence[str], how: str = "full"
) -> DataFrame:
    """Join tables that have one row per key, each on the subset of ``keys`` that it contains.

    Tables with fewer keys are joined first, so that the intermediate result is shuffled once per set of keys.
    """

    def get_join_keys(table: DataFrame) -> list[str]:
        return [key for key in keys if key in table.columns]

    base_df, *other_tables = tables
    sorted_tables = sorted(other_tables, key=lambda table: len(get_join_keys(table)))
    joined_df = reduce(
        lambda acc, table: acc.join(table, get_join_keys(table), how),
        sorted_tables,
        base_df,
    )
    if all(
        before is after
        for before, after in zip(other_tables, sorted_tables, strict=True)
    ):
        return joined_df
    return select_columns(
        joined_df, dict.fromkeys(name for table in tables for name in table.columns)
    )


def lookup_join_all(
    df: DataFrame, tables_by_keys: Mapping[tuple[str, ...], Sequence[DataFrame]]
) -> DataFrame:
    """Join ``df`` to multiple lookup tables that have one row per key.

    Tables for the same keys are joined first, so ``df`` is shuffled once per set of keys instead of once per table.
    """
    result_df = df
    for keys, tables in tables_by_keys.items():
        can_join_directly = len(tables) == 1 and set(keys) <= set(tables[0].columns)
        lookup_df = (
            tables[0]
            if can_join_directly
            else join_tables([df.select(*keys).distinct(), *tables], keys, "left")
        )
        result_df = lookup_join(result_df, lookup_df, keys)
    return result_df


def semi_join(df: DataFrame, filter_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the rows whose keys occur in ``filter_df``. Keys may be skewed on either side."""
    return lookup_join(df, filter_df.select(*keys).distinct(), keys, "inner")


def with_group_stats(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    over: DataFrame | None = None,
) -> DataFrame:
    """Add group-level aggregates to every row; they are null where a key is null.

    Aggregating and joining back avoids a window, which would move each whole group into one task. If ``over``
    is given, it is aggregated instead, which avoids computing ``df`` twice.
    """
    return lookup_join(
        df, (df if over is None else over).groupBy(*keys).agg(*aggregates), keys
    )
