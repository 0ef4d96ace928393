"""Scalers for numeric columns. Range scalers treat null as 0 and have separate fit and transform steps."""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    log10,
    percentile_approx,
    posexplode,
    when,
)

from beckon.operators.ranking import with_exclusive_cumsum

PERCENTILE = 0.9


class ScalingRange(NamedTuple):
    """The values that a scaler maps to 0 and to 1."""

    low: float = 0.0
    high: float = 0.0


def compute_minmax_ranges(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, ScalingRange]:
    """Return each column's range from its minimum to its maximum."""
    return _compute_ranges(df, {name: F.max(_null_to_zero(name)) for name in columns})


def estimate_percentile_ranges(
    df: DataFrame, columns: Sequence[str], quantile: float = PERCENTILE
) -> dict[str, ScalingRange]:
    """Return each column's range from its minimum to an approximate percentile.

    Uses a single pass, with a rank error of at most 0.01% of the row count.
    """
    return _compute_ranges(
        df,
        {
            name: percentile_approx(_null_to_zero(name), quantile, 10_000)
            for name in columns
        },
    )


def compute_percentile_ranges(
    df: DataFrame,
    columns: Sequence[str],
    quantile: float = PERCENTILE,
    widen_flat: bool = False,
) -> dict[str, ScalingRange]:
    """Return each column's range from its minimum to its exact, linearly interpolated percentile.

    Spark's ``percentile`` holds all distinct values in one task. Here they are counted and ranked across
    the cluster, and only the minimum, the maximum and the two values around the percentile are collected.
    With ``widen_flat``, a sparse column whose percentile equals its minimum uses its maximum instead.
    """
    position = Fraction(str(quantile)) * (df.count() - 1)
    # Group by column index, which is cheaper to hash and compare than the column name.
    unpivoted = df.select(
        posexplode(array(*map(_null_to_zero, columns))).alias("column", "value")
    )
    counts = unpivoted.groupBy("column", "value").count()
    ranked = with_exclusive_cumsum(counts, ["column"], "value", "count", "first")

    def value_at_rank(rank: int) -> Column:
        return F.max(when(col("first") <= rank, col("value")))

    bounds = [
        F.min("value"),
        value_at_rank(int(position)),
        value_at_rank(int(position) + 1),
        F.max("value"),
    ]
    ranges = dict.fromkeys(columns, ScalingRange())
    for column_index, low, below, above, max_value in (
        ranked.groupBy("column").agg(*bounds).collect()
    ):
        high = below + (above - below) * float(position % 1)
        ranges[columns[column_index]] = ScalingRange(
            low, max_value if widen_flat and high == low else high
        )
    return ranges


def with_scaled_columns(
    df: DataFrame, ranges: Mapping[str, ScalingRange], if_flat: float | None = None
) -> DataFrame:
    """Add ``<column>_scaled`` without clipping. A zero-width range yields ``if_flat`` for every row."""

    def scale_column(name: str, low: float, high: float) -> Column:
        return (
            lit(if_flat).cast("double")
            if high == low
            else (_null_to_zero(name) - low) / (high - low)
        )

    return df.withColumns(
        {
            f"{name}_scaled": scale_column(name, *bounds)
            for name, bounds in ranges.items()
        }
    )


def with_log_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_log``, the base-10 logarithm, which is null unless the value is positive."""
    return df.withColumns(
        {f"{name}_log": when(col(name) > 0, log10(name)) for name in columns}
    )


def _null_to_zero(column: str) -> Column:
    return coalesce(col(column).cast("double"), lit(0.0))


def _compute_ranges(
    df: DataFrame, upper_bounds: Mapping[str, Column]
) -> dict[str, ScalingRange]:
    row = df.agg(
        *[
            array(F.min(_null_to_zero(name)), high)
            for name, high in upper_bounds.items()
        ]
    ).first()
    return {
        name: ScalingRange(low or 0.0, high or 0.0)
        for name, (low, high) in zip(upper_bounds, row, strict=True)
    }
