"""Summary statistics over grouped rows or array elements."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    avg,
    coalesce,
    lit,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

_AGGREGATES = {
    "sum": F.sum,
    "mean": avg,
    "max": F.max,
    "min": F.min,
    "std": stddev_samp,
}


def describe(
    column: str, prefix: str, statistics: Sequence[str] = tuple(_AGGREGATES)
) -> list[Column]:
    """Return aggregates of ``column`` named ``<prefix>_<statistic>``. ``std`` is the sample standard deviation."""
    return [
        _AGGREGATES[statistic](column).alias(f"{prefix}_{statistic}")
        for statistic in statistics
    ]


def total(column: str | Column) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(column), lit(0))


def label_stats(positive_count: Column, count: Column, prefix: str) -> list[Column]:
    """Return the mean, sum, sample standard deviation and count of a 0/1 label, named ``<prefix>_<statistic>``.

    All four are derived from two counts. Counts can be added and subtracted exactly, which lets batch, rolling
    and streaming jobs share this definition.
    """
    mean = try_divide(positive_count, count)
    variance = try_divide(mean * (count - positive_count), count - 1)
    return [
        mean.alias(f"{prefix}_mean"),
        positive_count.alias(f"{prefix}_sum"),
        sqrt(variance).alias(f"{prefix}_std"),
        count.alias(f"{prefix}_count"),
    ]


def array_stats(column: str, prefix: str) -> dict[str, Column]:
    """Return the min, max, mean and population standard deviation of an array; all 0 if it is empty or null."""
    size = F.size(column)

    def compute_stddev(mean: Column) -> Column:
        sum_of_squares = aggregate(
            column, lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean)
        )
        return sqrt(sum_of_squares / size)

    def add(acc: Column, x: Column) -> Column:
        return acc + x

    statistics = {
        "min": array_min(column),
        "max": array_max(column),
        "mean": aggregate(column, lit(0.0), add) / size,
        "std": aggregate(column, lit(0.0), add, lambda acc: compute_stddev(acc / size)),
    }
    return {
        f"{prefix}_{key}": when(size > 0, value).otherwise(0.0)
        for key, value in statistics.items()
    }
