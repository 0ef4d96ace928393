"""Helpers for selecting, reshaping and downcasting columns."""

from collections.abc import Iterable, Mapping, Sequence
from fnmatch import fnmatchcase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}


class IntegerRange(NamedTuple):
    """The minimum and maximum of an integer column, and the narrowest type to store it in."""

    column: str
    low: int | None
    high: int | None
    stored_type: str


def filter_column_names(columns: Iterable[str], patterns: Sequence[str]) -> list[str]:
    """Return the distinct names that match any of the glob patterns, preserving order."""
    return [
        name
        for name in dict.fromkeys(columns)
        if any(fnmatchcase(name, p) for p in patterns)
    ]


def exclude_column_names(columns: Iterable[str], patterns: Sequence[str]) -> list[str]:
    """Return the distinct names that match none of the glob patterns, preserving order."""
    return [
        name
        for name in dict.fromkeys(columns)
        if not any(fnmatchcase(name, p) for p in patterns)
    ]


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select columns by name. On a wide table this makes far fewer calls into the JVM than ``select``."""
    return df.selectExpr(*[f"`{name}`" for name in names])


def stack_columns(
    columns: Mapping[str, Column], name_col: str, value_col: str
) -> Column:
    """Unpivot into one (``name_col``, ``value_col``) row per entry, to aggregate many columns in one shuffle."""
    entries = [
        struct(lit(key).alias(name_col), column.alias(value_col))
        for key, column in columns.items()
    ]
    return inline(array(*entries))


def find_constant_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the columns with exactly one distinct non-null value. All-null columns are excluded."""
    is_constant = df.agg(
        *[(F.min(name) == F.max(name)).alias(name) for name in columns]
    ).first()
    return [name for name in columns if is_constant[name]]


def get_integer_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype in _INTEGER_BITS]


def compute_integer_ranges(df: DataFrame) -> list[IntegerRange]:
    """Compute the range and narrowest storage type of every integer column in one pass.

    A type is chosen only if the values lie strictly within its bounds. A column that has no non-null values,
    or fits no narrower type, keeps its current type.
    """
    names = get_integer_columns(df)
    dtypes = dict(df.dtypes)
    bounds = (
        df.agg(*[array(F.min(name), F.max(name)) for name in names]).first()
        if names
        else []
    )
    return [
        IntegerRange(name, low, high, _narrowest_integer_type(low, high, dtypes[name]))
        for name, (low, high) in zip(names, bounds, strict=True)
    ]


def downcast_columns(
    df: DataFrame, ranges: Sequence[IntegerRange], single_precision: bool = False
) -> DataFrame:
    """Cast integer columns to their narrowest types, and optionally doubles to floats. For storage only."""
    dtypes = {entry.column: entry.stored_type for entry in ranges}
    if single_precision:
        dtypes |= {name: "float" for name, dtype in df.dtypes if dtype == "double"}
    return df.withColumns(
        {name: col(name).cast(dtype) for name, dtype in dtypes.items()}
    )


def _narrowest_integer_type(
    low: int | None, high: int | None, current_type: str
) -> str:
    for dtype, bits in _INTEGER_BITS.items():
        limit = 2 ** (bits - 1)
        if (
            low is not None
            and bits < _INTEGER_BITS[current_type]
            and -limit < low
            and high < limit - 1
        ):
            return dtype
    return current_type
