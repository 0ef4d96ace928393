"""Column expressions for arrays of ids."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_position,
    array_repeat,
    coalesce,
    concat,
    element_at,
    explode,
    lit,
    transform,
)


def coalesce_empty(items: str | Column) -> Column:
    """Replace null with an empty array, for example after a left join."""
    return coalesce(items, array())


def explode_items(items: str | Column) -> Column:
    """Explode an array into one row per item.

    For a bare column, Spark infers a non-empty filter and pushes it down to the raw text, which parses every
    array twice. Wrapping the column in another expression prevents this.
    """
    return explode(concat(items))


def intersect_items(left: str, right: str) -> Column:
    """Return the distinct items present in both arrays, or an empty array if either is null."""
    return coalesce_empty(array_intersect(left, right))


def lookup_values(
    lookup_keys: Column, keys: str | Column, values: str | Column
) -> Column:
    """For each lookup key, return the element of ``values`` at the key's first position in ``keys``."""
    return transform(
        lookup_keys,
        lambda key: element_at(values, array_position(keys, key).cast("int")),
    )


def pad_or_truncate(items: str, length: int) -> Column:
    """Truncate an array or right-pad it with zeros to exactly ``length`` elements."""
    return F.slice(
        concat(coalesce_empty(items), array_repeat(lit(0), length)), 1, length
    )
