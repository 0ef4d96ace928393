"""Label and frequency encoding for string and integer columns of any cardinality."""

import json
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    from_json,
    lit,
    map_from_entries,
    try_divide,
    try_element_at,
    when,
)

from beckon.functions.stats import total
from beckon.operators.columns import get_integer_columns, stack_columns
from beckon.operators.joins import lookup_join
from beckon.operators.ranking import with_rank
from beckon.session import create_local_dataframe
from beckon.storage.scratch import pin

# Mappings with up to this many values are broadcast. Larger ones remain distributed tables.
MAX_BROADCAST_VALUES = 20_000
# Up to this many values, a map literal is cheaper than any join.
_MAX_LITERAL_VALUES = 40

# Maps each value, cast to string, to its code or count: a dict, or a (value, number) DataFrame.
_Dictionary = dict[str, int] | DataFrame


class _ColumnSummary(NamedTuple):
    values: int = 0
    rare_rows: int = 0
    smallest_group: int | None = None
    largest_group: int | None = None


class CategoricalEncoder:
    """Computes value counts for several columns in one pass and uses them to encode any DataFrame.

    For pre-aggregated input, the column ``weight`` holds the number of records that each row represents.
    """

    def __init__(
        self,
        fit_on: DataFrame,
        columns: Sequence[str],
        weight: str | None = None,
        broadcast_values: int = MAX_BROADCAST_VALUES,
    ):
        self.columns = list(columns)
        self._spark = fit_on.sparkSession
        self._numeric = set(get_integer_columns(fit_on))
        unpivoted_df = fit_on.select(
            stack_columns(
                {name: col(name).cast("string") for name in columns}, "column", "value"
            ),
            (col(weight) if weight else lit(1)).alias("number"),
        )
        counts_df = pin(
            unpivoted_df.groupBy("column", "value").agg(F.sum("number").alias("number"))
        )
        self._summaries = dict.fromkeys(columns, _ColumnSummary()) | _summarise(
            counts_df
        )
        self._counts = counts_df.filter(col("value").isNotNull())
        self._small = {
            name: {} for name in columns if self.size(name) <= broadcast_values
        }
        for name, value, count in self._counts.filter(
            col("column").isin(*self._small)
        ).collect():
            self._small[name][value] = count

    def size(self, column: str) -> int:
        """Return the number of distinct non-null values."""
        return self._summaries[column].values

    def codebook(self, column: str) -> DataFrame:
        """Return each ``value`` of the column, as a string, with its ``code``."""
        return self._as_table(self._codes(column)).withColumnRenamed("number", "code")

    def with_codes(self, df: DataFrame, code_type: str = "int") -> DataFrame:
        """Add ``<column>_code``: the value's zero-based rank, sorting strings by code point and integers numerically.

        Null and unseen values have a null code.
        """
        return self._translate(
            df, {name: self._codes(name) for name in self.columns}, "code", code_type
        )

    def with_frequencies(
        self, df: DataFrame, with_counts: Sequence[str] = ()
    ) -> DataFrame:
        """Add ``<column>_rare`` and ``<column>_freq``.

        Each value seen at least twice forms its own group. All others, including null and unseen values,
        form the rare group. The frequency is the size of the value's group, min-max scaled to [0, 1].
        It is null for an empty group, or if all groups have the same size. Columns in ``with_counts``
        must already have their value counts in ``<column>_seen``, which avoids one join per column.
        """
        mappings = {
            name: self._seen(name) for name in self.columns if name not in with_counts
        }
        counted_df = self._translate(df, mappings, "seen", "bigint")
        encoded_cols = {}
        for name, summary in self._summaries.items():
            value_count = coalesce(f"{name}_seen", lit(0))
            sizes = [
                n
                for n in (
                    summary.rare_rows,
                    summary.smallest_group,
                    summary.largest_group,
                )
                if n
            ]
            min_size = min(sizes, default=0)
            max_size = max(sizes, default=0)
            group_size = when(value_count >= 2, value_count).otherwise(
                summary.rare_rows or None
            )
            encoded_cols[f"{name}_rare"] = value_count < 2
            encoded_cols[f"{name}_freq"] = try_divide(
                group_size - min_size, lit(max_size - min_size)
            )
        return counted_df.withColumns(encoded_cols).drop(
            *[f"{name}_seen" for name in self.columns]
        )

    def _seen(self, column: str) -> _Dictionary:
        if column in self._small:
            return self._small[column]
        return self._counts.filter(col("column") == column).select("value", "number")

    def _codes(self, column: str) -> _Dictionary:
        value_counts = self._seen(column)
        is_numeric = column in self._numeric
        if isinstance(value_counts, dict):
            return {
                value: code
                for code, value in enumerate(
                    sorted(value_counts, key=int if is_numeric else str)
                )
            }
        sort_key = col("value").cast("bigint" if is_numeric else "string")
        return with_rank(value_counts.select("value"), [sort_key], "number")

    def _as_table(self, mapping: _Dictionary) -> DataFrame:
        if isinstance(mapping, dict):
            return create_local_dataframe(
                self._spark, mapping.items(), "value string, number bigint"
            )
        return mapping

    def _translate(
        self,
        df: DataFrame,
        mappings: Mapping[str, _Dictionary],
        suffix: str,
        dtype: str,
    ) -> DataFrame:
        joined_df, encoded_cols = df, []
        for column, mapping in mappings.items():
            lookup_key = col(column).cast("string")
            name = f"{column}_{suffix}"
            is_small = isinstance(mapping, dict)
            if is_small and len(mapping) <= _MAX_LITERAL_VALUES:
                encoded_col = _literal_lookup(mapping, lookup_key)
            else:
                lookup_df = self._as_table(mapping).toDF(f"_{name}", name)
                keyed_df = joined_df.withColumn(f"_{name}", lookup_key)
                joined_df = lookup_join(
                    keyed_df,
                    broadcast(lookup_df) if is_small else lookup_df,
                    [f"_{name}"],
                )
                encoded_col = col(name)
            encoded_cols.append(encoded_col.cast(dtype).alias(name))
        return joined_df.select(*df.columns, *encoded_cols)


def label_encode(
    df: DataFrame,
    columns: Sequence[str],
    fit_on: DataFrame | None = None,
    code_type: str = "int",
) -> DataFrame:
    """Add ``<column>_code`` as in :meth:`CategoricalEncoder.with_codes`. ``fit_on`` defaults to ``df``."""
    return CategoricalEncoder(df if fit_on is None else fit_on, columns).with_codes(
        df, code_type
    )


def key_codes(table: DataFrame, key: str, start: int = 0) -> DataFrame:
    """Build a lookup table that maps each value of a unique key to its rank, ``<key>_code``."""
    return with_rank(table.select(key), [key], f"{key}_code", start)


def frequency_encode(
    df: DataFrame,
    columns: Sequence[str],
    fit_on: DataFrame | None = None,
    weight: str | None = None,
    with_counts: Sequence[str] = (),
) -> DataFrame:
    """Add ``<column>_freq`` for label-encoded columns, map their rare codes to 0 and increment the others by 1."""
    encoded_df = CategoricalEncoder(
        df if fit_on is None else fit_on, columns, weight
    ).with_frequencies(df, with_counts)
    remapped_cols = {
        name: when(col(f"{name}_rare"), 0).otherwise(col(name) + 1) for name in columns
    }
    return encoded_df.withColumns(remapped_cols).drop(
        *[f"{name}_rare" for name in columns]
    )


def _summarise(counts_df: DataFrame) -> dict[str, _ColumnSummary]:
    is_frequent = col("value").isNotNull() & (col("number") >= 2)
    group_size = when(is_frequent, col("number"))
    summary_df = counts_df.groupBy("column").agg(
        F.count("value"),
        total(when(~is_frequent, col("number"))),
        F.min(group_size),
        F.max(group_size),
    )
    return {name: _ColumnSummary(*stats) for name, *stats in summary_df.collect()}


def _literal_lookup(mapping: Mapping[str, int], lookup_key: Column) -> Column:
    # JSON sends all entries to the JVM in one call, and the optimizer constant-folds them into a literal.
    entries = json.dumps(
        [{"value": value, "number": number} for value, number in mapping.items()]
    )
    parsed = from_json(lit(entries), "array<struct<value: string, number: bigint>>")
    return try_element_at(map_from_entries(parsed), lookup_key)
