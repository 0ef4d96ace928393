"""Column profiling: distinct counts and null counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from beckon.functions.stats import total
from beckon.operators.columns import stack_columns
from beckon.session import create_local_dataframe

# 2^14 registers give a relative standard error of about 0.8%.
_SKETCH_BITS = 14


def cardinality(rows: DataFrame) -> DataFrame:
    """Return one row per column with exact ``distinct_values`` and ``null_rows``, using a single scan."""
    # Adding 0.0 normalize -0.0 to 0.0; the two are equal but cast to different strings.
    string_columns = {
        name: (col(name) + 0.0 if dtype in ("float", "double") else col(name)).cast(
            "string"
        )
        for name, dtype in rows.dtypes
    }
    counts = (
        rows.select(stack_columns(string_columns, "column_name", "value"))
        .groupBy("column_name", "value")
        .count()
    )
    # Add a zero null count for every column so that it is still reported when the table is empty.
    schema = "column_name string, value string, count bigint"
    zero_counts = create_local_dataframe(
        rows.sparkSession, [(name, None, 0) for name in rows.columns], schema
    )
    null_count = total(when(col("value").isNull(), col("count")))
    by_column = counts.unionByName(zero_counts).groupBy("column_name")
    return by_column.agg(
        count("value").alias("distinct_values"), null_count.alias("null_rows")
    )


def estimated_cardinality(rows: DataFrame) -> DataFrame:
    """Return one row per column with a ``distinct_estimate`` and the exact ``null_rows``.

    Shuffles HyperLogLog sketches instead of the column values.
    """
    profiles = []
    for name in rows.columns:
        # Hash the values first, since HLL sketches ignore empty strings and reject most types.
        sketch = hll_sketch_agg(
            when(col(name).isNotNull(), xxhash64(name)), _SKETCH_BITS
        )
        profiles.append(
            struct(
                lit(name).alias("column_name"),
                hll_sketch_estimate(sketch).alias("distinct_estimate"),
                count_if(col(name).isNull()).alias("null_rows"),
            )
        )
    return rows.agg(array(*profiles).alias("profiles")).select(inline("profiles"))
