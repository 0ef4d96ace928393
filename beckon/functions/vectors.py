"""Vector arithmetic on fixed-size arrays.

The expressions are unrolled element by element so that Spark can generate code for them. The lambdas of
``transform`` and ``aggregate`` are interpreted once per element, which is many times slower.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, sqrt

from beckon.functions.fields import VECTOR_SIZE


def array_from_template(template: str, size: int = VECTOR_SIZE) -> Column:
    """Build an array by substituting each index for ``{i}`` in a SQL expression template."""
    return expr(
        f"array({', '.join(template.format(i=index) for index in range(size))})"
    )


def dot(left: str, right: str, size: int = VECTOR_SIZE) -> Column:
    """Return the dot product, which is the cosine similarity for unit vectors; null if either is null."""

    def build_sum_expr(start: int, end: int) -> str:
        if end - start == 1:
            return f"get({left}, {start}) * get({right}, {start})"
        # Split in half to keep the expression tree shallow, since Spark's analyzer makes one pass per level.
        middle = (start + end) // 2
        return f"({build_sum_expr(start, middle)} + {build_sum_expr(middle, end)})"

    return expr(build_sum_expr(0, size))


def normalise_vectors(
    df: DataFrame, vector_col: str, size: int = VECTOR_SIZE
) -> DataFrame:
    """L2-normalise a vector column, dropping rows where it is null or all zeros."""
    # Emit the norm from a generator so that Spark cannot inline it into the filter and every element.
    with_norm = df.withColumn(
        "_length", explode(array(sqrt(dot(vector_col, vector_col, size))))
    )
    normalised = array_from_template(f"get({vector_col}, {{i}}) / _length", size)
    return (
        with_norm.filter(col("_length") > 0)
        .withColumn(vector_col, normalised)
        .drop("_length")
    )
