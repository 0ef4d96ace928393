"""Data quality checks that fail a job before invalid data propagates downstream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit


class DataCheckError(RuntimeError):
    """Raised when a table violates a constraint that downstream steps rely on."""


def require_empty(violations_df: DataFrame, rule: str) -> None:
    """Raise ``DataCheckError`` with a few sample rows if ``violations_df`` is not empty."""
    examples = violations_df.take(3)
    if examples:
        raise DataCheckError(
            f"{rule}, but found for example {[row.asDict() for row in examples]}"
        )


def require_same_counts(
    before_df: DataFrame, after_df: DataFrame, group_col: str
) -> None:
    """Raise ``DataCheckError`` if the row count changed for any value of ``group_col``."""
    signed_df = before_df.select(group_col, lit(-1).alias("change")).unionByName(
        after_df.select(group_col, lit(1).alias("change"))
    )
    changes_df = signed_df.groupBy(group_col).agg(F.sum("change").alias("change"))
    require_empty(
        changes_df.filter(col("change") != 0),
        f"Each {group_col} must keep its row count",
    )
