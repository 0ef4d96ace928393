"""TSV reader and writer that round-trip data losslessly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from beckon.operators.ranking import with_row_number

# Whitespace is preserved. Empty strings and values containing tabs, quotes or line breaks are quoted.
_TSV_OPTIONS = {
    "sep": "\t",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Null is written as an empty field. The reader distinguishes it from a quoted empty string only if nullValue
# is set to something else, so use a sentinel that starts with a Unicode noncharacter.
_NULL_SENTINEL = chr(0xFFFF) + "null"


def write_tsv(df: DataFrame, path: str, header: bool) -> None:
    """Write one TSV file per partition. Sort order is preserved across the files in filename order."""
    df.write.mode("overwrite").options(**_TSV_OPTIONS).csv(path, header=header)


def read_tsv(
    spark: SparkSession, path: str, schema: StructType | str, header: bool
) -> DataFrame:
    """Read TSV files written by :func:`write_tsv`."""
    reader = spark.read.schema(schema).options(**_TSV_OPTIONS)
    return reader.csv(path, header=header, multiLine=True, nullValue=_NULL_SENTINEL)


def with_line_number(lines_df: DataFrame, output_col: str) -> DataFrame:
    """Add a 1-based line number to a file scan, across all files in filename order and without a shuffle."""
    file_split_cols = {
        "_file": col("_metadata.file_path"),
        "_offset": col("_metadata.file_block_start"),
    }
    return with_row_number(lines_df, file_split_cols, output_col, start=1)
