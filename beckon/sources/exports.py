"""Readers for the raw exports.

Each table is exported as ``<name>.parquet`` or as a headerless ``<name>.tsv``. A vector table may also be
``<name>.vec`` in the word2vec text format. An export can be a single file or a folder of files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, nullif, split
from pyspark.sql.types import StructType

from beckon.session import apply_tuning_defaults
from beckon.sources.schemas import RAW_SCHEMAS, VECTOR_TABLES
from beckon.sources.text import with_line_number
from beckon.storage import files


def read_export(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read a table's raw export with its fixed schema, in the first format found in ``input_dir``."""
    base_path = f"{input_dir}/{table_name}"
    if files.exists(spark, f"{base_path}.parquet"):
        return spark.read.schema(RAW_SCHEMAS[table_name]).parquet(
            f"{base_path}.parquet"
        )
    if files.exists(spark, f"{base_path}.tsv"):
        return read_text_export(spark, f"{base_path}.tsv", RAW_SCHEMAS[table_name])
    if table_name in VECTOR_TABLES and files.exists(spark, f"{base_path}.vec"):
        return read_word2vec(spark, f"{base_path}.vec")
    raise FileNotFoundError(f"{input_dir} has no export of {table_name}")


def find_export_paths(
    spark: SparkSession, input_dir: str, table_name: str
) -> list[str]:
    """Return the paths of the table's existing exports in ``input_dir``."""
    return [
        path
        for extension in ("parquet", "tsv", "vec")
        if files.exists(spark, path := f"{input_dir}/{table_name}.{extension}")
    ]


def read_text_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read headerless TSV files that use no quoting or escaping.

    Empty fields, missing fields and unparseable numbers become null. If the schema has ``line_no``, lines are
    numbered from 1 across all files in filename order. Blank lines are counted but produce no row.
    """
    lines_df = spark.read.text(path)
    if "line_no" in schema.names:
        lines_df = with_line_number(lines_df, "line_no")
    fields = [field for field in schema if field.name != "line_no"]
    parsed_cols = {
        field.name: nullif(get("fields", index), lit("")).try_cast(field.dataType)
        for index, field in enumerate(fields)
    }
    split_df = lines_df.filter(col("value") != "").withColumn(
        "fields", split("value", "\t")
    )
    return split_df.withColumns(parsed_cols).select(*schema.names)


def read_word2vec(spark: SparkSession, path: str) -> DataFrame:
    """Read word2vec text files, skipping blank lines and each file's header (vector count and dimension)."""
    lines_df = spark.read.text(path).filter(
        ~col("value").rlike(r"\A *([0-9]+ +[0-9]+ *)?\z")
    )
    parts = split("value", " ", 2)
    return lines_df.select(get(parts, 0).alias("id"), get(parts, 1).alias("embedding"))


def stream_export(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet export as a stream, including files that arrive later."""
    reader = apply_tuning_defaults(spark).readStream.schema(RAW_SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = f"{input_dir}/{table_name}.parquet"
    if not files.exists(spark, path):
        raise FileNotFoundError(f"{input_dir} has no Parquet export of {table_name}")
    # The file source requires a folder or a glob, so pass a single file as a glob that matches it.
    return reader.parquet(
        path
        if files.is_folder(spark, path)
        else f"{input_dir}/{{{table_name}}}.parquet"
    )
