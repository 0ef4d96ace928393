"""Access to the typed tables in an input folder."""

from collections.abc import Iterable
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, format_string, lit, xxhash64

from beckon.operators.columns import get_integer_columns
from beckon.session import apply_tuning_defaults
from beckon.snapshots import TARGET_DAYS, Snapshots, select_targets
from beckon.sources.exports import find_export_paths, read_export
from beckon.sources.typed import DAY_COLUMNS, parse_table
from beckon.storage.store import Store

TYPED_FOLDER = "typed"


class Tables:
    """Input tables, loaded lazily on first access.

    ``input_dir`` contains either raw exports, which are parsed on read, or the output of
    ``preprocess_raw_files``, which is already typed and supports partition pruning by day.
    Every job starts here, so this class also calls :func:`~beckon.session.apply_tuning_defaults`.
    """

    def __init__(self, spark: SparkSession, input_dir: str):
        self.spark = apply_tuning_defaults(spark)
        self.folder = input_dir
        self._typed = Store(spark, input_dir).folder(TYPED_FOLDER)

    def table(self, name: str) -> DataFrame:
        if self.is_typed(name):
            return upcast_columns(self._typed.read(name))
        return parse_table(name, read_export(self.spark, self.folder, name))

    def is_typed(self, name: str) -> bool:
        return self._typed.has(name)

    def signatures(self, table_names: Iterable[str]) -> dict[str, str]:
        """Return a fingerprint of each existing table, based on its file paths, sizes and modification times."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        file_listings = {}
        for name in table_names:
            paths = (
                [self._typed.path(name)]
                if self.is_typed(name)
                else find_export_paths(self.spark, self.folder, name)
            )
            if paths:
                file_listings[f"{name} files"] = reader.load(paths).withColumn(
                    "table", lit(f"{name} files")
                )
        if not file_listings:
            return {}
        metadata_hash = bit_xor(xxhash64("path", "length", "modificationTime"))
        signature = format_string(
            "%d with %d bytes, %016x", count("*"), F.sum("length"), metadata_hash
        )
        signatures_df = (
            reduce(DataFrame.union, file_listings.values())
            .groupBy("table")
            .agg(signature)
        )
        return dict.fromkeys(file_listings, "none") | dict(signatures_df.collect())

    @cached_property
    def invites(self) -> DataFrame:
        return self.table("invites")

    @cached_property
    def invites_eval(self) -> DataFrame:
        return self.table("invites_eval")

    @cached_property
    def members(self) -> DataFrame:
        return self.table("members")

    @cached_property
    def questions(self) -> DataFrame:
        return self.table("questions")

    @cached_property
    def answers(self) -> DataFrame:
        return self.table("answers")

    @cached_property
    def topic_vectors(self) -> DataFrame:
        return self.table("topic_vectors")

    @cached_property
    def word_vectors(self) -> DataFrame:
        return self.table("word_vectors")

    @cached_property
    def invitations(self) -> DataFrame:
        """The union of both invitation logs, with ``split`` set to ``train`` (labelled) or ``eval`` (unlabelled)."""
        train_df = self.invites.select(lit("train").alias("split"), "*")
        return train_df.unionByName(
            self.invites_eval.select(lit("eval").alias("split"), "*")
        )

    def targets(self, snapshots: Snapshots) -> DataFrame:
        """Return the target invitations for each snapshot. The unlabelled log is loaded only if needed."""
        all_labelled = all(snapshot.labelled for snapshot in snapshots)
        return select_targets(
            self.invites, None if all_labelled else self.invites_eval, snapshots
        )


class PointInTimeTables(Tables):
    """Input tables as of the end of a past ``day``, with the following week's invitations as the scoring set."""

    def __init__(self, spark: SparkSession, input_dir: str, day: int):
        super().__init__(spark, input_dir)
        self.day = day

    def next_week(self) -> DataFrame:
        """Return the invitations to score, with their ground-truth labels."""
        return (
            super()
            .table("invites")
            .filter(col("day").between(self.day + 1, self.day + TARGET_DAYS))
        )

    def table(self, name: str) -> DataFrame:
        if name == "invites_eval":
            return self.next_week().withColumn("label", lit(None).cast("int"))
        df = super().table(name)
        return (
            df.filter(col(DAY_COLUMNS[name]) <= self.day)
            if name in ("invites", "answers")
            else df
        )


def upcast_columns(df: DataFrame) -> DataFrame:
    """Upcast integer columns from their narrow storage types to prevent arithmetic overflow."""
    target_types = {
        name: "bigint" if name == "line_no" else "int"
        for name in get_integer_columns(df)
    }
    return df.withColumns(
        {name: col(name).cast(data_type) for name, data_type in target_types.items()}
    )
