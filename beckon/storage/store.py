"""Job output storage: named Parquet tables that are visible only once fully written, and small reports."""

import json
import logging
import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from beckon.storage import files
from beckon.storage.scratch import make_unique_path, scratch_scope

log = logging.getLogger(__name__)

# Marks a folder as an output folder of this library.
_OWNER_MARKER = "_beckon"
# Records the settings used to produce a folder's contents.
_SETTINGS = "_settings"
# Completion marker, written after a table's data. It also stores the schema, which an empty table would lose.
_TABLE_MARKER = "_table"


class Store:
    """Reads and writes the tables and reports under ``root``.

    Tables are plain Parquet folders that any reader can open. Only one run at a time may write to a store.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._locks: dict[str, threading.Lock] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def folder(self, name: str, settings: dict | None = None) -> "Store":
        """Return a store rooted at the subfolder ``name``.

        ``settings`` describes how its contents are produced. Each setting is saved on first use. A different
        value in a later run raises ``ValueError``, to prevent reuse of incompatible results.
        """
        substore = Store(self.spark, self.path(name))
        if settings:
            saved = substore.read_json(_SETTINGS) or {}
            requested = json.loads(json.dumps(settings))
            if changed := {
                key: value
                for key, value in requested.items()
                if saved.get(key, value) != value
            }:
                previous = {key: saved[key] for key in changed}
                raise ValueError(
                    f"{substore.root} holds results for {previous}; use another folder for {changed}"
                )
            if requested.keys() - saved.keys():
                substore.write_json(_SETTINGS, saved | requested)
        return substore

    def has(self, name: str) -> bool:
        """Return whether the table was fully written. Partial output from an interrupted run is ignored."""
        return self._marker(name) is not None

    def version(self, name: str) -> int | None:
        """Return the version that a complete table was written with, if any."""
        return (self._marker(name) or {}).get("version")

    def read(self, name: str) -> DataFrame:
        marker = self._marker(name)
        if marker is None:
            raise FileNotFoundError(f"No complete table at {self.path(name)}")
        schema = StructType.fromJson(marker["schema"])
        df = self.spark.read.schema(schema).parquet(self.path(name))
        return df if df.columns == schema.names else df.select(*schema.names)

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        version: int | None = None,
    ) -> DataFrame:
        """Create or overwrite a table and return a DataFrame that reads from it."""
        if self.has(name):
            files.write_text(self.spark, self.path(f"{name}/{_TABLE_MARKER}.json"), "")
        self._save(name, df, partition_by, "static")
        self.write_json(
            f"{name}/{_TABLE_MARKER}",
            {"version": version, "schema": df.schema.jsonValue()},
        )
        return self.read(name)

    def stage(
        self,
        name: str,
        build_func: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Read a table, building it first if it is missing or incomplete. Concurrent threads build it only once.

        A new table is partitioned by the ``partition_by`` columns present in its schema. Scratch data created
        by ``build_func`` is deleted once the table is written.
        """
        with self._locks.setdefault(name, threading.Lock()):
            if self.has(name):
                log.debug("Reusing %s", self.path(name))
                return self.read(name)
            with scratch_scope(self.spark):
                df = build_func()
                return self.write(
                    name,
                    df,
                    [column for column in partition_by if column in df.columns],
                )

    def replace_partitions(
        self, name: str, df: DataFrame, partition_by: Sequence[str]
    ) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        if self.has(name):
            self._save(
                name, rebalance_by_partition(df, partition_by), partition_by, "dynamic"
            )
        else:
            self.write(name, rebalance_by_partition(df, partition_by), partition_by)

    def write_json(self, name: str, content: dict) -> None:
        files.write_text(
            self.spark, self.path(f"{name}.json"), json.dumps(content, indent=1)
        )

    def read_json(self, name: str) -> dict | None:
        """Read a JSON file, returning None if it is missing or truncated."""
        try:
            return json.loads(
                files.read_text(self.spark, self.path(f"{name}.json")) or ""
            )
        except json.JSONDecodeError:
            return None

    def _marker(self, name: str) -> dict | None:
        return self.read_json(f"{name}/{_TABLE_MARKER}")

    def _save(
        self, name: str, df: DataFrame, partition_by: Sequence[str], overwrite_mode: str
    ) -> None:
        writer = df.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.partitionBy(*partition_by).parquet(self.path(name))
        log.info("Wrote %s", self.path(name))


def open_output_store(spark: SparkSession, output_dir: str | None = None) -> Store:
    """Open a job's output store at ``output_dir``, defaulting to a new path in the shared folder.

    Jobs overwrite their own tables there. To avoid overwriting unrelated data, the folder must be new, empty
    or the output folder of an earlier job.
    """
    store = Store(spark, output_dir or make_unique_path(spark, "output"))
    if not files.exists(spark, store.path(_OWNER_MARKER)):
        if files.has_content(spark, store.root):
            raise FileExistsError(
                f"{store.root} holds other data; choose a new or empty output folder"
            )
        files.write_text(spark, store.path(_OWNER_MARKER), "")
    return store


def rebalance_by_partition(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns to avoid writing small files. Oversized partitions are split."""
    return df.hint("rebalance", *partition_by) if partition_by else df
