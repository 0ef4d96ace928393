"""Intermediate results in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from beckon.storage import files

# Scratch folders created in the innermost active scope.
_SCOPED_FOLDERS: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be left unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="beckon-"))
    return sc.getCheckpointDir()


def enable_checkpoints(spark: SparkSession) -> None:
    """Enable checkpointing to the shared folder, so MLlib's iterative estimators can truncate their lineage."""
    checkpoint_dir = get_shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)


def make_unique_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/beckon-{purpose}-{uuid.uuid4().hex}"


def make_scratch_folder(spark: SparkSession, purpose: str = "scratch") -> str:
    """Create a folder that is deleted when the enclosing ``scratch_scope`` exits, or else on application exit."""
    path = make_unique_path(spark, purpose)
    files.make_temporary_folder(spark, path)
    if (scoped_folders := _SCOPED_FOLDERS.get()) is not None:
        scoped_folders.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created inside the block on exit. They must not be read afterwards."""
    scoped_folders: list[str] = []
    token = _SCOPED_FOLDERS.set(scoped_folders)
    try:
        yield
    finally:
        _SCOPED_FOLDERS.reset(token)
        for path in scoped_folders:
            files.remove_temporary_folder(spark, path)


def pin(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in a scratch folder and return a DataFrame that reads from it.

    The data survives executor loss. Unlike a native checkpoint, Parquet also gives the optimizer accurate
    size statistics and allows column pruning downstream.
    """
    return checkpoint_result(rows.sparkSession, lambda: rows)


def checkpoint_result(
    spark: SparkSession, build_func: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_func`` in a scratch folder and delete its intermediate scratch data."""
    path = make_scratch_folder(spark)
    with scratch_scope(spark):
        df = build_func()
        df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
