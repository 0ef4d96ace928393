"""Session setup and memory management for corpus operators that run Python on the executors."""

import ctypes
import sys

import pyarrow as pa
from pyspark.sql import SparkSession

from beckon.session import apply_tuning_defaults
from beckon.storage.library import ship_library

# Text lengths vary too much for a row limit to bound Python worker memory.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3 << 20


def configure_session(spark: SparkSession) -> SparkSession:
    """Set a byte limit for Arrow batches, unless already configured, and make the library importable on executors."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    ship_library(spark)
    return apply_tuning_defaults(spark)


def release_memory() -> None:
    """Return freed memory to the OS. Workers are reused across stages, and allocators would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)
