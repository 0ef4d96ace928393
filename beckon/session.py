"""SparkSession setup for the CLI, and general session utilities."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

# Performance settings that never affect results. They can be set at runtime.
TUNING_CONF = {
    # Rows that share a hot key compress well, so the size of a skewed partition is underestimated.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Use a shuffled hash join when all partitions of a feature table are small, to avoid sorting the log.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "32m",
    # Wide aggregates generate methods that are too long for the JVM to compile. This makes Spark split them.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# Settings that only take effect at application startup.
STARTUP_CONF = {
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "2",
    # Recording the Python call site of every expression dominates planning time for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Estimators use the serializer to reread checkpointed rows and to shuffle their statistics.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}

# Additional startup settings for local mode, where training runs thousands of short jobs in a single JVM.
LOCAL_STARTUP_CONF = {
    # Every job allocates a full block for each broadcast, regardless of its size.
    "spark.broadcast.blockSize": "512k",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
}

MAX_CONCURRENT_JOBS = 8


def build_session(
    app_name: str = "beckon",
    master: str | None = None,
    extra_conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended config. If ``master`` is omitted, spark-submit sets it."""
    local_conf = (
        LOCAL_STARTUP_CONF if master and master.partition("[")[0] == "local" else {}
    )
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_CONF, **local_conf, **(extra_conf or {})}
    )
    return apply_tuning_defaults(
        (builder.master(master) if master else builder).getOrCreate()
    )


def apply_tuning_defaults(spark: SparkSession) -> SparkSession:
    """Apply each ``TUNING_CONF`` setting that the cluster or the caller has not already set."""
    for key, value in TUNING_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to the items concurrently, so one job's straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Wrap each call separately: a single wrapper would share its Spark local properties across threads.
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *funcs: Callable[[], Any]) -> list:
    """Run zero-argument callables concurrently and return their results in order."""
    return map_concurrently(spark, lambda func: func(), funcs)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, which has a known size and needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
