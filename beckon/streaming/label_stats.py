"""Sliding-window invitation acceptance statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from beckon.features.entities import explode_by_entity
from beckon.functions.stats import label_stats
from beckon.snapshots import INVITE_HISTORY_DAYS
from beckon.sources.exports import stream_export
from beckon.sources.typed import typed_invites
from beckon.storage.change_log import ChangeLog
from beckon.storage.store import Store, open_output_store
from beckon.streaming.runner import add_up, days_of, process_stream

_KEYS = ("entity", "id")
_COUNTS = ("inv_sum", "inv_count")


def stream_invite_label_stats(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain acceptance statistics per member and per question over a 23-day sliding window.

    Each micro-batch appends a delta to the stored counts: its own counts minus those of the days that expire from
    the window, tracked in a second table partitioned by day. No other data is read or written. An id is removed
    when its count reaches 0.
    """
    store = open_output_store(spark, output_dir).folder("live_acceptance")
    process_stream(
        typed_invites(stream_export(spark, input_dir, "invites", files_per_batch)),
        store,
        _process_batch,
    )
    counts_log = _window_counts_log(store)
    cutoff = lit(counts_log.facts.get("cutoff")).cast("int").alias("cutoff")
    return counts_log.read().select(
        *_KEYS, cutoff, *label_stats(col("inv_sum"), col("inv_count"), "inv")
    )


def _process_batch(invites: DataFrame, batch_id: int, store: Store) -> None:
    counts_log = _window_counts_log(store)
    batch_days = days_of(invites, "day")
    if counts_log.has_batch(batch_id) or not batch_days:
        return
    previous_cutoff = counts_log.facts.get("cutoff", max(batch_days))
    cutoff = max(*batch_days, previous_cutoff)
    batch_counts = (
        explode_by_entity(invites.filter(col("day") >= _window_days(cutoff).start))
        .groupBy(*_KEYS, "day")
        .agg(F.sum("label").alias("inv_sum"), count("*").alias("inv_count"))
    )
    store.replace_partitions(
        "daily",
        batch_counts.withColumn("batch", lit(batch_id).cast("bigint")),
        ["day", "batch"],
    )
    daily_counts = store.read("daily")
    expired = daily_counts.filter(
        col("day").isin(
            [
                day
                for day in _window_days(previous_cutoff)
                if day not in _window_days(cutoff)
            ]
        )
    )
    deltas = [
        daily_counts.filter(col("batch") == batch_id),
        expired.withColumns({name: -col(name) for name in _COUNTS}),
    ]
    counts_log.append(batch_id, _merge_counts(deltas), cutoff=cutoff)


def _window_counts_log(store: Store) -> ChangeLog:
    return ChangeLog(
        store.folder("counts"),
        "entity string, id string, inv_sum long, inv_count long",
        _merge_counts,
    )


def _merge_counts(parts: Sequence[DataFrame]) -> DataFrame:
    return add_up(parts, _KEYS, _COUNTS).filter(
        (col("inv_sum") != 0) | (col("inv_count") != 0)
    )


def _window_days(cutoff: int) -> range:
    return range(cutoff - INVITE_HISTORY_DAYS + 1, cutoff + 1)
