"""Daily totals per topic."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from beckon.features.topics import QUALITY_METRICS, answer_totals, topic_edges
from beckon.sources.exports import stream_export
from beckon.sources.tables import Tables
from beckon.sources.typed import typed_answers
from beckon.storage.store import Store, open_output_store
from beckon.streaming.runner import (
    commit_totals,
    days_of,
    process_stream,
    stored_or_empty,
)

_TOTALS_SCHEMA = "topic int, day int, answer_count bigint, likes bigint, bookmarks bigint, thanks bigint"


def stream_topic_activity(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain daily popularity and quality totals per topic, deduplicating redelivered answers.

    Duplicates can arrive arbitrarily late, so no watermark could safely evict ids from a state store. Seen ids
    are kept in a table partitioned by day instead. Duplicates share the same day, so each micro-batch reads only
    the partitions for the days it contains.
    """
    store = open_output_store(spark, output_dir).folder("live_topics")
    answer_stream = typed_answers(
        stream_export(spark, input_dir, "answers", files_per_batch)
    )
    answers = answer_stream.select(
        "aid", "qid", col("a_day").alias("day"), *QUALITY_METRICS
    )
    process_stream(answers, store, partial(_process_batch, input_dir))
    return stored_or_empty(store, "totals", _TOTALS_SCHEMA)


def _process_batch(
    input_dir: str, answers: DataFrame, batch_id: int, store: Store
) -> None:
    batch_days = days_of(answers, "day")
    seen_ids = stored_or_empty(store, "seen", "aid string, day int, batch bigint")
    previous_ids = seen_ids.filter(
        col("day").isin(batch_days) & (col("batch") < batch_id)
    )
    distinct_answers = answers.filter(col("day").isNotNull()).distinct()
    new_answers = store.write(
        "pending/fresh", distinct_answers.join(previous_ids, "aid", "left_anti")
    )

    totals = answer_totals(
        new_answers, topic_edges(Tables(store.spark, input_dir).questions), "day"
    )
    deltas = totals.select(
        "topic", "day", col("answers").alias("answer_count"), *QUALITY_METRICS
    )
    commit_totals(store, "totals", batch_id, deltas, ["topic", "day"], batch_days)
    new_ids = new_answers.select(
        "aid", "day", lit(batch_id).cast("bigint").alias("batch")
    )
    store.replace_partitions("seen", new_ids, ["day", "batch"])
