"""Invitation outcomes computed from the invitation and answer streams."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from beckon.features.outcomes import (
    REPLY_WINDOW_HOURS,
    deduplicate_answers,
    with_outcomes,
)
from beckon.operators.joins import semi_join
from beckon.sources.exports import stream_export
from beckon.sources.typed import typed_answers, typed_invites
from beckon.storage.change_log import ChangeLog
from beckon.storage.scratch import pin, scratch_scope
from beckon.storage.store import Store, rebalance_by_partition, open_output_store
from beckon.streaming.runner import days_of, process_stream

_INVITATION_COLUMNS = ("line_no", "qid", "uid", "day", "hour")
_OUTCOMES_SCHEMA = "line_no bigint, qid string, uid string, day int, hour int, answered boolean, aid string, lag_hours int"
_PAIR_KEYS = ("uid", "qid")
_DAY_OFFSETS = range(REPLY_WINDOW_HOURS // 24 + 1)


def stream_invite_outcomes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a table of each invitation's first answer within seven days, regardless of arrival order.

    A stream-stream join cannot update rows it has already emitted, so outcomes and answers are stored in tables
    partitioned by day. Each micro-batch computes outcomes for its own invitations and for stored invitations
    whose (uid, qid) key has a new answer, then appends only the new or changed outcomes.
    """
    store = open_output_store(spark, output_dir).folder("live_outcomes")
    invites = typed_invites(stream_export(spark, input_dir, "invites", files_per_batch))
    answers = typed_answers(stream_export(spark, input_dir, "answers", files_per_batch))
    events = invites.select(*_INVITATION_COLUMNS).unionByName(
        answers.select("aid", *_PAIR_KEYS, "a_day", "a_hour"), allowMissingColumns=True
    )
    process_stream(events, store, _process_batch)
    return _outcomes_log(store).read().drop("day", "hour")


def _process_batch(events: DataFrame, batch_id: int, store: Store) -> None:
    outcomes_log = _outcomes_log(store)
    if outcomes_log.has_batch(batch_id):
        return
    new_invites = events.filter(col("day").isNotNull()).select(*_INVITATION_COLUMNS)
    new_answers = deduplicate_answers(events).withColumn(
        "batch", lit(batch_id).cast("bigint")
    )
    store.replace_partitions("answers", new_answers, ["a_day", "batch"])
    answers = store.read("answers")

    affected_days = {
        day - offset for day in days_of(events, "a_day") for offset in _DAY_OFFSETS
    }
    answer_days = {
        day + offset
        for day in affected_days | days_of(new_invites, "day")
        for offset in _DAY_OFFSETS
    }
    with scratch_scope(store.spark):
        stored_outcomes = outcomes_log.read().filter(col("day").isin(affected_days))
        affected_outcomes = pin(
            semi_join(
                stored_outcomes, answers.filter(col("batch") == batch_id), _PAIR_KEYS
            )
        )
        pending_invites = affected_outcomes.select(*_INVITATION_COLUMNS).unionByName(
            new_invites
        )
        candidate_answers = semi_join(
            answers.filter(col("a_day").isin(answer_days)), pending_invites, _PAIR_KEYS
        )
        outcomes_log.append(
            batch_id,
            rebalance_by_partition(
                with_outcomes(pending_invites, candidate_answers).exceptAll(
                    affected_outcomes
                ),
                ["day"],
            ),
        )


def _outcomes_log(store: Store) -> ChangeLog:
    return ChangeLog(
        store.folder("outcomes"), _OUTCOMES_SCHEMA, _get_latest_records, ["day"]
    )


def _get_latest_records(parts: Sequence[DataFrame]) -> DataFrame:
    """Return the latest record for each invitation, given ``parts`` ordered from oldest to newest."""

    def upsert(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return updates.unionByName(
            existing.join(updates, ["line_no", "day"], "left_anti")
        )

    return reduce(upsert, parts)
