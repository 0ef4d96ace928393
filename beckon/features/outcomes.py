"""Derive whether each invitation was answered within the reply window, which its label is meant to record."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, last, struct, when

from beckon.functions.scalars import to_epoch_hours
from beckon.operators.joins import lookup_join

REPLY_WINDOW_HOURS = 7 * 24


def deduplicate_answers(answers: DataFrame) -> DataFrame:
    """Keep the smallest ``aid`` per member, question and answer time, dropping rows with a null member or day."""
    valid_answers = answers.filter(col("uid").isNotNull() & col("a_day").isNotNull())
    return valid_answers.groupBy("uid", "qid", "a_day", "a_hour").agg(
        F.min("aid").alias("aid")
    )


def with_outcomes(invites: DataFrame, answers: DataFrame) -> DataFrame:
    """Add ``answered``, plus the ``aid`` and ``lag_hours`` of the first answer within ``REPLY_WINDOW_HOURS``.

    This is a forward as-of join. Both sides are unioned, reduced to one row per pair and hour, and scanned in
    reverse time order, so the work per pair is bounded by the hours in the log rather than by its row count.
    """
    join_keys = ["uid", "qid", "_instant"]
    invite_events = invites.withColumn("_instant", to_epoch_hours("day", "hour"))
    answer_events = answers.select(
        "uid", "qid", to_epoch_hours("a_day", "a_hour").alias("_instant"), "aid"
    )
    events = (
        answer_events.unionByName(
            invite_events.select(*join_keys), allowMissingColumns=True
        )
        .dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(F.min("aid").alias("aid"))
    )
    desc_window = Window.partitionBy("uid", "qid").orderBy(desc("_instant"))
    answer = when(col("aid").isNotNull(), struct("aid", "_instant"))
    next_answers = events.select(
        *join_keys, last(answer, ignorenulls=True).over(desc_window).alias("next")
    )
    lag = col("next._instant") - col("_instant")
    matches = next_answers.filter(lag <= REPLY_WINDOW_HOURS).select(
        *join_keys, "next.aid", lag.alias("lag_hours")
    )
    joined = lookup_join(invite_events, matches, join_keys)
    return joined.select(
        *invites.columns, col("aid").isNotNull().alias("answered"), "aid", "lag_hours"
    )
