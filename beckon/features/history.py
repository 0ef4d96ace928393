"""Historical invitation acceptance and answer statistics for members and questions, as of a cutoff."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit

from beckon.features.entities import MEMBER_KEYS, PREFIXES, explode_by_entity
from beckon.functions.stats import describe, label_stats
from beckon.operators.joins import lookup_join
from beckon.snapshots import (
    ACTIVITY_HISTORY_DAYS,
    ANSWER_HISTORY_DAYS,
    INVITE_HISTORY_DAYS,
    TRAILING_DAYS,
    Snapshots,
    history_window,
)
from beckon.sources.schemas import ANSWER_METRICS

# Answers to questions at least this many days old do not reflect how quickly their authors respond.
STALE_QUESTION_DAYS = 100


def acceptance(name: str = "inv") -> list[Column]:
    """Return aggregate expressions for the mean, sum, sample standard deviation and count of the label."""
    return label_stats(F.sum("label"), count("label"), name)


def invite_label_stats(invites: DataFrame, key: str, snapshots: Snapshots) -> DataFrame:
    """Compute invitation acceptance statistics per snapshot and member (``uid``) or question (``qid``)."""
    history = history_window(invites, "day", snapshots, INVITE_HISTORY_DAYS)
    return history.groupBy("snapshot", key).agg(*acceptance(f"{PREFIXES[key]}_inv"))


def entity_label_stats(invites: DataFrame, snapshots: Snapshots) -> DataFrame:
    """Compute member and question acceptance statistics in one table, keyed by snapshot, ``entity`` and ``id``."""
    history = history_window(invites, "day", snapshots, INVITE_HISTORY_DAYS)
    return (
        explode_by_entity(history)
        .groupBy("snapshot", "entity", "id")
        .agg(*acceptance())
    )


def with_invite_history(
    targets: DataFrame, invites: DataFrame, snapshots: Snapshots
) -> DataFrame:
    """Join each target to the acceptance statistics of its snapshot. Targets without history get nulls."""
    for key in PREFIXES:
        targets = lookup_join(
            targets, invite_label_stats(invites, key, snapshots), ["snapshot", key]
        )
    return targets


def with_rolling_history(rows: DataFrame, invitations: DataFrame) -> DataFrame:
    """Add rolling acceptance statistics over the days preceding each row's day.

    ``invitations`` contains both the history and ``rows``; unlabelled invitations do not affect the statistics.
    It is pre-aggregated to one row per key and day, so hot keys do not skew the sliding window.
    """
    for key, prefix in PREFIXES.items():
        daily_counts = (
            invitations.filter(col("day").isNotNull())
            .groupBy(key, "day")
            .agg(F.sum("label").alias("accepted"), count("label").alias("invited"))
        )
        window = (
            Window.partitionBy(key)
            .orderBy("day")
            .rangeBetween(-INVITE_HISTORY_DAYS, -1)
        )
        rolling_counts = daily_counts.withColumns(
            {name: F.sum(name).over(window) for name in ("accepted", "invited")}
        )
        stats = label_stats(col("accepted"), col("invited"), f"{prefix}_inv")
        rows = lookup_join(
            rows,
            rolling_counts.filter(col("invited") > 0).select(key, "day", *stats),
            [key, "day"],
        )
    return rows


def answers_with_questions(
    answers: DataFrame, questions: DataFrame, how: str
) -> DataFrame:
    """Join answers to questions, adding ``topics`` and ``delay_days``, the days from question to answer."""
    joined = lookup_join(
        answers, questions.select("qid", "q_day", "topics"), ["qid"], how
    )
    return joined.withColumn("delay_days", col("a_day") - col("q_day")).drop("q_day")


def answer_history(
    answers: DataFrame, questions: DataFrame, snapshots: Snapshots, days: int
) -> DataFrame:
    """Return the answers to known questions within the ``days`` days ending at each cutoff."""
    return history_window(
        answers_with_questions(answers, questions, "inner"), "a_day", snapshots, days
    )


def answer_stats(
    answers: DataFrame, questions: DataFrame, key: str, snapshots: Snapshots
) -> DataFrame:
    """Compute the answer count and the sum, maximum and mean of every metric, per member or question."""
    history = answer_history(
        answers.filter(col(key).isNotNull()), questions, snapshots, ANSWER_HISTORY_DAYS
    )
    return history.groupBy("snapshot", key).agg(*_metric_stats(f"{PREFIXES[key]}_"))


def entity_answer_stats(
    answers: DataFrame,
    questions: DataFrame,
    snapshots: Snapshots,
    windows: tuple[int, ...] = TRAILING_DAYS,
) -> DataFrame:
    """Compute :func:`answer_stats` for both members and questions, with one row per length in ``windows``."""
    history = answer_history(answers, questions, snapshots, max(windows))
    windowed = history.withColumn("window_days", explode(lit(list(windows)))).filter(
        col("a_day") > col("cutoff") - col("window_days")
    )
    return (
        explode_by_entity(windowed)
        .groupBy("snapshot", "entity", "id", "window_days")
        .agg(*_metric_stats(""))
    )


def answer_delay_stats(
    answers: DataFrame, questions: DataFrame, snapshots: Snapshots
) -> DataFrame:
    """Compute each member's question-to-answer delay statistics in days, excluding stale questions."""
    history = answer_history(answers, questions, snapshots, ACTIVITY_HISTORY_DAYS)
    eligible_answers = history.filter(
        col("uid").isNotNull() & (col("delay_days") < STALE_QUESTION_DAYS)
    )
    return eligible_answers.groupBy(*MEMBER_KEYS).agg(
        *describe("delay_days", "u_delay", ("mean", "sum", "max", "min"))
    )


def _metric_stats(prefix: str) -> list[Column]:
    stats = [count("*").alias(f"{prefix}ans_count")]
    for metric in (*ANSWER_METRICS, "delay_days"):
        stats += describe(metric, prefix + metric, ("sum", "max", "mean"))
    return stats
