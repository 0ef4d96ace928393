"""Features for member reply behaviour and question reply counts.

An answer matches an invitation with the same member and question. The invitation must fall within the
snapshot's activity window and the answer must be on or before the cutoff. Every match is counted, so repeated
invitations and duplicate answer rows carry more weight, except in distinct answer counts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    nullif,
    struct,
    try_divide,
    when,
)

from beckon.features.entities import MEMBER_KEYS, QUESTION_KEYS
from beckon.functions.scalars import weekday
from beckon.operators.joins import lookup_join
from beckon.operators.modes import weighted_modes
from beckon.snapshots import ACTIVITY_HISTORY_DAYS, TRAILING_DAYS, Snapshot, Snapshots

NO_VALUE = -1

# Maps each column suffix to the length in days of its invitation window, which ends at the cutoff.
_WINDOWS = {"": ACTIVITY_HISTORY_DAYS} | {
    f"_last{days}": days for days in TRAILING_DAYS
}


def invited_answers(
    answers: DataFrame, invites: DataFrame, snapshots: Snapshots
) -> DataFrame:
    """Return one row per snapshot and distinct answer that matches an invitation.

    Both sides are pre-aggregated to avoid a many-to-many join on pairs with many invitations and many answers.
    Each row holds the answer's occurrence count (``copies``), the number of ``invitations`` in each window,
    and the sum, minimum and maximum of the invitation days and hours.
    """
    day = col("day")
    join_keys = ["uid", "qid"]
    cutoffs = [snapshot.cutoff for snapshot in snapshots]
    invite_history = invites.filter(
        day.between(min(cutoffs) + 1 - ACTIVITY_HISTORY_DAYS, max(cutoffs))
    )
    answer_history = answers.filter(col("a_day") <= max(cutoffs))
    # Most pairs have no answer. Shuffle once for all snapshots, then drop those pairs without another shuffle.
    invite_stats = invite_history.groupBy(*join_keys).agg(
        array(*map(_invitation_stats, snapshots)).alias("snapshots")
    )
    answered_pairs = invite_stats.join(
        answer_history.select(*join_keys).distinct(), join_keys
    )
    pair_stats = answered_pairs.select(*join_keys, inline("snapshots")).filter(
        col("invitations") > 0
    )
    distinct_answers = answer_history.groupBy(
        "aid", "uid", "qid", "a_day", "a_hour"
    ).agg(F.count("*").alias("copies"))
    return lookup_join(distinct_answers, pair_stats, join_keys, "inner").filter(
        col("a_day") <= col("cutoff")
    )


def question_replies(matched_answers: DataFrame) -> DataFrame:
    """Count each question's distinct matched answers and compute their share in each trailing window."""
    return matched_answers.groupBy(*QUESTION_KEYS).agg(
        *[_count_replies(suffix).alias(f"q_replies{suffix}") for suffix in _WINDOWS],
        *[
            (_count_replies(suffix) / _count_replies("")).alias(
                f"q_reply_share{suffix}"
            )
            for suffix in _WINDOWS
            if suffix
        ],
        F.max("a_day").alias("q_last_answer_day"),
    )


def last_replies(matched_answers: DataFrame) -> DataFrame:
    """Return the latest day on which each member answered a question they were invited to."""
    return matched_answers.groupBy(*MEMBER_KEYS).agg(
        F.max("a_day").alias("u_last_answer_day")
    )


def recency() -> Column:
    """Return the number of days from the member's last reply to the invitation."""
    return col("day") - col("u_last_answer_day")


def member_habits(matched_answers: DataFrame) -> DataFrame:
    """Compute each member's reply counts, response lags and typical reply times; empty windows get ``NO_VALUE``.

    The hour lag is the hour-of-day difference plus 24, not the elapsed time.
    """
    match_counts = {
        suffix: col("copies") * col(f"invitations{suffix}") for suffix in _WINDOWS
    }
    mean_hours = [
        try_divide(F.sum(count * col("a_hour")), F.sum(count)).alias(
            f"u_mean_hour{suffix}"
        )
        for suffix, count in match_counts.items()
    ]
    stats = matched_answers.groupBy(*MEMBER_KEYS).agg(
        *[
            nullif(_count_replies(suffix), lit(0)).alias(f"u_replies{suffix}")
            for suffix in _WINDOWS
        ],
        *_lag_stats("hour", col("a_hour") + 24),
        *_lag_stats("day", col("a_day")),
        *mean_hours,
        F.max("a_day").alias("u_last_answer_day"),
    )
    mode_specs = {
        f"u_modal_hour{suffix}": (col("a_hour"), count)
        for suffix, count in match_counts.items()
    }
    mode_specs["u_modal_weekday"] = (weekday("a_day"), match_counts[""])
    habits = stats.join(
        weighted_modes(matched_answers, MEMBER_KEYS, mode_specs), list(MEMBER_KEYS)
    )
    return habits.select(*stats.columns[:-1], *mode_specs, "u_last_answer_day").fillna(
        NO_VALUE
    )


def _invitation_stats(snapshot: Snapshot) -> Column:
    """Return a struct that aggregates a pair's invitations over the windows of one snapshot."""

    def in_window(days: int) -> Column:
        return col("day").between(snapshot.cutoff + 1 - days, snapshot.cutoff)

    counts = [
        count_if(in_window(days)).alias(f"invitations{suffix}")
        for suffix, days in _WINDOWS.items()
    ]
    time_stats = [
        agg_func(when(in_window(ACTIVITY_HISTORY_DAYS), col(unit))).alias(
            f"{unit}_{name}"
        )
        for unit in ("day", "hour")
        for name, agg_func in {"sum": F.sum, "max": F.max, "min": F.min}.items()
    ]
    return struct(
        lit(snapshot.name).alias("snapshot"),
        lit(snapshot.cutoff).alias("cutoff"),
        *counts,
        *time_stats,
    )


def _count_replies(suffix: str) -> Column:
    return count_if(col(f"invitations{suffix}") > 0)


def _lag_stats(unit: str, answer_time: Column) -> list[Column]:
    """Return aggregates of ``answer_time`` minus the invitation day or hour, over all matches."""
    total_lag = F.sum(
        col("copies") * (col("invitations") * answer_time - col(f"{unit}_sum"))
    )
    return [
        (total_lag / F.sum(col("copies") * col("invitations"))).alias(
            f"u_{unit}_lag_mean"
        ),
        total_lag.alias(f"u_{unit}_lag_sum"),
        F.max(answer_time - col(f"{unit}_min")).alias(f"u_{unit}_lag_max"),
        F.min(answer_time - col(f"{unit}_max")).alias(f"u_{unit}_lag_min"),
    ]
