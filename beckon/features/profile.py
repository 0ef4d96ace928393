"""Profile features that require no history: member attributes, question attributes and their topic overlap."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    get,
    lit,
    size,
)

from beckon.functions.arrays import intersect_items, lookup_values
from beckon.functions.scalars import weekday
from beckon.functions.stats import array_stats
from beckon.operators.encoding import label_encode
from beckon.operators.joins import lookup_join
from beckon.sources.schemas import CATEGORIES

CATEGORY_CODES = tuple(f"{name}_code" for name in CATEGORIES)
MEMBER_COUNTS = ("followed_count", "interest_count")
INTEREST_STATS = ("interest_min", "interest_max", "interest_mean", "interest_std")
MEMBER_FEATURES = (
    *CATEGORY_CODES,
    "score",
    *MEMBER_COUNTS,
    "top_interest_code",
    *INTEREST_STATS,
)
MEMBER_TOPICS = ("followed", "interest_topics", "interest_weights")

# Maps each question count feature to the array column whose length it holds.
QUESTION_COUNTS = {
    "title_char_count": "title_chars",
    "title_word_count": "title_words",
    "desc_char_count": "desc_chars",
    "desc_word_count": "desc_words",
    "topic_count": "topics",
}
QUESTION_FEATURES = (*QUESTION_COUNTS, "q_hour")

OVERLAP_COUNTS = ("followed_overlap", "interest_overlap")
PAIR_FEATURES = (
    *OVERLAP_COUNTS,
    "overlap_min",
    "overlap_max",
    "overlap_mean",
    "overlap_std",
)

PROFILE_FEATURES = ("hour", *MEMBER_FEATURES, *QUESTION_FEATURES, *PAIR_FEATURES)


def with_interest_features(members: DataFrame) -> DataFrame:
    """Add topic counts, interest weight statistics and ``top_interest``.

    ``top_interest`` is the highest-weighted topic (the first listed on ties), or -1 if there are no interests.
    """
    max_weight_pos = array_position(
        "interest_weights", array_max("interest_weights")
    ).cast("int")
    return members.withColumns(
        {
            "followed_count": size("followed"),
            "interest_count": size("interest_topics"),
            "top_interest": coalesce(
                get("interest_topics", max_weight_pos - 1), lit(-1)
            ),
            **array_stats("interest_weights", "interest"),
        }
    )


def member_profiles(members: DataFrame) -> DataFrame:
    """Return member features, label-encoded over all members, plus the topic lists used by pair features."""
    encoded = label_encode(
        with_interest_features(members), [*CATEGORIES, "top_interest"]
    )
    return encoded.select("uid", *MEMBER_FEATURES, "top_interest", *MEMBER_TOPICS)


def member_counts(members: DataFrame) -> DataFrame:
    """Return unencoded categories, score and topic counts, plus the topic lists used by pair features."""
    return with_interest_features(members).select(
        "uid", *CATEGORIES, "score", *MEMBER_COUNTS, *MEMBER_TOPICS
    )


def question_profiles(questions: DataFrame) -> DataFrame:
    """Return each question's length features and creation time, plus the topic list used by pair features."""
    counts = [
        size(array_col).alias(name) for name, array_col in QUESTION_COUNTS.items()
    ]
    return questions.select("qid", *counts, "q_day", "q_hour", "topics")


def with_member_and_question(
    df: DataFrame, members: DataFrame, questions: DataFrame
) -> DataFrame:
    """Left-join each invitation to its question and member, leaving nulls where there is no match."""
    # Join questions first so that the long member topic lists are never shuffled with the invitation rows.
    return lookup_join(lookup_join(df, questions, ["qid"]), members, ["uid"])


def with_topic_overlap(df: DataFrame) -> DataFrame:
    """Add topic overlap features to a DataFrame that has the question's ``topics`` and the member's topic lists."""
    shared_topics = col("_shared")
    with_weights = df.withColumn(
        "_shared", intersect_items("interest_topics", "topics")
    ).withColumn(
        "_weights", lookup_values(shared_topics, "interest_topics", "interest_weights")
    )
    return with_weights.withColumns(
        {
            "followed_overlap": size(intersect_items("followed", "topics")),
            "interest_overlap": size(shared_topics),
            **array_stats("_weights", "overlap"),
        }
    ).drop("_shared", "_weights")


def with_profile_features(
    df: DataFrame, members: DataFrame, questions: DataFrame
) -> DataFrame:
    """Add ``PROFILE_FEATURES`` to batch or streaming invitations, given the member and question profiles.

    Pair features are computed row by row after both profiles are joined. This is cheaper than
    shuffling the invitations a third time to join a pair-level table.
    """
    enriched = with_topic_overlap(with_member_and_question(df, members, questions))
    return enriched.select(*dict.fromkeys([*df.columns, *PROFILE_FEATURES]))


def question_age() -> dict[str, Column]:
    """Return the days from question to invitation, and their hour-of-day difference shifted into 0..46."""
    return {
        "gap_days": col("day") - col("q_day"),
        "gap_hours": col("hour") - col("q_hour") + 23,
    }


def weekdays() -> dict[str, Column]:
    """Return weekday expressions for the invitation and its question."""
    return {"weekday": weekday("day"), "q_weekday": weekday("q_day")}


def with_count_features(
    df: DataFrame, members: DataFrame, questions: DataFrame
) -> DataFrame:
    """Add the member's unencoded categories and score, all array lengths, the overlap counts and ``gap_days``.

    ``members`` and ``questions`` are the outputs of :func:`member_counts` and :func:`question_profiles`.
    """
    joined = with_member_and_question(df, members, questions)
    feature_cols = (
        *CATEGORIES,
        "score",
        *MEMBER_COUNTS,
        *QUESTION_COUNTS,
        *OVERLAP_COUNTS,
    )
    gap_days = question_age()["gap_days"].alias("gap_days")
    return with_topic_overlap(joined).select(*df.columns, *feature_cols, gap_days)
