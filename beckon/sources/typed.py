"""Parse raw exports into typed tables. The transformations are stateless, so they also work on streams."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, col, lit, reverse, size, when

from beckon.functions.arrays import lookup_values
from beckon.functions.fields import (
    TOPIC_PREFIX,
    parse_day,
    parse_hour,
    is_vector,
    parse_item,
    parse_items,
    parse_vector,
    parse_weighted_items,
)
from beckon.sources.schemas import (
    ANSWER_LIST_COLUMNS,
    ANSWER_METRICS,
    QUESTION_LIST_COLUMNS,
    VECTOR_TABLES,
)

# The raw time column of each table that has one, and the day column parsed from it.
TIME_COLUMNS = {
    "invites": "invite_time",
    "invites_eval": "invite_time",
    "questions": "question_time",
    "answers": "answer_time",
}
DAY_COLUMNS = {
    "invites": "day",
    "invites_eval": "day",
    "questions": "q_day",
    "answers": "a_day",
}


def typed_invites(raw: DataFrame) -> DataFrame:
    """Parse each invitation's day and hour. Unlabelled invitations get a null label."""
    label = col("label") if "label" in raw.columns else lit(None).cast("int")
    return raw.select(
        "line_no",
        "qid",
        "uid",
        "invite_time",
        parse_day("invite_time").alias("day"),
        parse_hour("invite_time").alias("hour"),
        label.alias("label"),
    )


def typed_members(raw: DataFrame) -> DataFrame:
    """Parse each member's followed topics, and split their interests into parallel topic and weight arrays.

    Interests stay in input order and are deduplicated, keeping the first position and the last weight.
    """
    topics, weights = parse_weighted_items("interests", TOPIC_PREFIX)
    parsed_df = raw.withColumns({"_topics": topics, "_weights": weights})
    distinct_topics = array_distinct("_topics")
    last_weights = lookup_values(
        distinct_topics, reverse("_topics"), reverse("_weights")
    )
    has_duplicates = size(distinct_topics) < size("_topics")
    return parsed_df.withColumns(
        {
            "followed": parse_items("followed", TOPIC_PREFIX),
            "interest_topics": distinct_topics,
            "interest_weights": when(has_duplicates, last_weights).otherwise(
                col("_weights")
            ),
        }
    ).drop("interests", "_topics", "_weights")


def typed_questions(raw: DataFrame) -> DataFrame:
    """Parse each question's creation day and hour and its five ID lists."""
    return raw.select(
        "qid",
        parse_day("question_time").alias("q_day"),
        parse_hour("question_time").alias("q_hour"),
        *[
            parse_items(name, prefix).alias(name)
            for name, prefix in QUESTION_LIST_COLUMNS.items()
        ],
    )


def typed_answers(raw: DataFrame) -> DataFrame:
    """Parse each answer's day, hour and two ID lists, keeping its metrics unchanged."""
    return raw.select(
        "aid",
        "qid",
        "uid",
        parse_day("answer_time").alias("a_day"),
        parse_hour("answer_time").alias("a_hour"),
        *[
            parse_items(name, prefix).alias(name)
            for name, prefix in ANSWER_LIST_COLUMNS.items()
        ],
        *ANSWER_METRICS,
    )


def parse_vectors(raw: DataFrame, prefix: str) -> DataFrame:
    """Parse a vector table into numeric IDs and embeddings, dropping invalid rows."""
    valid_df = raw.filter(~_is_invalid_vector(prefix))
    return valid_df.select(
        parse_item("id", prefix).alias("id"),
        parse_vector("embedding").alias("embedding"),
    )


def parse_table(table_name: str, raw: DataFrame) -> DataFrame:
    """Parse the raw export of ``table_name`` into a typed table."""
    if table_name in VECTOR_TABLES:
        return parse_vectors(raw, VECTOR_TABLES[table_name])
    parsers = {
        "invites": typed_invites,
        "invites_eval": typed_invites,
        "members": typed_members,
        "questions": typed_questions,
        "answers": typed_answers,
    }
    return parsers[table_name](raw)


def is_malformed(table_name: str) -> Column:
    """Return a predicate matching raw rows with an unparseable time or an invalid vector."""
    if table_name in VECTOR_TABLES:
        return _is_invalid_vector(VECTOR_TABLES[table_name])
    return (
        parse_day(TIME_COLUMNS[table_name]).isNull()
        if table_name in TIME_COLUMNS
        else lit(False)
    )


def _is_invalid_vector(prefix: str) -> Column:
    return parse_item("id", prefix).isNull() | ~is_vector("embedding")
