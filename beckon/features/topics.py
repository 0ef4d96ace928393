"""Topic popularity, quality and acceptance measures, and their roll-ups to questions and members.

Logs are aggregated per question before joining to the question-topic edges, and per topic before joining back
to questions or members. A popular topic therefore contributes only one row to the build side of each join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    collect_list,
    count,
    explode_outer,
    max_by,
    size,
    sort_array,
    stddev_pop,
    struct,
    when,
)

from beckon.features.entities import MEMBER_KEYS, PAIR_KEYS, QUESTION_KEYS
from beckon.functions.arrays import explode_items
from beckon.functions.stats import describe, label_stats, total
from beckon.operators.joins import lookup_join, join_tables
from beckon.snapshots import (
    ACTIVITY_HISTORY_DAYS,
    CONVERSION_HISTORY_DAYS,
    Snapshots,
    history_window,
)

TOPIC_KEYS = ("snapshot", "topic")
QUALITY_METRICS = ("likes", "bookmarks", "thanks")
ANSWER_MEASURES = ("answers", *QUALITY_METRICS)
RATES = ("accept", "decline")
INVITE_MEASURES = (*RATES, "inv_sum", "inv_std", "inv_count")


def topic_edges(
    df: DataFrame, key: str = "qid", topics_col: str = "topics"
) -> DataFrame:
    """Explode each key's topic array into one row per distinct topic."""
    return df.select(key, explode_items(array_distinct(topics_col)).alias("topic"))


def answer_totals(answers: DataFrame, edges: DataFrame, group_col: str) -> DataFrame:
    """Aggregate the ``ANSWER_MEASURES`` by ``group_col`` and topic."""
    per_question = answers.groupBy(group_col, "qid").agg(
        count("*").alias("answers"),
        *[total(name).alias(name) for name in QUALITY_METRICS],
    )
    return _sum_by_topic(per_question, edges, group_col, ANSWER_MEASURES)


def topic_answer_totals(
    answers: DataFrame, edges: DataFrame, snapshots: Snapshots
) -> DataFrame:
    """Compute each topic's answer count and quality metrics up to each snapshot cutoff."""
    history = history_window(answers, "a_day", snapshots, ACTIVITY_HISTORY_DAYS)
    return answer_totals(history, edges, "snapshot")


def topic_acceptance(
    invites: DataFrame, edges: DataFrame, snapshots: Snapshots
) -> DataFrame:
    """Compute invitation acceptance statistics (``INVITE_MEASURES``) over each topic's questions."""
    history = history_window(invites, "day", snapshots, CONVERSION_HISTORY_DAYS)
    per_question = history.groupBy(*QUESTION_KEYS).agg(
        F.sum("label").alias("accepted"), count("*").alias("sent")
    )
    counts = _sum_by_topic(per_question, edges, "snapshot", ["accepted", "sent"])
    stats = counts.select(
        *TOPIC_KEYS, *label_stats(col("accepted"), col("sent"), "inv")
    )
    rates = {"accept": col("inv_mean"), "decline": 1 - col("inv_mean")}
    return stats.withColumns(rates).select(*TOPIC_KEYS, *INVITE_MEASURES)


def topic_measures(
    answers: DataFrame, invites: DataFrame, edges: DataFrame, snapshots: Snapshots
) -> DataFrame:
    """Join the answer and invitation measures. A topic missing from one side has nulls for those measures."""
    measure_tables = [
        topic_answer_totals(answers, edges, snapshots),
        topic_acceptance(invites, edges, snapshots),
    ]
    return join_tables(measure_tables, TOPIC_KEYS)


def question_topic_stats(edges: DataFrame, measures: DataFrame) -> DataFrame:
    """Aggregate the measures over each question's topics. Topics without history are skipped."""
    return (
        lookup_join(edges, measures, ["topic"], "inner")
        .groupBy(*QUESTION_KEYS)
        .agg(
            *_topic_aggregates("q", (*ANSWER_MEASURES, *RATES)),
            *[
                avg(name).alias(f"q_topic_{name}_mean")
                for name in ("inv_std", "inv_sum", "inv_count")
            ],
        )
    )


def filter_authored_answers(answers: DataFrame, snapshots: Snapshots) -> DataFrame:
    """Return the answers with a non-null author in each snapshot's activity window."""
    return history_window(
        answers.filter(col("uid").isNotNull()),
        "a_day",
        snapshots,
        ACTIVITY_HISTORY_DAYS,
    )


def member_topic_edges(history: DataFrame, edges: DataFrame) -> DataFrame:
    """Sum the ``words`` written per member and topic, given the output of :func:`filter_authored_answers`."""
    by_topic = lookup_join(
        history.select(*PAIR_KEYS, "word_count"), edges, ["qid"], "inner"
    )
    return by_topic.groupBy(*MEMBER_KEYS, "topic").agg(
        total("word_count").alias("words")
    )


def count_members_by_topic(member_topics: DataFrame) -> DataFrame:
    """Count the members who answered in each topic."""
    return member_topics.groupBy(*TOPIC_KEYS).agg(count("*").alias("member_count"))


def collect_topics(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect edges into parallel ``topics`` and ``words`` arrays, in ascending topic order.

    Array length is bounded by the size of the topic vocabulary.
    """
    entry = when(col("words").isNotNull(), struct("topic", "words"))
    grouped = edges.groupBy(*keys).agg(sort_array(collect_list(entry)).alias("entries"))
    return grouped.select(
        *keys, col("entries.topic").alias("topics"), col("entries.words").alias("words")
    )


def member_topic_spread(member_topics: DataFrame) -> DataFrame:
    """Summarise each member's word counts across topics. Ties for the top topic go to the smallest topic id."""
    return member_topics.groupBy(*MEMBER_KEYS).agg(
        count("*").alias("topic_count"),
        *describe("words", "words", ("min", "max", "mean")),
        stddev_pop("words").alias("words_std"),
        max_by("topic", struct("words", -col("topic"))).alias("top_topic"),
    )


def member_topic_stats(
    member_topics: DataFrame, measures: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Aggregate the given measure columns over each member's topics. Missing measures are treated as 0."""
    joined = lookup_join(
        member_topics, measures.select(*TOPIC_KEYS, *columns), TOPIC_KEYS
    ).fillna(0, list(columns))
    return joined.groupBy(*MEMBER_KEYS).agg(
        *_topic_aggregates("u", columns), count("*").alias("u_topic_count")
    )


def with_topic_breadth(member_stats: DataFrame, answer_counts: DataFrame) -> DataFrame:
    """Add each member's ratio of distinct topics to answers."""
    joined = member_stats.join(
        answer_counts.select(*MEMBER_KEYS, "u_ans_count"), list(MEMBER_KEYS), "left"
    )
    breadth = col("u_topic_count") / col("u_ans_count")
    return joined.select(*member_stats.columns, breadth.alias("u_topics_per_answer"))


def shared_answered_topics(
    targets: DataFrame, questions: DataFrame, member_topics: DataFrame
) -> DataFrame:
    """For each target pair, return the question's topics that the member has answered in, with word counts."""
    pairs = lookup_join(
        targets.select(*PAIR_KEYS).distinct(),
        questions.select("qid", "topics"),
        ["qid"],
    )
    by_topic = pairs.select(
        *PAIR_KEYS, explode_outer(array_distinct("topics")).alias("topic")
    )
    shared_topics = collect_topics(
        lookup_join(by_topic, member_topics, [*MEMBER_KEYS, "topic"]), PAIR_KEYS
    )
    return shared_topics.select(
        *PAIR_KEYS,
        col("topics").alias("shared_topics"),
        col("words").alias("shared_words"),
        size("topics").alias("answered_overlap"),
    )


def _sum_by_topic(
    per_question: DataFrame, edges: DataFrame, group_col: str, columns: Sequence[str]
) -> DataFrame:
    return (
        per_question.join(edges, "qid")
        .groupBy(group_col, "topic")
        .agg(*[total(c).alias(c) for c in columns])
    )


def _topic_aggregates(prefix: str, measures: Sequence[str]) -> list[Column]:
    return [
        column
        for name in measures
        for column in describe(name, f"{prefix}_topic_{name}")
    ]
