"""Jobs that compute topic metrics and aggregate them by question, member and member-question pair."""

from pyspark.sql import DataFrame, SparkSession

from beckon.features import topics
from beckon.features.entities import MEMBER_KEYS
from beckon.features.stages import FeatureStages
from beckon.operators.joins import join_tables
from beckon.snapshots import SNAPSHOTS, Snapshots
from beckon.sources.tables import Tables
from beckon.storage.store import open_output_store


def topic_answer_stats(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    snapshots: Snapshots = SNAPSHOTS,
) -> DataFrame:
    """Write popularity metrics, quality metrics and the member count for each topic."""
    tables = Tables(spark, input_dir)
    edges_df = topics.topic_edges(tables.questions)
    totals_df = topics.topic_answer_totals(tables.answers, edges_df, snapshots)
    member_counts_df = topics.count_members_by_topic(
        topics.member_topic_edges(
            topics.filter_authored_answers(tables.answers, snapshots), edges_df
        )
    )
    stats_df = join_tables(
        [totals_df, member_counts_df], topics.TOPIC_KEYS, "left"
    ).fillna({"member_count": 0})
    renamed_df = stats_df.withColumnRenamed("answers", "answer_count")
    return open_output_store(spark, output_dir).write(
        "topic_answers", renamed_df, ["snapshot"]
    )


def topic_conversion(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    snapshots: Snapshots = SNAPSHOTS,
) -> DataFrame:
    """Write invitation acceptance rates for each topic."""
    tables = Tables(spark, input_dir)
    stats_df = topics.topic_acceptance(
        tables.invites, topics.topic_edges(tables.questions), snapshots
    )
    renamed_df = stats_df.withColumnsRenamed(
        {rate: f"{rate}_rate" for rate in topics.RATES}
    )
    return open_output_store(spark, output_dir).write(
        "topic_acceptance", renamed_df, ["snapshot"]
    )


def question_topic_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    snapshots: Snapshots = SNAPSHOTS,
) -> DataFrame:
    """Write topic popularity, quality and acceptance metrics aggregated by question."""
    return FeatureStages(spark, input_dir, output_dir, snapshots).question_topic_stats()


def user_topic_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    snapshots: Snapshots = SNAPSHOTS,
) -> DataFrame:
    """Write topic popularity, quality and acceptance metrics aggregated by target member."""
    return FeatureStages(spark, input_dir, output_dir, snapshots).member_topic_stats()


def user_topic_words(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    snapshots: Snapshots = SNAPSHOTS,
) -> DataFrame:
    """Write each target member's word count per topic."""
    stages = FeatureStages(spark, input_dir, output_dir, snapshots)
    word_counts_df = topics.collect_topics(stages.member_topic_edges(), MEMBER_KEYS)
    return stages.store.write("member_topic_words", word_counts_df, ["snapshot"])


def user_topic_summary(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    snapshots: Snapshots = SNAPSHOTS,
) -> DataFrame:
    """Write each target member's topic distribution statistics and top topic."""
    stages = FeatureStages(spark, input_dir, output_dir, snapshots)
    distribution_df = topics.member_topic_spread(stages.member_topic_edges())
    return stages.store.write("member_topic_spread", distribution_df, ["snapshot"])


def user_topic_conversion(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    snapshots: Snapshots = SNAPSHOTS,
) -> DataFrame:
    """Aggregate all five acceptance metrics over the topics each target member has answered in."""
    stages = FeatureStages(spark, input_dir, output_dir, snapshots)
    edges_df, metrics_df = stages.together(
        stages.member_topic_edges, stages.topic_measures
    )
    return topics.member_topic_stats(edges_df, metrics_df, topics.INVITE_MEASURES).drop(
        "u_topic_count"
    )


def answered_topic_overlap(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    snapshots: Snapshots = SNAPSHOTS,
) -> DataFrame:
    """Return each target question's topics that the invited member has answered in, with word counts."""
    stages = FeatureStages(spark, input_dir, output_dir, snapshots)
    answered_topics_df = stages.member_topic_edges()
    return topics.shared_answered_topics(
        stages.targets(), stages.tables.questions, answered_topics_df
    )
