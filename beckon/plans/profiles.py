"""Jobs for static features, which do not depend on history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from beckon.features import profile
from beckon.features.stages import FeatureStages
from beckon.operators.joins import lookup_join
from beckon.session import map_concurrently
from beckon.sources.schemas import UNUSED_MEMBER_FIELDS
from beckon.sources.tables import Tables
from beckon.sources.text import read_tsv, write_tsv
from beckon.storage.scratch import pin
from beckon.storage.store import open_output_store


def enrich_invites(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join typed question and member attributes to every invitation, for analysis and feature prototyping."""
    tables = Tables(spark, input_dir)
    questions = tables.questions.select("qid", "q_day", "q_hour", "topics")
    members = tables.members.drop(*UNUSED_MEMBER_FIELDS)
    return profile.with_member_and_question(
        tables.invitations.drop("invite_time"), members, questions
    )


def invite_question_gap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the invitation weekday, question weekday and question age for every invitation."""
    tables = Tables(spark, input_dir)
    enriched = lookup_join(
        tables.invitations, tables.questions.select("qid", "q_day", "q_hour"), ["qid"]
    )
    features = profile.weekdays() | profile.question_age()
    return enriched.withColumns(features).select("split", "line_no", "qid", *features)


def member_profile_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each member's encoded categories, topic counts, top interest and interest statistics."""
    return (
        FeatureStages(spark, input_dir, output_dir)
        .member_profiles()
        .drop(*profile.MEMBER_TOPICS)
    )


def question_profile_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each question's text lengths, topic count and creation time."""
    return (
        FeatureStages(spark, input_dir, output_dir).question_profiles().drop("topics")
    )


def pair_topic_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the overlap of question topics with the member's followed topics and interests, per invited pair."""
    tables = Tables(spark, input_dir)
    pairs = tables.invitations.select("uid", "qid").distinct()
    enriched = profile.with_member_and_question(pairs, tables.members, tables.questions)
    features = profile.with_topic_overlap(enriched).select(
        "uid", "qid", *profile.PAIR_FEATURES
    )
    return open_output_store(spark, output_dir).write("pair_overlaps", features)


def count_feature_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export categorical, count and overlap features as training and scoring files for tools outside Spark.

    Both are TSV with a header, and the scoring file omits the label. Returns the data read back from both.
    """
    tables = Tables(spark, input_dir)
    store = open_output_store(spark, output_dir).folder("count_features")
    invitations = tables.invitations.select(
        "split", "line_no", "qid", "uid", "invite_time", "label", "day"
    )
    dimensions = [
        profile.member_counts(tables.members),
        profile.question_profiles(tables.questions),
    ]
    features = profile.with_count_features(
        invitations, *map_concurrently(spark, pin, dimensions)
    )

    def export_split(split: str) -> DataFrame:
        split_df = features.filter(col("split") == split).drop(
            "split", *(["label"] if split == "eval" else [])
        )
        write_tsv(split_df, store.path(split), header=True)
        exported_df = read_tsv(spark, store.path(split), split_df.schema, header=True)
        return exported_df.select(lit(split).alias("split"), "*")

    train_df, eval_df = map_concurrently(spark, export_split, ["train", "eval"])
    return train_df.unionByName(eval_df, allowMissingColumns=True)
