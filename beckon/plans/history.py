"""Jobs for point-in-time statistics of the invitation and answer logs."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct

from beckon.features import habits, history
from beckon.features.entities import MEMBER_KEYS
from beckon.features.stages import FeatureStages
from beckon.functions.arrays import coalesce_empty
from beckon.operators.joins import lookup_join, with_group_stats
from beckon.snapshots import (
    ANSWER_HISTORY_DAYS,
    INVITE_HISTORY_DAYS,
    SNAPSHOTS,
    Snapshots,
)
from beckon.sources.tables import Tables
from beckon.sources.text import write_tsv
from beckon.storage.snapshot_table import materialize_snapshots
from beckon.storage.store import rebalance_by_partition, open_output_store


def invite_history_lookup(
    spark: SparkSession, input_dir: str, snapshots: Snapshots = SNAPSHOTS
) -> DataFrame:
    """Join each target to its member's and question's invitation acceptance statistics as of the cutoff."""
    tables = Tables(spark, input_dir)
    targets = tables.targets(snapshots).select(
        "snapshot", "line_no", "qid", "uid", "label"
    )
    return history.with_invite_history(targets, tables.invites, snapshots)


def materialize_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    snapshots: Snapshots = SNAPSHOTS,
) -> DataFrame:
    """Incrementally materialize acceptance statistics and export them as TSV.

    Missing snapshots are added in cutoff order and existing ones are reused. The latest is then rebuilt,
    since late-arriving invitations may still change it.
    """
    invites = Tables(spark, input_dir).invites
    store = open_output_store(spark, output_dir)
    sorted_snapshots = sorted(snapshots, key=lambda snapshot: snapshot.cutoff)

    def build_stats(requested_snapshots: Snapshots) -> DataFrame:
        return history.entity_label_stats(invites, requested_snapshots)

    for num_snapshots in range(1, len(sorted_snapshots) + 1):
        materialize_snapshots(
            store, "acceptance", build_stats, sorted_snapshots[:num_snapshots]
        )
    stats = materialize_snapshots(
        store,
        "acceptance",
        build_stats,
        sorted_snapshots,
        rebuild=sorted_snapshots[-1:],
    )
    write_tsv(stats, store.path("acceptance_text"), header=True)
    return stats


def rolling_snapshot_backfill(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    days: Collection[int] | None = None,
) -> DataFrame:
    """Backfill acceptance history with daily cutoffs, so that the whole log can be used for training.

    If ``days`` is given, only those partitions are recomputed and overwritten, and only their lookback
    windows are read.
    """
    store = open_output_store(spark, output_dir)
    table_name = "rolling_history"
    invitations = Tables(spark, input_dir).invitations
    targets = invitations.select("split", "line_no", "qid", "uid", "day")
    if days is None:
        features = history.with_rolling_history(targets, invitations)
        return store.write(
            table_name, rebalance_by_partition(features, ["day"]), ["day"]
        )
    lookback_days = {
        day - offset for day in days for offset in range(INVITE_HISTORY_DAYS + 1)
    }
    features = history.with_rolling_history(
        targets.filter(col("day").isin(*days)),
        invitations.filter(col("day").isin(lookback_days)),
    )
    store.replace_partitions(table_name, features, ["day"])
    nonempty_days = {
        row.day
        for row in targets.filter(col("day").isin(*days))
        .select("day")
        .distinct()
        .collect()
    }
    for empty_day in set(days) - nonempty_days:
        store.write(f"{table_name}/day={empty_day}", features.drop("day").limit(0))
    return store.read(table_name)


def answer_metric_stats(
    spark: SparkSession, input_dir: str, snapshots: Snapshots = SNAPSHOTS
) -> DataFrame:
    """Aggregate answer metrics per member and per question over each snapshot's full answer history."""
    tables = Tables(spark, input_dir)
    stats = history.entity_answer_stats(
        tables.answers, tables.questions, snapshots, (ANSWER_HISTORY_DAYS,)
    )
    return stats.drop("window_days")


def trailing_metric_stats(
    spark: SparkSession, input_dir: str, snapshots: Snapshots = SNAPSHOTS
) -> DataFrame:
    """Aggregate answer metrics per member and per question over trailing 3-, 7- and 14-day windows."""
    tables = Tables(spark, input_dir)
    return history.entity_answer_stats(tables.answers, tables.questions, snapshots)


def user_answer_delay(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    snapshots: Snapshots = SNAPSHOTS,
) -> DataFrame:
    """Write per-member statistics of the delay in days between question creation and answer."""
    return FeatureStages(spark, input_dir, output_dir, snapshots).member_delays()


def question_recent_answers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    snapshots: Snapshots = SNAPSHOTS,
) -> DataFrame:
    """Write the count and recency of each question's answers from invited members."""
    return FeatureStages(spark, input_dir, output_dir, snapshots).question_replies()


def user_answer_habits(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    snapshots: Snapshots = SNAPSHOTS,
) -> DataFrame:
    """Write each member's invitation response features: recent counts, lags, and typical hour and weekday."""
    return FeatureStages(spark, input_dir, output_dir, snapshots).member_habits()


def user_recency(
    spark: SparkSession, input_dir: str, snapshots: Snapshots = SNAPSHOTS
) -> DataFrame:
    """Compute the days since each target's member last answered a question they were invited to."""
    tables = Tables(spark, input_dir)
    latest_answers = habits.last_replies(
        habits.invited_answers(tables.answers, tables.invites, snapshots)
    )
    targets = tables.targets(snapshots).select("snapshot", "line_no", "uid", "day")
    return lookup_join(targets, latest_answers, MEMBER_KEYS).withColumn(
        "u_recency_days", habits.recency()
    )


def user_hour_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add the invitation count per split, member and hour to each invitation."""
    invitations = Tables(spark, input_dir).invitations.select(
        "split", "line_no", "uid", "hour"
    )
    return with_group_stats(
        invitations, ["split", "uid", "hour"], [count("*").alias("u_hour_count")]
    )


def attach_group_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add per-author and per-question aggregates to every answer."""
    answers = Tables(spark, input_dir).answers.select(
        "aid", "qid", "uid", "a_day", "a_hour"
    )
    author_aggs = [
        F.max("a_day").alias("u_last_answer_day"),
        avg("a_hour").alias("u_mean_hour"),
    ]
    question_aggs = [
        count_distinct("aid").alias("q_answers"),
        F.max("a_day").alias("q_last_answer_day"),
    ]
    with_author_stats = with_group_stats(answers, ["uid"], author_aggs)
    return with_group_stats(
        with_author_stats, ["qid"], question_aggs, over=answers
    ).drop("a_day", "a_hour")


def match_answers_to_invites(spark: SparkSession, input_dir: str) -> DataFrame:
    """Left join every answer to its question and to all invitations for the same member and question."""
    tables = Tables(spark, input_dir)
    answers = tables.answers.select("aid", "qid", "uid", "a_day", "a_hour")
    enriched = history.answers_with_questions(answers, tables.questions, "left")
    invites = tables.invites.drop("invite_time")
    enriched = enriched.withColumn("topics", coalesce_empty("topics"))
    join_keys = ["uid", "qid"]
    # An inner join can split skewed partitions on both sides; a left join keeps a key's invitations in one task.
    unmatched = lookup_join(
        enriched, invites.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    return lookup_join(enriched, invites, join_keys, "inner").unionByName(
        unmatched, allowMissingColumns=True
    )
