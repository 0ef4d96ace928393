"""Jobs that identify cold-start members and questions, which have no history in a snapshot."""

from pyspark.sql import DataFrame, SparkSession

from beckon.features import cold_start
from beckon.operators.joins import join_tables
from beckon.snapshots import SNAPSHOTS, Snapshots
from beckon.sources.tables import Tables


def cold_start_segments(
    spark: SparkSession, input_dir: str, snapshots: Snapshots = SNAPSHOTS
) -> DataFrame:
    """Segment targets by whether their member and question have invitation history as of the cutoff."""
    tables = Tables(spark, input_dir)
    targets = tables.targets(snapshots).select("snapshot", "line_no", "qid", "uid")
    return cold_start.with_segment(targets, tables.invites, snapshots)


def known_entities(
    spark: SparkSession, input_dir: str, snapshots: Snapshots = SNAPSHOTS
) -> DataFrame:
    """List the members and questions seen as of each cutoff, with their first invitation and answer days."""
    tables = Tables(spark, input_dir)
    invite_entities = cold_start.known_members_and_questions(
        tables.invites, "day", snapshots
    )
    answer_entities = cold_start.known_members_and_questions(
        tables.answers, "a_day", snapshots
    )
    first_seen_dfs = [
        invite_entities.withColumnRenamed("first_day", "first_invite_day"),
        answer_entities.withColumnRenamed("first_day", "first_answer_day"),
    ]
    return join_tables(first_seen_dfs, ["snapshot", "entity", "id"])


def new_entities(
    spark: SparkSession, input_dir: str, snapshots: Snapshots = SNAPSHOTS
) -> DataFrame:
    """List target members and questions with no invitations as of the cutoff, flagging any with answer history."""
    tables = Tables(spark, input_dir)
    return cold_start.newcomers(
        tables.targets(snapshots), tables.invites, tables.answers, snapshots
    )
