"""Persisted feature tables and their dependencies."""

from collections.abc import Callable, Iterable
from dataclasses import asdict
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from beckon.features import embeddings, habits, history, profile, topics
from beckon.features.entities import MEMBER_KEYS
from beckon.operators.joins import join_tables, semi_join
from beckon.operators.pooling import VectorTable
from beckon.session import run_concurrently
from beckon.snapshots import Snapshots, get_training_snapshot
from beckon.sources.schemas import RAW_SCHEMAS
from beckon.sources.tables import PointInTimeTables, Tables
from beckon.storage.store import open_output_store

Stage = Callable[[], DataFrame]
_Build = Callable[["FeatureStages"], DataFrame]


def stored(build: _Build) -> _Build:
    """Persist a stage's result as a table of the same name, partitioned by ``snapshot`` if that column exists."""

    @wraps(build)
    def read_or_build(stages: "FeatureStages") -> DataFrame:
        return stages.store.stage(
            build.__name__, lambda: build(stages), partition_by=["snapshot"]
        )

    return read_or_build


class FeatureStages:
    """Builds each feature table on first access and reads it from the store afterwards.

    Tables are written to ``features`` under the output directory, so jobs with the same output directory reuse
    each other's results and an interrupted job resumes after its last completed table. An output directory is
    tied to one set of input files and one set of snapshots; any other combination is rejected.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str | None,
        snapshots: Snapshots = (),
        source_tables: Iterable[str] = tuple(RAW_SCHEMAS),
        as_of_day: int | None = None,
    ):
        """Open the input tables and the feature store.

        ``snapshots`` may be omitted if none of the job's stages use history.
        ``source_tables`` lists the tables the stages depend on; the files of all other tables may change.
        If ``as_of_day`` is set, the stages read a point-in-time view of the input as of that day.
        """
        self.tables = (
            Tables(spark, input_dir)
            if as_of_day is None
            else PointInTimeTables(spark, input_dir, as_of_day)
        )
        self.snapshots = snapshots
        self.output = open_output_store(spark, output_dir)
        settings = {
            "input": input_dir,
            "as_of_day": as_of_day,
        } | self.tables.signatures(source_tables)
        if snapshots:
            settings["snapshots"] = [asdict(snapshot) for snapshot in snapshots]
        self.store = self.output.folder("features", settings)

    def together(self, *stages: Stage) -> list[DataFrame]:
        """Run several stages concurrently. Shared dependencies are still built only once."""
        return run_concurrently(self.store.spark, *stages)

    def share_answers(self) -> None:
        """Parse and persist a raw answer log, without its text columns, so later stages do not each reparse it."""
        if not self.tables.is_typed("answers"):
            within_cutoff = col("a_day") <= max(
                snapshot.cutoff for snapshot in self.snapshots
            )
            self.store.stage(
                "answers",
                lambda: self.tables.answers.filter(within_cutoff).drop(
                    "body_chars", "body_words"
                ),
            )

    def answers(self) -> DataFrame:
        return (
            self.store.read("answers")
            if self.store.has("answers")
            else self.tables.answers
        )

    @stored
    def targets(self) -> DataFrame:
        """Return the target rows: one week of the log, which most other stages read more than once."""
        return self.tables.targets(self.snapshots).drop("invite_time")

    @stored
    def member_profiles(self) -> DataFrame:
        return profile.member_profiles(self.tables.members)

    @stored
    def question_profiles(self) -> DataFrame:
        return profile.question_profiles(self.tables.questions)

    @stored
    def member_history(self) -> DataFrame:
        return self._history("uid")

    @stored
    def question_history(self) -> DataFrame:
        return self._history("qid")

    @stored
    def member_delays(self) -> DataFrame:
        return history.answer_delay_stats(
            self.answers(), self.tables.questions, self.snapshots
        )

    @stored
    def invited_answers(self) -> DataFrame:
        return habits.invited_answers(
            self.answers(), self.tables.invites, self.snapshots
        )

    @stored
    def member_habits(self) -> DataFrame:
        return habits.member_habits(self.invited_answers())

    @stored
    def question_replies(self) -> DataFrame:
        return habits.question_replies(self.invited_answers())

    @stored
    def question_topic_edges(self) -> DataFrame:
        return topics.topic_edges(self.tables.questions)

    @stored
    def member_topic_edges(self) -> DataFrame:
        """Return the topics answered by each snapshot's target members."""
        targets, edges = self.together(self.targets, self.question_topic_edges)
        answers = semi_join(
            topics.filter_authored_answers(self.answers(), self.snapshots),
            targets,
            MEMBER_KEYS,
        )
        return topics.member_topic_edges(answers, edges)

    @stored
    def topic_measures(self) -> DataFrame:
        edges = self.question_topic_edges()
        return topics.topic_measures(
            self.answers(), self.tables.invites, edges, self.snapshots
        )

    @stored
    def question_topic_stats(self) -> DataFrame:
        return topics.question_topic_stats(
            self.question_topic_edges(), self.topic_measures()
        )

    @stored
    def member_topic_stats(self) -> DataFrame:
        edges, measures = self.together(self.member_topic_edges, self.topic_measures)
        stats = topics.member_topic_stats(
            edges, measures, [*topics.ANSWER_MEASURES, "accept"]
        )
        answer_counts = history.answer_stats(
            self.answers(), self.tables.questions, "uid", self.snapshots
        )
        return topics.with_topic_breadth(stats, answer_counts)

    @stored
    def topic_cosines(self) -> DataFrame:
        tables = self.tables
        vectors = VectorTable(self.tables.topic_vectors)
        member_topics = self.member_topic_edges()
        return embeddings.topic_cosines(
            self.targets(), tables.members, tables.questions, member_topics, vectors
        )

    @stored
    def training_text_cosines(self) -> DataFrame:
        tables = self.tables
        train = get_training_snapshot(self.snapshots)
        vectors = VectorTable(tables.topic_vectors), VectorTable(tables.word_vectors)
        targets = self.targets().filter(col("snapshot") == train.name)
        return embeddings.text_cosines(
            targets,
            tables.questions,
            topics.filter_authored_answers(tables.answers, [train]),
            *vectors
        )

    def _history(self, key: str) -> DataFrame:
        invite_stats = history.invite_label_stats(
            self.tables.invites, key, self.snapshots
        )
        answer_stats = history.answer_stats(
            self.answers(), self.tables.questions, key, self.snapshots
        )
        return join_tables([invite_stats, answer_stats], ["snapshot", key])
