"""Assemble the wide feature tables used for model training, with one row per invitation.

Feature tables that share a join key are merged first. Regardless of their number, the invitations are therefore
shuffled at most three times: by pair, by question and by member.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from beckon.features import profile
from beckon.features.entities import MEMBER_KEYS, PAIR_KEYS, QUESTION_KEYS
from beckon.features.habits import recency
from beckon.features.stages import FeatureStages, Stage, stored
from beckon.functions.scalars import weekday
from beckon.operators.checks import require_same_counts
from beckon.operators.columns import (
    select_columns,
    filter_column_names,
    exclude_column_names,
)
from beckon.operators.encoding import frequency_encode, key_codes
from beckon.operators.joins import lookup_join_all, join_tables
from beckon.operators.scaling import compute_percentile_ranges, with_scaled_columns
from beckon.session import map_concurrently
from beckon.snapshots import snapshot_cutoff
from beckon.sources.schemas import ANONYMOUS_CATEGORIES
from beckon.storage.scratch import pin

# Row identifiers, metadata and label of an assembled table. These are never used as model features.
ROW_COLUMNS = ("snapshot", "line_no", "qid", "uid", "label", "day")

# Features in the full table that are excluded from its models.
EXCLUDED_FEATURES = ("u_ans_count_scaled", "u_recency_days")

MEMBER_TOPIC_FEATURES = (*profile.MEMBER_COUNTS, *profile.INTEREST_STATS)
_TEXT_CODES = tuple(
    f"{name}_code" for name in ("gender", "visit_freq", *ANONYMOUS_CATEGORIES)
)

# Heavy-tailed columns, stored in the full table as <name>_scaled.
PERCENTILE_SCALED = (
    "u_inv_mean",
    "u_inv_std",
    "u_inv_count",
    "u_ans_count",
    "u_replies",
    "u_replies_last3",
    "u_replies_last14",
    *MEMBER_TOPIC_FEATURES,
    "q_inv_std",
    "q_inv_count",
    "q_ans_count",
    "title_word_count",
    "q_topic_answers_std",
    "q_topic_bookmarks_std",
    "q_topic_thanks_std",
    "q_topic_accept_mean",
    "q_topic_accept_max",
    "q_topic_accept_min",
    "q_topic_accept_std",
    "q_topic_decline_std",
    "q_topic_inv_std_mean",
    "q_topic_inv_sum_mean",
    "q_topic_inv_count_mean",
    *profile.OVERLAP_COUNTS,
)


def feature_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the feature column names of an assembled table, omitting any that match ``exclude``."""
    return exclude_column_names(df.columns, [*ROW_COLUMNS, *exclude])


def profile_features(stages: FeatureStages, invitations: DataFrame) -> DataFrame:
    """Add the 33 profile features, which require no history, to the invitations."""
    members, questions = stages.together(
        stages.member_profiles, stages.question_profiles
    )
    return profile.with_profile_features(invitations, members, questions)


@stored
def labelled_profiles(stages: FeatureStages) -> DataFrame:
    """Build profile features for the labelled invitation log only."""
    return profile_features(stages, stages.tables.invites)


def profile_table(stages: FeatureStages) -> DataFrame:
    """Build and store profile features for both invitation logs, then validate the row count of each split."""
    invitations = stages.tables.invitations
    df = stages.store.stage(
        "profile_table", lambda: profile_features(stages, invitations), ["split"]
    )
    require_same_counts(invitations, df, "split")
    return df


@stored
def history_table(stages: FeatureStages) -> DataFrame:
    """Return targets with time features, 100 historical aggregates, the member profile and frequency-encoded ids."""
    return _assemble_with_history(stages)


@stored
def habit_table(stages: FeatureStages) -> DataFrame:
    """Extend the history table with member habits, member topic statistics and member-question topic overlap."""
    return _assemble_with_habits(stages)


@stored
def similarity_table(stages: FeatureStages) -> DataFrame:
    """Extend the habit table with cosine similarities between question and member topics."""
    return _assemble_with_habits(stages, of_pairs=[stages.topic_cosines])


@stored
def full_table(stages: FeatureStages) -> DataFrame:
    """Extend the similarity table with topic aggregates, question age and recency, and scale heavy-tailed columns.

    Scaling maps a column's 90th percentile to 1, falling back to its maximum if the column is too sparse.
    """

    def get_member_topic_stats() -> DataFrame:
        stats = stages.member_topic_stats()
        columns = filter_column_names(
            stats.columns, ["u_topic_answers_*", "u_topic_count", "u_topics_per_answer"]
        )
        return stats.select(*MEMBER_KEYS, *columns)

    def get_question_attributes() -> DataFrame:
        return stages.question_profiles().select(
            "qid", "q_day", "q_hour", "title_word_count"
        )

    joined = _assemble_with_habits(
        stages,
        of_pairs=[stages.topic_cosines],
        of_questions=[stages.question_topic_stats, get_question_attributes],
        of_members=[get_member_topic_stats],
    )
    # Materialising once writes less data than the joins would shuffle if recomputed for the percentiles.
    df = pin(joined)
    derived_cols = {**profile.question_age(), "u_recency_days": recency()}
    ranges = compute_percentile_ranges(df, PERCENTILE_SCALED, widen_flat=True)
    drop_cols = ("q_day", "q_hour", "u_last_answer_day", *PERCENTILE_SCALED)
    return with_scaled_columns(df.withColumns(derived_cols), ranges).drop(*drop_cols)


@stored
def frequency_table(stages: FeatureStages) -> DataFrame:
    """Return targets with profile, overlap, reply and habit features, plus frequency-encoded ids and categories.

    Frequencies are computed over both invitation logs in full. They do not use the label, so there is no label
    leakage. Last-answer days are made relative to the cutoff, since absolute days would not recur at inference.
    """
    tables = stages.tables

    def build_entity_features(
        key: str, entities: DataFrame, profile_stage: Stage
    ) -> DataFrame:
        """Return the profile, id code and invitation count (``sent``) of each member or question in the logs."""
        invite_counts = tables.invitations.groupBy(key).agg(count("*").alias("sent"))
        encoded = pin(invite_counts.join(key_codes(entities, key), key, "left"))
        code_count = when(col(f"{key}_code").isNotNull(), col("sent"))
        return encoded.withColumn(f"{key}_code_seen", code_count).join(
            profile_stage(), key, "left"
        )

    members, questions, habits, replies = stages.together(
        partial(build_entity_features, "uid", tables.members, stages.member_profiles),
        partial(
            build_entity_features, "qid", tables.questions, stages.question_profiles
        ),
        stages.member_habits,
        stages.question_replies,
    )
    lookups = {
        QUESTION_KEYS: [questions.drop("sent"), replies],
        MEMBER_KEYS: [members.drop("sent"), habits],
    }
    df = profile.with_topic_overlap(
        lookup_join_all(stages.targets(), lookups)
    ).withColumns(profile.weekdays())

    # Count values at the entity level, and add their frequencies after the final shuffle of the targets.
    questions_with_weekday = questions.withColumn("q_weekday", weekday("q_day"))
    time_cols = ("hour", "weekday")
    question_time_cols = ("q_day", "q_hour", "q_weekday")
    df = frequency_encode(
        df, ["uid_code", *profile.CATEGORY_CODES], members, "sent", ["uid_code"]
    )
    df = frequency_encode(
        df,
        ["qid_code", *question_time_cols],
        questions_with_weekday,
        "sent",
        ["qid_code"],
    )
    df = frequency_encode(
        df, time_cols, tables.invitations.withColumn("weekday", weekday("day"))
    )

    encoded_cols = (
        "uid_code",
        "qid_code",
        *profile.CATEGORY_CODES,
        *time_cols,
        *question_time_cols,
    )
    base_cols = (
        *exclude_column_names(ROW_COLUMNS, ["day"]),
        *encoded_cols,
        "score",
        *MEMBER_TOPIC_FEATURES,
        *profile.PAIR_FEATURES,
    )
    history_cols = exclude_column_names([*replies.columns, *habits.columns], PAIR_KEYS)
    features = select_columns(
        df, [*base_cols, *(f"{name}_freq" for name in encoded_cols), *history_cols]
    )
    last_answer_cols = {
        f"{prefix}_days_since_answer": f"{prefix}_last_answer_day" for prefix in "qu"
    }
    recency_cols = {
        name: snapshot_cutoff(stages.snapshots) - col(day)
        for name, day in last_answer_cols.items()
    }
    return features.withColumns(recency_cols).drop(*last_answer_cols.values())


def validate_row_counts(stages: FeatureStages, df: DataFrame) -> DataFrame:
    """Check that an assembled table has the same row count per snapshot as the targets, and return it."""
    require_same_counts(stages.targets(), df, "snapshot")
    return df


@stored
def member_frequencies(stages: FeatureStages) -> DataFrame:
    """Return the profile of each target member, with the id and text categories frequency-encoded."""
    build_member_codes = partial(key_codes, stages.tables.members, "uid")
    codes, profiles = stages.together(build_member_codes, stages.member_profiles)
    lookups = [codes, profiles.select("uid", *profile.CATEGORY_CODES, "score")]
    return _encode_target_frequencies(
        stages, "uid", lookups, ["uid_code", *_TEXT_CODES]
    )


@stored
def question_frequencies(stages: FeatureStages) -> DataFrame:
    """Frequency-encode the id of each target question."""
    codes = key_codes(stages.tables.questions, "qid")
    return _encode_target_frequencies(stages, "qid", [codes], ["qid_code"])


def _encode_target_frequencies(
    stages: FeatureStages,
    key: str,
    lookups: Sequence[DataFrame],
    columns: Sequence[str],
) -> DataFrame:
    """Frequency-encode attributes once per entity, weighted by its target count, instead of once per target."""
    counts = stages.targets().groupBy(key).agg(count("*").alias("targets"))
    entities = join_tables([counts, *lookups], [key], "left")
    return frequency_encode(entities, columns, weight="targets").drop("targets")


def _assemble_with_history(
    stages: FeatureStages,
    of_pairs: Sequence[Stage] = (),
    of_questions: Sequence[Stage] = (),
    of_members: Sequence[Stage] = (),
) -> DataFrame:
    """Assemble the history table plus the columns of any additional stages, running all stages concurrently."""
    stage_groups = {
        PAIR_KEYS: of_pairs,
        QUESTION_KEYS: [
            *of_questions,
            stages.question_history,
            partial(question_frequencies, stages),
        ],
        MEMBER_KEYS: [
            *of_members,
            stages.member_history,
            partial(member_frequencies, stages),
        ],
    }
    stages.together(stages.share_answers, stages.targets)
    outputs = map_concurrently(
        stages.store.spark, lambda group: stages.together(*group), stage_groups.values()
    )
    targets = stages.targets().select(
        *ROW_COLUMNS, "hour", weekday("day").alias("weekday")
    )
    return lookup_join_all(
        targets,
        {keys: dfs for keys, dfs in zip(stage_groups, outputs, strict=True) if dfs},
    )


def _assemble_with_habits(
    stages: FeatureStages,
    of_pairs: Sequence[Stage] = (),
    of_questions: Sequence[Stage] = (),
    of_members: Sequence[Stage] = (),
) -> DataFrame:
    """Assemble the habit table plus the columns of any additional stages."""

    def get_question_topics() -> DataFrame:
        return stages.question_profiles().select("qid", "topics")

    def get_member_topics() -> DataFrame:
        return stages.member_profiles().select(
            "uid", *MEMBER_TOPIC_FEATURES, *profile.MEMBER_TOPICS
        )

    of_members = [*of_members, stages.member_habits, get_member_topics]
    df = _assemble_with_history(
        stages, of_pairs, [*of_questions, get_question_topics], of_members
    )
    return profile.with_topic_overlap(df).drop("topics", *profile.MEMBER_TOPICS)
