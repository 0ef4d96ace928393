"""Jobs that encode and scale model features."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from beckon.features import model_inputs
from beckon.features.model_inputs import CODES, SCALED, ModelInputs
from beckon.features.profile import with_interest_features, with_member_and_question
from beckon.functions.scalars import weekday
from beckon.operators.encoding import CategoricalEncoder, key_codes
from beckon.operators.joins import lookup_join
from beckon.operators.scaling import (
    estimate_percentile_ranges,
    compute_percentile_ranges,
    with_log_columns,
    with_scaled_columns,
)
from beckon.operators.slots import slot_layout, with_slot_entries
from beckon.session import map_concurrently, run_concurrently
from beckon.snapshots import (
    INVITE_HISTORY_DAYS,
    SNAPSHOTS,
    Snapshot,
    Snapshots,
    history_window,
)
from beckon.sources.tables import Tables
from beckon.storage.scratch import pin
from beckon.storage.store import open_output_store

HEAVY_TAILED_METRICS = (
    "word_count",
    "likes",
    "comments",
    "bookmarks",
    "thanks",
    "reports",
)


def label_encode_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Label-encode member and question IDs with dense codes in sorted order, and apply them to all invitations."""
    tables = Tables(spark, input_dir)
    dimensions = [(tables.members, "uid"), (tables.questions, "qid")]
    member_codes, question_codes = map_concurrently(
        spark, lambda dimension: key_codes(*dimension), dimensions
    )
    invitations = tables.invitations.select("split", "line_no", "qid", "uid")
    return with_member_and_question(invitations, member_codes, question_codes)


def frequency_encode_from_history(
    spark: SparkSession, input_dir: str, snapshots: Snapshots = SNAPSHOTS
) -> DataFrame:
    """Frequency-encode the targets with counts from their own snapshot's history to prevent data leakage."""
    tables = Tables(spark, input_dir)
    categorical_cols = ["visit_freq", "cat_a", "cat_c", "cat_d"]
    input_cols = ["uid", "qid", "hour", "weekday", *categorical_cols]
    output_cols = [
        f"{name}_{suffix}" for name in input_cols for suffix in ("rare", "freq")
    ]

    def encode_snapshot(snapshot: Snapshot) -> DataFrame:
        history = history_window(tables.invites, "day", [snapshot], INVITE_HISTORY_DAYS)
        time_cols = ["hour", weekday("day").alias("weekday")]
        # Pre-aggregate the history to avoid joining its raw rows.
        by_member, by_question = (
            history.groupBy(key).agg(count("*").alias(f"{key}_seen"))
            for key in ("uid", "qid")
        )
        members, questions, time_encoder = run_concurrently(
            spark,
            lambda: pin(
                by_member.join(
                    tables.members.select("uid", *categorical_cols), "uid", "full"
                )
            ),
            lambda: pin(by_question),
            lambda: CategoricalEncoder(
                history.groupBy(*time_cols).count(), ["hour", "weekday"], "count"
            ),
        )
        df = tables.targets([snapshot]).select("line_no", "uid", "qid", *time_cols)
        df = lookup_join(lookup_join(df, questions, ["qid"]), members, ["uid"])
        invited = members.filter(col("uid_seen").isNotNull())
        df = CategoricalEncoder(
            invited, ["uid", *categorical_cols], "uid_seen"
        ).with_frequencies(df, with_counts=["uid"])
        df = CategoricalEncoder(questions, ["qid"], "qid_seen").with_frequencies(
            df, with_counts=["qid"]
        )
        return time_encoder.with_frequencies(df).select(
            lit(snapshot.name).alias("snapshot"), "line_no", *output_cols
        )

    return reduce(
        DataFrame.unionByName, map_concurrently(spark, encode_snapshot, snapshots)
    )


def minmax_model_inputs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Impute nulls, encode 16 categorical features and min-max scale 7 numeric features across both splits."""
    tables = Tables(spark, input_dir)
    inputs = ModelInputs(tables.invitations, tables.members, tables.questions)
    return inputs.rows.select("split", "line_no", "label", *CODES, *SCALED)


def assemble_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the non-zero entries of each invitation's sparse feature vector, and write the slot names."""
    tables = Tables(spark, input_dir)
    inputs = ModelInputs(tables.invitations, tables.members, tables.questions)
    open_output_store(spark, output_dir).write(
        "slot_names", inputs.slot_names().hint("rebalance")
    )
    vectors = slot_layout(inputs.rows, CODES, SCALED, "slots").transform(inputs.rows)
    return with_slot_entries(
        vectors.select("split", "line_no", "label", "slots"), "slots"
    ).drop("slots")


def index_topic_sequences(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode each invitation's question topics and member interests as index sequences padded to length 10."""
    tables = Tables(spark, input_dir)
    vocabulary = model_inputs.topic_vocabulary(
        tables.members, tables.questions, tables.topic_vectors
    )
    stored_vocabulary = open_output_store(spark, output_dir).write(
        "topic_vocabulary", vocabulary
    )
    df = model_inputs.with_topic_sequences(
        tables.invitations, tables.members, tables.questions, stored_vocabulary
    )
    return df.select("split", "line_no", "question_sequence", "interest_sequence")


def percentile_scale(spark: SparkSession, input_dir: str) -> DataFrame:
    """Scale answer metrics by their exact 90th percentile, so that outliers do not compress the other values."""
    metrics = Tables(spark, input_dir).answers.select("aid", *HEAVY_TAILED_METRICS)
    return with_scaled_columns(
        metrics, compute_percentile_ranges(metrics, HEAVY_TAILED_METRICS)
    ).drop(*HEAVY_TAILED_METRICS)


def percentile_scale_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    """Scale each invitation's interest statistics by an approximate 90th percentile, which avoids a sort."""
    tables = Tables(spark, input_dir)
    input_cols = ["interest_min", "interest_max", "interest_mean"]
    stats = with_interest_features(tables.members).select("uid", *input_cols)
    df = lookup_join(tables.invitations, stats, ["uid"]).fillna(0.0, input_cols)
    ranges = estimate_percentile_ranges(df, input_cols)
    scaled = with_scaled_columns(df, ranges).withColumns(
        {f"{c}_p90": lit(ranges[c].high) for c in input_cols}
    )
    output_cols = [
        name + suffix for name in input_cols for suffix in ("", "_p90", "_scaled")
    ]
    return scaled.select("split", "line_no", *output_cols)


def log_scale(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apply a log10 transform to heavy-tailed answer metrics."""
    metrics = Tables(spark, input_dir).answers.select("aid", *HEAVY_TAILED_METRICS)
    return with_log_columns(metrics, HEAVY_TAILED_METRICS).drop(*HEAVY_TAILED_METRICS)
