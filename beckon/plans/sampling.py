"""Jobs that downsample, deduplicate and split the invitations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from beckon.operators.ranking import first_per_key
from beckon.operators.sampling import (
    SEED,
    DaySplit,
    in_holdout,
    in_downsample,
    with_stratified_folds,
    with_tail_flag,
)
from beckon.snapshots import SNAPSHOTS, Snapshots, get_training_snapshot
from beckon.sources.tables import Tables


def downsample_negatives(
    spark: SparkSession,
    input_dir: str,
    snapshots: Snapshots = SNAPSHOTS,
    seed: int = SEED,
    fraction: float = 0.5,
) -> DataFrame:
    """Downsample the training week, keeping all accepted invitations and about ``fraction`` of the declined ones."""
    train_df = Tables(spark, input_dir).targets([get_training_snapshot(snapshots)])
    return train_df.filter(in_downsample(fraction, seed)).select(
        "line_no", "qid", "uid", "day", "hour", "label"
    )


def dedup_invite_pairs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate invitations by member and question, preferring the training split, then the first logged."""
    invitations = Tables(spark, input_dir).invitations
    df = invitations.select("uid", "qid", "split", "line_no", "invite_time", "label")
    return first_per_key(df, ["uid", "qid"], [col("split") != "train", "line_no"])


def holdout_split(
    spark: SparkSession,
    input_dir: str,
    seed: int = SEED,
    day_split: DaySplit = DaySplit(),
) -> DataFrame:
    """Flag invitations for four validation holdouts: random 10%, random 20%, last 20% and time-based."""
    flagged = Tables(spark, input_dir).invites.select(
        "line_no",
        "label",
        in_holdout(0.1, seed).alias("valid_tenth"),
        in_holdout(0.2, seed).alias("valid_fifth"),
        day_split.role().alias("day_role"),
    )
    holdouts = with_tail_flag(flagged, 0.2, "valid_tail")
    return holdouts.select(
        "line_no", "label", "valid_tenth", "valid_fifth", "valid_tail", "day_role"
    )


def stratified_folds(
    spark: SparkSession, input_dir: str, seed: int = SEED
) -> DataFrame:
    """Randomly assign the labelled invitations to five folds, stratified by label."""
    return with_stratified_folds(
        Tables(spark, input_dir).invites.select("line_no", "label"), seed=seed
    )
