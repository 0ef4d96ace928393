"""Downsampling, holdout splits and cross-validation folds for labelled rows.

Sampling is deterministic given each row's unique key and a seed, so results are unaffected by input order,
partitioning or task retries.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from beckon.functions.scalars import draw
from beckon.operators.columns import select_columns
from beckon.operators.ranking import with_rank

SEED = 42
NUM_FOLDS = 5


@dataclass(frozen=True)
class DaySplit:
    """Time-based split: train on ``first_day..last_fit_day`` and validate on later days through ``last_day``."""

    first_day: int = 3838
    last_fit_day: int = 3862
    last_day: int = 3867

    def role(self) -> Column:
        """Return ``fit`` for training days, ``valid`` for validation days and null otherwise."""
        is_train = col("day").between(self.first_day, self.last_fit_day)
        is_validation = col("day").between(self.last_fit_day + 1, self.last_day)
        return when(is_train, "fit").when(is_validation, "valid")


def split_labelled(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into labelled rows for training and unlabelled rows for scoring."""
    return df.filter(col("label").isNotNull()), df.filter(col("label").isNull())


def in_downsample(
    negative_fraction: float, seed: int = SEED, key: str = "line_no"
) -> Column:
    """Return a predicate that keeps all positives and each negative with probability ``negative_fraction``."""
    return (col("label") == 1) | (draw(key, seed, "thinning") < negative_fraction)


def in_holdout(fraction: float, seed: int = SEED, key: str = "line_no") -> Column:
    """Return a predicate that is true with probability ``fraction``.

    Holdouts of different sizes are sampled independently.
    """
    return draw(key, seed, f"holdout {fraction}") < fraction


def with_tail_flag(
    df: DataFrame, fraction: float, output_col: str, key: str = "line_no"
) -> DataFrame:
    """Flag the last ``fraction`` of the rows in key order, rounding the row count up."""
    head_count = int((1 - Fraction(str(fraction))) * df.count())
    return with_rank(df, [key], output_col).withColumn(
        output_col, col(output_col) >= head_count
    )


def with_stratified_folds(
    df: DataFrame, num_folds: int = NUM_FOLDS, seed: int = SEED, key: str = "line_no"
) -> DataFrame:
    """Randomly assign rows to stratified folds whose sizes differ by at most one row per label.

    Only the keys and labels are ranked and materialized, regardless of row width.
    """
    ranked = with_rank(
        df.select(key, "label"), ["label", draw(key, seed, "folds"), key], "fold"
    )
    assignments = ranked.select(
        key, (col("fold") % num_folds).cast("int").alias("fold")
    )
    return select_columns(df.join(assignments, key), [*df.columns, "fold"])


def with_split_roles(
    df: DataFrame, keep_negatives: float = 1.0, seed: int = SEED
) -> DataFrame:
    """Add ``role``: ``score`` if unlabelled, ``dropped`` if excluded by downsampling, else ``valid`` or ``fit``.

    For each label, 20% of the sampled rows are assigned to validation, to within one row.
    """
    labelled, unlabelled = split_labelled(df)
    is_sampled = in_downsample(keep_negatives, seed)
    sampled = with_stratified_folds(labelled.filter(is_sampled), seed=seed)
    role = when(col("fold") == 0, "valid").otherwise("fit")
    return (
        sampled.select(*df.columns, role.alias("role"))
        .unionByName(labelled.filter(~is_sampled).withColumn("role", lit("dropped")))
        .unionByName(unlabelled.withColumn("role", lit("score")))
    )


def holdout_role(fraction: float, seed: int = SEED) -> Column:
    """Return ``score`` if unlabelled, otherwise ``valid`` with probability ``fraction``, else ``fit``."""
    return (
        when(col("label").isNull(), "score")
        .when(in_holdout(fraction, seed), "valid")
        .otherwise("fit")
    )
