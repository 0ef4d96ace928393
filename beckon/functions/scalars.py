"""Scalar expressions: time conversions, reputation buckets and deterministic random numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, pmod, shiftrightunsigned, when, xxhash64

# Reputation buckets as (exclusive lower bound, inclusive upper bound, bucket). Bucket 1 is the closed range 1..10.
# Scores between 0 and 1 and between 300 and 400 have no bucket.
SCORE_BUCKETS = (
    (10, 100, 2),
    (100, 200, 3),
    (200, 300, 4),
    (400, 500, 5),
    (500, 600, 6),
    (600, float("inf"), 7),
)


def weekday(day_col: str) -> Column:
    """Return the day of the week from 0 to 6. Days are plain integers, so this is not aligned to a calendar."""
    return pmod(day_col, lit(7))


def to_epoch_hours(day_col: str, hour_col: str) -> Column:
    """Convert a day and hour to hours since day 0."""
    return col(day_col) * 24 + col(hour_col)


def score_bucket(column: str) -> Column:
    """Map a reputation score to its bucket. Scores of 0 or less are returned unchanged."""
    score = col(column)
    bucket = when(score <= 0, score).when(score.between(1, 10), 1.0)
    for lower, upper, bucket_id in SCORE_BUCKETS:
        bucket = bucket.when((score > lower) & (score <= upper), float(bucket_id))
    return bucket


def draw(key: str, seed: int, salt: str) -> Column:
    """Hash the row's key, the seed and the salt to a uniform number in [0, 1).

    Unlike ``rand``, the result is deterministic across repartitioning and task retries. Different salts
    produce independent draws.
    """
    return shiftrightunsigned(xxhash64(lit(f"{salt}:{seed}"), key), 11) / float(2**53)
