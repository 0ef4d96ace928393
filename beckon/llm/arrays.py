"""Vector, list and hashing helpers shared by several operators."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, forall, lit

# Approximate limit on the number of pairs a task compares at a time.
PAIRS_PER_CHUNK = 1 << 20


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-null and has no null, NaN or infinite component."""
    all_finite = forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
    )
    return coalesce(all_finite, lit(False))


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype: type = np.float64
) -> np.ndarray:
    """Build a matrix with one row per vector, zero-padded to ``width``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), width), dtype)
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offsets of consecutive segments with these lengths, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def row_chunks(num_rows: int, num_columns: int) -> Iterator[slice]:
    """Split the rows of a matrix into slices of about ``PAIRS_PER_CHUNK`` cells each."""
    step = max(1, PAIRS_PER_CHUNK // max(1, num_columns))
    return (slice(start, start + step) for start in range(0, num_rows, step))


def splitmix64(values: np.ndarray, seed: int) -> np.ndarray:
    """Apply a seeded bijective hash to 64-bit integers, using the SplitMix64 generator's output function."""
    mixed = values.astype(np.uint64) + np.uint64(
        (seed + 1) * 0x9E3779B97F4A7C15 % 2**64
    )
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)
