"""Exact top-k inner product search using distributed selection on score histograms."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    ceil,
    col,
    collect_list,
    desc,
    expr,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    size,
    sqrt,
    struct,
    transform,
    when,
)

from beckon.llm.arrays import is_finite, row_chunks, to_matrix
from beckon.llm.runtime import configure_session
from beckon.llm.tiles import cogroup_in_tiles
from beckon.operators.ranking import top_n_per_key
from beckon.storage.scratch import pin

# Integer sums are exact in doubles up to _MAX_EXACT_DOUBLE. Differences of scores up to _MAX_SCORE fit in a long.
_MAX_EXACT_DOUBLE = 2**52
_MAX_SCORE = 2**62 - 2**40
_NO_SCORE = np.iinfo(np.int64).min


def quantise(vector: Column, scale: int) -> Column:
    """Quantise each component x to floor(scale * x). Return null if any component is null or non-finite."""
    return when(
        is_finite(vector), transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def top_k(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    bins: int = 1024,
    tile_rows: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Ids and vectors must be integers; see ``quantise``. Each query tracks an interval containing its k-th score.
    Each pass scores query blocks against candidate blocks, aggregates a histogram of ``bins`` bins per interval,
    and narrows the interval to the bin containing the k-th score. Once every interval contains only top-k scores
    or a single value, a final pass emits the qualifying candidates. The score matrix is recomputed on each pass
    and is never stored or shuffled.

    Ties are broken by ascending id. Candidates with the query's own id are excluded, and a query with fewer than
    ``k`` other candidates returns them all. Rows with a null id, vector or component are dropped. Short vectors
    are zero-padded. Queries are deduplicated, but each duplicate candidate row gets its own rank. Other columns
    are ignored, and the result is empty if either input is. Raises ValueError if scores could overflow.
    """
    if k < 1 or bins < 2:
        raise ValueError("k must be at least 1 and bins at least 2")
    configure_session(candidates_df.sparkSession)
    items_df = _stage(_filter_valid_vectors(candidates_df, id_col, vector_col))
    probes_df = _stage(_filter_valid_vectors(queries_df, id_col, vector_col).distinct())
    (item_width, item_norm), (query_width, query_norm) = _max_width_and_norm(
        items_df
    ), _max_width_and_norm(probes_df)
    if item_norm * query_norm > _MAX_SCORE:
        raise ValueError(
            "Inner products of these vectors may not fit 64 bits; quantise them more coarsely"
        )
    dtype = np.float64 if item_norm * query_norm < _MAX_EXACT_DOUBLE else np.int64
    scorer = _Scorer(max(item_width, query_width), dtype, bins)

    # Cauchy-Schwarz bound, with a tolerance for rounding error in the norms.
    bound = ceil(col("norm") * (item_norm * (1 + 1e-9)))
    pending_df = probes_df.withColumns(
        {"low": -bound, "high": bound, "wanted": lit(k).cast("long")}
    ).drop("norm")
    converged = [pending_df.limit(0)]
    while not pending_df.isEmpty():
        hits_df = cogroup_in_tiles(
            items_df,
            pending_df,
            scorer.histograms,
            "node long, bin long, hits long",
            tile_rows,
        )
        narrowed_df = pin(_narrow_score_intervals(pending_df, hits_df, bins))
        converged.append(narrowed_df.filter("located").drop("located"))
        pending_df = narrowed_df.filter(~col("located")).drop("located")

    schema = "node long, query_id long, vec_id long, score long"
    matches_df = cogroup_in_tiles(
        items_df,
        reduce(DataFrame.unionByName, converged),
        scorer.winners,
        schema,
        tile_rows,
    )
    ranked_df = top_n_per_key(
        matches_df, ["node"], [desc("score"), "vec_id"], k, "rank"
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    if df.schema[vector_col].dataType.elementType.typeName() not in (
        "byte",
        "short",
        "integer",
        "long",
    ):
        raise TypeError(f"{vector_col} must hold integers; quantise it first")
    vectors_df = df.select(
        col(id_col).cast("long").alias("id"), col(vector_col).alias("vector")
    )
    return vectors_df.filter(col("id").isNotNull() & is_finite(col("vector")))


def _stage(df: DataFrame) -> DataFrame:
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    extra_cols = {
        "norm": sqrt(squared_norm),
        "node": monotonically_increasing_id(),
        "cell": lit(0),
    }
    return pin(df.withColumns(extra_cols))


def _max_width_and_norm(df: DataFrame) -> tuple[int, float]:
    width, norm = df.agg(F.max(size("vector")), F.max("norm")).first()
    return width or 0, norm or 0.0


def _narrow_score_intervals(
    pending_df: DataFrame, hits_df: DataFrame, bins: int
) -> DataFrame:
    """Narrow each interval to the bin containing the k-th score, reducing ``wanted`` by the count in higher bins."""
    descending_bins = Window.partitionBy("node").orderBy(desc("bin"))
    histogram_df = hits_df.groupBy("node", "bin").agg(F.sum("hits").alias("hits"))
    cumulative_df = (
        histogram_df.withColumn(
            "above", F.sum("hits").over(descending_bins) - col("hits")
        )
        .groupBy("node")
        .agg(collect_list(struct("bin", "hits", "above")).alias("steps"))
    )
    cutoff_bin = array_min(
        F.filter("steps", lambda entry: entry["above"] < col("wanted"))
    )
    bin_width = expr(f"(high - low) div {bins} + 1")
    return (
        pending_df.join(cumulative_df, "node")
        .withColumns({"step": cutoff_bin, "width": bin_width})
        .withColumn("low", col("low") + col("step.bin") * col("width"))
        .withColumn("high", least("high", col("low") + col("width") - 1))
        .withColumn("wanted", col("wanted") - col("step.above"))
        .withColumn(
            "located", (col("width") == 1) | (col("step.hits") <= col("wanted"))
        )
        .drop("steps", "step", "width")
    )


@dataclass(frozen=True)
class _Scorer:
    """Histogram and final selection passes over one tile of candidates and queries."""

    width: int
    dtype: type
    bins: int

    def histograms(self, items: pa.Table, queries: pa.Table) -> dict:
        """Count scores per query and bin, pruning bins with at least ``wanted`` scores above them in this tile."""
        results = []
        for rows, scores, low, high, wanted in self._score(items, queries):
            query_idx, item_idx = np.nonzero((scores >= low) & (scores <= high))
            bin_idx = (scores[query_idx, item_idx] - low[query_idx, 0]) // (
                (high - low) // self.bins + 1
            )[query_idx, 0]
            counts = np.bincount(
                query_idx * self.bins + bin_idx, minlength=len(scores) * self.bins
            )
            counts = counts.reshape(-1, self.bins)
            counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
            query_idx, bin_idx = np.nonzero((counts > 0) & (counts_above < wanted))
            results.append(
                (query_idx + rows.start, bin_idx, counts[query_idx, bin_idx])
            )
        query_idx, bin_idx, counts = map(np.concatenate, zip(*results, strict=True))
        return {"node": queries["node"].take(query_idx), "bin": bin_idx, "hits": counts}

    def winners(self, items: pa.Table, queries: pa.Table) -> dict:
        """Select all candidates scoring above the interval, plus up to ``wanted`` within it by ascending id."""
        items, results = items.sort_by("id"), []
        for rows, scores, low, high, wanted in self._score(items, queries):
            in_interval = (scores >= low) & (scores <= high)
            query_idx, item_idx = np.nonzero(
                (scores > high) | (in_interval & (in_interval.cumsum(axis=1) <= wanted))
            )
            results.append(
                (query_idx + rows.start, item_idx, scores[query_idx, item_idx])
            )
        query_idx, item_idx, selected_scores = map(
            np.concatenate, zip(*results, strict=True)
        )
        return {
            "node": queries["node"].take(query_idx),
            "query_id": queries["id"].take(query_idx),
            "vec_id": items["id"].take(item_idx),
            "score": selected_scores,
        }

    def _score(self, items: pa.Table, queries: pa.Table) -> Iterator[tuple]:
        """Yield each query batch's row slice, score matrix, and ``low``, ``high`` and ``wanted`` column vectors."""
        item_vectors = to_matrix(items["vector"], self.width, self.dtype)
        query_vectors = to_matrix(queries["vector"], self.width, self.dtype)
        item_ids = items["id"].to_numpy()
        query_ids, *state = (
            queries[name].to_numpy()[:, None]
            for name in ("id", "low", "high", "wanted")
        )
        for rows in row_chunks(queries.num_rows, max(items.num_rows, self.bins)):
            scores = (query_vectors[rows] @ item_vectors.T).astype(np.int64)
            scores[query_ids[rows] == item_ids] = _NO_SCORE
            yield rows, scores, *(column[rows] for column in state)
