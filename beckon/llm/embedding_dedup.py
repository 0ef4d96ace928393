"""Near-duplicate detection for embeddings. Binary codes select candidate pairs for exact cosine similarity."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    exists,
    explode,
    first,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
)

from beckon.llm.arrays import is_finite, row_chunks, to_list_array, to_matrix
from beckon.llm.binary_codes import Quantiser
from beckon.llm.components import union_sets, with_component_id
from beckon.llm.runtime import configure_session
from beckon.llm.tiles import cogroup_in_tiles
from beckon.operators.joins import lookup_join
from beckon.storage.scratch import pin

# Allows for rounding error, since codes are compared in single precision.
_ROUNDING_TOLERANCE = 1e-4


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    confidence: float = 4.5,
    seed: int = 0,
    tile_rows: int = 16_384,
) -> DataFrame:
    """Link vectors with cosine similarity of at least ``threshold`` and keep one per connected component.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of other rows linked directly),
    ``component_id`` (the minimum id in the component) and ``kept`` (whether that is the row's own id).

    1. Identical vectors are deduplicated into one node, which stores a binary code and its correction factor.
    2. About sqrt(n) random directions define cells. Each node is indexed in the cell of its nearest direction
       (its home cell) and also probes cells that are almost as close, so work scales as n^1.5 rather than n^2.
    3. Each cell estimates similarities between its indexed vectors and the probing codes. Only nodes in a pair
       whose confidence bound reaches the threshold have their vectors shuffled for a double-precision check.

    There are no false positives. Steps 2 and 3 allow for ``confidence`` standard deviations of random error: by
    default they miss fewer than one in 10,000 pairs right at the threshold, and far fewer above it. Links are
    counted and reduced to a spanning forest within bounded tiles, so large groups are never expanded into pairs.

    Vectors that are null, zero or contain a null or non-finite element are never linked. Short vectors are
    zero-padded. Duplicate rows link to each other and get the same result. A row with a null id is linked
    normally but is never kept. Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    configure_session(vectors.sparkSession)
    vector = col("vector")
    is_valid = is_finite(vector) & exists(vector, lambda x: x != 0)
    digest = struct(
        xxhash64(vector).alias("low"), xxhash64(lit(1), vector).alias("high")
    )
    rows = vectors.select(col(id_col).alias("vec_id"), col(vector_col).alias("vector"))
    rows = rows.withColumn("digest", when(is_valid, digest))

    valid_rows = rows.filter(col("digest").isNotNull())
    count, dimensions = valid_rows.agg(F.count("*"), F.max(size(vector))).first()
    search = _Search(
        Quantiser(dimensions or 1, seed), math.isqrt(count) + 1, threshold, confidence
    )
    nodes = _build_index(valid_rows, search)
    tile_links = pin(_link_similar_vectors(nodes, search, tile_rows))

    degrees = tile_links.groupBy("node").agg(F.sum("links").alias("links"))
    components = with_component_id(
        nodes.select("node", "first_id", "digest", "copies"),
        tile_links.select("node", "root"),
    )
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    results = components.join(degrees, "node", "left").select(
        "digest", n_links.alias("n_links"), "component_id"
    )
    component_id = coalesce("component_id", "vec_id")
    return lookup_join(rows.select("vec_id", "digest"), results, ["digest"]).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
    )


def _build_index(rows: DataFrame, search: "_Search") -> DataFrame:
    """Materialize one row per distinct vector with its code, correction factor, home cell and probed cells."""

    @arrow_udf("code array<long>, factor float, home long, cells array<long>")
    def encode_udf(vectors: pa.Array) -> pa.Array:
        return search.describe(vectors)

    distinct = rows.groupBy("digest").agg(
        first("vector").alias("vector"),
        F.min("vec_id").alias("first_id"),
        F.count("*").alias("copies"),
    )
    encoded = distinct.withColumn("entry", encode_udf("vector")).select(
        *distinct.columns, "entry.*"
    )
    return pin(encoded.withColumn("node", monotonically_increasing_id()))


def _link_similar_vectors(
    nodes: DataFrame, search: "_Search", tile_rows: int
) -> DataFrame:
    """Return one row per tile and linked ``node``, with its linked row count (``links``) and local ``root``."""
    index_side = nodes.select(col("home").alias("cell"), "node", "vector")
    probe_codes = nodes.select(explode("cells").alias("cell"), "node", "code", "factor")
    screened = cogroup_in_tiles(
        index_side,
        probe_codes,
        search.screen,
        "cell long, node long, lives boolean",
        tile_rows,
    )
    candidates = pin(screened.distinct().join(nodes.drop("digest", "first_id"), "node"))
    index_side = candidates.filter("lives").select(
        "cell", "node", "vector", "copies", "cells"
    )
    probe_side = candidates.filter(~col("lives")).drop("lives", "cells")
    return cogroup_in_tiles(
        index_side,
        probe_side,
        search.verify,
        "node long, links long, root long",
        tile_rows,
    )


@dataclass(frozen=True)
class _Search:
    """Parameters and executor-side logic for encoding vectors, assigning them to cells and comparing them."""

    quantiser: Quantiser
    cells: int
    threshold: float
    confidence: float

    def describe(self, vectors: pa.Array) -> pa.StructArray:
        """Encode a batch of vectors and assign each a home cell and the cells to probe.

        If two linked vectors have different home cells, their score gaps between those cells sum to the projection
        of their difference onto the difference of two random directions. One gap is at most half of that sum.
        """
        unit_vectors = self._units(vectors)
        bits = self.quantiser.bits
        codes, factors = self.quantiser.encode(unit_vectors)
        rotated = self.quantiser.rotate(unit_vectors)
        directions = np.random.default_rng([self.quantiser.seed, 1]).standard_normal(
            (self.cells, bits), np.float32
        )
        directions /= np.linalg.norm(directions, axis=1, keepdims=True)
        margin = (
            self.confidence * math.sqrt((1 - self.threshold) / bits)
            + _ROUNDING_TOLERANCE
        )
        assignments = []
        for rows in row_chunks(len(unit_vectors), self.cells):
            scores = rotated[rows] @ directions.T
            is_probed = scores >= scores.max(axis=1, keepdims=True) - margin
            assignments.append(
                (scores.argmax(axis=1), np.nonzero(is_probed)[1], is_probed.sum(axis=1))
            )
        home_cells, probed_cells, probe_counts = map(
            np.concatenate, zip(*assignments, strict=True)
        )
        code_lists = to_list_array(codes.ravel(), np.full(len(codes), codes.shape[1]))
        return pa.StructArray.from_arrays(
            [
                code_lists,
                factors,
                home_cells,
                to_list_array(probed_cells, probe_counts),
            ],
            ["code", "factor", "home", "cells"],
        )

    def screen(self, index_side: pa.Table, probe_side: pa.Table) -> dict:
        """Return the nodes of a tile that belong to a candidate pair, based on their binary codes."""
        index_mask = np.zeros(index_side.num_rows, bool)
        probe_mask = np.zeros(probe_side.num_rows, bool)
        for rows, is_candidate in self._undecided(index_side, probe_side):
            index_mask |= is_candidate.any(axis=0)
            probe_mask[rows] = is_candidate.any(axis=1)
        nodes = np.concatenate(
            [
                index_side["node"].to_numpy()[index_mask],
                probe_side["node"].to_numpy()[probe_mask],
            ]
        )
        cell = np.full(len(nodes), index_side["cell"][0].as_py())
        return {
            "cell": cell,
            "node": nodes,
            "lives": np.arange(len(nodes)) < index_mask.sum(),
        }

    def verify(self, index_side: pa.Table, probe_side: pa.Table) -> dict:
        """Compute exact similarities for a tile's candidate pairs, then count and union the matches."""
        combined = pa.concat_tables([index_side, probe_side], promote_options="default")
        nodes = combined["node"].to_numpy()
        copies = combined["copies"].to_numpy()
        unit_vectors = self._units(combined["vector"])
        cell = index_side["cell"][0].as_py()
        home_cells = probe_side["home"].to_numpy()
        probed_cells = index_side["cells"].combine_chunks()
        reverse_probes = (
            pc.list_parent_indices(probed_cells).to_numpy() * self.cells
            + probed_cells.flatten().to_numpy()
        )
        link_counts = np.zeros(len(nodes), np.int64)
        roots = np.arange(len(nodes))
        for rows, is_candidate in self._undecided(index_side, probe_side):
            probe_rows = np.flatnonzero(is_candidate.any(axis=1))
            index_rows = np.flatnonzero(is_candidate.any(axis=0))
            probe_offset = index_side.num_rows + rows.start
            cosines = (
                unit_vectors[probe_offset + probe_rows] @ unit_vectors[index_rows].T
            )
            src, dst = np.nonzero(
                is_candidate[np.ix_(probe_rows, index_rows)]
                & (cosines >= self.threshold)
            )
            src = probe_offset + probe_rows[src]
            dst = index_rows[dst]
            # A pair can be found twice, within one cell or in both home cells. Count only the first occurrence.
            src_cell = home_cells[src - index_side.num_rows]
            already_counted = (src_cell < cell) & np.isin(
                dst * self.cells + src_cell, reverse_probes
            )
            should_count = np.where(
                src_cell == cell, nodes[src] < nodes[dst], ~already_counted
            )
            src, dst = src[should_count], dst[should_count]
            np.add.at(link_counts, src, copies[dst])
            np.add.at(link_counts, dst, copies[src])
            union_sets(roots, src, dst)
        is_linked = link_counts > 0
        return {
            "node": nodes[is_linked],
            "links": link_counts[is_linked],
            "root": nodes[roots[is_linked]],
        }

    def _undecided(
        self, index_side: pa.Table, probe_side: pa.Table
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each slice of probe rows with a mask of non-self pairs whose upper bound reaches the threshold."""
        rotated = self.quantiser.rotate(self._units(index_side["vector"]))
        codes = to_matrix(probe_side["code"], self.quantiser.bits // 64, np.int64)
        factors = probe_side["factor"].to_numpy()
        probe_nodes = probe_side["node"].to_numpy()
        index_nodes = index_side["node"].to_numpy()
        cutoffs = (
            self.threshold
            - _ROUNDING_TOLERANCE
            - self.quantiser.error_bound(factors, self.threshold, self.confidence)
        )
        for rows in row_chunks(len(probe_nodes), len(index_nodes)):
            estimates = self.quantiser.estimate(codes[rows], factors[rows], rotated)
            yield rows, (estimates >= cutoffs[rows, None]) & (
                probe_nodes[rows, None] != index_nodes
            )

    def _units(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        matrix = to_matrix(vectors, self.quantiser.width)
        # Scaling by a power of two is exact, and prevents overflow or underflow when squaring extreme values.
        matrix = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
