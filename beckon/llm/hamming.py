"""Hamming distance self-join of 64-bit codes using the general pigeonhole principle (Qin et al., 2018).

Split the bits into m partitions and assign them thresholds of at least -1 that sum to distance - m + 1. Two
codes within the distance are then within the threshold of at least one partition. Any such allocation has
full recall, so each code uses its own lowest-cost allocation and avoids probing hot buckets.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, pmod, posexplode, xxhash64

from beckon.llm.arrays import PAIRS_PER_CHUNK, lengths_to_offsets, row_chunks
from beckon.llm.components import union_sets
from beckon.llm.runtime import configure_session
from beckon.llm.tiles import cogroup_in_tiles
from beckon.storage.scratch import pin

BITS = 64

# Beyond this threshold a partition has too many buckets to probe; more partitions are used instead.
_MAX_THRESHOLD = 2
# Candidate counts are estimated from exact histograms of at most this many bits, assumed to be independent.
_HISTOGRAM_BITS = 12
# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 20.0


@dataclass(frozen=True)
class Allocator:
    """Cost-based allocator of thresholds to bit partitions.

    For each segment of a partition, ``shares`` holds the fraction of codes at distance 0, 1 and 2 from any value.
    """

    partitions: tuple[tuple[int, ...], ...]
    shares: tuple[tuple[np.ndarray, ...], ...]
    count: int
    distance: int

    def costs(self, codes: np.ndarray) -> np.ndarray:
        """Estimate the probe and verification cost for each partition, threshold (starting at -1) and code."""
        radii = range(_MAX_THRESHOLD + 1)
        costs = np.zeros((len(self.partitions), len(radii) + 1, len(codes)))
        for partition_id, (bits, tables) in enumerate(
            zip(self.partitions, self.shares, strict=True)
        ):
            selectivity = [1.0 if radius == 0 else 0.0 for radius in radii]
            for segment, table in zip(_split_bits(bits), tables, strict=True):
                segment_selectivity = table[:, _extract_bits(codes, segment)]
                selectivity = [
                    sum(
                        selectivity[r - k] * segment_selectivity[k]
                        for k in range(r + 1)
                    )
                    for r in radii
                ]
            probe_counts = np.cumsum([math.comb(len(bits), radius) for radius in radii])
            costs[partition_id, 1:] = (
                self.count * np.cumsum(selectivity, axis=0)
                + _PROBE_COST * probe_counts[:, None]
            )
        return costs

    def thresholds(self, codes: np.ndarray) -> np.ndarray:
        """Return the lowest-cost valid thresholds, with one row per partition and one column per code.

        Uses dynamic programming over a budget of distance + 1 units, of which a threshold t consumes t + 1.
        ``min_cost[u]`` is the minimum cost of using u units so far.
        """
        budget = self.distance + 1
        min_cost = np.full((budget + 1, len(codes)), np.inf)
        min_cost[0] = 0
        choices = []
        for cost in self.costs(codes):
            options = np.full((len(cost), *min_cost.shape), np.inf)
            for used in range(min(len(cost), budget + 1)):
                options[used, used:] = min_cost[: budget + 1 - used] + cost[used]
            choices.append(options.argmin(axis=0))
            min_cost = options.min(axis=0)
        remaining = np.full(len(codes), budget)
        allocations = []
        for choice in reversed(choices):
            allocations.append(choice[remaining, np.arange(len(codes))])
            remaining = remaining - allocations[-1]
        return np.array(allocations[::-1]) - 1

    def probes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit a probe row for each code, partition and bucket within the allocated threshold."""
        for batch in batches:
            codes = batch.column(0).to_numpy()
            for partition_id, allocated in enumerate(self.thresholds(codes)):
                bits = self.partitions[partition_id]
                for threshold in range(_MAX_THRESHOLD + 1):
                    probe_codes = codes[allocated == threshold]
                    flip_masks = _flip_masks(bits, threshold)
                    for rows in row_chunks(len(probe_codes), len(flip_masks)):
                        buckets = (
                            probe_codes[rows, None] & _bit_mask(bits) ^ flip_masks
                        ).ravel()
                        columns = [
                            probe_codes[rows].repeat(len(flip_masks)),
                            np.full(len(buckets), partition_id, np.int32),
                            buckets,
                        ]
                        yield pa.record_batch(columns, ["node", "part", "bucket"])


def hamming_links(
    codes: DataFrame, distance: int, tile_rows: int = 65_536
) -> DataFrame:
    """Return (``node``, ``root``) edges with the same connected components as all pairs within ``distance`` bits.

    ``codes`` has one long column of distinct codes and is scanned several times. Buckets are hashed into cells,
    oversized cells are split into tiles, and each tile verifies its candidates and returns only a spanning forest.
    """
    if not 0 <= distance < BITS:
        raise ValueError(f"distance must be from 0 to {BITS - 1}")
    configure_session(codes.sparkSession)
    codes = codes.toDF("node")
    allocator = fit_allocator(codes, distance)
    num_cells = 2 * allocator.count * len(allocator.partitions) // tile_rows + 1
    cell = pmod(xxhash64("part", "bucket"), lit(num_cells))

    index_buckets = array(
        *[
            col("node").bitwiseAND(lit(int(_bit_mask(bits))))
            for bits in allocator.partitions
        ]
    )
    index_side = codes.select(
        "node", posexplode(index_buckets).alias("part", "bucket")
    ).withColumn("cell", cell)
    probe_side = pin(
        codes.mapInArrow(allocator.probes, "node long, part int, bucket long")
    ).withColumn("cell", cell)
    return cogroup_in_tiles(
        index_side,
        probe_side,
        partial(_verify_candidates, distance=distance),
        "node long, root long",
        tile_rows,
    )


def fit_allocator(codes: DataFrame, distance: int) -> Allocator:
    """Choose the bit partitions and compute their histograms, in two passes over all codes."""
    moments = _sum_over_batches(codes, _bit_moments, (BITS + 1) ** 2).reshape(
        BITS + 1, -1
    )
    count = int(moments[BITS, BITS])
    # With about log2(count) bits per partition, a typical bucket holds about one code.
    target_partitions = round(BITS / math.log2(max(count, 2)))
    num_partitions = min(
        max(target_partitions, math.ceil((distance + 1) / (_MAX_THRESHOLD + 1))),
        distance + 1,
    )
    partitions = group_correlated_bits(_correlations(moments), num_partitions)

    segments = [segment for bits in partitions for segment in _split_bits(bits)]
    offsets = lengths_to_offsets([1 << len(segment) for segment in segments])
    counts = _sum_over_batches(
        codes, partial(_histograms, pieces=segments), offsets[-1]
    )
    tables = (
        _shares_by_radius(histogram / max(count, 1))
        for histogram in np.split(counts, offsets[1:-1])
    )
    fractions = tuple(
        tuple(next(tables) for _ in _split_bits(bits)) for bits in partitions
    )
    return Allocator(partitions, fractions, count, distance)


def group_correlated_bits(
    correlations: np.ndarray, num_partitions: int
) -> tuple[tuple[int, ...], ...]:
    """Build equal-sized partitions by greedily adding the unassigned bits most correlated with each.

    This concentrates data skew in a few partitions, which an allocation can then skip.
    """
    abs_corr = np.abs(correlations) * (1 - np.eye(BITS))
    unassigned, partitions = list(range(BITS)), []
    for remaining in range(num_partitions, 0, -1):
        size = len(unassigned) // remaining
        bits = [
            unassigned.pop(
                int(abs_corr[np.ix_(unassigned, unassigned)].max(axis=1).argmax())
            )
        ]
        while len(bits) < size:
            bits.append(
                unassigned.pop(
                    int(abs_corr[np.ix_(unassigned, bits)].sum(axis=1).argmax())
                )
            )
        partitions.append(tuple(bits))
    return tuple(partitions)


def _verify_candidates(residents: pa.Table, visitors: pa.Table, distance: int) -> dict:
    """Join probes (``visitors``) to indexed codes (``residents``) by bucket and union pairs within ``distance``."""
    combined = pa.concat_tables([residents, visitors], promote_options="default")
    nodes, node_idx = np.unique(combined["node"].to_numpy(), return_inverse=True)
    bucket_ids = (
        np.unique(combined["bucket"].to_numpy(), return_inverse=True)[1] * BITS
        + combined["part"].to_numpy()
    )
    # Every code's probes cover all its neighbours, so it only needs to check those that sort before it.
    index_keys, probe_keys = np.split(
        bucket_ids * len(nodes) + node_idx, [residents.num_rows]
    )
    index_keys.sort()
    bucket_starts = index_keys.searchsorted(probe_keys - probe_keys % len(nodes))
    candidate_counts = index_keys.searchsorted(probe_keys) - bucket_starts
    index_nodes = index_keys % len(nodes)
    probe_nodes = probe_keys % len(nodes)
    offsets = lengths_to_offsets(candidate_counts)

    codes = nodes.view(np.uint64)
    roots = np.arange(len(nodes))
    chunk_bounds = offsets.searchsorted(
        np.arange(0, offsets[-1] + PAIRS_PER_CHUNK, PAIRS_PER_CHUNK)
    ).clip(max=len(probe_keys))
    for start, end in zip(chunk_bounds[:-1], chunk_bounds[1:], strict=True):
        probe = np.arange(start, end).repeat(candidate_counts[start:end])
        src = probe_nodes[probe]
        dst = index_nodes[
            bucket_starts[probe]
            + np.arange(offsets[start], offsets[end])
            - offsets[probe]
        ]
        is_match = np.bitwise_count(codes[src] ^ codes[dst]) <= distance
        union_sets(roots, src[is_match], dst[is_match])
    non_root = roots != np.arange(len(nodes))
    return {"node": nodes[non_root], "root": nodes[roots[non_root]]}


def _sum_over_batches(codes: DataFrame, count_fn, size: int) -> np.ndarray:
    """Apply ``count_fn``, which returns ``size`` counts, to each batch of codes and sum the results."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (count_fn(batch.column(0).to_numpy()) for batch in batches),
            np.zeros(size, np.int64),
        )
        nonzero_idx = np.flatnonzero(counts)
        yield pa.record_batch({"slot": nonzero_idx, "hits": counts[nonzero_idx]})

    sums = (
        codes.mapInArrow(aggregate_partition, "slot long, hits long")
        .groupBy("slot")
        .sum("hits")
        .toArrow()
    )
    total = np.zeros(size, np.int64)
    total[sums[0].to_numpy()] = sums[1].to_numpy()
    return total


def _bit_moments(codes: np.ndarray) -> np.ndarray:
    """Return the flattened co-occurrence matrix of set bits, including an extra bit that is always set."""
    bits = np.column_stack([codes[:, None] >> np.arange(BITS) & 1, np.ones(len(codes))])
    return (bits.T @ bits).astype(np.int64).ravel()


def _correlations(moments: np.ndarray) -> np.ndarray:
    joint_probs = moments / max(moments[BITS, BITS], 1)
    means = joint_probs[BITS, :BITS]
    stddevs = np.sqrt(means * (1 - means))
    # Constant bits are as redundant as perfectly correlated bits.
    return (joint_probs[:BITS, :BITS] - np.outer(means, means) + 1e-12) / (
        np.outer(stddevs + 1e-6, stddevs + 1e-6)
    )


def _histograms(codes: np.ndarray, pieces: Sequence[np.ndarray]) -> np.ndarray:
    return np.concatenate(
        [
            np.bincount(_extract_bits(codes, segment), minlength=1 << len(segment))
            for segment in pieces
        ]
    )


def _shares_by_radius(frequencies: np.ndarray) -> np.ndarray:
    """Convert relative frequencies to the fraction of codes at distance exactly 0, 1 and 2 from each value."""
    values = np.arange(len(frequencies))
    table = np.vstack([frequencies, np.zeros((_MAX_THRESHOLD, len(frequencies)))])
    for bit in range(len(frequencies).bit_length() - 1):
        table[1:] += table[:-1, values ^ 1 << bit]
    return table


def _split_bits(bits: Sequence[int]) -> list[np.ndarray]:
    return np.array_split(bits, math.ceil(len(bits) / _HISTOGRAM_BITS))


def _extract_bits(codes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return sum((codes >> bit & 1) << position for position, bit in enumerate(bits))


def _bit_mask(bits: Sequence[int]) -> np.int64:
    return np.uint64(sum(1 << bit for bit in bits)).astype(np.int64)


@cache
def _flip_masks(bits: tuple[int, ...], threshold: int) -> np.ndarray:
    return np.array(
        [
            _bit_mask(subset)
            for size in range(threshold + 1)
            for subset in combinations(bits, size)
        ]
    )
