import random
import re
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, xxhash64
from xxhash import xxh64_intdigest

from beckon.llm.hamming import fit_allocator, hamming_links
from beckon.llm.queries import simhash_duplicates
from beckon.llm.runtime import configure_session
from beckon.llm.simhash import drop_near_duplicates, fingerprint, simhash_groups
from tests.llm.support import least_reachable, random_text
from tests.support import read_rows, collect_sorted_rows


def reference_fingerprint(text, shingle_size=3):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + shingle_size]
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_pairs_within_distance(codes, distance):
    return [
        (a, b)
        for a, b in combinations(codes, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]


def make_skewed_fingerprints(rng):
    """Generate random walks that flip a few bits per step. A third start from codes with the same low 40 bits."""
    codes = set()
    for walk_index in range(150):
        code = rng.getrandbits(64) if walk_index % 3 else rng.getrandbits(24) << 40
        for _ in range(6):
            code ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            codes.add(code - 2**63)
    return sorted(codes)


@settings(deadline=None)
@given(st.text("aBÉé \t\n\x0b\x1c\x85\xa0"), st.integers(1, 5))
def test_fingerprint_matches_reference(text, shingle_size):
    assert fingerprint(text.encode(), shingle_size) == reference_fingerprint(
        text, shingle_size
    )


def test_long_texts_keep_shingles_across_chunk_boundaries(spark):
    gap = " " * 200_000
    for text in (
        random_text(random.Random(1), 40_000),
        f"a{gap}b{gap}",
        f"a{gap}b{gap}c{gap}d{gap}",
        "x" * 200_000,
    ):
        assert fingerprint(text.encode()) == reference_fingerprint(text)
    assert (
        fingerprint(b"A b")
        == spark.range(1).select(xxhash64(lit("a b"))).first()[0] % 2**64
    )


@pytest.mark.parametrize("distance", [2, 7])
def test_connected_components_match_brute_force(frame, distance):
    codes = make_skewed_fingerprints(random.Random(distance))
    edges = collect_sorted_rows(
        hamming_links(frame("code long", *zip(codes)), distance, tile_rows=100)
    )
    assert least_reachable(codes, edges) == least_reachable(
        codes, find_pairs_within_distance(codes, distance)
    )


def test_allocator_groups_correlated_bits_and_skips_skewed_partition(spark, frame):
    configure_session(spark)
    rng = random.Random(2)
    correlated_bits = set(range(0, 63, 3))
    mask = sum(1 << bit for bit in correlated_bits)
    codes = [
        (rng.getrandbits(64) & ~mask | mask * (n % 2)) - 2**63 for n in range(3000)
    ]
    allocator = fit_allocator(frame("code long", *zip(codes)), 2)
    assert set(allocator.partitions[0]) == correlated_bits and sorted(
        sum(allocator.partitions, ())
    ) == list(range(64))

    sample = np.array([*codes[:20], *(rng.getrandbits(63) for _ in range(20))])
    thresholds = allocator.thresholds(sample)
    costs = allocator.costs(sample)
    assert (
        (thresholds.sum(axis=0) == 0).all()
        and (thresholds[0, :20] == -1).all()
        and not thresholds[:, 20:].any()
    )
    valid_choices = [
        np.array(choice)
        for choice in product(range(-1, 3), repeat=3)
        if sum(choice) == 0
    ]
    min_costs = np.min(
        [costs[range(3), choice + 1].sum(axis=0) for choice in valid_choices], axis=0
    )
    assert np.allclose(
        np.take_along_axis(costs, thresholds[:, None] + 1, axis=1).sum(axis=0),
        min_costs,
    )

    near_duplicates = [
        code ^ sum(1 << bit for bit in rng.sample(range(63), 2)) for code in codes[:300]
    ]
    edges = collect_sorted_rows(
        hamming_links(frame("code long", *zip(codes + near_duplicates)), 2)
    )
    assert set(map(frozenset, edges)) == set(
        map(frozenset, zip(codes, near_duplicates, strict=False))
    )


def test_query_matches_brute_force(spark, medium_dir):
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in read_rows(medium_dir, "documents")
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    component_ids = least_reachable(fingerprints, edges)
    expected = sorted(
        (doc_id, f"{code:016x}", component_ids[doc_id])
        for doc_id, code in fingerprints.items()
    )
    assert collect_sorted_rows(simhash_duplicates(spark, medium_dir)) == expected


def test_edge_case_rows_are_grouped_and_deduplicated(frame):
    long_text = random_text(random.Random(3), 30_000)
    rows = [
        *[(1, None), (2, ""), (3, " \n")],
        *[(4, "Said twice"), (4, "Said twice"), (None, "said  TWICE")],
        *[
            (6, long_text),
            (5, f"{long_text} more"),
            (4, "another text under a used id"),
        ],
        *[(None, "never named")] * 2,
    ]
    docs = frame(
        "doc_id long, text string, key int, component_id int",
        *[(*row, 8, 9) for row in rows],
    )
    expected_with_ids = [(1, 1), (2, 1), (3, 1), (4, 4), (4, 4), (4, 4), (5, 5), (6, 5)]
    assert collect_sorted_rows(simhash_groups(docs), "doc_id", "component_id") == [
        (None, None),
        (None, None),
        (None, 4),
        *expected_with_ids,
    ]
    assert collect_sorted_rows(drop_near_duplicates(docs)) == [
        (*rows[index], 8, 9) for index in (9, 0, 3, 8, 7)
    ]


def test_empty_input_returns_no_rows(frame):
    assert simhash_groups(frame("doc_id long, text string")).count() == 0
