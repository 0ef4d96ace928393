"""Tests that distributed ranks and cumulative sums match locally computed results."""

import random
from itertools import accumulate

from pyspark.sql.functions import col, desc

from beckon.operators.ranking import (
    first_per_key,
    top_n_per_key,
    with_rank,
    with_exclusive_cumsum,
)
from tests.odd_tables import EDGE_CASE_STRINGS
from tests.support import get_query_plan, collect_sorted_rows


def test_ranks_are_consecutive_in_code_point_order(frame, many_partitions):
    ids = [f"M{number}" for number in range(500)] + EDGE_CASE_STRINGS
    ranked = with_rank(frame("id string", *zip(ids)), ["id"], "rank", start=1)
    assert len(ranked.inputFiles()) > 1
    assert collect_sorted_rows(ranked, "rank", "id") == list(
        enumerate(sorted(ids), start=1)
    )


def test_exclusive_cumsum_resets_per_group(frame, many_partitions):
    rng = random.Random(1)
    groups = {
        name: [rng.randint(0, 9) for _ in range(size)]
        for name, size in ((None, 40), ("a", 1), ("b", 400))
    }
    rows = [
        (name, index, weight)
        for name, weights in groups.items()
        for index, weight in enumerate(weights)
    ]
    expected = [
        total
        for weights in groups.values()
        for total in accumulate(weights[:-1], initial=0)
    ]
    totals = with_exclusive_cumsum(
        frame("name string, place int, n int", *rows), ["name"], "place", "n", "before"
    )
    assert [row[3] for row in collect_sorted_rows(totals)] == expected


def test_top_n_per_key_applies_partial_limit_before_shuffle(spark):
    top_df = top_n_per_key(
        spark.range(100).withColumn("key", col("id") % 2), ["key"], [desc("id")], 2
    )
    assert collect_sorted_rows(top_df, "key", "position", "id") == [
        (0, 1, 98),
        (0, 2, 96),
        (1, 1, 99),
        (1, 2, 97),
    ]
    assert "row_number(), 2, Partial" in get_query_plan(top_df, "simple")


def test_first_per_key_preserves_entire_row_and_is_idempotent(frame):
    first_df = first_per_key(
        frame("key int, n int, note string", (1, 2, "late"), (1, 1, None)),
        ["key"],
        ["n"],
    )
    assert (
        collect_sorted_rows(first_df)
        == collect_sorted_rows(first_per_key(first_df, ["key"], ["n"]))
        == [(1, 1, None)]
    )
