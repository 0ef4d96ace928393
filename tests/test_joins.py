"""Tests that lookup joins preserve rows and skewed join keys are split across tasks."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, md5, when

from beckon.operators.checks import DataCheckError, require_same_counts
from beckon.operators.joins import (
    lookup_join,
    lookup_join_all,
    join_tables,
    semi_join,
    with_group_stats,
)
from beckon.plans.embeddings import pair_text_cosine
from beckon.plans.history import match_answers_to_invites
from tests.support import get_query_plan, collect_sorted_rows, write_export

SCALED_DOWN_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
}


def test_lookup_join_preserves_unmatched_and_null_keys(frame, many_partitions):
    df = frame("key int, n int", (1, 1), (1, 2), (2, 3), (None, 4))
    lookup_df = frame("key bigint, name string", (1, "one"), (None, "none"))
    assert collect_sorted_rows(lookup_join(df, lookup_df, ["key"])) == [
        (None, 4, None),
        (1, 1, "one"),
        (1, 2, "one"),
        (2, 3, None),
    ]


def test_tables_are_joined_on_available_keys(frame):
    by_snapshot_member = frame("snapshot string, uid string, a int", ("train", "M1", 1))
    by_member = frame("uid string, b int", ("M1", 2), ("M3", 3))
    df = frame(
        "snapshot string, uid string",
        ("train", "M1"),
        ("train", "M1"),
        ("eval", "M1"),
        ("eval", "M2"),
    )
    expected = [
        ("eval", "M1", None, 2),
        ("eval", "M2", None, None),
        ("train", "M1", 1, 2),
        ("train", "M1", 1, 2),
    ]
    assert (
        collect_sorted_rows(
            lookup_join_all(df, {("snapshot", "uid"): [by_snapshot_member, by_member]})
        )
        == expected
    )
    assert collect_sorted_rows(
        join_tables([by_snapshot_member.drop("snapshot"), by_member], ["uid"])
    ) == [
        ("M1", 1, 2),
        ("M3", None, 3),
    ]


def test_semi_join_does_not_duplicate_rows(frame):
    df = frame("key int", (1,), (1,), (2,))
    keys_df = frame("key int", (1,), (1,), (3,))
    assert collect_sorted_rows(semi_join(df, keys_df, ["key"])) == [(1,), (1,)]


def test_skew_join_applies_across_consecutive_operations_on_same_key(
    spark, configured, many_partitions
):
    skewed_key = when(col("id") % 3 == 0, -1).otherwise(col("id"))
    df = spark.range(0, 90_000, numPartitions=12).select(
        skewed_key.alias("key"), md5(F.hex("id")).alias("payload")
    )
    counted = with_group_stats(df, ["key"], [count("*").alias("rows")])
    result = with_group_stats(
        counted, ["key"], [F.max("payload").alias("last")], over=df
    )
    summary = (
        result.groupBy("key")
        .agg(F.max("rows"), count_if(col("payload") == col("last")))
        .limit(1)
    )
    with configured(SCALED_DOWN_CONF):
        summary.collect()
    final_plan = get_query_plan(summary, "simple").partition("Initial Plan")[0]
    assert final_plan.count("Join(skew=true)") == 2


def test_skewed_user_question_pair_in_invitations_uses_skew_join(
    spark, tmp_path, configured, many_partitions
):
    for part in range(6):
        lines = range(10_000 * part, 10_000 * (part + 1))
        invites = [
            {
                "line_no": n * 2654435761,
                "uid": f"M{n % 2 * n % 50}",
                "qid": "Q",
                "label": 0,
            }
            for n in lines
        ]
        write_export(tmp_path, "invites", invites, f"part-{part}")
    write_export(tmp_path, "answers", [{"aid": "A", "uid": "M0", "qid": "Q"}])
    write_export(tmp_path, "questions", [])
    matches = match_answers_to_invites(spark, str(tmp_path)).agg(count("line_no"))
    with configured(SCALED_DOWN_CONF):
        assert matches.collect() == [(30_000,)]
    assert re.search(r"Join\(skew=true\).*Inner", get_query_plan(matches, "simple"))


def test_join_tables_shuffles_once_per_join_key_set(spark, many_partitions):
    def make_table(index):
        keys = ["id AS uid", "id % 2 AS snapshot"][: 2 - index % 2]
        return spark.range(9).selectExpr(*keys, f"id AS value_{index}")

    joined = join_tables(
        [make_table(index) for index in range(7)], ["snapshot", "uid"], "left"
    )
    assert joined.columns == [
        "uid",
        "snapshot",
        *(f"value_{index}" for index in range(7)),
    ]
    assert get_query_plan(joined, "simple").count("Exchange") <= 7 + 1


def test_question_vectors_are_not_shuffled(spark, odd_dir, many_partitions):
    plan = get_query_plan(pair_text_cosine(spark, odd_dir), "simple")
    assert plan.rindex("ArrowEvalPython") < plan.index("Exchange")


def test_row_count_mismatch_raises(frame):
    before = frame("split string", ("train",), ("eval",))
    require_same_counts(before, before, "split")
    with pytest.raises(DataCheckError, match="split"):
        require_same_counts(
            before, frame("split string", ("train",), ("train",)), "split"
        )
