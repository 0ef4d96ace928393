"""Tests that samples, holdouts and folds have the expected sizes and are independent of partitioning and row order."""

import math

import pytest
from pyspark.sql.functions import col

from beckon.operators.sampling import (
    in_holdout,
    in_downsample,
    with_stratified_folds,
    with_split_roles,
    with_tail_flag,
)
from beckon.plans import sampling
from beckon.sources.tables import Tables
from tests.support import collect_sorted_rows


@pytest.fixture(params=["medium_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_downsampling_keeps_all_positives_and_half_of_negatives_per_day(spark, folder):
    week_df = (
        Tables(spark, folder)
        .invites.where(col("day").between(3861, 3867))
        .drop("invite_time")
    )
    sampled_df = sampling.downsample_negatives(spark, folder)
    assert sampled_df.exceptAll(week_df).isEmpty()
    counts = {
        (day, label): count
        for day, label, count in collect_sorted_rows(
            sampled_df.groupBy("day", "label").count()
        )
    }
    for day, label, count in collect_sorted_rows(
        week_df.groupBy("day", "label").count()
    ):
        expected = (
            count if label else pytest.approx(count / 2, abs=2.5 * math.sqrt(count))
        )
        assert counts[day, label] == expected


def test_holdout_splits_have_expected_proportions(spark, folder):
    days = Tables(spark, folder).invites.select("line_no", "day")
    pdf = (
        sampling.holdout_split(spark, folder)
        .join(days, "line_no", "full")
        .orderBy("line_no")
        .toPandas()
    )
    row_count = len(pdf)
    head_count = 4 * len(pdf) // 5
    assert pdf.valid_tenth.sum() == pytest.approx(
        row_count / 10, abs=2 * math.sqrt(row_count)
    )
    assert pdf.valid_fifth.sum() == pytest.approx(
        row_count / 5, abs=2 * math.sqrt(row_count)
    )
    assert pdf.valid_tail.tolist() == [False] * head_count + [True] * (
        row_count - head_count
    )
    assert ((pdf.day_role == "fit") == pdf.day.between(3838, 3862)).all()
    assert ((pdf.day_role == "valid") == pdf.day.between(3863, 3867)).all()


@pytest.mark.parametrize(("size", "tail"), [(0, 0), (1, 1), (5, 1), (6, 2), (35, 7)])
def test_tail_size_is_rounded_up(spark, size, tail):
    assert (
        with_tail_flag(spark.range(size), 0.2, "tail", key="id").where("tail").count()
        == tail
    )


def test_folds_are_balanced_and_shuffled_within_each_label(
    spark, folder, many_partitions
):
    pdf = sampling.stratified_folds(spark, folder).orderBy("line_no").toPandas()
    assert pdf.line_no.is_unique and len(pdf) == Tables(spark, folder).invites.count()
    for _, folds in pdf.groupby("label").fold:
        sizes = folds.value_counts()
        assert sorted(sizes.index) == [0, 1, 2, 3, 4] and sizes.max() - sizes.min() <= 1
        assert 0.1 < (folds == folds.shift()).mean() < 0.3


def test_sampling_depends_on_seed_but_not_partitioning(spark, odd_dir, many_partitions):
    def collect_assignments(df, seed):
        assignments = with_stratified_folds(df, seed=seed).select(
            "line_no", "fold", in_downsample(0.5, seed), in_holdout(0.2, seed)
        )
        return collect_sorted_rows(assignments)

    invites = Tables(spark, odd_dir).invites
    assert collect_assignments(invites, 1) == collect_assignments(
        invites.repartition(7, "uid").sortWithinPartitions("qid"), 1
    )
    assert collect_assignments(invites, 1) != collect_assignments(invites, 2)


def test_split_roles_drop_only_negatives_and_hold_out_a_fifth_of_remaining_rows(
    spark, odd_dir
):
    invitations = Tables(spark, odd_dir).invitations
    roles = (
        with_split_roles(invitations, keep_negatives=0.5)
        .groupBy("label", "role")
        .count()
    )
    counts = {(label, role): count for label, role, count in roles.collect()}
    assert set(counts) == {
        (None, "score"),
        (0, "dropped"),
        (0, "fit"),
        (0, "valid"),
        (1, "fit"),
        (1, "valid"),
    }
    assert sum(counts.values()) == invitations.count()
    for label in (0, 1):
        assert (
            abs(
                counts[label, "valid"]
                - (counts[label, "valid"] + counts[label, "fit"]) / 5
            )
            < 1
        )
