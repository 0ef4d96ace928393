"""Tests for the shuffle cost of feature computation on synthetic data."""

import numpy as np
import pytest

from beckon.features.embeddings import topic_cosines
from beckon.features.habits import invited_answers
from beckon.operators.encoding import CategoricalEncoder
from beckon.operators.pooling import VectorTable
from beckon.operators.scaling import compute_percentile_ranges
from beckon.snapshots import SNAPSHOTS
from beckon.storage.scratch import pin
from tests.support import get_query_plan, collect_sorted_rows, measure_shuffle_bytes


def test_unanswered_invitations_are_shuffled_once_for_all_snapshots(
    spark, frame, many_partitions
):
    invites = pin(
        spark.range(20_000).selectExpr(
            "md5(string(id)) AS uid", "'Q' AS qid", "3858 AS day", "7 AS hour"
        )
    )
    answers = frame(
        "aid int, uid string, qid string, a_day int, a_hour int",
        (1, invites.first().uid, "Q", 3859, 9),
    )
    matches = invited_answers(answers, invites, SNAPSHOTS).select(
        "snapshot", "invitations_last3", "hour_sum"
    )
    assert measure_shuffle_bytes(spark, matches.collect) < 1.5 * measure_shuffle_bytes(
        spark, invites.repartition("uid").collect
    )
    assert sorted(matches.collect()) == [("eval", 0, 7), ("train", 1, 7)]


def test_short_topic_lists_are_shuffled_instead_of_their_vectors(
    spark, frame, many_partitions
):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(100, 64))
    topic_lists = [list(range(90)), *rng.integers(0, 100, (999, 3)).tolist()]
    topic_vectors = VectorTable(
        frame("id int, embedding array<double>", *enumerate(matrix.tolist()))
    )
    members = frame("uid int, followed array<int>", *enumerate(topic_lists)).selectExpr(
        "*", "followed AS interest_topics"
    )
    questions = frame(
        "qid int, topics array<int>, title_words array<int>", (0, [5], [])
    )
    targets = members.selectExpr("'train' AS snapshot", "uid", "0 AS qid")
    cosines = topic_cosines(
        targets,
        members,
        questions,
        frame("snapshot string, uid int, topic int"),
        topic_vectors,
    )
    assert (
        measure_shuffle_bytes(spark, cosines.collect)
        < matrix[0].nbytes * len(topic_lists) / 2
    )
    sums = np.array(
        [matrix[list(set(topic_ids))].sum(axis=0) for topic_ids in topic_lists]
    )
    expected = (
        sums @ matrix[5] / np.linalg.norm(sums, axis=1) / np.linalg.norm(matrix[5])
    )
    actual = cosines.toPandas().sort_values("uid")
    assert (
        actual.cos_followed.tolist() == pytest.approx(expected)
        and actual.cos_answered.isna().all()
    )


def test_ids_with_precomputed_counts_are_encoded_without_a_join(frame):
    df = frame("id int, id_seen bigint", (1, 5), (2, 2), (3, 1), (None, None))
    encoder = CategoricalEncoder(df.dropna(), ["id"], "id_seen", broadcast_values=0)
    encoded = encoder.with_frequencies(df, with_counts=["id"])
    assert "Join" not in get_query_plan(encoded)
    assert collect_sorted_rows(encoded) == collect_sorted_rows(
        encoder.with_frequencies(df.drop("id_seen"))
    )


def test_percentile_shuffle_size_is_independent_of_column_name_length(spark):
    def measure_percentile_shuffle(column_name):
        df = spark.range(1001, numPartitions=2).toDF(column_name)
        ranges = {}
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: ranges.update(compute_percentile_ranges(df, [column_name]))
        )
        assert ranges == {column_name: (0, 900)}
        return shuffle_bytes

    assert measure_percentile_shuffle(
        "x" + np.random.default_rng(0).bytes(2000).hex()
    ) == pytest.approx(measure_percentile_shuffle("x"), rel=0.1)
