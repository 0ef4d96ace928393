"""Tests for the shuffle cost of frequency encoding from a synthetic invitation history."""

from functools import partial
from types import SimpleNamespace
from unittest import mock

from beckon.plans import encoding
from beckon.snapshots import SNAPSHOTS, select_targets
from beckon.storage.scratch import pin
from tests.support import measure_shuffle_bytes


def test_history_is_aggregated_before_shuffle(spark, frame, many_partitions):
    exprs = [
        "id AS line_no",
        "IF(id % 4 = 0, 'M1', 'M2') AS uid",
        "'Q1' AS qid",
        "3866 AS day",
        "int(id % 2) AS hour",
    ]
    invites = pin(spark.range(60_000, numPartitions=2).selectExpr(*exprs))
    eval_invites = frame(
        invites.schema, *[(n, f"M{n}", "Q1", 3870, 0) for n in (1, 2, 3, 4)]
    )
    profiles = [
        (uid, *[value] * 4) for uid, value in (("M1", "x"), ("M2", "y"), ("M3", "y"))
    ]
    members = frame(
        "uid string, visit_freq string, cat_a string, cat_c string, cat_d string",
        *profiles,
    )
    tables = SimpleNamespace(
        invites=invites,
        members=members,
        targets=partial(select_targets, invites, eval_invites),
    )
    actual = []

    def encode():
        with mock.patch.object(encoding, "Tables", return_value=tables):
            actual.extend(
                encoding.frequency_encode_from_history(
                    spark, "", SNAPSHOTS[1:]
                ).collect()
            )

    assert measure_shuffle_bytes(spark, encode) < 60_000
    assert sorted(
        (row.line_no, row.uid_rare, row.uid_freq, row.cat_a_rare, row.cat_a_freq)
        for row in actual
    ) == [
        (1, False, 0.0, False, 0.0),
        (2, False, 1.0, False, 1.0),
        (3, True, None, False, 1.0),
        (4, True, None, True, None),
    ]
