"""Check hand-computed results on a small synthetic dataset with events on both boundaries of every window.

The training cutoff is day 3860. The lookback windows start on day 3807 for activity, 3810 for answer history,
3837 for topic conversion and 3838 for invitation history.
"""

from math import sqrt
from unittest import mock

import pytest

from beckon.features import history as history_features
from beckon.operators.checks import DataCheckError
from beckon.plans import cold_start, embeddings, history, reports, topics
from beckon.snapshots import Snapshot
from tests.support import assert_same_rows, collect_sorted_rows, write_exports
from tests.test_features import vector

TRAIN = [Snapshot("train", 3860)]

# Fields: uid, qid, day, label. All timestamps are at hour 0, and line_no is the list index.
INVITES = [
    ("ann", "Q1", 3806, 1),
    ("ann", "Q1", 3807, 1),
    ("bo", "Q2", 3836, 1),
    ("bo", "Q2", 3837, 0),
    ("ann", "Q2", 3838, 1),
    ("ann", "Q2", 3853, 0),
    ("bo", "Q1", 3860, 0),
    ("ann", "Q3", 3861, 1),
    ("cy", "Q1", 3867, 0),
    ("di", "Q1", 3868, 0),
]
# Fields: aid, uid, qid, day, word_count, likes, body_words. A3 is intentionally duplicated.
ANSWERS = [
    ("A1", "ann", "Q1", 3806, 1000, 1000, "W3"),
    ("A2", "ann", "Q1", 3807, 10, 1, "W1"),
    ("A3", "ann", "Q2", 3860, 20, 2, "W2"),
    ("A3", "ann", "Q2", 3860, 20, 2, "W2"),
    ("A4", "ann", "Q2", 3861, 1000, 1000, "W3"),
    ("A5", "cy", "Q1", 3809, None, None, None),
    ("A6", None, "Q1", 3810, 5, 8, None),
    ("A7", "bo", "Q1", 3813, 0, 0, None),
    ("A8", "bo", "Q1", 3814, 0, 0, None),
    ("A9", "di", "Q1", 3868, 0, 0, None),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    answer_fields = (
        "aid",
        "uid",
        "qid",
        "answer_time",
        "word_count",
        "likes",
        "body_words",
    )
    return write_exports(
        tmp_path_factory.mktemp("community"),
        invites=[
            {
                "line_no": line_no,
                "uid": uid,
                "qid": qid,
                "invite_time": f"D{day}-H0",
                "label": label,
            }
            for line_no, (uid, qid, day, label) in enumerate(INVITES)
        ],
        invites_eval=[
            {"line_no": 0, "uid": "di", "qid": "Q3", "invite_time": "D3868-H0"}
        ],
        answers=[
            dict(zip(answer_fields, row, strict=True))
            | {"answer_time": f"D{row[3]}-H0"}
            for row in ANSWERS
        ],
        questions=[
            {"qid": "Q1", "question_time": "D3800-H0", "topics": "T1,T2,T1"},
            {"qid": "Q2", "question_time": "D3830-H0", "topics": "T2"},
            {
                "qid": "Q3",
                "question_time": "D3859-H5",
                "topics": "T3,T2",
                "title_words": "W1",
            },
        ],
        members=[
            {"uid": "ann", "interests": "T2:1,T3:2"},
            {"uid": "bo", "interests": "T2:2,T9:5"},
        ],
        topic_vectors=[{"id": "T2", "embedding": vector(0, 1)}],
        word_vectors=[
            {"id": f"W{n + 1}", "embedding": vector(*[0] * n, 1)} for n in range(3)
        ],
    )


@pytest.fixture(scope="module")
def train(spark, folder, tmp_path_factory):
    """Return a function that runs a job on the training snapshot only. All runs share stage outputs."""
    output_dir = str(tmp_path_factory.mktemp("stages"))
    return lambda job: job(spark, folder, output_dir, TRAIN).drop("snapshot")


def test_question_recent_answers(train):
    assert_same_rows(
        collect_sorted_rows(train(history.question_recent_answers)),
        [
            ("Q1", 4, 2, 2, 2, 0.5, 0.5, 0.5, 3814),
            ("Q2", 1, 0, 0, 1, 0.0, 0.0, 1.0, 3860),
        ],
    )


def test_user_recency(spark, folder):
    result = history.user_recency(spark, folder, snapshots=TRAIN).drop("snapshot")
    assert collect_sorted_rows(result) == [
        (7, "ann", 3861, 3860, 1),
        (8, "cy", 3867, None, None),
    ]


def test_answers_match_all_invites_for_same_user_and_question(spark, folder):
    line_nos = {
        "A1": (0, 1),
        "A2": (0, 1),
        "A3": (4, 4, 5, 5),
        "A4": (4, 5),
        "A5": (8,),
        "A6": (None,),
    }
    line_nos |= {"A7": (6,), "A8": (6,), "A9": (9,)}
    result = history.match_answers_to_invites(spark, folder)
    assert collect_sorted_rows(result, "aid", "line_no") == [
        (aid, line_no) for aid in line_nos for line_no in line_nos[aid]
    ]
    assert collect_sorted_rows(
        result.filter("aid = 'A6'"), "topics", "delay_days", "label"
    ) == [([1, 2, 1], 10, None)]


def test_cold_start_entities(spark, folder):
    result = cold_start.new_entities(spark, folder, snapshots=TRAIN).drop("snapshot")
    assert collect_sorted_rows(result) == [
        ("member", "cy", 1, True),
        ("question", "Q3", 1, False),
    ]


def test_topic_answer_stats(train):
    columns = ("topic", "answer_count", "likes", "thanks", "member_count")
    assert collect_sorted_rows(train(topics.topic_answer_stats), *columns) == [
        (1, 5, 9, 0, 3),
        (2, 7, 13, 0, 3),
    ]


def test_user_topic_word_count_summary(train):
    expected = [("ann", 2, 10, 50, 30.0, 20.0, 2), ("cy", 2, 0, 0, 0.0, 0.0, 1)]
    assert collect_sorted_rows(train(topics.user_topic_summary)) == expected


def test_user_topic_conversion(train):
    """Within the window, topic 1 has one declined invitation and topic 2 has four invitations, one accepted."""
    stat_names = (
        "accept_mean",
        "decline_min",
        "inv_count_sum",
        "inv_std_max",
        "inv_sum_std",
    )
    result = collect_sorted_rows(
        train(topics.user_topic_conversion),
        "uid",
        *[f"u_topic_{name}" for name in stat_names],
    )
    assert_same_rows(
        result, [(uid, 0.125, 0.75, 5, 0.5, sqrt(0.5)) for uid in ("ann", "cy")]
    )


def test_answered_topic_overlap(train):
    expected = [("ann", "Q3", [2], [50], 1), ("cy", "Q1", [1, 2], [0, 0], 2)]
    assert collect_sorted_rows(train(topics.answered_topic_overlap)) == expected


def test_text_cosine_similarity(spark, folder):
    result = embeddings.pair_text_cosine(spark, folder, TRAIN).drop("snapshot")
    assert_same_rows(
        collect_sorted_rows(result),
        [("ann", "Q3", 2 / sqrt(5), 1 / sqrt(5)), ("cy", "Q1", None, None)],
    )


def test_label_answer_audit_reports_mismatches(spark, folder):
    mismatches_df = reports.label_answer_audit(spark, folder).filter(
        "accepted_unanswered + declined_answered > 0"
    )
    expected = [(3836, 1, 0), (3838, 1, 0), (3853, 0, 1), (3861, 1, 0), (3868, 0, 1)]
    assert (
        collect_sorted_rows(
            mismatches_df, "day", "accepted_unanswered", "declined_answered"
        )
        == expected
    )


def test_snapshot_audit_fails_when_feature_assembly_duplicates_targets(spark, folder):
    duplicate_rows_patch = mock.patch.object(
        history_features, "with_invite_history", lambda df, *_: df.union(df)
    )
    with duplicate_rows_patch, pytest.raises(DataCheckError):
        reports.snapshot_audit(spark, folder)
