"""Tests for feature definitions against hand-computed values, to catch errors shared with the reference SQL."""

import re

import pytest

from beckon.features.stages import FeatureStages
from beckon.operators.pooling import PoolingSpec, VectorTable
from beckon.plans import embeddings, history, profiles, topics
from beckon.snapshots import Snapshot, history_window
from beckon.sources.tables import Tables
from beckon.sources.text import read_tsv
from tests.support import (
    assert_same_rows,
    list_data_files,
    get_query_plan,
    collect_sorted_rows,
)

TRAIN = [Snapshot("train", 3860)]


def invites(*times_and_labels, qid="Q1"):
    return [
        {
            "line_no": line_no,
            "uid": "M1",
            "qid": qid,
            "invite_time": time,
            "label": label,
        }
        for line_no, (time, label) in enumerate(times_and_labels)
    ]


def answers(*times, qid="Q1"):
    return [
        {"aid": f"{qid}-{n}", "uid": "M1", "qid": qid, "answer_time": time}
        for n, time in enumerate(times)
    ]


def vector(*leading_values):
    return " ".join(map(str, [*leading_values, *[0] * (64 - len(leading_values))]))


def assert_single_row(result, **expected):
    (row,) = result.collect()
    assert {name: row[name] for name in expected} == pytest.approx(expected, abs=1e-6)


def test_history_window_has_inclusive_bounds_for_each_snapshot(frame):
    days = frame("day int", *zip([None, 3837, 3838, 3860, 3861]))
    windowed = history_window(
        days, "day", [Snapshot("a", 3860), Snapshot("b", 3861)], 23
    )
    assert collect_sorted_rows(windowed, "snapshot", "day") == [
        ("a", 3838),
        ("a", 3860),
        ("b", 3860),
        ("b", 3861),
    ]


def test_acceptance_statistics(spark, exports):
    input_dir = exports(
        invites=invites(
            ("D3850-H1", 1), ("D3851-H1", 0), ("D3852-H1", 1), ("D3861-H1", 0)
        )
    )
    result = history.invite_history_lookup(spark, input_dir, TRAIN)
    assert_single_row(
        result, u_inv_mean=0.666667, u_inv_sum=2, u_inv_std=0.577350, q_inv_count=3
    )


def test_answer_delays_exclude_stale_questions(spark, exports):
    questions = [
        {"qid": f"Q{delay}", "question_time": f"D{3850 - delay}-H0"}
        for delay in (1, 99, 100)
    ]
    answer_rows = [
        answer
        for question in questions
        for answer in answers("D3850-H0", qid=question["qid"])
    ]
    result = history.user_answer_delay(
        spark, exports(questions=questions, answers=answer_rows), snapshots=TRAIN
    )
    assert_single_row(
        result, u_delay_mean=50, u_delay_sum=100, u_delay_max=99, u_delay_min=1
    )


def test_lags_use_elapsed_hours_and_ignore_answers_after_cutoff(spark, exports):
    input_dir = exports(
        invites=invites(("D3850-H23", 1)), answers=answers("D3851-H1", "D3861-H0")
    )
    result = history.user_answer_habits(spark, input_dir, snapshots=TRAIN)
    assert_single_row(
        result, u_replies=1, u_hour_lag_sum=2, u_day_lag_sum=1, u_replies_last7=-1
    )


def test_tied_modal_hours_are_averaged_and_rounded_down(spark, exports):
    answer_rows = answers(*[f"D3860-H{hour}" for hour in (8, 8, 21, 21, 3)])
    result = history.user_answer_habits(
        spark,
        exports(invites=invites(("D3860-H0", 1)), answers=answer_rows),
        None,
        TRAIN,
    )
    assert_single_row(
        result,
        u_modal_hour=14,
        u_modal_hour_last3=14,
        u_mean_hour=12.2,
        u_modal_weekday=3,
    )


def test_skewed_user_question_pair_is_aggregated_without_join_explosion(spark, exports):
    row_count = 60_000
    input_dir = exports(
        invites=invites(*[("D3850-H1", 1)] * row_count),
        answers=answers(*["D3852-H3"] * row_count),
    )
    result = history.user_answer_habits(spark, input_dir, snapshots=TRAIN)
    assert_single_row(
        result, u_replies=row_count, u_hour_lag_sum=26 * row_count**2, u_day_lag_mean=2
    )


def test_topics_without_history_are_skipped_for_questions_and_zero_filled_for_members(
    spark, exports
):
    input_dir = exports(
        questions=[{"qid": "Q1", "topics": "T1"}, {"qid": "Q2", "topics": "T1,T2,T2"}],
        invites=invites(("D3850-H1", 1), ("D3861-H1", 0)),
        answers=answers("D3850-H1", qid="Q2"),
    )
    question = topics.question_topic_features(spark, input_dir, snapshots=TRAIN).filter(
        "qid = 'Q2'"
    )
    assert_single_row(
        question, q_topic_accept_mean=1, q_topic_accept_min=1, q_topic_accept_std=None
    )
    member = topics.user_topic_features(spark, input_dir, snapshots=TRAIN)
    assert_single_row(
        member,
        u_topic_accept_mean=0.5,
        u_topic_accept_std=0.707107,
        u_topics_per_answer=2,
    )


def test_interest_and_overlap_statistics(spark, exports):
    input_dir = exports(
        members=[
            {"uid": "M1", "followed": "T7,T7", "interests": "T4:2.0,T1:2.0,T9:0.5"}
        ],
        questions=[{"qid": "Q1", "topics": "T1,T9,T7,T1"}],
        invites=invites(("D3850-H1", 1)),
    )
    member = profiles.member_profile_features(spark, input_dir)
    assert_single_row(
        member,
        top_interest=4,
        followed_count=2,
        interest_mean=1.5,
        interest_std=0.707107,
    )
    pair = profiles.pair_topic_features(spark, input_dir)
    assert_single_row(
        pair,
        followed_overlap=1,
        interest_overlap=2,
        overlap_mean=1.25,
        overlap_std=0.75,
    )


def test_cosine_similarity_of_pooled_vectors(spark, exports):
    input_dir = exports(
        members=[{"uid": "M1", "followed": "T1,T2,T2", "interests": "T1:5,T3:1"}],
        questions=[{"qid": "Q1", "topics": "T1,T99"}],
        invites=invites(("D3861-H1", 1)),
        topic_vectors=[
            {"id": f"T{n}", "embedding": vector(*v)}
            for n, v in {1: [1], 2: [0, 1], 3: [-1]}.items()
        ],
    )
    result = embeddings.pair_topic_cosine(spark, input_dir, snapshots=TRAIN)
    assert_single_row(
        result, cos_followed=0.707107, cos_interest=None, cos_answered=None
    )


def test_pooling_is_independent_of_broadcast_threshold(spark, odd_dir, many_partitions):
    tables = Tables(spark, odd_dir)
    specs = {
        mode: PoolingSpec("followed", mode)
        for mode in ("mean", "sum", "max", "direction")
    }
    specs["weighted"] = PoolingSpec("interest_topics", weights="interest_weights")
    broadcast_df, shuffled_df = (
        VectorTable(tables.topic_vectors, threshold).with_pooled(
            tables.members, ["uid"], specs
        )
        for threshold in (99, 1)
    )
    assert "Exchange" not in get_query_plan(
        broadcast_df
    ) and "Broadcast" not in get_query_plan(shuffled_df)
    assert_same_rows(shuffled_df.collect(), broadcast_df.collect())


def test_jobs_with_same_output_dir_reuse_stages(spark, odd_dir, store):
    topics.question_topic_features(spark, odd_dir, store.root)
    shared_files = list_data_files(store.path("features/question_topic_edges"))
    topics.user_topic_words(spark, odd_dir, store.root)
    assert (
        shared_files
        and list_data_files(store.path("features/question_topic_edges")) == shared_files
    )
    assert list_data_files(store.path("features/member_topic_words/snapshot=eval"))
    with pytest.raises(ValueError, match="another folder"):
        FeatureStages(spark, odd_dir, store.root, TRAIN)


def test_rematerializing_rebuilds_only_latest_snapshot(spark, odd_dir, store):
    initial_rows = collect_sorted_rows(
        history.materialize_features(spark, odd_dir, store.root)
    )
    initial_files = {
        name: list_data_files(store.path(f"acceptance/snapshot={name}"))
        for name in ("train", "eval")
    }
    rerun_df = history.materialize_features(spark, odd_dir, store.root)
    assert (
        collect_sorted_rows(rerun_df)
        == initial_rows
        == collect_sorted_rows(
            read_tsv(spark, store.path("acceptance_text"), rerun_df.schema, True)
        )
    )
    assert (
        list_data_files(store.path("acceptance/snapshot=train"))
        == initial_files["train"]
    )
    assert (
        list_data_files(store.path("acceptance/snapshot=eval")) != initial_files["eval"]
    )


def test_backfill_overwrites_only_requested_days(spark, exports, store):
    invite_rows = invites(
        ("D10-H0", 0), ("D11-H0", 0), ("D12-H0", 0), ("D33-H0", 0), ("D34-H0", 0)
    )
    history.rolling_snapshot_backfill(spark, exports(invites=invite_rows), store.root)
    corrected_dir = exports(invites=[row | {"label": 1} for row in invite_rows[:4]])
    result = history.rolling_snapshot_backfill(
        spark, corrected_dir, store.root, days=[33, 34]
    )
    assert collect_sorted_rows(result, "day", "u_inv_sum") == [
        (10, None),
        (11, 0),
        (12, 0),
        (33, 3),
    ]


def test_lists_are_parsed_once_and_unused_columns_are_pruned(spark, small_dir):
    plan = get_query_plan(embeddings.user_answer_text_embeddings(spark, small_dir))
    assert plan.count("coalesce(body_words") == 1
    assert "ReadSchema: struct<uid:string,answer_time:string,body_words:string>" in plan
    assert "Python" not in plan
