"""Streams give the batch answer whatever the arrival order, the batch size and the moment of a stop."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from beckon.definitions import sql_definition
from beckon.streaming.label_stats import stream_invite_label_stats
from beckon.streaming.outcomes import stream_invite_outcomes
from beckon.streaming.topic_activity import stream_topic_activity
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    list_data_files,
    remove_last_commit,
    collect_sorted_rows,
    write_export,
)


@pytest.mark.parametrize(
    "job", [stream_invite_label_stats, stream_invite_outcomes, stream_topic_activity]
)
def test_shuffled_arrivals_with_a_repeated_batch(spark, tmp_path, store, job):
    tables = make_edge_case_tables()
    inbox = tmp_path / "inbox"
    for name in ("questions", "invites_eval"):
        write_export(inbox, name, tables[name])
    for name in ("invites", "answers"):
        random.Random(6).shuffle(tables[name])

    def deliver(*parts):
        for name in ("invites", "answers"):
            for part in parts:
                write_export(inbox, name, tables[name][part::3], f"part-{part}")

    deliver(0, 1)
    job(spark, str(inbox), store.root, files_per_batch=1)
    remove_last_commit(store.root)
    deliver(2)
    result = job(spark, str(inbox), store.root, files_per_batch=1)
    assert_matches_sql(result, sql_definition(job.__name__), str(inbox))


def test_the_window_slides_and_forgets(spark, tmp_path, store):
    arrivals = [
        [("old", 100, 1), ("steady", 100, 1), ("steady", 101, 0)],
        [("steady", 123, 1)],
        [("late", 101, 1), ("too late", 100, 1)],
        [("unreadable", None, 1)],
        [("steady", 124, 0), ("old", 102, 0)],
        [("after a gap", 500, 1)],
    ]
    write_export(tmp_path / "inbox", "invites_eval", [])
    for part, rows in enumerate(arrivals):
        invites = [
            {
                "line_no": 10 * part + n,
                "uid": uid,
                "qid": "Q",
                "invite_time": f"D{day}-H0",
                "label": label,
            }
            for n, (uid, day, label) in enumerate(rows)
        ]
        write_export(tmp_path / "inbox", "invites", invites, f"part-{part}")
        result = stream_invite_label_stats(spark, f"{tmp_path}/inbox", store.root)
        assert_matches_sql(
            result, sql_definition("stream_invite_label_stats"), f"{tmp_path}/inbox"
        )


def test_an_earlier_answer_corrects_an_outcome_and_the_stored_ones_stay_untouched(
    spark, tmp_path, store
):
    def after_answer(aid, time):
        write_export(
            tmp_path,
            "answers",
            [{"aid": aid, "uid": "M", "qid": "Q", "answer_time": time}],
            aid,
        )
        outcomes = stream_invite_outcomes(spark, str(tmp_path), store.root)
        return collect_sorted_rows(
            outcomes.filter("line_no < 3"), "line_no", "aid", "lag_hours"
        )

    times = {1: "D10-H5", 2: "D12-H0"} | dict.fromkeys(range(3, 40), "D17-H7")
    invites = [
        {"line_no": n, "uid": "M", "qid": "Q", "invite_time": time, "label": 0}
        for n, time in times.items()
    ]
    write_export(tmp_path, "invites", invites, "all")
    assert after_answer("A9", "D17-H6") == [(1, None, None), (2, "A9", 126)]
    settled = list_data_files(store.path("live_outcomes/outcomes"))
    assert after_answer("A8", "D17-H5") == [(1, "A8", 168), (2, "A8", 125)]
    assert after_answer("A7", "D10-H5") == [(1, "A7", 0), (2, "A8", 125)]
    assert settled and settled < list_data_files(store.path("live_outcomes/outcomes"))


def test_a_batch_of_one_row_writes_only_its_changes_and_survives_a_stop(
    spark, tmp_path, store
):
    def invite(number):
        return {
            "line_no": number,
            "uid": f"M{number % 90}",
            "qid": "Q",
            "invite_time": "D5-H0",
            "label": 1,
        }

    inbox = tmp_path / "inbox"
    write_export(inbox, "invites_eval", [])
    write_export(inbox, "invites", map(invite, range(100)), "many")
    stream_invite_label_stats(spark, str(inbox), store.root)
    before = list_data_files(store.root)
    write_export(inbox, "invites", [invite(100)], "one")
    stream_invite_label_stats(spark, str(inbox), store.root)
    after = list_data_files(store.root)
    assert (
        before < after
        and sum(pq.read_metadata(file).num_rows for file in after - before) == 4
    )

    Path(store.path("live_acceptance/counts/_current_0.json")).write_text(
        '{"version": 2, "ba'
    )
    remove_last_commit(store.root)
    result = stream_invite_label_stats(spark, str(inbox), store.root)
    assert_matches_sql(result, sql_definition("stream_invite_label_stats"), str(inbox))
