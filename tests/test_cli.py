"""Tests for the command-line interface."""

import pytest

from beckon.cli import find_jobs, main
from tests.support import collect_sorted_rows


def test_job_writes_tables_and_result(spark, exports, store):
    data_dir = exports(
        questions=[{"qid": "Q1", "topics": "T5"}],
        invites=[
            {
                "line_no": 1,
                "qid": "Q1",
                "uid": "M1",
                "invite_time": "D100-H0",
                "label": 1,
            }
        ],
    )
    main(["topic_conversion", data_dir, store.root, "--cutoffs", "99", "106"])
    assert store.has("topic_acceptance")
    assert collect_sorted_rows(
        store.read("results/topic_conversion"), "snapshot", "topic", "inv_sum"
    ) == [("eval", 5, 1)]


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(find_jobs()) <= set(capsys.readouterr().out.split())
