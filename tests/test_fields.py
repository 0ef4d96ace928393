"""Tests for parsing the text fields of the exports. The malformed values are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from beckon.functions.fields import (
    parse_day,
    parse_hour,
    parse_item,
    parse_items,
    parse_vector,
)
from beckon.session import create_local_dataframe
from beckon.sources.typed import typed_members


def evaluate_columns(spark, texts, *columns):
    df = create_local_dataframe(
        spark, enumerate(texts), "place int, text string"
    ).orderBy("place")
    return [
        row[0] if len(row) == 1 else tuple(row) for row in df.select(*columns).collect()
    ]


def test_parses_valid_timestamps(spark):
    times = ["D3865-H22", "D0-H0", "D00012-H09", "D99999-H23"]
    expected = [(3865, 22), (0, 0), (12, 9), (99999, 23)]
    assert (
        evaluate_columns(spark, times, parse_day("text"), parse_hour("text"))
        == expected
    )


def test_malformed_timestamps_yield_null_day_and_hour(spark):
    times = [
        None,
        "",
        "D1",
        "D1-H24",
        "D1-H001",
        "D123456-H1",
        "d1-h1",
        " D1-H1",
        "D1-H1\n",
        "D１-H1",
        "D-1-H1",
    ]
    assert set(
        evaluate_columns(spark, times, parse_day("text"), parse_hour("text"))
    ) == {(None, None)}


def test_parse_items_preserves_order_and_duplicates_and_skips_malformed_entries(spark):
    texts = ["W3,W1,W3", "-1", "", None, "SW1,w2, W3,W4 ,W05,W1234567890,,W999999999"]
    assert evaluate_columns(spark, texts, parse_items("text", "W")) == [
        [3, 1, 3],
        [],
        [],
        [],
        [999999999],
    ]


def test_parse_items_does_not_truncate_long_lists(spark):
    topic_ids = list(range(1, 50_001))
    assert evaluate_columns(
        spark, [",".join(f"T{n}" for n in topic_ids)], parse_items("text", "T")
    ) == [topic_ids]


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.text("TT,,0119 \n-", max_size=25), min_size=20, max_size=40))
def test_parse_items_matches_python_reference(spark, texts):
    expected = [
        [int(e[1:]) for e in text.split(",") if re.fullmatch("T[1-9][0-9]{0,8}", e)]
        for text in texts
    ]
    assert evaluate_columns(spark, texts, parse_items("text", "T")) == expected


def test_parse_item_accepts_only_a_single_valid_id(spark):
    assert (
        evaluate_columns(
            spark, ["SW7", "W7", "SW7,SW8", "SW0", None], parse_item("text", "SW")
        )
        == [7] + [None] * 4
    )


@pytest.mark.parametrize(
    ("interests", "topics", "weights"),
    [
        ("T7:1.25,T40:0.5", [7, 40], [1.25, 0.5]),
        ("T1:1.0,T2:4.5E-4,T1:2.0", [1, 2], [2.0, 0.00045]),
        ("T1:1.0,T1:NaN,T2:Infinity,T3,T4:,T5:1e3,-1:2,T6:-3", [1, 6], [1.0, -3.0]),
        ("-1", [], []),
        (None, [], []),
    ],
)
def test_parses_interests_into_topics_and_weights(frame, interests, topics, weights):
    member = typed_members(
        frame("followed string, interests string", (None, interests))
    ).first()
    assert (member.followed, member.interest_topics, member.interest_weights) == (
        [],
        topics,
        weights,
    )


def test_parse_vector_requires_exactly_64_numbers(spark):
    valid = " ".join(["0.5"] * 64)
    extra_spaces = f" {'  '.join(['-1'] * 64)}  "
    malformed = [
        None,
        "",
        valid + " 1",
        valid[4:],
        valid.replace("0.5", "nan", 1),
        valid.replace(" ", "\t", 1),
    ]
    assert (
        evaluate_columns(spark, [valid, extra_spaces, *malformed], parse_vector("text"))
        == [[0.5] * 64, [-1.0] * 64] + [None] * 6
    )
