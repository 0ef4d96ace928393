"""Tests for encoders, scalers, column selection and profiling against hand-computed values."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from beckon.functions.scalars import score_bucket
from beckon.operators import scaling
from beckon.operators.columns import (
    find_constant_columns,
    compute_integer_ranges,
    exclude_column_names,
)
from beckon.operators.encoding import CategoricalEncoder, frequency_encode, label_encode
from beckon.operators.profiling import cardinality
from beckon.plans import encoding, reports
from beckon.sources.exports import read_export
from tests.odd_tables import EDGE_CASE_STRINGS
from tests.support import assert_same_rows, collect_sorted_rows


def test_label_encode_orders_numbers_by_value_and_strings_by_code_point(frame):
    df = frame("number int, text string", (2, "2"), (10, "10"), (1, "1"), (None, None))
    expected = [
        (None, None, None, None),
        (1, "1", 0, 0),
        (2, "2", 1, 2),
        (10, "10", 2, 1),
    ]
    assert collect_sorted_rows(label_encode(df, ["number", "text"])) == expected


def test_unseen_values_get_null_code_and_count_as_rare(frame):
    train_df = frame("x int", (1,), (1,), (1,), (2,))
    test_df = frame("x int", (1,), (9,))
    assert collect_sorted_rows(label_encode(test_df, ["x"], fit_on=train_df)) == [
        (1, 0),
        (9, None),
    ]
    assert collect_sorted_rows(frequency_encode(test_df, ["x"], fit_on=train_df)) == [
        (0, 0.0),
        (2, 1.0),
    ]


def test_rare_codes_merge_before_frequencies_are_counted(frame):
    encoded = frequency_encode(frame("x int", *zip([0, 0, 0, 1, 1, 2, 3, 4, 5])), ["x"])
    assert (
        collect_sorted_rows(encoded) == [(0, 1.0)] * 4 + [(1, 0.5)] * 3 + [(2, 0.0)] * 2
    )


def test_frequency_encode_applies_row_weights(frame):
    encoded = frequency_encode(
        frame("x int, n int", (0, 5), (1, 3), (2, 1)), ["x"], weight="n"
    )
    assert collect_sorted_rows(encoded, "x", "x_freq") == [(0, 0.0), (1, 1.0), (2, 0.5)]


def test_encoding_is_independent_of_broadcast_threshold(frame, many_partitions):
    rng = random.Random(2)
    values = [
        (rng.choice([None, *EDGE_CASE_STRINGS]), rng.randint(-99, 99))
        for _ in range(300)
    ]
    df = frame("text string, number int", *values)
    broadcast = CategoricalEncoder(df, df.columns)
    shuffled = CategoricalEncoder(df, df.columns, broadcast_values=3)
    assert collect_sorted_rows(shuffled.with_codes(df)) == collect_sorted_rows(
        broadcast.with_codes(df)
    )
    assert collect_sorted_rows(shuffled.with_frequencies(df)) == collect_sorted_rows(
        broadcast.with_frequencies(df)
    )
    assert collect_sorted_rows(shuffled.codebook("text")) == collect_sorted_rows(
        broadcast.codebook("text")
    )


def test_minmax_scaling_fills_nulls_first_and_maps_constants_to_zero(frame):
    df = frame("x int, same int", (None, 7), (2, 7), (8, 7))
    scaled = scaling.with_scaled_columns(
        df, scaling.compute_minmax_ranges(df, df.columns), if_flat=0.0
    )
    assert collect_sorted_rows(scaled, "x_scaled", "same_scaled") == [
        (0.0, 0.0),
        (0.25, 0.0),
        (1.0, 0.0),
    ]


def test_percentile_scaling_interpolates_and_does_not_clip(frame):
    df = frame("x int, same int", *[(x, 7) for x in (None, 1, 2, 3, 10)])
    scaled = scaling.with_scaled_columns(
        df, scaling.compute_percentile_ranges(df, df.columns)
    )
    assert_same_rows(
        collect_sorted_rows(scaled, "x_scaled", "same_scaled"),
        [(x / 7.2, None) for x in (0, 1, 2, 3, 10)],
    )


@pytest.mark.parametrize("size", [1, 2, 11, 500])
def test_exact_percentiles_match_numpy(frame, many_partitions, size):
    rng = np.random.default_rng(size)
    columns = {
        "spread": rng.normal(size=size),
        "tied": rng.integers(0, 4, size).astype(float),
    }
    df = frame("spread double, tied double", *zip(*columns.values(), strict=True))
    for name, bounds in scaling.compute_percentile_ranges(df, list(columns)).items():
        assert bounds == pytest.approx(
            (columns[name].min(), np.percentile(columns[name], 90))
        )


def test_score_bucket_returns_null_between_bucket_ranges(frame):
    buckets = {
        -5.0: -5,
        0.5: None,
        1.0: 1,
        10.0: 1,
        10.5: 2,
        300.0: 4,
        350.0: None,
        400.0: None,
        601.0: 7,
    }
    df = frame("score double", *zip(buckets))
    assert dict(df.select("score", score_bucket("score")).collect()) == buckets


def test_integers_are_downcast_only_when_strictly_within_type_bounds(frame):
    df = frame(
        "a int, b int, c bigint, d bigint, e int",
        (0, 0, -128, 0, None),
        (126, 127, 0, 2**31 - 1, None),
    )
    assert [r.stored_type for r in compute_integer_ranges(df)] == [
        "tinyint",
        "smallint",
        "smallint",
        "bigint",
        "int",
    ]


def test_constant_columns_have_exactly_one_distinct_non_null_value(frame):
    df = frame(
        "one string, none string, two string", ("a", None, "a"), (None, None, "a ")
    )
    assert find_constant_columns(df, df.columns) == ["one"]


def test_exclude_column_names_removes_matches_and_duplicates():
    assert exclude_column_names(["a", "q_inv_sum", "b", "a"], ["q_inv_*"]) == ["a", "b"]


def test_every_feature_slot_has_a_name(spark, exports, store):
    invites = [
        {"line_no": n, "qid": "Q", "uid": uid, "label": 0}
        for n, uid in enumerate(["M1", "M2"])
    ]
    input_dir = exports(
        invites=invites, members=[{"uid": "M1", "gender": "woman", "score": 9.0}]
    )
    first_row = (
        encoding.assemble_features(spark, input_dir, store.root)
        .where("line_no = 0")
        .first()
    )
    slot_names = dict(store.read("slot_names").collect())
    assert sorted(slot_names) == list(range(first_row.slot_count))
    assert [
        slot_names[first_row.slot_indexes[position]] for position in (0, 1, -1)
    ] == [
        "gender=woman",
        "visit_freq=-1",
        "score",
    ]


def test_topic_vocabulary_is_stored_with_embeddings(spark, exports, store):
    input_dir = exports(
        members=[{"uid": "M1", "followed": "T2", "interests": "T30:1"}],
        questions=[{"qid": "Q1", "topics": "T4"}],
        topic_vectors=[{"id": "T30", "embedding": "1 " * 64}],
    )
    encoding.index_topic_sequences(spark, input_dir, store.root)
    assert collect_sorted_rows(store.read("topic_vocabulary")) == [
        (1, 4, None),
        (2, 30, [1.0] * 64),
    ]


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_approx_percentile_rank_error_is_within_one_percent(spark, request, tables):
    pdf = encoding.percentile_scale_approx(
        spark, request.getfixturevalue(tables)
    ).toPandas()
    for name in ("interest_min", "interest_max", "interest_mean"):
        values, (p90,) = pdf[name], pdf[f"{name}_p90"].unique()
        assert (values <= p90).mean() >= 0.89 and (values < p90).mean() <= 0.91
        assert np.allclose(
            pdf[f"{name}_scaled"], (values - values.min()) / (p90 - values.min())
        )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir", "empty_dir"])
def test_approx_cardinality_is_close_to_exact(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    report = reports.column_cardinality_approx(spark, input_dir)
    for name in ("invites", "answers"):
        estimates = collect_sorted_rows(
            report.where(col("table_name") == name).drop("table_name")
        )
        for estimate, exact in zip(
            estimates,
            collect_sorted_rows(cardinality(read_export(spark, input_dir, name))),
            strict=True,
        ):
            assert estimate == (exact[0], pytest.approx(exact[1], rel=0.05), exact[2])
