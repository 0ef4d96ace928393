"""Tests for reading text exports and writing TSV output."""

import pytest
from beckon.sources.exports import read_export
from beckon.sources.schemas import RAW_SCHEMAS
from beckon.sources.tables import Tables
from beckon.sources.text import read_tsv, write_tsv
from tests.odd_tables import EDGE_CASE_STRINGS
from tests.support import assert_same_rows, read_rows, collect_sorted_rows

INVITATION_SCHEMA = "line_no bigint, qid string, uid string, invite_time string"
SCORE_SCHEMA = "line_no bigint, probability double"


def to_tsv_line(row: dict) -> str:
    return "\t".join(
        "" if value is None else str(value)
        for name, value in row.items()
        if name != "line_no"
    )


@pytest.mark.parametrize("name", RAW_SCHEMAS)
def test_tsv_exports_match_parquet_exports(spark, small_dir, tmp_path, name):
    rows = read_rows(small_dir, name)
    (tmp_path / f"{name}.tsv").write_text(
        "".join(to_tsv_line(row) + "\n" for row in rows), encoding="utf-8"
    )
    expected = [
        [
            line_no if field == "line_no" else None if value == "" else value
            for field, value in row.items()
        ]
        for line_no, row in enumerate(rows, start=1)
    ]
    tsv_df = read_export(spark, str(tmp_path), name)
    assert tsv_df.dtypes == read_export(spark, small_dir, name).dtypes
    assert_same_rows(tsv_df.collect(), expected)


def test_line_numbers_are_consecutive_across_files_and_splits(
    spark, configured, tmp_path
):
    export_dir = tmp_path / "invites_eval.tsv"
    export_dir.mkdir()
    # Spark reads larger files first, so make the size order differ from the filename order.
    for name, line_numbers in (
        ("a", range(1, 11)),
        ("b", range(11, 901)),
        ("c", range(901, 1001)),
    ):
        (export_dir / name).write_text(
            "".join(f"Q{n}\tM1\tD1-H1\n" for n in line_numbers)
        )
    with configured(
        {
            "spark.sql.files.maxPartitionBytes": "1500",
            "spark.sql.files.openCostInBytes": "1",
        }
    ):
        actual = collect_sorted_rows(
            read_export(spark, str(tmp_path), "invites_eval"), "line_no", "qid"
        )
    assert actual == [(n, f"Q{n}") for n in range(1, 1001)]


def test_missing_or_malformed_fields_are_null_and_line_numbers_count_blank_lines(
    spark, tmp_path
):
    (tmp_path / "invites.tsv").write_bytes(b'"Q1\t M1\tD1-H1\tyes\r\n\nQ2\tM2\n')
    expected = [(1, '"Q1', " M1", "D1-H1", None), (3, "Q2", "M2", None, None)]
    assert collect_sorted_rows(read_export(spark, str(tmp_path), "invites")) == expected


def test_reads_word2vec_files(spark, tmp_path):
    (tmp_path / "topic_vectors.vec").write_text(f"2 64\nT5 {'0.25 ' * 64}\nT6 1 2\n")
    assert collect_sorted_rows(
        read_export(spark, str(tmp_path), "topic_vectors"), "id"
    ) == [("T5",), ("T6",)]
    assert collect_sorted_rows(Tables(spark, str(tmp_path)).topic_vectors) == [
        (5, [0.25] * 64)
    ]


def test_missing_export_error_includes_export_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="members"):
        read_export(spark, str(tmp_path), "members")


@pytest.mark.parametrize("header", [True, False])
def test_tsv_round_trip_preserves_values(spark, frame, tmp_path, header):
    texts = [
        None,
        *EDGE_CASE_STRINGS,
        '"',
        '""',
        "\\",
        "#note",
        "a\rb",
        "a\r\nb",
        "left",
        "null",
    ]
    df = frame(
        "left string, right string, number double",
        *[(a, b, 1 / 3) for a in texts for b in texts],
    )
    write_tsv(df, str(tmp_path / "out"), header)
    assert collect_sorted_rows(
        read_tsv(spark, str(tmp_path / "out"), df.schema, header)
    ) == collect_sorted_rows(df)
