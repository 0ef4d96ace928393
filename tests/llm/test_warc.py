import base64
import gzip
import hashlib
import io
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import datasource as ds
from pyspark.sql.functions import col, length

from beckon.llm.queries import archived_pages
from beckon.llm.warc import page_records, read_warc, write_warc
from beckon.llm.warc_format import RecordReader, WarcError, encode_record
from beckon.llm.warc_source import WarcReader
from tests.support import get_query_plan, read_rows, collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string, html string"

# Synthetic test records. The second payload mimics a WARC record header.
CONTENT_BLOCKS = [
    b"",
    b"\r\n\r\nWARC/1.0\r\nContent-Length: 0\r\n\r\n",
    random.Random(1).randbytes(3_000_000),
    b"last",
]
RECORD_TYPES = ["warcinfo", "resource", "metadata", "resource"]


def make_warc_records(compression_level):
    headers = [
        [("WARC-Type", record_type), ("WARC-Target-URI", f"http://example.org/{n}")]
        for n, record_type in enumerate(RECORD_TYPES)
    ]
    return [
        encode_record(fields, block, compression_level)
        for fields, block in zip(headers, CONTENT_BLOCKS, strict=True)
    ]


def read_payloads(path, *filters):
    reader = WarcReader({"path": str(path), "pushdown": "true"}, ["payload"])
    assert reader.pushFilters(list(filters)) == []
    return [
        row["payload"]
        for partition in reader.partitions()
        for batch in reader.read(partition)
        for row in batch.to_pylist()
    ]


def expected_record_summary(page_id, html, record_type="response", refers_to=None):
    payload = (html or "").encode()
    return (
        page_id,
        len(payload),
        base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        record_type,
        refers_to,
    )


@pytest.mark.parametrize(
    "pack",
    [
        lambda: b"".join(make_warc_records(None)),
        lambda: b"".join(make_warc_records(1)),
        lambda: b"".join(map(gzip.compress, make_warc_records(None))),
        lambda: gzip.compress(b"".join(make_warc_records(None))),
    ],
    ids=["plain", "members with lengths", "other writers' members", "one member"],
)
def test_reads_filters_and_detects_truncation_for_each_compression_layout(
    tmp_path, pack
):
    path, content = tmp_path / "some.warc", pack()
    path.write_bytes(content)
    assert read_payloads(path) == CONTENT_BLOCKS
    assert (
        read_payloads(path, ds.EqualTo(("record_type",), "resource"))
        == CONTENT_BLOCKS[1::2]
    )
    assert (
        read_payloads(path, ds.Not(ds.In(("record_type",), ("resource", "warcinfo"))))
        == CONTENT_BLOCKS[2:3]
    )
    assert read_payloads(
        path,
        ds.StringEndsWith(("target_uri",), "/3"),
        ds.LessThan(("content_length",), 5),
    ) == [b"last"]
    assert read_payloads(path, ds.Not(ds.EqualTo(("refers_to",), "x"))) == []
    path.write_bytes(content[: len(content) // 2])
    for filters in ([], [ds.IsNull(("record_type",))]):
        with pytest.raises(WarcError, match="some.warc"):
            read_payloads(path, *filters)


def test_filtered_out_payloads_are_not_decompressed(tmp_path):
    members = make_warc_records(1)
    assert gzip.decompress(b"".join(members)) == b"".join(make_warc_records(None))
    # Deliberately corrupt bytes well past the start of the large payload.
    members[2] = members[2][:100_000] + bytes(100_000) + members[2][200_000:]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    assert (
        read_payloads(tmp_path, ds.EqualTo(("record_type",), "resource"))
        == CONTENT_BLOCKS[1::2]
    )
    with pytest.raises(WarcError):
        read_payloads(tmp_path)


def test_parses_folded_and_repeated_headers_and_prevents_header_injection():
    record = b"WARC/1.0\r\nwarc-type:request\r\nX: a\r\n b\r\nX: c\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    assert RecordReader(io.BytesIO(record)).headers() == {
        "warc-type": "request",
        "x": "a b, c",
        "content-length": "0",
    }
    injection_record = encode_record([("X", "a\r\nWARC-Type: b")], b"", None)
    assert RecordReader(io.BytesIO(injection_record)).headers().keys() == {
        "x",
        "content-length",
    }


def test_small_files_share_a_partition_and_hidden_files_are_ignored(tmp_path):
    (tmp_path / "_attempt").mkdir()
    for name in ("big.warc", "a.warc", "b.warc.gz", "_c.warc", "_attempt/d.warc", "e"):
        (tmp_path / name).write_bytes(bytes(5 << 20 if name == "big.warc" else 9))
    partitions = WarcReader(
        {"path": str(tmp_path), "partition_bytes": 4 << 20}, []
    ).partitions()
    file_names = [
        [path.rpartition("/")[2] for path in partition.value]
        for partition in partitions
    ]
    assert file_names == [["big.warc"], ["a.warc", "b.warc.gz"]]


def test_query_round_trips_sample_and_edge_case_pages(spark, small_dir, frame, corpus):
    sample = [tuple(row.values()) for row in read_rows(small_dir, "pages")]
    long_html = "<p>é</p>\r\n\r\n" * 500_000
    edge_cases = [
        (-5, None, None),
        (-4, "a\r\nb", ""),
        (-2, "u", long_html),
        (-3, "u", long_html),
        (None, "u", long_html),
    ]
    rows = [*sample, *edge_cases, *[(-1, "u", "twice")] * 2]
    data_dir = corpus(
        pages=frame(
            f"{PAGES_SCHEMA}, payload int, sha1 int", *[(*row, 1, 2) for row in rows]
        )
    )
    assert collect_sorted_rows(archived_pages(spark, data_dir)) == [
        expected_record_summary(None, long_html, "revisit", -3),
        expected_record_summary(-5, ""),
        expected_record_summary(-4, "", "revisit", -5),
        expected_record_summary(-3, long_html),
        expected_record_summary(-2, long_html, "revisit", -3),
        *[expected_record_summary(-1, "twice")] * 2,
        *sorted(expected_record_summary(page_id, html) for page_id, _, html in sample),
    ]


def test_header_filter_pushdown_on_rolled_files(spark, frame, tmp_path):
    pages = frame(
        PAGES_SCHEMA,
        *[
            (n, f"http://example.org/{n}", "ab" if n < 3 else "long enough")
            for n in range(6)
        ],
    )
    warc_dir = tmp_path / "web archives"
    write_warc(
        page_records(pages, min_revisit_bytes=5).coalesce(1),
        str(warc_dir),
        compression="none",
        file_bytes=1,
    )
    assert len(list(warc_dir.glob("part-*.warc"))) == 6

    records = read_warc(spark, str(warc_dir))
    revisits = read_warc(
        spark,
        str(warc_dir),
        (col("record_type") == "revisit") & (length("payload") == 0),
    )
    assert "EqualTo(record_type,revisit)" in get_query_plan(revisits)
    assert (
        collect_sorted_rows(revisits, "headers.warc-refers-to-target-uri")
        == [("http://example.org/3",)] * 2
    )
    assert (
        records.filter("record_type = 'response'").count() == 4 and records.count() == 6
    )
    assert revisits.filter("target_uri LIKE '%4'").union(revisits).count() == 3
    assert (
        collect_sorted_rows(read_warc(spark, str(warc_dir), payloads=False), "payload")
        == [(None,)] * 6
    )
    with pytest.raises(PySparkException, match="never overwritten"):
        records.write.format("warc").mode("overwrite").save(str(warc_dir))


def test_empty_input_returns_no_rows(spark, frame, corpus):
    assert archived_pages(spark, corpus(pages=frame(PAGES_SCHEMA))).count() == 0
