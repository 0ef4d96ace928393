import random
import zlib
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.functions import col

from beckon.llm.queries import balanced_shards
from beckon.llm.sharding import assign_shards, stored_size, write_shards
from tests.llm.support import assert_matches_definition, assert_no_python_udfs
from tests.support import read_rows, collect_sorted_rows


def test_balanced_shards_matches_sql_definition(spark, medium_dir, many_partitions):
    result = balanced_shards(spark, medium_dir)
    assert_matches_definition(result, "balanced_shards", medium_dir)
    checksums = [
        (row["doc_id"], zlib.crc32(row["text"].encode()))
        for row in read_rows(medium_dir, "documents")
    ]
    assert collect_sorted_rows(result, "doc_id", "text_crc32") == sorted(checksums)
    assert_no_python_udfs(result)


def test_writes_balanced_contiguous_shards_with_duplicate_rows(
    frame, many_partitions, tmp_path
):
    rng = random.Random(4)
    rows = [
        *[(n, "é" * rng.randrange(50)) for n in range(600)],
        *[(77, "é" * 30)] * 300,
        (None, None),
        (5, ""),
    ]
    docs = frame(
        "doc_id long, text string, shard string, size int, key int",
        *[(*row, "x", 1, 2) for row in rows],
    )
    sharded_docs = assign_shards(docs, 7, stored_size("text"), ["doc_id"])
    assert sharded_docs.columns == [
        "doc_id",
        "text",
        "size",
        "key",
        "shard",
        "slot",
        "byte_offset",
    ]
    write_shards(sharded_docs, str(tmp_path / "shards"))

    shards = [
        pq.read_table(tmp_path / f"shards/shard={shard}").to_pylist()
        for shard in range(7)
    ]
    written_rows = [row for shard in shards for row in shard]
    assert Counter((row["doc_id"], row["text"]) for row in written_rows) == Counter(
        rows
    )
    assert [row["doc_id"] for row in written_rows] == [
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    sizes_by_shard = [
        [len((row["text"] or "").encode()) + 1 for row in shard] for shard in shards
    ]
    for shard, row_sizes in zip(shards, sizes_by_shard, strict=True):
        assert [(row["slot"], row["byte_offset"]) for row in shard] == [
            (n, sum(row_sizes[:n])) for n in range(len(row_sizes))
        ]
        assert abs(sum(row_sizes) - sum(map(sum, sizes_by_shard)) / 7) <= 99


def test_handles_huge_null_and_negative_row_sizes(frame):
    df = frame("id int, bytes long", (1, 1), (2, 10**17), (3, None), (4, -5))
    assert collect_sorted_rows(
        assign_shards(df, 1000, col("bytes"), ["id"]), "id", "shard", "slot"
    ) == [
        (1, 0, 0),
        (2, 500, 0),
        (3, 999, 0),
        (4, 999, 1),
    ]
    assert assign_shards(df.limit(0), 4, col("bytes"), ["id"]).count() == 0
