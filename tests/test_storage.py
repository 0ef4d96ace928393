"""Tests for table storage: write completion, reuse and partition overwrites."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import assert_true, col, expr
from beckon.plans.profiles import question_profile_features
from beckon.session import map_concurrently
from beckon.snapshots import Snapshot
from beckon.storage import files
from beckon.storage.scratch import pin, get_shared_folder
from beckon.storage.snapshot_table import materialize_snapshots
from beckon.storage.store import Store, open_output_store
from tests.support import list_data_files, collect_sorted_rows, write_export


def test_stage_is_built_once_with_concurrent_callers(spark, store):
    build_calls = []

    def build():
        build_calls.append(1)
        return spark.range(3)

    tables = map_concurrently(spark, lambda _: store.stage("numbers", build), range(4))
    assert [table.count() for table in tables] == [3] * 4
    assert Store(spark, store.root).stage("numbers", build).count() == 3
    assert len(build_calls) == 1


def test_failed_write_leaves_no_table(spark, store):
    store.write("numbers", spark.range(3))
    with pytest.raises(SparkRuntimeException):
        store.write(
            "numbers", spark.range(9).filter(assert_true(col("id") < 8).isNull())
        )
    assert not store.has("numbers")
    assert store.stage("numbers", lambda: spark.range(5)).count() == 5


def test_empty_partitioned_table_preserves_schema(frame, store):
    empty_df = frame("day smallint, name string")
    assert store.write("empty", empty_df, ["day"]).dtypes == empty_df.dtypes


def test_replace_partitions_preserves_other_partitions(frame, store):
    store.replace_partitions(
        "t", frame("day int, n int", (1, 1), (2, 2), (None, 3)), ["day"]
    )
    store.replace_partitions("t", frame("day int, n int", (2, 20), (3, 30)), ["day"])
    assert collect_sorted_rows(store.read("t")) == [(None, 3), (1, 1), (2, 20), (3, 30)]


def test_store_folder_rejects_conflicting_settings(store):
    store.folder("model", {"layers": (1, 2)})
    store.folder("model", {"layers": (1, 2), "rate": 0.1})
    with pytest.raises(ValueError, match="another folder"):
        store.folder("model", {"layers": (3,)})


def test_output_store_rejects_folder_with_unrelated_data(spark, tmp_path):
    (tmp_path / "members").mkdir()
    with pytest.raises(FileExistsError):
        open_output_store(spark, str(tmp_path))
    assert [entry.name for entry in tmp_path.iterdir()] == ["members"]


def test_snapshots_are_added_reused_and_rebuilt_independently(frame, store):
    first = Snapshot("first", 1)
    second = Snapshot("second", 2)
    built_snapshots = []

    def materialize(snapshots, rebuild=()):
        def build(requested):
            built_snapshots.extend(requested)
            return frame(
                "snapshot string, build int", (requested[0].name, len(built_snapshots))
            )

        return collect_sorted_rows(
            materialize_snapshots(store, "t", build, snapshots, rebuild)
        )

    assert materialize([first]) == [("first", 1)]
    initial_files = list_data_files(store.path("t/snapshot=first"))
    assert materialize([first, second]) == [("first", 1), ("second", 2)]
    assert materialize([first, second], rebuild=[second]) == [
        ("first", 1),
        ("second", 3),
    ]
    Path(store.path("t/snapshot=second/_table.json")).write_text('{"version": 2, "sch')
    assert materialize([first, second]) == [("first", 1), ("second", 4)]
    assert materialize([first, Snapshot("second", 9)]) == [("first", 1), ("second", 5)]
    assert list_data_files(store.path("t/snapshot=first")) == initial_files


def test_pin_materializes_to_shared_folder_and_prevents_recomputation(spark):
    pinned = pin(spark.range(20).select(expr("uuid()").alias("token")))
    assert all(
        get_shared_folder(spark).removeprefix("file:") in file
        for file in pinned.inputFiles()
    )
    assert collect_sorted_rows(pinned) == collect_sorted_rows(pinned.repartition(3))


def test_stage_cleans_up_only_its_own_scratch_files(spark, store):
    outer_df, scratch_files = pin(spark.range(2)), []

    def build():
        copies = map_concurrently(spark, pin, [outer_df, outer_df])
        scratch_files.extend(file for copy in copies for file in copy.inputFiles())
        return copies[0].union(copies[1])

    assert store.stage("twice", build).count() == 4 and outer_df.count() == 2
    assert scratch_files and not any(
        files.exists(spark, file) for file in scratch_files
    )
    files.remove_temporary_folder(spark, store.path("twice"))
    assert store.has("twice")


@pytest.mark.parametrize("job", [question_profile_features])
def test_changed_input_raises_instead_of_reusing_stale_tables(
    spark, exports, store, job
):
    input_dir = exports(questions=[{"qid": "Q1"}])
    assert collect_sorted_rows(
        job(spark, input_dir, store.root)
    ) == collect_sorted_rows(job(spark, input_dir, store.root))
    write_export(Path(input_dir), "questions", [{"qid": "Q2"}])
    with pytest.raises(ValueError, match="questions files"):
        job(spark, input_dir, store.root)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_shared_folder(
            SimpleNamespace(sparkContext=context, conf={"spark.checkpoint.dir": "/s/"})
        )
        == "/s"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
