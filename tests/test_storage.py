"""Test versioned tables, job folders, and staging on shared storage."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rainshed.session import run_concurrently, create_small_df
from rainshed.sources.storage import JobFolder, exists, stage, store, temporary_staging
from rainshed.sources.versioned import KeyedTable, merge_by_precedence, newest
from tests.support import assert_same_rows

pytestmark = pytest.mark.together

SCHEMA = "key int, v bigint"


@pytest.mark.parametrize(
    ("merge", "shared"), [(newest, None), (F.sum, 16), (merge_by_precedence("v"), 9)]
)
def test_versions_merge_consistently_across_compaction(spark, tmp_path, merge, shared):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, keys=["key"], merge=merge, compact_after=2
    )
    assert table.read().isEmpty()
    values = [1, 9, 2, 4, None]
    for version, value in enumerate(values):
        table.write(
            create_small_df(spark, [(-1, value), (version, version)], SCHEMA), version
        )
    assert_same_rows(
        table.read(), [(-1, shared), *((k, k) for k in range(len(values)))]
    )
    assert_same_rows(table.read(up_to=0), [(-1, 1), (0, 0)])
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "snapshot=3",
        "version=4",
    }


def test_snapshot_contains_only_changed_partitions(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        SCHEMA,
        ["key"],
        keys=["key"],
        merge=F.sum,
        compact_after=2,
    )
    for version, keys in enumerate([(1, 2, 3), (2,), (2,), (2, 4), (), (), (3,)]):
        table.write(create_small_df(spark, [(key, 1) for key in keys], SCHEMA), version)
    assert sorted(path.name for path in tmp_path.glob("snapshot=3/key=*")) == [
        "key=2",
        "key=4",
    ]
    assert_same_rows(table.read(), [(1, 1), (2, 4), (3, 2), (4, 1)])


def test_uncommitted_version_is_ignored_then_overwritten(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, keys=["key"], merge=F.sum)
    for version in (0, 1):
        table.write(create_small_df(spark, [(0, 5)], SCHEMA), version)
    (tmp_path / "version=1" / "_SUCCESS").unlink()
    assert_same_rows(table.read(), [(0, 5)])
    table.write(create_small_df(spark, [(0, 5)], SCHEMA), table.next_version())
    assert_same_rows(table.read(), [(0, 10)])


def test_truncated_settings_file_does_not_block_restart(spark, tmp_path):
    # Simulate a file truncated by a crash.
    (tmp_path / "settings.json").write_text('{"size": 2')
    folder = JobFolder.open(spark, tmp_path, "job")
    folder.pin_settings(size=24)
    assert folder.read_settings() == {"size": 24}


def test_stage_writes_to_session_checkpoint_dir(spark):
    files = stage(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_temporary_staging_removes_only_files_staged_in_scope(spark, tmp_path):
    earlier_df = stage(spark.range(3), "earlier")
    with temporary_staging(spark):
        staged_dfs = [
            stage(earlier_df, "working"),
            *run_concurrently(spark, lambda: stage(earlier_df, "in-a-thread")),
        ]
        files = [file for df in staged_dfs for file in df.inputFiles()]
        result_df = store(staged_dfs[0].union(staged_dfs[1]), str(tmp_path / "result"))
    assert files and not any(exists(spark, file) for file in files)
    assert (
        earlier_df.count(),
        result_df.count(),
        stage(earlier_df, "later").count(),
    ) == (3, 6, 3)


def test_nested_staging_cleans_up_on_error_and_preserves_outer_scope(spark):
    with temporary_staging(spark):
        outer_df = stage(spark.range(3), "outer")
        with pytest.raises(LookupError), temporary_staging(spark):
            files = stage(outer_df, "inner").inputFiles()
            raise LookupError
        assert outer_df.count() == 3 and not any(exists(spark, file) for file in files)
