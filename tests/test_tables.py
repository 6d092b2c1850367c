from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from tests.rows import (
    at,
    collect_multiset,
    collect_by_key,
    list_data_files,
    day,
    make_df,
    values,
)
from tests.stops import stopped_after, stopped_while_swapping_days
from wayledger import scratch
from wayledger.paths import SharedPath
from wayledger.schemas import LONG, STRING, TIMESTAMP, schema_of
from wayledger.sources.compaction import compact_days
from wayledger.sources.tables import (
    LARGE_TABLE_SETTING,
    DatePartitionedTable,
    Table,
    publish_table,
)
from wayledger.sources.upsert import merge_upsert

ITEMS_SCHEMA = schema_of(id=STRING, version=LONG, made_at=TIMESTAMP)
EXISTING_ROWS = [
    ("a", 1, at()),
    ("b", 1, at()),
    ("c", 1, at(days=1)),
    ("d", None, None),
]


@pytest.fixture
def table(spark, folder) -> DatePartitionedTable:
    items_table = DatePartitionedTable(
        spark, folder, ITEMS_SCHEMA, "day", "made_at", cluster_by=["id"]
    )
    items_table.replace(make_df(spark, ITEMS_SCHEMA, EXISTING_ROWS))
    return items_table


def upsert(table: DatePartitionedTable, *rows: tuple):
    return merge_upsert(
        table, make_df(table.spark, ITEMS_SCHEMA, rows), ["id"], version=["version"]
    )


def test_missing_table_reads_as_empty(spark, folder):
    missing_table = Table(spark, f"{folder}/missing", ITEMS_SCHEMA)
    assert not missing_table.is_built()
    assert missing_table.read().dtypes == make_df(spark, ITEMS_SCHEMA, []).dtypes
    assert missing_table.read().isEmpty()


def test_replace_drops_all_partitions_even_in_dynamic_overwrite_mode(
    spark, table, set_setting
):
    set_setting("spark.sql.sources.partitionOverwriteMode", "dynamic")
    table.replace(make_df(spark, ITEMS_SCHEMA, EXISTING_ROWS[:1]))
    assert values(table.rows()) == EXISTING_ROWS[:1]


def test_failed_rebuild_leaves_last_build_readable(spark, folder):
    table = Table(spark, f"{folder}/numbers", schema_of(id=LONG))
    publish_table(spark.range(10), str(table.folder))
    with pytest.raises(Exception, match="failed by the test"):
        table.replace(
            spark.range(5).select(
                raise_error("failed by the test").cast("long").alias("id")
            )
        )
    assert spark.read.parquet(str(table.folder)).count() == 10

    with stopped_after(SharedPath, "touch"):
        table.replace(spark.range(5))
    table.overwrite(spark.range(1))
    assert table.read().count() == 5, "a half-switched table reads as its new build"
    assert table.is_built() and spark.read.parquet(str(table.folder)).count() == 5


def test_upsert_inserts_updates_and_ignores_older_versions(table):
    changes_df = upsert(
        table, ("a", 2, at()), ("b", 0, at()), ("d", 0, None), ("e", None, at())
    )
    assert collect_by_key(table.rows(), "id", "version") == {
        "a": 2,
        "b": 1,
        "c": 1,
        "d": 0,
        "e": None,
    }
    assert collect_by_key(changes_df, "id", "replaced.id") == {
        "a": "a",
        "d": "d",
        "e": None,
    }


def test_upsert_rewrites_only_changed_partitions(table, folder):
    files_before = list_data_files(folder)
    upsert(table, *EXISTING_ROWS)
    assert list_data_files(folder) == files_before
    upsert(table, ("a", 2, at()), ("c", 0, at(days=1)))
    assert {name.split("/")[0] for name in files_before - list_data_files(folder)} == {
        "day=2026-03-07"
    }


def test_upsert_clears_old_partition_when_its_last_row_moves(table):
    upsert(table, ("c", 2, at()), ("d", 2, at(days=5)))
    assert collect_by_key(table.rows(), "id", "made_at") == {
        "a": at(),
        "b": at(),
        "c": at(),
        "d": at(days=5),
    }


def test_large_table_upsert_matches_keys_across_partitions(table, set_setting):
    set_setting(LARGE_TABLE_SETTING, 0)
    changes_df = upsert(
        table, ("a", 2, at()), ("c", 2, at()), ("d", 2, at()), ("e", 1, at())
    )
    assert collect_by_key(changes_df, "id", "replaced.id") == {
        "a": "a",
        "c": "c",
        "d": "d",
        "e": None,
    }
    assert collect_multiset(table.rows(), "made_at") == {at(): 5}


def test_large_table_update_does_not_read_other_partitions(table, folder, set_setting):
    set_setting(LARGE_TABLE_SETTING, 0)
    for name in list_data_files(folder):
        if not name.startswith("day=2026-03-07"):
            # Corrupt the file so that any attempt to read it fails the test.
            Path(folder, name).write_bytes(b"not Parquet")
    upsert(table, ("a", 2, at()))
    assert collect_by_key(table.read_days(["2026-03-07"]), "id", "version") == {
        "a": 2,
        "b": 1,
    }


def test_crash_during_partition_swap_loses_no_rows(table):
    with stopped_while_swapping_days():
        upsert(table, ("a", 2, at()), ("c", 2, at()))
    assert table.rows().count() < len(EXISTING_ROWS)
    upsert(table, ("a", 3, at()))
    upsert(table, ("b", 2, at()))
    assert collect_by_key(table.rows(), "id", "version") == {
        "a": 3,
        "b": 2,
        "c": 2,
        "d": None,
    }


def test_recovery_preserves_rows_appended_after_interrupted_rewrite(spark, table):
    with stopped_while_swapping_days():
        upsert(table, ("a", 2, at()))
    table.append_missing(
        make_df(spark, ITEMS_SCHEMA, [("b", 1, at()), ("e", 1, at())]),
        narrow_by=["day"],
    )
    assert collect_by_key(table.read_for_update(), "id", "version") == {
        "a": 2,
        "b": 1,
        "c": 1,
        "d": None,
        "e": 1,
    }


def test_crash_before_staging_completes_leaves_table_unchanged(table):
    with stopped_after(Table, "overwrite"):
        upsert(table, ("a", 2, at()))
    assert set(values(table.read_for_update().drop("day"))) == set(EXISTING_ROWS)


def test_completed_rewrite_removes_staging_directory(table, folder):
    upsert(table, ("a", 2, at()))
    assert not Path(folder, "_pending").exists()


def test_append_missing_completes_partial_append_and_preserves_duplicates(spark, table):
    rows = [("e", 1, at())] * 3 + [("f", None, None)]
    table.append(make_df(spark, ITEMS_SCHEMA, rows[2:]))
    for _ in range(2):
        table.append_missing(
            make_df(spark, ITEMS_SCHEMA, rows), narrow_by=["day", "version"]
        )
    assert collect_multiset(table.rows(), "id") == {
        "a": 1,
        "b": 1,
        "c": 1,
        "d": 1,
        "e": 3,
        "f": 1,
    }


def test_append_does_not_commit_orphaned_files_from_killed_job(spark, folder):
    orphaned_task_dir = f"{folder}/_temporary/0/task_202603070000_0000_m_000000"
    make_df(spark, ITEMS_SCHEMA, EXISTING_ROWS).write.parquet(orphaned_task_dir)
    unpartitioned_table = Table(spark, folder, ITEMS_SCHEMA)
    unpartitioned_table.append(make_df(spark, ITEMS_SCHEMA, EXISTING_ROWS))
    assert unpartitioned_table.read().count() == len(EXISTING_ROWS)


def test_compaction_rewrites_fragmented_partitions_and_preserves_rows(
    spark, table, folder
):
    table.append(make_df(spark, ITEMS_SCHEMA, [EXISTING_ROWS[0], EXISTING_ROWS[3]]))
    rows_before = collect_multiset(table.rows())
    files_before = list_data_files(folder)
    report = collect_by_key(
        compact_days(table), "day", "stored_rows", "files_before", "was_compacted"
    )

    assert report == {day(0): (3, 2, True), day(1): (1, 1, False), None: (2, 2, True)}
    assert collect_multiset(table.rows()) == rows_before
    assert (
        len(list_data_files(folder)) == 3
        and len(list_data_files(folder) & files_before) == 1
    )
    assert compact_days(table).filter("was_compacted").isEmpty()


def test_compaction_merges_small_files_and_skips_large_file(spark, table, folder):
    table.replace(
        make_df(spark, ITEMS_SCHEMA, [(str(n), n, at()) for n in range(20_000)])
    )
    large_file = list_data_files(folder)
    for late_row in EXISTING_ROWS[:2]:
        table.append(make_df(spark, ITEMS_SCHEMA, [late_row]))
    rows_before = collect_multiset(table.rows())
    with stopped_while_swapping_days():
        compact_days(table, small_file_bytes=10_000)
    assert collect_multiset(table.read_for_update().drop("day")) == rows_before
    assert len(list_data_files(folder)) == 2 and large_file < list_data_files(folder)


def test_scratch_files_are_deleted_when_application_stops(spark, folder, monkeypatch):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: folder)
    monkeypatch.setattr(spark.sparkContext, "stop", lambda: None)
    Path(folder, "not ours").touch()
    assert scratch.materialize(spark.range(3), "rows").count() == 3
    spark.sparkContext.stop()
    assert [path.name for path in Path(folder).iterdir()] == ["not ours"]


def test_short_lived_scratch_deletes_only_files_created_in_its_scope(spark):
    retained_df = scratch.materialize(spark.range(3), "kept")
    with scratch.short_lived_scratch(spark):
        temp_files = scratch.materialize(spark.range(3), "discarded").inputFiles()
    assert not any(SharedPath(spark, path).exists() for path in temp_files)
    assert retained_df.count() == 3


def test_scratch_folder_uses_session_checkpoint_directory(spark, folder, monkeypatch):
    monkeypatch.setattr(
        spark.conf,
        "get",
        lambda name, default: {scratch.CHECKPOINT_SETTING: folder}.get(name),
    )
    assert scratch.scratch_folder(spark, "label").startswith(f"{folder}/")


def test_shared_folder_requires_checkpoint_directory_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda name, default: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.shared_folder(spark)
