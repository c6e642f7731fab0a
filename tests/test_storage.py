from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, raise_error

from carrel import stored_folders
from carrel.session import temporary_settings
from carrel.storage.folders import Folder, output_folder, shared_folder
from carrel.storage.scratch import Scratch, materialize
from carrel.storage.tables import KEEP_VERSIONS, StoredTable
from carrel.streaming.sinks import KeyedTable, SummaryTable
from tests.support import (
    assert_same_rows,
    file_mtimes,
    make_df,
    rows_of,
    watching_scratch,
)


@pytest.fixture
def folder(spark, output):
    return Folder(spark, str(output))


def test_replace_overwrites_table_and_preserves_unrelated_files(spark, folder, output):
    folder.write_text("notes.txt", "not ours")
    table = StoredTable(folder)
    table.replace(spark.range(3))
    table.replace(spark.range(7, 9))
    assert_same_rows(table.read(), [(7,), (8,)])
    assert table.outdated_folders() == [table.versions()[0].folder.path]
    assert (output / "notes.txt").read_text() == "not ours"


def test_failed_and_uncommitted_writes_preserve_previous_version(spark, folder):
    table = StoredTable(folder)
    table.replace(spark.range(1))
    table.stage(spark.range(5))
    failing_predicate = assert_true(col("id") < 90, "stopped midway").isNull()
    with pytest.raises(Exception, match="stopped midway"):
        table.replace(spark.range(99).filter(failing_predicate))
    assert rows_of(table.read()) == [(0,)]
    assert rows_of(table.replace(spark.range(4, 5))) == rows_of(table.read()) == [(4,)]


def test_read_raises_for_missing_table(folder):
    with pytest.raises(FileNotFoundError, match="No table"):
        StoredTable(folder).read()


def test_replace_periods_preserves_other_partitions(spark, folder, output):
    table = StoredTable(folder)

    def overwrite_partitions(*rows):
        table.replace_periods(make_df(spark, "year int, n int", rows), "year")

    overwrite_partitions((2024, 1), (2025, 1), (2025, 2))
    mtimes_before = file_mtimes(output)
    overwrite_partitions((2025, 3), (2026, 4))
    assert_same_rows(table.read(), [(2024, 1), (2025, 3), (2026, 4)])
    assert mtimes_before.items() <= file_mtimes(output).items()
    assert table.outdated_folders() == []

    overwrite_partitions((2024, 5))
    [outdated_path] = table.outdated_folders()
    assert not any(outdated_path in file for file in table.read().inputFiles())
    assert_same_rows(table.read(), [(2024, 5), (2025, 3), (2026, 4)])


def test_scratch_and_default_output_use_configured_shared_folder(spark):
    shared_path = shared_folder(spark).path.removeprefix("file:")
    assert all(shared_path in file for file in materialize(spark.range(3)).inputFiles())
    assert shared_path in output_folder(spark, None).path
    assert output_folder(spark, None) != output_folder(spark, None)


def test_scratch_tables_are_deleted_on_context_exit_after_failed_write(spark):
    with watching_scratch(spark) as table_counts, pytest.raises(
        Exception, match="stopped midway"
    ):
        outer_scratch = Scratch(keep=1)
        with Scratch():
            for _ in range(2):
                retained_df = outer_scratch.store(materialize(spark.range(1)))
            materialize(spark.range(9).filter(raise_error("stopped midway").isNull()))
    assert table_counts == [1, 2, 3, 3, 1]
    assert rows_of(retained_df) == [(0,)]


def test_retention_keeps_latest_and_untracked_versions(spark, folder):
    StoredTable(folder).replace(spark.range(1))
    with temporary_settings(spark, {KEEP_VERSIONS: "2"}):
        *_, previous_df, current_df = (
            StoredTable(folder).replace(spark.range(n)) for n in (2, 3, 4, 5)
        )
    assert [version.number for version in StoredTable(folder).versions()] == [1, 4, 5]
    assert (previous_df.count(), current_df.count()) == (4, 5)
    assert spark.read.parquet(*stored_folders(spark, folder.path)).count() == 5


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///scratch"}
    )
    assert shared_folder(session).path == "hdfs:///scratch"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_temporary_settings_are_restored_on_error(spark):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    with pytest.raises(KeyError), temporary_settings(spark, settings):
        raise KeyError
    assert [spark.conf.get(key, None) for key in settings] == ["8", None]


def test_summary_merge_is_idempotent_and_deletes_only_own_versions(spark, folder):
    def merge_batch(table, batch_id, amount):
        batch_df = make_df(spark, "n bigint", [(amount,)])
        table.merge(batch_df, batch_id, lambda df: df.agg(F.sum("n").alias("n")))

    first_run, second_run = (
        SummaryTable(folder, "n bigint", grace_batches=1) for _ in range(2)
    )
    assert rows_of(first_run.read()) == []
    merge_batch(first_run, 0, 1)
    merge_batch(first_run, 1, 10)
    for batch_id in (1, 2, 3, 4):
        merge_batch(second_run, batch_id, 10**batch_id)

    assert rows_of(second_run.read()) == [(11111,)]
    assert [version.number for version in StoredTable(folder).versions()] == [
        1,
        2,
        4,
        5,
    ]
    with pytest.raises(RuntimeError, match="ahead of the stream's checkpoint"):
        merge_batch(second_run, 0, 1)


def test_compaction_keeps_the_highest_version_of_each_key(spark, folder):
    schema = "id int, version int"
    table = KeyedTable(folder, "id", "version", compact_every=2)
    table.start_from(make_df(spark, schema, [(1, None), (2, None)]))
    batches = [
        (0, [(1, 5)]),
        (1, [(3, 1)]),
        (1, [(3, 1)]),
        (2, [(1, 4)]),
        (3, [(3, 2)]),
        (4, []),
    ]
    for batch_id, rows in batches:
        table.upsert(make_df(spark, schema, rows), batch_id)
    table.start_from(make_df(spark, schema, [(9, None)]))

    assert_same_rows(table.read(), [(1, 5), (2, None), (3, 2)])
    assert [version.number for version in StoredTable(folder / "base").versions()] == [
        2,
        4,
    ]
    assert [
        version.number for version in StoredTable(folder / "updates").versions()
    ] == [3, 4, 5]
