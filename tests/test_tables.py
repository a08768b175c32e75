"""Tests that table writes are atomic, minimize rewrites and never delete other writers' files."""

from pathlib import Path
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error

from rillwatch import schemas
from rillwatch.functions.times import DAY
from rillwatch.jobs import archiving
from rillwatch.plans import archive_sql
from rillwatch.sources import tables
from rillwatch.sources.archive import copy_archive
from rillwatch.sources.datasets import load, read_parquet, table_path
from rillwatch.sources.files import materialize, materialize_with_cleanup
from rillwatch.sources.tables import PrimaryKeyTable, Table
from tests.support.data import (
    assert_same_rows,
    at,
    collect_rows,
    setting,
    run_duckdb_sql,
)

SECONDS_PER_DAY = 86_400


def alarms(spark, *rows):
    timestamped_rows = [
        (sensor, at(seconds), message) for sensor, seconds, message in rows
    ]
    return spark.createDataFrame(timestamped_rows, schemas.ARCHIVED_ALARMS)


def messages(table):
    return sorted(row.message for row in table.read().collect())


@pytest.fixture
def table(spark, tmp_path):
    alarms_table = PrimaryKeyTable(
        spark, str(tmp_path / "the alarms"), ["sensor_id", "ts"], DAY
    )
    alarms_table.replace(
        alarms(
            spark,
            ("a", 0, "old"),
            ("b", 0, "kept"),
            ("a", SECONDS_PER_DAY, "untouched"),
        )
    )
    return alarms_table


def test_insert_absent_leaves_existing_rows_unchanged(spark, table):
    for _ in range(2):
        table.insert_absent(alarms(spark, ("a", 0, "ignored"), ("a", 1, "added")))
        assert messages(table) == ["added", "kept", "old", "untouched"]


def test_upsert_rewrites_only_folders_with_updated_rows(spark, table):
    first_day, second_day = table.folders()
    table.upsert(alarms(spark, ("a", 0, "new"), ("c", SECONDS_PER_DAY, "added")))
    assert messages(table) == ["added", "kept", "new", "untouched"]
    assert second_day in table.folders() and first_day not in table.folders()


def test_single_row_upsert_rewrites_one_file(spark, table):
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        table.replace(alarms(spark, *[(f"s{n:03}", 0, "old") for n in range(400)]))
    files_before = set(table.read().inputFiles())
    for sensor in ("s000", "s399"):
        table.upsert(alarms(spark, (sensor, 0, "new")))
    assert (
        len(files_before) == 4
        and len(files_before - set(table.read().inputFiles())) == 2
    )
    assert messages(table) == ["new"] * 2 + ["old"] * 398
    assert table.compact() == 3 and messages(table) == ["new"] * 2 + ["old"] * 398


def test_scan_is_pruned_to_batch_time_ranges(spark, table):
    for start in (3 * 3600, 6 * 3600, 9 * 3600):
        table.insert_absent(
            alarms(spark, ("a", start, "first"), ("a", start + 9, "last"))
        )
    batch_df = alarms(
        spark, ("a", 3 * 3600, "a very late repeat"), ("a", 9 * 3600 + 5, "new")
    )
    pruned_df = table.near(batch_df)
    assert len(pruned_df.inputFiles()) == 2 and pruned_df.count() == 1
    plan = pruned_df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(ts," in plan
    table.insert_absent(batch_df)
    assert "new" in messages(table) and "a very late repeat" not in messages(table)


def test_compaction_writes_one_folder_per_date_sorted_by_sensor_and_ts_desc(
    spark, table
):
    table.insert_absent(alarms(spark, ("a", 5, "newest"), ("a", 1, "newer")))
    assert table.compact() == 2 and len(table.folders()) == 2
    files = sorted(Path(table.folders()[-1]).glob("part-*"))
    stored = [
        text for file in files for text in pq.read_table(file)["message"].to_pylist()
    ]
    assert stored == ["newest", "newer", "old", "kept"]


def test_writer_auto_compacts_its_own_small_inserts(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "MERGE_AFTER_FOLDERS", 3)
    folders_before = set(table.folders())
    for second in (1, 2, 3):
        table.insert_absent(alarms(spark, ("a", second, "added")))
    assert len(set(table.folders()) - folders_before) == 1 and folders_before < set(
        table.folders()
    )
    assert messages(table).count("added") == 3


def test_failed_write_preserves_previous_version(spark, table):
    failing_df = table.read().withColumn(
        "message", raise_error("disk full").cast("string")
    )
    with pytest.raises(Exception, match="disk full"):
        table.replace(failing_df)
    assert messages(table) == ["kept", "old", "untouched"]


def test_create_truncates_only_on_fresh_start(table):
    table.create(schemas.ARCHIVED_ALARMS)
    assert len(messages(table)) == 3
    table.create(schemas.ARCHIVED_ALARMS, fresh=True)
    assert table.read().isEmpty() and table.read().schema == schemas.ARCHIVED_ALARMS


def test_writer_vacuums_only_its_own_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "RETENTION", 0 * DAY)
    previous_writer = Table(spark, str(tmp_path))
    current_writer = Table(spark, str(tmp_path))
    written_folders = []
    for writer in (previous_writer, current_writer, current_writer, current_writer):
        writer.replace(spark.range(1))
        written_folders += writer.folders()
    assert [Path(folder).exists() for folder in written_folders] == [
        True,
        False,
        True,
        True,
    ]


def test_read_parquet_returns_only_current_table_version(spark, tmp_path):
    for message in ("superseded", "current"):
        Table(spark, str(tmp_path), DAY).replace(alarms(spark, ("a", 0, message)))
    df = read_parquet(spark, str(tmp_path), schemas.ARCHIVED_ALARMS)
    assert df.select("message").collect() == [("current",)]


def test_creating_table_in_non_empty_directory_raises(spark, tmp_path):
    (tmp_path / "part-0.parquet").touch()
    with pytest.raises(FileExistsError):
        Table(spark, str(tmp_path)).replace(spark.range(1))
    assert [path.name for path in tmp_path.iterdir()] == ["part-0.parquet"]


def test_import_does_not_overwrite_existing_archive(spark, awkward, tmp_path):
    report = archiving.import_archive(spark, data_dir=awkward, archive=str(tmp_path))
    assert report["alarms"] == load(spark, awkward, "archived_alarms").count()
    with pytest.raises(FileExistsError):
        archiving.import_archive(spark, data_dir=awkward, archive=str(tmp_path))


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_incremental_upsert_with_replay_matches_full_upsert(spark, awkward, tmp_path):
    archive = copy_archive(spark, awkward, f"{tmp_path}/archive", ["measurements"])
    log_df = load(spark, awkward, "measurements")
    is_early = col("seq") < 2500
    log_df.filter(is_early).write.parquet(f"{tmp_path}/early")
    log_df.filter(~is_early).write.parquet(f"{tmp_path}/late")
    for batch_path in (f"{tmp_path}/early", f"{tmp_path}/late", f"{tmp_path}/late"):
        report = archiving.upsert_measurements(
            spark,
            measurements=batch_path,
            archive=archive.path,
            quarantine=f"{tmp_path}/quarantine",
        )
        assert report["rejected"] > 0
    expected = run_duckdb_sql(awkward, archive_sql.UPSERT_MEASUREMENTS)
    assert_same_rows(archive["measurements"].read(), expected)


def test_recalibration_is_idempotent(spark, awkward, tmp_path):
    archive = copy_archive(spark, awkward, str(tmp_path))
    assert archiving.recalibrate_archive(spark, archive=archive.path)["changed"] > 0
    folders = archive["measurements"].folders()
    assert archiving.recalibrate_archive(spark, archive=archive.path) == {"changed": 0}
    assert sorted(archive["measurements"].folders()) == sorted(folders)


def test_rebuild_without_fresh_start_preserves_existing_rows(spark, awkward, tmp_path):
    archive = copy_archive(spark, awkward, f"{tmp_path}/archive")
    before_df = archive.read_all()
    report = archiving.rebuild_archive(
        spark,
        measurements=table_path(awkward, "measurements"),
        updates=table_path(awkward, "attribute_updates"),
        alerts=table_path(awkward, "alert_messages"),
        archive=archive.path,
        quarantine=f"{tmp_path}/quarantine",
    )
    assert all(report.values())
    assert collect_rows(before_df.exceptAll(archive.read_all())) == []
    assert archive.read_all().count() > before_df.count()


def test_materialize_with_cleanup_deletes_only_its_own_intermediate_files(spark):
    existing_df = materialize(spark.range(3))
    intermediate_dfs = []

    def build():
        intermediate_dfs.append(materialize(existing_df))
        return intermediate_dfs[0]

    assert materialize_with_cleanup(build).count() == existing_df.count() == 3
    assert not any(
        Path(urlsplit(file).path).exists() for file in intermediate_dfs[0].inputFiles()
    )
