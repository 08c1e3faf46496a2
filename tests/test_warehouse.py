import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hirelake.sources import scratch
from hirelake.sources.warehouse import MissingTableError, Warehouse
from tests.support import (
    create_table_df,
    get_query_plan,
    run,
    settings,
    get_file_mtimes,
    values,
    write_tables,
)


def runs(spark, **statuses):
    rows = [run(run_id, 1, status=status) for run_id, status in statuses.items()]
    return create_table_df(spark, "ingest_runs", rows)


def get_run_statuses(df) -> list[tuple]:
    return values(df, "run_id", "status")


def test_read_raises_until_table_is_created(warehouse):
    with pytest.raises(MissingTableError):
        warehouse.runs.read()
    warehouse.create_missing()
    assert warehouse.runs.read().count() == 0
    assert warehouse.alerts.read().columns[0] == "alert_id"


def test_changes_apply_in_write_order(spark, warehouse):
    table = warehouse.runs
    table.append(runs(spark, a="1", b="1", c="1"))
    table.upsert(runs(spark, a="2", d="2"))
    snapshot_df = table.read()
    table.delete(runs(spark, b="", d=""))
    table.append(runs(spark, b="3"))
    assert get_run_statuses(table.read()) == [("a", "2"), ("b", "3"), ("c", "1")]
    table.replace(runs(spark, e="4"))
    assert get_run_statuses(table.read()) == [("e", "4")]
    assert get_run_statuses(snapshot_df) == [
        ("a", "2"),
        ("b", "1"),
        ("c", "1"),
        ("d", "2"),
    ]


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.runs
    table.replace(runs(spark, a="old"))
    status = F.when(F.col("run_id") == "b", F.raise_error("disk full")).otherwise("new")
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            runs(spark, a="", b="").repartition(2).withColumn("status", status)
        )
    assert get_run_statuses(table.read()) == [("a", "old")]
    table.upsert(runs(spark, b="new"))
    assert get_run_statuses(table.read()) == [("a", "old"), ("b", "new")]


def test_compaction_preserves_rows_and_retains_obsolete_folders(spark, warehouse):
    for status in "123":
        warehouse.runs.upsert(runs(spark, a=status))
    warehouse.runs.compact()
    obsolete = [
        Path(folder.removeprefix("file:"))
        for folder in warehouse.runs.obsolete_folders()
    ]
    assert get_run_statuses(warehouse.runs.read()) == [("a", "3")]
    assert [folder.name[7:] for folder in obsolete] == [
        "create",
        "merge",
        "merge",
        "merge",
    ]
    assert all(folder.exists() for folder in obsolete)


def get_active_data_folders(table) -> set[str]:
    return {file.rsplit("/", 1)[0] for file in table.read().inputFiles()}


@pytest.mark.usefixtures("like_a_cluster")
def test_bundled_appends_are_read_from_few_folders_without_join(spark, warehouse):
    for i in range(66):
        warehouse.runs.append(runs(spark, **{f"{i:02}": "1"}))
        warehouse.runs.bundle_changes()
    assert len(get_active_data_folders(warehouse.runs)) == 3
    assert "Join" not in get_query_plan(warehouse.runs.read())
    assert get_run_statuses(warehouse.runs.read()) == [
        (f"{i:02}", "1") for i in range(66)
    ]


def test_bundling_preserves_change_order_and_table_state(spark, warehouse):
    table = warehouse.runs
    expected = dict.fromkeys("abcdefgh", "start")
    rng = random.Random(4)
    table.replace(runs(spark, **expected))
    for i in range(18):
        key = rng.choice("abcdef")
        change_df = runs(spark, **{key: str(i)})
        if key in expected and i % 3 == 0:
            table.delete(change_df)
            del expected[key]
        else:
            (table.upsert if key in expected else table.append)(change_df)
            expected[key] = str(i)
        table.bundle_changes()
        if i in (7, 15, 17):
            assert get_run_statuses(table.read()) == sorted(expected.items())
    assert len(get_active_data_folders(table)) == 5


def test_bundling_keeps_active_folder_count_below_eight(spark, warehouse):
    for i in range(16):
        warehouse.runs.append(runs(spark, **{f"{i:02}": "1"}))
        warehouse.runs.bundle_changes()
        assert len(get_active_data_folders(warehouse.runs)) < 8
    assert get_run_statuses(warehouse.runs.read()) == [
        (f"{i:02}", "1") for i in range(16)
    ]


def test_read_rejects_bundle_that_omits_earlier_changes(spark, warehouse):
    warehouse.runs.append(runs(spark, a="1"))
    warehouse.runs.append(runs(spark, b="1"))
    runs(spark, b="1").write.parquet(f"{warehouse.runs.path}/000004-appends-3")
    with pytest.raises(RuntimeError, match="compact"):
        warehouse.runs.read()


def test_discard_only_deletes_scratch_data(spark, tmp_path):
    scratch_df = scratch.written(spark.range(3))
    folder = Path(scratch_df.inputFiles()[0].removeprefix("file://")).parent
    scratch_df.write.parquet(str(tmp_path / "kept"))
    assert folder.exists()
    scratch.discard(scratch_df)
    assert not folder.exists()
    with pytest.raises(KeyError):
        scratch.discard(spark.read.parquet(str(tmp_path / "kept")))


def test_writes_commit_when_success_markers_are_disabled(spark, warehouse):
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    try:
        warehouse.runs.append(runs(spark, a="1"))
    finally:
        spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert get_run_statuses(warehouse.runs.read()) == [("a", "1")]


def test_warehouse_initializes_from_source_tables_without_modifying_them(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path / "data [1] é", ingest_runs=[run("a", 1), run("b", 1)]
    )
    original_mtimes = get_file_mtimes(data_dir)
    Warehouse.at(spark, tmp_path / "ware {house}", data_dir).runs.upsert(
        runs(spark, a="FAILED")
    )
    reopened = Warehouse(spark, tmp_path / "ware {house}")
    assert get_run_statuses(reopened.runs.read()) == [("a", "FAILED"), ("b", "SUCCESS")]
    assert get_file_mtimes(data_dir) == original_mtimes


def test_intermediate_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in scratch.written(spark.range(3)).inputFiles()
    )
    assert Warehouse.at(spark, None).root.startswith(checkpoint_dir)


def test_cluster_requires_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    overrides = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        "spark.checkpoint.dir": "",
    }
    with settings(spark, overrides), pytest.raises(
        RuntimeError, match="spark.checkpoint.dir"
    ):
        scratch.get_checkpoint_dir(spark)
