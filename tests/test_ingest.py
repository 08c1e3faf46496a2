import pytest

from hirelake.jobs import daily, load, model
from hirelake.jobs.ingest import Pull, ingest, read_staged_landing_rows
from hirelake.sources.schemas import RECORD_COUNTS
from hirelake.sources.tables import read_table
from hirelake.sources.warehouse import Warehouse
from tests.support import (
    REFERENCE_TIME,
    TAXONOMY,
    SimulatedCrash,
    assert_same_rows,
    create_table_df,
    make_landed_file,
    record,
    run,
    get_file_mtimes,
    make_staged_row,
    stopping_before_write,
    values,
    write_tables,
)

LANDED_FILES = [
    make_landed_file(
        1, "a", [record("new-1"), record("advert-1"), record(None), record("new-1")]
    ),
    make_landed_file(2, "broken", [record("new-2", title="From the failed batch")]),
    make_landed_file(3, "broken", "<html>Busy</html>"),
    make_landed_file(
        4, "b", [record("new-1"), record("new-2", description="<b>Tableau</b>")]
    ),
]
EXPECTED_RUN_OUTCOMES = [
    ("a", "SUCCESS", 4, 3, 1, 2, 1),
    ("b", "SUCCESS", 2, 2, 0, 1, 1),
    ("broken", "FAILED", 0, 0, 0, 0, 0),
]


@pytest.fixture
def warehouse(spark, tmp_path):
    stale_run = run("a", 0, records_loaded=99)
    data_dir = write_tables(
        tmp_path / "data", raw_postings=[make_staged_row(1)], ingest_runs=[stale_run]
    )
    return Warehouse.at(spark, tmp_path / "warehouse", data_dir)


@pytest.fixture
def files(spark):
    return create_table_df(spark, "landed_files", LANDED_FILES)


def outcomes(runs_df):
    return values(runs_df, "run_id", "status", *RECORD_COUNTS)


def assert_ingested(warehouse):
    staging_df = warehouse.staging.read()
    assert outcomes(warehouse.runs.read()) == EXPECTED_RUN_OUTCOMES
    assert values(
        staging_df, "source_id", "pull_batch_id", "extracted_skills", "loaded_at"
    )[1:] == [
        ("new-1", "a", ["python", "sql"], LANDED_FILES[0]["landed_at"]),
        ("new-2", "b", ["tableau"], LANDED_FILES[3]["landed_at"]),
    ]
    assert len(set(values(staging_df, "id"))) == 3
    quarantine_df = warehouse.table("staging.quarantine").read()
    assert values(quarantine_df, "file_id", "position") == [(1, 3), (3, None)]


def test_backlog_ingestion_is_idempotent(warehouse, files, taxonomy):
    errors = values(ingest(warehouse, files, taxonomy), "error_message")
    assert errors == [None, None, "Unreadable file: 2026-12-01_data-engineer"]
    assert_ingested(warehouse)
    mtimes_before = get_file_mtimes(warehouse.root)
    assert outcomes(ingest(warehouse, files, taxonomy)) == EXPECTED_RUN_OUTCOMES
    assert get_file_mtimes(warehouse.root) == mtimes_before


def test_ingest_recovers_from_crash_before_each_write(warehouse, files, taxonomy):
    # Postings are already staged on the last attempt, so its fifth write records the processed files.
    for attempt, writes_done in enumerate([0, 1, 2, 3, 4, 4]):
        with stopping_before_write(writes_done), pytest.raises(SimulatedCrash):
            ingest(warehouse, files, taxonomy)
        if 1 <= attempt <= 4:
            assert set(values(warehouse.runs.read(), "status")) == {"RUNNING"}
    ingest(warehouse, files, taxonomy)
    assert_ingested(warehouse)


def test_single_batch_can_be_ingested_before_backlog(warehouse, files, taxonomy):
    assert (
        outcomes(ingest(warehouse, files, taxonomy, batch_id="a"))
        == EXPECTED_RUN_OUTCOMES[:1]
    )
    ingest(warehouse, files, taxonomy)
    assert_ingested(warehouse)


def test_late_arriving_file_triggers_batch_reprocessing(spark, warehouse, taxonomy):
    initial_files = [
        make_landed_file(1, "a", [record("x")]),
        make_landed_file(2, "b", [record("y")]),
    ]
    late_files = [
        make_landed_file(3, "a", [record("x"), record("z")]),
        make_landed_file(4, "b", ""),
    ]
    ingest(warehouse, create_table_df(spark, "landed_files", initial_files), taxonomy)
    runs_df = ingest(
        warehouse,
        create_table_df(spark, "landed_files", initial_files + late_files),
        taxonomy,
    )
    assert outcomes(runs_df) == [
        ("a", "SUCCESS", 3, 3, 0, 1, 2),
        ("b", "FAILED", 0, 0, 0, 0, 0),
    ]
    assert values(read_staged_landing_rows(warehouse), "source_id") == ["x", "z"]


OVERLAPPING_FILES = {
    1: make_landed_file(1, "a", [record("x", title="From a"), record("only-a")]),
    2: make_landed_file(
        2, "b", [record("x", title="From b"), record("y", title="From b")]
    ),
    3: make_landed_file(
        3, "c", [record("y", title="From c"), record("x", title="From c")]
    ),
    4: make_landed_file(4, "a", "{"),
    5: make_landed_file(
        5, "c", [record("z", title="From c")], file_name="2026-12-02_etl.json"
    ),
}


@pytest.mark.parametrize(
    "calls",
    [
        [[1, 2, 3, 4, 5]],
        [[1, 2, 3], [1, 2, 3, 4, 5]],
        [[3], [1, 2], [5], [4]],
        [[3, 4, 5], [1, 2]],
    ],
    ids=[
        "at once",
        "late unreadable file",
        "later batch first",
        "unreadable file first",
    ],
)
def test_ingest_result_is_independent_of_file_grouping_and_order(
    spark, warehouse, taxonomy, calls
):
    for file_ids in calls:
        files_df = create_table_df(
            spark, "landed_files", [OVERLAPPING_FILES[file_id] for file_id in file_ids]
        )
        ingest(warehouse, files_df, taxonomy, pull=Pull("gb", 2))
    assert_overlapping_files_ingested(warehouse)
    assert set(values(warehouse.runs.read(), *Pull._fields)) == {("gb", 2)}


def test_crash_during_batch_rollback_loses_no_postings(spark, warehouse, taxonomy):
    files_df = create_table_df(spark, "landed_files", list(OVERLAPPING_FILES.values()))
    ingest(warehouse, files_df.filter("file_id <> 4"), taxonomy)
    for _ in ("before the withdrawal", "after it"):
        with stopping_before_write(4), pytest.raises(SimulatedCrash):
            ingest(warehouse, files_df, taxonomy)
        assert "x" in values(read_staged_landing_rows(warehouse), "source_id")
    ingest(warehouse, files_df, taxonomy)
    assert_overlapping_files_ingested(warehouse)


def assert_overlapping_files_ingested(warehouse):
    runs_df = warehouse.runs.read()
    assert values(
        read_staged_landing_rows(warehouse), "source_id", "pull_batch_id", "title"
    ) == [
        ("x", "b", "From b"),
        ("y", "b", "From b"),
        ("z", "c", "From c"),
    ]
    assert outcomes(runs_df) == [
        ("a", "FAILED", 0, 0, 0, 0, 0),
        ("b", "SUCCESS", 2, 2, 0, 0, 2),
        ("c", "SUCCESS", 3, 3, 0, 2, 1),
    ]
    assert values(runs_df, "started_at", "completed_at", "query_term")[-1] == (
        OVERLAPPING_FILES[3]["landed_at"],
        OVERLAPPING_FILES[5]["landed_at"],
        "data engineer, etl",
    )


def test_error_marks_in_progress_runs_failed_until_retried(
    spark, warehouse, files, taxonomy
):
    invalid_taxonomy_df = create_table_df(
        spark, "skill_taxonomy", [{**TAXONOMY[0], "pattern": "(unclosed"}]
    )
    with pytest.raises(Exception, match="unclosed"):
        ingest(warehouse, files, invalid_taxonomy_df)
    assert set(values(warehouse.runs.read(), "status", "records_loaded")) == {
        ("FAILED", 0)
    }
    assert read_staged_landing_rows(warehouse).isEmpty()
    ingest(warehouse, files, taxonomy)
    assert_ingested(warehouse)


def test_daily_job_skips_completed_writes_on_retry(warehouse, files, taxonomy):
    # Crash partway through the dimensions, before the audit, and between the audit's two writes.
    for writes_done in (8, 4, 1):
        with stopping_before_write(writes_done), pytest.raises(SimulatedCrash):
            daily.refresh(warehouse, files, taxonomy)
    outcome = daily.refresh(warehouse, files, taxonomy)

    assert_ingested(warehouse)
    assert {len(warehouse.table(f"marts.{name}").labels()) for name in model.MARTS} == {
        1
    }
    logged_checks = values(warehouse.checks.read(), "run_id", "executed_at")
    assert logged_checks == [("b", LANDED_FILES[3]["landed_at"])] * 11
    assert values(warehouse.alerts.read(), "run_id", "severity") == [("b", "WARN")]
    assert (outcome.tests.failed, outcome.exit_code) == (0, 0)


def test_daily_incremental_merge_matches_full_rebuild(warehouse, files, taxonomy):
    model.build_star_schema(warehouse, taxonomy)
    assert (
        daily.refresh(warehouse, files, taxonomy, merge_since=REFERENCE_TIME).exit_code
        == 0
    )
    merged_marts = model.read_marts(warehouse)
    assert any("-merge" in file for file in merged_marts["fct_postings"].inputFiles())
    model.build_star_schema(warehouse, taxonomy)
    for name, rebuilt_df in model.read_marts(warehouse).items():
        assert_same_rows(merged_marts[name], rebuilt_df)


def test_failed_schema_test_skips_audit(spark, warehouse, files):
    invalid_taxonomy_df = create_table_df(
        spark, "skill_taxonomy", [{**TAXONOMY[0], "category": "reptile"}]
    )
    outcome = daily.refresh(warehouse, files, invalid_taxonomy_df)
    assert (outcome.tests.failed, outcome.audit, outcome.exit_code) == (1, None, 1)
    assert warehouse.checks.read().isEmpty()


def test_load_queue_is_idempotent_and_preserves_existing_rows(spark, odd_dir):
    warehouse = Warehouse.at(spark, None, odd_dir)
    queue_df = read_table(spark, odd_dir, "load_queue")
    existing_df = warehouse.staging.read()
    first_load = load.load_queue(warehouse, queue_df)
    assert load.load_queue(warehouse, queue_df).inserted == 0
    staging_df = warehouse.staging.read()
    ids = values(staging_df, "id")
    assert len(ids) == len(set(ids)) == existing_df.count() + first_load.inserted
    assert_same_rows(staging_df.join(first_load.rows, "id", "left_anti"), existing_df)


def test_apply_run_events_is_idempotent(spark, odd_dir):
    warehouse = Warehouse.at(spark, None, odd_dir)
    events_df = read_table(spark, odd_dir, "run_events")
    first_result_df = load.apply_run_events(warehouse, events_df)
    assert_same_rows(load.apply_run_events(warehouse, events_df), first_result_df)
