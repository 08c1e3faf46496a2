"""Tests for compaction after repeated loads and run log updates."""

from pathlib import Path

from pyspark.sql import DataFrame

from hirelake.jobs.load import apply_run_events, load_queue
from tests.support import REFERENCE_TIME, create_table_df, values


def count_input_folders(df: DataFrame) -> int:
    return len({Path(file_uri).parent for file_uri in df.inputFiles()})


def test_staging_is_compacted_after_eight_small_loads(spark, warehouse):
    entry = {
        "pull_batch_id": "first",
        "title": "Data Engineer",
        "queued_at": REFERENCE_TIME,
    }
    for n in range(8):
        queue_df = create_table_df(
            spark, "load_queue", [{**entry, "entry_id": n, "source_id": str(n)}]
        )
        assert load_queue(warehouse, queue_df).inserted == 1
    staging_df = warehouse.staging.read()
    assert (
        values(staging_df, "source_id") == list("01234567")
        and count_input_folders(staging_df) == 1
    )


def test_run_log_is_compacted_after_eight_updates(spark, warehouse):
    for n, (event_type, status) in enumerate(
        [("START", "RUNNING"), ("FINISH", "SUCCESS")] * 4
    ):
        event = {
            "event_id": n,
            "run_id": str(n // 2),
            "event_type": event_type,
            "status": status,
        }
        events_df = create_table_df(
            spark, "run_events", [{**event, "event_at": REFERENCE_TIME}]
        )
        runs_df = apply_run_events(warehouse, events_df)
    assert values(runs_df, "run_id", "status") == [
        (run_id, "SUCCESS") for run_id in "0123"
    ]
    assert count_input_folders(runs_df) == 1
