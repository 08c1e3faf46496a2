"""Test that streams converge to the batch result regardless of batching, ordering or restarts."""

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hirelake.queries.catalog import QUERIES
from hirelake.sources.tables import stream_table
from hirelake.sources.warehouse import Warehouse
from hirelake.streaming import ingest, monitors
from tests import brute_force
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    hours_ago,
    make_landed_file,
    get_query_plan,
    read_rows,
    record,
    run_reference_query,
    stopping_before_write,
    values,
)

# Maps each stream name to its source table and number of writes per micro-batch.
STREAMS = {
    "stream_ingest_landing": ("landed_files", 2),
    "stream_quarantine_rate": ("landed_files", 1),
    "stream_current_postings": ("raw_postings", 1),
    "stream_weekly_demand": ("raw_postings", 2),
    "stream_run_tracking": ("run_events", 1),
    "stream_check_board": ("quality_checks", 1),
}


def simulate_incremental_arrivals(odd_dir, data_dir, source):
    """Set up a data directory and add a random third of the source rows on each iteration.

    Each new file's modification time is a month earlier than the previous file's.
    """
    for static_table in {"raw_postings", "skill_taxonomy"} - {source}:
        (data_dir / f"{static_table}.parquet").symlink_to(
            f"{odd_dir}/{static_table}.parquet"
        )
    rows = read_rows(odd_dir, source)
    random.Random(8).shuffle(rows)
    (data_dir / f"{source}.parquet").mkdir()
    for part in range(3):
        # Write and then rename atomically so a running stream never reads a partial file.
        pq.write_table(create_arrow_table(source, rows[part::3]), data_dir / "incoming")
        mtime = hours_ago(part * 30 * 24).timestamp()
        os.utime(data_dir / "incoming", (mtime, mtime))
        yield (data_dir / "incoming").rename(
            data_dir / f"{source}.parquet" / f"{part}.parquet"
        )


@pytest.mark.parametrize("name", STREAMS)
def test_stream_handles_late_data_and_mid_batch_failure(spark, odd_dir, tmp_path, name):
    source, writes_per_batch = STREAMS[name]
    warehouse = Warehouse(spark, tmp_path / "warehouse")

    def run_stream():
        return QUERIES[name](spark, str(tmp_path), warehouse.root)

    for step, _ in enumerate(simulate_incremental_arrivals(odd_dir, tmp_path, source)):
        if step == 1:
            with stopping_before_write(writes_per_batch - 1, OSError), pytest.raises(
                StreamingQueryException
            ):
                run_stream()
            if name == "stream_weekly_demand":
                warehouse.table("live.weekly_demand").compact()
        else:
            run_stream()

    assert_same_rows(run_stream(), brute_force.expected_rows(name, odd_dir))
    if name == "stream_ingest_landing":
        assert_quarantined_once(warehouse, odd_dir)


def assert_quarantined_once(warehouse, odd_dir):
    entries = values(
        warehouse.table("staging.quarantine").read(), "file_id", "position"
    )
    rejected = [
        (r.file_id, r.position)
        for r in brute_force.records(odd_dir)
        if r.failure_reasons
    ]
    unreadable = [
        (f.file_id, None) for f in brute_force.files(odd_dir) if f.shape == "unreadable"
    ]
    assert sorted(entries, key=str) == sorted(rejected + unreadable, key=str)


@pytest.mark.usefixtures("like_a_cluster")
def test_insert_only_batches_are_compacted_and_read_without_join(
    spark, tmp_path, taxonomy
):
    (tmp_path / "landed_files.parquet").mkdir()
    for file_id in range(9):
        arrow_table = create_arrow_table(
            "landed_files", [make_landed_file(file_id, "a", [record(file_id)])]
        )
        pq.write_table(
            arrow_table, tmp_path / "landed_files.parquet" / f"{file_id}.parquet"
        )
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    files_df = stream_table(spark, tmp_path, "landed_files", files_per_batch=1)
    ingest.ingest_landing(warehouse, files_df, taxonomy).awaitTermination()
    staging_df = warehouse.staging.read()
    assert len(set(values(staging_df, "id"))) == 9
    assert len({file.rsplit("/", 1)[0] for file in staging_df.inputFiles()}) == 2
    assert "Join" not in get_query_plan(staging_df)


def test_run_tracking_uses_one_deduplication_state_store(spark, odd_dir, warehouse):
    stream = monitors.monitor_runs(
        warehouse, stream_table(spark, odd_dir, "run_events")
    )
    stream.awaitTermination()
    operator_names = [
        operator.operatorName for operator in stream.lastProgress.stateOperators
    ]
    assert operator_names.count("dedupe") == 1


def test_running_stream_picks_up_new_files(spark, odd_dir, tmp_path, warehouse):
    arrivals = simulate_incremental_arrivals(odd_dir, tmp_path, "quality_checks")
    next(arrivals)
    checks_df = stream_table(spark, tmp_path, "quality_checks", files_per_batch=1)
    stream = monitors.check_board(warehouse, checks_df, every="100 milliseconds")
    try:
        for _ in arrivals:
            stream.processAllAvailable()
    finally:
        stream.stop()
    result_df = warehouse.table("live.check_board").read()
    assert_same_rows(result_df, run_reference_query("stream_check_board", odd_dir))
