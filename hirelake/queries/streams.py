"""Queries that read a table as a stream, process all available data and return the stored result.

Rerunning a query with the same ``warehouse_dir`` resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from hirelake.functions.names import LOCATION_COLUMNS
from hirelake.jobs.ingest import read_staged_landing_rows
from hirelake.queries.inputs import read_taxonomy, stream_landed
from hirelake.sources.tables import stream_table
from hirelake.sources.warehouse import Warehouse
from hirelake.streaming import ingest, monitors, postings


def stream_ingest_landing(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest landed files as a stream and return the rows they added to staging."""
    warehouse = Warehouse.at(spark, warehouse_dir, data_dir)
    files = stream_landed(spark, data_dir)
    taxonomy = read_taxonomy(spark, data_dir)
    ingest.ingest_landing(warehouse, files, taxonomy).awaitTermination()
    return read_staged_landing_rows(warehouse).select(
        "source_id",
        "pull_batch_id",
        "file_id",
        "position",
        "title",
        "company",
        *LOCATION_COLUMNS,
        "posted_date",
        "salary_min",
        "salary_max",
        "extracted_skills",
        "loaded_at",
    )


def stream_quarantine_rate(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the hourly quarantine rate of landed files."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    files = stream_landed(spark, data_dir)
    monitors.monitor_quarantine_rate(warehouse, files).awaitTermination()
    return warehouse.table("live.quarantine_rate").read()


def stream_current_postings(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the latest version of each posting processed by the stream."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    staging_stream = stream_table(spark, data_dir, "raw_postings")
    postings.current_postings(warehouse, staging_stream).awaitTermination()
    return warehouse.table("live.current_postings").read()


def stream_weekly_demand(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate weekly demand and salary by skill, excluding superseded posting versions."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    staging_stream = stream_table(spark, data_dir, "raw_postings")
    taxonomy = read_taxonomy(spark, data_dir)
    postings.weekly_demand(warehouse, staging_stream, taxonomy).awaitTermination()
    return (
        warehouse.table("live.weekly_demand").read().drop("paid_postings", "pay_total")
    )


def stream_run_tracking(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Match each run's start and finish events, including runs where either event is missing."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    events = stream_table(spark, data_dir, "run_events")
    monitors.monitor_runs(warehouse, events).awaitTermination()
    return warehouse.table("live.run_tracking").read()


def stream_check_board(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Summarize the daily status of each quality check."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    checks = stream_table(spark, data_dir, "quality_checks")
    monitors.check_board(warehouse, checks).awaitTermination()
    return warehouse.table("live.check_board").read()
