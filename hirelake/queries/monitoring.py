"""Monitoring queries over the run, quality check and alert logs."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hirelake.jobs import audit
from hirelake.plans import check_log, run_log
from hirelake.queries import AS_OF
from hirelake.queries.inputs import read_source, read_staging
from hirelake.settings import Thresholds
from hirelake.sources.schemas import RECORD_COUNTS
from hirelake.sources.warehouse import Warehouse

_RUNS = "staging.ingest_runs"
_CHECKS = "monitoring.quality_checks"
_CHECK_COUNT_COLUMNS = ("checks_passed", "checks_warned", "checks_failed")


def run_health(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Summarize the health metrics of each run.

    Returns one row per run, with its duration, record counts, quarantine rate and check results
    across all its audits.
    """
    runs = read_source(spark, data_dir, _RUNS, warehouse_dir)
    checks = read_source(spark, data_dir, _CHECKS, warehouse_dir)
    return run_log.run_health(runs, checks).select(
        "run_id",
        "started_at",
        "completed_at",
        "duration_seconds",
        "status",
        *RECORD_COUNTS,
        "quarantine_failure_rate_pct",
        "total_checks_run",
        *_CHECK_COUNT_COLUMNS,
    )


def recent_run_history(
    spark: SparkSession, data_dir: str, limit: int = 5, warehouse_dir: str | None = None
) -> DataFrame:
    """Summarize recent ingestion runs.

    Returns the latest ``limit`` runs by start time, with metrics as in `run_health`.
    """
    runs = read_source(spark, data_dir, _RUNS, warehouse_dir)
    checks = read_source(spark, data_dir, _CHECKS, warehouse_dir)
    return run_log.recent_runs(runs, checks, limit).select(
        "run_id",
        "rank",
        "run_date",
        "duration_seconds",
        "records_fetched",
        "records_loaded",
        "records_duped",
        "quarantine_failure_rate_pct",
        *_CHECK_COUNT_COLUMNS,
        "status",
    )


def run_load_reconciliation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reconcile the run log against the rows in staging.

    Returns one row per run in the log or in staging, with the first discrepancy found, or 'ok'.
    """
    staging = read_staging(spark, data_dir, warehouse_dir)
    runs = read_source(spark, data_dir, _RUNS, warehouse_dir)
    return run_log.reconcile_loads(runs, staging)


def freshness_breaches(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    thresholds: Thresholds = Thresholds(),
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Find per-feed freshness SLA breaches, which the warehouse-wide freshness check can miss.

    Returns one row per search term and country, with the gaps between loads that exceeded the SLA.
    """
    runs = read_source(spark, data_dir, _RUNS, warehouse_dir)
    return run_log.freshness_breaches(runs, as_of, thresholds)


def recent_anomalies(
    spark: SparkSession,
    data_dir: str,
    limit: int = 10,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """List recent data quality anomalies.

    Returns the latest ``limit`` check results with a warning or failure status.
    """
    checks = read_source(spark, data_dir, _CHECKS, warehouse_dir)
    return check_log.recent_anomalies(checks, limit)


def latest_checks_panel(
    spark: SparkSession,
    data_dir: str,
    limit: int = 11,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """List the latest check results for the dashboard. The default ``limit`` covers one audit.

    Returns one row per result, each with the status counts and pass rate of the returned results.
    """
    checks = read_source(spark, data_dir, _CHECKS, warehouse_dir)
    return check_log.latest_checks(checks, limit)


def check_incidents(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Group each check's consecutive warnings and failures into incidents to track their duration.

    Returns one row per incident, with its worst status and its recovery time, if any.
    """
    checks = read_source(spark, data_dir, _CHECKS, warehouse_dir)
    return check_log.find_incidents(checks)


def failed_audit_alert_delay(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Measure alert latency for failed audits, to find missing or late alerts.

    Returns one row per audit with a failed check, with its run's next alert and the alert delay.
    """
    alerts = read_source(spark, data_dir, "monitoring.run_alerts", warehouse_dir)
    checks = read_source(spark, data_dir, _CHECKS, warehouse_dir)
    return check_log.alert_delays(checks, alerts)


def audit_digest_alerts(
    spark: SparkSession,
    data_dir: str,
    channels: Sequence[str] = (),
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Backfill missing alerts for the audits in the check log.

    Logs one alert per audit for the console and each of the ``channels``, skipping existing alerts.
    Returns one row per audit, with its status counts, severity and message.
    """
    return audit.alert_on_logged_audits(
        Warehouse.at(spark, warehouse_dir, data_dir), channels
    )
