"""Ingest run log: upserts from run events, health metrics, reconciliation and freshness."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.dates import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    timestamp_literal,
    micros_between,
    utc_date,
)
from hirelake.functions.names import UNKNOWN
from hirelake.functions.ratios import rounded_percent, rounded_ratio
from hirelake.functions.status import RUNNING, SUCCESS, count_by_status
from hirelake.operators import ordered
from hirelake.operators.ranking import top_n
from hirelake.settings import Thresholds
from hirelake.sources.schemas import RECORD_COUNTS

START, FINISH = "START", "FINISH"
SEARCH_COLUMNS = ("query_term", "country_code", "page_number")
OUTCOME_COLUMNS = (*RECORD_COUNTS, "status", "error_message")


def newest_first() -> list[Column]:
    return [F.desc("started_at"), F.desc("run_id")]


def event_order(event_type: str) -> Column:
    """Return a ``min_by``/``max_by`` ordering key that ignores events of other types."""
    return F.when(F.col("event_type") == event_type, F.struct("event_at", "event_id"))


def build_run_upserts(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Build the run log rows to upsert from start and finish events.

    The earliest start event creates a run that is not yet logged. The latest finish event completes
    it, even if it predates the start. A finish event with no run is deferred to a later pass.
    """
    start_fields = F.struct(F.col("event_at").alias("started_at"), *SEARCH_COLUMNS)
    finish_fields = F.struct(F.col("event_at").alias("completed_at"), *OUTCOME_COLUMNS)
    events_by_run = events.groupBy("run_id").agg(
        F.min_by(start_fields, event_order(START)).alias("opening"),
        F.max_by(finish_fields, event_order(FINISH)).alias("closing"),
    )
    existing_runs = runs.select(
        "run_id", F.struct("started_at", *SEARCH_COLUMNS).alias("logged")
    )
    needs_upsert = F.col("logged").isNull() | F.col("closing").isNotNull()
    return (
        events_by_run.join(existing_runs, "run_id", "left")
        .withColumn("opening", F.coalesce("logged", "opening"))
        .filter(F.col("opening").isNotNull() & needs_upsert)
        .select("run_id", "opening.*", "closing.*")
        .fillna({"status": RUNNING})
    )


def run_health(runs: DataFrame, checks: DataFrame) -> DataFrame:
    """Add each run's duration, quarantine rate and check counts across all its audits."""
    check_counts = checks.groupBy("run_id").agg(
        F.count("*").alias("total_checks_run"), *count_by_status("checks_")
    )
    failed = F.col("records_failed").cast("bigint")
    evaluated = F.col("records_passed") + failed
    duration_micros = micros_between("started_at", "completed_at")
    return (
        runs.withColumns(
            {
                "duration_seconds": rounded_ratio(
                    duration_micros, F.lit(MICROS_PER_SECOND), 2
                ),
                "quarantine_failure_rate_pct": F.when(
                    evaluated > 0, rounded_percent(failed, evaluated)
                ).otherwise(0.0),
            }
        )
        .join(check_counts, "run_id", "left")
        .fillna(0, check_counts.columns[1:])
    )


def recent_runs(runs: DataFrame, checks: DataFrame, limit: int) -> DataFrame:
    """Return `run_health` for the latest runs, with their ``rank`` and ``run_date``."""
    latest_runs = top_n(runs, newest_first(), limit)
    latest_run_checks = checks.join(latest_runs.select("run_id"), "run_id", "left_semi")
    return run_health(latest_runs, latest_run_checks).withColumn(
        "run_date", utc_date("started_at")
    )


def reconcile_loads(runs: DataFrame, staging: DataFrame) -> DataFrame:
    """Reconcile each run's counts with staging and each other, reporting the first discrepancy."""
    staged_counts = staging.groupBy(F.col("pull_batch_id").alias("run_id")).count()
    fetched, passed, failed, duplicates, loaded = (
        F.col(c).cast("bigint") for c in RECORD_COUNTS
    )
    status = F.col("status")
    staged_rows = F.zeroifnull("count")
    finding = (
        F.when(status.isNull(), "unlogged")
        .when((status != SUCCESS) & (staged_rows > 0), "leftover_rows")
        .when(status != SUCCESS, "not_loaded")
        .when(
            (fetched + passed + failed + duplicates + loaded).isNull(), "missing_counts"
        )
        .when(loaded != staged_rows, "load_mismatch")
        .when(
            (fetched != passed + failed) | (passed != duplicates + loaded), "unbalanced"
        )
        .otherwise("ok")
    )
    return runs.join(staged_counts, "run_id", "full").select(
        "run_id",
        status,
        "records_loaded",
        staged_rows.alias("staged_rows"),
        finding.alias("finding"),
    )


def freshness_breaches(
    runs: DataFrame, as_of: datetime, thresholds: Thresholds
) -> DataFrame:
    """Return the count and duration of freshness breaches per search term and country."""
    feed_keys = ["query_term", "country_code"]
    completed_at = F.col("completed_at")
    successful_loads = runs.filter(
        (F.col("status") == SUCCESS)
        & (F.col("records_loaded") > 0)
        & (completed_at <= timestamp_literal(as_of))
    )
    with_next_load = ordered.with_window_aggregates(
        successful_loads.select(*feed_keys, completed_at, "run_id").fillna(
            UNKNOWN, feed_keys
        ),
        feed_keys,
        ["completed_at", "run_id"],
        next_load=ordered.next_non_null(completed_at),
    )
    gap = micros_between(
        completed_at, F.coalesce("next_load", timestamp_literal(as_of))
    )
    warn_threshold = round(thresholds.freshness_hours * MICROS_PER_HOUR)
    fail_threshold = round(thresholds.freshness_warn_hours * MICROS_PER_HOUR)
    return with_next_load.groupBy(*feed_keys).agg(
        F.count("*").alias("loads"),
        F.count_if((gap > warn_threshold) & (gap <= fail_threshold)).alias("warn_gaps"),
        F.count_if(gap > fail_threshold).alias("fail_gaps"),
        (F.max(gap) / MICROS_PER_HOUR).alias("longest_gap_hours"),
        (F.sum(F.greatest(gap - warn_threshold, F.lit(0))) / MICROS_PER_HOUR).alias(
            "stale_hours"
        ),
    )
