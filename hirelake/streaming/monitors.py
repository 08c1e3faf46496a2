"""Streaming monitors for pipeline health: quarantine rate, run status and check results."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hirelake.functions.dates import (
    MICROS_PER_SECOND,
    micros_between,
    utc_date,
    truncate_to_utc_hour,
)
from hirelake.functions.ratios import percent
from hirelake.functions.status import RUNNING, count_by_status
from hirelake.plans import validation
from hirelake.plans.checks import quarantine_status
from hirelake.plans.run_log import FINISH, START, event_order
from hirelake.settings import Thresholds
from hirelake.sources.warehouse import Warehouse
from hirelake.streaming import sinks


def monitor_quarantine_rate(
    warehouse: Warehouse,
    files: DataFrame,
    thresholds: Thresholds = Thresholds(),
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the percentage of rejected records per landing hour into ``live.quarantine_rate``."""
    failed_count = F.count_if(validation.is_rejected())
    record_count = F.count("position")
    by_hour = validation.validate_records(files).groupBy(
        truncate_to_utc_hour("landed_at").alias("window_start")
    )
    rates = by_hour.agg(
        F.count_if(F.zeroifnull("position") <= 1).alias("files"),
        F.count_if(validation.is_unreadable()).alias("unreadable_files"),
        record_count.alias("records"),
        failed_count.alias("failed_records"),
        F.zeroifnull(percent(failed_count, record_count)).alias("failed_pct"),
        quarantine_status(failed_count, record_count, thresholds).alias("status"),
    )
    return sinks.upsert_stream(rates, warehouse, "live.quarantine_rate", every)


def monitor_runs(
    warehouse: Warehouse, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert each run's earliest start and latest finish seen so far into ``live.run_tracking``."""
    is_start = F.col("event_type") == START
    is_finish = F.col("event_type") == FINISH
    finish_event = F.struct(
        F.col("event_at").alias("completed_at"), "records_loaded", "status"
    )
    outcome = F.when(F.col("starts") == 0, "NO_START").otherwise(
        F.coalesce("status", F.lit(RUNNING))
    )
    runs = (
        events.filter(is_start | is_finish)
        .select(
            "event_id", "run_id", "event_type", "event_at", "records_loaded", "status"
        )
        .transform(_deduplicate_within_tasks)
        .dropDuplicates(["event_id"])
        .groupBy("run_id")
        .agg(
            F.count_if(is_start).alias("starts"),
            F.count_if(is_finish).alias("finishes"),
            F.min(F.when(is_start, F.col("event_at"))).alias("started_at"),
            F.max_by(finish_event, event_order(FINISH)).alias("finish"),
        )
        .select("*", "finish.*")
        .withColumn(
            "duration_seconds",
            micros_between("started_at", "completed_at") / MICROS_PER_SECOND,
        )
        .withColumn("outcome", outcome)
    )
    return sinks.upsert_stream(runs, warehouse, "live.run_tracking", every)


def _deduplicate_within_tasks(events: DataFrame) -> DataFrame:
    """Deduplicate by ``event_id`` within each Arrow batch, without streaming state.

    Streaming deduplication runs only after the shuffle, where a heavily repeated event causes skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                pc.index_in(pc.unique(batch["event_id"]), batch["event_id"])
            )

    return events.mapInArrow(deduplicate_batches, events.schema)


def check_board(
    warehouse: Warehouse, checks: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Keep ``live.check_board`` at each check's tally and last result per day."""
    result = F.struct(
        F.col("status").alias("latest_status"),
        F.col("observed_value").alias("latest_value"),
    )
    daily_summary = (
        checks.groupBy("check_name", utc_date("executed_at").alias("check_day"))
        .agg(
            F.count("*").alias("total"),
            *count_by_status(),
            F.max_by(result, F.struct("executed_at", "check_id")).alias("latest"),
        )
        .select(
            "*", "latest.*", percent(F.col("passed"), F.col("total")).alias("pass_pct")
        )
    )
    return sinks.upsert_stream(daily_summary, warehouse, "live.check_board", every)
