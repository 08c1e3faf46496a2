"""Audit job: run data quality checks, log the results and alerts, and report pass or fail."""

import hashlib
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timezone
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions.dates import timestamp_literal
from hirelake.functions.literals import literal_dataframe
from hirelake.functions.status import FAIL, WARN
from hirelake.jobs.model import MARTS
from hirelake.jobs.together import run_concurrently
from hirelake.operators.ids import assign_new_ids
from hirelake.plans import check_log, checks
from hirelake.plans.run_log import newest_first
from hirelake.settings import Thresholds
from hirelake.sources.scratch import checkpointed
from hirelake.sources.warehouse import MissingTableError, Table, Warehouse

log = logging.getLogger(__name__)

COUNTED_TABLES = (checks.RUNS, checks.STAGING, *(f"marts.{name}" for name in MARTS))
UNREADABLE_ROW_COUNT = -1
CONSOLE = "CONSOLE"

_READ_ERRORS = (MissingTableError, PySparkException, Py4JJavaError)


class Audit(NamedTuple):
    run_id: str | None
    results: DataFrame
    table_counts: dict[str, int]
    exit_code: int


def audit(
    warehouse: Warehouse,
    run_id: str | None = None,
    as_of: datetime | None = None,
    fail_on_warning: bool = False,
    thresholds: Thresholds = Thresholds(),
    channels: Sequence[str] = (),
) -> Audit:
    """Audit the warehouse for ``run_id`` (default: the latest run) at ``as_of`` (default: now).

    Bad data never raises an exception: ``exit_code`` is 1 if a check fails, or warns when
    ``fail_on_warning`` is set. A check fails if a required table is missing or unreadable. Logging
    is idempotent: repeated audits with identical results are logged only once.
    """
    warehouse.create_missing()
    as_of = as_of or datetime.now(timezone.utc)
    tables = {name: warehouse.table(name) for name in COUNTED_TABLES}

    def count_and_check(
        read: Callable[[Table], DataFrame],
    ) -> tuple[dict[str, int], DataFrame]:
        counts = count_table_rows(warehouse.spark, lambda name: read(tables[name]))
        unreadable = [name for name in tables if counts[name] == UNREADABLE_ROW_COUNT]
        dfs = {
            name: t.empty() if name in unreadable else t.read()
            for name, t in tables.items()
        }
        return counts, checks.fail_checks_for_missing_tables(
            _run_checks(dfs, run_id, as_of, thresholds), unreadable
        )

    try:
        counts, results = count_and_check(Table.read)
    except _READ_ERRORS:
        # Row counts read only file footers; detecting corrupt data requires a slower full scan.
        counts, results = count_and_check(_read_and_verify)
    result_rows = results.collect()

    label = hashlib.sha256(repr(result_rows).encode()).hexdigest()[:16]
    if label not in warehouse.checks.labels():
        max_id = warehouse.checks.read().agg(F.zeroifnull(F.max("check_id"))).scalar()
        results_with_ids = results.withColumn("check_id", max_id + F.col("check_order"))
        warehouse.checks.append(results_with_ids, label)
    if label not in warehouse.alerts.labels():
        digest = check_log.build_audit_digests(results, line_order="check_order")
        log_alerts(warehouse, check_log.build_digest_alerts(digest), channels, label)

    failure_statuses = (FAIL, WARN) if fail_on_warning else (FAIL,)
    failed_checks = [
        row.check_name for row in result_rows if row.status in failure_statuses
    ]
    log.info("Table counts: %s", counts)
    if failed_checks:
        log.warning(
            "The audit of run %s failed: %s",
            result_rows[0].run_id,
            ", ".join(failed_checks),
        )
    return Audit(
        result_rows[0].run_id, results, counts, exit_code=int(bool(failed_checks))
    )


def _run_checks(
    tables: Mapping[str, DataFrame],
    run_id: str | None,
    as_of: datetime,
    thresholds: Thresholds,
) -> DataFrame:
    runs = tables[checks.RUNS]
    if run_id is None and (
        latest_run := runs.orderBy(*newest_first()).select("run_id").first()
    ):
        run_id = latest_run.run_id
    marts = {name: tables[f"marts.{name}"] for name in MARTS}
    return checkpointed(
        checks.run_check_suite(
            tables[checks.STAGING], runs, marts, run_id, as_of, thresholds
        )
        .withColumns(
            {
                "run_id": F.lit(run_id).cast("string"),
                "executed_at": timestamp_literal(as_of),
            }
        )
        .orderBy("check_order")
        .limit(len(checks.CHECKS))
    )


def _read_and_verify(table: Table) -> DataFrame:
    df = table.read()
    df.write.format("noop").mode("append").save()
    return df


def count_table_rows(
    spark: SparkSession, read: Callable[[str], DataFrame]
) -> dict[str, int]:
    """Return the row count of each table in `COUNTED_TABLES`, or -1 if missing or unreadable."""

    def count_rows(name: str) -> int:
        try:
            return read(name).count()
        except _READ_ERRORS as error:
            log.warning("%s can't be read: %s", name, str(error).partition("\n")[0])
            return UNREADABLE_ROW_COUNT

    return run_concurrently(spark, COUNTED_TABLES, count_rows)


def row_counts_to_dataframe(
    spark: SparkSession, counts: Mapping[str, int]
) -> DataFrame:
    rows = [{"table_name": name, "row_count": count} for name, count in counts.items()]
    return literal_dataframe(spark, rows, "table_name:string, row_count:bigint")


def log_alerts(
    warehouse: Warehouse,
    alerts: DataFrame,
    channels: Sequence[str] = (),
    label: str = "",
) -> None:
    """Append new alerts of any type to the log, once for the console and once per extra channel.

    ``alerts`` must have run_id, alert_type, severity, message and sent_at columns. This function
    sends nothing; downstream consumers of the log handle delivery.
    """
    existing_alerts = warehouse.alerts.read()
    channel = F.explode(F.array_distinct(F.lit([CONSOLE, *channels])))
    key_columns = ["sent_at", "channel", "run_id", "alert_type", "message"]
    channel_alerts = alerts.withColumn("channel", channel).withColumn(
        "identity", F.struct(key_columns)
    )
    existing_keys = existing_alerts.select(
        F.struct(key_columns).alias("identity")
    ).distinct()
    new_alerts = channel_alerts.join(existing_keys, "identity", "left_anti")
    warehouse.alerts.append(
        assign_new_ids(new_alerts, existing_alerts, "alert_id", key_columns), label
    )


def alert_on_logged_audits(
    warehouse: Warehouse, channels: Sequence[str] = ()
) -> DataFrame:
    """Log an alert for each audit in the check log and return the audit digests."""
    warehouse.create_missing()
    digests = checkpointed(check_log.build_audit_digests(warehouse.checks.read()))
    log_alerts(warehouse, check_log.build_digest_alerts(digests), channels)
    return digests
