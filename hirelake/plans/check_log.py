"""Reports on the quality check log and the alert log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.dates import MICROS_PER_HOUR, MICROS_PER_SECOND, micros_between
from hirelake.functions.ratios import rounded_percent
from hirelake.functions.status import FAIL, PASS, WARN, count_by_status
from hirelake.operators import ordered
from hirelake.operators.ranking import top_n

NO_RUN = "N/A"


def _get_latest_results(checks: DataFrame, limit: int) -> DataFrame:
    latest = top_n(checks, [F.desc("executed_at"), F.desc("check_id")], limit)
    return latest.select("check_id", "rank", *checks.drop("check_id").columns)


def _is_warn_or_fail() -> Column:
    return F.col("status").isin(WARN, FAIL)


def recent_anomalies(checks: DataFrame, limit: int) -> DataFrame:
    """Return the latest results with a WARN or FAIL status."""
    return _get_latest_results(checks.filter(_is_warn_or_fail()), limit)


def latest_checks(checks: DataFrame, limit: int) -> DataFrame:
    """Return the latest results with their status counts; an unknown status counts as failed."""

    def count_matching(condition: Column) -> Column:
        return F.count_if(condition).over(Window.partitionBy()).cast("int")

    status = F.col("status")
    pass_count = F.col("pass_count")
    total = pass_count + F.col("warn_count") + F.col("fail_count")
    return (
        _get_latest_results(checks.drop("run_id", "column_name"), limit)
        .withColumns(
            {
                "pass_count": count_matching(status == PASS),
                "warn_count": count_matching(status == WARN),
                "fail_count": count_matching(~status.isin(PASS, WARN)),
            }
        )
        .withColumn("pass_pct", rounded_percent(pass_count, total, 0).cast("int"))
    )


def build_audit_digests(checks: DataFrame, line_order: str = "check_id") -> DataFrame:
    """Return one row per audit (run and execution time) with its severity, exit codes and text."""
    line = F.format_string(
        "• [%s] %s: %s", "status", "check_name", F.coalesce("details", F.lit(""))
    )
    audits = (
        checks.fillna({"run_id": NO_RUN})
        .groupBy("run_id", "executed_at")
        .agg(
            F.count("*").alias("total"),
            *count_by_status(),
            F.sort_array(
                F.collect_list(F.struct(line_order, line.alias("text")))
            ).alias("lines"),
        )
    )

    def map_worst_status(on_fail, on_warn, on_pass) -> Column:
        cases = F.when(F.col("failed") > 0, on_fail).when(F.col("warned") > 0, on_warn)
        return cases.otherwise(on_pass)

    summary_template = "Results: %d/%d Passed | %d Warnings | %d Failures"
    return audits.withColumns(
        {
            "alert_type": map_worst_status(
                "QUALITY_FAILURE", "QUALITY_WARNING", "QUALITY_PASSED"
            ),
            "severity": map_worst_status("CRITICAL", "WARN", "INFO"),
            "exit_code": map_worst_status(1, 0, 0),
            "strict_exit_code": map_worst_status(1, 1, 0),
            "summary": F.format_string(
                summary_template, "passed", "total", "warned", "failed"
            ),
            "breakdown": F.array_join("lines.text", "\n"),
        }
    ).drop("lines")


def build_digest_alerts(digests: DataFrame) -> DataFrame:
    """Build one alert per digest from `build_audit_digests`."""
    heading = F.concat(F.lit("Quality digest of run "), "run_id")
    return digests.select(
        F.nullif("run_id", F.lit(NO_RUN)).alias("run_id"),
        "alert_type",
        "severity",
        F.concat_ws("\n", heading, "summary", "breakdown").alias("message"),
        F.col("executed_at").alias("sent_at"),
    )


def find_incidents(checks: DataFrame) -> DataFrame:
    """Group each check's consecutive warnings and failures into incidents with recovery times.

    Rows belong to the same incident if they share the same next healthy result.
    """
    sort_key = F.struct("executed_at", "check_id")
    with_recovery = ordered.with_window_aggregates(
        checks.select("check_name", "executed_at", "check_id", "status"),
        ["check_name"],
        ["executed_at", "check_id"],
        recovery=ordered.next_non_null(F.when(~_is_warn_or_fail(), sort_key)),
    )
    incidents = (
        with_recovery.filter(_is_warn_or_fail())
        .groupBy("check_name", "recovery")
        .agg(
            F.min(sort_key).alias("opening"),
            F.count("*").alias("checks"),
            F.when(F.bool_or(F.col("status") == FAIL), FAIL)
            .otherwise(WARN)
            .alias("worst_status"),
        )
    )
    opened_at = F.col("opening.executed_at")
    recovered_at = F.col("recovery.executed_at")
    return incidents.select(
        F.col("opening.check_id").alias("first_check_id"),
        "check_name",
        opened_at.alias("opened_at"),
        "checks",
        "worst_status",
        recovered_at.alias("recovered_at"),
        (micros_between(opened_at, recovered_at) / MICROS_PER_HOUR).alias(
            "hours_to_recover"
        ),
    )


def alert_delays(checks: DataFrame, alerts: DataFrame) -> DataFrame:
    """Match each failed audit to its run's first alert at or after it, with no maximum delay.

    Audits and alerts are unioned into one timeline per run, because a join would pair every
    audit of a run with each of its alerts.
    """
    failed_audits = (
        checks.filter(F.col("status") == FAIL)
        .groupBy("run_id", F.col("executed_at").alias("at"))
        .agg(F.count("*").alias("failed_checks"))
    )
    sent_alerts = alerts.select(
        "run_id", F.col("sent_at").alias("at"), "alert_id", "channel"
    )
    timeline = failed_audits.unionByName(sent_alerts, allowMissingColumns=True).dropna(
        subset="run_id"
    )
    is_alert = F.col("alert_id").isNotNull()
    # Audits have a null alert_id, so they sort before alerts with the same timestamp.
    with_next_alert = ordered.with_window_aggregates(
        timeline,
        ["run_id"],
        ["at", "alert_id"],
        answer=ordered.next_non_null(
            F.when(is_alert, F.struct("alert_id", "channel", "at"))
        ),
    )
    return with_next_alert.filter(~is_alert).select(
        "run_id",
        F.col("at").alias("executed_at"),
        "failed_checks",
        "answer.alert_id",
        "answer.channel",
        (micros_between("at", "answer.at") / MICROS_PER_SECOND).alias("delay_seconds"),
    )
