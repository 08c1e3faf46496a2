"""The eleven data quality checks.

Each returns rows with ``check_name``, ``status``, ``observed_value``, ``threshold_value`` and
``details``. The status is always based on the exact value, before rounding.
"""

from collections.abc import Collection, Mapping
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.dates import MICROS_PER_HOUR, timestamp_literal, micros_between
from hirelake.functions.literals import collection_literal
from hirelake.functions.ratios import (
    decimal_literal,
    rounded_percent,
    rounded_ratio,
    within_percent,
)
from hirelake.functions.status import FAIL, SUCCESS, WARN, status_from_conditions
from hirelake.operators import ordered
from hirelake.operators.salting import salted_lookup_join
from hirelake.settings import Thresholds
from hirelake.sources.scratch import checkpointed

STAGING = "staging.raw_postings"
RUNS = "staging.ingest_runs"
FACT = "marts.fct_postings"
BRIDGE = "marts.fct_posting_skills"


class CheckMetadata(NamedTuple):
    check_category: str
    table_name: str
    column_name: str


# Metadata for each check, in audit report order.
CHECKS = {
    "freshness_staging_raw_postings": CheckMetadata("FRESHNESS", STAGING, "loaded_at"),
    "freshness_marts_fct_postings": CheckMetadata("FRESHNESS", FACT, "loaded_at"),
    "quarantine_rejection_rate": CheckMetadata(
        "QUARANTINE_RATE", RUNS, "records_failed"
    ),
    "volume_anomaly_detection": CheckMetadata("VOLUME_ANOMALY", RUNS, "records_loaded"),
    "zero_skills_extraction_rate": CheckMetadata(
        "COMPLETENESS", STAGING, "extracted_skills"
    ),
    "completeness_staging_title": CheckMetadata("COMPLETENESS", STAGING, "title"),
    "completeness_staging_company": CheckMetadata("COMPLETENESS", STAGING, "company"),
    "completeness_marts_date_id": CheckMetadata("COMPLETENESS", FACT, "date_id"),
    "integrity_bridge_orphan_postings": CheckMetadata(
        "INTEGRITY", BRIDGE, "posting_sk"
    ),
    "integrity_bridge_orphan_skills": CheckMetadata("INTEGRITY", BRIDGE, "skill_sk"),
    "integrity_fct_postings_dim_company": CheckMetadata(
        "INTEGRITY", FACT, "company_sk"
    ),
}
# The parent table of each referential integrity check.
_PARENT_TABLES = {
    "integrity_bridge_orphan_postings": FACT,
    "integrity_bridge_orphan_skills": "marts.dim_skill",
    "integrity_fct_postings_dim_company": "marts.dim_company",
}
VERDICT_COLUMNS = ("status", "observed_value", "threshold_value")
_RESULT_COLUMNS = ("check_name", *VERDICT_COLUMNS, "details")


def _build_result_columns(
    name: str,
    status: Column,
    observed: Column,
    threshold: Column | float,
    details: Column,
) -> list[Column]:
    values = (
        F.lit(name),
        status,
        observed.cast("double"),
        F.lit(threshold).cast("double"),
        details,
    )
    return [value.alias(column) for column, value in zip(_RESULT_COLUMNS, values)]


def with_check_metadata(results: DataFrame) -> DataFrame:
    """Add each check's ``check_order`` and `CheckMetadata` fields."""
    metadata_by_check = {
        name: {"check_order": order, **metadata._asdict()}
        for order, (name, metadata) in enumerate(CHECKS.items(), start=1)
    }
    fields = (
        "check_order:int, check_category:string, table_name:string, column_name:string"
    )
    metadata = collection_literal(metadata_by_check, f"map<string,struct<{fields}>>")[
        F.col("check_name")
    ]
    return (
        results.withColumn("subject", metadata).select("*", "subject.*").drop("subject")
    )


def freshness(
    staging: DataFrame, fact: DataFrame, as_of: datetime, thresholds: Thresholds
) -> DataFrame:
    """Check the freshness of the staging and fact tables; an empty table fails."""
    age_micros = micros_between("last_loaded_at", timestamp_literal(as_of))
    age_hours = rounded_ratio(age_micros, F.lit(MICROS_PER_HOUR), 2)
    status = status_from_conditions(
        age_micros <= round(thresholds.freshness_hours * MICROS_PER_HOUR),
        age_micros <= round(thresholds.freshness_warn_hours * MICROS_PER_HOUR),
    )
    details = F.when(age_micros.isNull(), "The table has no readable rows.").otherwise(
        F.format_string("The last load is %.2f hours old.", age_hours)
    )

    def check_table(name: str, table: DataFrame) -> DataFrame:
        last_load = table.agg(F.max("loaded_at").alias("last_loaded_at"))
        return last_load.select(
            "*",
            *_build_result_columns(
                name, status, age_hours, thresholds.freshness_hours, details
            ),
        )

    staging_result = check_table("freshness_staging_raw_postings", staging)
    return staging_result.unionByName(check_table("freshness_marts_fct_postings", fact))


def quarantine_status(
    failed: Column, evaluated: Column, thresholds: Thresholds
) -> Column:
    return status_from_conditions(
        within_percent(failed, evaluated, thresholds.quarantine_pct),
        within_percent(failed, evaluated, thresholds.quarantine_warn_pct),
    )


def quarantine_rate(runs: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Check the percentage of each run's ``evaluated`` records that were quarantined."""
    failed = F.zeroifnull("records_failed").cast("bigint")
    evaluated = F.zeroifnull("records_passed") + failed
    result_columns = _build_result_columns(
        "quarantine_rejection_rate",
        quarantine_status(failed, evaluated, thresholds),
        F.zeroifnull(rounded_percent(failed, evaluated)),
        thresholds.quarantine_pct,
        F.format_string("%d of %d records went to quarantine.", failed, evaluated),
    )
    return runs.select("run_id", evaluated.alias("evaluated"), *result_columns)


def check_volume_anomalies(runs: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Compare each run's loaded volume with a rolling baseline of preceding successful runs.

    Runs are ordered by start time with running totals over the successful ones. Each baseline is
    the difference between two running totals, so no single task has to process the whole log.
    """
    # A successful run appears twice: as a row to check, and as a history row that sorts after
    # all checked rows with the same start time.
    is_history = F.col("is_history")
    loaded = F.col("records_loaded")
    history_flags = F.array_distinct(F.array(F.lit(False), F.col("status") == SUCCESS))
    timeline = checkpointed(
        ordered.with_window_aggregates(
            runs.select(
                "run_id",
                "started_at",
                loaded,
                F.explode(history_flags).alias("is_history"),
            ),
            [],
            ["started_at", "is_history", "run_id"],
            successes=ordered.sum_preceding(is_history.cast("int")),
            counted=ordered.sum_preceding(
                (is_history & loaded.isNotNull()).cast("int")
            ),
            total=ordered.sum_preceding(F.when(is_history, loaded)),
        )
    )
    expired_totals = timeline.filter(is_history).select(
        F.col("successes").alias("expired"), F.struct("counted", "total").alias("old")
    )
    expired_count = F.greatest(
        F.col("successes") - thresholds.volume_history_runs, F.lit(0)
    )
    runs_to_check = timeline.filter(~is_history).withColumn("expired", expired_count)
    baselines = salted_lookup_join(
        runs_to_check, expired_totals, ["expired"], ["run_id"]
    ).withColumns(
        {
            "baseline_runs": F.col("counted") - F.zeroifnull("old.counted"),
            "baseline_total": F.col("total") - F.zeroifnull("old.total"),
        }
    )
    return _grade_volume(baselines, thresholds)


def check_run_volume(
    run: DataFrame, runs: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Apply the same check as `check_volume_anomalies` to the single ``run`` being audited."""
    started_at = run.agg(F.max("started_at")).scalar()
    baseline = (
        runs.filter((F.col("status") == SUCCESS) & (F.col("started_at") < started_at))
        .orderBy(F.desc("started_at"), F.desc("run_id"))
        .limit(thresholds.volume_history_runs)
        .agg(
            F.struct(
                F.count("records_loaded").alias("baseline_runs"),
                F.zeroifnull(F.sum("records_loaded")).alias("baseline_total"),
            )
        )
    )
    with_baseline = run.withColumn("baseline", baseline.scalar()).select(
        "*", "baseline.*"
    )
    return _grade_volume(with_baseline, thresholds)


def _grade_volume(runs: DataFrame, thresholds: Thresholds) -> DataFrame:
    loaded = F.zeroifnull("records_loaded").cast("bigint")
    baseline_runs = F.col("baseline_runs")
    # The floor is a percentage of the baseline mean; its denominator is 100 * baseline_runs.
    floor_numerator = F.col("baseline_total") * decimal_literal(
        thresholds.volume_floor_pct
    )
    floor = F.greatest(
        rounded_ratio(floor_numerator, 100 * baseline_runs, 1),
        F.lit(thresholds.min_batch_volume),
    )
    meets_floor = (loaded >= thresholds.min_batch_volume) & (
        loaded * 100 * baseline_runs >= floor_numerator
    )
    message = F.when(meets_floor, "Volume is normal").otherwise("Volume has dropped")
    result_columns = _build_result_columns(
        "volume_anomaly_detection",
        status_from_conditions(meets_floor, (loaded > 0) | (baseline_runs == 0)),
        loaded,
        floor,
        F.format_string("%s: %d rows against a floor of %.1f.", message, loaded, floor),
    )
    baseline_mean = F.try_divide("baseline_total", baseline_runs)
    return runs.select(
        "run_id",
        baseline_runs.cast("int"),
        baseline_mean.alias("baseline_mean"),
        *result_columns,
    )


def is_untagged() -> Column:
    return F.zeroifnull(F.array_size("extracted_skills")) == 0


def completeness(
    staging: DataFrame, fact: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Check the rates of missing skills, titles, companies and dates in one pass per table."""
    total = F.count("*")

    def is_blank(column: str) -> Column:
        return F.coalesce(F.trim(column), F.lit("")) == ""

    def check_missing_rate(
        name: str,
        is_missing: Column,
        pass_pct: float,
        warn_pct: float,
        require_rows=False,
    ):
        missing_count = F.count_if(is_missing)
        passes = within_percent(missing_count, total, pass_pct) & (
            total >= int(require_rows)
        )
        result_columns = _build_result_columns(
            name,
            status_from_conditions(
                passes, within_percent(missing_count, total, warn_pct)
            ),
            F.zeroifnull(rounded_percent(missing_count, total)),
            pass_pct,
            F.format_string(
                f"%d of %d rows have no {CHECKS[name].column_name}.",
                missing_count,
                total,
            ),
        )
        return F.struct(
            total.alias("total_rows"), missing_count.alias("bad_rows"), *result_columns
        )

    staging_checks = F.array(
        check_missing_rate(
            "zero_skills_extraction_rate",
            is_untagged(),
            thresholds.zero_skills_pct,
            100,
            True,
        ),
        check_missing_rate("completeness_staging_title", is_blank("title"), 0, 0),
        check_missing_rate(
            "completeness_staging_company",
            is_blank("company"),
            thresholds.blank_company_pct,
            thresholds.blank_company_warn_pct,
        ),
    )
    fact_checks = F.array(
        check_missing_rate(
            "completeness_marts_date_id", F.col("date_id").isNull(), 0, 0
        )
    )
    results = staging.agg(staging_checks.alias("results")).union(fact.agg(fact_checks))
    return results.select(F.inline("results"))


def check_referential_integrity(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Check the fact and bridge tables for orphaned rows, including null foreign keys."""

    def check_orphans(name: str, child: DataFrame, parent: DataFrame) -> DataFrame:
        key = CHECKS[name].column_name
        # Pre-aggregate by key so that a very frequent company or skill cannot skew the join.
        key_counts = child.groupBy(key).count()
        parent_keys = parent.select(key).distinct().withColumn("is_known", F.lit(True))
        orphan_count = F.zeroifnull(
            F.sum(F.when(F.col("is_known").isNull(), F.col("count")))
        )
        details = F.format_string(
            f"%d rows have a {key} that leads nowhere.", orphan_count
        )
        return key_counts.join(parent_keys, key, "left").agg(
            F.zeroifnull(F.sum("count")).alias("rows_checked"),
            *_build_result_columns(
                name,
                status_from_conditions(orphan_count == 0),
                orphan_count,
                0,
                details,
            ),
        )

    fact = marts["fct_postings"]
    bridge = marts["fct_posting_skills"]
    return (
        check_orphans("integrity_bridge_orphan_postings", bridge, fact)
        .union(
            check_orphans("integrity_bridge_orphan_skills", bridge, marts["dim_skill"])
        )
        .union(
            check_orphans(
                "integrity_fct_postings_dim_company", fact, marts["dim_company"]
            )
        )
    )


def run_check_suite(
    staging: DataFrame,
    runs: DataFrame,
    marts: Mapping[str, DataFrame],
    run_id: str | None,
    as_of: datetime,
    thresholds: Thresholds,
) -> DataFrame:
    """Return the results of all eleven checks. Run-level checks warn if the run is not logged."""
    run = runs.filter(F.col("run_id") == run_id)
    results = [
        freshness(staging, marts["fct_postings"], as_of, thresholds),
        _warn_if_missing(
            quarantine_rate(run, thresholds),
            "quarantine_rejection_rate",
            thresholds.quarantine_pct,
        ),
        _warn_if_missing(
            check_run_volume(run, runs, thresholds),
            "volume_anomaly_detection",
            thresholds.min_batch_volume,
        ),
        completeness(staging, marts["fct_postings"], thresholds),
        check_referential_integrity(marts),
    ]
    return with_check_metadata(
        reduce(DataFrame.union, [result.select(*_RESULT_COLUMNS) for result in results])
    )


def fail_checks_for_missing_tables(
    results: DataFrame, missing_tables: Collection[str]
) -> DataFrame:
    """Fail each check that depends on an unreadable table and set its observed value to null."""
    errors_by_check = {
        name: f"{table} can't be read."
        for name, metadata in CHECKS.items()
        for table in (_PARENT_TABLES.get(name), metadata.table_name)
        if table in missing_tables
    }
    error = collection_literal(errors_by_check, "map<string,string>")[
        F.col("check_name")
    ]
    return results.withColumns(
        {
            "status": F.when(error.isNull(), F.col("status")).otherwise(FAIL),
            "observed_value": F.when(error.isNull(), F.col("observed_value")),
            "details": F.coalesce(error, "details"),
        }
    )


def _warn_if_missing(result: DataFrame, name: str, threshold: float) -> DataFrame:
    return result.agg(
        *_build_result_columns(
            name,
            F.coalesce(F.max("status"), F.lit(WARN)),
            F.max("observed_value"),
            F.coalesce(F.max("threshold_value"), F.lit(threshold)),
            F.coalesce(F.max("details"), F.lit("The run log has no such run.")),
        )
    )
