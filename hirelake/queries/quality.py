"""Queries that run data quality checks on the warehouse."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.jobs import audit, model
from hirelake.plans import checks, declared_tests, marts
from hirelake.plans.checks import VERDICT_COLUMNS
from hirelake.queries import AS_OF
from hirelake.queries.inputs import read_source, read_staging, read_taxonomy
from hirelake.settings import Thresholds
from hirelake.sources.tables import read_table
from hirelake.sources.warehouse import Warehouse


def quality_audit(
    spark: SparkSession,
    data_dir: str,
    run_id: str | None = None,
    as_of: datetime = AS_OF,
    fail_on_warning: bool = False,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Audit the warehouse's data quality after a run, by default the latest.

    Runs the eleven checks and logs their results and an alert. Returns one row per check, each
    with the audit's ``exit_code``. Marts are checked as stored, unless one is missing, in which
    case all are rebuilt first.
    """
    warehouse = Warehouse.at(spark, warehouse_dir, data_dir)
    if not model.is_built(warehouse):
        model.build_star_schema(warehouse, read_taxonomy(spark, data_dir))
    audit_report = audit.audit(warehouse, run_id, as_of, fail_on_warning)
    return audit_report.results.select(
        "check_name",
        "check_order",
        "run_id",
        "check_category",
        *VERDICT_COLUMNS,
        "details"
    ).withColumn("exit_code", F.lit(audit_report.exit_code))


def warehouse_table_counts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count the rows in staging, the run log and each mart.

    Without ``warehouse_dir``, the marts are computed from staging. Returns one row per table; an
    unreadable table gets a count of -1 instead of failing the query.
    """
    mart_builders = {
        "marts.dim_date": marts.dim_date,
        "marts.dim_company": marts.dim_company,
        "marts.dim_location": marts.dim_location,
        "marts.dim_skill": marts.staged_skills,
        "marts.fct_postings": marts.fct_postings,
        "marts.fct_posting_skills": marts.fct_posting_skills,
    }

    def read_or_build_table(table_name: str) -> DataFrame:
        if table_name in mart_builders and not warehouse_dir:
            return mart_builders[table_name](read_staging(spark, data_dir))
        return read_source(spark, data_dir, table_name, warehouse_dir)

    return audit.row_counts_to_dataframe(
        spark, audit.count_table_rows(spark, read_or_build_table)
    )


def check_freshness(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Check the freshness of staging and the postings fact table.

    Returns one row per table, with the hours between its last load and ``as_of``.
    """
    staging = read_staging(spark, data_dir)
    # Staging serves as both inputs: the most recently loaded row is the latest version of its
    # posting, so it is also in the fact table.
    results = checks.freshness(staging, staging, as_of, thresholds)
    enriched_results = checks.with_check_metadata(results)
    return enriched_results.select(
        "check_name", "table_name", "last_loaded_at", *VERDICT_COLUMNS
    )


def check_quarantine_rate(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Check each run's quarantine rate against the thresholds.

    Returns one row per run, with the percentage of its records that were quarantined.
    """
    results = checks.quarantine_rate(
        read_table(spark, data_dir, "ingest_runs"), thresholds
    )
    return results.select("run_id", "evaluated", *VERDICT_COLUMNS)


def check_volume_anomaly(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Check for runs whose load volume fell far below the rolling baseline.

    Returns one row per run, with the mean volume of the successful runs immediately preceding it
    and the minimum threshold derived from that mean.
    """
    results = checks.check_volume_anomalies(
        read_table(spark, data_dir, "ingest_runs"), thresholds
    )
    return results.select("run_id", "baseline_runs", "baseline_mean", *VERDICT_COLUMNS)


def check_completeness(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Check that the fields required by reports are populated.

    Returns one row each for skills, title and company in staging, and for the date in the postings
    fact table.
    """
    staging = read_staging(spark, data_dir)
    results = checks.completeness(staging, marts.fct_postings(staging), thresholds)
    return results.select("check_name", "total_rows", "bad_rows", *VERDICT_COLUMNS)


def declared_test_violations(
    spark: SparkSession,
    data_dir: str,
    tests: Sequence[declared_tests.ColumnTest] = declared_tests.LOG_TESTS,
) -> DataFrame:
    """List the values that violate column tests, so they can be corrected.

    Returns one row per test and failing value. Defaults to the tests for the queue and log tables.
    """
    tables = {
        name: read_table(spark, data_dir, name)
        for name in declared_tests.get_required_tables(tests)
    }
    return declared_tests.find_violations(tables, tests)
