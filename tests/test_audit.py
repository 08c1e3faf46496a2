from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hirelake.jobs import audit, model
from hirelake.plans import checks
from hirelake.queries import quality
from hirelake.settings import Thresholds
from hirelake.sources.warehouse import Warehouse
from tests.support import (
    REFERENCE_TIME,
    SimulatedCrash,
    assert_same_rows,
    create_table_df,
    hours_ago,
    read_rows,
    run,
    run_reference_query,
    make_staged_row,
    stopping_before_write,
    values,
    write_tables,
)

THRESHOLDS = Thresholds()


@pytest.fixture
def warehouse(spark, tmp_path, taxonomy):
    """Build a valid warehouse whose latest run has an anomalously low load volume."""
    runs = [run("usual", 30, records_loaded=50), run("small", 2, records_loaded=3)]
    data_dir = write_tables(
        tmp_path / "data", raw_postings=[make_staged_row(1)], ingest_runs=runs
    )
    warehouse = Warehouse.at(spark, tmp_path / "warehouse", data_dir)
    model.build_star_schema(warehouse, taxonomy)
    return warehouse


def get_non_passing_checks(results_df):
    return values(
        results_df.filter("status <> 'PASS'"), "check_name", "status", "observed_value"
    )


@pytest.mark.parametrize(
    ("age", "status"),
    [(-1, "PASS"), (24, "PASS"), (24.001, "WARN"), (36, "WARN"), (36.001, "FAIL")],
)
def test_freshness_status_uses_unrounded_age(spark, age, status):
    postings_df = create_table_df(
        spark, "raw_postings", [make_staged_row(1, loaded_at=hours_ago(age))]
    )
    results_df = checks.freshness(
        postings_df, postings_df.limit(0), REFERENCE_TIME, THRESHOLDS
    )
    assert values(results_df, "observed_value", "status") == [
        (None, "FAIL"),
        (round(age), status),
    ]


def test_quarantine_rate_warns_above_15_and_fails_above_30_percent(spark):
    cases = {0: "PASS", 15_000: "PASS", 15_001: "WARN", 30_000: "WARN", 30_001: "FAIL"}
    runs = [
        run(f"{n:05}", 1, records_passed=100_000 - n, records_failed=n) for n in cases
    ]
    results_df = checks.quarantine_rate(
        create_table_df(spark, "ingest_runs", runs), THRESHOLDS
    )
    assert [status for _, status in values(results_df, "run_id", "status")] == [
        *cases.values()
    ]


def test_volume_baseline_uses_previous_ten_successful_runs(spark):
    history = [run(f"old-{n}", 10 + n, records_loaded=50) for n in range(10)]
    history += [
        run("too-old", 99, records_loaded=5000),
        run("lost", 5, status="FAILED"),
    ]
    new_runs = [run(f"new-{n:02}", 1, records_loaded=n) for n in (0, 19, 20)]
    results_df = checks.check_volume_anomalies(
        create_table_df(spark, "ingest_runs", history + new_runs), THRESHOLDS
    )
    assert values(
        results_df.filter("run_id LIKE 'new%'"), "run_id", "threshold_value", "status"
    ) == [
        ("new-00", 20.0, "FAIL"),
        ("new-19", 20.0, "WARN"),
        ("new-20", 20.0, "PASS"),
    ]


@pytest.mark.parametrize(("blank", "status"), [(3, "PASS"), (6, "WARN"), (7, "FAIL")])
def test_blank_companies_warn_above_15_and_fail_above_30_percent(spark, blank, status):
    rows = [
        make_staged_row(n, company=" " if n < blank else "Unknown") for n in range(20)
    ]
    postings_df = create_table_df(spark, "raw_postings", rows)
    statuses = dict(
        values(
            checks.completeness(postings_df, postings_df, THRESHOLDS),
            "check_name",
            "status",
        )
    )
    assert statuses.pop("completeness_staging_company") == status
    assert set(statuses.values()) == {"PASS"}


def test_audit_logs_results_and_one_alert_per_channel(warehouse):
    outcome = audit.audit(warehouse, as_of=REFERENCE_TIME, channels=["SLACK"])
    strict_outcome = audit.audit(
        warehouse, as_of=REFERENCE_TIME, channels=["SLACK"], fail_on_warning=True
    )

    assert (outcome.run_id, outcome.exit_code, strict_outcome.exit_code) == (
        "small",
        0,
        1,
    )
    assert get_non_passing_checks(outcome.results) == [
        ("volume_anomaly_detection", "WARN", 3.0)
    ]
    assert sorted(outcome.table_counts.values()) == [1] * 7 + [2]
    logged_checks = values(
        warehouse.checks.read(), "check_id", "check_name", *checks.CheckMetadata._fields
    )
    assert logged_checks == [
        (n, name, *checks.CHECKS[name]) for n, name in enumerate(checks.CHECKS, 1)
    ]
    alerts = values(warehouse.alerts.read(), "channel", "alert_type", "message")
    assert [alert[:2] for alert in alerts] == [
        (c, "QUALITY_WARNING") for c in ("CONSOLE", "SLACK")
    ]
    assert "Results: 10/11 Passed | 1 Warnings | 0 Failures" in alerts[0][2]


def test_audit_accepts_custom_run_id_and_thresholds(warehouse):
    outcome = audit.audit(
        warehouse, "usual", REFERENCE_TIME, thresholds=Thresholds(freshness_hours=1.5)
    )
    assert get_non_passing_checks(outcome.results) == [
        ("freshness_marts_fct_postings", "WARN", 2.0),
        ("freshness_staging_raw_postings", "WARN", 2.0),
    ]


@pytest.mark.parametrize(
    "damaged", [slice(4, 100), slice(-96, None)], ids=["pages", "footer"]
)
def test_corrupt_fact_table_fails_checks_without_raising(warehouse, damaged):
    # Simulate Parquet file corruption.
    for part_file in Path(warehouse.table("marts.fct_postings").path).glob(
        "*/*.parquet"
    ):
        content = bytearray(part_file.read_bytes())
        content[damaged] = b"\xff" * 96
        part_file.with_name(f"damaged-{part_file.name}").write_bytes(content)
    outcome = audit.audit(warehouse, "usual", REFERENCE_TIME)
    assert (outcome.exit_code, outcome.table_counts["marts.fct_postings"]) == (1, -1)
    assert get_non_passing_checks(outcome.results) == [
        ("completeness_marts_date_id", "FAIL", None),
        ("freshness_marts_fct_postings", "FAIL", None),
        ("integrity_bridge_orphan_postings", "FAIL", None),
        ("integrity_fct_postings_dim_company", "FAIL", None),
    ]


@pytest.mark.parametrize(
    ("missing", "failing"),
    [
        ("fct_postings", [2, 8, 9, 11]),
        ("fct_posting_skills", [9, 10]),
        ("dim_skill", [10]),
        ("dim_company", [11]),
    ],
)
def test_missing_mart_fails_dependent_checks(warehouse, missing, failing):
    (success_marker,) = Path(warehouse.table(f"marts.{missing}").path).glob(
        "*/_SUCCESS"
    )
    success_marker.unlink()
    outcome = audit.audit(warehouse, "usual", REFERENCE_TIME)
    assert outcome.exit_code == 1
    assert values(
        outcome.results.filter("status = 'FAIL'"), "check_order", "details"
    ) == [(order, f"marts.{missing} can't be read.") for order in failing]
    assert values(warehouse.alerts.read(), "alert_type") == ["QUALITY_FAILURE"]


def test_partial_star_schema_build_is_completed_before_audit(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", raw_postings=[make_staged_row(1)])
    warehouse_dir = str(tmp_path / "warehouse")
    with stopping_before_write(5), pytest.raises(SimulatedCrash):
        quality.quality_audit(spark, data_dir, warehouse_dir=warehouse_dir)
    results_df = quality.quality_audit(spark, data_dir, warehouse_dir=warehouse_dir)
    assert set(values(results_df, "exit_code")) == {0}
    assert Warehouse(spark, warehouse_dir).table(checks.BRIDGE).read().count() == 1


def test_bridge_rows_with_unknown_skills_are_reported_as_orphans(warehouse):
    bridge = warehouse.table(checks.BRIDGE)
    bridge.append(
        bridge.read().withColumn("skill_sk", F.explode(F.lit(["retired", None])))
    )
    outcome = audit.audit(warehouse, "usual", REFERENCE_TIME)
    assert get_non_passing_checks(outcome.results) == [
        ("integrity_bridge_orphan_skills", "FAIL", 2.0)
    ]


def test_empty_warehouse_is_audited_with_null_run_id(spark, empty_dir):
    results_df = quality.quality_audit(spark, empty_dir)
    assert values(results_df, "run_id", "exit_code") == [(None, 1)] * 11
    assert get_non_passing_checks(results_df) == [
        ("freshness_marts_fct_postings", "FAIL", None),
        ("freshness_staging_raw_postings", "FAIL", None),
        ("quarantine_rejection_rate", "WARN", None),
        ("volume_anomaly_detection", "WARN", None),
        ("zero_skills_extraction_rate", "WARN", 0.0),
    ]


@pytest.mark.usefixtures("like_a_cluster")
def test_audit_matches_individual_check_queries(spark, odd_dir):
    latest_run_id = max(
        (r["started_at"], r["run_id"]) for r in read_rows(odd_dir, "ingest_runs")
    )[1]
    null_company_count = sum(
        row["company_sk"] is None
        for row in run_reference_query("fct_postings", odd_dir)
    )
    check_queries = (
        "check_freshness check_quarantine_rate check_volume_anomaly check_completeness"
    )
    expected = [
        tuple(row[column] for column in checks.VERDICT_COLUMNS)
        for name in check_queries.split()
        for row in run_reference_query(name, odd_dir)
        if row.get("run_id", latest_run_id) == latest_run_id
    ]
    expected += [("PASS", 0, 0), ("PASS", 0, 0), ("FAIL", null_company_count, 0)]
    actual = values(
        quality.quality_audit(spark, odd_dir),
        "check_order",
        "run_id",
        *checks.VERDICT_COLUMNS,
    )
    assert actual == [
        (order, latest_run_id, *result)
        for order, result in enumerate(expected, start=1)
    ]


def test_missing_table_does_not_affect_other_row_counts(spark, tmp_path):
    create_table_df(spark, "raw_postings", [make_staged_row(1)]).write.parquet(
        f"{tmp_path}/raw_postings.parquet"
    )
    counts_df = quality.warehouse_table_counts(spark, tmp_path)
    counts = dict(values(counts_df, "table_name", "row_count"))
    assert counts.pop("staging.ingest_runs") == -1
    assert list(counts.values()) == [1] * 7


def test_alerting_on_logged_audits_is_idempotent_per_channel(spark, odd_dir):
    warehouse = Warehouse.at(spark, None, odd_dir)
    existing_alerts_df = warehouse.alerts.read()
    for _ in range(2):
        audit_count = audit.alert_on_logged_audits(
            warehouse, ["SLACK", "CONSOLE"]
        ).count()
    alerts_df = warehouse.alerts.read()
    ids = values(alerts_df, "alert_id")
    assert len(ids) == len(set(ids)) == existing_alerts_df.count() + 2 * audit_count
    assert_same_rows(alerts_df.filter("alert_type = 'SUMMARY'"), existing_alerts_df)
