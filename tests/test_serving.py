"""Compare results served from a persisted warehouse with each query's SQL on the same tables."""

from collections import Counter
from statistics import mean

import pytest

from hirelake.jobs import maintain, serve
from hirelake.queries import AS_OF, serving
from hirelake.queries.catalog import QUERIES, STORED_QUERIES, has_sql
from hirelake.sources.warehouse import Warehouse
from tests import brute_force
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    plain,
    get_query_plan,
    read_rows,
    collect_rows,
    run_queries_concurrently,
    get_file_mtimes,
    run_reference_query,
    stopping_before_write,
    values,
    write_tables,
)

READ_ONLY_QUERIES = sorted(
    name for name in STORED_QUERIES - {"audit_digest_alerts"} if has_sql(name)
)


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    return Warehouse(spark, tmp_path_factory.mktemp("served"))


@pytest.fixture(scope="module")
def report(spark, odd_dir, warehouse):
    return collect_rows(
        serving.warehouse_health_report(spark, odd_dir, warehouse_dir=warehouse.root)
    )


@pytest.fixture(scope="module")
def loaded_dir(warehouse, report, tmp_path_factory):
    """Return a data directory with a snapshot of the warehouse tables after the daily job."""
    tables = (warehouse.staging, warehouse.runs, warehouse.checks, warehouse.alerts)
    rows_by_table = {
        table.path.rsplit("/", 1)[1]: collect_rows(table.read()) for table in tables
    }
    return write_tables(tmp_path_factory.mktemp("loaded"), **rows_by_table)


@pytest.fixture(scope="module")
def answers(spark, warehouse, report):
    def bind_to_warehouse(query):
        return lambda spark, _: query(spark, None, warehouse_dir=warehouse.root)

    return run_queries_concurrently(
        spark,
        {name: bind_to_warehouse(QUERIES[name]) for name in READ_ONLY_QUERIES},
        None,
    )


def filter_and_project_rows(rows: list[dict], *columns: str, **filters) -> list[tuple]:
    matching_rows = [row for row in rows if filters.items() <= row.items()]
    matching_rows.sort(key=lambda row: row["rank"])
    return [tuple(plain(row[column]) for column in columns) for row in matching_rows]


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_query_reads_loaded_data_without_deduplicating_versions(
    answers, loaded_dir, name
):
    actual, plan = answers[name].result()
    assert_same_rows(actual.to_pylist(), run_reference_query(name, loaded_dir))
    assert "windowspecdefinition(source_id" not in plan


def test_dashboard_matches_loaded_data(spark, warehouse, odd_dir, loaded_dir):
    mtimes_before = get_file_mtimes(warehouse.root)
    search_args = "ALL", "q", "demand-desc"
    dashboard_rows = collect_rows(
        serving.warehouse_dashboard(spark, odd_dir, *search_args, AS_OF, warehouse.root)
    )
    assert get_file_mtimes(warehouse.root) == mtimes_before

    def get_panel(name):
        return filter_and_project_rows(
            dashboard_rows, "label", "detail", "volume", "value", panel=name
        )

    def get_expected(query, columns, **filters):
        return filter_and_project_rows(
            run_reference_query(query, loaded_dir), *columns.split(), **filters
        )

    (overview,) = run_reference_query("dashboard_overview", loaded_dir)
    assert (
        overview["total_postings"]
        > run_reference_query("dashboard_overview", odd_dir)[0]["total_postings"]
    )
    assert get_panel("overview") == [
        (name, None, None, value) for name, value in overview.items()
    ]
    assert get_panel("skills") == get_expected(
        "skill_explorer",
        "skill_display_name skill_category posting_count market_penetration_pct",
    )
    assert get_panel("search") == get_expected(
        "skill_search",
        "skill_name skill_category posting_count avg_midpoint_salary",
        request=4,
    )
    assert get_panel("pairs") == get_expected(
        "top_skill_pairs", "skill_a skill_b pair_count share_of_top_pct"
    )
    assert get_panel("companies")[:15] == get_expected(
        "company_panel", "company_name top_skills active_postings avg_salary"
    )
    assert (
        get_panel("cities")
        == get_expected("city_hubs", "city country posting_count avg_salary")[:5]
    )
    categories = [
        (row["skill_category"], None, row["total_mentions"], row["avg_salary"])
        for row in run_reference_query("category_panel", loaded_dir)
    ]
    assert get_panel("categories") == sorted(
        categories, key=lambda row: (-row[2], row[0])
    )


def test_health_report_covers_existing_and_new_rows(
    report, warehouse, odd_dir, loaded_dir
):
    def get_section(name, *extra_columns):
        return filter_and_project_rows(
            report, "label", "status", "value", *extra_columns, section=name
        )

    count_columns = ("checks_passed", "checks_warned", "checks_failed")
    history = run_reference_query("recent_run_history", loaded_dir)
    assert len(get_section("runs")) == 6
    assert get_section("runs", *count_columns)[:5] == filter_and_project_rows(
        history, "run_id", "status", "records_loaded", *count_columns
    )
    for name, query in (
        ("checks", "latest_checks_panel"),
        ("anomalies", "recent_anomalies"),
    ):
        columns = "check_name", "status", "observed_value", "executed_at"
        assert get_section(name, "logged_at") == filter_and_project_rows(
            run_reference_query(query, loaded_dir), *columns
        )
    counts = run_reference_query("warehouse_table_counts", loaded_dir)
    assert get_section("tables") == sorted(
        (r["table_name"], None, r["row_count"]) for r in counts
    )
    reason_counts = Counter(
        r for record in brute_force.records(odd_dir) for r in record.failure_reasons
    )
    sorted_reasons = sorted(
        reason_counts, key=lambda reason: (-reason_counts[reason], reason)
    )
    assert get_section("reasons") == [
        (reason, None, reason_counts[reason]) for reason in sorted_reasons
    ]

    new_run_ids = [row["pull_batch_id"] for row in read_rows(odd_dir, "landed_files")]
    logged_runs = [
        row
        for row in collect_rows(warehouse.runs.read())
        if row["run_id"] in new_run_ids
    ]
    assert {(row["country_code"], row["page_number"]) for row in logged_runs} == {
        ("gb", 1)
    }


def test_health_report_handles_missing_tables_without_creating_them(spark, tmp_path):
    sections = serve.build_health_report(Warehouse(spark, tmp_path))
    assert values(sections.pop("tables"), "row_count") == [-1] * 8
    assert all(df.isEmpty() for df in sections.values()) and not get_file_mtimes(
        tmp_path
    )


def test_unknown_panel_raises(warehouse):
    with pytest.raises(ValueError, match="weather"):
        serve.build_panels(warehouse, ["weather"])


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_maintenance_computes_column_statistics_for_compacted_tables(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    warehouse = Warehouse(spark, tmp_path)
    rows_by_table = {
        "staging.raw_postings": read_rows(data_dir, "raw_postings"),
        "marts.fct_postings": run_reference_query("fct_postings", data_dir),
        "marts.fct_posting_skills": run_reference_query("fct_posting_skills", data_dir),
    }
    with stopping_before_write(5), pytest.raises(SimulatedCrash):
        serving.warehouse_maintenance(spark, data_dir, warehouse.root)
    column_stats = collect_rows(
        serving.warehouse_maintenance(spark, data_dir, warehouse.root)
    )

    assert len(column_stats) == 37
    for row in column_stats:
        column = [
            record[row["column_name"]] for record in rows_by_table[row["table_name"]]
        ]
        non_null = [value for value in column if value is not None]
        byte_sizes = [
            len(value.encode()) for value in non_null if isinstance(value, str)
        ]
        assert (row["row_count"], row["null_count"]) == (
            len(column),
            len(column) - len(non_null),
        )
        assert row["distinct_values"] == pytest.approx(
            len(set(map(repr, non_null))), rel=0.03
        )
        assert row["avg_bytes"] == (
            pytest.approx(mean(byte_sizes)) if byte_sizes else None
        )
    for name, rows in rows_by_table.items():
        stored_df = warehouse.table(name).read().drop("file_id", "position")
        assert_same_rows(stored_df, rows)
        assert "Join" not in get_query_plan(stored_df)
    maintain.compact_and_analyze(warehouse, ["marts.fct_postings"])
    assert warehouse.table("monitoring.column_statistics").read().count() == 37
