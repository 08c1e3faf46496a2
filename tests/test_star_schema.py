from datetime import date, timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F

from hirelake.jobs import maintain, model, report
from hirelake.operators.narrowing import narrowed_to
from hirelake.plans import marts
from hirelake.queries import CUTOFF, market, modelling
from hirelake.sources.tables import read_table
from hirelake.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    create_table_df,
    get_query_plan,
    read_rows,
    run_reference_query,
    make_staged_row,
    values,
    write_tables,
)


@pytest.fixture
def warehouse(spark, odd_dir, tmp_path):
    return Warehouse.at(spark, tmp_path, odd_dir)


@pytest.fixture
def built(warehouse, taxonomy):
    model.build_star_schema(warehouse, taxonomy)
    return warehouse


def test_rebuilding_marts_is_idempotent(spark, built, taxonomy, odd_dir):
    model.build_star_schema(built, taxonomy)
    model.register_views(built)
    for name in model.read_models(built):
        assert_same_rows(
            spark.table(name), run_reference_query(name.removeprefix("int_"), odd_dir)
        )


def test_reports_from_stored_marts_match_reports_from_staging(
    spark, built, taxonomy, odd_dir
):
    expected = run_reference_query("analytics_report_pack", odd_dir)
    reports = report.run_reports(
        marts.denormalize_postings(model.read_models(built)), taxonomy
    )
    assert_same_rows(report.summary(reports), expected)
    geo_report_df = market.analytics_report_pack(spark, odd_dir, "geo")
    assert_same_rows(geo_report_df, [row for row in expected if row["report"] == "geo"])
    with pytest.raises(ValueError, match="weather"):
        market.analytics_report_pack(spark, odd_dir, "weather")


def test_valid_marts_pass_all_32_schema_tests(spark, odd_dir):
    outcomes = modelling.star_schema_tests(spark, odd_dir)
    assert (
        len(set(values(outcomes, "test", "model", "column_name")))
        == outcomes.count()
        == 32
    )
    assert set(values(outcomes, "status", "failures")) == {("PASS", 0)}
    for name, row_count in set(values(outcomes, "model", "rows_tested")):
        is_source = name in ("raw_postings", "ingest_runs")
        assert row_count == len(
            read_rows(odd_dir, name)
            if is_source
            else run_reference_query(name, odd_dir)
        )


def test_schema_tests_run_on_empty_marts(spark, empty_dir):
    outcomes = modelling.star_schema_tests(spark, empty_dir)
    assert values(outcomes, "rows_tested", "status") == [(0, "PASS")] * 32


def test_each_schema_test_type_reports_its_failure_count(built):
    skills = built.table("marts.dim_skill")
    bridge = built.table("marts.fct_posting_skills")
    mention_counts = dict(
        values(bridge.read().groupBy("skill_name").count(), "skill_name", "count")
    )
    invalid_skill_df = (
        skills.read()
        .filter("skill_name = 'sql'")
        .withColumn("skill_category", F.lit("Tool"))
    )
    skills.replace(
        skills.read()
        .filter("skill_name <> 'python'")
        .union(invalid_skill_df)
        .union(invalid_skill_df)
    )
    bridge.append(
        bridge.read().filter("skill_name = 'aws'").withColumn("skill_sk", F.lit(None))
    )

    result = model.run_schema_tests(built)
    failed_df = result.outcomes.filter("status = 'FAIL'")
    assert result.failed == 4
    assert values(failed_df, "test", "column_name", "failures") == [
        ("accepted_values", "skill_category", 1),
        ("not_null", "skill_sk", mention_counts["aws"]),
        ("relationships", "skill_sk", mention_counts["python"]),
        ("unique", "skill_sk", 1),
    ]


@pytest.mark.parametrize(
    ("query", "merge", "mart"),
    [
        (modelling.merge_fact_increment, model.merge_fact, "fct_postings"),
        (modelling.merge_bridge_increment, model.merge_bridge, "fct_posting_skills"),
    ],
)
def test_incremental_merge_is_idempotent_and_matches_full_rebuild(
    spark, warehouse, odd_dir, query, merge, mart
):
    table = warehouse.table(f"marts.{mart}")
    query(spark, odd_dir, warehouse_dir=warehouse.root)
    assert_same_rows(table.read(), run_reference_query(mart, odd_dir))
    assert merge(warehouse, CUTOFF).isEmpty()
    assert_same_rows(table.read(), run_reference_query(mart, odd_dir))


BEFORE_CUTOFF = CUTOFF - timedelta(days=9)
VERSIONS = [
    make_staged_row(1, source_id="stays", loaded_at=BEFORE_CUTOFF),
    make_staged_row(2, source_id="changes", loaded_at=BEFORE_CUTOFF),
    make_staged_row(3, source_id="changes", loaded_at=CUTOFF),
    make_staged_row(4, source_id="appears", loaded_at=CUTOFF),
]


def test_repeated_merge_reports_same_actions(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", raw_postings=VERSIONS)
    for _ in range(2):
        merged_df = modelling.merge_fact_increment(
            spark, data_dir, warehouse_dir=str(tmp_path)
        )
        assert values(merged_df, "posting_sk", "previous_posting_sk", "action") == [
            (1, 1, "kept"),
            (3, 2, "updated"),
            (4, None, "inserted"),
        ]


@pytest.mark.parametrize("max_keys", [0, 100], ids=["large", "small"])
def test_merge_of_any_size_only_affects_postings_in_increment(
    spark, tmp_path, monkeypatch, max_keys
):
    monkeypatch.setattr(model, "narrowed_to", partial(narrowed_to, max_keys=max_keys))
    late_row = make_staged_row(
        5, source_id="stays", loaded_at=BEFORE_CUTOFF + timedelta(days=1)
    )
    data_dir = write_tables(tmp_path / "data", raw_postings=[*VERSIONS, late_row])
    warehouse = Warehouse.at(spark, tmp_path, data_dir)
    bridge = warehouse.table("marts.fct_posting_skills")
    bridge.replace(
        marts.fct_posting_skills(create_table_df(spark, "raw_postings", VERSIONS[:2]))
    )
    model.merge_bridge(warehouse, CUTOFF)
    assert values(bridge.read(), "posting_sk") == [1, 3, 4]


def test_retag_is_idempotent_and_only_updates_tags(warehouse, taxonomy):
    before_df = warehouse.staging.read().drop("extracted_skills")
    assert not maintain.retag(warehouse, taxonomy).isEmpty()
    assert maintain.retag(warehouse, taxonomy).isEmpty()
    assert_same_rows(warehouse.staging.read().drop("extracted_skills"), before_df)


def test_purge_is_idempotent_and_only_deletes_failed_batches(warehouse):
    before_df = warehouse.staging.read()
    purged_df = maintain.purge_failed_batches(warehouse)
    assert maintain.purge_failed_batches(warehouse).isEmpty()
    assert_same_rows(
        warehouse.staging.read(), before_df.join(purged_df, "id", "left_anti")
    )


def test_date_range_read_prunes_quarter_partitions(spark, warehouse, odd_dir):
    staging_df = read_table(spark, odd_dir, "raw_postings")
    for _ in range(2):
        maintain.partition_by_quarter(warehouse)
    partitioned_df = warehouse.table("staging.raw_postings_by_quarter").read()
    assert_same_rows(partitioned_df.drop("year_quarter"), staging_df)

    start_date = date(2026, 1, 31)
    end_date = date(2026, 6, 3)
    result_df = maintain.read_date_range(warehouse, start_date, end_date)
    expected_df = staging_df.filter(F.col("date_id").between(start_date, end_date))
    assert_same_rows(result_df.drop("year_quarter"), expected_df)
    (partition_filters,) = [
        line
        for line in get_query_plan(result_df).splitlines()
        if "PartitionFilters" in line
    ]
    assert ">= 2026-Q1" in partition_filters and "<= 2026-Q2" in partition_filters
