"""Test the physical plan properties that queries need in order to scale."""

import re

import pytest

from hirelake.jobs import model
from hirelake.operators import ordered
from hirelake.plans import stacks
from hirelake.queries import analysis, landing, market, modelling, monitoring, quality
from hirelake.sources.scratch import checkpointed
from hirelake.sources.warehouse import Table, Warehouse
from tests.support import get_query_plan


@pytest.fixture
def plans_of(monkeypatch, spark, sample_dir):
    """Return a function that lists a query's checkpoint plans, followed by its final plan."""
    plans = []

    def checkpoint_spy(df):
        plans.append(get_query_plan(df))
        return checkpointed(df)

    for module in (ordered, stacks):
        monkeypatch.setattr(module, "checkpointed", checkpoint_spy)

    def collect_plans(query) -> list[str]:
        final_plan = get_query_plan(query(spark, sample_dir))
        return [*plans, final_plan]

    return collect_plans


def test_versions_are_partially_deduplicated_before_shuffle(spark, sample_dir):
    plan = get_query_plan(market.top_skills(spark, sample_dir))
    assert re.search(r"row_number\(\), 1, Partial", plan)


@pytest.mark.parametrize(
    "query",
    [
        market.top_skills,
        market.top_skill_pairs,
        market.skill_explorer,
        market.top_companies,
        market.company_panel,
        market.company_search,
        market.city_hubs,
        modelling.fct_posting_skills,
    ],
)
def test_postings_are_scanned_once_with_text_columns_pruned(plans_of, query):
    plan = "\n".join(plans_of(query))
    (read_schema,) = re.findall(r"ReadSchema: (.*source_id.*)", plan)
    assert "description" not in read_schema and "title" not in read_schema


@pytest.mark.parametrize(
    "query",
    [
        landing.landing_file_inventory,
        landing.clean_posting_text,
        landing.extract_posting_skills,
    ],
)
def test_each_file_is_parsed_once_without_python_udfs(spark, sample_dir, query):
    plan = get_query_plan(query(spark, sample_dir))
    assert plan.count("parseJson") == 1
    assert "Python" not in plan


def count_source_id_shuffles(*plans: str) -> int:
    return sum(plan.count("hashpartitioning(source_id") for plan in plans)


def test_marts_are_built_with_one_source_id_shuffle(
    spark, sample_dir, taxonomy, monkeypatch
):
    original_replace, plans = Table.replace, []

    def replace_spy(table, df, label):
        plans.append(get_query_plan(df))
        original_replace(table, df, label)

    monkeypatch.setattr(Table, "replace", replace_spy)
    model.build_star_schema(Warehouse.at(spark, None, sample_dir), taxonomy)
    assert (len(plans), count_source_id_shuffles(*plans)) == (6, 1)


@pytest.mark.parametrize(
    "query",
    [
        market.top_skills,
        market.salary_by_skill,
        market.category_demand,
        analysis.skill_trend_monthly,
        analysis.rising_skills,
    ],
)
def test_skill_queries_avoid_single_partition_exchange(plans_of, query):
    assert not any("SinglePartition" in plan for plan in plans_of(query))


def test_source_id_is_shuffled_once_for_correlations_and_never_for_freshness(
    spark, sample_dir, plans_of
):
    assert count_source_id_shuffles(*plans_of(analysis.skill_correlation_matrix)) == 1
    assert (
        count_source_id_shuffles(
            get_query_plan(quality.check_freshness(spark, sample_dir))
        )
        == 0
    )


def test_each_pattern_is_evaluated_once(spark, sample_dir):
    pattern_count = spark.read.parquet(f"{sample_dir}/skill_taxonomy.parquet").count()
    assert (
        get_query_plan(landing.extract_posting_skills(spark, sample_dir)).count(
            "(?diU)"
        )
        == pattern_count
    )


def test_recent_anomalies_avoids_full_sort_and_shuffle(spark, sample_dir):
    plan = get_query_plan(monitoring.recent_anomalies(spark, sample_dir))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan
    assert "In(status" in plan
