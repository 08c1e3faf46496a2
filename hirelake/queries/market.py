"""Queries for the job market reports and dashboard panels."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hirelake.jobs import report, serve
from hirelake.plans import dashboard, marts, reports
from hirelake.plans.dashboard import SkillRequest
from hirelake.queries import AS_OF
from hirelake.queries.inputs import (
    read_categories,
    read_postings,
    read_skills,
    read_staging,
)
from hirelake.sources.warehouse import Warehouse

SAVED_SEARCHES = (
    SkillRequest("Language", "", "salary-desc"),
    SkillRequest("all", " AR ", "demand-asc"),
    SkillRequest("platform", "ar", "name-asc"),
    SkillRequest("ALL", "q", "demand-desc"),
)


def top_skills(
    spark: SparkSession,
    data_dir: str,
    limit: int = 15,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Rank skills by posting count.

    Returns the top ``limit`` skills, each with its percentage of all postings.
    """
    postings = read_postings(spark, data_dir, warehouse_dir)
    return reports.top_skills(
        postings, read_categories(spark, data_dir, warehouse_dir), limit
    )


def category_demand(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate demand and salary by skill category, such as languages or cloud platforms.

    Returns one row per category; a posting with two skills in the same category counts twice.
    """
    dim_skill = read_skills(spark, data_dir, warehouse_dir)
    return reports.category_demand(
        read_postings(spark, data_dir, warehouse_dir), dim_skill
    )


def top_skill_pairs(
    spark: SparkSession,
    data_dir: str,
    limit: int = 15,
    min_count: int = 2,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Rank skill pairs by co-occurrence count.

    Returns the top ``limit`` pairs that appear in at least ``min_count`` postings.
    """
    postings = read_postings(spark, data_dir, warehouse_dir)
    categories = read_categories(spark, data_dir, warehouse_dir)
    return reports.top_skill_pairs(postings, categories, limit, min_count)


def salary_by_skill(
    spark: SparkSession,
    data_dir: str,
    limit: int = 15,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Rank skills by average salary.

    Returns the top ``limit`` skills, using only postings with both a minimum and a maximum salary.
    """
    postings = read_postings(spark, data_dir, warehouse_dir)
    return reports.salary_by_skill(
        postings, read_categories(spark, data_dir, warehouse_dir), limit
    )


def top_companies(
    spark: SparkSession,
    data_dir: str,
    limit: int = 10,
    skills: int = 5,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Rank companies by posting count, excluding unnamed ones.

    Returns the top ``limit`` companies, each with its average salary and most requested skills.
    ``skills`` is the maximum number of skills listed per company.
    """
    return reports.top_companies(
        read_postings(spark, data_dir, warehouse_dir), limit, skills
    )


def geographic_hubs(
    spark: SparkSession,
    data_dir: str,
    limit: int = 10,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Rank locations by posting count.

    Returns the top ``limit`` locations; unknown locations are included in the ranking.
    """
    return reports.geographic_hubs(read_postings(spark, data_dir, warehouse_dir), limit)


def analytics_report_pack(
    spark: SparkSession,
    data_dir: str,
    name: str = "all",
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Summarize all six market reports, or the one selected by ``name``.

    Returns one row per report and rank. Use `hirelake.jobs.report.run_reports` to get all columns.
    """
    report_names = tuple(report.REPORTS) if name == "all" else (name,)
    postings = read_postings(spark, data_dir, warehouse_dir)
    categories = read_categories(spark, data_dir, warehouse_dir)
    return report.summary(report.run_reports(postings, categories, report_names))


def dashboard_overview(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Compute the dashboard's summary metrics: market size, salary and data freshness.

    Returns one row. ``sla_healthy`` is true if the last load meets the freshness SLA at ``as_of``.
    """
    if warehouse_dir:
        return serve.build_panels(
            Warehouse(spark, warehouse_dir), ["overview"], as_of=as_of
        )["overview"]
    staging = read_staging(spark, data_dir)
    dimensions = marts.dim_company(staging), marts.staged_skills(staging)
    return dashboard.overview(read_postings(spark, data_dir), *dimensions, as_of)


def skill_explorer(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List all skills for the dashboard, with demand and salary metrics.

    Returns one row per skill in any staged version, so skills with no current postings show zeros.
    """
    dim_skill = read_skills(spark, data_dir, warehouse_dir)
    return dashboard.skill_explorer(
        read_postings(spark, data_dir, warehouse_dir), dim_skill
    )


def skill_search(
    spark: SparkSession,
    data_dir: str,
    requests: Sequence[SkillRequest] = SAVED_SEARCHES,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Apply each request's category filter, search text and sort order to `skill_explorer`.

    Returns one row per request and matching skill.
    """
    return dashboard.search_skills(
        skill_explorer(spark, data_dir, warehouse_dir), requests
    )


def category_panel(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the dashboard's skill category panel.

    Returns one row per category, as in `category_demand` but with whole-number salaries that
    default to 0 when unknown.
    """
    dim_skill = read_skills(spark, data_dir, warehouse_dir)
    return dashboard.category_panel(
        read_postings(spark, data_dir, warehouse_dir), dim_skill
    )


def skill_pair_search(
    spark: SparkSession,
    data_dir: str,
    search: str = "ar",
    limit: int = 15,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Find co-occurring skill pairs in which either skill name contains ``search``.

    Returns the ``limit`` most frequent matching pairs.
    """
    postings = read_postings(spark, data_dir, warehouse_dir)
    categories = read_categories(spark, data_dir, warehouse_dir)
    return dashboard.search_pairs(postings, categories, search, limit)


def company_panel(
    spark: SparkSession,
    data_dir: str,
    limit: int = 15,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Build the dashboard's panel of the companies with the most postings.

    Returns the top ``limit`` companies, each with its surrogate key and top four skills.
    """
    return dashboard.company_panel(read_postings(spark, data_dir, warehouse_dir), limit)


def company_search(
    spark: SparkSession,
    data_dir: str,
    search: str = "Fen",
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Find companies whose name or top four skills contain ``search``.

    Returns one row per matching company, regardless of its posting count.
    """
    return dashboard.search_companies(
        read_postings(spark, data_dir, warehouse_dir), search
    )


def city_hubs(
    spark: SparkSession,
    data_dir: str,
    limit: int = 10,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Build the dashboard's panel of the cities with the most postings.

    Returns the top ``limit`` cities, excluding unknown ones. State is not part of the grouping key.
    """
    return dashboard.city_hubs(read_postings(spark, data_dir, warehouse_dir), limit)
