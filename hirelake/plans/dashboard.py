"""Dashboard panel queries. Salary metrics are 0 rather than null if no salary is disclosed."""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.dates import MICROS_PER_HOUR, timestamp_literal, micros_between
from hirelake.functions.names import UNKNOWN, contains_text, display_name, surrogate_key
from hirelake.functions.ratios import rounded_percent, rounded_ratio
from hirelake.operators.ranking import with_rank
from hirelake.plans import reports
from hirelake.plans.postings import has_named_company, mean_salary, salary_aggregates
from hirelake.settings import Thresholds
from hirelake.sources.scratch import checkpointed

# The ascending sort expression for each sort option. Ties are broken by skill name.
SORT_ORDERS = {
    "demand-desc": "-posting_count",
    "demand-asc": "posting_count",
    "salary-desc": "-avg_midpoint_salary",
    "name-asc": "0",
}
STACK_SKILLS = 4


class SkillRequest(NamedTuple):
    category: str = "all"
    search: str = ""
    sort: str = "demand-desc"


def overview(
    postings: DataFrame,
    dim_company: DataFrame,
    dim_skill: DataFrame,
    as_of: datetime,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Return the headline metrics in one row. A warehouse that was never loaded fails the SLA."""
    totals = postings.agg(
        F.count("*").alias("total_postings"),
        F.zeroifnull(F.sum(F.array_size("skills"))).alias("total_skill_mentions"),
        *salary_aggregates(),
        micros_between(F.max("loaded_at"), timestamp_literal(as_of)).alias("age"),
    )
    companies = dim_company.filter(has_named_company())
    is_fresh = F.col("age") <= round(thresholds.freshness_hours * MICROS_PER_HOUR)
    return totals.select(
        "total_postings",
        companies.agg(F.count("*")).scalar().alias("total_companies"),
        dim_skill.agg(F.count("*")).scalar().alias("tracked_skills"),
        "total_skill_mentions",
        F.zeroifnull(mean_salary(0)).alias("avg_salary"),
        rounded_ratio(F.col("age"), F.lit(MICROS_PER_HOUR), 1).alias(
            "hours_since_last_load"
        ),
        F.coalesce(is_fresh, F.lit(False)).alias("sla_healthy"),
    )


def skill_explorer(postings: DataFrame, dim_skill: DataFrame) -> DataFrame:
    """Return demand and salary metrics for all of ``dim_skill``, even skills with no postings."""
    posting_count = F.col("posting_count")
    skills = (
        dim_skill.join(reports.skill_metrics(postings), "skill_name", "left")
        .withColumn("posting_count", F.zeroifnull("postings"))
        .withColumn("sort_value", -posting_count)
    )
    skills = with_rank(skills, [], ["sort_value", "skill_display_name", "skill_name"])
    max_posting_count = skills.agg(F.greatest(F.max(posting_count), F.lit(1))).scalar()
    return skills.withColumn("most", max_posting_count).select(
        "skill_name",
        "skill_sk",
        "skill_display_name",
        "skill_category",
        "rank",
        posting_count,
        F.zeroifnull("market_penetration_pct").alias("market_penetration_pct"),
        F.zeroifnull(mean_salary(0)).alias("avg_midpoint_salary"),
        F.zeroifnull("min_salary").alias("min_disclosed_salary"),
        F.zeroifnull("max_salary").alias("max_disclosed_salary"),
        rounded_percent(posting_count, F.col("most"), 0)
        .cast("int")
        .alias("share_of_top_pct"),
    )


def search_skills(explorer: DataFrame, requests: Sequence[SkillRequest]) -> DataFrame:
    """Evaluate all requests, numbered from 1, in one pass over the `skill_explorer` output."""
    request_structs = []
    for request_id, request in enumerate(requests, start=1):
        category = request.category.lower()
        is_match = contains_text(request.search, "skill_display_name", "skill_category")
        if category != "all":
            is_match &= F.col("skill_category") == category
        request_structs.append(
            F.struct(
                F.lit(request_id).alias("request"),
                is_match.alias("matches"),
                F.expr(SORT_ORDERS[request.sort]).alias("sort_value"),
            )
        )
    matched_skills = (
        explorer.drop("rank")
        .select("*", F.inline(F.array(*request_structs)))
        .filter("matches")
    )
    return with_rank(matched_skills, ["request"], ["sort_value", "skill_name"]).select(
        "request",
        "skill_name",
        "rank",
        "skill_category",
        "posting_count",
        "market_penetration_pct",
        "avg_midpoint_salary",
    )


def category_panel(postings: DataFrame, dim_skill: DataFrame) -> DataFrame:
    """Return the skill count, mention count and mean salary for each category."""
    demand = reports.category_demand(postings, dim_skill, pay_digits=0)
    return demand.drop("demanded_skills").fillna({"avg_salary": 0})


def search_pairs(
    postings: DataFrame, taxonomy: DataFrame, search: str, limit: int
) -> DataFrame:
    """Return the most frequent skill pairs in which either name contains the search text.

    A pair's share is relative to the most frequent pair overall, so the search does not affect it.
    """
    pairs = checkpointed(reports.skill_pairs(postings, taxonomy))
    max_pair_count = pairs.agg(F.max("pair_count")).scalar()
    return reports.rank_pairs(
        pairs.filter(contains_text(search, "name_a", "name_b")), limit, max_pair_count
    )


def company_panel(postings: DataFrame, limit: int) -> DataFrame:
    """Return the top companies by posting count, with their star schema surrogate keys."""
    companies = reports.top_companies(postings, limit, STACK_SKILLS).fillna(
        {"avg_salary": 0}
    )
    return companies.select(surrogate_key("company_name").alias("company_sk"), "*")


def search_companies(postings: DataFrame, search: str) -> DataFrame:
    """Return all companies whose name or top skills contain the search text."""
    companies = reports.company_metrics(postings).select(
        "company_name",
        "active_postings",
        F.zeroifnull("avg_salary").alias("avg_salary"),
        reports.format_top_skills(STACK_SKILLS).alias("top_skills"),
    )
    return companies.filter(contains_text(search, "company_name", "top_skills"))


def city_hubs(postings: DataFrame, limit: int) -> DataFrame:
    """Return the top known cities by posting count, merging same-named cities within a country."""
    postings_with_city = postings.filter(F.col("city") != UNKNOWN)
    return reports.geographic_hubs(
        postings_with_city, limit, by=("city", "country")
    ).select(
        "rank",
        display_name("city").alias("city"),
        F.upper("country").alias("country"),
        F.col("total_postings").alias("posting_count"),
        F.zeroifnull("avg_salary").alias("avg_salary"),
    )
