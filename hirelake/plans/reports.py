"""The six market reports: skills, categories, skill pairs, salaries, companies and locations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.names import LOCATION_COLUMNS, display_name, surrogate_key
from hirelake.functions.ratios import rounded_percent, round_to_bigint
from hirelake.operators.baskets import pair_counts
from hirelake.operators.ranking import top_n
from hirelake.plans.postings import (
    with_market_totals,
    has_named_company,
    is_mention,
    has_salary,
    mean_salary,
    explode_mentions_with_posting_rows,
    salary_aggregates,
    with_category,
)

# All posting columns used by the reports.
REPORT_COLUMNS = (
    "company_name",
    *LOCATION_COLUMNS,
    "skills",
    "salary_min",
    "salary_max",
    "salary_midpoint",
)


def skill_metrics(postings: DataFrame) -> DataFrame:
    """Compute demand and salary metrics per skill. Spark prunes those a report doesn't use."""
    metrics = (
        explode_mentions_with_posting_rows(postings)
        .groupBy("skill_name")
        .agg(
            F.count("*").alias("postings"),
            *salary_aggregates(),
            round_to_bigint(F.min(F.when(has_salary(), F.col("salary_min")))).alias(
                "min_salary"
            ),
            round_to_bigint(F.max(F.when(has_salary(), F.col("salary_max")))).alias(
                "max_salary"
            ),
        )
    )
    penetration = rounded_percent(F.col("postings"), F.col("all_postings"))
    skills = with_market_totals(metrics, all_postings="postings")
    return skills.withColumn("market_penetration_pct", penetration)


def top_skills(postings: DataFrame, taxonomy: DataFrame, limit: int = 15) -> DataFrame:
    """Return the most in-demand skills, with the share of all postings that mention each."""
    metrics = with_category(skill_metrics(postings), taxonomy)
    return top_n(metrics, [F.desc("postings"), "skill_name"], limit).select(
        "skill_name",
        "rank",
        display_name("skill_name").alias("skill_display_name"),
        "skill_category",
        F.col("postings").alias("total_postings"),
        "market_penetration_pct",
    )


def category_demand(
    postings: DataFrame, dim_skill: DataFrame, pay_digits: int = 2
) -> DataFrame:
    """Compute demand and salary per ``dim_skill`` category, including those with no postings."""
    return _aggregate_by_category(
        dim_skill.join(skill_metrics(postings), "skill_name", "left"), pay_digits
    )


def top_categories(postings: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Rank the categories that appear in postings by mention count."""
    categories = _aggregate_by_category(
        with_category(skill_metrics(postings), taxonomy), pay_digits=0
    )
    rank_window = Window.orderBy(F.desc("total_mentions"), "skill_category")
    return categories.drop("skills_count").withColumn(
        "rank", F.row_number().over(rank_window)
    )


def _aggregate_by_category(metrics: DataFrame, pay_digits: int) -> DataFrame:
    """Roll up skill metrics by category.

    Salary is averaged over mentions, so a posting with two skills in a category counts twice.
    """
    return (
        metrics.groupBy("skill_category")
        .agg(
            F.count("*").alias("skills_count"),
            F.count("postings").alias("demanded_skills"),
            F.zeroifnull(F.sum("postings")).alias("total_mentions"),
            F.sum("paid_postings").alias("paid_postings"),
            F.sum("pay_total").alias("pay_total"),
        )
        .withColumn("avg_salary", mean_salary(pay_digits))
        .drop("paid_postings", "pay_total")
    )


def skill_pairs(postings: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Return one row per pair of co-occurring skills; ``a`` has the smaller surrogate key."""
    counts = pair_counts(postings, "skills").filter(F.col("first") != F.col("second"))
    in_key_order = surrogate_key("first") < surrogate_key("second")
    pairs = counts.select(
        F.when(in_key_order, F.col("first")).otherwise(F.col("second")).alias("name_a"),
        F.when(in_key_order, F.col("second")).otherwise(F.col("first")).alias("name_b"),
        F.col("together").alias("pair_count"),
    )
    for side in "ab":
        pairs = (
            with_category(
                pairs.withColumn("skill_name", F.col(f"name_{side}")), taxonomy
            )
            .withColumn(f"skill_{side}", display_name("skill_name"))
            .withColumnRenamed("skill_category", f"category_{side}")
            .drop("skill_name")
        )
    return pairs


def rank_pairs(
    pairs: DataFrame, limit: int = 15, max_count: Column | None = None
) -> DataFrame:
    """Rank the most frequent `skill_pairs`, with each count as a percentage of ``max_count``.

    ``max_count`` defaults to the count of the top-ranked pair.
    """
    count = F.col("pair_count")
    return (
        top_n(pairs, [count.desc(), "name_a", "name_b"], limit)
        .withColumn(
            "most",
            F.max(count).over(Window.partitionBy()) if max_count is None else max_count,
        )
        .select(
            "skill_a",
            "skill_b",
            "rank",
            "category_a",
            "category_b",
            count,
            rounded_percent(count, F.col("most"), 0)
            .cast("int")
            .alias("share_of_top_pct"),
        )
    )


def top_skill_pairs(
    postings: DataFrame, taxonomy: DataFrame, limit: int = 15, min_count: int = 2
) -> DataFrame:
    """Return the skill pairs that co-occur most often."""
    pairs = skill_pairs(postings, taxonomy)
    return rank_pairs(pairs.filter(F.col("pair_count") >= min_count), limit)


def salary_by_skill(
    postings: DataFrame, taxonomy: DataFrame, limit: int = 15
) -> DataFrame:
    """Return the highest-paying skills, based on postings that disclose both salary bounds."""
    metrics = with_category(skill_metrics(postings.filter(has_salary())), taxonomy)
    metrics = metrics.withColumn("avg_midpoint_salary", mean_salary(0))
    return top_n(metrics, [F.desc("avg_midpoint_salary"), "skill_name"], limit).select(
        "skill_name",
        "rank",
        display_name("skill_name").alias("skill_display_name"),
        "skill_category",
        F.col("paid_postings").alias("postings_with_salary"),
        "min_salary",
        "avg_midpoint_salary",
        "max_salary",
    )


def company_metrics(postings: DataFrame) -> DataFrame:
    """Compute the posting count, mean salary and skill ``stack`` of each named company.

    Skills in ``stack`` are sorted by descending posting count.
    """
    by_skill = (
        explode_mentions_with_posting_rows(postings.filter(has_named_company()))
        .groupBy("company_name", "skill_name")
        .agg(F.count("*").alias("postings"), *salary_aggregates())
    )
    skill_sort_key = F.when(is_mention(), F.struct(-F.col("postings"), "skill_name"))
    return by_skill.groupBy("company_name").agg(
        F.max("postings").alias("active_postings"),
        F.max(F.when(~is_mention(), mean_salary(0))).alias("avg_salary"),
        F.sort_array(F.collect_list(skill_sort_key))["skill_name"].alias("stack"),
    )


def format_top_skills(count: int) -> Column:
    """Format the first ``count`` skills in a company's ``stack`` as a comma-separated string."""
    return F.array_join(F.transform(F.slice("stack", 1, count), display_name), ", ")


def top_companies(postings: DataFrame, limit: int = 10, skills: int = 5) -> DataFrame:
    """Return the companies with the most postings, with their mean salary and top skills."""
    order_by = [F.desc("active_postings"), "company_name"]
    return top_n(company_metrics(postings), order_by, limit).select(
        "company_name",
        "rank",
        "active_postings",
        "avg_salary",
        format_top_skills(skills).alias("top_skills"),
    )


def geographic_hubs(
    postings: DataFrame, limit: int = 10, by: Sequence[str] = LOCATION_COLUMNS
) -> DataFrame:
    """Return the locations with the most postings, grouped by the columns in ``by``."""
    locations = postings.groupBy(*by).agg(
        F.count("*").alias("total_postings"), *salary_aggregates()
    )
    return top_n(locations, [F.desc("total_postings"), *by], limit).select(
        *by, "rank", "total_postings", mean_salary(0).alias("avg_salary")
    )
