"""Job market analysis queries: salaries, trends, skill stacks, segments and titles."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hirelake.plans import (
    archetypes,
    pay,
    salary_model,
    segments,
    stacks,
    titles,
    trends,
)
from hirelake.queries import AS_OF
from hirelake.queries.inputs import read_categories, read_postings

log = logging.getLogger(__name__)


def salary_bands(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute salary percentiles to show the distribution rather than just the mean.

    One row per skill and location, with exact quartiles and the 90th percentile.
    """
    return pay.salary_bands(read_postings(spark, data_dir, warehouse_dir))


def approx_salary_bands(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute approximate salary percentiles when a full sort would be too expensive.

    One row per skill and country, and one per skill for 'ALL', with percentiles from a sketch.
    """
    return pay.approx_salary_bands(read_postings(spark, data_dir, warehouse_dir))


def skill_salary_premium(
    spark: SparkSession,
    data_dir: str,
    min_place_postings: int = 5,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Compute each skill's salary premium, controlling for location.

    One row per skill. ``pay_index`` is its median salary relative to that of the same location,
    over locations with at least ``min_place_postings`` postings that disclose a salary.
    """
    return pay.salary_premium(
        read_postings(spark, data_dir, warehouse_dir), min_place_postings
    )


def salary_estimate(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate a salary for every posting, including those that do not disclose one.

    One row per posting, with the prediction of a model fitted on the 'train' split. Its mean
    absolute error on the 'test' split is logged alongside that of a median baseline.
    """
    estimates = salary_model.estimate_salaries(
        read_postings(spark, data_dir, warehouse_dir)
    )
    held_out_error = salary_model.compute_held_out_error(estimates)
    log.info(
        "Mean error on test postings: %s; guessing the median: %s", *held_out_error
    )
    return estimates


def skill_trend_monthly(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return a monthly time series of demand for each skill.

    One row per skill and posting month, including zero counts, with its share and growth.
    """
    return trends.monthly_trend(read_postings(spark, data_dir, warehouse_dir))


def rising_skills(
    spark: SparkSession,
    data_dir: str,
    end: date = AS_OF.date(),
    days: int = 90,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Rank the skills in each category by change in market share.

    One row per skill, comparing two consecutive periods of length ``days``. The later period ends
    at ``end`` (exclusive).
    """
    taxonomy = read_categories(spark, data_dir, warehouse_dir)
    return trends.rising_skills(
        read_postings(spark, data_dir, warehouse_dir), taxonomy, end, days
    )


def skill_share_forecast(
    spark: SparkSession,
    data_dir: str,
    weeks_ahead: int = 13,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Forecast each skill's share of a country's postings.

    One row per country and skill, with the weekly slope and the forecast share at ``weeks_ahead``.
    """
    return trends.forecast_skill_share(
        read_postings(spark, data_dir, warehouse_dir), weeks_ahead
    )


def skill_companions(
    spark: SparkSession,
    data_dir: str,
    limit: int = 10,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Recommend related skills to learn, based on co-occurrence.

    One row per skill and each of its top ``limit`` co-occurring skills.
    """
    return stacks.top_cooccurring_skills(
        read_postings(spark, data_dir, warehouse_dir), limit
    )


def skill_correlation_matrix(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Measure the association between skills, adjusting for how common each one is.

    One row per skill pair, with its lift and correlation over all postings.
    """
    return stacks.correlation_matrix(read_postings(spark, data_dir, warehouse_dir))


def frequent_skill_stacks(
    spark: SparkSession,
    data_dir: str,
    min_share_pct: float = 1,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Find skill combinations that are frequently required together.

    One row per itemset of two or more skills found in at least ``min_share_pct`` of all postings.
    """
    return stacks.frequent_stacks(
        read_postings(spark, data_dir, warehouse_dir), min_share_pct
    )


def stack_archetypes(
    spark: SparkSession,
    data_dir: str,
    groups: int = 8,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Cluster postings into role archetypes by skills, since titles say little about the role.

    One row per posting with skills, with its archetype and its distance from that archetype.
    ``groups`` is the number of clusters.
    """
    return archetypes.cluster_skill_stacks(
        read_postings(spark, data_dir, warehouse_dir), groups
    )


def city_skill_specialties(
    spark: SparkSession,
    data_dir: str,
    limit: int = 3,
    min_postings: int = 5,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Find the most over-represented skills in each city.

    One row per location and each of its top ``limit`` skills, among those with at least
    ``min_postings`` postings there.
    """
    postings = read_postings(spark, data_dir, warehouse_dir)
    return segments.city_specialties(postings, limit, min_postings)


def demand_slices(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build a demand and salary cube for drill-down analysis.

    One row per skill category, country and quarter, and one per subtotal, marked 'ALL'.
    """
    postings = read_postings(spark, data_dir, warehouse_dir)
    return segments.demand_slices(
        postings, read_categories(spark, data_dir, warehouse_dir)
    )


def approx_employers_per_skill(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate distinct employers per skill to distinguish broad from concentrated demand.

    One row per skill and quarter, and one per skill for 'ALL', with a HyperLogLog employer count.
    """
    return segments.approx_employer_counts(
        read_postings(spark, data_dir, warehouse_dir)
    )


def title_skill_overlap(
    spark: SparkSession,
    data_dir: str,
    limit: int = 3,
    min_postings: int = 5,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Find alternative titles for the same job by comparing skill profiles.

    One row per title with at least ``min_postings`` tagged postings and each of its ``limit``
    most similar titles.
    """
    return titles.similar_titles(
        read_postings(spark, data_dir, warehouse_dir), limit, min_postings
    )


def approx_frequent_titles(
    spark: SparkSession,
    data_dir: str,
    min_share_pct: float = 1,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Estimate each country's most frequent job titles without counting the long tail.

    One row per country and title with about ``min_share_pct`` or more of the country's postings.
    """
    return titles.frequent_titles(
        read_postings(spark, data_dir, warehouse_dir), min_share_pct
    )
