"""Salary bands and premiums, computed from postings that disclose both salary bounds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.names import ALL, LOCATION_COLUMNS
from hirelake.operators.percentiles import exact_percentiles
from hirelake.operators.salting import salted_lookup_join
from hirelake.plans.postings import has_salary, explode_skill_mentions
from hirelake.sources.scratch import checkpointed

SALARY_PERCENTILES = {"p25": 25, "p50": 50, "p75": 75, "p90": 90}


def salary_bands(postings: DataFrame) -> DataFrame:
    """Compute exact `SALARY_PERCENTILES` per skill and location."""
    mentions = explode_skill_mentions(postings.filter(has_salary()))
    bands = exact_percentiles(
        mentions,
        ["skill_name", *LOCATION_COLUMNS],
        "salary_midpoint",
        **SALARY_PERCENTILES
    )
    return bands.withColumnRenamed("count", "postings")


def approx_salary_bands(postings: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate `SALARY_PERCENTILES` per skill and country, including an 'ALL' rollup.

    Uses mergeable sketches. Each result is an observed salary midpoint with a relative rank error
    of at most 1/``accuracy``.
    """
    quantiles = [percent / 100 for percent in SALARY_PERCENTILES.values()]
    return (
        explode_skill_mentions(postings.filter(has_salary()))
        .select(
            "skill_name",
            F.col("salary_midpoint").cast("double"),
            F.explode(F.array("country", F.lit(ALL))).alias("country"),
        )
        .groupBy("skill_name", "country")
        .agg(
            F.count("*").alias("postings"),
            F.percentile_approx("salary_midpoint", quantiles, accuracy).alias("bands"),
        )
        .withColumns(
            {
                name: F.col("bands")[index]
                for index, name in enumerate(SALARY_PERCENTILES)
            }
        )
        .drop("bands")
    )


def salary_premium(postings: DataFrame, min_location_postings: int) -> DataFrame:
    """Compute each skill's median salary and its median ratio to the location's median salary.

    A ``pay_index`` of 1 means the skill pays in line with the local median.
    """
    midpoint = F.col("salary_midpoint")
    salaries = checkpointed(
        postings.filter(midpoint > 0).select(
            "posting_sk", *LOCATION_COLUMNS, "skills", midpoint.cast("double")
        )
    )
    location_medians = exact_percentiles(
        salaries, LOCATION_COLUMNS, "salary_midpoint", level=50
    )
    location_medians = location_medians.filter(F.col("count") >= min_location_postings)
    mentions = explode_skill_mentions(
        checkpointed(
            salted_lookup_join(
                salaries, location_medians, LOCATION_COLUMNS, ["posting_sk"], "inner"
            )
        )
    )

    measures = F.create_map(
        F.lit("median_salary"), midpoint, F.lit("pay_index"), midpoint / F.col("level")
    )
    unpivoted = mentions.select(
        "skill_name", F.explode(measures).alias("measure", "value")
    )
    skill_medians = (
        exact_percentiles(unpivoted, ["skill_name", "measure"], "value", median=50)
        .groupBy("skill_name")
        .pivot("measure", ["median_salary", "pay_index"])
        .max("median")
    )
    skill_counts = mentions.groupBy("skill_name").agg(
        F.count("*").alias("postings"),
        F.count_distinct(*LOCATION_COLUMNS).alias("places"),
    )
    return skill_counts.join(skill_medians, "skill_name")
