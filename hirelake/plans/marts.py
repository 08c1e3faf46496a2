"""The star schema: four dimensions, the posting fact table and the skill bridge table.

Surrogate keys are hashes of canonical names, so facts compute their foreign keys without joins.
No dimension can fan out or drop a posting, and keys are stable across rebuilds.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions import dates, names
from hirelake.functions.names import LOCATION_COLUMNS, display_name, surrogate_key
from hirelake.operators.salting import salted_lookup_join
from hirelake.plans.postings import get_latest_versions, salary_midpoint, with_category

DIMENSIONS = ("dim_date", "dim_company", "dim_location", "dim_skill")
FACTS = ("fct_postings", "fct_posting_skills")


def staging_view(staging: DataFrame) -> DataFrame:
    """Return staging with model column names, dropping rows with a null source id or title."""
    return _rename_staging_columns(staging.dropna(subset=["source_id", "title"]))


def _rename_staging_columns(staging: DataFrame) -> DataFrame:
    """Select staging columns under the names used by the models.

    Models skip the null filter in `staging_view`, which would force each to scan the title column.
    No loader stages such rows, and the declared data tests report any that appear.
    """
    return staging.selectExpr(
        "id AS posting_sk",
        "source_id",
        "pull_batch_id AS batch_id",
        "title",
        "company AS company_name",
        "location_raw",
        *LOCATION_COLUMNS,
        "posted_date AS posted_at",
        "date_id AS post_date",
        "salary_min",
        "salary_max",
        "description",
        "extracted_skills",
        "loaded_at",
    )


def explode_skills(staging: DataFrame) -> DataFrame:
    """Explode each staged row's skill tags, dropping blanks but preserving original positions."""
    tags = _rename_staging_columns(staging).select(
        "posting_sk",
        "source_id",
        F.posexplode("extracted_skills").alias("place", "tag"),
    )
    return tags.filter(F.trim("tag") != "").select(
        "posting_sk",
        "source_id",
        names.canonical("tag").alias("skill_name"),
        (F.col("place") + 1).alias("skill_position"),
    )


def dim_date(staging: DataFrame) -> DataFrame:
    """Return one row per distinct posting date across all advert versions."""
    day = F.col("date_id")
    days = staging.select(day).dropna().distinct()
    return days.select(
        day,
        F.year(day).alias("year"),
        F.month(day).alias("month_num"),
        F.date_format(day, "MMMM").alias("month_name"),
        F.quarter(day).alias("quarter"),
        F.weekofyear(day).alias("iso_week"),
        (F.dayofweek(day) - 1).alias("day_of_week"),
        F.date_format(day, "EEEE").alias("day_name"),
        dates.year_quarter(day).alias("year_quarter"),
        dates.year_month(day).alias("year_month"),
        (F.weekday(day) >= 5).alias("is_weekend"),
    )


def dim_company(staging: DataFrame) -> DataFrame:
    """Return one row per company, ignoring case and surrounding whitespace."""
    companies = staging.select(names.company_name("company").alias("company_name"))
    return (
        companies.dropna()
        .distinct()
        .select(
            surrogate_key("company_name").alias("company_sk"),
            "company_name",
            display_name("company_name").alias("company_display_name"),
        )
    )


def dim_location(staging: DataFrame) -> DataFrame:
    """Return one row per city, state and country, with the raw location that sorts first."""
    locations = staging.groupBy(
        *[names.place_name(column).alias(column) for column in LOCATION_COLUMNS]
    )
    return locations.agg(F.min("location_raw").alias("location_raw")).select(
        surrogate_key(*LOCATION_COLUMNS).alias("location_sk"),
        *LOCATION_COLUMNS,
        display_name("city").alias("city_display"),
        display_name("state").alias("state_display"),
        F.upper("country").alias("country_display"),
        "location_raw",
    )


def staged_skills(staging: DataFrame) -> DataFrame:
    """Return the distinct skills across all advert versions, with their surrogate keys."""
    skills = explode_skills(staging).select("skill_name").distinct()
    return skills.withColumn("skill_sk", surrogate_key("skill_name"))


def dim_skill(staging: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Return `staged_skills` with categories, using 'other' for skills not in the taxonomy."""
    return with_category(staged_skills(staging), taxonomy).select(
        "skill_sk",
        "skill_name",
        display_name("skill_name").alias("skill_display_name"),
        "skill_category",
    )


def _dimension_keys() -> list[Column]:
    return [
        surrogate_key(names.company_name("company_name")).alias("company_sk"),
        surrogate_key(*map(names.place_name, LOCATION_COLUMNS)).alias("location_sk"),
        F.col("post_date").alias("date_id"),
    ]


def fct_postings(staging: DataFrame) -> DataFrame:
    """Return one row per advert, from its latest version."""
    return build_fact_with_skills(staging).drop("extracted_skills")


def build_fact_with_skills(staging: DataFrame) -> DataFrame:
    """Build `fct_postings` plus ``extracted_skills``, the only input the bridge table needs."""
    return _rename_staging_columns(get_latest_versions(staging)).select(
        "posting_sk",
        "source_id",
        "batch_id",
        "title",
        *_dimension_keys(),
        "posted_at",
        "salary_min",
        "salary_max",
        salary_midpoint().alias("salary_midpoint"),
        F.zeroifnull(F.array_size("extracted_skills")).alias("skill_count"),
        "description",
        "loaded_at",
        "extracted_skills",
    )


def fct_posting_skills(staging: DataFrame) -> DataFrame:
    """Return one row per current posting and skill, with the skill's first tag position."""
    return build_skill_bridge(build_fact_with_skills(staging))


def build_skill_bridge(fact: DataFrame) -> DataFrame:
    """The `fct_posting_skills` of a `tagged_fact`, without a shuffle."""
    return (
        fact.withColumn("tags", F.transform("extracted_skills", names.canonical))
        .withColumn("skill_name", F.explode(F.array_distinct("tags")))
        .filter(F.col("skill_name") != "")
        .select(
            "posting_sk",
            surrogate_key("skill_name").alias("skill_sk"),
            "company_sk",
            "location_sk",
            "date_id",
            "skill_name",
            F.array_position("tags", F.col("skill_name"))
            .cast("int")
            .alias("skill_position"),
        )
    )


def build_dimensions(staging: DataFrame, taxonomy: DataFrame) -> dict[str, DataFrame]:
    """Build the four dimensions, keyed by name. Each reads only the staging columns it needs."""
    return {
        "dim_date": dim_date(staging),
        "dim_company": dim_company(staging),
        "dim_location": dim_location(staging),
        "dim_skill": dim_skill(staging, taxonomy),
    }


def get_skill_categories(dim_skill: DataFrame) -> DataFrame:
    """Return the ``skill`` to ``category`` mapping as of when the dimension was built."""
    return dim_skill.selectExpr("skill_name AS skill", "skill_category AS category")


def denormalize_postings(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Join the fact table to all its dimensions and collect ``skills`` in tag order."""
    skill_struct = F.struct(
        "skill_position", "skill_name", "skill_display_name", "skill_category"
    )
    skill_lookup = marts["dim_skill"].drop("skill_name")
    skills = (
        salted_lookup_join(
            marts["fct_posting_skills"],
            skill_lookup,
            ["skill_sk"],
            ["posting_sk"],
            "inner",
        )
        .groupBy("posting_sk")
        .agg(F.sort_array(F.collect_list(skill_struct)).alias("tags"))
    )
    # Deduplicate on the join key: locations whose names contain the key separator can collide.
    locations = marts["dim_location"].groupBy("location_sk")
    locations = locations.agg(
        F.min(F.struct(*marts["dim_location"].columns[1:])).alias("place")
    )

    def get_tag_values(attribute: str) -> Column:
        return F.coalesce(F.col("tags")[attribute], F.array())

    # Salt the joins: the fact table can be heavily skewed toward one date, location or agency.
    fact = marts["fct_postings"]
    for key, dimension in (
        ("date_id", marts["dim_date"]),
        ("location_sk", locations.select("location_sk", "place.*")),
        ("company_sk", marts["dim_company"]),
    ):
        fact = salted_lookup_join(fact, dimension, [key], ["posting_sk"])
    return (
        fact.join(skills, "posting_sk", "left")
        .withColumns(
            {
                "skills": get_tag_values("skill_name"),
                "skill_display_names": get_tag_values("skill_display_name"),
                "categories": F.sort_array(
                    F.array_distinct(get_tag_values("skill_category"))
                ),
            }
        )
        .drop("tags")
    )
