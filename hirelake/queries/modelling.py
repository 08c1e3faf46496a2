"""Queries that compute the star schema models, write them and refresh them incrementally."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.jobs import model
from hirelake.plans import marts
from hirelake.plans.postings import loaded_before
from hirelake.queries import CUTOFF
from hirelake.queries.inputs import read_staging, read_taxonomy
from hirelake.sources.warehouse import Warehouse


def stg_raw_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the staging columns for use by downstream models.

    Returns one row per staged row, including superseded versions.
    """
    return marts.staging_view(read_staging(spark, data_dir))


def posting_skills_unnested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the stored skill tags into rows and normalize them.

    Returns one row per staged row and tag, including superseded versions, with the tag's position.
    """
    return marts.explode_skills(read_staging(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension, with calendar attributes for grouping postings.

    Returns one row per distinct posting date across all staged versions.
    """
    return marts.dim_date(read_staging(spark, data_dir))


def dim_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the company dimension, deduplicating names that differ only in case or padding.

    Returns one row per normalized name, with a display name and a stable surrogate key.
    """
    return marts.dim_company(read_staging(spark, data_dir))


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension, deduplicating variants of the same location.

    Returns one row per normalized city, state and country; missing values default to 'unknown'.
    """
    return marts.dim_location(read_staging(spark, data_dir))


def dim_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the skill dimension from the tags of all staged versions, with each skill's category.

    Returns one row per normalized skill; skills no longer in the taxonomy get the category 'other'.
    """
    taxonomy = read_taxonomy(spark, data_dir)
    return marts.dim_skill(read_staging(spark, data_dir), taxonomy)


def fct_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the postings fact table, the source of all posting counts.

    Returns the latest version of each posting, with dimension keys, salary and skill count.
    """
    return marts.fct_postings(read_staging(spark, data_dir))


def fct_posting_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table used to count postings by skill.

    Returns one row per fact table posting and distinct skill, with the posting's dimension keys.
    """
    return marts.fct_posting_skills(read_staging(spark, data_dir))


def build_star_schema(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run a full refresh of the dimension, fact and bridge tables from current staging data.

    Returns one row per posting with its company, location, quarter and skills, by joining the
    written tables on their keys.
    """
    warehouse = Warehouse.at(spark, warehouse_dir, data_dir)
    model.build_star_schema(warehouse, read_taxonomy(spark, data_dir))
    return marts.denormalize_postings(model.read_marts(warehouse)).select(
        "posting_sk",
        "source_id",
        "company_display_name",
        "city_display",
        "country_display",
        "year_quarter",
        "salary_midpoint",
        F.col("skill_display_names").alias("skills"),
        "categories",
    )


def star_schema_tests(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the marts and test uniqueness, nulls, accepted values and referential integrity.

    Returns one row for each of the 32 tests. Failures are also logged as errors.
    """
    warehouse = Warehouse.at(spark, warehouse_dir, data_dir)
    model.build_star_schema(warehouse, read_taxonomy(spark, data_dir))
    return model.run_schema_tests(warehouse).outcomes


def merge_fact_increment(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = CUTOFF,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Upsert rows staged since ``cutoff`` into the fact table and return each posting's action.

    A missing fact table is first initialized from the rows loaded before the cutoff. ``action`` is
    computed against the snapshot at the cutoff, so it is stable across reruns.
    """
    warehouse = Warehouse.at(spark, warehouse_dir, data_dir)
    staging = warehouse.staging.read()
    fact = warehouse.table("marts.fct_postings")
    snapshot = marts.fct_postings(staging.filter(loaded_before(cutoff)))
    if not fact.exists():
        fact.replace(snapshot)
        snapshot = fact.read()
    model.merge_fact(warehouse, cutoff)

    previous_sk = F.col("previous_posting_sk")
    action = (
        F.when(previous_sk.isNull(), "inserted")
        .when(previous_sk == F.col("posting_sk"), "kept")
        .otherwise("updated")
    )
    snapshot_keys = snapshot.select(
        "source_id", F.col("posting_sk").alias("previous_posting_sk")
    )
    merged = fact.read().join(snapshot_keys, "source_id", "left")
    return merged.select(
        "source_id",
        "posting_sk",
        previous_sk,
        action.alias("action"),
        "title",
        "company_sk",
        "salary_midpoint",
        "skill_count",
        "loaded_at",
    )


def merge_bridge_increment(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = CUTOFF,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Merge rows staged since ``cutoff`` into the bridge table and return the deletes and inserts.

    A missing bridge table is first initialized from the rows loaded before the cutoff.
    """
    warehouse = Warehouse.at(spark, warehouse_dir, data_dir)
    staging = warehouse.staging.read()
    bridge = warehouse.table("marts.fct_posting_skills")
    if not bridge.exists():
        bridge.replace(marts.fct_posting_skills(staging.filter(loaded_before(cutoff))))
    changes = model.merge_bridge(warehouse, cutoff)
    return changes.select("posting_sk", "skill_name", "source_id", "action")
