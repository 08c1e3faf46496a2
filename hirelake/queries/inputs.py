"""Shared readers that load query inputs from a data directory or from warehouse tables."""

from pyspark.sql import DataFrame, SparkSession

from hirelake.jobs.model import read_marts
from hirelake.plans import marts
from hirelake.plans.postings import current_postings
from hirelake.session import allow_duplicate_json_keys
from hirelake.sources.landing import read_folder
from hirelake.sources.tables import read_table, stream_table
from hirelake.sources.warehouse import Warehouse


def read_landed(
    spark: SparkSession, data_dir: str, json_dir: str | None = None
) -> DataFrame:
    allow_duplicate_json_keys(spark)
    return (
        read_folder(spark, json_dir)
        if json_dir
        else read_table(spark, data_dir, "landed_files")
    )


def stream_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    allow_duplicate_json_keys(spark)
    return stream_table(spark, data_dir, "landed_files")


def read_source(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Read the staging table or a log table by its schema-qualified warehouse name."""
    if warehouse_dir:
        return Warehouse(spark, warehouse_dir).table(table_name).read()
    return read_table(spark, data_dir, table_name.partition(".")[2])


def read_staging(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    return read_source(spark, data_dir, "staging.raw_postings", warehouse_dir)


def read_postings(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Read the latest version of each posting. Warehouse marts are already deduplicated."""
    if warehouse_dir:
        return marts.denormalize_postings(read_marts(Warehouse(spark, warehouse_dir)))
    return current_postings(read_staging(spark, data_dir))


def read_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "skill_taxonomy")


def read_skills(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    if warehouse_dir:
        return Warehouse(spark, warehouse_dir).table("marts.dim_skill").read()
    return marts.dim_skill(
        read_staging(spark, data_dir), read_taxonomy(spark, data_dir)
    )


def read_categories(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Read the ``skill`` to ``category`` lookup table."""
    if warehouse_dir:
        return marts.get_skill_categories(read_skills(spark, data_dir, warehouse_dir))
    return read_taxonomy(spark, data_dir)
