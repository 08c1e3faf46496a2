"""Queries that refresh a warehouse and then report on its tables.

Each query unions several results into one DataFrame. Use `hirelake.jobs.serve` to get the results
with all their columns and without loading new data.
"""

from collections.abc import Mapping
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hirelake.jobs import daily, maintain, serve
from hirelake.jobs.ingest import Pull
from hirelake.plans.dashboard import SkillRequest
from hirelake.queries import modelling
from hirelake.queries.inputs import read_landed, read_taxonomy
from hirelake.sources.warehouse import Warehouse

SERVED_AT = datetime(2026, 12, 15, 12, tzinfo=timezone.utc)

# Shared output schemas, and each result's source columns mapped to them by position.
_PANEL_ROW_SCHEMA = "label string, detail string, volume bigint, value double"
_PANEL_COLUMNS = {
    "overview": ("name", None, None, "figure"),
    "skills": (
        "skill_display_name",
        "skill_category",
        "posting_count",
        "market_penetration_pct",
    ),
    "search": ("skill_name", "skill_category", "posting_count", "avg_midpoint_salary"),
    "categories": ("skill_category", None, "total_mentions", "avg_salary"),
    "pairs": ("skill_a", "skill_b", "pair_count", "share_of_top_pct"),
    "companies": ("company_name", "top_skills", "active_postings", "avg_salary"),
    "cities": ("city", "country", "posting_count", "avg_salary"),
}
_HEALTH_ROW_SCHEMA = """label string, status string, logged_at timestamp, value double,
    country_code string, page_number int,
    checks_passed bigint, checks_warned bigint, checks_failed bigint"""
_RUN_DETAIL_COLUMNS = (*Pull._fields, "checks_passed", "checks_warned", "checks_failed")
_SECTION_COLUMNS = {
    "runs": ("run_id", "status", "started_at", "records_loaded", *_RUN_DETAIL_COLUMNS),
    "checks": ("check_name", "status", "executed_at", "observed_value"),
    "anomalies": ("check_name", "status", "executed_at", "observed_value"),
    "tables": ("table_name", None, None, "row_count"),
    "reasons": ("reason", None, None, "records"),
}


def _union_report_sections(
    results: Mapping[str, DataFrame],
    section_column: str,
    line: str,
    source_columns: Mapping[str, tuple],
) -> DataFrame:
    schema = StructType.fromDDL(line)

    def align_to_schema(section: str) -> DataFrame:
        column_map = dict(zip(schema.names, source_columns[section]))
        columns = [
            F.expr(column_map.get(f.name) or "NULL").cast(f.dataType).alias(f.name)
            for f in schema
        ]
        return results[section].select(
            F.lit(section).alias(section_column), "rank", *columns
        )

    return reduce(DataFrame.union, map(align_to_schema, results))


def _refresh_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, pull: Pull = Pull()
) -> Warehouse:
    warehouse = Warehouse.at(spark, warehouse_dir, data_dir)
    daily.refresh(
        warehouse, read_landed(spark, data_dir), read_taxonomy(spark, data_dir), pull
    )
    return warehouse


def warehouse_dashboard(
    spark: SparkSession,
    data_dir: str,
    category: str = "Database",
    search: str = "r",
    sort: str = "salary-desc",
    as_of: datetime = SERVED_AT,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Run the daily job and build all dashboard panels from the refreshed marts.

    Returns one row per panel and rank, with the overview metrics unpivoted into rows. The 'search'
    panel lists the skills in ``category`` that contain ``search``, ordered by ``sort``.
    """
    warehouse = _refresh_warehouse(spark, data_dir, warehouse_dir)
    panels = serve.build_panels(
        warehouse, request=SkillRequest(category, search, sort), as_of=as_of
    )
    metrics = [
        F.struct(F.lit(rank), F.lit(name), F.col(name).cast("double").alias("figure"))
        for rank, name in enumerate(panels["overview"].columns, start=1)
    ]
    panels["overview"] = panels["overview"].select(
        F.inline(F.array(*metrics)).alias("rank", "name", "figure")
    )
    return _union_report_sections(panels, "panel", _PANEL_ROW_SCHEMA, _PANEL_COLUMNS)


def warehouse_health_report(
    spark: SparkSession,
    data_dir: str,
    country_code: str = "gb",
    page_number: int = 1,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Run the daily job for a country and page, then build the warehouse health report.

    Returns one row per section and rank, covering the latest runs, checks and anomalies, table row
    counts, and all rejection reasons.
    """
    warehouse = _refresh_warehouse(
        spark, data_dir, warehouse_dir, Pull(country_code, page_number)
    )
    return _union_report_sections(
        serve.build_health_report(warehouse),
        "section",
        _HEALTH_ROW_SCHEMA,
        _SECTION_COLUMNS,
    )


def warehouse_maintenance(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge new rows into the fact and bridge tables, then compact and analyze them and staging.

    Returns one row per table and column, with row, null and distinct counts and the average text
    length in bytes.
    """
    warehouse = Warehouse.at(spark, warehouse_dir, data_dir)
    for merge in (modelling.merge_fact_increment, modelling.merge_bridge_increment):
        merge(spark, data_dir, warehouse_dir=warehouse.root)
    return maintain.compact_and_analyze(warehouse)
