"""Build, test and refresh the stored star schema."""

import logging
from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.status import FAIL
from hirelake.jobs.together import run_concurrently
from hirelake.operators.narrowing import narrowed_to
from hirelake.operators.salting import salted_lookup_join, with_group_aggregates
from hirelake.plans import declared_tests, marts
from hirelake.plans.declared_tests import STAR_SCHEMA_TESTS, ColumnTest
from hirelake.plans.postings import (
    VERSION_COLUMNS,
    is_new_advert,
    loaded_before,
    get_newer_versions,
)
from hirelake.sources.scratch import checkpointed
from hirelake.sources.warehouse import DELETE, INSERT, UPDATE, Table, Warehouse

log = logging.getLogger(__name__)

MARTS = (*marts.DIMENSIONS, *marts.FACTS)


class SchemaTestResults(NamedTuple):
    outcomes: DataFrame
    failed: int


def build_star_schema(
    warehouse: Warehouse, taxonomy: DataFrame, label: str = ""
) -> None:
    """Rebuild the six marts from a single snapshot of staging.

    Dimensions are written first, so an interrupted build leaves no new fact without its dimensions.
    If a ``label`` identifies the inputs, marts last built with that label are skipped.
    """
    staging = warehouse.staging.read()
    _build_dimensions(warehouse, staging, taxonomy, label)
    # Store the skill tags in the fact's files so versions are resolved once for both fact tables.
    fact = warehouse.table("marts.fct_postings").with_columns(
        "extracted_skills array<string>"
    )
    _replace(fact, marts.build_fact_with_skills(staging), label)
    _replace(
        warehouse.table("marts.fct_posting_skills"),
        marts.build_skill_bridge(fact.read()),
        label,
    )


def update_star_schema(
    warehouse: Warehouse, taxonomy: DataFrame, since: datetime
) -> None:
    """Rebuild the dimensions and merge rows staged at or after ``since`` into the fact tables.

    Equivalent to a full rebuild if the facts cover all earlier rows and staging was append-only.
    """
    _build_dimensions(warehouse, warehouse.staging.read(), taxonomy, label="")
    merge_fact(warehouse, since)
    merge_bridge(warehouse, since)


def _build_dimensions(
    warehouse: Warehouse, staging: DataFrame, taxonomy: DataFrame, label: str
) -> None:
    dimensions = marts.build_dimensions(staging, taxonomy)

    def write_dimension(name: str) -> None:
        _replace(warehouse.table(f"marts.{name}"), dimensions[name], label)

    run_concurrently(warehouse.spark, dimensions, write_dimension)


def _replace(table: Table, rows: DataFrame, label: str) -> None:
    if not label or table.labels()[-1:] != [label]:
        table.replace(rows, label)


def is_built(warehouse: Warehouse) -> bool:
    return all(warehouse.table(f"marts.{name}").exists() for name in MARTS)


def read_marts(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {name: warehouse.table(f"marts.{name}").read() for name in MARTS}


def read_models(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the staging view, the intermediate skills view and the stored marts, keyed by name."""
    staging = warehouse.staging.read()
    return {
        "stg_raw_postings": marts.staging_view(staging),
        "int_posting_skills_unnested": marts.explode_skills(staging),
        **read_marts(warehouse),
    }


def register_views(warehouse: Warehouse) -> None:
    """Register each model from `read_models` as a temporary view."""
    for name, df in read_models(warehouse).items():
        df.createOrReplaceTempView(name)


def run_schema_tests(
    warehouse: Warehouse, tests: Sequence[ColumnTest] = STAR_SCHEMA_TESTS
) -> SchemaTestResults:
    """Run the declared tests on staging, the run log and the models."""
    sources = {
        "raw_postings": warehouse.staging.read(),
        "ingest_runs": warehouse.runs.read(),
    }
    outcomes = checkpointed(
        declared_tests.outcomes(sources | read_models(warehouse), tests)
    )
    failed_tests = outcomes.filter(F.col("status") == FAIL).collect()
    for row in failed_tests:
        log.error(
            "%s of %s.%s: %d failures",
            row.test,
            row.model,
            row.column_name,
            row.failures,
        )
    return SchemaTestResults(outcomes, len(failed_tests))


def merge_fact(warehouse: Warehouse, since: datetime) -> DataFrame:
    """Upsert rows staged at or after ``since`` into the fact table, writing only changed rows.

    Returns the postings that were inserted or updated.
    """
    table = warehouse.table("marts.fct_postings")
    new_rows = warehouse.staging.read().filter(~loaded_before(since))
    action = F.when(is_new_advert(), INSERT).otherwise(UPDATE)
    existing = narrowed_to(table.read(), new_rows, ["source_id"])
    return table.merge(
        get_newer_versions(
            marts.fct_postings(new_rows), existing.select(*VERSION_COLUMNS)
        ),
        action,
    )


def merge_bridge(warehouse: Warehouse, since: datetime) -> DataFrame:
    """Incrementally update the bridge table for adverts staged at or after ``since``.

    Returns the bridge rows that changed, with their ``source_id`` and ``action``.
    """
    table = warehouse.table("marts.fct_posting_skills")
    staging = warehouse.staging.read()
    new_rows = staging.filter(~loaded_before(since))

    # Read every version of these adverts, since the bridge may reference any one of them.
    versions = narrowed_to(staging, new_rows, ["source_id"]).withColumnRenamed(
        "id", "posting_sk"
    )
    source_ids = new_rows.select("source_id").distinct()
    versions = checkpointed(
        salted_lookup_join(
            versions.select(*VERSION_COLUMNS),
            source_ids,
            ["source_id"],
            ["posting_sk"],
            "left_semi",
        )
    )
    latest_agg = (F.max, F.struct("loaded_at", "posting_sk"))
    versions = checkpointed(
        with_group_aggregates(
            versions, ["source_id"], ["posting_sk"], latest=latest_agg
        ).select(
            "posting_sk",
            "source_id",
            F.when(F.col("posting_sk") == F.col("latest.posting_sk"), INSERT)
            .otherwise(DELETE)
            .alias("action"),
        )
    )
    existing = narrowed_to(table.read(), versions, ["posting_sk"]).select(
        "posting_sk", "skill_name"
    )
    deletes = existing.join(versions.filter(F.col("action") == DELETE), "posting_sk")
    missing = versions.filter(F.col("action") == INSERT).join(
        existing, "posting_sk", "left_anti"
    )
    inserts = marts.fct_posting_skills(new_rows).join(missing, "posting_sk")
    changes = checkpointed(inserts.unionByName(deletes, allowMissingColumns=True))
    table.merge(changes, F.col("action"))
    return changes
