"""Table maintenance: compaction, statistics, retagging, partitioning and purging failed loads."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.dates import quarter_or_undated, year_quarter
from hirelake.functions.status import FAILED
from hirelake.jobs.together import run_concurrently
from hirelake.operators.narrowing import narrowed_to
from hirelake.operators.salting import salted_lookup_join
from hirelake.plans.postings import get_latest_versions
from hirelake.plans.processing import with_skills
from hirelake.plans.statistics import column_statistics
from hirelake.plans.taxonomy_fit import tag_changes
from hirelake.sources.scratch import written
from hirelake.sources.tables import repartition_if_small
from hirelake.sources.taxonomy import load_skills
from hirelake.sources.warehouse import Warehouse

MAINTAINED_TABLES = (
    "staging.raw_postings",
    "marts.fct_postings",
    "marts.fct_posting_skills",
)

_QUARTER_PARTITIONED_TABLE = "staging.raw_postings_by_quarter"


def compact_and_analyze(
    warehouse: Warehouse, names: Sequence[str] = MAINTAINED_TABLES
) -> DataFrame:
    """Compact the tables, replace their rows in ``monitoring.column_statistics``, and return those.

    Afterwards no live file holds a replaced or deleted row. A table changes over in one step, and
    its `obsolete_folders` stay for readers that are still running.
    """

    def maintain_table(name: str) -> DataFrame:
        table = warehouse.table(name)
        table.compact()
        stats = column_statistics(table.read().drop("file_id", "position"))
        return stats.withColumn("table_name", F.lit(name))

    all_stats = reduce(
        DataFrame.union,
        run_concurrently(warehouse.spark, names, maintain_table).values(),
    )
    return warehouse.table("monitoring.column_statistics").upsert(all_stats)


def retag(warehouse: Warehouse, taxonomy: DataFrame) -> DataFrame:
    """Rewrite staging with tags from the current taxonomy; return the rows whose skills changed."""
    before = warehouse.staging.read()
    retagged = with_skills(
        repartition_if_small(before), load_skills(taxonomy), "extracted_skills"
    )
    warehouse.staging.replace(retagged)
    return tag_changes(before, warehouse.staging.read())


def partition_by_quarter(warehouse: Warehouse) -> DataFrame:
    """Write a copy of staging partitioned by posting quarter and return per-partition statistics.

    The write needs no shuffle: staging is roughly time-ordered, so each task writes to few
    partitions, and a large partition is written by many tasks.
    """
    table = warehouse.table(_QUARTER_PARTITIONED_TABLE)
    staging = warehouse.staging.read()
    table.replace(staging.withColumn("year_quarter", quarter_or_undated("date_id")))
    quarter_start = F.trunc(F.min("date_id"), "quarter")
    by_quarter = table.read().groupBy("year_quarter")
    return by_quarter.agg(
        quarter_start.alias("range_start"),
        F.add_months(quarter_start, 3).alias("range_end"),
        F.min("date_id").alias("first_date"),
        F.max("date_id").alias("last_date"),
        F.count("*").alias("row_count"),
        F.count_distinct("source_id").alias("adverts"),
    )


def read_date_range(warehouse: Warehouse, start: date, end: date) -> DataFrame:
    """Read rows posted from ``start`` to ``end`` inclusive, using partition pruning by quarter."""
    partition_filter = F.col("year_quarter").between(
        year_quarter(F.lit(start)), year_quarter(F.lit(end))
    )
    rows = warehouse.table(_QUARTER_PARTITIONED_TABLE).read()
    return rows.filter(partition_filter & F.col("date_id").between(start, end))


def purge_failed_batches(warehouse: Warehouse) -> DataFrame:
    """Delete rows from failed runs; return each with its advert's latest remaining version id."""
    staging = warehouse.staging.read().select(
        "id", "pull_batch_id", "source_id", "loaded_at"
    )
    failed_runs = warehouse.runs.read().filter(F.col("status") == FAILED)
    failed_batches = written(failed_runs.select(F.col("run_id").alias("pull_batch_id")))
    purged = written(
        salted_lookup_join(
            staging, failed_batches, ["pull_batch_id"], ["id"], "left_semi"
        )
    )
    warehouse.staging.delete(purged)

    def get_latest_ids(df: DataFrame, id_alias: str) -> DataFrame:
        affected = narrowed_to(df, purged, ["source_id"])
        return get_latest_versions(affected).select(
            "source_id", F.col("id").alias(id_alias)
        )

    version_ids = get_latest_ids(staging, "former_id").join(
        get_latest_ids(warehouse.staging.read(), "remaining_id"), "source_id", "left"
    )
    return salted_lookup_join(purged, version_ids, ["source_id"], ["id"]).select(
        "id",
        "pull_batch_id",
        "source_id",
        (F.col("id") == F.col("former_id")).alias("was_current"),
        "remaining_id",
    )
