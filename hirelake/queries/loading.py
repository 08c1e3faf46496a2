"""Queries that load and maintain staging and the run log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.jobs import daily, ingest, load, maintain, model
from hirelake.plans.marts import FACTS, denormalize_postings
from hirelake.queries.inputs import read_landed, read_taxonomy
from hirelake.sources.schemas import RECORD_COUNTS
from hirelake.sources.scratch import written
from hirelake.sources.tables import read_table
from hirelake.sources.warehouse import Warehouse


def ingest_landed_batches(
    spark: SparkSession,
    data_dir: str,
    batch_id: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load the pending files, or the files of ``batch_id``, into staging.

    Returns one run log row per batch, with counts of fetched, rejected, duplicate and loaded
    records. A batch with an unreadable file is marked FAILED and loads nothing.
    """
    runs = ingest.ingest(
        Warehouse.at(spark, warehouse_dir, data_dir),
        read_landed(spark, data_dir),
        read_taxonomy(spark, data_dir),
        batch_id,
    )
    return runs.select("run_id", "status", *RECORD_COUNTS, "error_message")


def daily_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the daily pipeline: ingest, rebuild and test the marts, and audit the last batch.

    Returns one row per posting loaded from the landed files, read back from the rebuilt marts. Test
    and audit failures are logged; `hirelake.jobs.daily.refresh` reports them as an exit code.
    """
    warehouse = Warehouse.at(spark, warehouse_dir, data_dir)
    files = read_landed(spark, data_dir)
    daily.refresh(warehouse, files, read_taxonomy(spark, data_dir))
    staged_rows = ingest.read_staged_landing_rows(warehouse).join(
        files, "file_id", "left_semi"
    )
    loaded_keys = written(staged_rows.select(F.col("id").alias("posting_sk")))
    marts = model.read_marts(warehouse)
    marts |= {
        name: marts[name].join(loaded_keys, "posting_sk", "left_semi") for name in FACTS
    }
    return denormalize_postings(marts).select(
        "source_id",
        "batch_id",
        "title",
        "company_name",
        "city",
        "country",
        "date_id",
        "salary_midpoint",
        "skills",
    )


def staging_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the records that interrupted runs left in the load queue.

    Returns the rows inserted into staging: one per posting and batch not already present.
    """
    warehouse = Warehouse.at(spark, warehouse_dir, data_dir)
    inserted_rows = load.load_queue(
        warehouse, read_table(spark, data_dir, "load_queue")
    ).rows
    key_columns = ["pull_batch_id", "source_id"]
    return inserted_rows.select(*key_columns, *inserted_rows.drop(*key_columns).columns)


def run_log_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert pending start and finish events into the run log.

    Returns the full log, one row per run. Handles duplicate and out-of-order events.
    """
    warehouse = Warehouse.at(spark, warehouse_dir, data_dir)
    return load.apply_run_events(warehouse, read_table(spark, data_dir, "run_events"))


def retag_staged_postings(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill the skill tags in staging after a taxonomy change.

    Returns one row per staged row whose skills changed, with the skills added and removed.
    """
    warehouse = Warehouse.at(spark, warehouse_dir, data_dir)
    return maintain.retag(warehouse, read_taxonomy(spark, data_dir))


def partition_staging_by_quarter(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Partition staging by quarter of the posting date, to support date range queries.

    Returns one row per partition, with its bounds, row count and posting count.
    `hirelake.jobs.maintain.read_date_range` reads the table with partition pruning.
    """
    return maintain.partition_by_quarter(Warehouse.at(spark, warehouse_dir, data_dir))


def purge_failed_batches(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Delete the rows of FAILED runs from staging, so partial loads aren't treated as complete.

    Returns one row per deleted row, showing whether it was the posting's latest version and which
    version is now the latest.
    """
    return maintain.purge_failed_batches(Warehouse.at(spark, warehouse_dir, data_dir))
