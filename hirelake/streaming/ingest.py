"""Ingest landed files as they arrive."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hirelake.jobs.ingest import (
    parse_landed_records,
    quarantine_rejected_records,
    stage_first_arrivals,
)
from hirelake.plans import validation
from hirelake.sources.landing import read_empty_files, stream_folder
from hirelake.sources.scratch import discard, written
from hirelake.sources.tables import repartition_if_small
from hirelake.sources.taxonomy import load_skills
from hirelake.sources.warehouse import Warehouse
from hirelake.streaming import sinks


def ingest_landing(
    warehouse: Warehouse,
    files: DataFrame,
    taxonomy: DataFrame,
    every: str | None = None,
    overlooked: Callable[[], DataFrame] | None = None,
) -> StreamingQuery:
    """Quarantine invalid records and stage the first valid occurrence of each new posting.

    Unreadable files are quarantined without affecting other files. Postings are deduplicated
    against the staging table, so deduplication has no time limit and needs no streaming state.
    ``overlooked`` returns files the streaming source skips, which are added to each micro-batch.
    """
    skills = load_skills(taxonomy)

    def process_batch(batch: DataFrame, _: int) -> None:
        batch = batch.union(overlooked()) if overlooked else batch
        records = written(parse_landed_records(repartition_if_small(batch)))
        quarantine_rejected_records(warehouse, records)
        valid_records = records.filter(validation.is_valid())
        stage_first_arrivals(warehouse, valid_records, warehouse.staging.read(), skills)
        discard(records)

    return sinks.start(files, warehouse, "staging.raw_postings", process_batch, every)


def ingest_folder(
    warehouse: Warehouse, json_dir: str, taxonomy: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Run `ingest_landing` on the JSON files under a directory, including zero-byte files."""
    spark = warehouse.spark
    files = stream_folder(spark, json_dir)
    return ingest_landing(
        warehouse,
        files,
        taxonomy,
        every,
        overlooked=lambda: read_empty_files(spark, json_dir),
    )
