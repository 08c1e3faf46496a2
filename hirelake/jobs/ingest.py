"""Ingest landed files into staging and log one run per batch.

All new files are processed as one DataFrame, and each is parsed once into
``staging.landed_records``. Writes are ordered so the job can recover from a failure at any point:
open runs, quarantine rejected records, stage postings, finalize runs, and only then mark the files
as ingested. Each step is idempotent, so a restart adds only what is missing.

Apart from the staged row ids, the final state of staging and the run log does not depend on file
order or on how files are split across calls.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.status import FAILED, RUNNING, SUCCESS
from hirelake.functions.tagging import Skill
from hirelake.operators.ids import assign_new_ids
from hirelake.operators.narrowing import narrowed_to
from hirelake.operators.ranking import first_per_key
from hirelake.operators.salting import salted_lookup_join
from hirelake.plans import processing, validation
from hirelake.plans.processing import ARRIVAL_ORDER
from hirelake.sources.landing import query_slug
from hirelake.sources.schemas import RECORD_COUNTS
from hirelake.sources.scratch import checkpointed, discard, written
from hirelake.sources.tables import repartition_if_small
from hirelake.sources.taxonomy import load_skills
from hirelake.sources.warehouse import INSERT, UPDATE, Warehouse

_BATCH_KEY = ["pull_batch_id"]
_RECORD_KEY = ["file_id", "position"]
_RECORDS_TABLE = "staging.landed_records"


class Pull(NamedTuple):
    """Optional job board request parameters, which are not recorded in the landed files."""

    country_code: str | None = None
    page_number: int | None = None


def ingest(
    warehouse: Warehouse,
    files: DataFrame,
    taxonomy: DataFrame,
    batch_id: str | None = None,
    pull: Pull = Pull(),
) -> DataFrame:
    """Ingest the whole backlog, or only batch ``batch_id``, and return the matching run log rows.

    An advert is loaded from its first valid arrival, unless already staged from another source. A
    batch with an unreadable file fails and stages nothing. A new file reopens its batch.
    """
    warehouse.create_missing()
    ingested_files = warehouse.table("staging.ingested_files")
    ingested_files.create_if_missing()
    if batch_id is not None:
        files = files.filter(F.col("pull_batch_id") == batch_id)

    new_files = written(
        files.drop("body").join(ingested_files.read(), "file_id", "left_anti")
    )
    if new_file_count := new_files.count():
        batches = _summarize_batches(new_files).withColumns(
            {k: F.lit(v) for k, v in pull._asdict().items()}
        )
        _log_runs(warehouse, batches, F.lit(RUNNING))
        try:
            backlog = repartition_if_small(files)
            if new_file_count < files.count():
                backlog = backlog.join(new_files, "file_id", "left_semi")
            records = warehouse.table(_RECORDS_TABLE).append(
                parse_landed_records(backlog)
            )
            quarantine_rejected_records(warehouse, records)
            reports = checkpointed(
                validation.summarize_files(records).join(
                    new_files.drop(*_BATCH_KEY), "file_id"
                )
            )
            all_reports = ingested_files.read().unionByName(
                reports.select(ingested_files.empty().columns)
            )
            _stage_valid_batches(warehouse, records, all_reports, load_skills(taxonomy))
        except Exception as error:
            zero_counts = [F.lit(0)] * len(RECORD_COUNTS)
            _log_runs(warehouse, batches, F.lit(FAILED), zero_counts, F.lit(str(error)))
            raise
        _finalize_runs(warehouse, all_reports)
        ingested_files.append(reports)
        ingested_files.bundle_changes()
    discard(new_files)
    run_ids = files.select(F.col("pull_batch_id").alias("run_id")).distinct()
    return warehouse.runs.read().join(run_ids, "run_id", "left_semi")


def parse_landed_records(files: DataFrame) -> DataFrame:
    """Return each record's fields and validation result, with ``rejection`` set if quarantined."""
    validated = validation.validate_records(files)
    rejection = F.when(
        validation.is_quarantined(), F.struct(validation.quarantine_columns())
    )
    validation_columns = (
        "file_name",
        "shape",
        "failure_reasons",
        rejection.alias("rejection"),
    )
    return processing.extract_advert_fields(validated, *validation_columns)


def quarantine_rejected_records(warehouse: Warehouse, records: DataFrame) -> None:
    """Quarantine rejected rows from `parse_landed_records`, skipping files already in the table."""
    table = warehouse.table("staging.quarantine")
    table.create_if_missing()
    entries = records.filter(validation.is_quarantined()).select(
        *_BATCH_KEY,
        *_RECORD_KEY,
        "rejection.*",
        F.current_timestamp().alias("quarantined_at"),
    )
    table.append(entries.join(table.read(), "file_id", "left_anti"))
    table.bundle_changes()


def stage_first_arrivals(
    warehouse: Warehouse,
    adverts: DataFrame,
    existing: DataFrame,
    skills: Sequence[Skill],
) -> None:
    """Upsert each advert's first arrival if it is new or earlier than its row in ``existing``.

    `processing.filter_new_or_earlier_arrivals` compares ids only, so text is shuffled just for the
    selected rows. ``adverts`` should be backed by Parquet, as it is read three times.
    """
    arrivals = adverts.select("source_id", *ARRIVAL_ORDER)
    first_arrivals = first_per_key(arrivals, ["source_id"], ARRIVAL_ORDER)
    to_stage = processing.filter_new_or_earlier_arrivals(
        first_arrivals, narrowed_to(existing, arrivals, ["source_id"])
    )
    with_ids = assign_new_ids(to_stage, warehouse.staging.read(), "id", ["source_id"])
    is_update = F.col("staged_id").isNotNull()
    upsert_keys = written(
        with_ids.select(
            *_RECORD_KEY, "staged_id", F.coalesce("staged_id", "id").alias("id")
        )
    )
    rows = processing.process_adverts(adverts.join(upsert_keys, _RECORD_KEY), skills)
    upsert_count, update_count = upsert_keys.agg(
        F.count("*"), F.count_if(is_update)
    ).first()
    if update_count:
        warehouse.staging.merge(rows, F.when(is_update, UPDATE).otherwise(INSERT))
    elif upsert_count:
        warehouse.staging.append(rows)
    discard(upsert_keys)
    warehouse.staging.bundle_changes()


def read_staged_landing_rows(warehouse: Warehouse) -> DataFrame:
    """Return the staged rows that came from the landing zone."""
    return warehouse.staging.read().filter(F.col("file_id").isNotNull())


def _summarize_batches(files: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate landing times and search terms per batch, plus any extra ``aggregates``."""
    term = F.translate(query_slug("file_name"), "-", " ")
    terms = F.array_join(F.sort_array(F.collect_set(term)), ", ")
    return files.groupBy(F.col("pull_batch_id").alias("run_id")).agg(
        F.min("landed_at").alias("started_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.nullif(terms, F.lit("")).alias("query_term"),
        *aggregates,
    )


def _stage_valid_batches(
    warehouse: Warehouse,
    records: DataFrame,
    reports: DataFrame,
    skills: Sequence[Skill],
) -> None:
    """Stage records from fully readable batches. ``reports`` must cover all files seen so far.

    A late-arriving unreadable file invalidates a previously loaded batch. Its adverts are restaged
    from their next arrivals before its rows are deleted, so an interruption cannot lose an advert.
    """
    failed_batches = written(
        reports.filter(~F.col("readable")).select(*_BATCH_KEY).distinct()
    )
    adverts = records.filter(validation.is_valid())
    existing = warehouse.staging.read()
    invalidated = salted_lookup_join(
        read_staged_landing_rows(warehouse),
        failed_batches,
        _BATCH_KEY,
        ["file_id"],
        "left_semi",
    )
    if needs_delete := not invalidated.isEmpty():
        history = warehouse.table(_RECORDS_TABLE).read().filter(validation.is_valid())
        candidates = history.join(
            written(invalidated.select("source_id")), "source_id", "left_semi"
        )
        adverts = written(adverts.unionByName(candidates).dropDuplicates(_RECORD_KEY))
        existing = existing.join(invalidated.select("id"), "id", "left_anti")
    valid_adverts = salted_lookup_join(
        adverts, failed_batches, _BATCH_KEY, ["file_id"], "left_anti"
    )
    stage_first_arrivals(warehouse, valid_adverts, existing, skills)
    if needs_delete:
        warehouse.staging.delete(invalidated)
    discard(failed_batches)


def _finalize_runs(warehouse: Warehouse, reports: DataFrame) -> None:
    """Finalize open runs and refresh the counts of earlier runs that gained or lost adverts.

    Loaded rows are counted directly in staging, so rows from an interrupted attempt are included.
    """
    unreadable_name = F.min(F.when(~F.col("readable"), validation.batch_name()))
    outcomes = _summarize_batches(
        reports.join(
            read_staged_landing_rows(warehouse).groupBy("file_id").count(),
            "file_id",
            "left",
        ),
        F.sum("total_records").alias("fetched"),
        F.sum("passed_records").alias("passed"),
        F.zeroifnull(F.sum("count")).alias("loaded"),
        F.concat(F.lit(f"{validation.UNREADABLE_FILE}: "), unreadable_name).alias(
            "error"
        ),
    )
    logged_runs = warehouse.runs.read().select(
        "run_id", "status", "records_loaded", *Pull._fields
    )
    fetched = F.col("fetched")
    passed = F.col("passed")
    loaded = F.col("loaded")
    status = F.col("status")
    succeeded = F.col("error").isNull()
    needs_update = (status == RUNNING) | (
        (status == SUCCESS) & (F.col("records_loaded") != loaded)
    )
    counts = (fetched, passed, fetched - passed, passed - loaded, loaded)
    _log_runs(
        warehouse,
        outcomes.join(logged_runs, "run_id").filter(needs_update),
        F.when(succeeded, SUCCESS).otherwise(FAILED),
        [F.when(succeeded, count).otherwise(0) for count in counts],
        F.col("error"),
    )
    warehouse.runs.bundle_changes()


def _log_runs(
    warehouse: Warehouse,
    batches: DataFrame,
    status: Column,
    counts: list[Column] | None = None,
    error: Column | None = None,
) -> None:
    """Upsert one run per batch, using file landing times so that a rerun logs the same row."""
    runs = batches.withColumns(
        {
            "completed_at": F.when(status != RUNNING, F.col("last_landed_at")),
            **dict(zip(RECORD_COUNTS, counts or [F.lit(None)] * len(RECORD_COUNTS))),
            "status": status,
            "error_message": F.lit(error),
        }
    )
    warehouse.runs.upsert(runs)
