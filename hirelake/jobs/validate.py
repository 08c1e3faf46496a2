"""Validate or replay landed files without loading them into staging."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.tagging import get_skill_category
from hirelake.plans import processing, validation
from hirelake.sources.quarantine import write_quarantine
from hirelake.sources.scratch import checkpointed
from hirelake.sources.taxonomy import load_skills
from hirelake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class ValidationResult(NamedTuple):
    reports: DataFrame
    valid_records: DataFrame
    quarantined: DataFrame
    unreadable_files: int

    @property
    def reasons(self) -> DataFrame:
        """The number of rejected records per failure reason."""
        return validation.count_by_reason(self.quarantined)


class ReplayResult(NamedTuple):
    postings: DataFrame
    valid: int
    duplicates: int
    processed: int


def validate(
    files: DataFrame, quarantine_dir: str, batch_column: str = "batch_name"
) -> ValidationResult:
    """Split landed files into valid and quarantined records, and report on each file.

    Rejected records and unreadable files are written as JSON, grouped by the file's ``batch_name``
    or by ``pull_batch_id``. Valid records are returned unchanged in the ``record`` column.
    """
    validated = validation.validate_records(files)
    # Only rejected records need their payload, so the checkpoint is much smaller than the input.
    payload = F.when(validation.is_rejected(), F.col("record"))
    results = checkpointed(validated.withColumn("record", payload))
    quarantined = validation.quarantine_entries(results)
    write_quarantine(quarantined, quarantine_dir, batch_column)
    if unreadable_count := results.filter(validation.is_unreadable()).count():
        log.warning("%d unreadable files went to %s", unreadable_count, quarantine_dir)
    valid_records = validated.filter(validation.is_valid()).drop(
        "body", "shape", "failure_reasons"
    )
    return ValidationResult(
        validation.summarize_files(results),
        valid_records,
        quarantined,
        unreadable_count,
    )


def replay(warehouse: Warehouse, files: DataFrame, taxonomy: DataFrame) -> ReplayResult:
    """Reprocess the whole landing zone into ``staging.processed_postings``.

    Applies the current rules and taxonomy, regardless of what is already staged.
    """
    skills = load_skills(taxonomy)
    adverts = processing.extract_advert_fields(
        validation.validate_records(files).filter(validation.is_valid())
    )
    table = warehouse.table("staging.processed_postings")
    table.replace(
        processing.process_adverts(processing.deduplicate_arrivals(adverts), skills)
        .withColumnRenamed("extracted_skills", "skills")
        .withColumn(
            "skill_categories",
            F.transform("skills", lambda s: get_skill_category(s, skills)),
        )
    )
    postings = table.read()
    valid, processed = postings.agg(
        F.zeroifnull(F.sum("arrivals")), F.count("*")
    ).first()
    log.info(
        "%d valid records: %d duplicates, %d processed",
        valid,
        valid - processed,
        processed,
    )
    return ReplayResult(postings.drop("arrivals"), valid, valid - processed, processed)
