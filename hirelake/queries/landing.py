"""Landing zone queries. None of them modify ``staging.raw_postings``."""

from pyspark.sql import DataFrame, SparkSession

from hirelake.jobs import validate
from hirelake.plans import landing_profile, processing, validation
from hirelake.queries.inputs import read_landed, read_staging, read_taxonomy
from hirelake.sources.landing import explode_records
from hirelake.sources.scratch import new_scratch_folder
from hirelake.sources.tables import repartition_if_small
from hirelake.sources.taxonomy import load_skills
from hirelake.sources.warehouse import Warehouse


def _read_landed_files(
    spark: SparkSession, data_dir: str, json_dir: str | None = None
) -> DataFrame:
    return repartition_if_small(read_landed(spark, data_dir, json_dir))


def _read_all_adverts(spark: SparkSession, data_dir: str) -> DataFrame:
    return processing.extract_advert_fields(
        explode_records(_read_landed_files(spark, data_dir))
    )


def landing_file_inventory(
    spark: SparkSession, data_dir: str, json_dir: str | None = None
) -> DataFrame:
    """List the files in the landing zone before loading them.

    Returns one row per file, including unreadable ones, with its record count and the date and
    search term parsed from its name. If ``json_dir`` is set, reads the JSON files there instead of
    the landed_files table.
    """
    return landing_profile.file_inventory(_read_landed_files(spark, data_dir, json_dir))


def landed_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the schema of the job board's records by landing date.

    Returns one row per day, top-level field and JSON type. A new field or a change in a field's
    share indicates schema drift at the source.
    """
    return landing_profile.field_types(_read_landed_files(spark, data_dir))


def search_term_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify redundant search terms that fetch the same postings.

    Returns one row per pair of terms, with the valid posting count of each, the size of their
    intersection and their Jaccard index.
    """
    return landing_profile.search_term_overlap(_read_landed_files(spark, data_dir))


def validate_landed_files(
    spark: SparkSession,
    data_dir: str,
    json_dir: str | None = None,
    quarantine_dir: str | None = None,
) -> DataFrame:
    """Validate every landed record and summarize the results by file.

    Returns one row per file. Rejected records are written to ``quarantine_dir``, partitioned by
    file name. If ``json_dir`` is set, reads the JSON files there instead of the landed_files table.
    """
    output_dir = quarantine_dir or new_scratch_folder(spark, "quarantine")
    return validate.validate(
        _read_landed_files(spark, data_dir, json_dir), output_dir
    ).reports


def quarantine_records(
    spark: SparkSession, data_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid records for inspection and replay.

    Returns one row per rejected record, with all its rule violations and its JSON. The same entries
    are written to ``quarantine_dir``, partitioned by batch.
    """
    output_dir = quarantine_dir or new_scratch_folder(spark, "quarantine")
    quarantined = validate.validate(
        _read_landed_files(spark, data_dir), output_dir, "pull_batch_id"
    ).quarantined
    return quarantined.dropna(subset="position").drop(
        "pull_batch_id", "batch_name", "quarantined_at"
    )


def failure_reason_counts(
    spark: SparkSession, data_dir: str, json_dir: str | None = None
) -> DataFrame:
    """Count rejections by batch and reason, to distinguish a broken pull from routine failures.

    Returns one row per batch and reason; a record with several violations counts under each. If
    ``json_dir`` is set, reads the JSON files there instead of the landed_files table.
    """
    return validation.count_by_batch_and_reason(
        validation.validate_records(_read_landed_files(spark, data_dir, json_dir))
    )


def clean_posting_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the text fields of landed records, as done for skill tagging and reporting.

    Returns one row per record, valid or not, with HTML removed from title, company and description.
    """
    cleaned = processing.with_clean_texts(_read_all_adverts(spark, data_dir))
    return cleaned.select("file_id", "position", *processing.TEXT_COLUMNS)


def extract_posting_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract taxonomy skills from each record's cleaned title and description.

    Returns one row per record and skill, numbered in taxonomy order. Nothing is written to staging,
    so this can be used as a dry run for new patterns.
    """
    skills = load_skills(read_taxonomy(spark, data_dir))
    return processing.extract_skill_mentions(_read_all_adverts(spark, data_dir), skills)


def parse_posting_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse city, state and country from the job board's area hierarchy (largest area first).

    Returns one row per landed record, valid or not. Values are not normalized.
    """
    return _read_all_adverts(spark, data_dir).select(
        "file_id", "position", *processing.LOCATION_COLUMNS
    )


def standardize_posted_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and standardize each record's creation timestamp.

    Returns one row per landed record. A valid ISO timestamp is converted to its wall-clock time and
    date; any other string is passed through with ``accepted`` set to false.
    """
    return processing.standardize_dates(_read_all_adverts(spark, data_dir))


def dedup_first_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify valid records by deduplication outcome, to show which would be loaded.

    Returns one row per valid record: 'staged' if the posting is already in staging, otherwise 'new'
    for its first occurrence and 'repeat' for duplicates. Each row references that first occurrence.
    """
    valid_records = validation.validate_records(
        _read_landed_files(spark, data_dir)
    ).filter(validation.is_valid())
    staging = read_staging(spark, data_dir)
    return processing.classify_arrivals(
        processing.extract_advert_fields(valid_records), staging
    )


def process_landed_records(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reprocess postings from the raw files using the current validation rules and taxonomy.

    Returns one cleaned and tagged row per posting, from its first valid occurrence, regardless of
    what is already staged. Writes the rows to ``staging.processed_postings`` and logs the counts.
    """
    warehouse = Warehouse.at(spark, warehouse_dir)
    taxonomy = read_taxonomy(spark, data_dir)
    return validate.replay(
        warehouse, _read_landed_files(spark, data_dir), taxonomy
    ).postings
