"""The four validation rules for landed records, and reports on validation failures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions import variants
from hirelake.functions.arrays import distinct_non_null
from hirelake.functions.dates import parse_iso_date
from hirelake.functions.ratios import rounded_percent
from hirelake.functions.text import is_blank
from hirelake.operators import ordered
from hirelake.operators.salting import with_group_aggregates
from hirelake.sources.landing import UNREADABLE, explode_records
from hirelake.sources.scratch import checkpointed

# Failure reasons, in the order they are reported.
NO_ID = "Missing or empty 'id' (source_id)"
NO_TITLE = "Missing or empty 'title'"
NO_COMPANY = "Missing 'company' object"
NO_COMPANY_NAME = "Missing or empty 'company.display_name'"
NO_DATE = "Missing or empty 'created' timestamp"
BAD_DATE = "Invalid date format for 'created': '%s'"

UNREADABLE_FILE = "Unreadable file"


def failure_reasons(record: Column) -> Column:
    """Return an array of the record's failure reasons, which is empty if the record is valid."""
    created = variants.get_string(record, "$.created")
    company_name = variants.get_as_text(record, "$.company.display_name")
    return distinct_non_null(
        F.when(is_blank(variants.get_as_text(record, "$.id")), NO_ID),
        F.when(is_blank(variants.get_string(record, "$.title")), NO_TITLE),
        F.when(~variants.is_object(record, "$.company"), NO_COMPANY).when(
            is_blank(company_name), NO_COMPANY_NAME
        ),
        F.when(is_blank(created), NO_DATE).when(
            parse_iso_date(created).isNull(), F.format_string(BAD_DATE, created)
        ),
    )


def validate_records(files: DataFrame) -> DataFrame:
    """Explode landed files into records and add their ``failure_reasons``.

    A file with no records produces one row with a null position and null reasons.
    """
    reasons = F.when(F.col("position").isNotNull(), failure_reasons(F.col("record")))
    return explode_records(files, keep_empty_files=True).withColumn(
        "failure_reasons", reasons
    )


def is_valid() -> Column:
    return F.array_size("failure_reasons") == 0


def is_rejected() -> Column:
    return F.array_size("failure_reasons") > 0


def is_unreadable() -> Column:
    return F.col("shape") == UNREADABLE


def batch_name() -> Column:
    return F.regexp_replace("file_name", r"\.json\z", "")


def is_quarantined() -> Column:
    return is_rejected() | is_unreadable()


def quarantine_columns() -> list[Column]:
    """Return the columns stored for a quarantined record. Unreadable files keep their full body."""
    record = F.col("record")
    return [
        variants.get_string_or_integer(record, "$.id").alias("source_id"),
        variants.get_string_or_integer(record, "$.title").alias("title"),
        F.coalesce("failure_reasons", F.array(F.lit(UNREADABLE_FILE))).alias(
            "failure_reasons"
        ),
        F.coalesce(F.to_json(record), "body").alias("raw_record"),
    ]


def quarantine_entries(validated: DataFrame) -> DataFrame:
    """Return `quarantine_columns` and lineage for each rejected record and unreadable file."""
    return validated.filter(is_quarantined()).select(
        "pull_batch_id",
        batch_name().alias("batch_name"),
        "file_id",
        "position",
        *quarantine_columns(),
        F.current_timestamp().alias("quarantined_at"),
    )


def count_by_reason(quarantined: DataFrame) -> DataFrame:
    """Count quarantined ``records`` per ``reason``, excluding unreadable files."""
    reasons = quarantined.dropna(subset="position").select(
        F.explode("failure_reasons").alias("reason")
    )
    return reasons.groupBy("reason").agg(F.count("*").alias("records"))


def rank_failure_reasons(quarantined: DataFrame) -> DataFrame:
    """Return `count_by_reason` with a ``rank`` by descending record count.

    Each invalid date value is a distinct reason, so cardinality can be high.
    """
    reason_counts = count_by_reason(quarantined).withColumn("fewer", -F.col("records"))
    ranked = ordered.with_window_aggregates(
        reason_counts, [], ["fewer", "reason"], ahead=ordered.sum_preceding(F.lit(1))
    )
    return ranked.select(
        "reason", (F.col("ahead") + 1).cast("int").alias("rank"), "records"
    )


def summarize_files(validated: DataFrame) -> DataFrame:
    """Return each file's ``readable`` flag, record counts and validation pass rate."""
    total = F.count("position")
    passed = F.count_if(is_valid())
    return validated.groupBy(
        "file_id",
        "pull_batch_id",
        batch_name().alias("batch_name"),
        (~is_unreadable()).alias("readable"),
    ).agg(
        total.alias("total_records"),
        passed.alias("passed_records"),
        (total - passed).alias("failed_records"),
        F.zeroifnull(rounded_percent(passed, total)).alias("pass_rate_pct"),
    )


def count_by_batch_and_reason(validated: DataFrame) -> DataFrame:
    """Count rejected records per batch and reason, alongside the batch's total rejected count."""
    reasons = F.posexplode_outer("failure_reasons").alias("nth", "reason")
    counts = (
        validated.select("pull_batch_id", reasons)
        .filter(F.col("reason").isNotNull())
        .groupBy("pull_batch_id", "reason")
        .agg(
            F.count("*").alias("records"),
            F.count_if(F.col("nth") == 0).alias("listed_first"),
        )
    )
    # Each invalid date value is a distinct reason, so a batch can have as many reasons as records.
    return with_group_aggregates(
        checkpointed(counts),
        ["pull_batch_id"],
        ["reason"],
        rejected_in_batch=(F.sum, "listed_first"),
    ).drop("listed_first")
