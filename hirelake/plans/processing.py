"""Transform landed JSON records into cleaned, tagged and deduplicated postings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions import dates, variants
from hirelake.functions.tagging import (
    Skill,
    get_skill_category,
    normalize_for_matching,
    match_skills,
)
from hirelake.functions.text import clean_html, strip
from hirelake.operators.narrowing import narrowed_to
from hirelake.operators.ranking import first_per_key
from hirelake.operators.salting import salted_lookup_join
from hirelake.sources.schemas import MONEY_TYPE
from hirelake.sources.scratch import checkpointed

ARRIVAL_ORDER = ("landed_at", "file_id", "position")
TEXT_COLUMNS = ("title", "company", "description")
LOCATION_COLUMNS = ("location_raw", "city", "state", "country")


def source_id(record: Column) -> Column:
    """Return the job board's id as a trimmed string, so 17 and " 17" identify the same advert."""
    return strip(variants.get_as_text(record, "$.id"))


def extract_advert_fields(
    records: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Extract each record's landing metadata and its raw fields as typed columns."""
    record = F.col("record")

    def extract_string(*paths: str) -> Column:
        return F.coalesce(*[variants.get_string(record, path) for path in paths])

    # The area array is ordered from country to city, with any number of levels in between.
    area = variants.get_array(record, "$.location.area")
    has_city = F.try_variant_get(record, "$.location.area[2]", "variant").isNotNull()
    return records.select(
        "pull_batch_id",
        *ARRIVAL_ORDER,
        source_id(record).alias("source_id"),
        extract_string("$.title").alias("title"),
        extract_string("$.company.display_name", "$.company").alias("company"),
        extract_string("$.location.display_name", "$.location").alias("location_raw"),
        F.when(
            has_city, variants.get_string(F.try_element_at(area, F.lit(-1)), "$")
        ).alias("city"),
        extract_string("$.location.area[1]").alias("state"),
        extract_string("$.location.area[0]").alias("country"),
        extract_string("$.created").alias("created"),
        variants.get_number(record, "$.salary_min", MONEY_TYPE).alias("salary_min"),
        variants.get_number(record, "$.salary_max", MONEY_TYPE).alias("salary_max"),
        extract_string("$.description").alias("description"),
        *extra_columns,
    )


def with_clean_texts(adverts: DataFrame) -> DataFrame:
    return adverts.withColumns({name: clean_html(F.col(name)) for name in TEXT_COLUMNS})


def with_skills(
    adverts: DataFrame, skills: Sequence[Skill], output_column: str
) -> DataFrame:
    """Set ``output_column`` to the skills found in the title or description, in taxonomy order."""
    text = F.col("_text")
    normalized_text = F.col("_folded")
    return (
        adverts.withColumn(
            "_text", F.concat("title", F.lit(" "), F.coalesce("description", F.lit("")))
        )
        .withColumn("_folded", normalize_for_matching(text))
        .withColumn(output_column, match_skills(text, normalized_text, skills))
        .drop("_text", "_folded")
    )


def extract_skill_mentions(adverts: DataFrame, skills: Sequence[Skill]) -> DataFrame:
    """Return one row per advert and skill found in its cleaned text."""
    tagged = with_skills(with_clean_texts(adverts), skills, "skills")
    return (
        tagged.select(
            "file_id", "position", F.posexplode_outer("skills").alias("nth", "skill")
        )
        .filter(F.col("skill").isNotNull())
        .withColumn("category", get_skill_category(F.col("skill"), skills))
        .withColumn("skill_position", F.col("nth") + 1)
        .drop("nth")
    )


def standardize_dates(adverts: DataFrame) -> DataFrame:
    """Standardize each advert's creation time, passing unparseable values through unchanged."""
    created = F.col("created")
    return adverts.select(
        "file_id",
        "position",
        dates.parse_iso_date(created).isNotNull().alias("accepted"),
        F.coalesce(dates.wall_clock(created), created).alias("posted_date"),
        F.when(F.length(created) >= 10, F.substring(created, 1, 10)).alias("date_id"),
    )


def deduplicate_arrivals(adverts: DataFrame) -> DataFrame:
    """Keep the earliest record per source_id, with the total record count in ``arrivals``."""
    earliest_record = F.min_by(
        F.struct(*adverts.drop("source_id").columns), F.struct(*ARRIVAL_ORDER)
    )
    return (
        adverts.groupBy("source_id")
        .agg(earliest_record.alias("first"), F.count("*").alias("arrivals"))
        .select("source_id", "first.*", "arrivals")
    )


def filter_new_or_earlier_arrivals(
    arrivals: DataFrame, staging: DataFrame
) -> DataFrame:
    """Keep arrivals that are new or that landed before the source record of ``staged_id``.

    Staged rows that didn't come from the landing zone are never replaced.
    """
    arrival_key = F.struct(F.col("loaded_at").alias("landed_at"), "file_id", "position")
    staged = staging.groupBy("source_id").agg(
        F.bool_and(F.col("file_id").isNotNull()).alias("is_landed"),
        F.min(arrival_key).alias("origin"),
        F.min_by("id", arrival_key).alias("staged_id"),
    )
    precedes_staged = F.col("is_landed") & (F.struct(*ARRIVAL_ORDER) < F.col("origin"))
    return arrivals.join(staged, "source_id", "left").filter(
        F.col("staged_id").isNull() | precedes_staged
    )


def process_adverts(adverts: DataFrame, skills: Sequence[Skill]) -> DataFrame:
    """Clean text, parse dates and tag skills. This step is expensive, so deduplicate first."""
    created = F.col("created")
    return with_skills(
        with_clean_texts(adverts), skills, "extracted_skills"
    ).withColumns(
        {
            "posted_date": dates.wall_clock_as_utc(created),
            "date_id": dates.parse_iso_date(created),
            "loaded_at": F.col("landed_at"),
        }
    )


def get_staged_keys(
    staging: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct keys in staging; keys absent from ``incoming`` may be pruned."""
    return narrowed_to(staging, incoming, keys).select(*keys).distinct()


def classify_arrivals(adverts: DataFrame, staging: DataFrame) -> DataFrame:
    """Classify each advert as already 'staged', 'new', or a 'repeat' of an earlier arrival."""
    arrivals = checkpointed(adverts.select("source_id", *ARRIVAL_ORDER))
    staged_keys = get_staged_keys(staging, arrivals, ["source_id"]).withColumn(
        "is_staged", F.lit(True)
    )
    first_arrivals = (
        first_per_key(arrivals, ["source_id"], ARRIVAL_ORDER)
        .withColumnsRenamed({"file_id": "first_file_id", "position": "first_position"})
        .drop("landed_at")
        .join(staged_keys, "source_id", "left")
    )
    is_first = (F.col("file_id") == F.col("first_file_id")) & (
        F.col("position") == F.col("first_position")
    )
    status = (
        F.when(F.col("is_staged"), "staged").when(is_first, "new").otherwise("repeat")
    )
    return salted_lookup_join(
        arrivals, first_arrivals, ["source_id"], ["file_id", "position"]
    ).select(
        "file_id",
        "position",
        "source_id",
        status.alias("verdict"),
        "first_file_id",
        "first_position",
    )
