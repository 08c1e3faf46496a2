"""Denormalized postings for reporting: one row per advert, in its latest version.

Reports read these rows instead of the star schema to avoid joins between large tables.
`current_postings` derives them from staging with one shuffle of the columns the report reads;
`hirelake.plans.marts.denormalize_postings` builds them from a stored star schema.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions import names
from hirelake.functions.dates import timestamp_literal
from hirelake.functions.ratios import decimal_literal, rounded_ratio
from hirelake.operators.ranking import first_per_key
from hirelake.session import shuffle_partitions

OTHER_CATEGORY = "other"
# Columns that identify an advert and its version.
VERSION_COLUMNS = ("source_id", "loaded_at", "posting_sk")


def loaded_before(cutoff: datetime) -> Column:
    return F.col("loaded_at") < timestamp_literal(cutoff)


def get_latest_versions(staging: DataFrame) -> DataFrame:
    """Return the most recently loaded row for each advert, breaking ties by highest id."""
    return first_per_key(staging, ["source_id"], [F.desc("loaded_at"), F.desc("id")])


def get_newer_versions(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return incoming postings that are new or were loaded later than the stored version.

    Both inputs must have one row per advert. The ``replaced`` struct holds the stored row, if any.
    """
    existing = stored.select("source_id", F.struct(*stored.columns).alias("replaced"))
    is_newer = F.struct("loaded_at", "posting_sk") > F.struct(
        "replaced.loaded_at", "replaced.posting_sk"
    )
    return incoming.join(existing, "source_id", "left").filter(
        is_new_advert() | is_newer
    )


def is_new_advert() -> Column:
    """Return whether a row from `get_newer_versions` is an insert rather than an update."""
    return F.col("replaced.posting_sk").isNull()


def salary_midpoint() -> Column:
    """Return the midpoint of the salary range, or null if either bound is missing."""
    return ((F.col("salary_min") + F.col("salary_max")) * decimal_literal(0.5)).cast(
        "decimal(13,3)"
    )


def current_postings(staging: DataFrame) -> DataFrame:
    """Return the latest version of each advert, with normalized company, location and skills."""
    return get_latest_versions(staging).select(
        F.col("id").alias("posting_sk"),
        "source_id",
        "title",
        names.company_name("company").alias("company_name"),
        *[names.place_name(column).alias(column) for column in names.LOCATION_COLUMNS],
        "date_id",
        "salary_min",
        "salary_max",
        salary_midpoint().alias("salary_midpoint"),
        names.normalize_skill_names("extracted_skills").alias("skills"),
        "description",
        "loaded_at",
    )


def has_salary() -> Column:
    return F.col("salary_midpoint").isNotNull()


def has_date() -> Column:
    return F.col("date_id").isNotNull()


def has_named_company() -> Column:
    return F.col("company_name") != names.UNKNOWN


def salary_aggregates() -> list[Column]:
    """Return the additive count and sum aggregates used by `mean_salary`."""
    midpoint = F.col("salary_midpoint")
    return [
        F.count(midpoint).alias("paid_postings"),
        F.sum(midpoint).alias("pay_total"),
    ]


def mean_salary(digits: int | None = None) -> Column:
    """Return the mean midpoint from `salary_aggregates`, or null if no salary is disclosed.

    Only the final result is rounded, and only if ``digits`` is given.
    """
    if digits is None:
        return F.try_divide(F.col("pay_total").cast("double"), "paid_postings")
    return rounded_ratio(F.col("pay_total"), F.col("paid_postings"), digits)


def explode_skill_mentions(postings: DataFrame) -> DataFrame:
    """Return one row per posting and ``skill_name``."""
    # With a plain explode, Spark infers an empty-array filter that evaluates the array again.
    return postings.withColumn("skill_name", F.explode_outer("skills")).filter(
        is_mention()
    )


def explode_mentions_with_posting_rows(postings: DataFrame) -> DataFrame:
    """Return one row per skill mention, plus one row per posting with a null ``skill_name``.

    This lets a single aggregation compute both the per-skill metrics and the market totals they
    are compared with.
    """
    return postings.withColumn(
        "skill_name", F.explode(F.array_prepend("skills", F.lit(None)))
    )


def is_mention() -> Column:
    return F.col("skill_name").isNotNull()


def with_market_totals(
    metrics: DataFrame, by: Sequence[str] = (), **measures: str
) -> DataFrame:
    """Return the per-skill rows of ``metrics`` with market totals added as columns.

    ``metrics`` is an aggregation of `explode_mentions_with_posting_rows`. Each ``name="column"``
    copies that column from the market total row of the same ``by`` group.

    Skills are hashed into buckets and the total row is replicated to every bucket. This avoids
    a single-partition window and computes the metrics only once.
    """
    num_buckets = shuffle_partitions(metrics.sparkSession)
    skill_bucket = F.array(F.pmod(F.hash("skill_name"), num_buckets))
    all_buckets = F.sequence(F.lit(0), F.lit(num_buckets - 1))
    bucketed = metrics.withColumn(
        "_lane", F.explode(F.when(is_mention(), skill_bucket).otherwise(all_buckets))
    )
    bucket_window = Window.partitionBy(*by, "_lane")
    market_totals = {
        name: F.first(F.when(~is_mention(), F.col(column)), ignorenulls=True).over(
            bucket_window
        )
        for name, column in measures.items()
    }
    return bucketed.withColumns(market_totals).filter(is_mention()).drop("_lane")


def skill_time_series(
    postings: DataFrame, period: Column, weight: Column | None = None
) -> DataFrame:
    """Return ``postings`` and ``all_postings`` per skill for every ``period`` that has postings.

    Periods in which a skill has no postings are zero-filled.
    """
    postings_in_period = F.count("*") if weight is None else F.sum(weight)
    series = (
        explode_mentions_with_posting_rows(postings.withColumn("period", period))
        .groupBy("skill_name", "period")
        .agg(postings_in_period.alias("postings"))
        .groupBy("skill_name")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("period", "postings"))).alias(
                "series"
            )
        )
    )

    def combine_counts(_: Column, skill_count: Column, market_count: Column) -> Column:
        return F.struct(
            F.zeroifnull(skill_count).alias("postings"),
            market_count.alias("all_postings"),
        )

    periods = F.explode(F.map_zip_with("series", "market", combine_counts))
    return (
        with_market_totals(series, market="series")
        .select("skill_name", periods.alias("period", "counts"))
        .select("skill_name", "period", "counts.*")
    )


def with_category(skills: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Add ``skill_category`` from the taxonomy, using 'other' for an unmatched ``skill_name``."""
    categories = taxonomy.select(
        F.col("skill").alias("skill_name"), F.col("category").alias("skill_category")
    )
    return skills.join(categories, "skill_name", "left").fillna(
        {"skill_category": OTHER_CATEGORY}
    )
