"""Advert version history, month-end snapshots and load lag, derived from staging."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.arrays import distinct_non_null
from hirelake.functions.dates import (
    MICROS_PER_HOUR,
    micros_between,
    utc_date,
    year_month,
)
from hirelake.functions.names import LOCATION_COLUMNS, normalize_skill_names
from hirelake.functions.ratios import rounded_percent
from hirelake.operators import ordered
from hirelake.operators.percentiles import exact_percentiles
from hirelake.operators.ranking import first_per_key
from hirelake.plans.postings import skill_time_series
from hirelake.sources.scratch import checkpointed

TRACKED_FIELDS = (
    "title",
    "company",
    *LOCATION_COLUMNS,
    "date_id",
    "salary_min",
    "salary_max",
    "description",
)


def version_history(staging: DataFrame) -> DataFrame:
    """Return each staged row as an advert version with its validity period and changed fields."""
    # Descriptions are only compared for equality, so hash them to reduce shuffle size.
    versions = staging.withColumn(
        "description", F.unhex(F.sha2("description", 256))
    ).select(
        "id",
        "source_id",
        "pull_batch_id",
        "loaded_at",
        F.struct(*TRACKED_FIELDS).alias("content"),
    )
    content = F.col("content")
    previous = F.col("previous")
    history = ordered.with_window_aggregates(
        versions,
        ["source_id"],
        ["loaded_at", "id"],
        earlier=ordered.sum_preceding(F.lit(1)),
        previous=ordered.previous_non_null(content),
        valid_to=ordered.next_non_null(F.col("loaded_at")),
    )
    changed_fields = [
        F.when(
            previous.isNotNull() & ~content[field].eqNullSafe(previous[field]), field
        )
        for field in TRACKED_FIELDS
    ]
    return history.select(
        F.col("id").alias("posting_sk"),
        "source_id",
        F.col("pull_batch_id").alias("batch_id"),
        (F.col("earlier") + 1).cast("int").alias("version"),
        F.col("loaded_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        distinct_non_null(*changed_fields).alias("changed_fields"),
    )


def demand_at_month_end(staging: DataFrame) -> DataFrame:
    """Return point-in-time demand per skill at the end of each month that had loads.

    Uses running sums of deltas instead of materializing snapshots. Each version contributes +1
    to its skills in the month it was loaded and -1 in the month it was superseded.
    """
    monthly = staging.withColumn("month", F.trunc(utc_date("loaded_at"), "month"))
    month_end_versions = first_per_key(
        monthly, ["source_id", "month"], [F.desc("loaded_at"), F.desc("id")]
    )
    validity_periods = month_end_versions.select(
        normalize_skill_names("extracted_skills").alias("skills"),
        "month",
        F.lead("month")
        .over(Window.partitionBy("source_id").orderBy("month"))
        .alias("until"),
    )
    month_by_delta = F.create_map(F.lit(1), "month", F.lit(-1), "until")
    deltas = validity_periods.select(
        "skills", F.explode(month_by_delta).alias("change", "month")
    )
    cumulative_window = Window.partitionBy("skill_name").orderBy("period")
    return (
        skill_time_series(
            deltas.dropna(subset="month"), F.col("month"), weight=F.col("change")
        )
        .select(
            year_month("period").alias("year_month"),
            "skill_name",
            F.sum("postings").over(cumulative_window).alias("postings"),
            F.sum("all_postings").over(cumulative_window).alias("total_postings"),
        )
        .filter(F.col("postings") > 0)
        .withColumn(
            "market_penetration_pct",
            rounded_percent(F.col("postings"), F.col("total_postings")),
        )
    )


def load_lag_by_month(staging: DataFrame, late_hours: float) -> DataFrame:
    """Summarize the lag from an advert's posting time to its first load, by load month."""
    lag = F.col("lag")
    first_loads = checkpointed(
        first_per_key(staging, ["source_id"], ["loaded_at", "id"]).select(
            F.trunc(utc_date("loaded_at"), "month").alias("month"),
            micros_between("posted_date", "loaded_at").alias("lag"),
        )
    )
    counts = first_loads.groupBy("month").agg(
        F.count("*").alias("adverts"),
        F.count_if(lag.isNull()).alias("undated"),
        F.count_if(lag < 0).alias("ahead"),
        F.count_if(lag > round(late_hours * MICROS_PER_HOUR)).alias("late"),
        F.max(lag).alias("longest"),
    )
    medians = exact_percentiles(first_loads, ["month"], "lag", median=50)
    return counts.join(medians, "month", "left").select(
        year_month("month").alias("year_month"),
        "adverts",
        "undated",
        "ahead",
        "late",
        (F.col("median") / MICROS_PER_HOUR).alias("median_lag_hours"),
        (F.col("longest") / MICROS_PER_HOUR).alias("max_lag_hours"),
    )
