"""Demand by market segment: category, country, quarter, city and employer."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.dates import quarter_or_undated, year_quarter
from hirelake.functions.names import ALL, LOCATION_COLUMNS, UNKNOWN
from hirelake.functions.ratios import ranking_ratio
from hirelake.operators.ranking import top_n_per_key
from hirelake.plans.postings import (
    with_market_totals,
    has_named_company,
    has_date,
    mean_salary,
    explode_skill_mentions,
    explode_mentions_with_posting_rows,
    salary_aggregates,
    with_category,
)
from hirelake.sources.scratch import written

# Limits task memory: each input mention creates several hash table entries.
MENTIONS_PER_TASK = 250_000

_SLICE_COLUMNS = ("skill_category", "country", "year_quarter")
# Columns of each grouping set in addition to skill_category, ordered by grouping ID.
_GROUPING_SETS = (["country", "year_quarter"], ["country"], ["year_quarter"], [])


def demand_slices(
    postings: DataFrame, taxonomy: DataFrame, mentions_per_task: int = MENTIONS_PER_TASK
) -> DataFrame:
    """Aggregate demand and salary by category, country and quarter, with subtotals marked 'ALL'.

    A posting counts once in each of its categories and once in their subtotal, so mention counts
    are additive across categories but posting counts are not.

    Spark would size partitions by input bytes, before the postings are exploded. Sizing them by
    ``mentions_per_task`` instead makes a larger input use more tasks rather than larger ones.
    """
    projected = written(
        postings.select(
            "source_id",
            "skills",
            "country",
            quarter_or_undated("date_id").alias("year_quarter"),
            F.when(has_named_company(), F.col("company_name")).alias("company_name"),
            "salary_midpoint",
        )
    )
    parallelism = postings.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism,
        math.ceil(explode_skill_mentions(projected).count() / mentions_per_task),
    )
    partials = _aggregate_company_partials(
        with_category(explode_skill_mentions(projected), taxonomy), num_partitions
    )
    sums = [
        F.sum(c).alias(c)
        for c in ("mentions", "postings", "paid_postings", "pay_total")
    ]
    first_flag_counts = F.array(
        *[F.count_if(F.col("is_first")[i]) for i in range(len(_GROUPING_SETS))]
    )
    base_aggregates = (
        _flag_first_partials(partials, num_partitions)
        .groupBy(*_SLICE_COLUMNS)
        .agg(*sums, first_flag_counts.alias("firsts"))
    )
    company_counts = F.array(
        *[F.sum(F.col("firsts")[i]) for i in range(len(_GROUPING_SETS))]
    )
    return (
        base_aggregates.groupingSets(
            [["skill_category", *group_cols] for group_cols in _GROUPING_SETS],
            *_SLICE_COLUMNS,
        )
        .agg(*sums, company_counts[F.grouping_id()].alias("companies"))
        .fillna(ALL, _SLICE_COLUMNS)
        .select(
            *_SLICE_COLUMNS,
            "mentions",
            "postings",
            "companies",
            mean_salary().alias("avg_salary"),
        )
    )


def _aggregate_company_partials(mentions: DataFrame, num_partitions: int) -> DataFrame:
    """Compute partial aggregates per partition, company, category (or 'ALL'), country and quarter.

    Rows are partitioned by posting ID, which spreads a large agency across partitions to avoid skew.
    """
    group_keys = ["_lane", "company_name", *_SLICE_COLUMNS]
    return (
        mentions.withColumn("_lane", F.pmod(F.hash("source_id"), num_partitions))
        .repartitionById(num_partitions, "_lane")
        .withColumn("skill_category", F.explode(F.array("skill_category", F.lit(ALL))))
        .groupBy(*group_keys, "source_id", "salary_midpoint")
        .agg(F.count("*").alias("mentions"))
        .groupBy(*group_keys)
        .agg(
            F.sum("mentions").alias("mentions"),
            F.count("*").alias("postings"),
            *salary_aggregates(),
        )
    )


def _flag_first_partials(partials: DataFrame, num_partitions: int) -> DataFrame:
    """Add ``is_first``, flagging a company's first row per slice for each of `_GROUPING_SETS`.

    Each named company is flagged exactly once per slice, which makes distinct counts additive.
    """
    keys = ["company_name", "skill_category"]
    order_cols = ["country", "year_quarter", "_lane"]

    def is_first(group_cols: list[str]) -> Column:
        slice_window = Window.partitionBy(*keys, *group_cols).orderBy(
            *[c for c in order_cols if c not in group_cols]
        )
        return F.col("company_name").isNotNull() & (
            F.row_number().over(slice_window) == 1
        )

    return partials.repartition(num_partitions, *keys).withColumn(
        "is_first", F.array(*map(is_first, _GROUPING_SETS))
    )


def city_specialties(postings: DataFrame, limit: int, min_postings: int) -> DataFrame:
    """Return each known city's top skills by local share relative to share in all known cities."""
    local_count = F.col("postings")
    overall_count = F.col("skill_postings")
    counts = (
        explode_mentions_with_posting_rows(
            postings.filter(~F.col("city").isin("", UNKNOWN))
        )
        .groupBy(*LOCATION_COLUMNS, "skill_name")
        .agg(F.count("*").alias("postings"))
        .withColumn(
            "skill_postings", F.sum(local_count).over(Window.partitionBy("skill_name"))
        )
    )
    counts = with_market_totals(
        counts,
        LOCATION_COLUMNS,
        place_postings="postings",
        all_postings="skill_postings",
    )
    concentration = (local_count / F.col("place_postings")) / (
        overall_count / F.col("all_postings")
    )
    order_cols = [ranking_ratio(local_count, overall_count).desc(), "skill_name"]
    return top_n_per_key(
        counts.filter(local_count >= min_postings), LOCATION_COLUMNS, order_cols, limit
    ).select(
        *LOCATION_COLUMNS,
        "skill_name",
        "rank",
        local_count,
        "place_postings",
        concentration.alias("concentration"),
    )


def approx_employer_counts(postings: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate the distinct employer count for each skill, per quarter and overall ('ALL').

    Only HyperLogLog sketches of 2**``sketch_bits`` registers are shuffled; 14 bits give about 1%
    relative error. The overall count is computed by merging the quarterly sketches.
    """
    quarterly_sketches = (
        explode_skill_mentions(postings.filter(has_named_company() & has_date()))
        .groupBy("skill_name", F.trunc("date_id", "quarter").alias("quarter"))
        .agg(
            F.count("*").alias("postings"),
            F.hll_sketch_agg("company_name", sketch_bits).alias("sketch"),
        )
    )
    return (
        quarterly_sketches.withColumn(
            "year_quarter", F.explode(F.array(year_quarter("quarter"), F.lit(ALL)))
        )
        .groupBy("skill_name", "year_quarter")
        .agg(
            F.sum("postings").alias("postings"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("employers"),
        )
    )
