"""Detect duplicate postings of a vacancy: cross-board listings, agency copies and reposts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.names import LOCATION_COLUMNS, canonical
from hirelake.operators.components import connected_components
from hirelake.operators.salting import (
    SALT_COLUMN,
    salted_lookup_join,
    with_salt,
    with_group_aggregates,
)
from hirelake.plans.postings import current_postings, has_named_company, has_date
from hirelake.sources.scratch import checkpointed

_DUPLICATE_KEYS = ["title", "company_name", *LOCATION_COLUMNS]


def _with_vacancy_groups(postings: DataFrame, max_gap_days: int) -> DataFrame:
    """Add ``kept_posting_sk``, the first posting of the same vacancy, and ``vacancy_size``.

    Matching postings on the same day always share a vacancy, so gaps are detected on daily
    aggregates. This limits the window to one row per day and salt, regardless of duplicate count.
    """
    postings = with_salt(
        postings.withColumn("title", canonical("title")), ["posting_sk"]
    )
    daily_counts = (
        postings.filter(has_date() & has_named_company() & (F.col("title") != ""))
        .groupBy(*_DUPLICATE_KEYS, "date_id", SALT_COLUMN)
        .agg(F.min("posting_sk").alias("first_sk"), F.count("*").alias("copies"))
    )
    date_window = Window.partitionBy(*_DUPLICATE_KEYS).orderBy("date_id", "first_sk")
    gap = F.datediff("date_id", F.lag("date_id").over(date_window))
    vacancy_window = Window.partitionBy(*_DUPLICATE_KEYS, "kept_posting_sk")
    vacancies = (
        daily_counts.withColumn(
            "opener", F.when(gap.isNull() | (gap > max_gap_days), F.col("first_sk"))
        )
        .withColumn(
            "kept_posting_sk", F.last("opener", ignorenulls=True).over(date_window)
        )
        .withColumn("vacancy_size", F.sum("copies").over(vacancy_window))
    )
    return postings.join(
        vacancies, [*_DUPLICATE_KEYS, "date_id", SALT_COLUMN], "left"
    ).withColumns(
        {
            "kept_posting_sk": F.coalesce("kept_posting_sk", "posting_sk"),
            "vacancy_size": F.coalesce("vacancy_size", F.lit(1)),
        }
    )


def flag_cross_board_duplicates(postings: DataFrame, max_gap_days: int) -> DataFrame:
    """Flag all but the first posting with the same title, company and location as duplicates.

    A gap of more than ``max_gap_days`` starts a new vacancy. Postings without a date, title or
    named company can't be matched and are treated as unique.
    """
    return _with_vacancy_groups(postings, max_gap_days).select(
        "posting_sk",
        "source_id",
        "kept_posting_sk",
        "vacancy_size",
        (F.col("posting_sk") != F.col("kept_posting_sk")).alias("is_duplicate"),
    )


def cluster_reposts(
    staging: DataFrame, max_gap_days: int, min_text_length: int
) -> DataFrame:
    """Cluster postings that share a vacancy or a long description, directly or transitively."""
    # Descriptions are only compared for equality, so hash them to reduce shuffle size.
    description_hash = F.when(
        F.length("description") >= min_text_length, F.unhex(F.sha2("description", 256))
    )
    postings = current_postings(staging.withColumn("description", description_hash))
    postings = checkpointed(
        _with_vacancy_groups(postings, max_gap_days).select(
            "posting_sk",
            "source_id",
            "description",
            F.col("kept_posting_sk").alias("node"),
        )
    )
    # Link vacancies with the same description to their lowest node id to avoid pairwise edges.
    edges = with_group_aggregates(
        postings.dropna(subset="description"),
        ["description"],
        ["posting_sk"],
        hub=(F.min, "node"),
    )
    vacancies = (
        postings.groupBy("node")
        .agg(F.min("posting_sk").alias("lowest_sk"), F.count("*").alias("copies"))
        .join(connected_components(edges.select("node", "hub")), "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    clusters = with_group_aggregates(
        vacancies,
        ["root"],
        ["node"],
        cluster_id=(F.min, "lowest_sk"),
        cluster_size=(F.sum, "copies"),
    )
    return salted_lookup_join(postings, clusters, ["node"], ["posting_sk"]).select(
        "posting_sk", "source_id", "cluster_id", "cluster_size"
    )
