"""Staging queries: version history, duplicates, load latency and taxonomy coverage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hirelake.plans import duplicates, history, taxonomy_fit
from hirelake.queries import CUTOFF
from hirelake.queries.inputs import read_postings, read_staging, read_taxonomy
from hirelake.sources.taxonomy import load_skills


def posting_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the change history of each posting across loads.

    Returns one row per staged row, with its version number, its validity interval and the fields
    that changed since the previous version.
    """
    return history.version_history(read_staging(spark, data_dir))


def demand_at_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time skill demand at each month end, unaffected by later posting updates.

    Returns one row per month and skill, based on the versions current at month end. Months without
    loads are omitted.
    """
    return history.demand_at_month_end(read_staging(spark, data_dir))


def load_lag_by_month(
    spark: SparkSession, data_dir: str, late_hours: float = 168
) -> DataFrame:
    """Measure the latency between a posting's publication and its first load.

    Returns one row per first-load month, with the exact median, the maximum and the number of
    postings whose latency exceeds ``late_hours``.
    """
    return history.load_lag_by_month(read_staging(spark, data_dir), late_hours)


def cross_board_duplicates(
    spark: SparkSession, data_dir: str, max_gap_days: int = 30
) -> DataFrame:
    """Flag duplicate postings of the same vacancy, so they can be excluded from demand counts.

    Returns one row per posting. Postings with the same title, company and location, each within
    ``max_gap_days`` of the previous one, count as one vacancy. The earliest posting is kept.
    """
    postings = read_postings(spark, data_dir)
    return duplicates.flag_cross_board_duplicates(postings, max_gap_days)


def repost_clusters(
    spark: SparkSession,
    data_dir: str,
    max_gap_days: int = 30,
    min_text_length: int = 100,
) -> DataFrame:
    """Cluster reposts of the same vacancy, including those with a different title or company.

    Returns one row per posting, with its cluster. Postings are linked by the rule in
    `cross_board_duplicates`, or by an identical description of at least ``min_text_length``
    characters. Clusters are the connected components of these links.
    """
    return duplicates.cluster_reposts(
        read_staging(spark, data_dir), max_gap_days, min_text_length
    )


def zero_skill_drift(
    spark: SparkSession, data_dir: str, baseline_days: int = 28
) -> DataFrame:
    """Track drift in the share of untagged rows, as an early warning of taxonomy or tagger gaps.

    Returns one row per load date, with its untagged rate, the rate over the preceding
    ``baseline_days`` and the cumulative rate.
    """
    return taxonomy_fit.zero_skill_drift(read_staging(spark, data_dir), baseline_days)


def taxonomy_gap_terms(
    spark: SparkSession,
    data_dir: str,
    since: date = CUTOFF.date(),
    limit: int = 50,
    min_postings: int = 5,
) -> DataFrame:
    """Suggest new skills from description terms that no taxonomy pattern matches.

    Returns the top ``limit`` terms by growth in share of postings between the periods before and
    after ``since``. A term must appear in at least ``min_postings`` recent postings.
    """
    skills = load_skills(read_taxonomy(spark, data_dir))
    postings = read_postings(spark, data_dir)
    return taxonomy_fit.find_uncovered_terms(
        postings, skills, since, limit, min_postings
    )
