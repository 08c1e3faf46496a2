"""Taxonomy coverage: tagging drift, tag changes and candidate terms to add."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.dates import utc_date
from hirelake.functions.names import normalize_skill_names
from hirelake.functions.ratios import percent, ranking_ratio, within_percent
from hirelake.functions.status import status_from_conditions
from hirelake.functions.tagging import Skill, normalize_for_matching, match_skills
from hirelake.operators.ranking import top_n
from hirelake.plans.checks import is_untagged
from hirelake.plans.postings import has_date
from hirelake.settings import Thresholds
from hirelake.sources.scratch import checkpointed


def zero_skill_drift(
    staging: DataFrame, baseline_days: int, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return the untagged row rate per load day, with trailing baseline and cumulative rates."""
    daily_counts = staging.groupBy(utc_date("loaded_at").alias("load_day")).agg(
        F.count("*").alias("staged_rows"),
        F.count_if(is_untagged()).alias("zero_skill_rows"),
    )
    untagged = F.col("zero_skill_rows")
    staged = F.col("staged_rows")
    cumulative_window = Window.orderBy(F.unix_date("load_day"))
    baseline_window = cumulative_window.rangeBetween(-baseline_days, -1)
    return daily_counts.withColumns(
        {
            "zero_pct": percent(untagged, staged),
            "baseline_pct": percent(
                F.sum(untagged).over(baseline_window),
                F.sum(staged).over(baseline_window),
            ),
            "cumulative_pct": percent(
                F.sum(untagged).over(cumulative_window),
                F.sum(staged).over(cumulative_window),
            ),
            "status": status_from_conditions(
                within_percent(untagged, staged, thresholds.zero_skills_pct), True
            ),
        }
    )


def tag_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return rows whose skills differ between staging snapshots, with added and removed skills."""
    old = before.select(
        "id", normalize_skill_names("extracted_skills").alias("old_skills")
    )
    new = after.select("id", "source_id", F.col("extracted_skills").alias("new_skills"))
    return (
        new.join(old, "id")
        .withColumn("added", F.sort_array(F.array_except("new_skills", "old_skills")))
        .withColumn("removed", F.sort_array(F.array_except("old_skills", "new_skills")))
        .filter(F.array_size("added") + F.array_size("removed") > 0)
        .drop("old_skills")
    )


def find_uncovered_terms(
    postings: DataFrame,
    skills: Sequence[Skill],
    since: date,
    limit: int,
    min_postings: int,
) -> DataFrame:
    """Return the top terms matching no skill, ranked by document frequency growth since a date."""
    term = F.col("term")
    recent_count = F.col("recent_postings")
    earlier_count = F.col("earlier_postings")
    text = F.lower(F.coalesce("description", F.lit("")))
    tokens = F.array_distinct(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]{3,}"), 0))
    is_recent = F.col("date_id") >= since
    # Add a null sentinel term to each posting to count all postings in the same pass.
    term_counts = checkpointed(
        postings.filter(has_date())
        .select(
            "date_id", F.explode(F.array_prepend(tokens, F.lit(None))).alias("term")
        )
        .groupBy(term)
        .agg(
            F.count_if(is_recent).alias("recent_postings"),
            F.count_if(~is_recent).alias("earlier_postings"),
        )
        .filter(recent_count >= min_postings)
    )
    market_growth = (
        term_counts.filter(term.isNull())
        .select(recent_count / (earlier_count + 1))
        .scalar()
    )
    uncovered = (
        term_counts.filter(term.rlike(r"\A\p{L}"))
        .withColumn("folded", normalize_for_matching(term))
        .filter(F.array_size(match_skills(term, F.col("folded"), skills)) == 0)
    )
    return top_n(
        uncovered, [ranking_ratio(recent_count, earlier_count + 1).desc(), term], limit
    ).select(
        term,
        "rank",
        recent_count,
        earlier_count,
        F.try_divide(recent_count / (earlier_count + 1), market_growth).alias("growth"),
    )
