"""Build the six market reports from a single snapshot of the postings."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.plans import reports
from hirelake.sources.scratch import written


class ReportSpec(NamedTuple):
    """A report's builder, called with postings and taxonomy, and its summary columns."""

    build: Callable[[DataFrame, DataFrame], DataFrame]
    label: tuple[str, ...]
    volume: str
    value: str | None
    separator: str = ", "


REPORTS = {
    "skills": ReportSpec(
        reports.top_skills,
        ("skill_display_name",),
        "total_postings",
        "market_penetration_pct",
    ),
    "categories": ReportSpec(
        reports.top_categories, ("skill_category",), "total_mentions", "avg_salary"
    ),
    "cooccur": ReportSpec(
        lambda postings, taxonomy: reports.top_skill_pairs(
            postings, taxonomy, 10, min_count=1
        ),
        ("skill_a", "skill_b"),
        "pair_count",
        None,
        separator=" + ",
    ),
    "salary": ReportSpec(
        lambda postings, taxonomy: reports.salary_by_skill(postings, taxonomy, 10),
        ("skill_display_name",),
        "postings_with_salary",
        "avg_midpoint_salary",
    ),
    "companies": ReportSpec(
        lambda postings, _: reports.top_companies(postings, 10, skills=4),
        ("company_name",),
        "active_postings",
        "avg_salary",
    ),
    "geo": ReportSpec(
        lambda postings, _: reports.geographic_hubs(
            postings, 10, by=("city", "country")
        ),
        ("city", "country"),
        "total_postings",
        "avg_salary",
    ),
}


def run_reports(
    postings: DataFrame, taxonomy: DataFrame, names: Sequence[str] = tuple(REPORTS)
) -> dict[str, DataFrame]:
    """Build the named reports with all their columns, computing the postings only once."""
    if unknown := set(names) - set(REPORTS):
        raise ValueError(f"no report {sorted(unknown)}; choose from {list(REPORTS)}")
    if len(names) > 1:
        postings = written(postings.select(*reports.REPORT_COLUMNS))
    return {name: REPORTS[name].build(postings, taxonomy) for name in names}


def summary(report_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the reports into one table with a label, volume and value per report and rank."""

    def summarize_report(name: str) -> DataFrame:
        spec = REPORTS[name]
        value = F.col(spec.value) if spec.value else F.lit(None)
        return report_dfs[name].select(
            F.lit(name).alias("report"),
            "rank",
            F.concat_ws(spec.separator, *spec.label).alias("label"),
            F.col(spec.volume).alias("volume"),
            value.cast("double").alias("value"),
        )

    return reduce(DataFrame.union, map(summarize_report, report_dfs))
