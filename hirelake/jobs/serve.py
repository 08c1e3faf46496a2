"""Build dashboard panels and the operational health report from a stored warehouse.

Nothing here writes to the warehouse.
"""

from collections.abc import Sequence
from datetime import datetime, timezone
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.jobs import audit
from hirelake.jobs.model import read_marts
from hirelake.plans import check_log, dashboard, marts, reports, run_log, validation
from hirelake.plans.dashboard import SkillRequest
from hirelake.sources.scratch import written
from hirelake.sources.warehouse import Warehouse

PANELS = ("overview", "skills", "search", "categories", "pairs", "companies", "cities")

_PANEL_COLUMNS = (*reports.REPORT_COLUMNS, "loaded_at")


class Limits(NamedTuple):
    """Row limits for the top-N panels."""

    pairs: int = 15
    companies: int = 25
    cities: int = 5


def build_panels(
    warehouse: Warehouse,
    names: Sequence[str] = PANELS,
    request: SkillRequest = SkillRequest(),
    limits: Limits = Limits(),
    as_of: datetime | None = None,
) -> dict[str, DataFrame]:
    """Build the named panels with all their columns from the current snapshot of the marts.

    The 'search' panel holds the results for ``request``. The 'overview' panel reports data
    freshness at ``as_of``, which defaults to now.
    """
    if unknown := set(names) - set(PANELS):
        raise ValueError(f"no panel {sorted(unknown)}; choose from {list(PANELS)}")
    mart_dfs, as_of = read_marts(warehouse), as_of or datetime.now(timezone.utc)
    postings, skills = marts.denormalize_postings(mart_dfs), mart_dfs["dim_skill"]
    if len(names) > 1:
        postings = written(postings.select(*_PANEL_COLUMNS))
    rank = F.row_number().over(
        Window.orderBy(F.desc("total_mentions"), "skill_category")
    )
    # Ranking all skills triggers a Spark job, so build only the requested panels.
    get_explorer = cache(lambda: dashboard.skill_explorer(postings, skills))
    categories = marts.get_skill_categories(skills)
    builders = {
        "overview": lambda: dashboard.overview(
            postings, mart_dfs["dim_company"], skills, as_of
        ),
        "skills": get_explorer,
        "search": lambda: dashboard.search_skills(get_explorer(), [request]).drop(
            "request"
        ),
        "categories": lambda: dashboard.category_panel(postings, skills).withColumn(
            "rank", rank
        ),
        "pairs": lambda: reports.top_skill_pairs(postings, categories, limits.pairs, 1),
        "companies": lambda: dashboard.company_panel(postings, limits.companies),
        "cities": lambda: dashboard.city_hubs(postings, limits.cities),
    }
    return {name: builders[name]() for name in names}


def build_health_report(
    warehouse: Warehouse,
    max_runs: int = 6,
    max_checks: int = 11,
    max_anomalies: int = 10,
) -> dict[str, DataFrame]:
    """Return the latest 'runs', 'checks' and 'anomalies', plus 'tables' and 'reasons' summaries.

    A missing or unreadable table has a row count of -1. Failure reasons cover all records that
    were ever quarantined.
    """
    row_counts = audit.count_table_rows(
        warehouse.spark, lambda name: warehouse.table(name).read()
    )

    def read_or_empty(name: str) -> DataFrame:
        table = warehouse.table(name)
        is_readable = (
            table.exists() and row_counts.get(name) != audit.UNREADABLE_ROW_COUNT
        )
        return table.read() if is_readable else table.empty()

    checks = read_or_empty("monitoring.quality_checks")
    rank = F.row_number().over(Window.orderBy("table_name"))
    return {
        "runs": run_log.recent_runs(
            read_or_empty("staging.ingest_runs"), checks, max_runs
        ),
        "checks": check_log.latest_checks(checks, max_checks),
        "anomalies": check_log.recent_anomalies(checks, max_anomalies),
        "tables": audit.row_counts_to_dataframe(warehouse.spark, row_counts).withColumn(
            "rank", rank
        ),
        "reasons": validation.rank_failure_reasons(read_or_empty("staging.quarantine")),
    }
