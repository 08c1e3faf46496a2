"""Test trend, salary band and load history queries against hand-calculated results.

The six staged rows deduplicate to five postings: two from August, one each from October and
November, and one with no posted date.
"""

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

from hirelake.queries import analysis
from hirelake.queries.catalog import QUERIES
from tests.support import (
    CLUSTER_LIKE_CONF,
    run_queries_concurrently,
    settings,
    make_staged_row,
    values,
    write_tables,
)


def utc_datetime(month: int, day: int) -> datetime:
    return datetime(2026, month, day, tzinfo=timezone.utc)


def version(
    row_id: int, source_id: str, posted_at, loaded_at, skills, salary: int | None
) -> dict:
    return make_staged_row(
        row_id,
        source_id=source_id,
        posted_date=posted_at,
        date_id=posted_at and posted_at.date(),
        loaded_at=loaded_at,
        extracted_skills=skills,
        salary_min=salary and Decimal(salary),
        salary_max=Decimal(salary or 9),
    )


STAGED_ROWS = [
    # Superseded by the next row, although its id is higher.
    version(9, "a", utc_datetime(8, 1), utc_datetime(8, 2), ["git"], 10),
    version(1, "a", utc_datetime(8, 1), utc_datetime(10, 20), ["python", "sql"], 100),
    version(
        2, "b", utc_datetime(8, 1), utc_datetime(8, 11), ["sql", " SQL", None], 200
    ),
    version(
        3,
        "c",
        utc_datetime(10, 19),
        utc_datetime(10, 20),
        ["python", "cobol", "ada"],
        400,
    ),
    version(4, "d", utc_datetime(11, 1), utc_datetime(10, 31), ["python"], None),
    version(5, "e", None, utc_datetime(10, 31), None, 300),
]

# Query name -> (columns to compare, followed by all expected rows sorted by those columns).
EXPECTED = {
    "rising_skills": (
        "skill_category category_rank skill_name recent_postings earlier_postings change_points",
        ("language", 1, "python", 2, 1, 50),
        ("language", 2, "sql", 0, 2, -100),
        ("other", 1, "ada", 1, 0, 50),
        ("other", 2, "cobol", 1, 0, 50),
    ),
    "skill_trend_monthly": (
        "skill_name year_month postings share_pct previous_postings growth_pct",
        ("ada", "2026-08", 0, 0, None, None),
        ("ada", "2026-10", 1, 100, None, None),
        ("ada", "2026-11", 0, 0, 1, -100),
        ("cobol", "2026-08", 0, 0, None, None),
        ("cobol", "2026-10", 1, 100, None, None),
        ("cobol", "2026-11", 0, 0, 1, -100),
        ("python", "2026-08", 1, 50, None, None),
        ("python", "2026-10", 1, 100, None, None),
        ("python", "2026-11", 1, 100, 1, 0),
        ("sql", "2026-08", 2, 100, None, None),
        ("sql", "2026-10", 0, 0, None, None),
        ("sql", "2026-11", 0, 0, 0, None),
    ),
    "skill_companions": (
        "skill_name rank companion skill_postings share_pct",
        ("ada", 1, "cobol", 1, 100),
        ("ada", 2, "python", 1, 100),
        ("cobol", 1, "ada", 1, 100),
        ("cobol", 2, "python", 1, 100),
        ("python", 1, "ada", 3, 100 / 3),
        ("python", 2, "cobol", 3, 100 / 3),
        ("python", 3, "sql", 3, 100 / 3),
        ("sql", 1, "python", 2, 50),
    ),
    "salary_bands": (
        "skill_name postings p25 p50 p75 p90",
        ("ada", 1, 400, 400, 400, 400),
        ("cobol", 1, 400, 400, 400, 400),
        ("python", 2, 175, 250, 325, 370),
        ("sql", 2, 125, 150, 175, 190),
    ),
    "zero_skill_drift": (
        "load_day staged_rows zero_pct baseline_pct cumulative_pct",
        (date(2026, 8, 2), 1, 0, None, 0),
        (date(2026, 8, 11), 1, 0, 0, 0),
        (date(2026, 10, 20), 2, 0, None, 0),
        (date(2026, 10, 31), 2, 50, 0, 100 / 6),
    ),
    "load_lag_by_month": (
        "year_month adverts undated ahead late median_lag_hours max_lag_hours",
        ("2026-08", 2, 0, 0, 1, 132, 240),
        ("2026-10", 3, 1, 1, 0, 0, 24),
    ),
    "demand_at_month_end": (
        "year_month skill_name postings total_postings market_penetration_pct",
        ("2026-08", "git", 1, 2, 50),
        ("2026-08", "sql", 1, 2, 50),
        ("2026-10", "ada", 1, 5, 20),
        ("2026-10", "cobol", 1, 5, 20),
        ("2026-10", "python", 3, 5, 60),
        ("2026-10", "sql", 2, 5, 40),
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("trends"), raw_postings=STAGED_ROWS)
    with settings(spark, CLUSTER_LIKE_CONF):
        return run_queries_concurrently(
            spark, {name: QUERIES[name] for name in EXPECTED}, data_dir
        )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_calculated_results(results, name):
    columns, *expected = EXPECTED[name]
    table, _ = results[name].result()
    actual = sorted(
        tuple(row.values()) for row in table.select(columns.split()).to_pylist()
    )
    assert actual == [pytest.approx(row) for row in expected]


def test_category_rank_is_global_across_partitions(spark, like_a_cluster, tmp_path):
    tags = [f"tag{n:03}" for n in range(300)]
    staged_rows = [
        make_staged_row(1, extracted_skills=tags),
        make_staged_row(2, extracted_skills=tags[200:]),
    ]
    rising_df = analysis.rising_skills(
        spark, write_tables(tmp_path, raw_postings=staged_rows)
    )
    expected = list(enumerate(tags[200:] + tags[:200], start=1))
    assert values(rising_df, "category_rank", "skill_name") == expected
