"""Validate sketches and models against exact results and held-out postings."""

import hashlib
import statistics
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from hirelake.plans import pay, salary_model, titles
from hirelake.queries import analysis
from tests import brute_force
from tests.brute_force import normalize_name
from tests.support import read_rows, collect_rows, make_staged_row, values, write_tables

APPROX_QUERIES = [
    analysis.approx_salary_bands,
    analysis.approx_employers_per_skill,
    analysis.approx_frequent_titles,
    analysis.salary_estimate,
    analysis.stack_archetypes,
]


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_salary_bands_are_within_rank_error_bound(spark, data_dir):
    groups = defaultdict(list)
    for posting in brute_force.postings(data_dir):
        for skill in posting.skills if posting.midpoint is not None else ():
            for country in (normalize_name(posting.country, "unknown"), "ALL"):
                groups[skill, country].append(float(posting.midpoint))
    rows = collect_rows(analysis.approx_salary_bands(spark, data_dir))
    assert len(rows) == len(groups)
    for row in rows:
        salaries = groups[row["skill_name"], row["country"]]
        assert row["postings"] == len(salaries)
        for band, percentile in pay.SALARY_PERCENTILES.items():
            ranks = [
                rank
                for rank, value in enumerate(sorted(salaries), 1)
                if value == row[band]
            ]
            rank_error = min(
                abs(rank - len(salaries) * percentile / 100) for rank in ranks
            )
            assert rank_error <= 0.01 * len(salaries) + 1


def test_approx_employer_counts_are_within_five_percent(spark, data_dir):
    groups = defaultdict(list)
    for posting in brute_force.postings(data_dir):
        company = normalize_name(posting.company)
        day = posting.date_id
        for skill in (
            posting.skills if day and company not in (None, "", "unknown") else ()
        ):
            for quarter in (f"{day.year}-Q{(day.month + 2) // 3}", "ALL"):
                groups[skill, quarter].append(company)
    rows = collect_rows(analysis.approx_employers_per_skill(spark, data_dir))
    assert len(rows) == len(groups)
    for row in rows:
        companies = groups[row["skill_name"], row["year_quarter"]]
        assert row["postings"] == len(companies)
        assert row["employers"] == pytest.approx(len(set(companies)), rel=0.05, abs=2)


def assert_frequent_items(result_df, exact_counts: Counter):
    country_totals = Counter(country for country, _ in exact_counts.elements())
    rows_by_key = {
        (row["country"], row["title"]): row for row in collect_rows(result_df)
    }
    assert set(rows_by_key) >= {
        key for key, n in exact_counts.items() if 100 * n >= country_totals[key[0]]
    }
    for key, row in rows_by_key.items():
        total = country_totals[key[0]]
        assert row["country_postings"] == total and exact_counts[key] >= 0.008 * total
        assert row["estimated_postings"] == pytest.approx(
            exact_counts[key], abs=0.002 * total
        )


def test_frequent_titles_have_no_false_negatives(spark, data_dir):
    titled_postings = [
        posting
        for posting in brute_force.postings(data_dir)
        if normalize_name(posting.title)
    ]
    counts = Counter(
        (normalize_name(p.country, "unknown"), normalize_name(p.title))
        for p in titled_postings
    )
    assert_frequent_items(analysis.approx_frequent_titles(spark, data_dir), counts)


def test_frequent_titles_are_found_when_cardinality_exceeds_sketch_size(spark):
    title_expr = """CASE WHEN id % 1000 < 10 THEN 'just frequent' WHEN id % 1000 < 17 THEN 'too rare'
        WHEN id % 1000 < 350 THEN 'dominant' ELSE string(id) END AS title"""
    postings_df = spark.range(200_000).selectExpr("'northland' AS country", title_expr)
    counts = Counter(values(postings_df, "country", "title"))
    assert_frequent_items(titles.frequent_titles(postings_df, min_share_pct=1), counts)


def assign_train_test_split(posting) -> str:
    if posting.midpoint is None or not 10_000 <= posting.midpoint <= 500_000:
        return "unlabelled"
    return (
        "test" if hashlib.md5(posting.source_id.encode()).hexdigest() < "3" else "train"
    )


def test_salary_model_beats_median_baseline_on_held_out_postings(
    spark, sample_dir, tmp_path
):
    postings = brute_force.postings(sample_dir)
    estimates_df = analysis.salary_estimate(spark, sample_dir)
    expected_splits = sorted(
        (p.source_id, assign_train_test_split(p), p.midpoint) for p in postings
    )
    assert (
        values(estimates_df, "source_id", "split", "salary_midpoint") == expected_splits
    )

    predictions = dict(values(estimates_df, "source_id", "estimated_salary"))
    median = float(
        statistics.median(
            p.midpoint for p in postings if assign_train_test_split(p) == "train"
        )
    )
    held_out = {
        p.source_id: float(p.midpoint)
        for p in postings
        if assign_train_test_split(p) == "test"
    }
    model_mae = statistics.mean(
        abs(predictions[source_id] - salary) for source_id, salary in held_out.items()
    )
    baseline_mae = statistics.mean(abs(median - salary) for salary in held_out.values())
    assert model_mae <= 0.5 * baseline_mae
    assert salary_model.compute_held_out_error(estimates_df) == pytest.approx(
        (model_mae, baseline_mae), rel=0.01
    )

    inflated_salary = {"salary_min": Decimal(400_000), "salary_max": Decimal(400_000)}
    staged_rows = read_rows(sample_dir, "raw_postings")
    modified_rows = [
        row | inflated_salary if row["source_id"] in held_out else row
        for row in staged_rows
    ]
    rerun_df = analysis.salary_estimate(
        spark, write_tables(tmp_path, raw_postings=modified_rows)
    )
    assert dict(values(rerun_df, "source_id", "estimated_salary")) == predictions


@pytest.mark.parametrize("salary", [None, Decimal(50_000)])
def test_salary_model_handles_missing_or_constant_labels(spark, tmp_path, salary):
    staged_rows = [make_staged_row(n, salary_min=salary) for n in range(6)]
    staged_rows.append(
        make_staged_row(
            9, title="", company=None, extracted_skills=None, salary_min=None
        )
    )
    estimates_df = analysis.salary_estimate(
        spark, write_tables(tmp_path, raw_postings=staged_rows)
    )
    predictions = values(estimates_df, "estimated_salary")
    assert len(predictions) == 7 and all(
        10_000 <= prediction <= 500_000 for prediction in predictions
    )


def test_salary_model_learns_effect_of_rare_city(spark, tmp_path):
    city_count = salary_model.MAX_JOINT_FEATURES + 20
    staged_rows = [
        make_staged_row(n, city=f"Town {n % city_count}")
        for n in range(20 * city_count)
    ]
    high_salary_city = {
        "city": "Goldcombe",
        "salary_min": Decimal(90_000),
        "salary_max": Decimal(90_000),
    }
    staged_rows += [make_staged_row(-n, **high_salary_city) for n in range(2, 10)]
    staged_rows += [make_staged_row(-1, city="Goldcombe", salary_min=None)]
    estimates_df = analysis.salary_estimate(
        spark, write_tables(tmp_path, raw_postings=staged_rows)
    )
    predictions = dict(values(estimates_df, "source_id", "estimated_salary"))
    assert 65_000 < predictions["advert--1"] < 90_000
    assert predictions["advert-1"] == pytest.approx(45_000, rel=0.01)


def test_stacks_differing_only_in_rare_skills_get_separate_clusters(spark, tmp_path):
    common_skills = [f"tool{n}" for n in range(4100)]
    staged_rows = [
        make_staged_row(n, extracted_skills=[*common_skills, f"rare{n}"])
        for n in range(2)
    ]
    clusters_df = analysis.stack_archetypes(
        spark, write_tables(tmp_path, raw_postings=staged_rows)
    )
    assert values(clusters_df, "archetype", "distance") == [(0, 0.0), (1, 0.0)]


def compute_squared_centroid_distances(stacks: list[set]) -> list[float]:
    counts = Counter(skill for stack in stacks for skill in stack)
    centroid = {skill: count / len(stacks) for skill, count in counts.items()}
    return [
        sum(((skill in stack) - centroid[skill]) ** 2 for skill in centroid)
        for stack in stacks
    ]


def test_clusters_are_compact_and_deterministic(spark, data_dir):
    stacks = {p.source_id: p.skills for p in brute_force.postings(data_dir) if p.skills}
    clusters_df = analysis.stack_archetypes(spark, data_dir)
    rows = collect_rows(clusters_df)
    skill_counts = sorted(
        (source_id, len(stack)) for source_id, stack in stacks.items()
    )
    assert values(clusters_df, "source_id", "skill_count") == skill_counts
    assert {row["archetype"] for row in rows} <= set(range(8))
    assignments = {
        (frozenset(stacks[row["source_id"]]), row["archetype"]) for row in rows
    }
    assert len(assignments) == len(dict(assignments))
    for cluster_id in range(8):
        members = [row for row in rows if row["archetype"] == cluster_id]
        expected = compute_squared_centroid_distances(
            [stacks[row["source_id"]] for row in members]
        )
        assert [row["distance"] for row in members] == pytest.approx(expected, abs=1e-9)
    assert sum(row["distance"] for row in rows) <= 0.75 * sum(
        compute_squared_centroid_distances([*stacks.values()])
    )
    rerun_df = analysis.stack_archetypes(spark, data_dir)
    assert values(rerun_df, "source_id", "archetype") == values(
        clusters_df, "source_id", "archetype"
    )


@pytest.mark.parametrize("stacks", [[["sql"]], [["sql"], ["aws"], ["aws", "sql"]]])
def test_fewer_than_k_distinct_stacks_get_one_cluster_each(spark, tmp_path, stacks):
    staged_rows = [
        make_staged_row(n, extracted_skills=stack) for n, stack in enumerate(stacks * 2)
    ]
    clusters_df = analysis.stack_archetypes(
        spark, write_tables(tmp_path, raw_postings=staged_rows)
    )
    assert values(clusters_df, "archetype", "distance") == [
        (n // 2, 0.0) for n in range(len(staged_rows))
    ]


@pytest.mark.parametrize("query", APPROX_QUERIES)
def test_empty_staging_returns_no_estimates(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
