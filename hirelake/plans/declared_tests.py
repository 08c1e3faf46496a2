"""Declarative column tests for nulls, uniqueness, accepted values and relationships.

Regardless of the number of tests, each table is read once and all values share one shuffle.
Values are partially aggregated before the shuffle, so frequent values do not cause skew.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.literals import collection_literal
from hirelake.functions.status import status_from_conditions

NOT_NULL, UNIQUE = "not_null", "unique"
ACCEPTED_VALUES = "accepted_values"
RELATIONSHIPS = "relationships"


class ColumnTest(NamedTuple):
    """A test on a single column. Only `not_null` treats nulls as violations."""

    kind: str
    table: str
    column: str
    accepted: tuple[str, ...] = ()
    parent: tuple[str, str] | None = None


def not_null(table: str, *columns: str) -> list[ColumnTest]:
    return [ColumnTest(NOT_NULL, table, column) for column in columns]


def unique(table: str, column: str) -> ColumnTest:
    return ColumnTest(UNIQUE, table, column)


def primary_key(table: str, column: str) -> list[ColumnTest]:
    return [unique(table, column), *not_null(table, column)]


def accepted_values(table: str, column: str, values: Sequence[str]) -> ColumnTest:
    return ColumnTest(ACCEPTED_VALUES, table, column, accepted=tuple(values))


def relationship(
    table: str, column: str, parent_table: str, parent_column: str
) -> ColumnTest:
    return ColumnTest(
        RELATIONSHIPS, table, column, parent=(parent_table, parent_column)
    )


# Accepted values for skill_category.
SKILL_CATEGORIES = (
    "language",
    "database",
    "warehouse",
    "orchestration",
    "transformation",
    "processing",
    "streaming",
    "cloud",
    "platform",
    "iac",
    "tool",
    "bi",
    "other",
)

STAR_SCHEMA_TESTS = (
    *primary_key("raw_postings", "id"),
    *not_null("raw_postings", "source_id", "pull_batch_id", "title"),
    *primary_key("ingest_runs", "run_id"),
    *not_null("ingest_runs", "status"),
    *primary_key("stg_raw_postings", "posting_sk"),
    *not_null("stg_raw_postings", "source_id", "title"),
    *primary_key("dim_date", "date_id"),
    *primary_key("dim_company", "company_sk"),
    *not_null("dim_company", "company_name"),
    *primary_key("dim_location", "location_sk"),
    *primary_key("dim_skill", "skill_sk"),
    *not_null("dim_skill", "skill_name", "skill_category"),
    accepted_values("dim_skill", "skill_category", SKILL_CATEGORIES),
    *primary_key("fct_postings", "posting_sk"),
    *not_null("fct_postings", "source_id", "skill_count"),
    *not_null("fct_posting_skills", "posting_sk", "skill_sk"),
    relationship("fct_posting_skills", "posting_sk", "fct_postings", "posting_sk"),
    relationship("fct_posting_skills", "skill_sk", "dim_skill", "skill_sk"),
)

LOG_TESTS = (
    *not_null("load_queue", "company"),
    *not_null("quality_checks", "run_id"),
    unique("load_queue", "source_id"),
    unique("run_events", "event_id"),
    accepted_values("ingest_runs", "status", ["SUCCESS", "FAILED"]),
    accepted_values("quality_checks", "status", ["PASS", "WARN", "FAIL"]),
    relationship("load_queue", "pull_batch_id", "ingest_runs", "run_id"),
    relationship("quality_checks", "run_id", "ingest_runs", "run_id"),
    relationship("run_alerts", "run_id", "ingest_runs", "run_id"),
)


def get_required_tables(tests: Sequence[ColumnTest]) -> set[str]:
    return {test.table for test in tests} | {
        test.parent[0] for test in tests if test.parent
    }


def find_violations(
    tables: Mapping[str, DataFrame], tests: Sequence[ColumnTest]
) -> DataFrame:
    """Return one row per test and violating value, with that value's row count."""
    return (
        _count_test_values(tables, tests)
        .filter("offends")
        .select("test", "table_name", "column_name", "value", "row_count")
        .fillna({"value": ""})
    )


def outcomes(tables: Mapping[str, DataFrame], tests: Sequence[ColumnTest]) -> DataFrame:
    """Return one result row per test.

    ``failures`` counts distinct values for `unique` and `accepted_values`, and rows otherwise.
    """
    weight = F.when(F.col("test").isin(UNIQUE, ACCEPTED_VALUES), 1).otherwise(
        F.col("row_count")
    )
    failures = F.sum(F.when(F.col("offends"), weight).otherwise(0))
    return (
        _count_test_values(tables, tests)
        .groupBy("number", "test", F.col("table_name").alias("model"), "column_name")
        .agg(
            F.sum("row_count").alias("rows_tested"),
            failures.alias("failures"),
            status_from_conditions(failures == 0).alias("status"),
        )
        .drop("number")
    )


def _count_test_values(
    tables: Mapping[str, DataFrame], tests: Sequence[ColumnTest]
) -> DataFrame:
    """Count rows per test and value, and flag violations in ``offends``."""
    structs_by_table = defaultdict(list)
    for test_index, test in enumerate(tests):
        value = F.col(test.column)
        # For not-null tests, map non-null values to a constant so they combine before the shuffle.
        value = F.when(value.isNotNull(), "") if test.kind == NOT_NULL else value
        structs_by_table[test.table].append(
            _test_value_struct(test_index, value, is_tested=True)
        )
        if test.parent:
            parent_table, parent_column = test.parent
            structs_by_table[parent_table].append(
                _test_value_struct(test_index, F.col(parent_column), is_tested=False)
            )
    value_dfs = [
        tables[name].select(F.inline(F.array(*structs)))
        for name, structs in structs_by_table.items()
    ]
    # Add a placeholder row per test so that tests on empty tables still produce a result.
    test_indices = value_dfs[0].sparkSession.range(0, len(tests), 1, 1)
    value_dfs.append(
        test_indices.select(
            F.inline(F.array(_test_value_struct(F.col("id"), None, is_tested=False)))
        )
    )

    test_definitions = collection_literal(
        [
            {
                "test": t.kind,
                "table_name": t.table,
                "column_name": t.column,
                "accepted": t.accepted,
            }
            for t in tests
        ],
        "array<struct<test:string, table_name:string, column_name:string, accepted:array<string>>>",
    )
    kind = F.col("test")
    value = F.col("value")
    row_count = F.col("row_count")
    is_violation = (
        F.when(value.isNull(), kind == NOT_NULL)
        .when(kind == UNIQUE, row_count > 1)
        .when(kind == ACCEPTED_VALUES, ~F.array_contains("accepted", value))
        .otherwise((kind == RELATIONSHIPS) & ~F.col("has_parent"))
    )
    return (
        reduce(DataFrame.union, value_dfs)
        .groupBy("number", value)
        .agg(
            F.count_if("is_tested").alias("row_count"),
            F.bool_or(~F.col("is_tested")).alias("has_parent"),
        )
        .withColumn("declared", test_definitions[F.col("number")])
        .select("*", "declared.*")
        .withColumn("offends", (row_count > 0) & is_violation)
    )


def _test_value_struct(
    test_index: Column | int, value: Column | None, is_tested: bool
) -> Column:
    return F.struct(
        F.lit(test_index).cast("int").alias("number"),
        F.lit(value).cast("string").alias("value"),
        F.lit(is_tested).alias("is_tested"),
    )
