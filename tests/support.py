"""Test data builders and result comparison helpers. All names in the test data are fictional."""

import json
import math
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from hirelake.queries.catalog import get_sql
from hirelake.sources.schemas import SOURCE_SCHEMAS
from hirelake.sources.taxonomy import STARTER_SKILLS

REFERENCE_TIME = datetime(2026, 12, 1, 12, tzinfo=timezone.utc)

# Force the query plans Spark would use for large data, and use a time zone far from UTC.
CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.session.timeZone": "Pacific/Chatham",
}

TAXONOMY = [
    {"skill": name, "taxonomy_order": order, "category": category, "pattern": pattern}
    for order, (name, category, pattern) in enumerate(STARTER_SKILLS, start=1)
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(12,2)": pa.decimal128(12, 2),
    "array<string>": pa.list_(pa.string()),
}


def hours_ago(hours: float) -> datetime:
    return REFERENCE_TIME - timedelta(hours=hours)


def record(source_id, **fields) -> dict:
    return {
        "id": source_id,
        "title": "Data Engineer",
        "company": {"display_name": "Marlowe Works"},
        "location": {
            "display_name": "Aldham",
            "area": ["Northland", "Fenshire", "Aldham"],
        },
        "created": "2026-11-30T08:00:00Z",
        "description": "Python and SQL.",
        **fields,
    }


def make_landed_file(file_id: int, batch_id: str, content, **columns) -> dict:
    body = content if isinstance(content, str) else json.dumps({"results": content})
    return {
        "file_id": file_id,
        "pull_batch_id": batch_id,
        "file_name": "2026-12-01_data-engineer.json",
        "landed_at": REFERENCE_TIME + timedelta(minutes=file_id),
        "body": body,
        **columns,
    }


def make_staged_row(row_id: int, **columns) -> dict:
    return {
        "id": row_id,
        "pull_batch_id": "first",
        "source_id": f"advert-{row_id}",
        "title": "Data Engineer",
        "company": "Marlowe Works",
        "city": "Aldham",
        "state": "Fenshire",
        "country": "Northland",
        "date_id": date(2026, 11, 30),
        "salary_min": Decimal(40_000),
        "salary_max": Decimal(50_000),
        "extracted_skills": ["python"],
        "loaded_at": hours_ago(2),
        **columns,
    }


def run(run_id: str, age_hours: float, **columns) -> dict:
    return {
        "run_id": run_id,
        "started_at": hours_ago(age_hours),
        "status": "SUCCESS",
        **columns,
    }


def create_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    ddl_tokens = SOURCE_SCHEMAS[table_name].split()
    types = [_ARROW_TYPES[token.removesuffix(",")] for token in ddl_tokens[1::2]]
    return pa.Table.from_pylist(rows, pa.schema(zip(ddl_tokens[::2], types)))


def create_table_df(spark, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table_name, rows))


def create_df_from_rows(spark, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def evaluate_column_function(spark, column_fn, inputs) -> list:
    """Return a column function's result for each input, evaluated in Spark tasks as in production."""
    input_df = create_df_from_rows(
        spark, [{"place": i, "given": value} for i, value in enumerate(inputs)]
    )
    result_df = input_df.repartition(2).withColumn("result", column_fn(F.col("given")))
    return [result for _, result in values(result_df, "place", "result")]


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write the source tables as Parquet. Omitted tables are empty, except for the taxonomy."""
    data_dir.mkdir(exist_ok=True)
    for name, rows in {
        **dict.fromkeys(SOURCE_SCHEMAS, []),
        "skill_taxonomy": TAXONOMY,
        **tables,
    }.items():
        pq.write_table(create_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect the sorted values of one column, or sorted tuples for multiple columns."""
    rows = [
        tuple(map(plain, row.values())) for row in collect_rows(df.select(*columns))
    ]
    return sorted([row if len(columns) > 1 else row[0] for row in rows], key=_sort_key)


def run_reference_query(query_name: str, data_dir: str) -> list[dict]:
    return run_duckdb_sql(get_sql(query_name), data_dir)


def run_duckdb_sql(statement: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table in SOURCE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(statement)).to_pylist()


def assert_same_rows(actual, expected) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats with a tolerance."""
    actual, expected = (
        collect_rows(x) if isinstance(x, DataFrame) else x for x in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        assert list(row) == list(
            expected_row
        ), f"columns {list(row)} instead of {list(expected_row)}"
        diffs = {
            c: (row[c], expected_row[c])
            for c in expected_row
            if not _values_equal(row[c], expected_row[c])
        }
        assert not diffs, f"{diffs} in {expected_row}"


def _sort_rows(rows: list[dict]) -> list[dict]:
    rows = [{column: plain(value) for column, value in row.items()} for row in rows]
    return sorted(
        rows, key=lambda r: repr([v for v in r.values() if not isinstance(v, float)])
    )


def plain(value):
    if isinstance(value, datetime):
        return value.replace(tzinfo=value.tzinfo or timezone.utc).astimezone(
            timezone.utc
        )
    return value


def _sort_key(value):
    return (
        tuple(map(_sort_key, value))
        if isinstance(value, tuple)
        else (value is not None, value)
    )


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def get_file_mtimes(directory) -> dict[Path, int]:
    """Return the modification time of every path under a directory."""
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("*")}


def get_query_plan(df: DataFrame) -> str:
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def run_queries_concurrently(spark, queries: dict, data_dir: str) -> dict[str, Future]:
    """Return a future of each query's rows and plan. Uses threads, as small queries are latency-bound."""

    def run_query(query):
        result_df = query(spark, data_dir)
        return result_df.toArrow(), get_query_plan(result_df)

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(run_query, query) for name, query in queries.items()}


@contextmanager
def settings(spark, conf: dict[str, str]):
    original_conf = {key: spark.conf.get(key) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in reversed(original_conf.items()):
            spark.conf.set(key, value)


class SimulatedCrash(BaseException):
    """Simulates process termination, which jobs cannot catch."""


@contextmanager
def stopping_before_write(writes_done: int, stop: type[BaseException] = SimulatedCrash):
    """Allow `writes_done` table writes, then raise `stop` on the next. Scratch writes don't count."""
    original_write = DataFrameWriter.parquet
    write_counter = count()

    def write_or_raise(writer, path, **options):
        is_scratch = Path(path).name.startswith("hirelake-rows-")
        if not is_scratch and next(write_counter) >= writes_done:
            raise stop("stopped for the test")
        original_write(writer, path, **options)

    with patch.object(DataFrameWriter, "parquet", write_or_raise):
        yield
