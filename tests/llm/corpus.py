"""Small synthetic corpora for the tests."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "row doc payload bucket digit kept size shard point content member rank found hits items "
    "fingerprint root first chunks cuts length piece label bag score blob_id rules _salt"
).split()

SYLLABLES = {
    "north": "th an er ing ou st wh ed".split(),
    "south": "ción ado ñ ll os ez que í".split(),
    "east": "ко ст ра ни ов ть ло ж".split(),
}


def generate_text(seed, num_words: int, lang: str = "north") -> str:
    rng = random.Random(f"{seed}{lang}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 5)))
        for _ in range(num_words)
    ]
    return " ".join(words)


def generate_sentences(seed, count: int, separator: str = " ") -> str:
    return separator.join(
        f"{generate_text((seed, n), 3 + n % 6).capitalize()}." for n in range(count)
    )


def edge_case_rows() -> list[tuple]:
    """Return rows with null, blank and very long texts, duplicates, and null or conflicting ids."""
    long_text = generate_sentences("long", 24_000, "\n")
    return [
        (1, generate_sentences(1, 12, "\n")),
        (1, generate_sentences(1, 12, "\n")),
        (2, generate_sentences(2, 9)),
        (2, generate_sentences(3, 9)),
        (None, generate_sentences(2, 9).upper()),
        (None, generate_sentences(4, 9, "\r\n")),
        (None, None),
        (3, None),
        (4, ""),
        (5, " \t\n\n\n"),
        (6, "İstanbul ÄÖ ß \U0001f600\u00a0x \x00 12\u2003 K"),
        (7, long_text),
        (-8, generate_sentences(1, 12, "\n")),
        (2**62, "one"),
    ]


def make_documents(spark, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang])`` rows and add all `COLLIDING_COLUMNS`."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    docs_df = spark.createDataFrame(table).coalesce(3)
    return docs_df.withColumns(dict.fromkeys(COLLIDING_COLUMNS, F.lit("mine")))


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(row.values() for row in df.select(*columns).toArrow().to_pylist())


def assert_columns_untouched(result_df: DataFrame, input_df: DataFrame) -> None:
    assert result_df.dtypes == input_df.dtypes
    assert set(collect_sorted_tuples(result_df, *COLLIDING_COLUMNS)) <= {
        ("mine",) * len(COLLIDING_COLUMNS)
    }


def get_ranked_documents(docs_df: DataFrame) -> list[tuple]:
    """Return distinct ``(doc_id, text)`` pairs ordered by id (nulls last), then by text hash."""
    distinct_df = docs_df.select("doc_id", "text").distinct()
    sorted_df = distinct_df.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text"))
    return list(map(tuple, sorted_df.collect()))


def run_duckdb_sql(statement: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(statement)).to_pylist()
