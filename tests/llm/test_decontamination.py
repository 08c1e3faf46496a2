import re

import numpy as np
import pytest

from hirelake.llm import decontamination, queries
from hirelake.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    assert_columns_untouched,
    make_documents,
    sort_rows,
    edge_case_rows,
    generate_text,
    run_duckdb_sql,
    collect_sorted_tuples,
)
from tests.support import assert_same_rows, get_query_plan, collect_rows

QUESTION = generate_text("question", 30).split()
BENCHMARK_ITEMS = [
    (9, " ".join(QUESTION)),
    (9, " ".join(QUESTION)),
    (10, " ".join(QUESTION[5:17])),
    (11, "Two, words"),
    (12, "\U0001f600\u00a0X"),
    (None, "one"),
    (13, None),
    (14, "?!"),
    (15, edge_case_rows()[11][1][-300:]),
]
ROWS = edge_case_rows() + [
    (20, "_".join(QUESTION[:10]).upper()),
    (21, " ".join(QUESTION[:9])),
    (22, " ".join(QUESTION[9:18])),
    (23, f"{' '.join(QUESTION[3:20])} gap two words {' '.join(QUESTION[-10:])}"),
    (24, "two"),
    (25, "words"),
]


def create_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").coalesce(2)


def brute_force_decontamination(rows: list[tuple]) -> list[tuple]:
    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    ngram_index = {}
    for item_id, words in (
        (item_id, tokenize(text)) for item_id, text in BENCHMARK_ITEMS
    ):
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index.setdefault(tuple(words[start : start + 10]), set()).add(item_id)
    expected = []
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows):
        hit_positions, item_ids = set(), set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if matches := ngram_index.get(tuple(words[start : start + length])):
                    hit_positions = hit_positions | set(range(start, start + length))
                    item_ids = item_ids | matches
        expected.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(map(str, item_ids - {None})),
            )
        )
    return sort_rows(expected)


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_duckdb_sql(queries.DECONTAMINATION_SQL, sample_dir)
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(queries.decontamination(spark, sample_dir), expected)


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_edge_cases_match_brute_force_across_benchmark_block_sizes(spark, block_bytes):
    result_df = find_contamination(
        make_documents(spark, ROWS),
        create_benchmark_df(spark, BENCHMARK_ITEMS),
        10,
        block_bytes,
    )
    assert collect_sorted_tuples(
        result_df, "doc_id", "n_words", "n_hit", "items"
    ) == brute_force_decontamination(ROWS)


def test_hits_are_verified_when_all_hashes_collide(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_MULTIPLIER", np.uint64(0))
    rows = [*ROWS[-6:], (26, " ".join(reversed(QUESTION)))]
    result_df = find_contamination(
        make_documents(spark, rows), create_benchmark_df(spark, BENCHMARK_ITEMS)
    )
    assert collect_sorted_tuples(
        result_df, "doc_id", "n_words", "n_hit", "items"
    ) == brute_force_decontamination(rows)


def test_removes_contaminated_spans_or_documents_without_shuffle(spark):
    docs_df = make_documents(
        spark, [(1, "Né \U0001f600: TWO – no, two words!"), (2, "fine"), (3, None)]
    )
    result_df = find_contamination(docs_df, create_benchmark_df(spark, BENCHMARK_ITEMS))
    assert [
        (row["spans"], row["text"]) for row in collect_rows(result_df.orderBy("doc_id"))
    ] == [
        ([{"start": 16, "end": 25}], "Né \U0001f600: TWO – no, !"),
        ([], "fine"),
        ([], None),
    ]
    clean_df = drop_contaminated(docs_df, create_benchmark_df(spark, BENCHMARK_ITEMS))
    assert collect_sorted_tuples(clean_df, "doc_id") == [(2,), (3,)]
    assert_columns_untouched(clean_df, docs_df)
    assert "Exchange" not in get_query_plan(result_df) + get_query_plan(clean_df)


def test_empty_tables(spark, odd_docs, no_docs):
    assert drop_contaminated(odd_docs, create_benchmark_df(spark, [])).count() == len(
        edge_case_rows()
    )
    assert (
        find_contamination(
            no_docs, create_benchmark_df(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
