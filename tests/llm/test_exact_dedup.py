from collections import defaultdict

import pytest

from hirelake.llm import queries
from hirelake.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import (
    assert_columns_untouched,
    make_documents,
    sort_rows,
    edge_case_rows,
    run_duckdb_sql,
    collect_sorted_tuples,
)
from tests.support import assert_same_rows

COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def brute_force_exact_dedup(rows: list[tuple]) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[(text or "").encode().lower()].append(doc_id)
    expected = []
    for ids in ids_by_text.values():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        expected += [(doc_id, ids[0], len(ids), n == 0) for n, doc_id in enumerate(ids)]
    return sort_rows(expected)


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_duckdb_sql(queries.EXACT_DEDUP_SQL, sample_dir)
    assert_same_rows(queries.exact_dedup(spark, sample_dir), expected)


@pytest.mark.parametrize("small_bucket", [0, 8, 256])
def test_edge_cases_and_texts_differing_at_radix_digit_boundaries(
    spark, like_a_cluster, small_bucket
):
    texts = [
        char * (length // len(char.encode())) + suffix
        for char in ("a", "é")
        for length in (62, 63, 64, 2111, 2112, 70_000)
        for suffix in ("", "x", "X", "é", "É", "è", "\x00")
    ]
    rows = edge_case_rows() + list(enumerate(texts, start=100))
    result_df = find_exact_duplicates(
        make_documents(spark, rows), small_bucket=small_bucket
    )
    assert collect_sorted_tuples(result_df, *COLUMNS) == brute_force_exact_dedup(rows)


def test_buckets_with_same_max_id_are_not_merged(spark):
    rows = [(doc_id, char * 64 + "tail") for char in "ab" for doc_id in (None, 9)]
    assert (
        collect_sorted_tuples(
            find_exact_duplicates(make_documents(spark, rows)), "group_size"
        )
        == [(2,)] * 4
    )


def test_case_sensitive_when_fold_case_is_disabled(spark):
    docs_df = make_documents(spark, [(1, "Word"), (2, "word"), (3, "word")])
    assert collect_sorted_tuples(
        find_exact_duplicates(docs_df, fold_case=False), *COLUMNS
    ) == [
        (1, 1, 1, True),
        (2, 3, 2, False),
        (3, 3, 2, True),
    ]


def test_drop_duplicates_keeps_one_full_row_per_text(spark):
    docs_df = make_documents(
        spark, [(1, "a", "x"), (2, "A", "y"), (2, "A", "y"), (3, ""), (4, None)]
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert collect_sorted_tuples(deduped_df, "doc_id", "text", "lang") == [
        (2, "A", "y"),
        (4, None, None),
    ]
    assert_columns_untouched(deduped_df, docs_df)


def test_empty_table(no_docs):
    assert collect_sorted_tuples(find_exact_duplicates(no_docs), *COLUMNS) == []
