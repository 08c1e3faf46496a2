import pytest

from hirelake.llm.__main__ import OPERATORS, main
from tests.llm.corpus import make_documents, edge_case_rows, collect_sorted_tuples


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (*row, "north" if n % 2 else None) for n, row in enumerate(edge_case_rows())
    ]
    docs_df = make_documents(spark, rows).selectExpr(
        "*", "lang AS source", "length(text) AS n_chars"
    )
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    labels_sql = (
        "VALUES (1L, 1), (1L, 0), (2L, 0), (NULL, 1), (3L, NULL) AS t(doc_id, toxic)"
    )
    spark.sql(labels_sql).write.parquet(f"{corpus_dir}/labels.parquet")
    benchmark_sql = "VALUES (1L, 'one'), (NULL, NULL) AS t(item_id, text)"
    spark.sql(benchmark_sql).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("operator", [query.__name__ for query in OPERATORS])
def test_operator_output_covers_all_edge_case_documents(
    spark, data_dir, tmp_path, operator
):
    main([operator, "--data-dir", data_dir, "--output", f"{tmp_path}/result"])
    output_ids = collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/result"), "doc_id"
    )
    assert set(output_ids) == {(doc_id,) for doc_id, _ in edge_case_rows()}
    assert len(output_ids) == len(edge_case_rows()) or operator == "pattern_packing"
