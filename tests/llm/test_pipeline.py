import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from hirelake.sources.scratch import written
from tests.llm.corpus import (
    assert_columns_untouched,
    make_documents,
    generate_text,
    collect_sorted_tuples,
)

QUESTION = generate_text("question", 20)
LONG_TEXT = generate_text("long", 150_000)
ROWS = [
    (1, generate_text(1, 200), "north"),
    (1, generate_text(1, 200), "north"),
    (2, generate_text(2, 200, "south"), "south"),
    (3, generate_text(2, 200, "south").replace("o", "O"), None),
    (4, LONG_TEXT, "north"),
    (5, f"{LONG_TEXT} again", "north"),
    (6, f"{generate_text(6, 100)} {QUESTION}", "north"),
    (7, "1234 5678", "north"),
    (8, None, "south"),
    (9, generate_text(9, 200, "east"), None),
    (None, generate_text(10, 200), "north"),
]


@pytest.fixture
def data_dir(tmp_path):
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), tmp_path / "benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_drops_only_expected_rows(spark, data_dir):
    docs_df, ids_by_stage = make_documents(spark, ROWS), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df, input_df = written(stage(spark, docs_df, data_dir)), docs_df
        assert_columns_untouched(docs_df, input_df)
        ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_sorted_tuples(docs_df, "doc_id")
        ]
    assert ids_by_stage == {
        "language_id": [1, 1, 2, 3, 4, 5, 6, None],
        "exact_dedup": [1, 3, 4, 5, 6, None],
        "simhash_dedup": [1, 3, 4, 6, None],
        "decontamination": [1, 3, 4, None],
    }


@pytest.mark.parametrize(
    "rows, packed", [(ROWS[:4] + ROWS[6:], [(1,), (3,), (None,)]), ([], [])]
)
def test_pipeline_packs_remaining_documents(spark, data_dir, rows, packed):
    make_documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    assert (
        collect_sorted_tuples(corpus_pipeline.run(spark, data_dir), "doc_id") == packed
    )
