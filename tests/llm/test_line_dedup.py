from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hirelake.llm import line_dedup
from hirelake.llm.line_dedup import remove_repeated_chunks
from hirelake.sources.scratch import written
from tests.llm.corpus import (
    make_documents,
    sort_rows,
    edge_case_rows,
    get_ranked_documents,
    generate_sentences,
    collect_sorted_tuples,
)
from tests.support import get_query_plan, collect_rows

BLOCKS = [generate_sentences(("block", n), 4 + 3 * n, "\n") for n in range(6)]
ROWS = [
    (
        50 - n,
        "\n".join(
            [
                generate_sentences(n, n % 4, "\n"),
                BLOCKS[n % 6],
                "",
                "",
                BLOCKS[n * n % 5],
            ]
        ),
    )
    for n in range(30)
]


def split_into_chunks(lines: list[str], min_lines: int, window: int) -> list[list[str]]:
    hashes = [xxh64_intdigest(line.encode(), 42) for line in lines]
    rolling_hashes = []
    for i in range(len(lines)):
        value = 2**63
        for lag in range(min(window, i + 1)):
            value ^= (hashes[i - lag] << lag | hashes[i - lag] >> 64 - lag) % 2**64
        rolling_hashes.append(value)
    local_minima = [
        pos
        for pos in range(min_lines, len(lines) - min_lines + 1)
        if rolling_hashes[pos - 1]
        == min(rolling_hashes[pos - min_lines : pos + min_lines - 1])
    ]
    boundaries = []
    for prev_pos, pos in pairwise([0, *local_minima]):
        if pos - prev_pos >= min_lines:
            boundaries.append(pos)
        elif pos - boundaries[-1] >= min_lines:
            boundaries.append(boundaries[-1] + min_lines)
    return [lines[start:end] for start, end in pairwise([0, *boundaries, len(lines)])]


def brute_force_line_dedup(
    docs_df, rows: list[tuple], min_lines: int = 2, window: int = 2
) -> list[tuple]:
    seen_chunks, deduped_texts = set(), {}
    for doc_id, text in get_ranked_documents(docs_df):
        retained_lines = []
        for chunk in map(
            tuple, split_into_chunks((text or "").split("\n"), min_lines, window)
        ):
            if (
                chunk not in seen_chunks
                or len(chunk) < min_lines
                or not "".join(chunk).strip()
            ):
                retained_lines += chunk
            seen_chunks.add(chunk)
        deduped_texts[doc_id, text] = text and "\n".join(retained_lines)
    return sort_rows((row[0], deduped_texts[row]) for row in rows)


@pytest.mark.parametrize("min_lines, window", [(2, 2), (3, 1)])
def test_matches_brute_force(spark, like_a_cluster, min_lines, window):
    rows = edge_case_rows() + ROWS
    docs_df = make_documents(spark, rows)
    result_df = remove_repeated_chunks(docs_df, min_lines, window)
    assert collect_sorted_tuples(result_df, "doc_id", "text") == brute_force_line_dedup(
        docs_df, rows, min_lines, window
    )


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    def write_with_constant_digest(chunks_df):
        assert "Python" not in get_query_plan(chunks_df)
        return written(chunks_df.withColumn("digest", F.lit(0)))

    monkeypatch.setattr(line_dedup, "written", write_with_constant_digest)
    docs_df = make_documents(spark, ROWS)
    result_df = remove_repeated_chunks(docs_df)
    assert collect_sorted_tuples(result_df, "doc_id", "text") == brute_force_line_dedup(
        docs_df, ROWS
    )
    assert "Python" not in get_query_plan(result_df)


def test_removes_duplicate_blocks_at_any_offset_and_keeps_single_lines(spark):
    block = generate_sentences("shared", 30, "\n")
    rows = [
        (n, "\n".join([generate_sentences(n, n + 1, "\n"), block, str(n)]))
        for n in range(1, 6)
    ]
    rows += [
        (n, f"{generate_sentences(n, 1)}\nSubscribe!\n{generate_sentences(-n, 1)}")
        for n in (6, 7)
    ]
    result = {
        row["doc_id"]: row
        for row in collect_rows(remove_repeated_chunks(make_documents(spark, rows)))
    }
    assert [result[n]["removed_lines"] >= 22 for n in range(1, 6)] == [False] + [
        True
    ] * 4
    for doc_id, text in rows:
        lines = text.split("\n")
        for chunk in reversed(result[doc_id]["removed"]):
            del lines[chunk["first_line"] : chunk["first_line"] + chunk["n_lines"]]
        assert result[doc_id]["text"] == "\n".join(lines)
    assert result[7]["text"] == rows[-1][1]


@pytest.mark.parametrize("min_lines, window, period", [(2, 2, 1), (3, 1, 1), (3, 2, 2)])
def test_collapses_runs_of_repeated_lines(spark, min_lines, window, period):
    rows = [
        (
            n,
            "\n".join(
                [f"top {n}", *[generate_sentences(n, period, "\n")] * n, f"end {n}"]
            ),
        )
        for n in (180, 181, 20_000)
    ]
    result = collect_rows(
        remove_repeated_chunks(make_documents(spark, rows), min_lines, window)
    )
    assert len(result) == len(rows)
    for row in result:
        retained_lines = row["text"].split("\n")
        assert set(retained_lines) == set(dict(rows)[row["doc_id"]].split("\n"))
        assert len(retained_lines) <= (period + 4) * min_lines
        assert {chunk["n_lines"] for chunk in row["removed"]} == {min_lines}


def test_texts_are_shuffled_once(spark, like_a_cluster):
    result_df = remove_repeated_chunks(written(make_documents(spark, ROWS)))
    result_df.collect()
    assert (
        get_query_plan(result_df).partition("Initial Plan")[0].count("ReusedExchange")
        >= 3
    )


def test_handles_empty_table_and_rejects_min_lines_of_one(no_docs):
    assert remove_repeated_chunks(no_docs).collect() == []
    with pytest.raises(ValueError):
        remove_repeated_chunks(no_docs, min_lines=1)
