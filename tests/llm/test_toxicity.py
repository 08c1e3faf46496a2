import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hirelake.llm import queries
from hirelake.llm.block_max import BlockMaxIndex
from hirelake.llm.terms import OTHER_WORDS, term_counts
from hirelake.llm.toxicity import NEIGHBOURS, _fit_logistic, score_toxicity
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    generate_text,
    collect_sorted_tuples,
)
from tests.support import read_rows, collect_rows

# Synthetic insults for testing.
INSULTS = ["grobnik", "zlurp", "fnarkle", "Müffgork"]


def make_document_text(doc_id: int) -> str:
    insults = random.Random(doc_id).choices(INSULTS, k=3) if doc_id % 4 == 0 else []
    return " ".join([generate_text(doc_id, 40), *[f"“{insult}”" for insult in insults]])


ROWS = [(n, make_document_text(n)) for n in range(100, 300)]
LABELS = [(n, int(n % 4 == 0)) for n in range(100, 240)]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int").coalesce(2)


def test_block_max_index_matches_brute_force_and_skips_blocks(monkeypatch):
    rng = np.random.default_rng(5)
    vectors = rng.integers(1, 3, (6000, 40)) * (rng.random((6000, 40)) < 0.04)
    vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    index = BlockMaxIndex.build(*np.nonzero(vectors), vectors[vectors > 0], 40)
    original_read = BlockMaxIndex._read
    blocks_read = []

    def read_spy(self, blocks, *query):
        blocks_read.extend(blocks)
        return original_read(self, blocks, *query)

    monkeypatch.setattr(BlockMaxIndex, "_read", read_spy)
    for query in vectors[:300]:
        cosines = (vectors @ query).round(9)
        expected = [
            n for n in np.argsort(-cosines, kind="stable")[:15] if cosines[n] > 0
        ]
        actual, actual_cosines = index.nearest(
            np.flatnonzero(query), query[query > 0], 15
        )
        assert actual.tolist() == expected and actual_cosines == pytest.approx(
            cosines[expected]
        )
    assert len(blocks_read) < 0.5 * 300 * index.n_blocks


def test_flags_unlabelled_toxic_documents_with_evidence(spark, like_a_cluster):
    long_toxic_row = (None, f"{edge_case_rows()[11][1]} ZLURP!")
    edge_case_labels = [
        (None, 1),
        (1, None),
        (100, 0),
        (101, 0),
        (3, 0),
        (2, 0),
        (999, 1),
    ]
    docs_df = make_documents(spark, [*edge_case_rows(), long_toxic_row, *ROWS])
    rows = collect_rows(
        score_toxicity(docs_df, labels(spark, LABELS + edge_case_labels))
    )
    assert len(rows) == docs_df.count() and all(0 < row["score"] < 1 for row in rows)
    flagged = [row for row in rows if row["score"] >= 0.7]
    assert {row["doc_id"] for row in flagged} == {None, *range(100, 300, 4)}
    for evidence in (row["evidence"] for row in flagged):
        assert all(
            term.rstrip("*") in " ".join(INSULTS).lower() for term in evidence["terms"]
        )
        assert [neighbour["toxic"] for neighbour in evidence["neighbours"]] == [
            True
        ] * 3


@pytest.mark.parametrize("neighbours", [2, NEIGHBOURS])
def test_neighbours_and_scores_match_brute_force_knn(spark, neighbours):
    docs_df = make_documents(
        spark, [*ROWS, (1, f"{generate_text(1, 20_000)} zlurp"), (2, "zlurp"), (3, "")]
    )
    scored = collect_rows(score_toxicity(docs_df, labels(spark, LABELS), neighbours))
    vocabulary = [
        OTHER_WORDS,
        *{term for row in scored for term in row["evidence"]["terms"]},
    ]
    bags_of_words = docs_df.select("doc_id", term_counts(F.col("text"), vocabulary))
    ids, bags_of_words = zip(*bags_of_words.orderBy(F.xxhash64("doc_id")).collect())
    vectors = np.zeros((len(ids), len(vocabulary)))
    density = {}
    for n, vector, (terms, counts) in zip(ids, vectors, bags_of_words):
        vector[terms] = 1 + np.log(counts) * np.sign(terms)
        density[n] = np.log1p(np.sign(terms) @ counts) / np.log(2 + sum(counts))
    vectors *= 1 + np.log((1 + len(ids)) / (1 + np.count_nonzero(vectors, axis=0)))
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    cosines = {
        n: dict(zip(ids, row)) for n, row in zip(ids, (vectors @ vectors.T).round(9))
    }
    label_by_id = dict(LABELS)
    prior = (sum(label_by_id.values()) + 0.5) / (len(label_by_id) + 1)

    def find_neighbours(doc_id, exclude_id=None):
        candidates = [
            n
            for n in ids
            if n in label_by_id and n != exclude_id and cosines[doc_id][n] > 0
        ]
        return sorted(candidates, key=lambda n: -cosines[doc_id][n])[:neighbours]

    def compute_vote(doc_id, exclude_id=None):
        weights = {
            n: cosines[doc_id][n] ** 2 for n in find_neighbours(doc_id, exclude_id)
        }
        return (sum(weights[n] * label_by_id[n] for n in weights) + prior / 4) / (
            sum(weights.values()) + 1 / 4
        )

    features = np.array(
        [(compute_vote(n, exclude_id=n), density[n]) for n in label_by_id]
    )
    coefficients = _fit_logistic(
        *features.T, np.array(list(label_by_id.values()), bool)
    )
    for row in scored:
        neighbour_ids = [
            neighbour["example_id"] for neighbour in row["evidence"]["neighbours"]
        ]
        assert neighbour_ids == find_neighbours(row["doc_id"])[:3]
        odds = np.exp(
            np.dot(
                coefficients, [compute_vote(row["doc_id"]), density[row["doc_id"]], 1]
            )
        )
        assert row["score"] == pytest.approx(odds / (1 + odds))


def test_limits_cap_examples_but_all_documents_are_scored(spark):
    scored_df = score_toxicity(
        make_documents(spark, ROWS),
        labels(spark, LABELS),
        max_examples=100,
        max_postings=40,
    )
    rows = collect_rows(scored_df)
    example_ids = {
        neighbour["example_id"]
        for row in rows
        for neighbour in row["evidence"]["neighbours"]
    }
    assert len(rows) == len(ROWS) and 0 < len(example_ids) < 20


def make_corpus_with_toxic_duplicates(n_copies: int, edited: bool) -> tuple[list, list]:
    """Return the base rows and labels plus copies of a toxic text with thousands of unique terms."""
    toxic_text = generate_text("rant", 1500, "east")
    rows = [(1000 + n, f"{toxic_text} {n * edited}") for n in range(n_copies)]
    return ROWS + rows, LABELS + [(doc_id, 1) for doc_id, _ in rows]


@pytest.mark.parametrize("edited", [False, True])
def test_duplicated_toxic_text_does_not_mask_other_insults(spark, edited):
    rows, label_rows = make_corpus_with_toxic_duplicates(100, edited)
    scores = dict(
        collect_sorted_tuples(
            score_toxicity(make_documents(spark, rows), labels(spark, label_rows)),
            "doc_id",
            "score",
        )
    )
    assert [n for n, _ in ROWS if scores[n] >= 0.7] == list(range(100, 300, 4))


@pytest.mark.parametrize("n_copies", [0, 74])
def test_keeps_rare_toxic_terms_when_a_third_of_examples_are_near_duplicates(
    spark, n_copies
):
    # A synthetic insult that appears in nine labelled documents and one unlabelled document.
    rare_rows = [
        (500 + n, f"{generate_text(('rare', n), 40)} quibzag quibzag quibzag")
        for n in range(10)
    ]
    near_duplicates = [
        (1000 + n, f"{make_document_text(100)} {n}") for n in range(n_copies)
    ]
    label_rows = LABELS + [(doc_id, 1) for doc_id, _ in rare_rows[1:] + near_duplicates]
    scored_df = score_toxicity(
        make_documents(spark, ROWS + rare_rows + near_duplicates),
        labels(spark, label_rows),
    )
    rows = {row["doc_id"]: row for row in collect_rows(scored_df)}
    assert "quibzag" in rows[500]["evidence"]["terms"]
    flagged = {doc_id for doc_id, row in rows.items() if row["score"] >= 0.7}
    assert flagged == {*range(100, 300, 4), *dict(rare_rows + near_duplicates)}


def test_vocabulary_limit_drops_examples_but_keeps_terms_of_remaining_examples(spark):
    rows, label_rows = make_corpus_with_toxic_duplicates(8, edited=True)
    scored = collect_rows(
        score_toxicity(
            make_documents(spark, rows),
            labels(spark, label_rows),
            max_vocabulary_bytes=1000,
        )
    )
    half_examples_df = score_toxicity(
        make_documents(spark, rows), labels(spark, label_rows), max_examples=74
    )
    assert any(row["evidence"]["terms"] for row in scored)
    assert sorted(scored, key=repr) == sorted(collect_rows(half_examples_df), key=repr)


def test_scores_are_constant_without_both_label_classes(spark, odd_docs, no_docs):
    for label_rows in [], [(1, 0), (2, 0)]:
        (score,), *other_scores = set(
            collect_sorted_tuples(
                score_toxicity(odd_docs, labels(spark, label_rows)), "score"
            )
        )
        assert 0 < score <= 0.5 and not other_scores
    assert score_toxicity(no_docs, labels(spark, LABELS)).collect() == []


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_rows(sample_dir, "labels")
    }
    held_out = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    corrupted_labels = [
        1 - toxic if doc_id in held_out else toxic
        for doc_id, toxic in true_labels.items()
    ]
    table = pa.table({"doc_id": list(true_labels), "toxic": corrupted_labels})
    pq.write_table(table, tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")

    scored = collect_rows(queries.toxicity(spark, str(tmp_path)))
    rows = [row for row in scored if row["doc_id"] in true_labels]
    assert {row["doc_id"] for row in rows if row["held_out"]} == held_out
    scores, toxic = np.array(
        [(r["score"], true_labels[r["doc_id"]]) for r in rows if r["held_out"]]
    ).T
    assert np.mean((scores >= 0.7) == toxic) > 0.9
    assert np.mean((scores - toxic) ** 2) < 0.6 * toxic.var()
