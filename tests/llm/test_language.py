from collections import Counter

import pytest
from pyspark.sql import functions as F

from hirelake.llm import language, queries
from hirelake.llm.language import (
    filter_known_languages,
    detect_language,
    build_language_profiles,
)
from tests.llm.corpus import (
    SYLLABLES,
    assert_columns_untouched,
    make_documents,
    edge_case_rows,
    generate_text,
    collect_sorted_tuples,
)
from tests.support import read_rows, collect_rows

LABELLED_ROWS = [
    (n, generate_text(n, 80, lang), lang) for lang in SYLLABLES for n in range(4)
]


def build_ngram_profile(text: str, size: int) -> dict[str, int]:
    ngram_counts = Counter()
    for word in "".join(c if c.isalpha() else " " for c in text.lower()).split():
        padded = f" {word}  "
        ngram_counts.update(
            padded[start : start + n]
            for start in range(len(word) + 1)
            for n in (1, 2, 3)
        )
    top_ngrams = sorted(ngram_counts, key=lambda ngram: (-ngram_counts[ngram], ngram))[
        :size
    ]
    return {ngram: rank for rank, ngram in enumerate(top_ngrams)}


def brute_force_language_detection(
    text: str | None, size: int, text_size: int
) -> tuple[str, float]:
    text_profile = build_ngram_profile(text or "", text_size)
    if not text_profile:
        return "und", 0.0
    distances = []
    for lang in SYLLABLES:
        lang_profile = build_ngram_profile(
            " ".join(text for _, text, label in LABELLED_ROWS if label == lang), size
        )
        rank_diffs = [
            abs(rank - lang_profile[ngram]) if ngram in lang_profile else size
            for ngram, rank in text_profile.items()
        ]
        distances.append((sum(rank_diffs), lang))
    distance, lang = min(distances)
    return lang, 1 - distance / (len(text_profile) * size)


@pytest.fixture(scope="module")
def profiles(spark):
    invalid_rows = [
        (90, generate_text(9, 500, "south"), None),
        (91, None, "west"),
        (92, "12 34", "west"),
    ]
    return build_language_profiles(
        make_documents(spark, LABELLED_ROWS + invalid_rows), size=120
    ).cache()


def test_detection_uses_out_of_place_distance(spark, profiles):
    mixed_rows = [
        (n, f"{generate_text(n, n, 'south')}, {generate_text(n, 12 - n, 'east')}")
        for n in range(12)
    ]
    docs_df = make_documents(spark, edge_case_rows() + mixed_rows)
    result_df = docs_df.select(
        "text", detect_language(F.col("text"), profiles, size=50).alias("verdict")
    )
    for text, (lang, score) in result_df.collect():
        assert (lang, pytest.approx(score)) == brute_force_language_detection(
            text, 120, 50
        )


def test_ngram_counts_are_independent_of_chunk_size(monkeypatch):
    text = generate_text(1, 300, "south")
    expected = [array.tolist() for array in language._count_ngrams(text)]
    monkeypatch.setattr(language, "_STRETCH", 37)
    assert [array.tolist() for array in language._count_ngrams(text)] == expected


def test_language_ties_are_broken_alphabetically(spark):
    docs_df = make_documents(spark, [(1, "same words", "zz"), (2, "same words", "aa")])
    prediction = detect_language(F.col("text"), build_language_profiles(docs_df))
    assert collect_sorted_tuples(docs_df, prediction["lang"].alias("lang")) == [
        ("aa",),
        ("aa",),
    ]


def test_filter_keeps_only_known_languages(spark, profiles):
    known_lang_rows = [(1, generate_text(7, 60)), (None, generate_text(7, 60, "east"))]
    docs_df = make_documents(
        spark, [*known_lang_rows, (3, "ξψω ζφχ"), (4, "1 + 1"), (5, None)]
    )
    filtered_df = filter_known_languages(docs_df, profiles)
    assert collect_sorted_tuples(filtered_df, "doc_id") == [(1,), (None,)]
    assert_columns_untouched(filtered_df, docs_df)


def test_language_is_undetermined_without_profiles(odd_docs, no_docs):
    predicted_lang = detect_language(F.col("text"), build_language_profiles(no_docs))[
        "lang"
    ].alias("lang")
    assert set(collect_sorted_tuples(odd_docs, predicted_lang)) == {("und",)}
    assert collect_sorted_tuples(no_docs, predicted_lang) == []
    assert (
        filter_known_languages(odd_docs, build_language_profiles(no_docs)).count()
        == len(edge_case_rows()) - 4
    )


def test_accuracy_on_held_out_documents(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")}
    rows = collect_rows(queries.language_id(spark, sample_dir))
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]] for row in rows if row["held_out"]
    ]
    assert len(rows) == len(labels) and 0.2 < len(is_correct) / len(rows) < 0.3
    assert sum(is_correct) / len(is_correct) > 0.98
