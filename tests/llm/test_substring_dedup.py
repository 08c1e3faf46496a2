import random
import re

import pytest

from hirelake.llm.substring_dedup import UNIT_DELIMITERS, remove_repeated_passages
from tests.llm.corpus import (
    make_documents,
    sort_rows,
    edge_case_rows,
    generate_text,
    get_ranked_documents,
    generate_sentences,
    collect_sorted_tuples,
)
from tests.support import collect_rows


def get_excerpt_ranges(words: list[str], runs: list[range]) -> list[range]:
    """Return the distinct 25-word excerpts of all 51-word passages that do not enclose a run."""
    covered = {
        passage_start
        for run in runs
        for passage_start in range(run.stop - 50, run.start)
    }
    uncovered = [
        passage_start
        for passage_start in range(len(words) - 50)
        if passage_start not in covered
    ]
    starts = {
        max(range(passage_start, passage_start + 27), key=words.__getitem__)
        for passage_start in uncovered
    }
    return [range(start, start + 25) for start in sorted(starts)]


def brute_force_substring_dedup(
    docs: list[tuple], unit: str, min_words: int, whole_units: bool
) -> dict:
    """Return each document's deduplicated text, computed in one sequential pass over the corpus."""
    seen, deduped_texts = set(), {}
    for doc_id, text in docs:
        parts = re.split(f"({UNIT_DELIMITERS[unit]})", text or "")
        units = ["".join(parts[i : i + 2]) for i in range(0, len(parts), 2)]
        unit_words, removed_units = [
            tuple(unit_text.casefold().split()) for unit_text in units
        ], set()
        positions = [
            (unit_idx, word_idx)
            for unit_idx, words in enumerate(unit_words)
            for word_idx in range(len(words))
        ]
        runs, removed_positions = [], set()
        for start, first_unit in (
            (start, unit_idx)
            for start, (unit_idx, word_idx) in enumerate(positions)
            if not word_idx
        ):
            for end_unit in range(first_unit + 1, len(units) + 1):
                if (
                    sum(
                        map(
                            len,
                            run := tuple(filter(None, unit_words[first_unit:end_unit])),
                        )
                    )
                    >= min_words
                ):
                    removed_units.update(
                        range(first_unit, end_unit) if run in seen else ()
                    )
                    seen.add(run)
                    runs.append(range(start, start + sum(map(len, run))))
                    break
        all_words = [word for words in unit_words for word in words]
        for excerpt in [] if whole_units else get_excerpt_ranges(all_words, runs):
            content = " ".join(all_words[i] for i in excerpt)
            if content in seen:
                removed_positions.update(positions[i] for i in excerpt)
                removed_units.update(
                    range(positions[excerpt[0]][0] + 1, positions[excerpt[-1]][0])
                )
            seen.add(content)
        deduped_texts[doc_id, text] = text and "".join(
            word
            for unit_idx, unit_text in enumerate(units)
            for word_idx, word in enumerate(re.findall(r"\s*\S+\s*|\s+", unit_text))
            if unit_idx not in removed_units
            and (unit_idx, word_idx) not in removed_positions
        )
    return deduped_texts


@pytest.mark.parametrize("passage", [51, None])
@pytest.mark.parametrize(
    "unit, min_words", [("sentence", 25), ("line", 1), ("paragraph", 4)]
)
def test_dedup_matches_brute_force(spark, like_a_cluster, unit, min_words, passage):
    blocks = [generate_sentences(("block", n), 4 + n, " \n"[n % 2]) for n in range(6)]
    rows = edge_case_rows() + [
        (
            50 - n,
            "\n\n".join(
                [generate_sentences(n, 2), blocks[n % 6], blocks[n * n % 5].upper()]
            ),
        )
        for n in range(30)
    ]
    rows += [
        (
            60 + n,
            f"{generate_text(n, 9 * n)} {generate_text('bare', 70)} {'ha ' * 20 * n}",
        )
        for n in range(5)
    ]
    docs_df = make_documents(spark, rows)
    expected = brute_force_substring_dedup(
        get_ranked_documents(docs_df), unit, min_words, whole_units=not passage
    )
    result_df = remove_repeated_passages(docs_df, unit, min_words, passage)
    assert collect_sorted_tuples(result_df, "doc_id", "text") == sort_rows(
        (row[0], expected[row]) for row in rows
    )


def test_removed_spans_are_offsets_into_original_text(spark):
    docs_df = make_documents(
        spark, [(2, "é\U0001f600\nSign  UP\nnew\nsign up"), (1, "sign up\n\n\n")]
    )
    result = {
        row["doc_id"]: row
        for row in collect_rows(remove_repeated_passages(docs_df, "line", 1))
    }
    assert result[1] == {
        "doc_id": 1,
        "text": "sign up\n\n\n",
        "removed": [],
        "removed_chars": 0,
    }
    assert result[2]["text"] == "é\U0001f600\nnew\n"
    assert result[2]["removed"] == [{"start": 3, "end": 12}, {"start": 16, "end": 23}]
    assert result[2]["removed_chars"] == 16


def test_removes_inline_duplicate_passage_and_keeps_short_repeated_sentence(spark):
    first_words = generate_sentences("passage", 11).split(" ", 3)[:3]
    passage = generate_sentences("passage", 11)
    prefix = f"Of course. {generate_sentences('host', 5)} and so"
    rows = [
        (1, passage),
        (2, f"{prefix} {passage} on"),
        (3, f"Of course. {generate_sentences('clean', 9)}"),
    ]
    result = dict(
        collect_sorted_tuples(
            remove_repeated_passages(make_documents(spark, rows)), "doc_id", "text"
        )
    )
    assert result == {
        1: passage,
        2: f"{prefix} {' '.join(first_words)} on",
        3: rows[2][1],
    }


def test_detects_every_51_word_duplicate_regardless_of_punctuation(spark):
    rng = random.Random(51)

    def generate_punctuated_text(n_words: int, rate: float) -> str:
        separators = rng.choices(
            [" ", ". ", ".\n", "\n\n"], [1, rate, rate / 3, rate / 9], k=n_words
        )
        return "".join(
            map("".join, zip(generate_text(rng.random(), n_words).split(), separators))
        ).strip()

    rows = []
    for n in range(300):
        rate = [0, 0.02, 0.05, 0.2][n % 4]
        passage = generate_punctuated_text(51, rate)
        for doc_id, middle in enumerate(
            [passage, passage, generate_punctuated_text(51, rate)], 3 * n
        ):
            prefix, suffix = (
                generate_punctuated_text(rng.randint(0, 60), rate) for _ in range(2)
            )
            rows.append((doc_id, f"{prefix} {middle} {suffix}"))
    deduped_texts = dict(
        collect_sorted_tuples(
            remove_repeated_passages(make_documents(spark, rows)), "doc_id", "text"
        )
    )
    for doc_id, text in rows:
        if doc_id % 3 == 1:
            assert 25 <= len(text.split()) - len(deduped_texts[doc_id].split()) <= 51
        else:
            assert deduped_texts[doc_id] == text


def test_handles_empty_input_and_rejects_unknown_unit(no_docs):
    assert remove_repeated_passages(no_docs).collect() == []
    with pytest.raises(ValueError):
        remove_repeated_passages(no_docs, unit="word")
