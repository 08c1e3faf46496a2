"""Substring deduplication by hashing text units: paragraphs, lines, or sentences within lines.

Units are normalised, hashed and grouped by digest across the corpus, and all but the earliest
occurrence are removed. Short units can repeat by chance, so each is hashed together with the
following units until a minimum word count is reached. One such *run* starts at every unit, so a
duplicate passage is detected regardless of its position.

When units are long, a passage may not contain a complete run. Only in that case is an *excerpt*
also hashed: a window half the passage's length in words, with a content-defined start position.

Digests are shuffled once. Texts are also shuffled once, to join them with the ranges to remove.
"""

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from hirelake.llm.batches import apply_row_udf, sanitize_utf8
from hirelake.llm.documents import document_key
from hirelake.llm.spans import SPANS_SCHEMA, Span, merge_spans, remove_spans

# Each delimiter is part of the unit it terminates, so the units cover the entire text.
UNIT_DELIMITERS = {
    "paragraph": r"\n[^\S\n]*\n\s*",
    "line": r"\n",
    "sentence": r"[.!?\n。！？](?:(?<![.!?])|\s)\s*",
}

MIN_WORDS = 25
PASSAGE_WORDS = 51

_WORD_PATTERN = re.compile(r"\s*\S+\s*")


def remove_repeated_passages(
    docs: DataFrame,
    unit: str = "sentence",
    min_words: int = MIN_WORDS,
    passage_words: int | None = PASSAGE_WORDS,
) -> DataFrame:
    """Return each document's ``doc_id``, deduplicated ``text``, ``removed`` and ``removed_chars``.

    ``removed`` lists the deleted spans as ``start`` and ``end`` code point offsets in the original
    text, end exclusive. Unit comparison ignores case and whitespace. With ``unit="line"`` and
    ``min_words=1``, every repeated non-blank line is removed.

    Every repeated passage of ``passage_words`` words is detected regardless of unit boundaries, and
    at least one run or excerpt is removed from it; words at either end may remain. If
    ``passage_words`` is None, only whole units are removed.

    The occurrence kept is the first one in the document with the smallest ``doc_id``. Rows with the
    same ID and text are treated as one document and get the same result. Null texts stay null.
    """
    if unit not in UNIT_DELIMITERS or min_words < 1:
        raise ValueError(
            f"unit must be one of {sorted(UNIT_DELIMITERS)}, and min_words positive"
        )
    if passage_words is not None and passage_words < 2:
        raise ValueError("a passage needs at least two words")
    unit_end = re.compile(UNIT_DELIMITERS[unit])
    keyed_df = docs.select(document_key().alias("doc"), "text")
    key_type = keyed_df.schema["doc"].dataType.simpleString()
    runs_df = keyed_df.withColumn("text", sanitize_utf8(F.col("text"))).mapInArrow(
        partial(
            _hash_runs, partial(_compute_digests, unit_end, min_words, passage_words)
        ),
        f"doc {key_type}, start int, end int, high long, low long, known_repeat boolean",
    )
    # Duplicates already found within a batch need no ranking, so salt them to spread hot keys.
    salt = F.when(F.col("known_repeat"), F.xxhash64("doc", "start"))
    rank = F.rank().over(
        Window.partitionBy("high", "low", salt).orderBy("doc", "start")
    )
    duplicates_df = runs_df.withColumn("rank", rank).filter(
        F.col("known_repeat") | (F.col("rank") > 1)
    )
    removals_df = duplicates_df.groupBy("doc").agg(
        F.collect_list(F.array("start", "end")).alias("cuts")
    )

    has_duplicates = F.col("cuts").isNotNull()
    edit = apply_row_udf(
        partial(_remove_word_ranges, unit_end),
        f"struct<text:string,removed:{SPANS_SCHEMA},removed_chars:long>",
        F.when(has_duplicates, F.col("text")),
        F.col("cuts"),
    )
    edited_df = keyed_df.join(removals_df, "doc", "left").withColumn("edit", edit)
    return edited_df.select(
        "doc.doc_id",
        F.when(has_duplicates, F.col("edit.text"))
        .otherwise(F.col("text"))
        .alias("text"),
        "edit.removed",
        "edit.removed_chars",
    )


def _find_unit_spans(unit_end: re.Pattern, text: str) -> Iterator[Span]:
    return pairwise([0, *(match.end() for match in unit_end.finditer(text)), len(text)])


def _compute_digests(
    unit_end: re.Pattern, min_words: int, passage_words: int | None, text: str
) -> tuple[bytes, list[Span]]:
    """Return the concatenated digests of a text's runs and excerpts, and the word range of each."""
    units = [
        text[start:end].casefold().split()
        for start, end in _find_unit_spans(unit_end, text)
    ]
    normalised_units = [" ".join(unit) + "\n" if unit else "" for unit in units]
    word_offsets = [0, *accumulate(map(len, units))]
    digests, spans = [], []
    for start_idx, unit in enumerate(units):
        end_idx = bisect_left(
            word_offsets, word_offsets[start_idx] + min_words, start_idx
        )
        if unit and end_idx < len(word_offsets):
            digests.append(
                xxh3_128_digest("".join(normalised_units[start_idx:end_idx]).encode())
            )
            spans.append((word_offsets[start_idx], word_offsets[end_idx]))
    if passage_words:
        words = list(chain.from_iterable(units))
        for start, end in sorted(set(_select_excerpts(words, spans, passage_words))):
            digests.append(xxh3_128_digest(" ".join(words[start:end]).encode()))
            spans.append((start, end))
    return b"".join(digests), spans


def _select_excerpts(
    words: list[str], runs: list[Span], passage_words: int
) -> Iterator[Span]:
    """Yield excerpts for the passages that contain no run between their first and last words.

    An excerpt starts at the lexicographically largest word that lets it fit in the passage, taking
    the first on ties. As in winnowing (Schleimer, Wilkerson and Aiken, 2003), most neighbouring
    passages therefore share an excerpt.
    """
    excerpt_words = passage_words // 2
    for (prev_start, _), (start, end) in pairwise(
        [(0, 0), *runs, (len(words), len(words))]
    ):
        excerpt_start = -1
        for passage_start in range(prev_start, min(start, end - passage_words + 1)):
            last_candidate = passage_start + passage_words - excerpt_words
            if excerpt_start < passage_start:
                excerpt_start = words.index(
                    max(words[passage_start : last_candidate + 1]), passage_start
                )
            elif words[last_candidate] > words[excerpt_start]:
                excerpt_start = last_candidate
            else:
                continue
            yield excerpt_start, excerpt_start + excerpt_words


def _hash_runs(
    digests_of: Callable[[str], tuple[bytes, list[Span]]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Hash all runs and excerpts, flagging digests already seen in the batch as ``known_repeat``."""
    for batch in batches:
        row_indices = _argsort_distinct(batch["doc"])
        texts, digests, spans = batch["text"], [], []
        for i in row_indices:
            doc_digests, word_ranges = digests_of(texts[i].as_py())
            digests.append(doc_digests)
            spans.append(np.array(word_ranges, np.int32).reshape(-1, 2))
        high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
        start, end = np.concatenate(spans).T
        order = np.argsort(high, kind="stable")
        prev_idx, curr_idx = order[:-1], order[1:]
        known_repeat = np.zeros(len(order), bool)
        known_repeat[curr_idx] = (high[prev_idx] == high[curr_idx]) & (
            low[prev_idx] == low[curr_idx]
        )
        doc_keys = batch["doc"].take(
            np.repeat(row_indices, [len(doc_spans) for doc_spans in spans])
        )
        yield pa.record_batch(
            dict(
                doc=doc_keys,
                start=start,
                end=end,
                high=high,
                low=low,
                known_repeat=known_repeat,
            )
        )


def _argsort_distinct(keys: pa.StructArray) -> list[int]:
    """Return one row index per distinct key, in ascending key order."""
    order = pc.sort_indices(
        keys, [(field.name, "ascending") for field in keys.type]
    ).to_pylist()
    key_tuples = [tuple(key.values()) for key in keys.to_pylist()]
    return list({key_tuples[i]: i for i in order}.values())


def _remove_word_ranges(
    unit_end: re.Pattern, text: str, cuts: list[list[int]] | None
) -> tuple:
    """Remove the given word ranges, including adjacent whitespace within the same unit."""
    unit_spans = [
        (start, end)
        for start, end in _find_unit_spans(unit_end, text)
        if not text[start:end].isspace()
    ]
    word_spans = [
        match.span()
        for unit in unit_spans
        for match in _WORD_PATTERN.finditer(text, *unit)
    ]
    removed = merge_spans(
        (word_spans[start][0], word_spans[end - 1][1]) for start, end in cuts or ()
    )
    return (
        remove_spans(text, removed),
        removed,
        sum(end - start for start, end in removed),
    )
