"""Language identification using rank-order profiles.

Based on Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994). A profile lists the most
frequent character n-grams of a text or language in descending order of frequency. A text is
assigned the language whose profile has the smallest out-of-place distance from its own.

An n-gram has one to three characters: lowercase letters, or spaces for word boundaries. It is
encoded as one integer with 21 bits per character, so n-grams sort alphabetically and never collide.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.llm.batches import (
    apply_batch_udf,
    expand_ranges,
    sanitize_utf8,
    text_slices,
)
from hirelake.operators.ranking import top_n_per_key
from hirelake.sources.scratch import written

UNDETERMINED = "und"
LANGUAGE_PROFILE_SIZE = 1000
TEXT_PROFILE_SIZE = 300
MIN_SCORE = 0.5

# Broadcast profiles take 16 bytes per entry. This limit allows for 8,000 languages.
MAX_PROFILE_ENTRIES = 8_000_000

_BITS_PER_CHAR = 21
_SPACE_CODE_POINT = ord(" ")
_BLANK_TRIGRAM = (
    _SPACE_CODE_POINT << 2 * _BITS_PER_CHAR
    | _SPACE_CODE_POINT << _BITS_PER_CHAR
    | _SPACE_CODE_POINT
)
_STRETCH = 1 << 20


def build_language_profiles(
    labelled: DataFrame, size: int = LANGUAGE_PROFILE_SIZE
) -> DataFrame:
    """Build a profile per language, as ``lang, gram, rank``, from the ``lang`` and ``text`` columns.

    Rows with a null language or no letters are ignored, and duplicate rows are counted each time.
    Frequency ties are broken alphabetically.
    """
    texts = labelled.filter(F.col("lang").isNotNull()).select(
        "lang", sanitize_utf8(F.col("text")).alias("text")
    )
    counts = texts.mapInArrow(_count_by_language, "lang string, gram long, count long")
    totals = counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    return top_n_per_key(totals, ["lang"], [F.desc("count"), "gram"], size).drop(
        "count"
    )


def detect_language(
    text: Column, profiles: DataFrame, size: int = TEXT_PROFILE_SIZE
) -> Column:
    """Return a struct with the best-matching language, ``lang``, and its ``score``.

    The text's profile has up to ``size`` n-grams, capped at the longest language profile's length.
    The score is 1 minus the out-of-place distance normalized by its maximum possible value. Ties
    between languages are broken alphabetically. The result is ``und`` with score 0 if the text is
    null or has no letters, or if there are no profiles.
    """
    entries = profiles.orderBy("gram", "lang").limit(MAX_PROFILE_ENTRIES + 1).toArrow()
    if len(entries) > MAX_PROFILE_ENTRIES:
        raise ValueError(
            f"profiles of over {MAX_PROFILE_ENTRIES} entries cannot be broadcast"
        )
    languages = pc.unique(entries["lang"]).sort()
    index = (
        languages.to_pylist(),
        entries["gram"].to_numpy(),
        pc.index_in(entries["lang"], languages).to_numpy(),
        entries["rank"].to_numpy(),
    )
    broadcast_index = profiles.sparkSession.sparkContext.broadcast(index)
    return apply_batch_udf(
        partial(_find_nearest_language, broadcast_index, size),
        "struct<lang:string,score:double>",
        text,
    )


def filter_known_languages(
    docs: DataFrame, profiles: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score`` for some language, preserving all columns.

    Texts that are null or have no letters are dropped. If there are no profiles, the rest are kept.
    """
    profiles = written(profiles)
    if profiles.isEmpty():
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    prediction = detect_language(F.col("text"), profiles)
    return docs.filter(
        (prediction["lang"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for row_slice in text_slices(texts, 4 * _STRETCH):
                ngrams, counts = _count_ngrams(" ".join(texts[row_slice].to_pylist()))
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(ngrams)),
                        "gram": ngrams,
                        "count": counts,
                    }
                )


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's n-grams and their counts. Unigrams and bigrams come from trigram prefixes."""
    trigrams, counts = _count_trigrams(f" {text.lower()}  ")
    prefix_counts = [
        _sum_ngram_counts(trigrams >> bits << bits, counts)
        for bits in (_BITS_PER_CHAR, 2 * _BITS_PER_CHAR)
    ]
    ngrams, counts = zip((trigrams, counts), *prefix_counts)
    return np.concatenate(ngrams), np.concatenate(counts)


def _count_trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    if len(text) > _STRETCH:
        middle = len(text) // 2
        halves = _count_trigrams(text[: middle + 2]), _count_trigrams(text[middle:])
        trigrams, counts = map(np.concatenate, zip(*halves))
        order = np.argsort(trigrams)
        return _sum_ngram_counts(trigrams[order], counts[order])
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    code_points = np.where(
        np.strings.isalpha(code_points.view("<U1")),
        code_points,
        np.int64(_SPACE_CODE_POINT),
    )
    first = code_points[:-2]
    second = code_points[1:-1]
    third = code_points[2:]
    trigrams = (
        first << 2 * _BITS_PER_CHAR
        | second << _BITS_PER_CHAR
        | np.where(second == _SPACE_CODE_POINT, _SPACE_CODE_POINT, third)
    )
    return np.unique(trigrams[trigrams != _BLANK_TRIGRAM], return_counts=True)


def _sum_ngram_counts(
    sorted_ngrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_group_start = np.ones(len(sorted_ngrams), bool)
    is_group_start[1:] = sorted_ngrams[1:] != sorted_ngrams[:-1]
    return sorted_ngrams[is_group_start], np.add.reduceat(
        counts, np.flatnonzero(is_group_start)
    )


def _build_text_profile(text: str, size: int) -> np.ndarray:
    ngrams, counts = _count_ngrams(text)
    return ngrams[np.lexsort((ngrams, -counts))[:size]]


def _find_nearest_language(index: Broadcast, size: int, texts: pa.Array) -> pa.Array:
    languages, entry_ngrams, entry_languages, entry_ranks = index.value
    if not languages:
        return pa.repeat({"lang": UNDETERMINED, "score": 0.0}, len(texts))
    max_rank = entry_ranks.max()
    profiles = [
        _build_text_profile(text, min(size, max_rank)) for text in texts.to_pylist()
    ]
    sizes = np.array([len(profile) for profile in profiles])
    ranks, row_idx = expand_ranges(np.ones_like(sizes), sizes + 1)
    unique_ngrams, codes = np.unique(np.concatenate(profiles), return_inverse=True)
    entries, query_idx = expand_ranges(
        *[
            np.searchsorted(entry_ngrams, unique_ngrams, side)[codes]
            for side in ("left", "right")
        ]
    )
    # N-grams missing from a language's profile get the maximum distance, so they add no similarity.
    ngram_similarity = max_rank - np.abs(ranks[query_idx] - entry_ranks[entries])
    flat_idx = row_idx[query_idx] * len(languages) + entry_languages[entries]
    similarity = np.bincount(
        flat_idx, ngram_similarity, len(texts) * len(languages)
    ).reshape(len(texts), -1)
    best_idx = np.where(sizes > 0, similarity.argmax(axis=1), len(languages))
    scores = similarity.max(axis=1) / (np.maximum(sizes, 1) * max_rank)
    predictions = pa.array([*languages, UNDETERMINED]).take(best_idx)
    return pa.StructArray.from_arrays(
        [predictions, pa.array(scores)], ["lang", "score"]
    )
