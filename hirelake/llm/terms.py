"""Select terms that predict a label and count their occurrences in texts.

A *term* is a lowercase word, or a word prefix followed by a ``*`` wildcard. If all terms were used,
the few that make a text abusive would have little effect on similarity. Vectors are therefore
restricted to terms chosen by supervised feature selection, as is usual for kNN (Yang and
Pedersen, "A Comparative Study on Feature Selection in Text Categorization", 1997).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.llm.batches import (
    SLICE_BYTES,
    apply_batch_udf,
    sanitize_utf8,
    text_slices,
)
from hirelake.llm.words import EncodedWords, split_words

STEM_LENGTHS = range(3, 8)

# Out-of-vocabulary term. Its count distinguishes one insult in a long text from one in a short text.
OTHER_WORDS = "*"

# Significance threshold for marker terms. About one term in 250,000 reaches it by chance.
MIN_G_STATISTIC = 20.0

# Round weight sums before comparing them, so that results don't depend on summation order.
_ROUNDING_DIGITS = 6
_COUNT_COLUMNS = ("positive", "negative", "positive_rows", "negative_rows")
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\pL\pM\pN]"


def select_marker_terms(
    examples: DataFrame, group_counts: tuple[int, int], row_counts: tuple[int, int]
) -> DataFrame:
    """Return each ``term`` in the examples' ``text`` that is strongly associated with ``label``.

    Examples form near-duplicate groups, and ``weight`` sums to 1 within each group.
    ``group_counts`` and ``row_counts`` are the (positive, negative) totals of groups and rows.

    Among groups containing a term, the positive rate must be at least halfway from the base rate
    to 1. The G statistic may reach the threshold at either group or row level. Duplicates can thus
    support their own terms without raising the threshold for others or making common words markers.
    """
    total_positive, total_negative = group_counts
    if not total_positive or not total_negative:
        return examples.select(F.col("text").alias("term")).limit(0)
    texts = examples.select(
        "label", "weight", sanitize_utf8(F.col("text")).alias("text")
    )
    schema = ", ".join(["term string", *[f"{c} double" for c in _COUNT_COLUMNS]])
    counts = texts.mapInArrow(_count_by_label, schema)
    counts = counts.groupBy("term").agg(
        *[F.round(F.sum(c), _ROUNDING_DIGITS).alias(c) for c in _COUNT_COLUMNS]
    )
    positive, negative, *row_count_cols = map(F.col, _COUNT_COLUMNS)
    g_statistic = F.greatest(
        _g_statistic(positive, negative, *group_counts),
        _g_statistic(*row_count_cols, *row_counts),
    )
    min_positive_rate = (1 + total_positive / (total_positive + total_negative)) / 2
    markers = counts.withColumn("evidence", g_statistic).filter(
        (positive >= min_positive_rate * (positive + negative))
        & (F.col("evidence") >= MIN_G_STATISTIC)
    )
    return markers.select("term")


def term_counts(text: Column, vocabulary: list[str]) -> Column:
    """Return a struct with the vocabulary indices of the text's ``terms`` and their ``counts``.

    The vocabulary must start with `OTHER_WORDS`.
    """
    count_terms = partial(
        _count_vocabulary_terms, pa.array(vocabulary, pa.large_string())
    )
    return apply_batch_udf(
        count_terms, "struct<terms:array<int>,counts:array<int>>", text
    )


def _g_statistic(
    positive: Column, negative: Column, total_positive: int, total_negative: int
) -> Column:
    """Compute a term's G statistic from its per-class counts and the class totals."""
    return 2 * (
        _log_likelihood(positive, negative)
        + _log_likelihood(total_positive - positive, total_negative - negative)
        - _log_likelihood(F.lit(total_positive), F.lit(total_negative))
    )


def _log_likelihood(*counts: Column) -> Column:
    """Compute the log-likelihood of the counts under their empirical distribution."""
    return sum(F.when(n > 0, n * F.log(n / sum(counts))).otherwise(0.0) for n in counts)


def _tokenize(texts: pa.Array) -> EncodedWords:
    cleaned = pc.replace_substring_regex(texts, _NON_ASCII_PUNCTUATION, " ")
    return split_words(pc.utf8_lower(cleaned))


def _words_and_stems(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their stems for each stem length (null where a word is too short)."""
    yield words
    lengths = pc.utf8_length(words)
    for length in STEM_LENGTHS:
        stemmable_words = pc.if_else(pc.greater(lengths, length), words, None)
        yield pc.utf8_replace_slice(stemmable_words, length, 2**31, "*")


def _count_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies, weighted and unweighted, for each term and label."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], 2 * SLICE_BYTES):
            words = _tokenize(batch["text"][row_slice])
            labels = batch["label"][row_slice].to_numpy(zero_copy_only=False)
            weights = batch["weight"][row_slice].to_numpy()
            word_doc_indices, codes, _ = _count_document_term_pairs(
                words.owners, words.codes
            )
            for form in _words_and_stems(words.distinct):
                encoded = form.dictionary_encode()
                doc_indices, term_ids, _ = _count_document_term_pairs(
                    word_doc_indices, _indices_to_numpy(encoded.indices)[codes]
                )
                num_terms, is_positive = len(encoded.dictionary), labels[doc_indices]
                counts = [
                    np.bincount(term_ids, label_mask * weight, num_terms).astype(float)
                    for weight in (weights[doc_indices], 1.0)
                    for label_mask in (is_positive, ~is_positive)
                ]
                terms = encoded.dictionary.cast(pa.string())
                yield pa.record_batch([terms, *counts], ["term", *_COUNT_COLUMNS])


def _count_vocabulary_terms(vocabulary: pa.Array, texts: pa.Array) -> pa.Array:
    words = _tokenize(texts)
    form_term_ids = np.array(
        [
            _indices_to_numpy(pc.index_in(form, vocabulary))
            for form in _words_and_stems(words.distinct)
        ]
    )
    in_vocabulary = (form_term_ids >= 0).any(axis=0)[words.codes]
    oov_doc_indices = words.owners[~in_vocabulary]
    doc_indices, term_ids, counts = _count_document_term_pairs(
        np.append(
            oov_doc_indices, np.tile(words.owners[in_vocabulary], len(form_term_ids))
        ),
        np.append(
            np.zeros_like(oov_doc_indices), form_term_ids[:, words.codes[in_vocabulary]]
        ),
    )
    offsets = np.searchsorted(doc_indices, np.arange(len(texts) + 1)).astype(np.int32)
    list_arrays = [
        pa.ListArray.from_arrays(offsets, values) for values in (term_ids, counts)
    ]
    return pa.StructArray.from_arrays(list_arrays, ["terms", "counts"])


def _indices_to_numpy(indices: pa.Array) -> np.ndarray:
    return indices.fill_null(-1).to_numpy()


def _count_document_term_pairs(
    doc_indices: np.ndarray, term_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the document index, term id and count of each pair, sorted. Term id -1 is skipped."""
    pairs, counts = np.unique(
        (doc_indices << 32 | term_ids)[term_ids >= 0], return_counts=True
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts
