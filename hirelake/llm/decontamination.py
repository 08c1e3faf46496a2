"""Benchmark decontamination using a broadcast hash index of the benchmark's word n-grams (windows).

Each task encodes its texts with the benchmark vocabulary, hashes every window of in-vocabulary
words, and looks the hashes up in the index. Hash matches are verified word by word, so the result
is exact. The corpus is scanned once and not shuffled.

A benchmark larger than `BLOCK_BYTES` is broadcast in blocks. This costs one more corpus scan per
additional block, plus a single join.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.llm.batches import (
    arrow_type,
    apply_batch_udf,
    expand_ranges,
    sanitize_utf8,
)
from hirelake.llm.documents import document_key
from hirelake.llm.spans import SPANS_SCHEMA, Span, merge_spans, remove_spans
from hirelake.llm.words import EncodedWords, split_words
from hirelake.operators.ordered import with_window_aggregates, sum_preceding
from hirelake.sources.scratch import written

WINDOW_WORDS = 10

# Max benchmark text per broadcast, excluding the block's last item. The index is about 10x larger.
BLOCK_BYTES = 8 << 20

_HITS_SCHEMA = "array<array<int>>"
_SEARCH_RESULT_SCHEMA = f"struct<n_words:long,n_hit:long,hits:{_HITS_SCHEMA},items:array<string>,spans:{SPANS_SCHEMA},rest:string>"
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id, n_words, n_hit, items, spans`` and the decontaminated ``text`` per document.

    Words are runs of ASCII letters, digits and non-ASCII characters, compared ignoring ASCII case.
    Every ``window`` consecutive words of a benchmark ``text`` form a window; a shorter text with at
    least one word forms a single window. ``n_hit`` counts the document's words covered by matching
    windows, and ``spans`` holds the matched (and removed) ranges in code points, end exclusive.

    ``items`` holds the distinct ``item_id`` values of the matching windows as sorted strings. Items
    with a null id still match but are not listed. A null text has no words and stays null.
    """
    results = _search_documents(
        docs.select("doc_id", "text"), benchmark, window, block_bytes
    )
    return results.select(
        "row.doc_id",
        "found.n_words",
        "found.n_hit",
        F.array_sort(F.array_union("found.items", "earlier_items")).alias("items"),
        "found.spans",
        F.coalesce("found.rest", "row.text").alias("text"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows in which `find_contamination` finds no match, preserving all columns."""
    results = _search_documents(docs, benchmark, window, block_bytes)
    return results.filter(F.col("found.n_hit") == 0).select("row.*")


def _search_documents(
    docs: DataFrame, benchmark: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    """Return each ``row`` with its result, ``found``. The last pass merges earlier blocks' hits."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    *blocks, last_block = _split_benchmark(benchmark, block_bytes)
    rows = docs.select(document_key().alias("doc"), F.struct("*").alias("row"))
    hits, items = F.array().cast(_HITS_SCHEMA), F.array().cast("array<string>")
    if blocks:
        block_hits = [
            _find_block_hits(rows, _broadcast_block_index(block, window), hits)
            for block in blocks
        ]
        hits_by_doc = reduce(DataFrame.union, block_hits).groupBy("doc")
        hits_by_doc = hits_by_doc.agg(
            *[F.flatten(F.collect_set(c)).alias(c) for c in ("hits", "items")]
        )
        rows = rows.join(hits_by_doc, "doc", "left")
        hits, items = F.coalesce("hits", hits), F.coalesce("items", items)
    search_result = _build_search_column(
        _broadcast_block_index(last_block, window), hits
    )
    return rows.select(
        "row", search_result.alias("found"), items.alias("earlier_items")
    )


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitize_utf8(F.col("text")).alias("text")
    )
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text")) + 1
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= block_bytes:
        return [items]
    with_offsets = written(
        with_window_aggregates(
            items, [], ["item_id", "text"], before=sum_preceding(item_bytes)
        )
    )
    return [
        with_offsets.filter(F.col("before").between(start, start + block_bytes - 1))
        for start in range(0, total_bytes, block_bytes)
    ]


def _find_block_hits(
    rows: DataFrame, index: Broadcast, empty_hits: Column
) -> DataFrame:
    # Unlike a filter on a projection, this evaluates the search only once per row.
    matches = F.filter(
        F.array(_build_search_column(index, empty_hits)),
        lambda result: result["n_hit"] > 0,
    )
    hits = written(rows.select("doc", F.inline(matches)).select("doc", "hits", "items"))
    index.destroy()
    return hits


def _build_search_column(index: Broadcast, earlier_hits: Column) -> Column:
    search_fn = partial(_search_slice, index, arrow_type(_SEARCH_RESULT_SCHEMA))
    return apply_batch_udf(
        search_fn, _SEARCH_RESULT_SCHEMA, F.col("row.text"), earlier_hits
    )


def _broadcast_block_index(block: DataFrame, window: int) -> Broadcast:
    """Broadcast the block's vocabulary, its item ids, and one lookup table per window length."""
    items = block.select("item_id", "text").toArrow()
    words = split_words(pc.ascii_lower(items["text"].combine_chunks()))
    lengths = np.minimum(np.diff(words.firsts), window)
    tables = {}
    for length in np.unique(lengths[lengths > 0]).tolist():
        item_idx = np.flatnonzero(lengths == length)
        starts, range_idx = expand_ranges(
            words.firsts[item_idx], words.firsts[item_idx + 1] - length + 1
        )
        tables[length] = _build_window_table(
            _extract_windows(words.codes, starts, length), item_idx[range_idx]
        )
    vocabulary = {word: code for code, word in enumerate(words.distinct.to_pylist())}
    index = vocabulary, items["item_id"].to_pylist(), tables
    return block.sparkSession.sparkContext.broadcast(index)


def _build_window_table(
    windows: np.ndarray, items: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Build an inverted index: sorted hashes, distinct windows, offsets into items, and items."""
    hashes = _hash_windows(windows)
    order = np.lexsort((*windows.T, hashes))
    windows = windows[order]
    offsets = np.flatnonzero(np.append(True, (windows[1:] != windows[:-1]).any(axis=1)))
    return (
        hashes[order][offsets],
        windows[offsets],
        np.append(offsets, len(order)),
        items[order],
    )


def _extract_windows(codes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    return codes[starts[:, None] + np.arange(length)]


def _hash_windows(windows: np.ndarray) -> np.ndarray:
    return windows.astype(np.uint64) @ np.cumprod(
        np.full(windows.shape[1], _MULTIPLIER)
    )


def _find_window_matches(
    words: EncodedWords, codes: np.ndarray, hashes: np.ndarray, windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word position and the window index of each match."""
    length = windows.shape[1]
    unknown_counts = np.append(0, np.cumsum(codes < 0))
    starts = np.flatnonzero(unknown_counts[length:] == unknown_counts[:-length])
    starts = starts[words.owners[starts] == words.owners[starts + length - 1]]
    queries = _extract_windows(codes, starts, length)
    query_hashes = _hash_windows(queries)
    entries, query_idx = expand_ranges(
        *[np.searchsorted(hashes, query_hashes, s) for s in ("left", "right")]
    )
    is_match = (queries[query_idx] == windows[entries]).all(axis=1)
    return starts[query_idx[is_match]], entries[is_match]


def _search_slice(
    index: Broadcast, result_type: pa.DataType, texts: pa.Array, earlier_hits: pa.Array
) -> pa.Array:
    vocabulary, item_ids, tables = index.value
    words = split_words(pc.ascii_lower(texts))
    vocab_codes = [
        vocabulary.get(word, -1)
        for word in words.distinct.to_numpy(zero_copy_only=False)
    ]
    codes = np.array(vocab_codes, np.int32)[words.codes]
    hits = earlier_hits.to_pylist()
    items = [set() for _ in range(len(texts))]
    for length, (hashes, windows, offsets, window_items) in tables.items():
        starts, entries = _find_window_matches(words, codes, hashes, windows)
        row_idx = words.owners[starts]
        for row, start in zip(
            row_idx.tolist(), (starts - words.firsts[row_idx]).tolist()
        ):
            hits[row].append([start, start + length])
        for row, entry in set(zip(row_idx.tolist(), entries.tolist())):
            items[row].update(
                window_items[offsets[entry] : offsets[entry + 1]].tolist()
            )

    results = []
    for row, n_words in enumerate(np.diff(words.firsts).tolist()):
        word_spans, char_spans, cleaned_text = merge_spans(hits[row]), [], None
        if word_spans:
            text = texts[row].as_py()
            char_spans = _to_char_spans(
                text, words, words.firsts[row] + np.array(word_spans)
            )
            cleaned_text = remove_spans(text, char_spans)
        n_hit = sum(end - start for start, end in word_spans)
        matched_ids = sorted({item_ids[item] for item in items[row]} - {None})
        results.append(
            (n_words, n_hit, word_spans, matched_ids, char_spans, cleaned_text)
        )
    return pa.array(results, result_type)


def _to_char_spans(
    text: str, words: EncodedWords, word_spans: np.ndarray
) -> list[Span]:
    """Convert a text's word spans to character spans."""
    char_offsets = np.flatnonzero(np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80)
    starts = np.searchsorted(char_offsets, words.starts[word_spans[:, 0]])
    ends = np.searchsorted(char_offsets, words.ends[word_spans[:, 1] - 1])
    return list(zip(starts.tolist(), ends.tolist()))
