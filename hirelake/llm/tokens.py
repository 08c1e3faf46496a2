"""Tokenize documents and split them into chunks that fit a training sequence."""

import os
import re
from array import array
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from hirelake.llm.batches import (
    dictionary_encode_segments,
    expand_ranges,
    sanitize_utf8,
    get_utf8_buffers,
    text_slices,
)
from hirelake.sources.folders import read_text

SEQUENCE_LENGTH = 2048

_MAX_CACHE_BYTES = 64 << 20
_BYTES_PER_CACHE_ENTRY = 150

_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏΆΈ-ΊΑ-ΡΣ-ώЀ-ҁ]+")
_ATOMIC_TOKEN_PATTERN = re.compile(r"<[\w|/]+>")
_IS_PUNCTUATION = bytes(chr(byte) in '.,;:!?)"-*&#$%' for byte in range(256))

# A byte-level vocabulary maps visible Latin-1 bytes to themselves and the rest to U+0100 onwards.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
]
_BYTE_SYMBOLS = [
    256 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b
    for b in range(256)
]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the URI of a tokenizer in ``folder``, which defaults to the local TOKENIZER_DIR."""
    return (
        f"{folder or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"
    )


def tokenize_documents(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int = SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` and return rows ``doc_id, piece, start, length, ids``.

    Only documents longer than ``max_length`` ids are split; the first chunk holds the remainder.
    ``piece`` is the zero-based chunk index, ``start`` is its token offset in the document, and
    ``ids`` holds little-endian uint32 values. A null or empty text yields one chunk containing only
    ``end_id``. The tokenizer is a ``tokenizers`` JSON file; executors don't need access to it.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(read_text(spark, tokenizer_path))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", sanitize_utf8(F.col("text")).alias("text")).mapInArrow(
        partial(_tokenize_batches, definition, max_length, end_id),
        f"doc_id {id_type}, piece int, start long, length long, ids binary",
    )


class CachedWordEncoder:
    """Tokenizer wrapper that caches the token ids of recently seen words.

    A byte-level tokenizer never merges whitespace with the preceding word, or punctuation with the
    preceding letter, so texts can safely be split there. Other tokenizers receive whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _preserves_word_boundaries(self._tokenizer)
        self._merge = self._tokenizer.model.tokenize
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        data, text_offsets = get_utf8_buffers(texts)
        split_mask = np.zeros(len(data) + 1, bool)
        if self._by_word:
            split_mask[1:-1] = _safe_split_mask(data)
        split_mask[text_offsets] = True
        word_offsets = np.flatnonzero(split_mask)
        distinct_words, codes = dictionary_encode_segments(data, word_offsets)
        encoded = self._ids_of(distinct_words.to_numpy(zero_copy_only=False).tolist())
        token_counts = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        all_ids = np.frombuffer(b"".join(encoded), np.uint32)
        word_tokens = pa.LargeListArray.from_arrays(
            np.append(0, np.cumsum(token_counts)), all_ids
        ).take(codes)
        token_offsets = word_tokens.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return word_tokens.flatten().to_numpy(), token_offsets

    def _ids_of(self, words: list[str]) -> list[bytes]:
        if self._known_bytes > _MAX_CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        get_cached = self._known.get
        return [get_cached(word) or self._learn(word) for word in words]

    def _learn(self, word: str) -> bytes:
        if self._by_word and _PLAIN_WORD.fullmatch(word):
            # Skip pre-tokenization: running only the merges is much cheaper than the full pipeline.
            symbols = word.encode().decode("latin-1").translate(_BYTE_SYMBOLS)
            token_ids = [token.id for token in self._merge(symbols)]
        else:
            token_ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        self._known[word] = packed = array("I", token_ids).tobytes()
        self._known_bytes += 2 * len(packed) + _BYTES_PER_CACHE_ENTRY
        return packed


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the adjacent byte pairs that no token can span."""
    prev_bytes, next_bytes = data[:-1], data[1:]
    # Printable ASCII or a two-byte character from U+00C0 onwards; none of these is whitespace.
    prev_is_visible = (prev_bytes > 0x20) & (prev_bytes < 0x7F)
    prev_is_visible[1:] |= (prev_bytes[:-1] >= 0xC3) & (prev_bytes[:-1] <= 0xDF)
    next_is_whitespace = (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    prev_is_letter = ((prev_bytes | 0x20) >= ord("a")) & (
        (prev_bytes | 0x20) <= ord("z")
    )
    next_is_punctuation = np.frombuffer(
        next_bytes.tobytes().translate(_IS_PUNCTUATION), bool
    )
    return (prev_is_visible & next_is_whitespace) | (
        prev_is_letter & next_is_punctuation
    )


def _preserves_word_boundaries(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            _ATOMIC_TOKEN_PATTERN.fullmatch(t.content) and not (t.lstrip or t.rstrip)
            for t in added_tokens
        )
    )


def _tokenize_batches(
    definition: Broadcast,
    max_length: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = None
    for batch in batches:
        encoder = encoder or CachedWordEncoder(definition.value)
        for row_slice in text_slices(batch["text"]):
            token_ids, offsets = encoder.encode(batch["text"][row_slice])
            token_ids = np.insert(token_ids, offsets[1:], end_id)
            doc_lengths = np.diff(offsets) + 1
            yield _split_token_ids(
                batch["doc_id"][row_slice], token_ids, doc_lengths, max_length
            )


def _split_token_ids(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    last_chunk_indices = (doc_lengths - 1) // max_length
    chunk_indices, doc_indices = expand_ranges(
        np.zeros_like(doc_lengths), last_chunk_indices + 1
    )
    chunk_ends = (
        doc_lengths[doc_indices]
        - (last_chunk_indices[doc_indices] - chunk_indices) * max_length
    )
    chunk_lengths = np.minimum(chunk_ends, max_length)
    offsets = (4 * np.append(0, np.cumsum(chunk_lengths))).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(token_ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": chunk_ends - chunk_lengths,
            "length": chunk_lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(chunk_indices), buffers),
        }
    )
