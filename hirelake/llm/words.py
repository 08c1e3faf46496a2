"""Vectorized word tokenization for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hirelake.llm.batches import dictionary_encode_segments, get_utf8_buffers

_IS_WORD_BYTE = bytes(byte > 0x7F or chr(byte).isalnum() for byte in range(256))


class EncodedWords(NamedTuple):
    """Dictionary-encoded words of a text batch, in order. Word ``i`` is ``distinct[codes[i]]``."""

    distinct: pa.Array
    codes: np.ndarray
    # For each word: the index of its text and its byte offsets within that text (end exclusive).
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    # Index of each text's first word, followed by the total word count.
    firsts: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts into words, defined as runs of ASCII letters, digits and non-ASCII characters."""
    data, text_offsets = get_utf8_buffers(texts)
    is_word_byte = np.frombuffer(data.tobytes().translate(_IS_WORD_BYTE), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    first_word_indices = np.searchsorted(starts, text_offsets)
    doc_indices = np.repeat(np.arange(len(texts)), np.diff(first_word_indices))
    distinct_words, codes = dictionary_encode_segments(
        data[is_word_byte], np.append(0, np.cumsum(ends - starts))
    )
    base_offsets = text_offsets[doc_indices]
    return EncodedWords(
        distinct_words,
        codes,
        doc_indices,
        starts - base_offsets,
        ends - base_offsets,
        first_word_indices,
    )
