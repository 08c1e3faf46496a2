import zlib
from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hirelake.llm import queries
from hirelake.llm.packing import pack, assemble_sequences
from hirelake.llm.packing_plan import (
    enumerate_exact_patterns,
    fit_repeats,
    plan_packing,
)
from hirelake.llm.tokens import (
    CachedWordEncoder,
    tokenize_documents,
    resolve_tokenizer_path,
)
from tests.llm.corpus import sort_rows, edge_case_rows
from tests.support import read_rows, collect_rows

HYPOTHESIS_SETTINGS = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)
FRAGMENTS = [
    *"ab1.'é語\U0001f600 \n\t\x85\xa0\u2003\u3000\x00",
    "'s",
    "  ",
    "<|endoftext|>",
]


def load(name: str = queries.TOKENIZER) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name).removeprefix("file://"))


def compute_expected_pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    """Tokenise each full text and return ``(doc_id, piece, start, token ID bytes)`` per piece."""
    encodings = load().encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    pieces = []
    for (doc_id, _), encoding in zip(rows, encodings):
        ids = np.array([*encoding.ids, 0], "<u4")
        for piece, end in enumerate(range(len(ids), 0, -capacity)[::-1]):
            start = max(end - capacity, 0)
            pieces.append((doc_id, piece, start, ids[start:end].tobytes()))
    return pieces


def count_sequences(rows: list[dict], capacity: int) -> int:
    """Return the sequence count, asserting that pieces are contiguous and fit the capacity."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@pytest.fixture(scope="module", params=[queries.TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    tokenizer = load(request.param)
    return tokenizer, CachedWordEncoder(tokenizer.to_str())


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join), min_size=1)
)
def test_cached_word_encoder_matches_full_text_tokenization(encoders, texts):
    tokenizer, encoder = encoders
    ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@HYPOTHESIS_SETTINGS
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**10]), min_size=1, max_size=40))
def test_plan_allocates_one_slot_per_piece(counts):
    slot_counts = Counter()
    for lengths, repeats in plan_packing(np.array([0, *counts])):
        assert repeats > 0 and 0 < sum(lengths) <= len(counts)
        for length in lengths:
            slot_counts[length] += repeats
    assert [slot_counts[length + 1] for length in range(len(counts))] == counts


def test_fit_repeats_reproduces_feasible_histogram():
    pattern_counts = {(10, 0, 0): 5, (7, 3, 0): 400, (5, 3, 2): 250, (4, 4, 2): 90}
    histogram = sum(
        count * np.bincount(pattern, minlength=11)
        for pattern, count in pattern_counts.items()
    )
    histogram[0] = 0
    patterns = enumerate_exact_patterns(histogram)
    triples = combinations_with_replacement([10, 7, 5, 4, 3, 2, 0], 3)
    assert set(zip(*patterns.tolist())) == {
        triple for triple in triples if sum(triple) == 10
    }
    repeats = fit_repeats(patterns, histogram)
    slot_counts = sum(np.bincount(lengths, repeats, 11) for lengths in patterns)
    assert repeats.min() >= 0 and slot_counts[1:] == pytest.approx(
        histogram[1:], rel=0.1
    )


def test_query_packs_expected_pieces_with_minimal_padding(spark, sample_dir):
    texts = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    rows = collect_rows(queries.pattern_packing(spark, sample_dir))
    assert sort_rows(list(row.values())[:5] for row in rows) == sort_rows(
        (*piece_key, len(ids) // 4, zlib.crc32(ids))
        for *piece_key, ids in compute_expected_pieces(texts, 2048)
    )
    assert (
        count_sequences(rows, 2048) <= 1.01 * sum(row["length"] for row in rows) / 2048
    )


def test_edge_case_rows_round_trip_through_packing(odd_docs, like_a_cluster):
    packed_df = pack(
        tokenize_documents(odd_docs, resolve_tokenizer_path(queries.TOKENIZER), 100),
        capacity=100,
    )
    count_sequences(collect_rows(packed_df), 100)
    unpacked = [
        (doc_id, ids.tobytes())
        for row in collect_rows(assemble_sequences(packed_df))
        for doc_id, ids in zip(
            row["doc_ids"],
            np.split(np.frombuffer(row["ids"], "<u4"), np.cumsum(row["lengths"])),
        )
    ]
    assert sort_rows(unpacked) == sort_rows(
        (p[0], p[3]) for p in compute_expected_pieces(edge_case_rows(), 100)
    )


def test_pack_preserves_extra_columns_and_rejects_oversized_pieces(spark):
    pieces_df = spark.sql(
        "VALUES (3, 'a', 'b'), (2, 'c', 'd') AS t(length, lane, offset)"
    )
    assert sort_rows(pack(pieces_df, 5).collect()) == [(2, "c", 3, 0), (3, "a", 0, 0)]
    with pytest.raises(ValueError):
        pack(pieces_df, 2)


def test_empty_input_returns_no_rows(no_docs):
    assert queries.packing_manifest(no_docs).collect() == []
