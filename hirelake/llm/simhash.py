"""Near-duplicate detection by Hamming distance between SimHash fingerprints (Charikar, 2002)."""

from functools import partial
from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hirelake.llm.batches import apply_row_udf
from hirelake.llm.documents import document_key, filter_documents_by_key
from hirelake.llm.pigeonring import find_hamming_edges
from hirelake.operators.components import connected_components
from hirelake.operators.salting import salted_lookup_join, with_group_aggregates
from hirelake.sources.scratch import written

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

# Same seed as Spark's built-in xxhash64.
_SEED = 42
_SHINGLES_PER_BATCH = np.iinfo(np.uint16).max


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit fingerprint from the bits set in over half of the shingles' XXH64 hashes.

    The text is split on ASCII whitespace, with A-Z lowercased. Shingles are weighted by frequency.
    A text shorter than ``shingle_words`` is a single shingle; one with no words has fingerprint 0.
    """
    return apply_row_udf(partial(_compute_fingerprint, shingle_words), "long", text)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each document.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the smallest ``doc_id`` in the connected component, and is null only if all
    its IDs are null. Rows that share an ID are connected based on their texts only.
    """
    clusters_df = _cluster_documents(docs, shingle_words, max_distance)
    return clusters_df.select(
        "doc.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one full row per `find_near_duplicates` component, choosing the smallest ``doc_id``."""
    canonical_df = _cluster_documents(docs, shingle_words, max_distance).filter(
        F.col("doc") == F.col("first")
    )
    return filter_documents_by_key(docs, canonical_df)


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Label each ``doc`` with ``first``, the smallest document key in its connected component.

    Fingerprints are deduplicated before the search.
    """
    fingerprint = simhash(F.col("text"), shingle_words).alias("fingerprint")
    fingerprints_df = written(docs.select(document_key().alias("doc"), fingerprint))
    edges_df = find_hamming_edges(fingerprints_df.select("fingerprint"), max_distance)
    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "fingerprint"
    )
    labeled_df = salted_lookup_join(
        fingerprints_df, components_df, ["fingerprint"], ["doc"]
    )
    labeled_df = written(
        labeled_df.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    return with_group_aggregates(labeled_df, ["root"], ["doc"], first=(F.min, "doc"))


def _compute_fingerprint(shingle_words: int, text: str) -> int:
    words = text.encode().lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*[islice(words, offset, None) for offset in range(shingle_size)])
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()
