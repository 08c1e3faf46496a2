"""Prefilter a large table by the keys of a small incremental batch to avoid shuffling the table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys are broadcast as 64-bit hashes, so this limit is 16 MB regardless of key length.
MAX_BROADCAST_KEYS = 2_000_000


def narrowed_to(
    table: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    max_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return a superset of the records in ``table`` whose keys appear in ``rows``.

    Filters with a broadcast semi join on key hashes. If ``rows`` exceeds ``max_keys`` records, the
    table is returned unfiltered and the downstream join shuffles it. ``rows`` is read twice.
    """
    if rows.count() > max_keys:
        return table
    key_hash = F.xxhash64(*keys)
    broadcast_keys = F.broadcast(rows.select(key_hash.alias("_key")))
    return table.join(broadcast_keys, key_hash == F.col("_key"), "left_semi")
