"""Pack document pieces into training sequences according to a plan of length patterns.

The plan has exactly one slot per piece. Slots and pieces are both numbered in length order, and
each piece is assigned the slot with the same number. This takes one shuffle, in which pieces of a
common length are spread across many hash buckets (the ``lane`` column) to avoid skew.
"""

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.functions.literals import collection_literal
from hirelake.llm.packing_plan import PackingPlan, plan_packing
from hirelake.llm.tokens import SEQUENCE_LENGTH
from hirelake.session import shuffle_partitions
from hirelake.sources.scratch import written

_LANES_PER_PARTITION = 16


def pack(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both 0-based with no gaps.

    Each ``length`` must be between 1 and ``capacity``. Existing ``sequence_id`` and ``offset``
    columns are overwritten; all others are preserved. Pieces of equal length are assigned by row
    hash, so the result is deterministic. Duplicate rows each get their own slot.
    """
    df = written(pieces.select(F.struct("*").alias("piece")))
    df = df.select("piece", "piece.length", F.xxhash64("piece").alias("lot"))
    histogram = _length_histogram(df, capacity)
    slot = _lookup_slot(df.sparkSession, plan_packing(histogram), F.col("number"))
    assigned = _add_row_numbers(df, histogram).withColumn("place", slot)
    piece = F.col("piece")
    for name in ("sequence_id", "offset"):
        piece = piece.withField(name, F.col("place")[name])
    return assigned.select(piece.alias("piece")).select("piece.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build each sequence's ``ids, doc_ids, lengths`` from packed `tokenize_documents` output.

    The lengths let a trainer mask attention across piece boundaries.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    grouped = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return grouped.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def _length_histogram(df: DataFrame, capacity: int) -> np.ndarray:
    length_bin = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in df.groupBy(length_bin).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces have no length between 1 and {capacity}"
        )
    return histogram


def _add_row_numbers(df: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Add a consecutive, 0-based ``number`` column ordered by length.

    Uses one hash bucket per length, plus up to `_LANES_PER_PARTITION` more per shuffle partition.
    """
    extra_buckets = _LANES_PER_PARTITION * shuffle_partitions(df.sparkSession)
    n_buckets = 1 + histogram * extra_buckets // max(histogram.sum(), 1)
    length = F.col("length").cast("int")
    bucket = _long_array_literal(np.cumsum(n_buckets) - n_buckets)[length] + F.pmod(
        "lot", _long_array_literal(n_buckets)[length]
    )
    df = df.withColumn("lane", bucket.cast("int"))
    sizes = np.zeros(n_buckets.sum(), np.int64)
    for bucket_id, count in df.groupBy("lane").count().collect():
        sizes[bucket_id] = count
    local_idx = F.row_number().over(Window.partitionBy("lane").orderBy("lot")) - 1
    return df.withColumn(
        "number",
        _long_array_literal(np.cumsum(sizes) - sizes)[F.col("lane")] + local_idx,
    )


def _long_array_literal(values: np.ndarray) -> Column:
    return collection_literal(values.tolist(), "array<long>")


def _lookup_slot(spark: SparkSession, plan: PackingPlan, slot_number: Column) -> Column:
    """Look up a slot by number. Repeats of the same pattern position are numbered consecutively."""
    start_ids = accumulate((count for _, count in plan), initial=0)
    runs = [
        (length, count, start_id, offset)
        for (lengths, count), start_id in zip(plan, start_ids)
        for length, offset in zip(lengths, accumulate(lengths, initial=0))
    ]
    _, counts, first_sequence_ids, offsets = (
        np.array(sorted(runs), np.int64).reshape(-1, 4).T
    )
    broadcast_runs = spark.sparkContext.broadcast(
        (np.cumsum(counts) - counts, first_sequence_ids, offsets)
    )

    def lookup_slots(slot_numbers: pa.Array) -> pa.Array:
        first_slots, first_sequence_ids, offsets = broadcast_runs.value
        slot_numbers = slot_numbers.to_numpy()
        run_idx = np.searchsorted(first_slots, slot_numbers, "right") - 1
        sequence_ids = first_sequence_ids[run_idx] + slot_numbers - first_slots[run_idx]
        return pa.StructArray.from_arrays(
            [sequence_ids, offsets[run_idx]], ["sequence_id", "offset"]
        )

    return F.arrow_udf(lookup_slots, "struct<sequence_id:long,offset:long>")(
        slot_number
    )
