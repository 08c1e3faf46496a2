"""Exact deduplication by most-significant-digit radix partitioning.

All documents start in one bucket. Each pass splits the open buckets on the next bytes of text, and
closes those that contain a single document or have no bytes left. Texts are always compared byte
for byte, so a hash collision can never drop a document.

The digit width grows with each pass, so even 1 MB duplicates take only four passes. Large buckets
are split across the cluster. Each small bucket goes to a single task, which runs all remaining
passes without another shuffle.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.llm.documents import (
    document_key,
    lowercase_ascii,
    filter_documents_by_key,
    text_or_empty,
)
from hirelake.operators.salting import SALT_COLUMN, with_salt
from hirelake.sources.scratch import discard, written

FIRST_DIGIT_BYTES = 64
DIGIT_GROWTH = 32
SMALL_BUCKET = 256

_LONGEST_TEXT = 2**31 - 1
_RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def find_exact_duplicates(
    docs: DataFrame,
    fold_case: bool = True,
    small_bucket: int = SMALL_BUCKET,
    **extra_columns: Column,
) -> DataFrame:
    """Group identical texts and return ``doc_id, keep_id, group_size, kept`` per document.

    ``fold_case`` ignores ASCII case. Null and empty texts form one group. Exactly one row per group
    is marked ``kept``: one with the largest ``doc_id``, which is the group's ``keep_id``. That id
    is null only if all ids in the group are null. ``extra_columns`` adds named expressions to the
    output. ``small_bucket`` is a document count threshold that affects only performance.
    """
    payload = F.struct(
        "doc_id", *[value.alias(name) for name, value in extra_columns.items()]
    )
    pending = docs.select(
        "doc_id", "text", payload.alias("payload"), F.lit(0).alias("bucket")
    )
    is_small = ~F.col("closed") & (F.col("group_size") <= small_bucket)
    is_large = ~F.col("closed") & ~is_small
    results, intermediates = [], []
    for start, end in _radix_digit_ranges(0, _LONGEST_TEXT):
        bucketed = written(
            _split_buckets(
                pending, _extract_radix_digit(start, end, fold_case), end - start
            )
        )
        discard(*intermediates)
        n_pending, max_bytes = bucketed.agg(
            F.count_if(is_large), F.max("bytes")
        ).first()
        next_digits = [
            _extract_radix_digit(*bounds, fold_case)
            for bounds in _radix_digit_ranges(end, max_bytes or 0)
        ]
        resolved = bucketed.filter("closed"), _split_buckets_locally(
            bucketed.filter(is_small), next_digits
        )
        results.append(
            written(
                DataFrame.union(
                    *[df.select(*_RESULT_COLUMNS, "payload") for df in resolved]
                )
            )
        )
        pending = bucketed.filter(is_large).select(pending.columns)
        intermediates = [bucketed]
        if not n_pending:
            break
    discard(*intermediates)
    groups = reduce(DataFrame.union, results)
    return groups.select(
        *_RESULT_COLUMNS, *[f"payload.{name}" for name in extra_columns]
    )


def drop_exact_duplicates(docs: DataFrame, fold_case: bool = True) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as ``kept``, preserving all columns."""
    return filter_documents_by_key(
        docs, find_exact_duplicates(docs, fold_case, doc=document_key()).filter("kept")
    )


def _radix_digit_ranges(start: int, length: int) -> Iterator[tuple[int, int]]:
    """Yield the byte range of each digit, covering a text of ``length`` bytes from ``start``."""
    while start < length:
        end = min(start * DIGIT_GROWTH + FIRST_DIGIT_BYTES, _LONGEST_TEXT)
        yield start, end
        start = end


def _extract_radix_digit(start: int, end: int, fold_case: bool) -> Column:
    """Return bytes ``[start, end)`` of the text, or fewer if the text is shorter."""
    # The first `end` characters cover the first `end` bytes, so only that prefix needs case folding.
    prefix = F.substring(text_or_empty(), 1, end)
    prefix = lowercase_ascii(prefix) if fold_case else prefix
    return F.substring(prefix.cast("binary"), start + 1, end - start)


def _split_buckets(df: DataFrame, digit: Column, width: int) -> DataFrame:
    """Assign each row to a child bucket based on its current bucket and digit.

    Rows stay salted to avoid skew. Only their partial aggregates are combined per bucket.
    """
    df = with_salt(df.withColumn("digit", digit), ["doc_id"])
    salted_key = ["bucket", "digit", SALT_COLUMN]
    partial_aggs = df.groupBy(*salted_key).agg(
        F.count("*").alias("rows"), F.max("doc_id").alias("doc_id")
    )
    buckets = partial_aggs.groupBy("bucket", "digit").agg(
        F.sum("rows").alias("group_size"),
        F.max("doc_id").alias("keep_id"),
        F.collect_list(SALT_COLUMN).alias("salts"),
    )
    # Sort first so that a retried task assigns the same bucket ids.
    child_buckets = buckets.sortWithinPartitions("bucket", "digit").withColumn(
        "child", F.monotonically_increasing_id()
    )
    joined = df.join(
        child_buckets.withColumn(SALT_COLUMN, F.explode("salts")).drop("salts"),
        salted_key,
    )
    row_number = F.row_number().over(
        Window.partitionBy(*salted_key).orderBy(F.desc("doc_id"))
    )
    is_closed = (F.col("group_size") == 1) | (F.length("digit") < width)
    return joined.select(
        "doc_id",
        F.when(~is_closed, F.col("text")).alias("text"),
        F.when(~is_closed, F.octet_length("text")).alias("bytes"),
        "payload",
        F.col("child").alias("bucket"),
        "keep_id",
        "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (row_number == 1)).alias(
            "kept"
        ),
        is_closed.alias("closed"),
    )


def _split_buckets_locally(df: DataFrame, digits: list[Column]) -> DataFrame:
    """Split small buckets on each digit in order, processing each bucket within a single task."""
    df = df.repartition("bucket").withColumn("part", F.lit(0))
    for digit in digits:
        digit_window = Window.partitionBy("bucket").orderBy("part", digit)
        df = df.withColumn("part", F.dense_rank().over(digit_window))
    group_window = Window.partitionBy("bucket", "part")
    return df.withColumns(
        {
            "keep_id": F.max("doc_id").over(group_window),
            "group_size": F.count("*").over(group_window),
            "kept": F.row_number().over(group_window.orderBy(F.desc("doc_id"))) == 1,
        }
    )
