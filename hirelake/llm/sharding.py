"""Sharding by a k-d tree over metadata, in built-in functions only.

A node of the tree is a range of shards with the documents that will fill them. Each level sorts
every node along its widest dimension and cuts it at the median by bytes, so that shards are of
equal size and each covers a small box of the metadata. A node with an odd number of shards is cut
in proportion. The medians are exact: they come from running totals over range partitions, and no
node ever gathers in one task.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from hirelake.llm.documents import text_or_empty
from hirelake.operators.ordered import with_window_aggregates, sum_preceding
from hirelake.operators.salting import with_group_aggregates
from hirelake.sources.scratch import discard, written

# One row per node is broadcast. At 128 MB a shard, this many hold half a petabyte.
MAX_SHARDS = 1 << 22

_TIE_BREAK_COLUMNS = ("content", "member")


def assign_kd_shards(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    shards: int | None = None,
    target_bytes: int = 1 << 30,
    tolerance: float = 0.05,
    **carried: Column,
) -> DataFrame:
    """For each document ``doc_id``, ``size``, ``shard`` and its ``slot`` there, gapless from 0.

    A document's size is its UTF-8 bytes and one for a separator. Unless ``shards`` is given, there
    are as many as ``target_bytes`` takes. ``dimensions`` may be of any orderable type, and nulls
    in them sort first. ``carried`` names expressions to add as further columns.

    Equal texts share a shard, the one where the first of them by ``dimensions`` belongs. For that a
    cut may move by ``tolerance`` of a shard, or by the size of the longest document. A group that
    could move it further is cut like all else, in the order of ``doc_id``. With few documents, some
    shards stay empty.
    """
    if not dimensions:
        raise ValueError("a k-d tree needs at least one dimension")
    point = F.struct(
        *[_to_column(d).alias(f"axis{n}") for n, d in enumerate(dimensions)]
    )
    rows = written(
        docs.select(
            F.struct("doc_id", *[v.alias(name) for name, v in carried.items()]).alias(
                "payload"
            ),
            (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
            point.alias("own_point"),
            F.xxhash64(text_or_empty()).alias("content"),
            F.struct("doc_id", F.monotonically_increasing_id()).alias("member"),
        )
    )
    total, longest = (n or 1 for n in rows.agg(F.sum("size"), F.max("size")).first())
    shards = math.ceil(total / target_bytes) if shards is None else shards
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"the number of shards must be between 1 and {MAX_SHARDS}")

    # A cut moves to the nearer end of a bundle, so by half of its bytes at most.
    bundles = _group_identical_texts(rows, 2 * max(tolerance * total / shards, longest))
    nodes = written(
        bundles.withColumns({"shard": F.lit(0), "end_shard": F.lit(shards)})
    )
    discard(rows)
    for _ in range(math.ceil(math.log2(shards))):
        nodes, parents = written(_split_nodes(nodes, total / shards)), nodes
        discard(parents)
    leaves = nodes.select("payload", "size", "shard", "member")
    placed = with_window_aggregates(
        leaves, ["shard"], ["member"], slot=sum_preceding(F.lit(1))
    )
    return placed.select(
        "payload.doc_id",
        "size",
        "shard",
        "slot",
        *[f"payload.{name}" for name in carried],
    )


def write_shards(placed: DataFrame, folder: str) -> None:
    """Write a result of `kd_shards` to a new folder, one Parquet file a shard, in slot order."""
    ordered = placed.repartition("shard").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(folder)


def _to_column(dimension: Column | str) -> Column:
    return F.col(dimension) if isinstance(dimension, str) else dimension


def _group_identical_texts(rows: DataFrame, most_bytes: float) -> DataFrame:
    """Give equal texts one ``point``, and the ``extent`` in bytes that no cut may divide.

    The last member carries the ``weight`` of the bundle, so all have the same bytes before them.
    """
    grouped = with_group_aggregates(
        rows,
        ["content"],
        ["member"],
        point=(F.min, "own_point"),
        group_bytes=(F.sum, "size"),
        last_member=(F.max, "member"),
    )
    whole = F.col("group_bytes") <= most_bytes
    extent = F.when(whole, F.col("group_bytes")).otherwise(F.col("size"))
    weight = F.when(whole & (F.col("member") != F.col("last_member")), 0).otherwise(
        extent
    )
    return grouped.select(
        "payload",
        "size",
        "point",
        *_TIE_BREAK_COLUMNS,
        extent.alias("extent"),
        weight.alias("weight"),
    )


def _split_nodes(nodes: DataFrame, shard_bytes: float) -> DataFrame:
    """Split each node ``[shard, end_shard)`` in two.

    Bytes are counted through all nodes, so that the errors of earlier cuts do not add up.
    """
    axes = nodes.schema["point"].dataType.names
    along = nodes.join(F.broadcast(_choose_split_axes(nodes)), "shard").withColumns(
        {axis: F.when(F.col("widest") == axis, F.col("point")[axis]) for axis in axes}
    )
    laid_out = with_window_aggregates(
        along,
        [],
        ["shard", *axes, *_TIE_BREAK_COLUMNS],
        before=sum_preceding(F.col("weight")),
    )
    first, end = F.col("shard"), F.col("end_shard")
    middle = F.shiftright(first + end, 1)
    lower = (middle > first) & (
        F.col("before") + F.col("extent") / 2 < middle * shard_bytes
    )
    halves = {
        "shard": F.when(lower, first).otherwise(middle),
        "end_shard": F.when(lower, middle).otherwise(end),
    }
    return laid_out.withColumns(halves).select(nodes.columns)


def _choose_split_axes(nodes: DataFrame) -> DataFrame:
    """For each node the axis on which it spans the largest share of the corpus; ties: the first.

    Numbers span their range, and other values their number.
    """
    corpus = Window.partitionBy()
    measures, widths = [], []
    for place, field in enumerate(nodes.schema["point"].dataType):
        value = F.col("point")[field.name]
        low = f"low{place}"
        high = f"high{place}"
        if isinstance(field.dataType, NumericType):
            finite = F.when(
                F.abs(value.cast("double")) < math.inf, value.cast("double")
            )
            measures += [F.min(finite).alias(low), F.max(finite).alias(high)]
        else:
            measures += [
                F.lit(1).alias(low),
                F.approx_count_distinct(value).alias(high),
            ]
        whole = F.max(high).over(corpus) - F.min(low).over(corpus)
        width = F.when(whole > 0, (F.col(high) - F.col(low)) / whole)
        widths.append(
            F.struct(
                F.zeroifnull(width), F.lit(-place), F.lit(field.name).alias("axis")
            )
        )
    boxes = nodes.groupBy("shard").agg(*measures)
    return boxes.select("shard", F.array_max(F.array(*widths))["axis"].alias("widest"))
