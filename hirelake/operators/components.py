"""Connected components by alternating large-star and small-star contraction.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows, and the number of iterations is logarithmic in the length of the longest path.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.operators.salting import with_group_aggregates
from hirelake.sources.scratch import discard, written


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the minimum of its component.

    Root nodes have no row of their own in the result.
    """
    endpoint_columns = edges.columns
    edges = written(
        _normalize_edges(
            edges.select(F.greatest(*endpoint_columns), F.least(*endpoint_columns))
        )
    )
    while not _is_star_forest(edges):
        edges, previous_edges = written(_small_star(_large_star(edges))), edges
        discard(previous_edges)
    return edges


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate edges from ``node`` to a smaller ``root`` and drop self-loops."""
    return edges.toDF("node", "root").filter(F.col("node") != F.col("root")).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = F.struct(
        F.col("root").alias("node"), F.col("node").alias("neighbour")
    )
    return edges.select(
        F.inline(
            F.array(F.struct("node", F.col("root").alias("neighbour")), reversed_edge)
        )
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    neighbourhoods = with_group_aggregates(
        _symmetrize_edges(edges),
        ["node"],
        ["neighbour"],
        least=(F.min, F.least("node", "neighbour")),
    )
    return _normalize_edges(
        neighbourhoods.filter(F.col("neighbour") > F.col("node")).select(
            "neighbour", "least"
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    neighbourhoods = with_group_aggregates(
        edges, ["node"], ["root"], least=(F.min, "root")
    )
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return _normalize_edges(neighbourhoods.select(source_node, "least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    neighbourhoods = _symmetrize_edges(edges).groupBy("node")
    degrees = neighbourhoods.agg(
        F.count("*").alias("degree"), F.min("neighbour").alias("least")
    )
    return degrees.filter(
        (F.col("least") < F.col("node")) & (F.col("degree") > 1)
    ).isEmpty()
