"""Role archetypes: postings clustered by required skills, regardless of job title."""

from collections.abc import Callable

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.operators.features import fit_encoder
from hirelake.plans.postings import is_mention, explode_mentions_with_posting_rows
from hirelake.sources.scratch import checkpointed

_STACKS_PER_TASK = 200_000
_MIN_TASKS = 4


def cluster_skill_stacks(
    postings: DataFrame, num_clusters: int, seed: int = 1
) -> DataFrame:
    """Return each tagged posting's k-means ``archetype`` and squared distance to its centroid.

    The model is fitted on distinct skill sets, weighted by posting count.
    """
    tagged = checkpointed(
        postings.select("source_id", F.sort_array("skills").alias("skills"))
    )
    tagged = tagged.filter(F.array_size("skills") > 0)
    stacks = checkpointed(tagged.groupBy("skills").count())
    with_archetype = _fit_kmeans(stacks, num_clusters, seed)

    # The model's centres lag by one iteration, so recompute the centroids (one row per cluster).
    centroids = F.broadcast(_compute_centroids(with_archetype(stacks)))
    dot_product = F.aggregate(
        "skills", F.lit(0.0), lambda acc, skill: acc + F.col("mean")[skill]
    )
    squared_distance = (
        F.array_size("skills") - 2 * dot_product + F.col("squared_length")
    )
    return (
        with_archetype(tagged)
        .join(centroids, "archetype", "left")
        .select(
            "source_id",
            F.array_size("skills").alias("skill_count"),
            "archetype",
            F.greatest(squared_distance, F.lit(0.0)).alias("distance"),
        )
    )


def _fit_kmeans(
    stacks: DataFrame, num_clusters: int, seed: int
) -> Callable[[DataFrame], DataFrame]:
    """Fit k-means and return a function that adds ``archetype`` to a DataFrame with ``skills``."""
    stack_count = stacks.count()
    if stack_count < 2:
        return lambda df: df.withColumn("archetype", F.lit(0))
    encoder = fit_encoder(stacks, "skills")
    # Seeded initialisation depends on partitioning and row order, so derive both from the data.
    num_partitions = max(_MIN_TASKS, stack_count // _STACKS_PER_TASK)
    partitioned = stacks.repartition(num_partitions, "skills").sortWithinPartitions(
        "skills"
    )
    kmeans = KMeans(
        k=num_clusters,
        seed=seed,
        tol=0.02,
        weightCol="count",
        predictionCol="archetype",
    )
    # The block solver fails if there are fewer distinct points than clusters.
    model = kmeans.setSolver("row").fit(encoder.transform(partitioned))
    return lambda df: model.transform(encoder.transform(df))


def _compute_centroids(stacks: DataFrame) -> DataFrame:
    """Return one centroid per archetype; ``mean`` maps each skill to its share of postings."""
    skill_counts = F.collect_list(
        F.when(is_mention(), F.struct("skill_name", "postings"))
    )
    squared_norm = F.aggregate(
        F.map_values("mean"), F.lit(0.0), lambda acc, x: acc + x * x
    )
    return (
        explode_mentions_with_posting_rows(stacks)
        .groupBy("archetype", "skill_name")
        .agg(F.sum("count").alias("postings"))
        .groupBy("archetype")
        .agg(
            F.map_from_entries(skill_counts).alias("counts"),
            F.max("postings").alias("members"),
        )
        .withColumn(
            "mean", F.transform_values("counts", lambda _, n: n / F.col("members"))
        )
        .select("archetype", "mean", squared_norm.alias("squared_length"))
    )
