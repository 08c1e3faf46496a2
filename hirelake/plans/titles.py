"""Job title analysis: frequent titles per country and title similarity by skill profile."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.names import canonical
from hirelake.operators.neighbours import nearest_by_cosine
from hirelake.sources.scratch import checkpointed


def _normalize_titles(postings: DataFrame) -> DataFrame:
    return postings.filter(F.trim("title") != "").withColumn(
        "title", canonical("title")
    )


def similar_titles(postings: DataFrame, limit: int, min_postings: int) -> DataFrame:
    """Return each common title's nearest neighbours by cosine similarity of skill counts."""
    profiles = checkpointed(
        _normalize_titles(postings)
        .select("title", F.posexplode_outer("skills").alias("nth", "skill_name"))
        .dropna(subset="skill_name")
        .groupBy("title", F.xxhash64("skill_name").alias("feature"))
        .agg(
            F.count("*").alias("weight"),
            F.count_if(F.col("nth") == 0).alias("listed_first"),
        )
        .groupBy(F.col("title").alias("name"))
        .agg(
            F.sum("listed_first").alias("postings"),
            F.sort_array(F.collect_list(F.struct("feature", "weight"))).alias(
                "profile"
            ),
        )
        .filter(F.col("postings") >= min_postings)
        .withColumns(
            {"features": F.col("profile.feature"), "weights": F.col("profile.weight")}
        )
        .drop("profile")
    )
    return (
        nearest_by_cosine(profiles, limit)
        .join(profiles, "name")
        .select(
            F.col("name").alias("title"),
            F.col("neighbour").alias("similar_title"),
            "rank",
            "postings",
            "similarity",
        )
    )


def frequent_titles(postings: DataFrame, min_share_pct: float) -> DataFrame:
    """Find titles with about ``min_share_pct`` or more of a country's postings.

    A frequent-items sketch avoids shuffling the long tail of titles. Its error is bounded to a tenth
    of the threshold, so no frequent title is missed and none below 0.8 times it is reported.
    """
    min_share = min_share_pct / 100
    # A sketch that tracks n items has a maximum error of 3.5/n of the row count.
    max_items_tracked = math.ceil(3.5 / (min_share / 10))
    top_k = math.ceil(1 / (0.8 * min_share))
    heavy_hitters = F.call_function(
        "approx_top_k", F.col("title"), F.lit(top_k), F.lit(max_items_tracked)
    )
    return (
        _normalize_titles(postings)
        .groupBy("country")
        .agg(F.count("*").alias("country_postings"), heavy_hitters.alias("heaviest"))
        .select("*", F.inline("heaviest").alias("title", "estimated_postings"))
        .filter(
            F.col("estimated_postings") >= 0.9 * min_share * F.col("country_postings")
        )
        .select("country", "title", "country_postings", "estimated_postings")
    )
