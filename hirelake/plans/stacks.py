"""Skill co-occurrence, correlation and frequent itemsets."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.ratios import percent, to_wide_decimal
from hirelake.operators.baskets import frequent_itemsets, pair_counts, pair_matrix
from hirelake.operators.ranking import top_n_per_key
from hirelake.plans.postings import has_salary, mean_salary
from hirelake.sources.scratch import checkpointed


def top_cooccurring_skills(postings: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` most frequently co-occurring skills for each skill."""
    is_self_pair = F.col("skill_name") == F.col("companion")
    other_skill = F.when(
        F.col("skill_name") == F.col("first"), F.col("second")
    ).otherwise(F.col("first"))
    pairs = (
        pair_counts(postings, "skills")
        .withColumn(
            "skill_name", F.explode(F.array_distinct(F.array("first", "second")))
        )
        .withColumn("companion", other_skill)
        .withColumn(
            "skill_postings", F.max("together").over(Window.partitionBy("skill_name"))
        )
        .filter(~is_self_pair)
    )
    return top_n_per_key(
        pairs, ["skill_name"], [F.desc("together"), "companion"], limit
    ).select(
        "skill_name",
        "companion",
        "rank",
        F.col("together").alias("pair_count"),
        "skill_postings",
        percent(F.col("together"), F.col("skill_postings")).alias("share_pct"),
    )


def correlation_matrix(postings: DataFrame) -> DataFrame:
    """Compute lift and the phi coefficient for every skill pair, even if it never co-occurs."""
    # Add an empty-string sentinel (never a real skill) to count all postings in the same pass.
    with_sentinel = postings.withColumn("skills", F.array_prepend("skills", ""))
    counts = checkpointed(pair_counts(with_sentinel, "skills"))
    total = counts.filter(F.col("second") == "").select("together").scalar()
    matrix = pair_matrix(counts.filter(F.col("first") != "")).withColumn("total", total)
    n, n_a, n_b, n_ab = (
        to_wide_decimal(F.col(c))
        for c in ("total", "first_count", "second_count", "together")
    )
    denominator = F.sqrt(
        (n_a * (n - n_a)).cast("double") * (n_b * (n - n_b)).cast("double")
    )
    phi = F.least(
        F.greatest((n * n_ab - n_a * n_b) / denominator, F.lit(-1.0)), F.lit(1.0)
    )
    return matrix.select(
        F.col("first").alias("skill_a"),
        F.col("second").alias("skill_b"),
        F.col("first_count").alias("postings_a"),
        F.col("second_count").alias("postings_b"),
        F.col("together").alias("pair_count"),
        ((n * n_ab).cast("double") / (n_a * n_b)).alias("lift"),
        F.when(denominator > 0, phi).alias("correlation"),
    )


def frequent_stacks(postings: DataFrame, min_share_pct: float) -> DataFrame:
    """Return the itemsets of two or more skills with at least ``min_share_pct`` percent support."""
    salary_measures = {
        "paid_postings": has_salary().cast("int"),
        "pay_total": F.col("salary_midpoint"),
    }
    min_support = Fraction(str(min_share_pct)) / 100
    itemsets = frequent_itemsets(
        postings.withColumns(salary_measures),
        "skills",
        min_support,
        list(salary_measures),
    )
    return itemsets.filter(F.array_size("itemset") >= 2).select(
        F.array_join("itemset", " + ").alias("stack"),
        F.array_size("itemset").alias("stack_size"),
        F.col("count").alias("postings"),
        mean_salary().alias("avg_salary"),
    )
