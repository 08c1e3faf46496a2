"""Estimate the salary of every posting with a model trained on disclosed salaries.

The model is a ridge regression on log salary, so title tokens, skills, location, company and
quarter have multiplicative effects. Every feature gets a coefficient. The frequent features, which
co-occur most, are fitted jointly. The rest are then fitted to the residuals, one feature group at
a time, and stay in DataFrames regardless of cardinality.
"""

import math
from typing import NamedTuple

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.dates import quarter_or_undated
from hirelake.functions.names import LOCATION_COLUMNS
from hirelake.operators.features import fit_encoder
from hirelake.operators.salting import with_group_aggregates
from hirelake.sources.scratch import checkpointed

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"

# Midpoints outside this range are day rates or typos and are excluded from training.
LOWEST_PAY, HIGHEST_PAY = 10_000, 500_000

# Only the normal equations are collected to the driver; their size is quadratic in this limit.
MAX_JOINT_FEATURES = 512

# Fitting order for the remaining features. Company is last, so it only fits the final residual.
_FEATURE_GROUP_PATTERNS = (r"\Aplace\|", r"\A(?!place\||company\|)", r"\Acompany\|")


class HeldOutError(NamedTuple):
    """Mean absolute errors on the test split; both are None if the split is empty."""

    model: float | None
    median_guess: float | None


def _train_test_split() -> Column:
    """Assign the split by hashing the posting ID, so assignments stay stable as data grows."""
    has_valid_salary = F.col("salary_midpoint").between(LOWEST_PAY, HIGHEST_PAY)
    is_held_out = F.substring(F.md5("source_id"), 1, 1).isin("0", "1", "2")
    return (
        F.when(has_valid_salary & is_held_out, TEST)
        .when(has_valid_salary, TRAIN)
        .otherwise(UNLABELLED)
    )


def _extract_features() -> Column:
    def build_feature(prefix: str, *values: Column | str) -> Column:
        return F.concat_ws("|", F.lit(prefix), *values)

    return F.array_distinct(
        F.concat(
            F.regexp_extract_all(F.lower("title"), F.lit(r"[\p{L}\p{N}]+"), 0),
            F.transform("skills", lambda skill: build_feature("skill", skill)),
            F.array(
                build_feature("country", "country"),
                build_feature("place", *LOCATION_COLUMNS),
                build_feature("company", "company_name"),
                build_feature("quarter", quarter_or_undated("date_id")),
            ),
        )
    )


def estimate_salaries(postings: DataFrame, shrinkage: float = 2.0) -> DataFrame:
    """Return each posting's ``split`` and ``estimated_salary``, fitting on the 'train' split only.

    ``shrinkage`` is the regularization strength: a pseudo-count of postings in which a feature has
    no effect.
    """
    featurized = checkpointed(
        postings.select(
            "source_id",
            _train_test_split().alias("split"),
            "salary_midpoint",
            _extract_features().alias("traits"),
        )
    )
    is_train = F.col("split") == TRAIN
    if encoder := fit_encoder(
        featurized.filter(is_train), "traits", MAX_JOINT_FEATURES
    ):
        encoded = encoder.transform(featurized)
        train = encoded.filter(is_train).withColumn("label", F.log("salary_midpoint"))
        regression = LinearRegression(
            solver="normal", standardization=False, regParam=shrinkage / train.count()
        )
        remaining_features = F.filter(
            "traits", lambda feature: ~feature.isin(encoder.vocabulary)
        )
        predictions = (
            regression.fit(train)
            .transform(encoded)
            .withColumn("traits", remaining_features)
        )
        for pattern in _FEATURE_GROUP_PATTERNS:
            predictions = _apply_residual_correction(
                checkpointed(predictions.drop("features")), pattern, shrinkage
            )
    else:
        log_midpoint = math.log(LOWEST_PAY * HIGHEST_PAY) / 2
        predictions = featurized.withColumn("prediction", F.lit(log_midpoint))
    estimate = F.least(
        F.greatest(F.exp("prediction"), F.lit(LOWEST_PAY)), F.lit(HIGHEST_PAY)
    )
    return predictions.select(
        "source_id",
        "split",
        "salary_midpoint",
        F.round(estimate).alias("estimated_salary"),
    )


def _apply_residual_correction(
    predictions: DataFrame, pattern: str, shrinkage: float
) -> DataFrame:
    """Adjust ``prediction`` by the regularized mean residual of each feature matching ``pattern``.

    A posting's residual is split across its matching features, so their sum cannot overcorrect.
    """
    is_train = F.col("split") == TRAIN
    residuals = predictions.withColumn(
        "traits", F.filter("traits", lambda feature: feature.rlike(pattern))
    ).select(
        "source_id",
        F.when(is_train, F.log("salary_midpoint") - F.col("prediction")).alias("error"),
        F.when(is_train, F.array_size("traits")).alias("sharers"),
        F.explode("traits").alias("trait"),
    )
    with_feature_totals = with_group_aggregates(
        residuals,
        ["trait"],
        ["source_id"],
        errors=(F.sum, "error"),
        weight=(F.sum, "sharers"),
    )
    correction = F.sum(F.col("errors") / (F.col("weight") + shrinkage)).alias("effect")
    return (
        predictions.join(
            with_feature_totals.groupBy("source_id").agg(correction),
            "source_id",
            "left",
        )
        .withColumn("prediction", F.col("prediction") + F.zeroifnull("effect"))
        .drop("effect")
    )


def compute_held_out_error(estimates: DataFrame) -> HeldOutError:
    """Compute the test MAE of the model and of a baseline that predicts the training median."""
    salary = F.col("salary_midpoint").cast("double")
    train_median = (
        estimates.filter(F.col("split") == TRAIN)
        .agg(F.percentile_approx(salary, 0.5))
        .scalar()
    )
    held_out = estimates.filter(F.col("split") == TEST).withColumn(
        "median", train_median
    )
    mae_exprs = [
        F.avg(F.abs(F.col(prediction_col) - salary))
        for prediction_col in ("estimated_salary", "median")
    ]
    return HeldOutError(*held_out.agg(*mae_exprs).first())
