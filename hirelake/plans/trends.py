"""Skill demand trends and forecasts."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.dates import week_start, year_month
from hirelake.functions.ratios import percent, to_wide_decimal
from hirelake.operators.ranking import with_rank
from hirelake.plans.postings import (
    with_market_totals,
    has_date,
    explode_mentions_with_posting_rows,
    skill_time_series,
    with_category,
)


def monthly_trend(postings: DataFrame) -> DataFrame:
    """Return each skill's posting count, market share and growth for every month with postings."""
    count = F.col("postings")
    previous_count = F.col("previous_postings")
    skill_window = Window.partitionBy("skill_name").orderBy("period")
    is_consecutive_month = F.lag("period").over(skill_window) == F.add_months(
        "period", -1
    )
    return (
        skill_time_series(postings.filter(has_date()), F.trunc("date_id", "month"))
        .select(
            "skill_name",
            year_month("period").alias("year_month"),
            count,
            F.col("all_postings").alias("month_postings"),
            percent(count, F.col("all_postings")).alias("share_pct"),
            F.when(is_consecutive_month, F.lag(count).over(skill_window)).alias(
                "previous_postings"
            ),
        )
        .withColumn("growth_pct", percent(count - previous_count, previous_count))
    )


def rising_skills(
    postings: DataFrame, taxonomy: DataFrame, end: date, days: int
) -> DataFrame:
    """Return each skill's change in market share between the last two periods before ``end``."""
    age_days = F.datediff(F.lit(end), "date_id")
    counts = (
        explode_mentions_with_posting_rows(
            postings.filter(age_days.between(1, 2 * days))
        )
        .groupBy("skill_name")
        .agg(
            F.count_if(age_days <= days).alias("recent_postings"),
            F.count_if(age_days > days).alias("earlier_postings"),
        )
    )
    counts = with_market_totals(
        counts, all_recent="recent_postings", all_earlier="earlier_postings"
    )
    # Use a common denominator so that equal changes tie exactly.
    recent_total, earlier_total = (
        to_wide_decimal(F.greatest(c, F.lit(1))) for c in ("all_recent", "all_earlier")
    )
    change_numerator = (
        F.col("recent_postings") * earlier_total
        - F.col("earlier_postings") * recent_total
    )
    skills = with_category(counts, taxonomy).withColumn("loss", -change_numerator)
    # All tags missing from the taxonomy fall into one category, so its size is unbounded.
    return with_rank(skills, ["skill_category"], ["loss", "skill_name"]).select(
        "skill_name",
        "skill_category",
        "recent_postings",
        "earlier_postings",
        percent(change_numerator, recent_total * earlier_total).alias("change_points"),
        F.col("rank").alias("category_rank"),
    )


def forecast_skill_share(postings: DataFrame, weeks_ahead: int) -> DataFrame:
    """Forecast each skill's weekly share per country with a weighted least-squares linear trend.

    Weeks are weighted by the country's posting count. Weight times share then equals the skill's
    count, so all sums in the normal equations are integers and are computed exactly.
    """
    week = F.floor(F.unix_date("monday") / 7)
    count = to_wide_decimal(F.col("count"))
    regression_sums = (
        explode_mentions_with_posting_rows(postings.filter(has_date()))
        .groupBy("country", "skill_name", week_start("date_id").alias("monday"))
        .count()
        .groupBy("country", "skill_name")
        .agg(
            F.struct(
                F.count("*").alias("weeks"),
                F.max("monday").alias("last_monday"),
                F.max(week).alias("last_week"),
                F.sum(count).alias("n"),
                F.sum(count * week).alias("nx"),
                F.sum(count * week * week).alias("nxx"),
            ).alias("own")
        )
    )
    w = F.col("market.n")
    wx = F.col("market.nx")
    wxx = F.col("market.nxx")
    wy = 100 * F.col("own.n")
    wxy = 100 * F.col("own.nx")
    target_week = F.col("market.last_week") + weeks_ahead
    slope = F.zeroifnull(
        F.try_divide((w * wxy - wx * wy).cast("double"), w * wxx - wx * wx)
    )
    forecast = (wy + slope * (w * target_week - wx)) / w
    return with_market_totals(regression_sums, ["country"], market="own").select(
        "country",
        "skill_name",
        F.col("market.weeks").cast("int").alias("weeks"),
        F.round(slope, 6).alias("slope"),
        F.date_add("market.last_monday", 7 * weeks_ahead).alias("forecast_week"),
        F.least(F.greatest(forecast, F.lit(0.0)), F.lit(100.0)).alias(
            "forecast_share_pct"
        ),
    )
