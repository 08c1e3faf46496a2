from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hirelake.functions import dates, ratios
from tests.odd_tables import INVALID_TIMESTAMPS
from tests.support import evaluate_column_function

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def utc_datetime(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def test_wall_clock_drops_offset_and_fractional_seconds(spark):
    cases = {
        "2026-10-01T03:42:29.999+05:30": "2026-10-01 03:42:29",
        "2026-10-01 03:42-01:00": "2026-10-01 03:42:00",
        "0001-01-01": "0001-01-01 00:00:00",
        **dict.fromkeys(INVALID_TIMESTAMPS),
    }
    assert evaluate_column_function(spark, dates.wall_clock, cases) == list(
        cases.values()
    )


def test_iso_instant_applies_offset_and_truncates_to_microseconds(spark):
    cases = {
        "2026-10-01T03:42:29.1234569+05:30": utc_datetime(
            2026, 9, 30, 22, 12, 29, 123456
        ),
        "2026-12-31T23:59-23:59": utc_datetime(2027, 1, 1, 23, 58),
        "2026-10-01": utc_datetime(2026, 10, 1),
        "14.03.2026": None,
    }
    assert evaluate_column_function(spark, dates.iso_instant, cases) == list(
        cases.values()
    )


def test_utc_date_handles_timestamps_before_and_after_epoch(spark):
    timestamps = [
        utc_datetime(1969, 12, 31, 23, 59, 59),
        utc_datetime(2026, 3, 1),
        utc_datetime(2026, 3, 1, 23, 59, 59),
    ]
    assert evaluate_column_function(spark, dates.utc_date, timestamps) == [
        ts.date() for ts in timestamps
    ]


def test_weeks_start_on_monday(spark):
    days = [date(2026, 1, 4), date(2026, 1, 5)]
    assert evaluate_column_function(spark, dates.week_start, days) == [
        date(2025, 12, 29),
        date(2026, 1, 5),
    ]


def test_ratio_rounds_half_away_from_zero(spark):
    numerators = [1005, -1005, 1004, 0]
    rounded = evaluate_column_function(
        spark, lambda n: ratios.rounded_ratio(n, F.lit(1000), 2), numerators
    )
    assert rounded == [1.01, -1.01, 1.0, 0.0]


def test_mean_over_large_row_count_avoids_double_rounding(spark):
    row_count = 10**12
    total_below_tie = Decimal("45000.5") * row_count - Decimal("0.005")
    mean = evaluate_column_function(
        spark,
        lambda total: ratios.rounded_ratio(total, F.lit(row_count)),
        [total_below_tie],
    )
    assert mean == [45000]


def test_percent_is_null_for_zero_denominator(spark):
    assert evaluate_column_function(
        spark, lambda n: ratios.rounded_percent(n, n), [0, 3]
    ) == [None, 100.0]
