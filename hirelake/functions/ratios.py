"""Exact rounding and comparison of ratios.

With doubles, 1.005 rounds down and 3/20 can exceed 15 percent, so values that are rounded, ranked
or compared with a threshold use decimal arithmetic.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def decimal_literal(number: float) -> Column:
    """Create a decimal literal from the number's string form to avoid floating-point error."""
    return F.lit(Decimal(str(number)))


def rounded_ratio(numerator: Column, denominator: Column, digits: int = 0) -> Column:
    """Divide and round once, half away from zero; return null unless the denominator is positive.

    Returns a bigint if ``digits`` is 0 and a double otherwise.
    """
    scale = 10**digits
    doubled_numerator = numerator.cast("decimal(28,3)") * decimal_literal(2 * scale)
    rounding_offset = F.when(numerator < 0, -denominator).otherwise(denominator)
    scaled_ratio = F.when(
        denominator > 0,
        F.call_function(
            "div", doubled_numerator + rounding_offset, denominator * decimal_literal(2)
        ),
    )
    return scaled_ratio / scale if digits else scaled_ratio


def round_to_bigint(amount: Column) -> Column:
    """Round a decimal to a bigint, half away from zero."""
    return F.round(amount).cast("bigint")


def percent(part: Column, total: Column) -> Column:
    """Return ``100 * part / total`` without rounding, or null if the total is zero."""
    return F.try_divide(part * 100.0, total)


def rounded_percent(part: Column, total: Column, digits: int = 2) -> Column:
    """Return ``100 * part / total``, rounded with `rounded_ratio`."""
    return rounded_ratio(part * decimal_literal(100), total, digits)


def within_percent(part: Column, total: Column, threshold: float) -> Column:
    """Check whether ``part`` is at most ``threshold`` percent of ``total``; a zero total passes."""
    return (total == 0) | (
        part * decimal_literal(100) <= total * decimal_literal(threshold)
    )


def ranking_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide counts to 25 decimal places, so only equal fractions tie when ranked."""
    return numerator.cast("decimal(13,0)") / denominator.cast("decimal(24,0)")


def to_wide_decimal(count: Column) -> Column:
    """Cast a count to decimal(38,0) so products of counts don't overflow or lose precision."""
    return count.cast("decimal(38,0)")
