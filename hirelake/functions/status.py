"""Status values and helpers for quality checks and pipeline runs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PASS, WARN, FAIL = "PASS", "WARN", "FAIL"
RUNNING = "RUNNING"
SUCCESS = "SUCCESS"
FAILED = "FAILED"


def status_from_conditions(
    pass_condition: Column, warn_condition: Column | bool = False
) -> Column:
    """Return PASS or WARN for the first true condition, otherwise FAIL. Null counts as false."""
    return (
        F.when(pass_condition, PASS).when(F.lit(warn_condition), WARN).otherwise(FAIL)
    )


def count_by_status(prefix: str = "") -> list[Column]:
    """Return aggregate expressions counting ``passed``, ``warned`` and ``failed`` checks."""
    aliases = {PASS: "passed", WARN: "warned", FAIL: "failed"}
    return [
        F.count_if(F.col("status") == s).alias(prefix + name)
        for s, name in aliases.items()
    ]
