"""Literals for complex types."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build a single literal from a list or dict; ``F.lit`` would make one JVM call per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def literal_dataframe(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Build a small DataFrame with a ``name:type`` schema, without using a Python worker."""
    return spark.range(0, 1, 1, 1).select(
        F.inline(collection_literal(rows, f"array<struct<{schema}>>"))
    )
