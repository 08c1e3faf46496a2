"""Typed accessors for JSON stored as VARIANT.

Spark coerces JSON types on extraction, which makes ``5`` and ``"5"`` indistinguishable.
These functions return a value only if the JSON at the path has the requested type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _spark_type(document: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(document, path, "variant"))


def json_type(value: Column) -> Column:
    """Return the JSON type: 'string', 'number', 'boolean', 'object', 'array' or 'null'."""
    spark_type = F.schema_of_variant(value)
    return (
        F.when(is_object(value, "$"), "object")
        .when(spark_type == "STRING", "string")
        .when(spark_type == "BOOLEAN", "boolean")
        .when(spark_type == "VOID", "null")
        .when(spark_type.startswith("ARRAY"), "array")
        .when(value.isNotNull(), "number")
    )


def is_object(document: Column, path: str) -> Column:
    return F.try_variant_get(document, path, "struct<>").isNotNull()


def get_as_text(document: Column, path: str) -> Column:
    """Extract a value of any type as a string; return null if it is missing or null."""
    return F.try_variant_get(document, path, "string")


def get_string(document: Column, path: str) -> Column:
    return F.when(_spark_type(document, path) == "STRING", get_as_text(document, path))


def get_integer(document: Column, path: str) -> Column:
    is_integer = _spark_type(document, path) == "BIGINT"
    return F.when(is_integer, F.try_variant_get(document, path, "bigint"))


def get_string_or_integer(document: Column, path: str) -> Column:
    # Integers wider than 64 bits are stored as decimals with scale 0.
    type_pattern = r"\A(?:STRING|BIGINT|DECIMAL\((?:19|[23]\d),0\))\z"
    return F.when(
        _spark_type(document, path).rlike(type_pattern), get_as_text(document, path)
    )


def get_number(document: Column, path: str, data_type: str) -> Column:
    """Extract a JSON number as ``data_type``; return null on overflow."""
    is_number = _spark_type(document, path).rlike(r"\A(?:BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_number, F.try_variant_get(document, path, data_type))


def get_array(document: Column, path: str) -> Column:
    return F.try_variant_get(document, path, "array<variant>")
