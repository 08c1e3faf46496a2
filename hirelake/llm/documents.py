"""Shared document helpers for text normalization, join keys and filtering by key."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def lowercase_ascii(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def document_key() -> Column:
    """Build the key that joins results back to documents. It sorts by ``doc_id``, nulls last.

    The key is never null and includes a hash to distinguish different texts with the same id. Rows
    with the same id and text have the same key.
    """
    key = F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64("text"))
    # Match the type read back from Parquet. Otherwise a join would cast its keys, and Spark could
    # reuse neither the shuffle nor the partitioning.
    return key.cast("struct<anonymous:boolean,doc_id:bigint,version:bigint>")


def filter_documents_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` for each `document_key` in the ``doc`` column of ``keys``."""
    rows = docs.select(document_key().alias("doc"), F.struct("*").alias("row"))
    return rows.join(keys, "doc", "left_semi").dropDuplicates(["doc"]).select("row.*")
