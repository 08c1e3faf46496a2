"""Preprocess raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)`` and takes the previous stage's full output.
All stages except the last filter ``docs`` without modifying rows. ``sf_dir`` is the directory
containing the ``documents`` and ``benchmark`` tables.

The first stage drops texts that are null, empty or have no letters; later stages treat them as
empty. Rows with a null ``lang`` don't contribute to the language profiles but are still scored.
Duplicate rows are reduced to one, a null ``doc_id`` ranks last in tie-breaks, extra columns pass
through regardless of their names, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from hirelake.llm.decontamination import drop_contaminated
from hirelake.llm.exact_dedup import drop_exact_duplicates
from hirelake.llm.language import filter_known_languages, build_language_profiles
from hirelake.llm.queries import packing_manifest, read_benchmark, read_documents
from hirelake.llm.simhash import drop_near_duplicates
from hirelake.sources.scratch import discard, written

# Prose scores about 0.9 against its own corpus. Noise and mixed-language text fall below this.
MIN_LANGUAGE_SCORE = 0.65


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus's language profiles."""
    return filter_known_languages(
        docs, build_language_profiles(docs), MIN_LANGUAGE_SCORE
    )


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case and keeping the document with the highest ID."""
    return drop_exact_duplicates(docs)


def simhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark text."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def pattern_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a position in a training sequence."""
    return packing_manifest(docs)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("simhash_dedup", simhash_dedup),
    ("decontamination", decontamination),
    ("pattern_packing", pattern_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, keeping each output as Parquet until the next is written."""
    docs = source_docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs, previous_docs = written(stage(spark, docs, sf_dir)), docs
        if previous_docs is not source_docs:
            discard(previous_docs)
    return docs
