"""Queries that run each operator on a data directory, as functions of ``(spark, data_dir)``.

The input tables are ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark`` (item_id,
text) and ``labels`` (doc_id, toxic). Large outputs are reported as checksums.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.decontamination import find_contamination
from hirelake.llm.documents import lowercase_ascii, text_or_empty
from hirelake.llm.exact_dedup import find_exact_duplicates
from hirelake.llm.language import detect_language, build_language_profiles
from hirelake.llm.line_dedup import remove_repeated_chunks
from hirelake.llm.packing import pack
from hirelake.llm.secret_scan import BASE_RULES, scan_secrets
from hirelake.llm.sharding import assign_kd_shards
from hirelake.llm.simhash import find_near_duplicates
from hirelake.llm.substring_dedup import remove_repeated_passages
from hirelake.llm.tokens import tokenize_documents, resolve_tokenizer_path
from hirelake.llm.toxicity import score_toxicity
from hirelake.sources.tables import repartition_if_small, table_path

TOKENIZER = "byte_bpe_50k.json"
SHARDS = 8
TOXICITY_THRESHOLD = 0.7


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(spark.read.parquet(table_path(data_dir, "documents")))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def _is_held_out(num_folds: int, fold: int) -> Column:
    """Return whether a document is in the holdout fold. Always false for a null ``doc_id``."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the ID kept for its duplicate group and its lowercased text hash."""
    digest = F.sha2(lowercase_ascii(text_or_empty()), 256)
    return find_exact_duplicates(read_documents(spark, data_dir), text_sha256=digest)


EXACT_DEDUP_SQL = """
WITH folded AS (
    SELECT doc_id,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS text
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(text) AS text_sha256
FROM folded
WINDOW copies AS (PARTITION BY text)
"""


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, building profiles from the 75% that are not ``held_out``."""
    docs = read_documents(spark, data_dir)
    held_out = _is_held_out(4, 2)
    prediction = detect_language(
        F.col("text"), build_language_profiles(docs.filter(~held_out))
    )
    return docs.select(
        "doc_id",
        held_out.alias("held_out"),
        prediction["lang"].alias("lang_pred"),
        prediction["score"].alias("score"),
    )


def secret_scan(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Return each document's findings as ``kind:start:end``, with base-rule counts and digest."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    return scan_secrets(read_documents(spark, data_dir), ledger_dir).select(
        "path.doc_id",
        *[
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_findings(F.col("findings")).alias("spans"),
    )


def kd_tree_sharding(
    spark: SparkSession, data_dir: str, shards: int = SHARDS
) -> DataFrame:
    """Assign documents to shards of equal byte size, partitioned by length, source and language."""
    checksum = F.crc32(text_or_empty().cast("binary"))
    docs = read_documents(spark, data_dir)
    return assign_kd_shards(
        docs, ["n_chars", "source", "lang"], shards, text_crc32=checksum
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus and report the removed spans."""
    return remove_repeated_passages(read_documents(spark, data_dir))


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document chunk's packed position, with a checksum in place of its token IDs."""
    chunks_df = tokenize_documents(
        docs, resolve_tokenizer_path(TOKENIZER, tokenizer_dir)
    )
    return pack(chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def pattern_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return the position of each chunk."""
    return packing_manifest(read_documents(spark, data_dir), tokenizer_dir)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove chunks of lines that occur earlier in the corpus from each document."""
    return remove_repeated_chunks(read_documents(spark, data_dir))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items match."""
    contamination_df = find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


DECONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS n, is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), lengths AS (
    SELECT DISTINCT least(len(words), 10) AS length FROM texts WHERE is_item AND len(words) > 0
), windows AS (
    SELECT n, is_item, id, length,
           unnest(range(len(words) - length + 1)) AS start,
           unnest([array_to_string(words[i + 1 : i + length], ' ')
                   FOR i IN range(len(words) - length + 1)]) AS phrase
    FROM texts JOIN lengths ON NOT is_item OR length = least(len(words), 10)
), hits AS (
    SELECT doc.n, item.id::VARCHAR AS item,
           unnest(range(doc.start, doc.start + doc.length)) AS word
    FROM windows AS doc JOIN windows AS item USING (phrase)
    WHERE item.is_item AND NOT doc.is_item
), totals AS (
    SELECT n, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY n
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN totals USING (n)
WHERE NOT is_item
"""


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest ID in its near-duplicate cluster."""
    clusters_df = find_near_duplicates(read_documents(spark, data_dir))
    return clusters_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, training on the two thirds of labels not ``held_out``."""
    held_out = _is_held_out(3, 1)
    train_labels_df = spark.read.parquet(table_path(data_dir, "labels")).filter(
        ~held_out
    )
    return score_toxicity(read_documents(spark, data_dir), train_labels_df).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.to_json("evidence").alias("evidence"),
    )
