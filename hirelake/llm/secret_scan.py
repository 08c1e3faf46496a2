"""Incremental secret scanning, backed by a ledger of previous scans.

A *blob* is a text identified by its SHA-256, regardless of which paths and versions contain it. For
each blob, the ledger records the rule versions applied and their matches. A scan processes only the
(blob, rule version) pairs missing from the ledger, so a new snapshot scans only changed texts, and
editing a rule reruns only that rule. The ledger stores offsets, never the secrets themselves.
"""

import hashlib
import re
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions.literals import collection_literal
from hirelake.llm.batches import apply_row_udf
from hirelake.llm.documents import text_or_empty
from hirelake.operators.narrowing import narrowed_to
from hirelake.operators.salting import salted_lookup_join
from hirelake.sources.folders import escape_glob, resolve_uri
from hirelake.sources.scratch import new_scratch_folder, written

_MATCHES_SCHEMA = "array<struct<rule:string,start:int,end:int>>"
_LEDGER_SCHEMA = f"blob_id binary, rules array<string>, matches {_MATCHES_SCHEMA}"


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that detects one kind of secret.

    Reports ``group`` of each leftmost match if it has at least ``min_length`` characters. If
    ``length_group`` is set, the minimum length applies to that capture group instead.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    length_group: int | None = None

    @property
    def version(self) -> str:
        """Version ID hashed from the rule definition, so any edit invalidates cached results."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"

    def spans(self, text: str) -> list[tuple[int, int]]:
        length_group = self.group if self.length_group is None else self.length_group
        return [
            match.span(self.group)
            for match in re.finditer(self.pattern, text, re.ASCII)
            if match.end(length_group) - match.start(length_group) >= self.min_length
        ]


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
        length_group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=16),
    # Matching the first digit separately lets the regex engine skip to candidate start positions.
    SecretRule("hex", r"[0-9a-f][0-9a-f]{31,}"),
)

# Credentials in standard formats: PEM keys, JSON web tokens, HTTP bearer tokens and URL passwords.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,24}PRIVATE KEY-----(?:[^-]++|-(?!----))*+"
        r"-----END [A-Z ]{0,24}PRIVATE KEY-----",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    SecretRule("bearer", r"Bearer +([\w.~+/-]{20,}=*)", group=1),
    SecretRule("url_password", r"://[^\s:/@]++:([^\s/@]++)@", group=1, min_length=4),
)

RULES = BASE_RULES + FORMAT_RULES


def scan_secrets(
    docs: DataFrame,
    ledger_dir: str | None = None,
    rules: Sequence[SecretRule] = RULES,
    path_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return ``path`` (a struct of ``path_cols``), ``blob_id`` and ``findings`` for each row.

    Each finding has ``kind``, ``start`` and ``end`` (code point offsets, end exclusive). Findings
    are sorted by start offset, then by rule order, and different kinds may overlap. Null and empty
    texts map to the same blob, which has no findings.

    New results are appended to ``ledger_dir``. If it is omitted, an empty temporary ledger is used.
    Entries are self-contained, so an interrupted or duplicated scan does not corrupt later results.
    """
    spark = docs.sparkSession
    ledger_dir = ledger_dir or new_scratch_folder(spark, "ledger")
    blob_id = F.unhex(F.sha2(text_or_empty(), 256)).alias("blob_id")
    paths_df = written(docs.select(F.struct(*path_cols).alias("path"), blob_id))

    unscanned_df = _find_unscanned_blobs(
        docs.select(blob_id, "text"), paths_df, ledger_dir, rules
    )
    _scan_blobs(unscanned_df, rules).write.mode("append").parquet(ledger_dir)

    findings_df = written(_get_findings(read_ledger(spark, ledger_dir), rules))
    return salted_lookup_join(paths_df, findings_df, ["blob_id"], ["path"]).select(
        "path",
        F.lower(F.hex("blob_id")).alias("blob_id"),
        F.coalesce("findings", F.array()).alias("findings"),
    )


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Read the ledger, with one row per blob scan: ``blob_id``, ``rules`` (versions), ``matches``."""
    return spark.read.schema(_LEDGER_SCHEMA).parquet(escape_glob(ledger_dir))


def _rule_versions(rules: Sequence[SecretRule]) -> Column:
    return collection_literal([rule.version for rule in rules], "array<string>")


def _find_unscanned_blobs(
    texts_df: DataFrame,
    paths_df: DataFrame,
    ledger_dir: str,
    rules: Sequence[SecretRule],
) -> DataFrame:
    """Return one row per blob that needs scanning, with its text and the ``rules`` not yet run."""
    spark = texts_df.sparkSession
    if not resolve_uri(spark, ledger_dir):
        return texts_df.dropDuplicates(["blob_id"]).withColumn(
            "rules", _rule_versions(rules)
        )
    scans_by_blob = read_ledger(spark, ledger_dir).groupBy("blob_id")
    scanned_df = scans_by_blob.agg(F.flatten(F.collect_set("rules")).alias("seen"))
    blobs_df = paths_df.select("blob_id").distinct().join(scanned_df, "blob_id", "left")
    missing_rules = F.array_except(
        _rule_versions(rules), F.coalesce("seen", F.array())
    ).alias("rules")
    pending_df = written(
        blobs_df.select("blob_id", missing_rules).filter(F.size("rules") > 0)
    )
    return (
        narrowed_to(texts_df, pending_df, ["blob_id"])
        .dropDuplicates(["blob_id"])
        .join(pending_df, "blob_id")
    )


def _scan_blobs(blobs_df: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    rules_by_version = {rule.version: rule for rule in rules}

    def scan(text: str, versions: list[str]) -> list[tuple[str, int, int]]:
        return [
            (version, *span)
            for version in versions
            for span in rules_by_version[version].spans(text)
        ]

    matches = apply_row_udf(scan, _MATCHES_SCHEMA, F.col("text"), F.col("rules"))
    return blobs_df.select("blob_id", "rules", matches.alias("matches"))


def _get_findings(ledger_df: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return the findings of each blob that has a match for the given rule versions."""
    matches_df = ledger_df.select("blob_id", F.inline("matches"))
    rule_position = F.array_position(_rule_versions(rules), F.col("rule")).cast("int")
    current_df = matches_df.withColumn("place", rule_position).filter(
        F.col("place") > 0
    )
    sorted_matches = F.sort_array(F.collect_set(F.struct("start", "place", "end")))
    kinds = collection_literal([rule.kind for rule in rules], "array<string>")

    def to_finding(match: Column) -> Column:
        kind = F.element_at(kinds, match["place"]).alias("kind")
        return F.struct(kind, match["start"].alias("start"), match["end"].alias("end"))

    return current_df.groupBy("blob_id").agg(
        F.transform(sorted_matches, to_finding).alias("findings")
    )
