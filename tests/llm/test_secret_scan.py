import hashlib
import re
from dataclasses import replace

from pyspark.sql import functions as F

from hirelake.llm import queries
from hirelake.llm.secret_scan import BASE_RULES, read_ledger, scan_secrets
from tests.llm.corpus import (
    make_documents,
    sort_rows,
    edge_case_rows,
    collect_sorted_tuples,
)
from tests.support import read_rows, collect_rows

# All credentials in this file are fake test values.
PASSWORD = "not-a-real-one"
ACCESS_KEY = "AKIA" + "MADEUP00" * 2
HEX = "0123456789abcdef" * 2


def collect_findings(result_df) -> list[tuple]:
    findings_df = result_df.select("path.doc_id", F.inline("findings"))
    return collect_sorted_tuples(findings_df, "doc_id", "kind", "start", "end")


def find_base_spans(text: str) -> list[tuple]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)"""
    spans = [
        (*m.span(), 0)
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 8
    ]
    spans += [
        (*m.span(), 1) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16
    ]
    spans += [(*m.span(), 2) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    spans.sort(key=lambda span: (span[0], span[2]))
    return [
        (("assign", "access", "hex")[kind], start, end) for start, end, kind in spans
    ]


def test_query_matches_reference_regex_scan(spark, sample_dir):
    docs = read_rows(sample_dir, "documents")
    expected = {row["doc_id"]: find_base_spans(row["text"]) for row in docs}
    rows = collect_rows(queries.secret_scan(spark, sample_dir))
    assert len(rows) == len(expected) and any(expected.values())
    for row in rows:
        spans = expected[row["doc_id"]]
        serialized = ",".join("{}:{}:{}".format(*span) for span in spans)
        assert row["base_sha256"] == hashlib.sha256(serialized.encode()).hexdigest()
        assert row["n_hex"] == sum(kind == "hex" for kind, _, _ in spans)
        assert set(filter(None, serialized.split(","))) <= set(row["spans"].split(","))


def test_reports_code_point_offsets_and_ignores_near_misses(spark, like_a_cluster):
    key_block = (
        "-----BEGIN EC PRIVATE KEY-----\nbWFkZS11cA==\n-----END EC PRIVATE KEY-----"
    )
    rows = [
        (10, f"\U0001f600é API_KEY' = '{HEX}'"),
        (
            11,
            f"token=short {ACCESS_KEY[:15]} {HEX[:31]} {HEX.upper()} to\u212aen={PASSWORD}",
        ),
        (None, "z" * 1_200_000 + ACCESS_KEY),
        (12, key_block),
        (
            13,
            f"db://me:{PASSWORD}@host Bearer eyJmadeup000.eyJmadeup000.madeupmadeupmadeup",
        ),
    ]
    result_df = scan_secrets(make_documents(spark, edge_case_rows() + rows))
    assert result_df.count() == len(edge_case_rows() + rows)
    assert collect_findings(result_df) == sort_rows(
        [
            (10, "assign", 3, 47),
            (10, "hex", 15, 47),
            (None, "access", 1_200_000, 1_200_020),
            (12, "private_key", 0, len(key_block)),
            (13, "url_password", 8, 22),
            (13, "web_token", 35, 79),
            (13, "bearer", 35, 79),
        ]
    )


def test_assignment_span_includes_name_but_min_length_applies_to_value():
    assignment_rule = BASE_RULES[0]
    assert assignment_rule.spans("token=12345678") == [(0, 14)]
    assert assignment_rule.spans(f'{{"Password" : "{PASSWORD}"}}') == [(2, 29)]
    assert assignment_rule.spans("password = 1234567") == []
    # A rejected match still consumes its text, in this case the name of the next assignment.
    assert assignment_rule.spans(f"token=secret: {PASSWORD}") == []


def test_scans_only_new_blobs_and_rule_versions(spark, tmp_path):
    ledger_dir = str(tmp_path / "ledger")
    secret_text = f"passwd: {PASSWORD}"

    def run_scan(rows, rules):
        findings = collect_findings(
            scan_secrets(make_documents(spark, rows), ledger_dir, rules)
        )
        return (
            findings,
            read_ledger(spark, ledger_dir).agg(F.sum(F.size("rules"))).first()[0],
        )

    first_batch = [(1, secret_text), (2, secret_text), (3, "clean")]
    assert run_scan(first_batch, BASE_RULES) == (
        [(1, "assign", 0, 22), (2, "assign", 0, 22)],
        2 * 3,
    )
    # The secret has moved to another path and is reported from the ledger without a rescan.
    second_batch = [(4, secret_text), (3, "clean, edited")]
    assert run_scan(second_batch, BASE_RULES) == ([(4, "assign", 0, 22)], 3 * 3)
    stricter_rules = (replace(BASE_RULES[0], min_length=20), *BASE_RULES[1:])
    assert run_scan(second_batch, stricter_rules) == ([], 3 * 3 + 2)


def test_duplicate_ledger_entries_do_not_duplicate_findings(spark, tmp_path):
    docs_df = make_documents(spark, [(1, HEX)])
    ledger_dir = str(tmp_path / "ledger")
    scan_secrets(docs_df, ledger_dir)
    read_ledger(spark, ledger_dir).write.mode("append").parquet(ledger_dir)
    assert collect_findings(scan_secrets(docs_df, ledger_dir)) == [(1, "hex", 0, 32)]


def test_empty_input_returns_no_rows(no_docs):
    assert scan_secrets(no_docs).collect() == []
