import json
import os
from decimal import Decimal
from pathlib import Path

import pytest

from hirelake.jobs import validate
from hirelake.plans import landing_profile, validation
from hirelake.plans.validation import (
    NO_COMPANY,
    NO_COMPANY_NAME,
    NO_DATE,
    NO_ID,
    NO_TITLE,
)
from hirelake.queries import landing as queries
from hirelake.sources.landing import read_folder
from tests import brute_force
from tests.support import (
    REFERENCE_TIME,
    create_table_df,
    make_landed_file,
    record,
    collect_rows,
    values,
)


def quarantined(quarantine_dir: Path) -> dict[str, list[dict]]:
    return {
        batch_dir.name: [
            json.loads(line) for f in batch_dir.glob("*.json") for line in f.open()
        ]
        for batch_dir in quarantine_dir.glob("batch=*")
    }


def parse_json(text: str):
    return json.loads(text, parse_float=Decimal)


def test_each_rule_reports_its_failure_reason(spark):
    cases = [
        (record("1"), []),
        (record(0, company={"display_name": 7}), []),
        (record(None), [NO_ID]),
        (record("\u00a0"), [NO_ID]),
        (record("1", title="   "), [NO_TITLE]),
        (record("1", title=5, company="Marlowe Works"), [NO_TITLE, NO_COMPANY]),
        (record("1", company={}), [NO_COMPANY_NAME]),
        (record("1", created=20261001), [NO_DATE]),
        (record("1", created="soon "), ["Invalid date format for 'created': 'soon '"]),
        (None, [NO_ID, NO_TITLE, NO_COMPANY, NO_DATE]),
    ]
    files_df = create_table_df(
        spark, "landed_files", [make_landed_file(1, "a", [case for case, _ in cases])]
    )
    actual = values(
        validation.validate_records(files_df), "position", "failure_reasons"
    )
    assert [reasons for _, reasons in actual] == [reasons for _, reasons in cases]


def test_validation_splits_files_into_valid_and_quarantined(spark, tmp_path):
    valid_record = record("1", extra=[1, {"a": None}])
    invalid_record = record("2", title=None)
    files = [
        make_landed_file(
            1, "a", [valid_record, invalid_record], file_name="mixed.json"
        ),
        make_landed_file(2, "a", [valid_record], file_name="clean.json"),
        make_landed_file(3, "b", '{"results": [', file_name="cut.json"),
    ]
    for _ in range(2):
        result = validate.validate(
            create_table_df(spark, "landed_files", files), tmp_path
        )

    assert values(result.reasons, "reason", "records") == [(NO_TITLE, 1)]
    assert values(
        result.reports, "file_id", "readable", "total_records", "pass_rate_pct"
    ) == [
        (1, True, 2, 50.0),
        (2, True, 1, 100.0),
        (3, False, 0, 0.0),
    ]
    assert result.unreadable_files == 1
    assert [row.record.toPython() for row in result.valid_records.collect()] == [
        valid_record,
        valid_record,
    ]
    entries = quarantined(tmp_path)
    assert sorted(entries) == ["batch=cut", "batch=mixed"]
    (entry,), (unreadable,) = entries["batch=mixed"], entries["batch=cut"]
    assert json.loads(entry["raw_record"]) == invalid_record
    assert entry["failure_reasons"] == [NO_TITLE] and entry["quarantined_at"]
    assert unreadable["raw_record"] == '{"results": ['


def test_quarantine_preserves_raw_record_values(spark, odd_dir, tmp_path):
    rows = collect_rows(queries.quarantine_records(spark, odd_dir, str(tmp_path)))
    payloads = {
        (row["file_id"], row["position"]): parse_json(row["raw_record"]) for row in rows
    }
    rejected = [r for r in brute_force.records(odd_dir) if r.failure_reasons]
    assert payloads == {
        (r.file_id, r.position): parse_json(json.dumps(r.value)) for r in rejected
    }
    batch_ids = {r.pull_batch_id for r in rejected} | brute_force.failed_batches(
        odd_dir
    )
    assert set(quarantined(tmp_path)) == {f"batch={batch_id}" for batch_id in batch_ids}


def test_read_folder_includes_every_json_file(spark, tmp_path):
    contents = {
        "2026-12-01_c++ 100%.json": json.dumps(
            {"results": [record(1)]}, indent=2
        ).encode(),
        "older/list.json": b"[1, 2]",
        "no bytes +%20.json": b"",
        "not utf-8.json": b'["caf\xe9"]',
        "notes.txt": b"[]",
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
        os.utime(tmp_path / name, (REFERENCE_TIME.timestamp(),) * 2)
    files_df = read_folder(spark, tmp_path)
    inventory_df = landing_profile.file_inventory(files_df).join(files_df, "file_id")
    assert values(
        inventory_df, "file_name", "query_slug", "shape", "record_count", "landed_at"
    ) == [
        ("2026-12-01_c++ 100%.json", "c++ 100%", "envelope", 1, REFERENCE_TIME),
        ("list.json", None, "list", 2, REFERENCE_TIME),
        ("no bytes +%20.json", None, "unreadable", 0, REFERENCE_TIME),
        ("not utf-8.json", None, "unreadable", 0, REFERENCE_TIME),
    ]


def test_counts_failure_reasons_from_json_directory(spark, tmp_path):
    (tmp_path / "a.json").write_text(json.dumps([record(None), record(""), record(1)]))
    counts_df = queries.failure_reason_counts(spark, None, json_dir=str(tmp_path))
    assert values(counts_df, "reason", "records") == [(NO_ID, 2)]


def test_accepts_oversized_values_but_rejects_malformed_json_and_trailing_content(
    spark,
):
    large_record = json.dumps(record(1, description="x" * 20_000_001))
    long_number = "9" * 1200
    cases = {
        f'{{"count": 7, "results": [{large_record}, null]}}': ("envelope", 2, 7),
        f"[{long_number}, {{}}]": ("list", 2, None),
        f'{{"count": {long_number}}}': ("no_results", 0, None),
        f'{{"count": {long_number}, "results": 5}}': ("unreadable", 0, None),
        f'{{"results": [{long_number}, oops, 1]}}': ("unreadable", 0, None),
        f"[{long_number}, 'quoted']": ("unreadable", 0, None),
        f"[{long_number}], []": ("unreadable", 0, None),
        f"[{long_number}": ("unreadable", 0, None),
        '{"results": [1]},"end of document"': ("unreadable", 0, None),
        '{"results": [1]},"end of document"]': ("unreadable", 0, None),
    }
    files_df = create_table_df(
        spark,
        "landed_files",
        [make_landed_file(n, "a", body) for n, body in enumerate(cases)],
    )
    inventory_df = landing_profile.file_inventory(files_df.repartition(2))
    actual = values(inventory_df, "file_id", "shape", "record_count", "reported_count")
    assert [row[1:] for row in actual] == list(cases.values())


def test_missing_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_folder(spark, tmp_path / "nowhere")


def test_replay_reports_record_counts(spark, warehouse, taxonomy):
    postings = [
        record(1001),
        record(" 1001", title="Later"),
        record(1002),
        record(None),
    ]
    files_df = create_table_df(
        spark, "landed_files", [make_landed_file(1, "a", postings)]
    )
    result = validate.replay(warehouse, files_df, taxonomy)
    assert (result.valid, result.duplicates, result.processed) == (3, 1, 2)
    assert values(result.postings, "source_id", "position") == [
        ("1001", 1),
        ("1002", 3),
    ]
