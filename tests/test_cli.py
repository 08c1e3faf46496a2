import json

import pytest

from hirelake.cli import main
from tests.support import record, values


def run_cli(*args) -> int:
    return main([str(arg) for arg in args])


def test_end_to_end_from_json_files_to_reports(spark, tmp_path, capsys):
    landed_file = tmp_path / "2026-12-01_data-engineer.json"
    landed_file.write_text(json.dumps([record(source_id) for source_id in range(6)]))
    warehouse_args = ("--warehouse-dir", tmp_path / "warehouse")

    assert (
        run_cli(
            "daily", "--json-dir", landed_file, "--country-code", "nz", *warehouse_args
        )
        == 0
    )
    assert (
        run_cli("audit", *warehouse_args, "--min-batch-volume", 7, "--fail-on-warning")
        == 1
    )
    capsys.readouterr()
    assert run_cli("report", "cooccur", *warehouse_args) == 0
    assert run_cli("compact", "staging.ingest_runs", *warehouse_args) == 0
    assert run_cli("health", *warehouse_args) == 0
    assert (
        run_cli(
            "dashboard",
            "search",
            "--search",
            "PY",
            "--sort",
            "name-asc",
            *warehouse_args
        )
        == 0
    )
    assert run_cli("query", "city_hubs", *warehouse_args) == 0
    assert run_cli("maintain", "marts.fct_posting_skills", *warehouse_args) == 0
    assert (
        run_cli(
            "sql", "SELECT count(*) * 1000 FROM fct_posting_skills", *warehouse_args
        )
        == 0
    )
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|Python|Sql|1|language|language|6|100|" in stdout
    assert "ingest_runs/000002-merge" in stdout
    assert "volume_anomaly_detection" in stdout and "|staging.ingest_runs|1|" in stdout
    assert "integrity_bridge_orphan_skills" in stdout and "|nz|" in stdout
    assert "|python|1|language|6|100.0|0|" in stdout and "|sql|2|" not in stdout
    assert "|1|Aldham|NORTHLAND|6|0|" in stdout
    assert "|marts.fct_posting_skills|skill_name|12|0|2|4.5|" in stdout
    assert "|12000|" in stdout


def test_watch_stages_postings_from_landing_directory(spark, tmp_path, warehouse):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "a.json").write_text(
        json.dumps([record(1), record(2), record(1)])
    )
    (tmp_path / "landing" / "b.json").write_text("{")
    (tmp_path / "landing" / "c.json").touch()
    assert (
        run_cli(
            "watch",
            "--json-dir",
            tmp_path / "landing",
            "--warehouse-dir",
            warehouse.root,
        )
        == 0
    )
    assert values(warehouse.staging.read(), "source_id", "position") == [
        ("1", 1),
        ("2", 2),
    ]
    (tmp_path / "landing" / "d.json").touch()
    assert (
        run_cli(
            "watch",
            "--json-dir",
            tmp_path / "landing",
            "--warehouse-dir",
            warehouse.root,
        )
        == 0
    )
    assert values(warehouse.table("staging.quarantine").read(), "raw_record") == [
        "",
        "",
        "{",
    ]


def test_query_accepts_parameters_as_cli_options(spark, sample_dir, tmp_path):
    output_path = tmp_path / "result"
    run_cli(
        "query",
        "top_skills",
        "--data-dir",
        sample_dir,
        "--limit",
        3,
        "--output",
        output_path,
    )
    assert spark.read.parquet(str(output_path)).count() == 3


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        (["report"], "no table"),
        (["ingest"], "--json-dir"),
        (["report", "weather"], "weather"),
    ],
)
def test_invalid_usage_exits_with_error_message(
    spark, tmp_path, capsys, command, complaint
):
    with pytest.raises(SystemExit) as exc_info:
        run_cli(*command, "--warehouse-dir", tmp_path)
    assert exc_info.value.code == 2
    assert complaint in capsys.readouterr().err
