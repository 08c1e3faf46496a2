"""Generate small source tables with ties, nulls, skewed keys and malformed input.

All data, including the corrupted text, is synthetic. Values are sampled from
short lists to maximise duplicates and key collisions.
"""

import json
import random
from datetime import date, timedelta
from decimal import Decimal

from tests.support import REFERENCE_TIME, TAXONOMY, hours_ago

TITLES = [
    "Data Engineer",
    " data engineer ",
    "DATA ENGINEER",
    "Analyst",
    "Ünal's Rôle",
    "",
    " ",
]
TITLES += ["BI Developer", "Lead", "Modeller", "Architect"]
COMPANIES = [
    "Fenwick & Co.",
    " fenwick & co. ",
    "d'or-él 24x7 (uk)",
    "Unknown",
    "",
    "  ",
    None,
]
COMPANIES += ["\tTabbed", "𠮷田 works", "Marlowe Works"]
LOCATIONS = [
    ("Aldham", "Fenshire", "Northland"),
    (" ALDHAM ", "fenshire", "NORTHLAND"),
    ("Aldham", "Moorshire", "Northland"),
    ("stoke-on-wye", None, "Île-Verte"),
    ("", "", ""),
    ("Unknown", None, "Northland"),
    (None, None, None),
]
TAGS = [
    "python",
    " Python ",
    "SQL",
    "sql",
    "spark",
    "aws",
    "power bi",
    "docker",
    "tableau",
]
TAGS += ["cube/9", "métro-fen", "", " ", None]
SALARIES = [None, "0", "-100.50", "350.01", "30000.50", "40000", "45000.01", "99999.99"]
SALARIES += ["9999999999.99"]
DAYS = [None, date(2024, 12, 30), date(2026, 1, 1), date(2026, 1, 31), date(2026, 3, 3)]
DAYS += [date(1582, 10, 10), date(9999, 1, 1)]
DAYS += [
    date(2026, 12, 1) - timedelta(days) for days in (0, 1, 30, 31, 90, 91, 180, 181)
]
LONG_TEXTS = [f"Advert {n}: Python, Spark and kubeflux. " + "é" * 70 for n in range(12)]
DESCRIPTIONS = [
    None,
    "",
    "See the advert.",
    "x" * 99,
    "java script, R programming; 3d 在宅勤務",
]

JOB_BOARD_IDS = [
    17,
    " 17",
    "17\u00a0",
    "017",
    "a",
    "A",
    10**25,
    "hot",
    "hot",
    "advert-1",
    "advert-2",
]
JOB_BOARD_IDS += [None, "", " \u2003\x1c"]
JOB_BOARD_TEXTS = [
    "Senior <b>Python</b> Engineer &amp; Architect",
    "<a\nhref='sql'>&lt;fast&gt;</a> &amp;amp; <> a < b",
    "&#80;ython&nbsp;&nbsp;POWER&ensp;BI &copy2026 &nosuch; R&D &#146; &#x1F680;",
    "&frac12;sql aws_x e\u0301spark 𠮷git \u200b kafka\x1fflink",
    "<br>",
]
VALID_TIMESTAMPS = [
    "2026-10-01T03:42:29Z",
    "2026-10-01 03:42",
    "2026-10-01",
    "2026-03-29T02:30:00.9999999+05:30",
    "2026-12-31T23:59:59-23:59",
    "2024-02-29T00:00Z",
]
INVALID_TIMESTAMPS = [
    "2026-02-29",
    "2026-10-01T24:00",
    "2026-10-01T10:00:60",
    "2026",
    "T03:42",
    "",
]
INVALID_TIMESTAMPS += [
    " 2026-10-01",
    "2026-10-01\n",
    "2026-10-01Z",
    "0000-01-01",
    "２０２６-10-01",
    "100%s",
]
MALFORMED_BODIES = [
    "",
    "<html>Busy</html>",
    '{"results": [{"id": 1}',
    '{"results": []} trailing',
    '{"results": []}]',
    "[],[]",
    "[1,]",
    "\ufeff[]",
    '{"results": null}',
    '{"results": {"id": 1}}',
    '"text"',
    "null",
]
EMPTY_RESULT_BODIES = [
    "[]",
    ' {"Results": [{}]} ',
    '{"count": 1.5, "results": []}',
    "{}",
]
EMPTY_RESULT_BODIES += [
    '{"count": 1, "count": 2, "results": 5, "results": [{}, {"id": 1, "id": null}]}'
]
FILE_NAMES = [
    f"2026-12-01_{slug}.json" for slug in ("data-engineer", "analyst", "bi", "a_b.json")
]
FILE_NAMES += [
    "2026-02-30_x.json",
    "2026-12-01_.json",
    "export 7.json",
    "été/../*",
    ".json",
]


def build(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "raw_postings": [
            _random_staged_row(rng, row_id) for row_id in rng.sample(range(5000), 600)
        ],
        "landed_files": _random_landed_files(rng),
        "load_queue": _add_duplicates(
            rng, [_random_queue_entry(rng, n) for n in range(150)]
        ),
        "ingest_runs": [_random_run(rng, n) for n in range(70)],
        "run_events": _add_duplicates(rng, [_random_event(rng, n) for n in range(160)]),
        "quality_checks": [_random_check(rng, n) for n in range(400)],
        "run_alerts": [_random_alert(rng, n) for n in range(120)],
        "skill_taxonomy": rng.sample(TAXONOMY, len(TAXONOMY)),
    }


def _add_duplicates(rng, rows: list[dict]) -> list[dict]:
    rows = rows + rng.sample(rows, 20)
    return rng.sample(rows, len(rows))


def _random_skewed_key(rng, prefix: str, n_keys: int) -> str:
    return f"{prefix}-{0 if rng.random() < 1 / 3 else rng.randrange(n_keys)}"


def _random_timestamp(rng):
    hours = rng.choice([-1, 0, 0.005, 24, 36, 60, 96.5, 2196, 2197, 5000, 8028, 9000])
    return hours_ago(hours) + timedelta(microseconds=rng.choice([0, 0, 0, 1, 5000]))


def _random_tags(rng):
    return rng.choice([None, [], *(rng.choices(TAGS, k=k) for k in (1, 2, 3, 4, 6))])


def _random_advert(rng) -> dict:
    return {
        "pull_batch_id": _random_skewed_key(rng, "run", 80),
        "source_id": _random_skewed_key(rng, "advert", 700),
        "title": rng.choice(TITLES),
        "company": rng.choice(COMPANIES),
        "location_raw": rng.choice([None, "Aldham", " aldham", "Éast"]),
        **dict(zip(("city", "state", "country"), rng.choice(LOCATIONS))),
        "description": rng.choice(LONG_TEXTS if rng.random() < 0.15 else DESCRIPTIONS),
    }


def _random_staged_row(rng, row_id: int) -> dict:
    salary_min, salary_max = (
        salary and Decimal(salary) for salary in rng.choices(SALARIES, k=2)
    )
    advert = _random_advert(rng)
    retired_tags = (
        ["retired"] if advert["source_id"] == "advert-0" and row_id % 50 == 0 else None
    )
    return {
        "id": row_id,
        **advert,
        "posted_date": rng.choice(
            [None, _random_timestamp(rng), _random_timestamp(rng)]
        ),
        "date_id": rng.choice(DAYS),
        "salary_min": salary_min,
        "salary_max": salary_max,
        "extracted_skills": retired_tags or _random_tags(rng),
        "loaded_at": _random_timestamp(rng),
    }


def _random_job_board_record(rng):
    if rng.random() < 0.03:
        return rng.choice([None, 0, "withdrawn", [], [{"id": 1}], {}, True])

    def sample_value(typical_values: list, edge_cases: list):
        return rng.choice(edge_cases if rng.random() < 0.15 else typical_values)

    area = rng.choices(
        ["Northland", " Fenshire", "Aldham", None, 7, []], k=rng.randrange(6)
    )
    companies = [{"display_name": name} for name in [*JOB_BOARD_TEXTS, 5]]
    fields = {
        "id": sample_value(
            [f"new-{n}" for n in range(200)] + ["hot"] * 100, JOB_BOARD_IDS
        ),
        "title": sample_value(JOB_BOARD_TEXTS, [None, " ", 5, 1.5, ["Engineer"]]),
        "company": sample_value(
            companies, [None, "Plain &amp; Co", [], {}, {"display_name": "\u00a0"}]
        ),
        "location": sample_value(
            [{"display_name": " Aldham ", "area": area}],
            ["Remote", None, 0, ["Aldham"], {"area": "Northland", "display_name": 1}],
        ),
        "created": sample_value(
            VALID_TIMESTAMPS, [*INVALID_TIMESTAMPS, None, 1796000000]
        ),
        "description": sample_value(
            JOB_BOARD_TEXTS, [None, 0, "dbt " + "long text " * 3000 + "docker"]
        ),
        "salary_min": sample_value(
            [40000, 1.005, -2.675, 1e-9], ["45000", None, True, 1e10, 1e300]
        ),
        "salary_max": sample_value(
            [50000.5, 9999999999.994], [9999999999.995, [1], 10**40]
        ),
        "Remote": sample_value([True, False], ["yes", None]),
    }
    return {name: value for name, value in fields.items() if rng.random() > 0.03}


def _random_landed_files(rng) -> list[dict]:
    bodies = MALFORMED_BODIES + EMPTY_RESULT_BODIES
    for _ in range(45):
        records = [_random_job_board_record(rng) for _ in range(rng.randrange(25))]
        envelope = {"count": rng.choice([3, "3", 2**63]), "results": records}
        document = rng.choice([records, envelope])
        indent, ensure_ascii = rng.choice([(None, True), (2, False)])
        bodies.append(json.dumps(document, indent=indent, ensure_ascii=ensure_ascii))
    return [
        {
            "file_id": file_id,
            "pull_batch_id": f"run-{rng.randrange(60, 95)}",
            "file_name": rng.choice(FILE_NAMES),
            "landed_at": REFERENCE_TIME
            + timedelta(minutes=rng.choice([0, 59, 60, 719, 720, 9000])),
            "body": body,
        }
        for file_id, body in zip(rng.sample(range(1000), len(bodies)), bodies)
    ]


def _random_queue_entry(rng, entry_id: int) -> dict:
    salaries = [
        None,
        1.005,
        -2.675,
        0.125,
        1e10,
        9999999999.994,
        float("nan"),
        float("inf"),
        0.0,
    ]
    return {
        "entry_id": entry_id,
        **_random_advert(rng),
        "posted_date": rng.choice(
            [None, *VALID_TIMESTAMPS, *VALID_TIMESTAMPS, *INVALID_TIMESTAMPS]
        ),
        "date_id": rng.choice(
            [None, "2026-03-04", "2026-3-4", "2026-03-04 10:00", *INVALID_TIMESTAMPS]
        ),
        "salary_min": rng.choice(salaries),
        "salary_max": rng.choice(salaries),
        "skills": _random_tags(rng),
        "queued_at": _random_timestamp(rng),
    }


def _random_run_outcome(rng) -> dict:
    passed, failed = rng.choice(
        [(17, 3), (14, 6), (0, 0), (799, 1), (None, 4), (2**31 - 1, 9)]
    )
    loaded = rng.choice([None, 0, 2, 4, 5, 6, 14, 17, 50])
    return {
        "query_term": rng.choice([None, "unknown", "data engineer", "a, b"]),
        "country_code": rng.choice([None, "nl"]),
        "page_number": rng.choice([None, 1]),
        "records_fetched": rng.choice([None, 20, 20, 20]),
        "records_passed": passed,
        "records_failed": failed,
        "records_duped": rng.choice([0, (passed or 0) - (loaded or 0)]),
        "records_loaded": loaded,
        "status": rng.choice(["SUCCESS"] * 5 + ["FAILED", "RUNNING", "failed"]),
        "error_message": rng.choice([None, "Timed out\nafter 30 s"]),
    }


def _random_run(rng, run_number: int) -> dict:
    return {
        "run_id": f"run-{run_number}",
        "started_at": _random_timestamp(rng),
        "completed_at": rng.choice([None, *(_random_timestamp(rng) for _ in range(5))]),
        **_random_run_outcome(rng),
    }


def _random_event(rng, event_id: int) -> dict:
    return {
        "event_id": event_id,
        "run_id": f"run-{rng.choice([100, rng.randrange(50, 110), rng.randrange(50, 110)])}",
        "event_type": rng.choice(["START", "START", "FINISH", "FINISH", "start"]),
        "event_at": _random_timestamp(rng),
        **_random_run_outcome(rng),
    }


def _random_logged_run_id(rng):
    return rng.choice(
        [
            None,
            "N/A",
            "elsewhere",
            *(_random_skewed_key(rng, "run", 12) for _ in range(6)),
        ]
    )


def _random_check(rng, check_id: int) -> dict:
    return {
        "check_id": check_id,
        "run_id": _random_logged_run_id(rng),
        "check_name": _random_skewed_key(rng, "check", 4),
        "check_category": "INTEGRITY",
        "table_name": "marts.fct_postings",
        "column_name": rng.choice([None, "title"]),
        "status": rng.choice(["PASS", "PASS", "WARN", "FAIL", "FAIL", "fail"]),
        "observed_value": rng.choice([None, 0.0, 12.5]),
        "threshold_value": rng.choice([None, 15.0]),
        "details": rng.choice([None, "", " two\nlines, 100% "]),
        "executed_at": _random_timestamp(rng),
    }


def _random_alert(rng, alert_id: int) -> dict:
    return {
        "alert_id": alert_id,
        "run_id": _random_logged_run_id(rng),
        "alert_type": "SUMMARY",
        "severity": "INFO",
        "channel": rng.choice(["CONSOLE", "SLACK"]),
        "message": "All is well.",
        "sent_at": _random_timestamp(rng),
    }
