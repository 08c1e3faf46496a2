"""Row-by-row Python reference implementations of the queries that can't be expressed in SQL."""

import html
import json
import math
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from functools import cache
from itertools import combinations
from types import SimpleNamespace

from tests.support import read_rows, run_reference_query

_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_ISO_TIMESTAMP_PATTERN = (
    rf"\d{{4}}-\d\d-\d\d([T ]{_TIME_PATTERN}(:\d\d(\.\d+)?)?(Z|[+-]{_TIME_PATTERN})?)?"
)
_JSON_TYPES = {
    str: "string",
    bool: "boolean",
    dict: "object",
    list: "array",
    type(None): "null",
}


def clean_text(text) -> str:
    return " ".join(
        html.unescape(re.sub("<[^>]+>", " ", value_if_type(str, text) or "")).split()
    )


def value_if_type(expected_type, value):
    return value if type(value) is expected_type else None


def parse_timestamp(text) -> datetime | None:
    try:
        return (
            datetime.fromisoformat(text)
            if re.fullmatch(_ISO_TIMESTAMP_PATTERN, text or "", re.ASCII)
            else None
        )
    except ValueError:
        return None


def parse_money(number) -> Decimal | None:
    if (
        type(number) not in (int, float)
        or not math.isfinite(number)
        or abs(number) >= 1e11
    ):
        return None
    amount = Decimal(repr(number)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return amount if abs(amount) < 10**10 else None


def select_fields(source, *columns: str, **extra_fields) -> dict:
    values = source if isinstance(source, dict) else vars(source)
    return {**{column: values[column] for column in columns}, **extra_fields}


def _is_blank(value) -> bool:
    return value is None or (type(value) is str and not value.strip())


def _failure_reasons(fields: dict) -> list[str]:
    company = value_if_type(dict, fields.get("company"))
    created = value_if_type(str, fields.get("created"))
    checks = {
        "Missing or empty 'id' (source_id)": _is_blank(fields.get("id")),
        "Missing or empty 'title'": _is_blank(value_if_type(str, fields.get("title"))),
        "Missing 'company' object": company is None,
        "Missing or empty 'company.display_name'": (
            company is not None and _is_blank(company.get("display_name"))
        ),
        "Missing or empty 'created' timestamp": _is_blank(created),
        f"Invalid date format for 'created': '{created}'": (
            not _is_blank(created) and not parse_timestamp(created)
        ),
    }
    return [reason for reason, failed in checks.items() if failed]


def _parse_location(location) -> dict:
    fields = value_if_type(dict, location) or {}
    area = [
        value_if_type(str, level)
        for level in value_if_type(list, fields.get("area")) or []
    ]
    country, state = (area + [None, None])[:2]
    location_raw = (
        location
        if type(location) is str
        else value_if_type(str, fields.get("display_name"))
    )
    city = area[-1] if len(area) >= 3 else None
    return {
        "location_raw": location_raw,
        "city": city,
        "state": state,
        "country": country,
    }


@cache
def taxonomy(data_dir: str) -> list[dict]:
    return sorted(
        read_rows(data_dir, "skill_taxonomy"), key=lambda entry: entry["taxonomy_order"]
    )


def match_skills(data_dir: str, text: str, column: str = "skill") -> list[str]:
    return [
        e[column]
        for e in taxonomy(data_dir)
        if re.search(e["pattern"], text, re.IGNORECASE)
    ]


def _parse_record(data_dir: str, file: dict, position: int, value) -> SimpleNamespace:
    fields = value_if_type(dict, value) or {}
    company = fields.get("company")
    created = value_if_type(str, fields.get("created"))
    title = clean_text(fields.get("title"))
    description = clean_text(fields.get("description"))
    posted_at = parse_timestamp(created) and parse_timestamp(created).replace(
        microsecond=0, tzinfo=timezone.utc
    )
    return SimpleNamespace(
        **select_fields(file, "file_id", "pull_batch_id", "landed_at"),
        **_parse_location(fields.get("location")),
        position=position,
        value=value,
        members=fields,
        failure_reasons=_failure_reasons(fields),
        source_id=str(fields.get("id")).strip(),
        title=title,
        company=clean_text(
            company.get("display_name") if type(company) is dict else company
        ),
        description=description,
        created=created,
        posted_date=posted_at,
        date_id=posted_at and posted_at.date(),
        salary_min=parse_money(fields.get("salary_min")),
        salary_max=parse_money(fields.get("salary_max")),
        skills=match_skills(data_dir, f"{title} {description}"),
        skill_categories=match_skills(data_dir, f"{title} {description}", "category"),
    )


def _parse_file(data_dir: str, file: dict) -> SimpleNamespace:
    try:
        document = json.loads(file["body"])
    except ValueError:
        document = None
    match document:
        case list():
            shape, items, count = "list", document, None
        case {"results": list(items)}:
            shape = "envelope"
            count = value_if_type(int, document.get("count"))
        case dict() if "results" not in document:
            shape, items, count = "no_results", [], None
        case _:
            shape, items, count = "unreadable", [], None
    name_match = re.fullmatch(r"(.{10})_(.+)\.json", file["file_name"])
    pulled_at = name_match and parse_timestamp(name_match[1])
    parsed_records = [
        _parse_record(data_dir, file, position, item)
        for position, item in enumerate(items, start=1)
    ]
    return SimpleNamespace(
        **file,
        pull_date=pulled_at and pulled_at.date(),
        query_slug=pulled_at and name_match[2],
        shape=shape,
        record_count=len(items),
        reported_count=(
            count if count is not None and -(2**63) <= count < 2**63 else None
        ),
        records=parsed_records,
        passed=[record for record in parsed_records if not record.failure_reasons],
    )


@cache
def files(data_dir: str) -> list[SimpleNamespace]:
    landed_files = read_rows(data_dir, "landed_files")
    landed_files.sort(key=lambda file: (file["landed_at"], file["file_id"]))
    return [_parse_file(data_dir, file) for file in landed_files]


def records(data_dir: str) -> list[SimpleNamespace]:
    return [record for file in files(data_dir) for record in file.records]


def firsts(parsed_files, existing_ids=()) -> dict[str, SimpleNamespace]:
    first_by_id = {}
    for file in parsed_files:
        for record in file.passed:
            if record.source_id not in existing_ids:
                first_by_id.setdefault(record.source_id, record)
    return first_by_id


def staged_ids(data_dir: str) -> set[str]:
    return {row["source_id"] for row in read_rows(data_dir, "raw_postings")}


def failed_batches(data_dir: str) -> set[str]:
    return {
        file.pull_batch_id for file in files(data_dir) if file.shape == "unreadable"
    }


def expected_loaded_records(data_dir: str) -> list[SimpleNamespace]:
    failed_batch_ids = failed_batches(data_dir)
    loadable_files = [
        file for file in files(data_dir) if file.pull_batch_id not in failed_batch_ids
    ]
    return list(firsts(loadable_files, staged_ids(data_dir)).values())


def skill_set(stored_tags) -> set[str]:
    return {tag.strip(" ").lower() for tag in stored_tags or [] if tag} - {""}


def normalize_name(name, default=None):
    return default if name is None else name.strip(" ").lower()


def midpoint(low, high) -> Decimal | None:
    return (
        None
        if low is None or high is None
        else ((low + high) / 2).quantize(Decimal("0.001"))
    )


def postings(data_dir: str) -> list[SimpleNamespace]:
    staged_rows = sorted(
        read_rows(data_dir, "raw_postings"), key=lambda r: (r["loaded_at"], r["id"])
    )
    return [
        SimpleNamespace(
            **row,
            skills=skill_set(row["extracted_skills"]),
            midpoint=midpoint(row["salary_min"], row["salary_max"]),
        )
        for row in {row["source_id"]: row for row in staged_rows}.values()
    ]


def landing_file_inventory(data_dir):
    columns = (
        "file_id",
        "pull_date",
        "query_slug",
        "shape",
        "record_count",
        "reported_count",
    )
    return [select_fields(file, *columns) for file in files(data_dir)]


def validate_landed_files(data_dir):
    for file in files(data_dir):
        total = len(file.records)
        passed = len(file.passed)
        pass_rate = (Decimal(100 * passed) / (total or 1)).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )
        yield select_fields(
            file,
            "file_id",
            "pull_batch_id",
            batch_name=file.file_name.removesuffix(".json"),
            readable=file.shape != "unreadable",
            total_records=total,
            passed_records=passed,
            failed_records=total - passed,
            pass_rate_pct=float(pass_rate),
        )


def quarantine_records(data_dir):
    def as_text(value):
        return str(value) if type(value) in (str, int) else None

    for record in records(data_dir):
        if record.failure_reasons:
            yield select_fields(
                record,
                "file_id",
                "position",
                source_id=as_text(record.members.get("id")),
                title=as_text(record.members.get("title")),
                failure_reasons=record.failure_reasons,
            )


def failure_reason_counts(data_dir):
    rejected = [record for record in records(data_dir) if record.failure_reasons]
    batch_counts = Counter(record.pull_batch_id for record in rejected)
    reason_counts = Counter(
        (r.pull_batch_id, reason) for r in rejected for reason in r.failure_reasons
    )
    for (batch_id, reason), count in reason_counts.items():
        yield dict(
            pull_batch_id=batch_id,
            reason=reason,
            records=count,
            rejected_in_batch=batch_counts[batch_id],
        )


def clean_posting_text(data_dir):
    columns = "file_id", "position", "title", "company", "description"
    return [select_fields(record, *columns) for record in records(data_dir)]


def extract_posting_skills(data_dir):
    for record in records(data_dir):
        for skill_position, (skill, category) in enumerate(
            zip(record.skills, record.skill_categories), 1
        ):
            yield select_fields(
                record,
                "file_id",
                "position",
                skill=skill,
                category=category,
                skill_position=skill_position,
            )


def parse_posting_locations(data_dir):
    columns = "file_id", "position", "location_raw", "city", "state", "country"
    return [select_fields(record, *columns) for record in records(data_dir)]


def standardize_posted_dates(data_dir):
    for record in records(data_dir):
        text = (
            f"{record.posted_date:%Y-%m-%d %H:%M:%S}"
            if record.posted_date
            else record.created
        )
        yield select_fields(
            record,
            "file_id",
            "position",
            accepted=record.posted_date is not None,
            posted_date=text,
            date_id=text[:10] if text and len(text) >= 10 else None,
        )


def dedup_first_arrival(data_dir):
    first_by_id = firsts(files(data_dir))
    existing_ids = staged_ids(data_dir)
    for record in (record for file in files(data_dir) for record in file.passed):
        first = first_by_id[record.source_id]
        status = "new" if first is record else "repeat"
        yield select_fields(
            record,
            "file_id",
            "position",
            "source_id",
            verdict="staged" if record.source_id in existing_ids else status,
            first_file_id=first.file_id,
            first_position=first.position,
        )


def landed_field_types(data_dir):
    object_records = [
        record for record in records(data_dir) if type(record.value) is dict
    ]
    daily_counts = Counter(record.landed_at.date() for record in object_records)
    field_type_counts = Counter(
        (record.landed_at.date(), field, _JSON_TYPES.get(type(value), "number"))
        for record in object_records
        for field, value in record.members.items()
    )
    for (day, field, json_type), count in field_type_counts.items():
        share = count / daily_counts[day]
        yield dict(
            landed_day=day, field=field, json_type=json_type, records=count, share=share
        )


def search_term_overlap(data_dir):
    ids_by_slug = defaultdict(set)
    for file in files(data_dir):
        if file.query_slug and file.passed:
            ids_by_slug[file.query_slug] |= {record.source_id for record in file.passed}
    for (slug_a, ids_a), (slug_b, ids_b) in combinations(
        sorted(ids_by_slug.items()), 2
    ):
        yield dict(
            slug_a=slug_a,
            slug_b=slug_b,
            adverts_a=len(ids_a),
            adverts_b=len(ids_b),
            shared=len(ids_a & ids_b),
            jaccard=len(ids_a & ids_b) / len(ids_a | ids_b),
        )


def process_landed_records(data_dir):
    columns = """source_id file_id position title company location_raw city state country
        posted_date date_id salary_min salary_max description skills skill_categories""".split()
    return [
        select_fields(record, *columns) for record in firsts(files(data_dir)).values()
    ]


def ingest_landed_batches(data_dir):
    failed_batch_ids = failed_batches(data_dir)
    loaded_counts = Counter(
        record.pull_batch_id for record in expected_loaded_records(data_dir)
    )
    for batch_id in {file.pull_batch_id for file in files(data_dir)}:
        batch_files = [
            f
            for f in files(data_dir)
            if f.pull_batch_id == batch_id and batch_id not in failed_batch_ids
        ]
        fetched = sum(len(f.records) for f in batch_files)
        passed = sum(len(f.passed) for f in batch_files)
        yield dict(
            run_id=batch_id,
            status="FAILED" if batch_id in failed_batch_ids else "SUCCESS",
            records_fetched=fetched,
            records_passed=passed,
            records_failed=fetched - passed,
            records_duped=passed - loaded_counts[batch_id],
            records_loaded=loaded_counts[batch_id],
        )


def daily_refresh(data_dir):
    for record in expected_loaded_records(data_dir):
        yield dict(
            source_id=record.source_id,
            batch_id=record.pull_batch_id,
            title=record.title,
            company_name=normalize_name(record.company) or None,
            city=normalize_name(record.city, "unknown"),
            country=normalize_name(record.country, "unknown"),
            date_id=record.date_id,
            salary_midpoint=midpoint(record.salary_min, record.salary_max),
            skills=record.skills,
        )


def staging_load(data_dir):
    def parse_date(text):
        date_match = re.fullmatch(r"(\d{4})-(\d\d?)-(\d\d?)", text or "", re.ASCII)
        timestamp = date_match and parse_timestamp(
            "{}-{:0>2}-{:0>2}".format(*date_match.groups())
        )
        return timestamp and timestamp.date()

    seen_keys = {
        (row["pull_batch_id"], row["source_id"])
        for row in read_rows(data_dir, "raw_postings")
    }
    for entry in sorted(read_rows(data_dir, "load_queue"), key=lambda e: e["entry_id"]):
        if (key := (entry["pull_batch_id"], entry["source_id"])) not in seen_keys:
            seen_keys.add(key)
            posted_at = parse_timestamp(entry["posted_date"])
            yield select_fields(
                entry,
                *"pull_batch_id source_id title company location_raw city state country".split(),
                posted_date=posted_at
                and posted_at.replace(tzinfo=posted_at.tzinfo or timezone.utc),
                date_id=parse_date(entry["date_id"]),
                salary_min=parse_money(entry["salary_min"]),
                salary_max=parse_money(entry["salary_max"]),
                description=entry["description"],
                extracted_skills=entry["skills"] or [],
                loaded_at=entry["queued_at"],
            )


def retag_staged_postings(data_dir):
    for row in read_rows(data_dir, "raw_postings"):
        new_skills = match_skills(
            data_dir, f"{row['title']} {row['description'] or ''}"
        )
        old_skills = skill_set(row["extracted_skills"])
        if old_skills != set(new_skills):
            added = sorted(set(new_skills) - old_skills)
            removed = sorted(old_skills - set(new_skills))
            yield select_fields(
                row,
                "id",
                "source_id",
                new_skills=new_skills,
                added=added,
                removed=removed,
            )


def taxonomy_gap_terms(data_dir):
    recent_counts = Counter()
    earlier_counts = Counter()
    for posting in postings(data_dir):
        if posting.date_id:
            words = set(re.findall(r"[^\W_]+", (posting.description or "").lower()))
            (
                recent_counts if posting.date_id >= date(2026, 9, 1) else earlier_counts
            ).update(words | {None})
    baseline_growth = Fraction(recent_counts.pop(None, 0), earlier_counts[None] + 1)
    growth = {
        term: Fraction(count, earlier_counts[term] + 1) / baseline_growth
        for term, count in recent_counts.items()
        if count >= 5
        and len(term) >= 3
        and term[0].isalpha()
        and not match_skills(data_dir, term)
    }
    for rank, term in enumerate(
        sorted(growth, key=lambda t: (-growth[t], t))[:50], start=1
    ):
        yield dict(
            term=term,
            rank=rank,
            recent_postings=recent_counts[term],
            earlier_postings=earlier_counts[term],
            growth=float(growth[term]),
        )


def stream_ingest_landing(data_dir):
    columns = (
        """source_id pull_batch_id file_id position title company city state country
        posted_date salary_min salary_max""".split()
    )
    for record in firsts(files(data_dir), staged_ids(data_dir)).values():
        yield select_fields(
            record, *columns, extracted_skills=record.skills, loaded_at=record.landed_at
        )


def stream_quarantine_rate(data_dir):
    files_by_hour = defaultdict(list)
    for file in files(data_dir):
        files_by_hour[file.landed_at.replace(minute=0, second=0, microsecond=0)].append(
            file
        )
    for hour, landed_files in files_by_hour.items():
        total = sum(len(file.records) for file in landed_files)
        failed = total - sum(len(file.passed) for file in landed_files)
        failed_pct = Fraction(100 * failed, total or 1)
        yield dict(
            window_start=hour,
            files=len(landed_files),
            unreadable_files=sum(file.shape == "unreadable" for file in landed_files),
            records=total,
            failed_records=failed,
            failed_pct=float(failed_pct),
            status=(
                "PASS" if failed_pct <= 15 else "WARN" if failed_pct <= 30 else "FAIL"
            ),
        )


REFERENCE_IMPLEMENTATIONS = {
    implementation.__name__: implementation
    for implementation in (
        landing_file_inventory,
        validate_landed_files,
        quarantine_records,
        failure_reason_counts,
        clean_posting_text,
        extract_posting_skills,
        parse_posting_locations,
        standardize_posted_dates,
        dedup_first_arrival,
        landed_field_types,
        search_term_overlap,
        process_landed_records,
        ingest_landed_batches,
        daily_refresh,
        staging_load,
        retag_staged_postings,
        taxonomy_gap_terms,
        stream_ingest_landing,
        stream_quarantine_rate,
    )
}

# Columns with implementation-defined values; their properties are tested separately.
IGNORED_COLUMNS = {
    "quarantine_records": ["raw_record"],
    "ingest_landed_batches": ["error_message"],
    "staging_load": ["id"],
}


def expected_rows(name: str, data_dir: str) -> list[dict]:
    return (
        list(REFERENCE_IMPLEMENTATIONS[name](data_dir))
        if name in REFERENCE_IMPLEMENTATIONS
        else run_reference_query(name, data_dir)
    )
