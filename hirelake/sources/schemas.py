"""Explicit schemas for all tables, so that no job depends on schema inference."""

from typing import NamedTuple

MONEY_TYPE = "decimal(12,2)"

RECORD_COUNTS = (
    "records_fetched",
    "records_passed",
    "records_failed",
    "records_duped",
    "records_loaded",
)

_SEARCH_FIELDS = "query_term string, country_code string, page_number int"
_OUTCOME_FIELDS = ", ".join(f"{name} int" for name in RECORD_COUNTS) + (
    ", status string, error_message string"
)
_ADVERT_FIELDS = """pull_batch_id string, source_id string, title string, company string,
    location_raw string, city string, state string, country string"""

SOURCE_SCHEMAS = {
    "landed_files": """file_id bigint, pull_batch_id string, file_name string,
        landed_at timestamp, body string""",
    "skill_taxonomy": "skill string, taxonomy_order int, category string, pattern string",
    "load_queue": f"""entry_id bigint, {_ADVERT_FIELDS}, posted_date string, date_id string,
        salary_min double, salary_max double, description string, skills array<string>,
        queued_at timestamp""",
    "raw_postings": f"""id bigint, {_ADVERT_FIELDS}, posted_date timestamp, date_id date,
        salary_min {MONEY_TYPE}, salary_max {MONEY_TYPE}, description string,
        extracted_skills array<string>, loaded_at timestamp""",
    "ingest_runs": f"""run_id string, started_at timestamp, completed_at timestamp,
        {_SEARCH_FIELDS}, {_OUTCOME_FIELDS}""",
    "run_events": f"""event_id bigint, run_id string, event_type string, event_at timestamp,
        {_SEARCH_FIELDS}, {_OUTCOME_FIELDS}""",
    "quality_checks": """check_id bigint, run_id string, check_name string,
        check_category string, table_name string, column_name string, status string,
        observed_value double, threshold_value double, details string, executed_at timestamp""",
    "run_alerts": """alert_id bigint, run_id string, alert_type string, severity string,
        channel string, message string, sent_at timestamp""",
}


class StoredTable(NamedTuple):
    schema: str
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()


STORED_TABLES = {
    # file_id and position identify the source record for rows that came from the landing zone.
    "staging.raw_postings": StoredTable(
        f"{SOURCE_SCHEMAS['raw_postings']}, file_id bigint, position int", key=("id",)
    ),
    "staging.raw_postings_by_quarter": StoredTable(
        f"{SOURCE_SCHEMAS['raw_postings']}, year_quarter string",
        partition_by=("year_quarter",),
    ),
    "staging.ingest_runs": StoredTable(SOURCE_SCHEMAS["ingest_runs"], key=("run_id",)),
    "staging.ingested_files": StoredTable(
        """file_id bigint, pull_batch_id string, file_name string, landed_at timestamp,
        readable boolean, total_records bigint, passed_records bigint"""
    ),
    # May contain duplicates if the parsing job was interrupted and rerun.
    "staging.landed_records": StoredTable(
        f"""file_id bigint, position int, file_name string, landed_at timestamp, shape string,
        {_ADVERT_FIELDS}, created string, salary_min {MONEY_TYPE}, salary_max {MONEY_TYPE}, description string,
        failure_reasons array<string>, rejection struct<source_id:string, title:string,
        failure_reasons:array<string>, raw_record:string>"""
    ),
    "staging.quarantine": StoredTable(
        """pull_batch_id string, file_id bigint, position int, source_id string, title string,
        failure_reasons array<string>, raw_record string, quarantined_at timestamp"""
    ),
    "staging.processed_postings": StoredTable(
        f"""source_id string, file_id bigint, position int, title string, company string,
        location_raw string, city string, state string, country string, posted_date timestamp,
        date_id date, salary_min {MONEY_TYPE}, salary_max {MONEY_TYPE}, description string,
        skills array<string>, skill_categories array<string>, arrivals bigint"""
    ),
    "monitoring.quality_checks": StoredTable(SOURCE_SCHEMAS["quality_checks"]),
    "monitoring.run_alerts": StoredTable(SOURCE_SCHEMAS["run_alerts"]),
    "monitoring.column_statistics": StoredTable(
        """table_name string, column_name string, row_count bigint, null_count bigint,
        distinct_values bigint, avg_bytes double""",
        key=("table_name",),
    ),
    "marts.dim_date": StoredTable(
        """date_id date, year int, month_num int, month_name string, quarter int, iso_week int,
        day_of_week int, day_name string, year_quarter string, year_month string,
        is_weekend boolean"""
    ),
    "marts.dim_company": StoredTable(
        "company_sk string, company_name string, company_display_name string"
    ),
    "marts.dim_location": StoredTable(
        """location_sk string, city string, state string, country string, city_display string,
        state_display string, country_display string, location_raw string"""
    ),
    "marts.dim_skill": StoredTable(
        "skill_sk string, skill_name string, skill_display_name string, skill_category string"
    ),
    "marts.fct_postings": StoredTable(
        f"""posting_sk bigint, source_id string, batch_id string, title string, company_sk string,
        location_sk string, date_id date, posted_at timestamp, salary_min {MONEY_TYPE},
        salary_max {MONEY_TYPE}, salary_midpoint decimal(13,3), skill_count int, description string,
        loaded_at timestamp""",
        key=("source_id",),
    ),
    "marts.fct_posting_skills": StoredTable(
        """posting_sk bigint, skill_sk string, company_sk string, location_sk string,
        date_id date, skill_name string, skill_position int""",
        key=("posting_sk",),
    ),
    "live.quarantine_rate": StoredTable(
        """window_start timestamp, files bigint, unreadable_files bigint, records bigint,
        failed_records bigint, failed_pct double, status string""",
        key=("window_start",),
    ),
    "live.current_postings": StoredTable(
        """source_id string, posting_sk bigint, batch_id string, title string, company string,
        salary_midpoint decimal(13,3), loaded_at timestamp, first_loaded_at timestamp,
        versions bigint""",
        key=("source_id",),
    ),
    "live.counted_postings": StoredTable(
        """source_id string, posting_sk bigint, loaded_at timestamp, date_id date,
        skills array<string>, salary_midpoint decimal(13,3)""",
        key=("source_id",),
    ),
    "live.weekly_demand": StoredTable(
        """week_start date, skill_name string, skill_category string, postings bigint,
        avg_salary double, paid_postings bigint, pay_total decimal(28,3)"""
    ),
    "live.run_tracking": StoredTable(
        """run_id string, starts bigint, finishes bigint, started_at timestamp,
        completed_at timestamp, duration_seconds double, records_loaded int, outcome string""",
        key=("run_id",),
    ),
    "live.check_board": StoredTable(
        """check_name string, check_day date, total bigint, passed bigint, warned bigint,
        failed bigint, pass_pct double, latest_status string, latest_value double""",
        key=("check_name", "check_day"),
    ),
}
