"""Load the queued records and run events left pending by interrupted runs."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.dates import iso_instant, parse_lenient_date
from hirelake.operators.ids import assign_new_ids
from hirelake.operators.ranking import first_per_key
from hirelake.plans.processing import get_staged_keys
from hirelake.plans.run_log import build_run_upserts
from hirelake.sources.schemas import MONEY_TYPE
from hirelake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_ADVERT_BATCH_KEY = ["pull_batch_id", "source_id"]


class LoadResult(NamedTuple):
    rows: DataFrame
    inserted: int


def load_queue(warehouse: Warehouse, queue: DataFrame) -> LoadResult:
    """Stage the first queue entry per advert and batch, skipping keys that are already staged.

    Dates and salaries that can't be cast become null instead of failing the batch.
    """
    warehouse.create_missing()
    staging = warehouse.staging.read()
    entries = first_per_key(queue, _ADVERT_BATCH_KEY, ["entry_id"])
    staged_keys = get_staged_keys(staging, queue, _ADVERT_BATCH_KEY)
    new_entries = entries.join(staged_keys, _ADVERT_BATCH_KEY, "left_anti").withColumns(
        {
            "posted_date": iso_instant(F.col("posted_date")),
            "date_id": parse_lenient_date(F.col("date_id")),
            "salary_min": F.col("salary_min").try_cast(MONEY_TYPE),
            "salary_max": F.col("salary_max").try_cast(MONEY_TYPE),
            "extracted_skills": F.coalesce("skills", F.array()),
            "loaded_at": F.col("queued_at"),
            "file_id": F.lit(None),
            "position": F.lit(None),
        }
    )
    rows = warehouse.staging.append(
        assign_new_ids(new_entries, staging, "id", _ADVERT_BATCH_KEY)
    )
    warehouse.staging.bundle_changes()
    inserted_count = rows.count()
    log.info("%d queued records were staged", inserted_count)
    return LoadResult(rows.drop("file_id", "position"), inserted_count)


def apply_run_events(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Insert started runs, update finished runs, and return the full run log."""
    warehouse.create_missing()
    warehouse.runs.upsert(build_run_upserts(warehouse.runs.read(), events))
    warehouse.runs.bundle_changes()
    return warehouse.runs.read()
