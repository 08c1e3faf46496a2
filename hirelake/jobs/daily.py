"""End-to-end daily job: ingest, rebuild, test and audit."""

import hashlib
import logging
from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.dates import micros_to_datetime
from hirelake.jobs import model
from hirelake.jobs.audit import Audit, audit
from hirelake.jobs.ingest import Pull, ingest
from hirelake.settings import Thresholds
from hirelake.sources.taxonomy import load_skills
from hirelake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class RefreshResult(NamedTuple):
    runs: DataFrame
    tests: model.SchemaTestResults
    audit: Audit | None

    @property
    def exit_code(self) -> int:
        """Return 1 if a schema test or the audit failed, otherwise 0."""
        return self.audit.exit_code if self.audit else 1


def refresh(
    warehouse: Warehouse,
    files: DataFrame,
    taxonomy: DataFrame,
    pull: Pull = Pull(),
    merge_since: datetime | None = None,
    fail_on_warning: bool = False,
    thresholds: Thresholds = Thresholds(),
    channels: Sequence[str] = (),
) -> RefreshResult:
    """Ingest the backlog, rebuild and test the star schema, and audit the latest batch.

    The audit runs as of the latest file's ``landed_at`` and is skipped if a schema test fails. A
    rerun on the same input writes only what the previous attempt left unfinished. If
    ``merge_since`` is set, existing marts are updated incrementally with
    `model.update_star_schema` instead of being rebuilt.
    """
    runs = ingest(warehouse, files, taxonomy, pull=pull)

    if merge_since and model.is_built(warehouse):
        model.update_star_schema(warehouse, taxonomy, merge_since)
    else:
        inputs = (warehouse.staging.version(), load_skills(taxonomy))
        label = hashlib.sha256(repr(inputs).encode()).hexdigest()[:16]
        model.build_star_schema(warehouse, taxonomy, label)

    test_results = model.run_schema_tests(warehouse)
    if test_results.failed:
        log.error("%d schema tests failed, so there is no audit", test_results.failed)
        return RefreshResult(runs, test_results, None)

    sorted_files = files.orderBy(F.desc("landed_at"), F.desc("file_id"))
    latest_file = sorted_files.select(
        "pull_batch_id", F.unix_micros("landed_at").alias("micros")
    ).first()
    run_id, as_of = (
        (latest_file.pull_batch_id, micros_to_datetime(latest_file.micros))
        if latest_file
        else (None, None)
    )
    audit_result = audit(
        warehouse, run_id, as_of, fail_on_warning, thresholds, channels
    )
    return RefreshResult(runs, test_results, audit_result)
