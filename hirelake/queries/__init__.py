"""Jobs and reports, each exposed as a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` holds the source tables as ``<name>.parquet`` and is never modified. Queries that
write take a ``warehouse_dir``, whose staging and log tables are seeded from the source tables. If
it is omitted, they do a dry run in a new directory under ``spark.checkpoint.dir``.

Report, analysis and monitoring queries are read-only. Given a ``warehouse_dir``, they read from
that warehouse and ignore ``data_dir``.
"""

from datetime import datetime, timezone

# Fixed default timestamps keep query results reproducible.
AS_OF = datetime(2026, 12, 1, 12, tzinfo=timezone.utc)
CUTOFF = datetime(2026, 9, 1, tzinfo=timezone.utc)
