"""Surrogate key generation without a database sequence."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_ID_BUCKETS = 1 << 16


def assign_new_ids(
    df: DataFrame, existing_df: DataFrame, id_column: str, natural_key: Sequence[str]
) -> DataFrame:
    """Assign each row an id above the maximum in ``existing_df``. ``natural_key`` must be unique.

    Rows are hashed into buckets that are numbered independently with interleaved ids. Ids depend
    only on the data, so task retries and job restarts produce the same ones.
    """
    max_id = existing_df.agg(F.zeroifnull(F.max(id_column))).scalar()
    bucket = F.pmod(F.xxhash64(*natural_key), F.lit(_ID_BUCKETS))
    index_in_bucket = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(*natural_key))
        .cast("bigint")
        - 1
    )
    numbered_df = df.withColumn(id_column, index_in_bucket * _ID_BUCKETS + bucket + 1)
    return numbered_df.withColumn(id_column, F.col(id_column) + max_id)
