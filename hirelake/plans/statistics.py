"""Column-level table profiling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SKETCH_BITS = 14


def column_statistics(df: DataFrame) -> DataFrame:
    """Compute each column's row, null and distinct counts and mean string bytes in one pass.

    Distinct counts come from a HyperLogLog sketch with about 1% relative error, so each task
    shuffles only a few kilobytes per column.
    """

    def profile_column(name: str, data_type: str) -> Column:
        value = F.col(name)
        # Serialize arrays to JSON first, because hashing an array ignores its null elements.
        value_hash = F.xxhash64(
            F.to_json(value) if data_type.startswith("array") else value
        )
        sketch = F.hll_sketch_agg(F.when(value.isNotNull(), value_hash), _SKETCH_BITS)
        avg_bytes = (
            F.avg(F.octet_length(value)) if data_type == "string" else F.lit(None)
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(value.isNull()).alias("null_count"),
            F.hll_sketch_estimate(sketch).alias("distinct_values"),
            avg_bytes.cast("double").alias("avg_bytes"),
        )

    profiles = F.array(*[profile_column(*column) for column in df.dtypes])
    return df.agg(profiles.alias("columns")).select(F.inline("columns"))
