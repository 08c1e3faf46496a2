"""Streaming queries that maintain current postings and weekly demand from staged rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hirelake.functions.dates import week_start
from hirelake.operators.narrowing import narrowed_to
from hirelake.operators.ranking import first_per_key
from hirelake.plans import postings
from hirelake.sources.scratch import cached
from hirelake.sources.warehouse import Warehouse
from hirelake.streaming import sinks

_ADDITIVE_COLUMNS = ("postings", "paid_postings", "pay_total")


def current_postings(
    warehouse: Warehouse, staged_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest version of each posting into ``live.current_postings``."""
    version = F.struct(
        F.col("id").alias("posting_sk"),
        F.col("pull_batch_id").alias("batch_id"),
        "title",
        "company",
        postings.salary_midpoint().alias("salary_midpoint"),
        "loaded_at",
    )
    latest_df = staged_df.groupBy("source_id").agg(
        F.max_by(version, F.struct("loaded_at", "id")).alias("latest"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.count("*").alias("versions"),
    )
    flattened_df = latest_df.select("*", "latest.*")
    return sinks.upsert_stream(
        flattened_df, warehouse, "live.current_postings", trigger_interval
    )


def weekly_demand(
    warehouse: Warehouse,
    staged_df: DataFrame,
    taxonomy: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Keep ``live.weekly_demand`` at the postings and mean pay per week and skill.

    A streaming aggregate can't take a row back, but a newer version must leave no trace of the
    older. ``live.counted_postings`` therefore remembers what each advert has contributed. It is
    only appended to, so a batch reads it without a join and shuffles just its own adverts.
    """
    weekly_table = warehouse.table("live.weekly_demand")
    counted_table = warehouse.table("live.counted_postings")
    counted_table.create_if_missing()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        versions_df = narrowed_to(counted_table.read(), batch_df, ["source_id"])
        stored_df = first_per_key(
            versions_df, ["source_id"], [F.desc("loaded_at"), F.desc("posting_sk")]
        )
        incoming_df = postings.current_postings(batch_df).select(stored_df.columns)
        with cached(postings.get_newer_versions(incoming_df, stored_df)) as updates_df:
            # Write the totals first. If the stream stops here, the label makes the retry idempotent.
            label = f"batch{batch_id}"
            if label not in weekly_table.labels():
                weekly_table.replace(
                    _update_weekly_totals(weekly_table.read(), updates_df, taxonomy),
                    label,
                )
            counted_table.append(updates_df)
        counted_table.bundle_changes()

    return sinks.start(
        staged_df, warehouse, "live.weekly_demand", process_batch, trigger_interval
    )


def _update_weekly_totals(
    weekly_df: DataFrame, updates_df: DataFrame, taxonomy: DataFrame
) -> DataFrame:
    def compute_deltas(versions_df: DataFrame, sign: int) -> DataFrame:
        return postings.explode_skill_mentions(
            versions_df.filter(postings.has_date())
        ).select(
            week_start("date_id"),
            "skill_name",
            F.lit(sign),
            sign * postings.has_salary().cast("int"),
            sign * F.col("salary_midpoint"),
        )

    totals_df = (
        weekly_df.select("week_start", "skill_name", *_ADDITIVE_COLUMNS)
        .union(compute_deltas(updates_df, 1))
        .union(compute_deltas(updates_df.select("replaced.*"), -1))
        .groupBy("week_start", "skill_name")
        .agg(*[F.sum(name).alias(name) for name in _ADDITIVE_COLUMNS])
        .filter(F.col("postings") > 0)
    )
    return postings.with_category(totals_df, taxonomy).withColumn(
        "avg_salary", postings.mean_salary()
    )
