"""Test the demand cube when it is computed across many partitions."""

import re

from pyspark.sql import functions as F

from hirelake.plans import segments
from hirelake.plans.postings import current_postings
from hirelake.queries.inputs import read_categories, read_postings
from tests.support import (
    assert_same_rows,
    create_table_df,
    get_query_plan,
    run_reference_query,
    make_staged_row,
    write_tables,
)


def test_partition_count_scales_with_skill_mentions(spark, taxonomy):
    num_partitions = spark.sparkContext.defaultParallelism + 9
    posting = make_staged_row(1, extracted_skills=[f"tool{n}" for n in range(250)])
    ids_df = spark.range(1000 * num_partitions).select(
        F.col("id").cast("string").alias("source_id")
    )
    staged_df = ids_df.crossJoin(
        create_table_df(spark, "raw_postings", [posting]).drop("source_id")
    )
    plan = get_query_plan(segments.demand_slices(current_postings(staged_df), taxonomy))
    # The shuffles by posting and by company each use one partition per 250,000 mentions.
    assert re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan) == [str(num_partitions)] * 2


def test_company_spanning_partitions_is_counted_once_per_slice(
    spark, tmp_path, like_a_cluster
):
    staged_rows = [
        make_staged_row(
            n,
            company=[
                "Agency",
                " AGENCY",
                "agency",
                None,
                "Unknown",
                "",
                f"Firm {n % 5}",
            ][n % 7],
            country=["Northland", "Southland", None][n % 3],
            extracted_skills=["python", "sql", "cobol", "aws"][: n % 5],
            **({"date_id": None, "salary_min": None} if n % 4 == 0 else {}),
        )
        for n in range(200)
    ]
    data_dir = write_tables(tmp_path, raw_postings=staged_rows)
    postings = read_postings(spark, data_dir)
    categories = read_categories(spark, data_dir)
    slices = segments.demand_slices(postings, categories, mentions_per_task=20)
    assert_same_rows(slices, run_reference_query("demand_slices", data_dir))
