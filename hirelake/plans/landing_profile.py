"""Profile the raw files in the landing zone before they are loaded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.dates import utc_date
from hirelake.functions.variants import is_object, json_type
from hirelake.operators.baskets import pair_matrix, tiled_pair_counts
from hirelake.plans import processing, validation
from hirelake.sources import landing
from hirelake.sources.scratch import checkpointed


def file_inventory(files: DataFrame) -> DataFrame:
    """Return each file's pull date, search term, JSON shape and record count."""
    return landing.parse_files(files).select(
        "file_id",
        landing.pull_date("file_name").alias("pull_date"),
        landing.query_slug("file_name").alias("query_slug"),
        "shape",
        F.zeroifnull(F.array_size("records")).cast("bigint").alias("record_count"),
        "reported_count",
    )


def field_types(files: DataFrame) -> DataFrame:
    """Return the count and share of records per landing day, field and JSON type."""
    field_map = F.try_variant_get("record", "$", "map<string,variant>")
    fields = (
        landing.explode_records(files)
        .filter(is_object(F.col("record"), "$"))
        .select(
            "landed_at", F.posexplode_outer(field_map).alias("nth", "field", "value")
        )
    )
    counts = fields.groupBy(
        utc_date("landed_at").alias("landed_day"),
        "field",
        json_type(F.col("value")).alias("json_type"),
    ).agg(
        F.count("*").alias("records"),
        F.count_if(F.zeroifnull("nth") == 0).alias("listed_first"),
    )
    daily_object_count = F.sum("listed_first").over(Window.partitionBy("landed_day"))
    return (
        counts.withColumn("share", F.col("records") / daily_object_count)
        .filter(F.col("field").isNotNull())
        .drop("listed_first")
    )


def search_term_overlap(files: DataFrame) -> DataFrame:
    """Return valid advert counts, overlap and Jaccard similarity for each pair of search terms."""
    files_with_slug = files.withColumn("slug", landing.query_slug("file_name")).dropna(
        subset="slug"
    )
    slugs_by_advert = (
        validation.validate_records(files_with_slug)
        .filter(validation.is_valid())
        .groupBy(processing.source_id(F.col("record")))
        .agg(F.collect_set("slug").alias("slugs"))
    )
    union_count = F.col("first_count") + F.col("second_count") - F.col("together")
    return pair_matrix(
        checkpointed(tiled_pair_counts(slugs_by_advert, "slugs"))
    ).select(
        F.col("first").alias("slug_a"),
        F.col("second").alias("slug_b"),
        F.col("first_count").alias("adverts_a"),
        F.col("second_count").alias("adverts_b"),
        F.col("together").alias("shared"),
        (F.col("together") / union_count).alias("jaccard"),
    )
