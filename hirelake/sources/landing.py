"""Read and parse job board API responses from the landing zone, one JSON document per file."""

import uuid

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from hirelake.functions import variants
from hirelake.functions.dates import parse_iso_date
from hirelake.functions.literals import literal_dataframe
from hirelake.sources import folders
from hirelake.sources.tables import file_stream

UNREADABLE = "unreadable"

_FILE_NAME_PATTERN = r"(?s)\A(\d{4}-\d\d-\d\d)_(.+)\.json\z"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Spark ignores content after the first JSON value, so each document is wrapped in an array ending
# with this random sentinel. If it parses as the second element, the file held exactly one value.
_END_SENTINEL = f"end_{uuid.uuid4().hex}"

_JSON_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
    **dict.fromkeys(("maxStringLen", "maxNumLen"), str(2**31 - 1)),
}


def read_folder(
    spark: SparkSession, path: str, batch_id: str | None = None
) -> DataFrame:
    """Read a JSON file, or all JSON files under a directory, using the landed_files schema.

    Without ``batch_id``, each file is its own batch. Raises FileNotFoundError for a missing path.
    """
    binary_files = _load_json_files(spark, spark.read, path)
    return _as_landed_files(
        _decode_contents(binary_files).union(_find_empty_files(binary_files)), batch_id
    )


def stream_folder(
    spark: SparkSession, path: str, files_per_batch: int = 100_000
) -> DataFrame:
    """Stream files as they arrive, with the schema of `read_folder` and one batch ID per file.

    Files must land atomically, e.g. by rename. Zero-byte files are skipped; see `read_empty_files`.
    """
    reader = file_stream(spark, _BINARY_FILE_SCHEMA, files_per_batch)
    return _as_landed_files(_decode_contents(_load_json_files(spark, reader, path)))


def read_empty_files(spark: SparkSession, path: str) -> DataFrame:
    """Return only the zero-byte files, with the same schema as `read_folder`."""
    return _as_landed_files(
        _find_empty_files(_load_json_files(spark, spark.read, path))
    )


def _load_json_files(
    spark: SparkSession, reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    uri = folders.resolve_uri(spark, str(path))
    if uri is None:
        raise FileNotFoundError(f"no landed files at {path}")
    reader = reader.format("binaryFile").options(
        pathGlobFilter="*.json", recursiveFileLookup=True
    )
    return reader.load(folders.escape_glob(uri))


def _decode_contents(binary_files: DataFrame) -> DataFrame:
    mtime_millis = F.unix_millis("modificationTime").alias("millis")
    return binary_files.select("path", mtime_millis, F.col("content").cast("string"))


def _as_landed_files(
    decoded_files: DataFrame, batch_id: str | None = None
) -> DataFrame:
    file_key = F.concat_ws("@", "path", "millis")
    return decoded_files.select(
        F.xxhash64(file_key).alias("file_id"),
        (F.lit(batch_id) if batch_id else F.md5(file_key)).alias("pull_batch_id"),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.timestamp_millis("millis").alias("landed_at"),
        F.col("content").alias("body"),
    )


def _find_empty_files(binary_files: DataFrame) -> DataFrame:
    """Find zero-byte files, which Spark lists as inputs but returns no rows for."""
    spark = binary_files.sparkSession
    input_uris, empty_files = binary_files.inputFiles(), []
    if len(input_uris) > binary_files.count():
        listed_uris = spark.createDataFrame(input_uris, "string")
        skipped_uris = listed_uris.subtract(binary_files.select(F.input_file_name()))
        empty_files = [
            folders.get_path_and_mtime(spark, row.value)
            for row in skipped_uris.collect()
        ]
    rows = [
        {"path": path, "millis": mtime_millis, "content": ""}
        for path, mtime_millis in empty_files
    ]
    return literal_dataframe(spark, rows, "path:string, millis:bigint, content:string")


def pull_date(file_name: Column | str) -> Column:
    """Extract the date from a YYYY-MM-DD_search-term.json file name, or null if it is invalid."""
    return parse_iso_date(F.regexp_extract(file_name, _FILE_NAME_PATTERN, 1))


def query_slug(file_name: Column | str) -> Column:
    """Extract the search term from a file name, or null if it has no valid `pull_date`."""
    return F.when(
        pull_date(file_name).isNotNull(),
        F.regexp_extract(file_name, _FILE_NAME_PATTERN, 2),
    )


def parse_files(files: DataFrame) -> DataFrame:
    """Parse each file, adding its ``shape``, ``records`` and the job board's ``reported_count``.

    The shape is 'envelope' (an object with a results array), 'list' (a top-level array),
    'no_results' (an object without results) or 'unreadable'. Unreadable files yield no records.
    Files exceeding the VARIANT size or parser string length limit are parsed record by record.
    """
    document = F.col("_document")
    results = F.col("_results")
    items = F.col("_items")
    envelope = F.col("_envelope")
    is_fully_parsed = variants.get_as_text(document, "$[1]").eqNullSafe(_END_SENTINEL)
    lacks_results = F.try_variant_get(document, "$[0].results", "variant").isNull()
    no_results = is_fully_parsed & variants.is_object(document, "$[0]") & lacks_results
    shape = (
        F.when(results.isNotNull(), "envelope")
        .when(items.isNotNull(), "list")
        .when(no_results | envelope.isNotNull(), "no_results")
        .otherwise(UNREADABLE)
    )
    reported_count = F.coalesce(
        variants.get_integer(document, "$[0].count"),
        variants.get_integer(envelope["count"], "$"),
    )
    body = F.when(F.is_valid_utf8("body"), F.col("body"))
    unparsed_body = F.when(document.isNull(), body)
    envelope_type = (
        f"struct<results:array<variant>,count:variant,{_END_SENTINEL}:boolean>"
    )
    large_envelope = _parse_json_document(
        unparsed_body, envelope_type, f'{{"{_END_SENTINEL}":true}}'
    )
    large_list = _parse_json_document(
        unparsed_body, "array<variant>", f'["{_END_SENTINEL}"]'
    )

    def extract_array(path: str, fallback: Column) -> Column:
        return F.when(is_fully_parsed, variants.get_array(document, path)).otherwise(
            fallback
        )

    return (
        files.withColumn(
            "_document",
            F.try_parse_json(_wrap_with_sentinel(body, f'"{_END_SENTINEL}"')),
        )
        .withColumn("_envelope", large_envelope)
        .withColumns(
            {
                "_results": extract_array("$[0].results", envelope["results"]),
                "_items": extract_array("$[0]", large_list),
            }
        )
        .select(
            *files.columns,
            shape.alias("shape"),
            F.coalesce(results, items).alias("records"),
            F.when(results.isNotNull(), reported_count).alias("reported_count"),
        )
    )


def _wrap_with_sentinel(body: Column, sentinel: str) -> Column:
    return F.concat(F.lit("["), body, F.lit(f",{sentinel}]"))


def _parse_json_document(body: Column, data_type: str, sentinel: str) -> Column:
    """Parse ``body`` as ``data_type``, one VARIANT per record; null if malformed or incomplete."""
    wrapped = F.concat(
        F.lit('{"listed":'), _wrap_with_sentinel(body, sentinel), F.lit("}")
    )
    schema = f"listed array<{data_type}>, malformed string"

    def unwrap_if_valid(parsed: Column) -> Column:
        is_valid = parsed["malformed"].isNull() & (
            F.to_json(F.get(parsed["listed"], 1)) == sentinel
        )
        return F.when(is_valid, F.get(parsed["listed"], 0))

    return F.transform(
        F.array(F.from_json(wrapped, schema, _JSON_PARSER_OPTIONS)), unwrap_if_valid
    )[0]


def explode_records(files: DataFrame, keep_empty_files: bool = False) -> DataFrame:
    """Return one row per ``record``, with its 1-based ``position`` and its file's columns.

    With ``keep_empty_files``, a file without records yields one row with a null position. The
    ``body`` is kept for unreadable files only.
    """
    parsed = parse_files(files).withColumn(
        "body", F.when(F.col("shape") == UNREADABLE, F.col("body"))
    )
    # With plain posexplode, Spark infers an empty-array filter that parses each file again.
    records = parsed.select(
        *files.columns,
        "shape",
        F.posexplode_outer("records").alias("position", "record"),
    ).withColumn("position", F.col("position") + 1)
    return (
        records if keep_empty_files else records.filter(F.col("position").isNotNull())
    )
