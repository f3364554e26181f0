"""Schemas and readers for the input tables, each stored as ``<name>.parquet`` in a data directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelrank.runtime import run_concurrently

WATCH_LOG_SCHEMA = (
    "row_no bigint, datetime string, duration double, title string, genres string, release_date string, "
    "movie_id string, user_id string"
)
INTERACTIONS_SCHEMA = "ord bigint, user_idx bigint, item_idx bigint, user_id string, item_id string, datetime timestamp_ntz"
CATALOG_SCHEMA = (
    "id bigint, title string, release_date string, genres array<struct<name string>>, popularity double, "
    "vote_average double, runtime double, original_language string"
)
LAYERS_SCHEMA = "name string, shape array<int>, weight array<float>, bias array<float>, input_names array<string>"

# Tables with a fixed schema. The others have optional or data-dependent columns, so their schemas are inferred.
_FIXED_SCHEMAS = {
    "interactions": INTERACTIONS_SCHEMA,
    "movie_catalog": CATALOG_SCHEMA,
    "model_layers": LAYERS_SCHEMA,
    "upload_lines": "file_name string, line_no bigint, line string",
    "catalog_responses": "request_id bigint, fetched_at timestamp_ntz, catalog_id bigint, status int, body string",
}


def table_path(folder: str, name: str) -> str:
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    reader = (
        spark.read.schema(_FIXED_SCHEMAS[name])
        if name in _FIXED_SCHEMAS
        else spark.read
    )
    return reader.parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several tables concurrently, since file listing is slow for large tables."""
    return run_concurrently(
        spark, *(partial(read_table, spark, folder, name) for name in names)
    )


def read_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The file source requires a directory or a glob, so wrap the name in braces to make it a glob.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")
