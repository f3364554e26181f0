"""Ingestion and indexing of clicks and movie metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import clicks, indexing, summaries
from reelrank.operators.skew import lookup_join
from reelrank.plans.incremental import UploadedClicks
from reelrank.runtime import new_scratch_path
from reelrank.sources import click_files, responses
from reelrank.sources.feature_tables import (
    FeatureTables,
    read_feature_tables,
    write_feature_tables,
)
from reelrank.sources.tables import read_table


def clean_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Return typed watch log rows that have a user ID, a movie ID and a valid timestamp."""
    return clicks.clean_clicks(read_table(spark, folder, "watch_log"))


def validate_click_files(spark: SparkSession, folder: str) -> DataFrame:
    """Report missing required columns and valid record counts for each uploaded CSV file."""
    lines = read_table(spark, folder, "upload_lines")
    return click_files.validate_click_files(
        lines, click_files.parse_file_headers(lines)
    )


def ingest_click_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all uploads, parsing each file with its own header, and return the stored click table."""
    table = UploadedClicks(spark, new_scratch_path(spark, "uploaded-clicks"))
    table.merge(read_table(spark, folder, "upload_lines"), "uploads")
    return table.read()


def parse_catalog_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outcome of each metadata service request, with movie details for successful requests."""
    return responses.parse_responses(
        read_table(spark, folder, "catalog_responses")
    ).drop("fetched_at")


def id_maps(spark: SparkSession, folder: str) -> DataFrame:
    """Map every user ID and movie ID to a dense index."""
    return indexing.id_maps(clean_clicks(spark, folder))


def interaction_log(spark: SparkSession, folder: str) -> DataFrame:
    """Build the interaction table used by all models: every click with its user and movie indices."""
    clicks_df = clean_clicks(spark, folder)
    mappings = indexing.id_maps(clicks_df)
    return indexing.interaction_log(
        clicks_df, indexing.id_map(mappings, "user"), indexing.id_map(mappings, "item")
    )


def approx_log_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return click counts and approximate distinct counts of users, movies and pairs, per month and overall."""
    return summaries.approx_log_summary(clean_clicks(spark, folder))


def feature_tables_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip the feature tables through CSV and join selected movie and user features onto each interaction."""
    output_dir = new_scratch_path(spark, "csv-feature-tables")
    tables = (
        read_table(spark, folder, name)
        for name in ("interactions", "item_profiles", "user_profiles")
    )
    write_feature_tables(FeatureTables(*tables), output_dir, "csv")
    interactions, items, users = read_feature_tables(spark, output_dir, "csv")
    item_columns = ("title", "release_year", "original_language")
    user_columns = ("first_seen", "user_mean_hour")
    joined = lookup_join(
        interactions, items.select("item_idx", *item_columns), "item_idx", "left"
    )
    joined = lookup_join(
        joined, users.select("user_idx", *user_columns), "user_idx", "left"
    )
    return joined.select(*indexing.INTERACTION_COLUMNS, *item_columns, *user_columns)
