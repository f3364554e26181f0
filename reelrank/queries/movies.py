"""Movie features from the watch log and the catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import catalog, items, near_titles, summaries, title_search
from reelrank.operators.clicks import aggregate_click_pairs
from reelrank.plans.features import FeatureJob
from reelrank.queries.ingestion import clean_clicks
from reelrank.runtime import materialize, prepare, with_summary_metrics
from reelrank.sources.tables import read_table, read_tables

_TEXT_COLUMNS = ("item_id", "title", "genres_raw", "release_date_raw")


def _load_logged_metadata(spark: SparkSession, folder: str) -> DataFrame:
    return items.item_metadata(clean_clicks(spark, folder))


def item_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Return each movie's logged title, genres and release date, plus its year, decade and missing-metadata flag."""
    metadata = items.with_content(_load_logged_metadata(spark, folder))
    return metadata.select(
        *_TEXT_COLUMNS,
        "release_year",
        "decade_bucket",
        catalog.needs_metadata().alias("needs_metadata"),
    )


def item_popularity_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each movie's click count, unique viewers, rewatch statistics and time span in the log."""
    return items.popularity_stats(aggregate_click_pairs(clean_clicks(spark, folder)))


def item_watch_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each movie's exact median watch duration and duration bucket."""
    return items.median_watch_durations(clean_clicks(spark, folder))


def approx_item_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each movie's click count with sketch-based estimates of unique viewers and median watch duration."""
    return summaries.approx_item_stats(clean_clicks(spark, folder))


def match_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Match movies with incomplete metadata to catalog entries on title and year."""
    return catalog.match_catalog(
        _load_logged_metadata(spark, folder), read_table(spark, folder, "movie_catalog")
    )


def search_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most relevant catalog entry for each movie with incomplete metadata, allowing fuzzy title matches."""
    return title_search.search_catalog(
        _load_logged_metadata(spark, folder), read_table(spark, folder, "movie_catalog")
    )


def near_title_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return all catalog entries within an edit distance of two of a logged movie's title, best match first."""
    return near_titles.near_title_matches(
        _load_logged_metadata(spark, folder), read_table(spark, folder, "movie_catalog")
    )


def enrich_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return each movie's metadata, enriching incomplete records from the catalog."""
    enriched = catalog.enrich_items(
        _load_logged_metadata(spark, folder), read_table(spark, folder, "movie_catalog")
    )
    return enriched.select(
        *_TEXT_COLUMNS, *catalog.CATALOG_NUMBERS, "runtime_bucket", "original_language"
    )


def enrich_items_by_search(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich movie metadata from exact catalog matches, falling back to fuzzy matches, and record the source.

    Counts of movies that needed and received enrichment are stored in the metadata of the ``match_kind`` column.
    """
    movie_catalog = read_table(spark, folder, "movie_catalog")
    enriched = title_search.enrich_items_by_search(
        _load_logged_metadata(spark, folder), movie_catalog
    )
    detail_cols = (
        *_TEXT_COLUMNS[1:],
        *catalog.CATALOG_NUMBERS,
        "runtime_bucket",
        "original_language",
    )
    enriched = materialize(
        enriched.select("item_id", "match_kind", "catalog_id", *detail_cols)
    )
    return with_summary_metrics(
        enriched, "match_kind", title_search.enrichment_counts(enriched)
    )


def genre_multi_hot(spark: SparkSession, folder: str) -> DataFrame:
    """Return each movie's logged genres and their multi-hot encoding over the base and all other observed genres."""
    genres = materialize(
        items.with_content(_load_logged_metadata(spark, folder)).select(
            "item_id", "genres"
        )
    )
    return items.with_genre_flags(genres)


def item_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the full item feature table, with genres in a single array column."""
    job = FeatureJob(*read_tables(spark, folder, "watch_log", "movie_catalog"))
    prepare(spark, job, "content", "pairs")
    return job.items


def feature_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fraction of movies with a genre and with a release year, before and after enrichment."""

    def build_stage_struct(stage_name: str) -> Column:
        return F.struct(
            F.lit(stage_name).alias("stage"), "genres_raw", "release_date_raw"
        )

    logged = _load_logged_metadata(spark, folder).withColumn(
        "logged", build_stage_struct("logged")
    )
    enriched = catalog.enrich_items(logged, read_table(spark, folder, "movie_catalog"))
    unpivoted = items.with_content(
        enriched.select(F.inline(F.array("logged", build_stage_struct("enriched"))))
    )
    stages = spark.sql("VALUES ('logged'), ('enriched') AS stages(stage)")
    return stages.join(
        unpivoted.groupBy("stage").agg(*items.coverage_metrics()), "stage", "left"
    ).fillna({"n_items": 0})
