"""Sessions and user features from the watch log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import items, sessions, users
from reelrank.plans import features
from reelrank.queries.ingestion import clean_clicks
from reelrank.runtime import materialize, new_scratch_path
from reelrank.sources.tables import read_tables


def _get_item_metadata(clicks: DataFrame) -> DataFrame:
    item_metadata = items.with_content(items.item_metadata(clicks))
    return materialize(
        item_metadata.select("item_id", "genres", "release_year", "decade_bucket")
    )


def create_feature_job(spark: SparkSession, folder: str) -> features.FeatureJob:
    return features.FeatureJob(
        *read_tables(spark, folder, "watch_log", "movie_catalog")
    )


def sessionize(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each click a per-user session ID, starting a new session after more than 30 minutes of inactivity."""
    return sessions.sessionize(
        clean_clicks(spark, folder).select("row_no", "user_id", "datetime")
    )


def user_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute click volume, tenure, time-of-day and weekend activity features for each user."""
    return users.user_activity(clean_clicks(spark, folder)).select(
        "user_id",
        "user_n_clicks",
        "user_n_unique_items",
        "user_repeat_ratio",
        "first_seen",
        "last_seen",
        "user_tenure_days",
        "user_mean_hour",
        "user_weekend_ratio",
        "user_preferred_hour",
        "user_preferred_hour_bucket",
    )


def user_session_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each user's session count, mean clicks per session and mean hours between clicks."""
    session_stats = users.viewing_rhythm(clean_clicks(spark, folder))
    return session_stats.select(
        "user_id",
        "user_n_sessions",
        "user_avg_session_len",
        "user_avg_session_gap_hours",
    )


def user_genre_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each user's click count and share of their total clicks per genre, using watch log metadata."""
    clicks = clean_clicks(spark, folder)
    return users.genre_affinity(clicks, _get_item_metadata(clicks))


def user_era_preference(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean release year and decade bucket over each user's clicks, using watch log metadata."""
    clicks = clean_clicks(spark, folder)
    return users.era_preference(clicks, _get_item_metadata(clicks))


def engagement_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's click count and activity quartile."""
    return users.with_engagement_tier(
        materialize(users.click_counts(clean_clicks(spark, folder)))
    )


def user_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the full user feature table from enriched item metadata, with genre preferences as two parallel arrays."""
    return create_feature_job(spark, folder).users


def train_only_user_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute user features from the training split only, so held-out items cannot leak into evaluation."""
    return features.train_only_behaviour(
        *read_tables(spark, folder, "interactions", "item_profiles")
    ).select(
        "user_idx",
        "user_n_clicks",
        "user_n_unique_items",
        "user_n_sessions",
        "user_mean_hour",
        "user_weekend_ratio",
        "user_avg_release_year",
        "genre_shares",
    )


def build_feature_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write the interaction, item and user tables, and return a one-row summary."""
    return create_feature_job(spark, folder).store(
        new_scratch_path(spark, "feature-tables")
    )
