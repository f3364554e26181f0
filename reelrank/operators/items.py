"""Movie features: metadata, genres, release decade, watch time and popularity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.arrays import (
    evaluate_once,
    double_array_from_sql,
    string_array_literal,
)
from reelrank.functions.buckets import click_duration_bucket, decade_bucket
from reelrank.functions.clock import DAY, periods_between
from reelrank.functions.text import normalize_text, parse_genres, quoted, release_year
from reelrank.operators.catalog import enrich_items
from reelrank.operators.indexing import with_row_index
from reelrank.operators.skew import lookup_join, running_totals
from reelrank.operators.title_search import enrich_items_by_search
from reelrank.runtime import run_concurrently, materialize

# The genres that always get a column, whether or not a movie has them.
BASE_GENRES = tuple("""
    action adventure animation biography comedy crime documentary drama family fantasy film_noir history horror
    music musical mystery news reality_tv romance sci_fi short sport talk_show thriller war western
    """.split())
GENRE_PREFIX = "genre_"

# The columns of the item feature table that precede the genre columns.
ITEM_COLUMNS = tuple("""
    item_idx item_id title genres_raw release_date_raw release_year decade_bucket tmdb_runtime_min runtime_bucket
    click_duration_bucket median_click_duration_sec click_count n_unique_users log_popularity item_repeat_ratio
    item_age_days tmdb_popularity tmdb_vote_avg original_language
    """.split())


def item_metadata(clicks: DataFrame) -> DataFrame:
    """Extract ``title``, ``genres_raw`` and ``release_date_raw`` from each movie's first row in the log."""
    text_cols = ("title", "genres", "release_date")
    # Aggregating strings requires a sort, so first deduplicate each movie's rows with a hash aggregate.
    variants = clicks.groupBy("item_id", *text_cols).agg(
        F.min("row_no").alias("row_no")
    )
    first_rows = variants.groupBy("item_id").agg(
        F.min_by(F.struct(*text_cols), "row_no").alias("row")
    )
    return first_rows.select(
        "item_id",
        normalize_text("row.title").alias("title"),
        normalize_text("row.genres").alias("genres_raw"),
        normalize_text("row.release_date").alias("release_date_raw"),
    )


def with_content(items: DataFrame) -> DataFrame:
    """Derive ``genres``, ``release_year`` and ``decade_bucket`` from the raw string columns."""
    parsed = items.withColumns(
        {
            "genres": parse_genres("genres_raw"),
            "release_year": release_year("release_date_raw"),
        }
    )
    return parsed.withColumn("decade_bucket", decade_bucket(F.col("release_year")))


def with_popularity_ratios(counts: DataFrame) -> DataFrame:
    """Derive ``log_popularity`` and ``item_repeat_ratio`` (clicks per user) from a movie's counts."""
    return counts.withColumns(
        {
            "log_popularity": F.log1p("click_count"),
            "item_repeat_ratio": F.col("click_count") / F.col("n_unique_users"),
        }
    )


def popularity_stats(pairs: DataFrame) -> DataFrame:
    """Compute each movie's click count, exact distinct user count and whole days from first to last click.

    ``pairs`` is the output of ``aggregate_click_pairs``.
    """
    counts = pairs.groupBy("item_id").agg(
        F.sum("n_clicks").alias("click_count"),
        F.count("*").alias("n_unique_users"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    age_days = periods_between(F.col("first_seen"), F.col("last_seen"), DAY)
    return with_popularity_ratios(counts).withColumn("item_age_days", age_days)


def median_watch_durations(clicks: DataFrame) -> DataFrame:
    """Compute each movie's exact median watch time and its duration bucket.

    Spark's ``median`` holds all of a group's values in one task. This uses a cumulative histogram
    instead, which can spill to disk and be split across tasks for a skewed key.
    """
    histogram = materialize(
        clicks.groupBy("item_id", "duration").agg(F.count("duration").alias("n"))
    )
    is_median_bin = F.expr(
        "durations BETWEEN 2 * (durations_so_far - n) AND 2 * durations_so_far"
    )
    medians = (
        running_totals(histogram, "item_id", ["duration"], durations=F.col("n"))
        .groupBy("item_id")
        .agg(
            F.sum("n").alias("n_durations"),
            F.avg(F.when(is_median_bin, F.col("duration"))).alias(
                "median_click_duration_sec"
            ),
        )
    )
    return medians.withColumn(
        "click_duration_bucket",
        click_duration_bucket(F.col("median_click_duration_sec")),
    )


def item_content(
    clicks: DataFrame, catalog: DataFrame | None = None, loose_search: bool = False
) -> DataFrame:
    """Materialize content features: logged metadata, enriched from the catalog if given, and its parsed fields."""
    enrich = (
        enrich_items_by_search if loose_search and catalog is not None else enrich_items
    )
    return materialize(with_content(enrich(item_metadata(clicks), catalog)))


def item_usage(clicks: DataFrame, pairs: DataFrame) -> DataFrame:
    """Index the movies and compute usage features from the clicks and their ``aggregate_click_pairs`` output."""
    popularity, durations = run_concurrently(
        clicks.sparkSession,
        lambda: with_row_index(popularity_stats(pairs), ["item_id"], "item_idx"),
        lambda: median_watch_durations(clicks),
    )
    return popularity.join(durations, "item_id")


def item_features(content: DataFrame, usage: DataFrame) -> DataFrame:
    """Build the item feature table, with genres as a single array column."""
    return usage.join(content, "item_id").select(*ITEM_COLUMNS, "genres")


def genre_vocabulary(items: DataFrame) -> DataFrame:
    """Return the distinct ``genre`` values across the base genres and all movies."""
    base = items.sparkSession.range(0, 1, numPartitions=1).select(
        string_array_literal(BASE_GENRES)
    )
    return (
        items.select("genres")
        .union(base)
        .select(F.explode("genres").alias("genre"))
        .distinct()
    )


def with_genre_flags(items: DataFrame) -> DataFrame:
    """Add ``flags``, a multi-hot array over the sorted genre vocabulary. ``items`` must be materialized."""
    vocabulary = with_row_index(genre_vocabulary(items), ["genre"], "place")
    indexed_genres = lookup_join(
        items.select("item_id", F.explode("genres").alias("genre")), vocabulary, "genre"
    )
    indices_by_item = indexed_genres.groupBy("item_id").agg(
        F.collect_list("place").alias("_places")
    )

    def to_flag(index: Column) -> Column:
        return F.when(F.array_contains("_places", index), 1).otherwise(0)

    flags = F.transform(F.sequence(F.lit(0), F.lit(vocabulary.count() - 1)), to_flag)
    return (
        items.join(indices_by_item, "item_id", "left")
        .withColumn("flags", flags)
        .drop("_places")
    )


def genre_flags(vocabulary: Sequence[str]) -> Column:
    """Multi-hot encode the ``genres`` array column over ``vocabulary``."""
    return F.transform(
        string_array_literal(vocabulary),
        lambda name: F.array_contains("genres", name).cast("int"),
    )


def expand_array_column(
    df: DataFrame, array_col: str, prefix: str, vocabulary: Sequence[str]
) -> DataFrame:
    """Replace ``array_col``, which is aligned with ``vocabulary``, with one ``<prefix><name>`` column per element."""
    element_exprs = [
        f"{array_col}[{index}] AS {quoted(prefix + name)}"
        for index, name in enumerate(vocabulary)
    ]
    return df.selectExpr(
        *(quoted(name) for name in df.columns if name != array_col), *element_exprs
    )


def flagged_genres(items: DataFrame) -> list[str]:
    """Return the genres that have flag columns in a stored item table, in column order."""
    return [
        name.removeprefix(GENRE_PREFIX)
        for name in items.columns
        if name.startswith(GENRE_PREFIX)
    ]


def with_genre_list(items: DataFrame) -> DataFrame:
    """Rebuild the ``genres`` array column from the flag columns of a stored item table."""
    vocabulary = flagged_genres(items)
    flags = double_array_from_sql(quoted(GENRE_PREFIX + name) for name in vocabulary)
    names = F.zip_with(
        string_array_literal(vocabulary),
        flags,
        lambda name, flag: F.when(flag == 1, name),
    )
    return items.withColumn("genres", evaluate_once(F.array_compact(names)))


def coverage_metrics() -> list[Column]:
    """Return aggregates for the movie count and the fractions of movies with a genre and with a release year."""
    return [
        F.count("*").alias("n_items"),
        F.avg((F.size("genres") > 0).cast("double")).alias("genre_coverage"),
        F.avg(F.col("release_year").isNotNull().cast("double")).alias("year_coverage"),
    ]
