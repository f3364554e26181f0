"""DuckDB reference SQL for the ``movies`` queries."""

from reelrank.functions.text import MISSING
from reelrank.operators.items import BASE_GENRES, ITEM_COLUMNS
from reelrank.queries.shared_sql import (
    CLICKS,
    decade_bucket_sql,
    parse_genres_sql,
    fill_missing_sql,
    strip_sql,
    parse_year_sql,
)

_CONTENT = f"""{parse_genres_sql("genres_raw")} AS genres, {parse_year_sql("release_date_raw")} AS release_year,
           {decade_bucket_sql("release_year")} AS decade_bucket"""

LOGGED = f"""{CLICKS},
logged AS (
    SELECT *, {_CONTENT}, '{MISSING}' IN (title, genres_raw, release_date_raw) AS needs_metadata
    FROM (SELECT item_id, {fill_missing_sql("title")} AS title, {fill_missing_sql("genres")} AS genres_raw,
                 {fill_missing_sql("release_date")} AS release_date_raw
          FROM clicks QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY row_no) = 1))"""

_MATCHES = rf"""{LOGGED},
candidates AS (
    SELECT item_id, id, if(isnan(popularity), NULL, popularity) AS popularity
    FROM logged JOIN movie_catalog AS entry ON lower(logged.title) = lower({strip_sql("entry.title")})
    WHERE logged.title <> '{MISSING}'
      AND (NOT regexp_matches(release_date_raw, '^\d{{4}}') OR starts_with(release_date, left(release_date_raw, 4)))),
matches AS (
    SELECT item_id, count(id) AS n_candidates, first(id ORDER BY popularity DESC NULLS LAST, id) AS catalog_id
    FROM logged LEFT JOIN candidates USING (item_id) WHERE needs_metadata GROUP BY item_id)"""

ENRICHED = f"""{_MATCHES},
merged AS (
    SELECT item_id, logged.title,
           coalesce(nullif(array_to_string([genre.name FOR genre IN entry.genres IF genre.name <> ''], ', '), ''),
                    genres_raw) AS genres_raw,
           coalesce(nullif(release_date, ''), release_date_raw) AS release_date_raw,
           if(isnan(popularity), NULL, popularity) AS tmdb_popularity,
           if(isnan(vote_average), NULL, vote_average) AS tmdb_vote_avg,
           if(isnan(runtime), NULL, runtime) AS tmdb_runtime_min,
           CASE WHEN coalesce(tmdb_runtime_min, 0) <= 0 THEN -1 WHEN runtime < 60 THEN 0 WHEN runtime < 100 THEN 1
                WHEN runtime < 140 THEN 2 ELSE 3 END AS runtime_bucket,
           coalesce(original_language, '') AS original_language
    FROM logged LEFT JOIN matches USING (item_id) LEFT JOIN movie_catalog AS entry ON id = catalog_id),
enriched AS (SELECT *, {_CONTENT} FROM merged)"""

_POPULARITY = """
SELECT item_id, count(*) AS click_count, count(DISTINCT user_id) AS n_unique_users, min(datetime) AS first_seen,
       max(datetime) AS last_seen, ln(1 + click_count) AS log_popularity,
       click_count / n_unique_users AS item_repeat_ratio,
       (epoch_us(last_seen) - epoch_us(first_seen)) // 86400000000 AS item_age_days
FROM clicks GROUP BY item_id"""

_DURATIONS = """
SELECT item_id, count(duration) AS n_durations, median(duration) AS median_click_duration_sec,
       CASE WHEN coalesce(median(duration), 0) <= 0 THEN 0 WHEN median(duration) < 900 THEN 1
            WHEN median(duration) < 2700 THEN 2 WHEN median(duration) < 5400 THEN 3
            WHEN median(duration) < 9000 THEN 4 ELSE 5 END AS click_duration_bucket
FROM clicks GROUP BY item_id"""

COVERAGE = """count(*) AS n_items, avg((len(genres) > 0)::INT) AS genre_coverage,
       avg((release_year IS NOT NULL)::INT) AS year_coverage"""


def genre_vocabulary(items_table: str) -> str:
    return f"(SELECT unnest(genres) AS name FROM {items_table} UNION SELECT unnest({list(BASE_GENRES)}))"


ITEM_METADATA = f"WITH {LOGGED} SELECT * EXCLUDE (genres) FROM logged"

ITEM_POPULARITY = f"WITH {CLICKS} {_POPULARITY}"

WATCH_DURATIONS = f"WITH {CLICKS} {_DURATIONS}"

CATALOG_MATCHES = f"WITH {_MATCHES} SELECT * FROM matches"

ENRICHED_ITEMS = f"WITH {ENRICHED} SELECT * FROM merged"

GENRE_FLAGS = f"""
WITH {LOGGED}
SELECT item_id, genres, list(list_contains(genres, name)::INT ORDER BY name) AS flags
FROM logged, {genre_vocabulary("logged")} GROUP BY ALL"""

ITEM_FEATURES = f"""
WITH {ENRICHED}
SELECT {", ".join(ITEM_COLUMNS)}, genres
FROM (SELECT *, row_number() OVER (ORDER BY item_id) - 1 AS item_idx FROM enriched)
JOIN ({_POPULARITY}) USING (item_id) JOIN ({_DURATIONS}) USING (item_id)"""

FEATURE_COVERAGE = f"""
WITH {ENRICHED}
SELECT 'logged' AS stage, {COVERAGE} FROM logged UNION ALL SELECT 'enriched', {COVERAGE} FROM enriched"""
