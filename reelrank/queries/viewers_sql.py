"""DuckDB reference SQL for the ``viewers`` queries."""

from reelrank.operators.users import USER_COLUMNS
from reelrank.queries.movies_sql import COVERAGE, ENRICHED, LOGGED, genre_vocabulary
from reelrank.queries.shared_sql import CLICKS, SESSIONS, SPLIT

_ACTIVITY = """
SELECT user_id, count(*) AS user_n_clicks, count(DISTINCT item_id) AS user_n_unique_items,
       1 - user_n_unique_items / user_n_clicks AS user_repeat_ratio, min(datetime) AS first_seen,
       max(datetime) AS last_seen, (epoch_us(last_seen) - epoch_us(first_seen)) // 86400000000 AS user_tenure_days,
       avg(hour(datetime)) AS user_mean_hour, avg((isodow(datetime) >= 6)::INT) AS user_weekend_ratio,
       first(hour(datetime) ORDER BY in_that_hour DESC, hour(datetime))::INT AS user_preferred_hour,
       CASE WHEN user_preferred_hour BETWEEN 5 AND 11 THEN 0 WHEN user_preferred_hour BETWEEN 12 AND 16 THEN 1
            WHEN user_preferred_hour BETWEEN 17 AND 21 THEN 2 ELSE 3 END AS user_preferred_hour_bucket
FROM (SELECT *, count(*) OVER (PARTITION BY user_id, hour(datetime)) AS in_that_hour FROM clicks) GROUP BY user_id"""

_SESSION_STATS = """
SELECT user_id, max(session_id) AS user_n_sessions, count(*) / user_n_sessions AS user_avg_session_len,
       coalesce(avg(gap) / 3600, 0) AS user_avg_session_gap_hours
FROM (SELECT *, epoch(datetime - lag(datetime) OVER (PARTITION BY user_id ORDER BY datetime)) AS gap FROM sessions)
GROUP BY user_id"""

_TIERS = """
SELECT user_id, user_n_clicks,
       if(len(edges) = 1, -1, greatest(len([edge FOR edge IN edges IF edge < user_n_clicks]) - 1, 0))::INT
           AS user_engagement_tier
FROM (SELECT user_id, count(*) AS user_n_clicks,
             list_distinct(quantile_cont(count(*), [0, 0.25, 0.5, 0.75, 1]) OVER ()) AS edges
      FROM clicks GROUP BY user_id)"""


def _genre_affinity_sql(items_table: str) -> str:
    return f"""
SELECT user_id, genre, count(*) AS n_clicks, count(*) / any_value(all_clicks) AS share
FROM (SELECT user_id, count(*) OVER (PARTITION BY user_id) AS all_clicks, unnest({items_table}.genres) AS genre
      FROM clicks JOIN {items_table} USING (item_id))
GROUP BY ALL"""


def _era_preference_sql(items_table: str) -> str:
    return f"""
SELECT user_id, avg(release_year) AS user_avg_release_year, avg(decade_bucket) AS user_avg_decade_bucket
FROM clicks JOIN {items_table} USING (item_id) GROUP BY user_id"""


SESSION_NUMBERS = f"WITH {CLICKS}, {SESSIONS} SELECT row_no, user_id, datetime, session_id FROM sessions"

USER_ACTIVITY = f"WITH {CLICKS} {_ACTIVITY}"

SESSION_STATS = f"WITH {CLICKS}, {SESSIONS} {_SESSION_STATS}"

GENRE_AFFINITY = f"WITH {LOGGED} {_genre_affinity_sql('logged')}"

ERA_PREFERENCE = f"WITH {LOGGED} {_era_preference_sql('logged')}"

ENGAGEMENT_TIERS = f"WITH {CLICKS} {_TIERS}"

USER_FEATURES = f"""
WITH {ENRICHED}, {SESSIONS},
tastes AS (
    SELECT user_id, list(genre ORDER BY genre) AS genres, list(share ORDER BY genre) AS shares
    FROM ({_genre_affinity_sql("enriched")}) GROUP BY user_id)
SELECT {", ".join(USER_COLUMNS)}, coalesce(genres, []) AS pref_genres, coalesce(shares, []) AS pref_shares
FROM (SELECT *, row_number() OVER (ORDER BY user_id) - 1 AS user_idx, user_tenure_days AS user_active_days_span
      FROM ({_ACTIVITY}))
JOIN ({_TIERS}) USING (user_id, user_n_clicks) JOIN ({_SESSION_STATS}) USING (user_id)
JOIN ({_era_preference_sql("enriched")}) USING (user_id) LEFT JOIN tastes USING (user_id)"""

TRAIN_ONLY_USER_FEATURES = f"""
WITH {SPLIT},
users AS (
    SELECT user_idx, count(*) AS user_n_clicks, count(DISTINCT item_idx) AS user_n_unique_items,
           1 + count(*) FILTER (gap > INTERVAL 30 MINUTE) AS user_n_sessions, avg(hour(datetime)) AS user_mean_hour,
           avg((isodow(datetime) >= 6)::INT) AS user_weekend_ratio, avg(release_year) AS user_avg_release_year,
           avg(COLUMNS('^genre_'))
    FROM (SELECT *, datetime - lag(datetime) OVER (PARTITION BY user_idx ORDER BY pos) AS gap FROM train)
    JOIN item_profiles USING (item_idx) GROUP BY user_idx)
SELECT COLUMNS('^user_'), list_value(*COLUMNS('^genre_')) AS genre_shares FROM users"""

FEATURE_TABLE_REPORT = f"""
WITH {ENRICHED}
SELECT (SELECT count(*) FROM clicks) AS n_interactions,
       (SELECT count(*) FROM watch_log) - (SELECT count(*) FROM clicks) AS n_dropped, n_items,
       (SELECT count(DISTINCT user_id) FROM clicks) AS n_users,
       (SELECT count(*) FROM {genre_vocabulary("enriched")})::INT AS n_genre_columns, genre_coverage, year_coverage
FROM (SELECT {COVERAGE} FROM enriched)"""
