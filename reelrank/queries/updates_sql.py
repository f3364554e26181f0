"""DuckDB reference SQL for the ``updates`` queries, computed as a single batch over the full input."""

from reelrank.queries.ingestion_sql import RESPONSES_CTE
from reelrank.queries.movies_sql import ITEM_POPULARITY
from reelrank.queries.ranking_sql import PRETRAINED_SCORES
from reelrank.queries.shared_sql import CLICKS, SESSIONS, left_pad_sql
from reelrank.queries.viewers_sql import USER_ACTIVITY

CLICKS_BY_MONTH = f"""
WITH {CLICKS}
SELECT row_no, user_id, item_id, datetime, strftime(datetime, '%Y-%m') AS click_month, duration FROM clicks"""

SESSION_TABLE = f"""
WITH {CLICKS}, {SESSIONS}
SELECT user_id, min(datetime) AS session_start, max(datetime) AS session_end, count(*) AS n_clicks
FROM sessions GROUP BY user_id, session_id"""

POPULARITY_TABLE = f"SELECT * EXCLUDE (item_age_days) FROM ({ITEM_POPULARITY})"

RECENT_HISTORIES = f"""
SELECT user_idx, count(*) AS n_clicks, max(datetime) AS last_seen,
       {left_pad_sql("list(item_idx + 1 ORDER BY datetime, ord)", 0)} AS tokens
FROM interactions GROUP BY user_idx"""

UNSEEN_TOP_ITEMS = f"""
WITH {PRETRAINED_SCORES}
SELECT user_idx, row_number() OVER (PARTITION BY user_idx ORDER BY score DESC, item_idx)::INT AS rank, item_idx, score
FROM scores SEMI JOIN interactions AS watching USING (user_idx)
ANTI JOIN interactions AS seen USING (user_idx, item_idx)
QUALIFY rank <= 10"""

EXTENDED_ID_MAPS = f"""
WITH {CLICKS},
ids AS (
    SELECT kind, id, min(datetime) >= TIMESTAMP '2024-05-01' AS is_new
    FROM (SELECT unnest(['user', 'item']) AS kind, unnest([user_id, item_id]) AS id, datetime FROM clicks) GROUP BY ALL)
SELECT kind, id, row_number() OVER (PARTITION BY kind ORDER BY is_new, id) - 1 AS idx, is_new FROM ids"""

ACTIVITY_TABLE = f"""
SELECT user_id, user_n_clicks, user_n_unique_items, first_seen, last_seen, user_mean_hour, user_weekend_ratio
FROM ({USER_ACTIVITY})"""

MERGED_CATALOG = f"""
WITH {RESPONSES_CTE},
newest AS (
    SELECT catalog_id AS id, * FROM answers WHERE outcome = 'ok'
    QUALIFY row_number() OVER (PARTITION BY catalog_id ORDER BY fetched_at DESC, request_id DESC) = 1)
SELECT id, if(id IN (SELECT id FROM movie_catalog), 'updated', 'inserted') AS action, title, release_date, genres,
       popularity, vote_average, runtime, original_language
FROM newest
UNION ALL
SELECT id, 'kept', title, release_date, coalesce([genre.name FOR genre IN genres IF genre.name <> ''], []),
       popularity, vote_average, runtime, original_language
FROM movie_catalog ANTI JOIN newest USING (id)"""
