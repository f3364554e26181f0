"""DuckDB SQL reference queries for ``ingestion``."""

from reelrank.functions.text import MISSING
from reelrank.queries.shared_sql import CLICKS, parse_timestamp_sql

CLEAN_CLICKS = f"WITH {CLICKS} SELECT * FROM clicks"

_RECORDS = rf"""
split AS (
    SELECT *, [if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
               FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM upload_lines),
headers AS (
    SELECT file_name, min(line_no) AS header_no, arg_min(fields, line_no) AS names,
           if(list_contains(names, 'item_id'), 'item_id', 'movie_id') AS item_column
    FROM split GROUP BY file_name),
records AS (
    SELECT *, nullif(fields[list_position(names, 'user_id')], '') AS user_id,
           nullif(fields[list_position(names, item_column)], '') AS item_id,
           {parse_timestamp_sql("fields[list_position(names, 'datetime')]")} AS datetime,
           fields[list_position(names, 'duration')] AS seconds,
           user_id IS NOT NULL AND item_id IS NOT NULL AND datetime IS NOT NULL AS is_click
    FROM split JOIN headers USING (file_name) WHERE line_no > header_no AND line <> '')"""


def _field_or_default(name: str, default: str) -> str:
    field = f"nullif(fields[list_position(names, '{name}')], '')"
    return f"if(list_contains(names, '{name}'), {field}, {default}) AS {name}"


UPLOADED_CLICKS = rf"""
WITH {_RECORDS}
SELECT file_name, line_no, user_id, item_id, datetime,
       CASE WHEN regexp_full_match(seconds, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(try_cast(seconds AS DOUBLE)) THEN try_cast(seconds AS DOUBLE) END AS duration,
       {_field_or_default("title", "item_id")}, {_field_or_default("genres", repr(MISSING))}, {_field_or_default("release_date", repr(MISSING))}
FROM records WHERE is_click"""

UPLOAD_REPORT = f"""
WITH {_RECORDS},
counts AS (SELECT file_name, count(*) AS records, count(*) FILTER (is_click) AS clicks FROM records GROUP BY ALL)
SELECT file_name,
       [name FOR name IN ['user_id', 'item_id', 'datetime']
        IF NOT list_contains(names, if(name = 'item_id', item_column, name))] AS missing,
       coalesce(records, 0) AS n_records, coalesce(clicks, 0) AS n_clicks, n_records - n_clicks AS n_dropped
FROM headers LEFT JOIN counts USING (file_name)"""


def _json_text(name: str) -> str:
    return f"CASE json_type(movie, '$.{name}') WHEN 'VARCHAR' THEN movie ->> '$.{name}' END AS {name}"


def _json_number(name: str) -> str:
    is_number = f"json_type(movie, '$.{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} THEN try_cast(movie ->> '$.{name}' AS DOUBLE) END AS {name}"


RESPONSES_CTE = f"""
answers AS (
    SELECT request_id, catalog_id, fetched_at,
           CASE WHEN status IS DISTINCT FROM 200 THEN 'failed' WHEN json_type(movie) = 'OBJECT' THEN 'ok'
                ELSE 'malformed' END AS outcome,
           {_json_text("title")}, {_json_text("release_date")},
           CASE outcome WHEN 'ok' THEN [name ->> '$' FOR name IN json_extract(movie, '$.genres[*].name')
                                        IF json_type(name) = 'VARCHAR' AND (name ->> '$') <> ''] END AS genres,
           {_json_number("popularity")}, {_json_number("vote_average")}, {_json_number("runtime")},
           {_json_text("original_language")}
    FROM (SELECT DISTINCT *, CASE WHEN status = 200 AND json_valid(body) THEN body END AS movie
          FROM catalog_responses))"""

PARSED_RESPONSES = f"WITH {RESPONSES_CTE} SELECT * EXCLUDE (fetched_at) FROM answers"

ID_MAPS = f"""
WITH {CLICKS}
SELECT kind, id, row_number() OVER (PARTITION BY kind ORDER BY id) - 1 AS idx
FROM (SELECT 'user' AS kind, user_id AS id FROM clicks UNION SELECT 'item', item_id FROM clicks)"""

INTERACTION_LOG = f"""
WITH {CLICKS}
SELECT row_no AS ord, dense_rank() OVER (ORDER BY user_id) - 1 AS user_idx,
       dense_rank() OVER (ORDER BY item_id) - 1 AS item_idx, user_id, item_id, datetime
FROM clicks"""

INTERACTIONS_WITH_FEATURES = """
SELECT ord, user_idx, item_idx, nullif(log.user_id, '') AS user_id, nullif(log.item_id, '') AS item_id,
       date_trunc('second', datetime) AS datetime, nullif(title, '') AS title, release_year,
       nullif(original_language, '') AS original_language, date_trunc('second', first_seen) AS first_seen,
       user_mean_hour
FROM interactions AS log LEFT JOIN item_profiles USING (item_idx) LEFT JOIN user_profiles USING (user_idx)"""
