"""Shared expressions and CTEs for the DuckDB reference SQL that defines the expected query results."""

from reelrank.functions.text import MISSING


def strip_sql(expr: str) -> str:
    whitespace_pattern = r"[\t-\r\x{85}\pZ]+"
    return f"regexp_replace({expr}, '^{whitespace_pattern}|{whitespace_pattern}$', '', 'g')"


def fill_missing_sql(expr: str) -> str:
    return f"coalesce(nullif({strip_sql(expr)}, ''), '{MISSING}')"


def parse_timestamp_sql(expr: str) -> str:
    parsed = f"try_strptime({expr}, '%Y-%m-%d %H:%M:%S')"
    return f"CASE WHEN strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {expr} AND year({parsed}) > 0 THEN {parsed} END"


def parse_year_sql(date_expr: str) -> str:
    year_prefix = f"left({strip_sql(date_expr)}, 4)"
    return rf"CASE WHEN regexp_full_match({year_prefix}, '[+-]?(\d+\.?\d*|\.\d+)') THEN try_cast({year_prefix} AS DOUBLE) END"


def decade_bucket_sql(year_expr: str) -> str:
    return f"CASE WHEN {year_expr} IS NULL THEN -1 ELSE greatest(0, least(7, floor(({year_expr} - 1950) / 10))) END::INT"


def parse_genres_sql(expr: str) -> str:
    raw_names = (
        f"[{strip_sql('piece')} FOR piece IN regexp_split_to_array({expr}, '[,|]')]"
    )
    normalized_names = f"[translate(lower(name), '- ', '__') FOR name IN {raw_names} IF name NOT IN ('', '{MISSING}')]"
    return f"list_sort(list_distinct({normalized_names}))"


def left_pad_sql(list_expr: str, pad_value: int) -> str:
    return f"(list_resize([]::BIGINT[], 50, {pad_value}) || {list_expr})[-50:]"


def ranking_metrics_sql(ranks_table: str) -> str:
    return f"""
SELECT split, k, count(*) AS n_cases, round(avg((rank <= k)::INT), 4) AS hr,
       round(avg(if(rank <= k, 1 / log2(rank + 1), 0)), 4) AS ndcg, round(avg(1 / rank), 4) AS mrr
FROM {ranks_table}, (VALUES (5), (10), (20)) AS cutoffs(k) GROUP BY ALL"""


def split_ctes(source_table: str) -> str:
    """Build the CTEs ``labelled`` (the rows of evaluated users with ``pos`` and ``split``) and ``train``."""
    return f"""
labelled AS (
    SELECT *, CASE n - pos WHEN 1 THEN 'test' WHEN 2 THEN 'validation' ELSE 'train' END AS split
    FROM (SELECT *, row_number() OVER (PARTITION BY user_idx ORDER BY datetime, ord) - 1 AS pos,
                 count(*) OVER (PARTITION BY user_idx) AS n FROM {source_table})
    WHERE n >= 3),
train AS (SELECT * FROM labelled WHERE split = 'train')"""


CLICKS = f"""
clicks AS (
    SELECT row_no, user_id, movie_id AS item_id, {parse_timestamp_sql("watch_log.datetime")} AS datetime,
           if(isnan(duration), NULL, duration) AS duration, title, genres, release_date
    FROM watch_log WHERE user_id <> '' AND movie_id <> '' AND {parse_timestamp_sql("watch_log.datetime")} IS NOT NULL)"""

SESSIONS = """
sessions AS (
    SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY datetime)::BIGINT AS session_id
    FROM (SELECT *, coalesce(datetime - lag(datetime) OVER (PARTITION BY user_id ORDER BY datetime)
                             > INTERVAL 30 MINUTE, true)::INT AS opens FROM clicks))"""

SPLIT = split_ctes("interactions")

EDGES = f"""{SPLIT},
edges AS (
    SELECT *, n_clicks / sqrt(sum(n_clicks) OVER (PARTITION BY user_idx)
                              * sum(n_clicks) OVER (PARTITION BY item_idx)) AS weight
    FROM (SELECT user_idx, item_idx, count(*) AS n_clicks FROM train GROUP BY ALL))"""
