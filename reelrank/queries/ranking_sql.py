"""DuckDB reference SQL for the ``ranking`` queries, using brute-force scoring and sorting of all pairs."""

from reelrank.queries.shared_sql import (
    CLICKS,
    EDGES,
    SPLIT,
    split_ctes,
    ranking_metrics_sql,
)

PRETRAINED_SCORES = """
scores AS (
    SELECT user_idx, item_idx, list_dot_product(users.lightgcn_vec::DOUBLE[], items.lightgcn_vec::DOUBLE[]) AS score
    FROM model_users AS users, model_items AS items)"""

_RANKS = """
first_watched AS (SELECT user_idx, item_idx, min(pos) AS first_pos FROM labelled GROUP BY ALL),
ranks AS (
    SELECT user_idx, split, target, coalesce(first_pos < pos, false) AS seen,
           row_number() OVER (PARTITION BY user_idx, split ORDER BY seen, if(seen, 0, -score), item_idx) AS rank
    FROM (SELECT user_idx, split, pos, item_idx AS target FROM labelled WHERE split <> 'train')
    JOIN scores USING (user_idx) LEFT JOIN first_watched USING (user_idx, item_idx)
    QUALIFY item_idx = target)"""

_PRETRAINED_RANKS = f"{SPLIT}, {PRETRAINED_SCORES}, {_RANKS}"


def _popularity_scores_cte(items_table: str) -> str:
    return f"""
scores AS (
    SELECT * FROM (SELECT DISTINCT user_idx FROM train),
                  (SELECT item_idx, count(ord) AS score FROM {items_table} LEFT JOIN train USING (item_idx) GROUP BY ALL))"""


TARGET_RANKS = f"WITH {_PRETRAINED_RANKS} SELECT * FROM ranks"

RANKING_METRICS = f"WITH {_PRETRAINED_RANKS} {ranking_metrics_sql('ranks')}"

QUICK_HIT_RATE = f"""
WITH {_PRETRAINED_RANKS}
SELECT count(*) AS n_cases, count(*) FILTER (rank <= 10) AS n_hits, n_hits / nullif(n_cases, 0) AS hr
FROM (SELECT * FROM ranks WHERE split = 'validation' ORDER BY user_idx LIMIT 500)"""

METRICS_BY_TIER = f"""
WITH {_PRETRAINED_RANKS}
SELECT user_engagement_tier, count(*) AS n_cases, count(*) FILTER (seen) AS n_repeats,
       round(avg((rank <= 10)::INT), 4) AS hr_10, round(avg(if(rank <= 10, 1 / log2(rank + 1), 0)), 4) AS ndcg_10,
       round(avg(1 / rank), 4) AS mrr
FROM ranks JOIN user_profiles USING (user_idx) WHERE split = 'test' GROUP BY ALL"""

TOP_ITEMS = f"""
WITH {SPLIT}, {PRETRAINED_SCORES},
candidates AS (
    SELECT *, exp(score - max(score) OVER (PARTITION BY user_idx, exclude_history)) AS odds
    FROM (SELECT user_idx, item_idx AS target, unnest([true, false]) AS exclude_history
          FROM labelled WHERE split = 'validation')
    JOIN scores USING (user_idx)
    LEFT JOIN (SELECT DISTINCT user_idx, item_idx, true AS seen FROM train) USING (user_idx, item_idx)
    WHERE seen IS NULL OR NOT exclude_history),
best AS (
    SELECT *, row_number() OVER (PARTITION BY user_idx, exclude_history ORDER BY score DESC, item_idx)::INT AS rank,
           odds / sum(odds) OVER (PARTITION BY user_idx, exclude_history) AS share
    FROM candidates QUALIFY rank <= 10)
SELECT user_idx, exclude_history, rank, item_idx, coalesce(item_id, 'unk_' || item_idx) AS item_id,
       round(share, 6) AS prob, item_idx = target AS is_target
FROM best LEFT JOIN item_profiles USING (item_idx)"""

NEAREST_EMBEDDINGS = """
WITH usable AS (
    SELECT vec_id, [coalesce(x, 0)::DOUBLE FOR x IN embedding] AS vec, sqrt(list_dot_product(vec, vec)) AS length
    FROM embeddings WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64),
pairs AS (
    SELECT a.vec_id, b.vec_id AS similar_id,
           if(a.length * b.length = 0, 0, list_dot_product(a.vec, b.vec) / (a.length * b.length)) AS cosine
    FROM usable AS a JOIN usable AS b ON a.vec_id <> b.vec_id)
SELECT vec_id, row_number() OVER (PARTITION BY vec_id ORDER BY cosine DESC, similar_id)::INT AS rank, similar_id,
       round(cosine, 4) AS similarity
FROM pairs QUALIFY rank <= 10"""

ONE_HOP = f"""
WITH {EDGES},
cells AS (
    SELECT kind, idx, generate_subscripts(lightgcn_vec, 1) AS place, unnest(lightgcn_vec)::DOUBLE AS x
    FROM (SELECT 'user' AS kind, user_idx AS idx, lightgcn_vec FROM model_users
          UNION ALL SELECT 'item', item_idx, lightgcn_vec FROM model_items)),
terms AS (
    SELECT kind, idx, place, 0 AS x FROM cells
    UNION ALL SELECT 'user', user_idx, place, weight * x FROM edges JOIN cells ON kind = 'item' AND idx = item_idx
    UNION ALL SELECT 'item', item_idx, place, weight * x FROM edges JOIN cells ON kind = 'user' AND idx = user_idx)
SELECT kind, idx, list(x ORDER BY place) AS vec
FROM (SELECT kind, idx, place, sum(x) AS x FROM terms GROUP BY ALL) GROUP BY ALL"""

POPULARITY_METRICS = f"WITH {SPLIT}, {_popularity_scores_cte('item_profiles')}, {_RANKS} {ranking_metrics_sql('ranks')}"

RAW_LOG_POPULARITY_METRICS = f"""
WITH {CLICKS},
renamed AS (SELECT row_no AS ord, user_id AS user_idx, item_id AS item_idx, datetime FROM clicks),
{split_ctes("renamed")}, {_popularity_scores_cte("(SELECT DISTINCT item_idx FROM renamed)")}, {_RANKS}
{ranking_metrics_sql("ranks")}"""
