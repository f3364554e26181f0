"""DuckDB reference SQL for the ``preparation`` queries."""

from reelrank.queries.shared_sql import EDGES, SPLIT, left_pad_sql

DATASET_SUMMARY = f"""
WITH {SPLIT}
SELECT * FROM (SELECT count(*) AS n_interactions, count(DISTINCT user_idx) AS n_users,
                      count(DISTINCT item_idx) AS n_items FROM interactions),
              (SELECT count(DISTINCT user_idx) AS n_kept_users, count(*) AS n_train_rows,
                      count(DISTINCT item_idx) AS n_train_items,
                      2 * count(DISTINCT (user_idx, item_idx)) AS n_graph_entries FROM train)"""

VOCABULARY_REPORT = """
SELECT model, n_items + shift AS vocab_size, (SELECT max(item_idx) FROM interactions) + shift AS max_token,
       (SELECT count(*) FROM interactions WHERE item_idx >= n_items) AS n_outside,
       coalesce((SELECT if(shift = 2, max(item_idx) = n_items - 1, max(item_idx) < n_items) FROM interactions),
                false) AS ok
FROM (VALUES ('bert4rec', 2), ('sasrec', 1), ('gru', 1)) AS models(model, shift),
     (SELECT count(*) AS n_items FROM item_profiles)"""


def _column_stats_ctes(table: str, index_col: str) -> str:
    """Build the CTEs ``cells`` (unpivoted numeric values), ``stats`` (per column) and ``numbers`` (standardized)."""
    return f"""
layout AS (SELECT column_name, column_type, row_number() OVER () AS place FROM (DESCRIBE {table})),
cells AS (
    SELECT {index_col}::BIGINT AS idx, column_name, place, try_cast(cell AS DOUBLE) AS raw, coalesce(raw, 0) AS x
    FROM (SELECT COLUMNS(*)::VARCHAR FROM {table})
         UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE ({index_col}))))
    JOIN layout USING (column_name) WHERE column_type IN ('INTEGER', 'BIGINT', 'DOUBLE')),
stats AS (
    SELECT column_name, count(*) FILTER (raw = 0) / count(*) AS zero_share, avg(x) AS mean, stddev_pop(x) AS stddev,
           count(DISTINCT x) > 2 AS is_scaled
    FROM cells GROUP BY column_name),
numbers AS (SELECT *, if(is_scaled, (x - mean) / stddev, x) AS feature FROM cells JOIN stats USING (column_name))"""


def _one_hot_sql(table: str, category_expr: str) -> str:
    levels = f"(SELECT DISTINCT {category_expr} AS level FROM {table})"
    return (
        f"(SELECT list((level = {category_expr})::DOUBLE ORDER BY level) FROM {levels})"
    )


_USER_CATEGORIES = "('user_engagement_tier', 'user_preferred_hour_bucket')"

TOKEN_VECTORS = f"""
WITH {_column_stats_ctes("item_profiles", "item_idx")},
vectors AS (
    SELECT item_idx + 2 AS token, item_idx,
           plain || {_one_hot_sql("item_profiles", "coalesce(nullif(original_language, ''), 'unknown')")} AS features
    FROM item_profiles JOIN (SELECT idx, list(feature ORDER BY place) AS plain FROM numbers GROUP BY idx)
         ON idx = item_idx)
SELECT * FROM vectors
UNION ALL SELECT token, NULL, list_resize([]::DOUBLE[], (SELECT max(len(features)) FROM vectors), 0)
FROM range(2) AS specials(token)"""

USER_VECTORS = f"""
WITH {_column_stats_ctes("user_profiles", "user_idx")}
SELECT user_idx, plain || {_one_hot_sql("user_profiles", "user_engagement_tier")}
                       || {_one_hot_sql("user_profiles", "user_preferred_hour_bucket")} AS features
FROM user_profiles JOIN (SELECT idx, list(feature ORDER BY place) AS plain FROM numbers
                         WHERE zero_share < 0.95 AND column_name NOT IN {_USER_CATEGORIES} GROUP BY idx)
     ON idx = user_idx"""

USER_COLUMN_STATS = f"""
WITH {_column_stats_ctes("user_profiles", "user_idx")}
SELECT column_name, zero_share, mean, stddev,
       CASE WHEN column_name IN {_USER_CATEGORIES} THEN 'one_hot' WHEN zero_share >= 0.95 THEN 'dropped'
            WHEN is_scaled THEN 'scaled' ELSE 'kept' END AS treatment
FROM stats"""

USER_SEQUENCES = """
SELECT user_idx, count(*) AS n_clicks, list(item_idx + 1 ORDER BY datetime, ord) AS tokens,
       list(item_id ORDER BY datetime, ord) AS item_ids
FROM interactions GROUP BY user_idx"""

WARM_INTERACTIONS = """
SELECT ord, user_idx, item_idx, user_id, item_id, datetime FROM interactions
QUALIFY count(*) OVER (PARTITION BY user_idx) >= 3"""

LEAVE_ONE_OUT = f"WITH {SPLIT} SELECT ord, user_idx, item_idx, pos, split FROM labelled"

TOKEN_WEIGHTS = """
SELECT item_idx + 1 AS token, item_idx, count(ord) AS n_clicks, if(n_clicks = 0, 1, 1 / sqrt(n_clicks)) AS loss_weight,
       if(n_clicks = 0, 0, n_clicks / (SELECT count(*) FROM interactions)) AS popularity
FROM item_profiles LEFT JOIN interactions USING (item_idx) GROUP BY item_idx
UNION ALL SELECT 0, NULL, 0, 0, 1"""

NEXT_ITEM_EXAMPLES = f"""
WITH {SPLIT}
SELECT user_idx, {left_pad_sql("history[:-2]", 0)} AS tokens, {left_pad_sql("history[2:]", -100)} AS labels,
       [token = 0 FOR token IN tokens] AS pad_mask
FROM (SELECT user_idx, list(item_idx + 1 ORDER BY pos) AS history FROM train GROUP BY user_idx)"""

INFERENCE_INPUTS = f"""
WITH {SPLIT},
cases AS (
    SELECT held.user_idx, held.split, held.item_idx, list(earlier.item_idx ORDER BY earlier.pos) AS history
    FROM labelled AS held JOIN labelled AS earlier ON held.user_idx = earlier.user_idx AND earlier.pos < held.pos
    WHERE held.split <> 'train' GROUP BY ALL)
SELECT user_idx, split, layout, {left_pad_sql("[item + shift FOR item IN history] || ending", 0)} AS tokens,
       [token = 0 FOR token IN tokens] AS pad_mask, item_idx + shift AS target
FROM cases, (VALUES ('masked', 2, [1]), ('causal', 1, [])) AS layouts(layout, shift, ending)"""

SEQUENCES_WITH_FEATURES = f"""
WITH {SPLIT}
SELECT user_idx, list(token ORDER BY pos) AS tokens, list(items.features ORDER BY pos) AS item_features,
       any_value(users.features) AS user_features
FROM train JOIN ({TOKEN_VECTORS}) AS items USING (item_idx) JOIN ({USER_VECTORS}) AS users USING (user_idx)
WHERE pos >= n - 52 GROUP BY user_idx"""

INTERACTION_EDGES = f"WITH {EDGES} SELECT user_idx, item_idx, n_clicks FROM edges"

NORMALIZED_ADJACENCY = f"""
WITH {EDGES}, nodes AS (SELECT *, item_idx + 1 + (SELECT max(user_idx) FROM user_profiles) AS item_node FROM edges)
SELECT user_idx AS src, item_node AS dst, n_clicks, weight FROM nodes
UNION ALL SELECT item_node, user_idx, n_clicks, weight FROM nodes"""

SPLIT_SEQUENCES = """
SELECT user_idx, split, tokens[:-1 - cut] AS history, CASE WHEN split <> 'train' THEN tokens[-cut] END AS target
FROM (SELECT user_idx, list(item_idx + 1 ORDER BY datetime, ord) AS tokens FROM interactions GROUP BY user_idx),
     (VALUES ('train', 2), ('validation', 2), ('test', 1)) AS splits(split, cut)
WHERE len(tokens) >= 3"""
