"""DuckDB reference SQL for the recall queries, written for clarity rather than performance."""

from nextread.queries.shared_sql import (
    CANDIDATES_CTE,
    HISTORY_CTE,
    VECTORS_CTE,
    minmax_sql,
)


def top_candidates_sql(
    candidates_table: str, top_k: int, score_expr: str = "round(score, 9)"
) -> str:
    """Return SQL for each user's `top_k` highest-scoring candidates, with `recall_rank`."""
    return f"""
    SELECT *,
        (row_number() OVER (PARTITION BY user_id ORDER BY {score_expr} DESC, click_article_id) - 1)::INT AS recall_rank
    FROM {candidates_table} QUALIFY recall_rank < {top_k}"""


def pad_with_popular_sql(
    candidates_table: str,
    users_table: str,
    top_k: int,
    n_popular: int,
    score_expr: str = "round(score, 9)",
) -> str:
    """Return SQL that pads candidate lists from `popular`, including for users in `users_table` with no candidates."""
    return f"""
    WITH given AS (SELECT user_id, click_article_id, score, false AS is_filler FROM {candidates_table}),
    users AS (
        SELECT user_id, count(score) AS held
        FROM (SELECT DISTINCT user_id FROM {users_table}) FULL JOIN given USING (user_id) GROUP BY user_id
    ),
    fillers AS (
        SELECT user_id, click_article_id, -100 - popularity_rank AS score, true AS is_filler
        FROM (FROM users, popular WHERE popularity_rank < {n_popular})
        ANTI JOIN given USING (user_id, click_article_id)
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY popularity_rank) <= {top_k} - held
    )
    SELECT user_id, click_article_id, score, recall_rank, is_filler
    FROM ({top_candidates_sql("(FROM given UNION ALL FROM fillers)", top_k, score_expr)})"""


def neighbor_scores_sql(
    history_table: str, neighbors_table: str, n_neighbors: int
) -> str:
    """Return SQL that scores the unread neighbors of the articles each user clicked in `history_table`."""
    return f"""(
    SELECT h.user_id, n.item_j AS click_article_id,
        sum(n.sim * pow(0.9, h.history_length - h.click_no) * exp(pow(0.8, abs(a.created - b.created)))
            * (1 + coalesce(forth.sim, 0) + coalesce(back.sim, 0))) AS score
    FROM {history_table} h
    JOIN {neighbors_table} n ON n.item_i = h.click_article_id AND n.neighbor_rank < {n_neighbors}
    JOIN published a ON a.article_id = n.item_i
    JOIN published b ON b.article_id = n.item_j
    LEFT JOIN content forth ON forth.item_i = n.item_i AND forth.item_j = n.item_j
    LEFT JOIN content back ON back.item_i = n.item_j AND back.item_j = n.item_i
    ANTI JOIN {history_table} seen ON seen.user_id = h.user_id AND seen.click_article_id = n.item_j
    GROUP BY ALL)"""


def cold_start(candidates_table: str) -> str:
    """Return SQL for each user's top 300 candidates that pass the cold-start rules."""
    eligible_sql = f"""(
    SELECT user_id, click_article_id, score
    FROM {candidates_table} JOIN articles ON article_id = click_article_id JOIN habits USING (user_id)
    WHERE article_id NOT IN (SELECT click_article_id FROM history)
        AND list_contains(category_ids, category_id)
        AND abs(words_count - mean_words) <= 200
        AND floor((created_at_ts - last_created_ts) / 86400000) BETWEEN -90 AND 90)"""
    return top_candidates_sql(eligible_sql, 300, "score")


def normalized_score_sql(window: str) -> str:
    """Return a SQL expression that normalizes `score` to [0, 1] over `window`; single-row windows keep their score."""
    return f"""CASE
        WHEN count(*) OVER {window} = 1 THEN score
        WHEN max(score) OVER {window} <= 0 THEN 0
        ELSE coalesce({minmax_sql("score", window)}, 1)
    END"""


def fuse_paths_sql(
    paths_table: str, cold_start: float = 0.1, embedding: float = 0.0
) -> str:
    """Return SQL for each user's top 200 fused candidates; ItemCF has weight 1 and zero-weight paths are excluded."""
    weight_expr = f"map(['itemcf', 'cold_start', 'embedding'], [1, {cold_start}, {embedding}])[path_name]"
    fused_scores_sql = f"""(
    SELECT user_id, click_article_id, sum({weight_expr} * share) AS score
    FROM (
        SELECT *, {normalized_score_sql("(PARTITION BY user_id, path_name)")} AS share
        FROM {paths_table} WHERE {weight_expr} <> 0
    )
    GROUP BY ALL)"""
    return top_candidates_sql(fused_scores_sql, 200)


HISTORY_PROFILES_CTE = """
habits AS (
    SELECT user_id,
        list_sort(list(DISTINCT click_article_id)) AS article_ids,
        list_sort(list_distinct(list(category_id))) AS category_ids,
        avg(words_count) AS mean_words,
        arg_max(created_at_ts, click_no) FILTER (created_at_ts IS NOT NULL) AS last_created_ts
    FROM history LEFT JOIN articles ON article_id = click_article_id
    GROUP BY user_id
)"""

POPULAR_CTE = """
popular AS (
    SELECT click_article_id, count(*) AS n_clicks,
        (row_number() OVER (ORDER BY count(*) DESC, click_article_id) - 1)::INT AS popularity_rank
    FROM history GROUP BY click_article_id
)"""

PUBLISH_TIMES_CTE = f"published AS (SELECT article_id, coalesce({minmax_sql('created_at_ts')}, 0) AS created FROM articles)"

_NEIGHBOR_RANK_EXPR = "(row_number() OVER (PARTITION BY item_i ORDER BY round(sim, 9) DESC, item_j) - 1)::INT"

COCLICKS_CTE = f"""
timed AS (
    SELECT user_id, click_article_id, click_no, history_length, created,
        count(*) OVER (PARTITION BY click_article_id) AS n_clicks,
        coalesce((click_timestamp - first_time) / nullif(last_time - first_time, 0), 0) AS clicked
    FROM history JOIN published ON article_id = click_article_id,
        (SELECT min(click_timestamp) AS first_time, max(click_timestamp) AS last_time FROM clicks)
),
coclicks AS (
    SELECT *, {_NEIGHBOR_RANK_EXPR} AS neighbor_rank
    FROM (
        SELECT p.click_article_id AS item_i, q.click_article_id AS item_j,
            sum(CASE WHEN q.click_no > p.click_no THEN 1.0 ELSE 0.7 END * pow(0.9, abs(q.click_no - p.click_no) - 1)
                * exp(pow(0.7, abs(p.clicked - q.clicked))) * exp(pow(0.8, abs(p.created - q.created)))
                / ln(p.history_length + 1)) / sqrt(any_value(p.n_clicks * q.n_clicks)) AS sim
        FROM timed p JOIN timed q ON p.user_id = q.user_id AND p.click_article_id <> q.click_article_id
        GROUP BY ALL
    )
)"""

CONTENT_NEIGHBORS_CTE = f"""
content AS (
    SELECT *, {_NEIGHBOR_RANK_EXPR} AS neighbor_rank
    FROM (
        SELECT a.article_id AS item_i, b.article_id AS item_j, list_dot_product(a.embedding, b.embedding) AS sim
        FROM vectors a JOIN vectors b ON a.article_id <> b.article_id
    )
    QUALIFY neighbor_rank < 9
)"""

USER_HISTORY_PROFILES = f"""
WITH {HISTORY_CTE}, {HISTORY_PROFILES_CTE}
SELECT *, {minmax_sql("last_created_ts")} AS last_created_scaled FROM habits
"""

POPULAR_ARTICLES = f"WITH {HISTORY_CTE}, {POPULAR_CTE} SELECT * FROM popular WHERE popularity_rank < 500"

COCLICK_SIMILARITY = (
    f"WITH {HISTORY_CTE}, {PUBLISH_TIMES_CTE}, {COCLICKS_CTE} SELECT * FROM coclicks"
)

CONTENT_NEIGHBORS = f"WITH {VECTORS_CTE}, {CONTENT_NEIGHBORS_CTE} SELECT * FROM content"

COCLICK_LISTS = f"""
WITH {HISTORY_CTE}, {PUBLISH_TIMES_CTE}, {COCLICKS_CTE}, {VECTORS_CTE}, {CONTENT_NEIGHBORS_CTE}, {POPULAR_CTE}
FROM ({pad_with_popular_sql(neighbor_scores_sql("history", "coclicks", 20), "history", 300, 500)})
"""

CONTENT_LISTS = f"""
WITH {HISTORY_CTE}, {PUBLISH_TIMES_CTE}, {VECTORS_CTE}, {CONTENT_NEIGHBORS_CTE}, {POPULAR_CTE}
FROM ({pad_with_popular_sql(neighbor_scores_sql("history", "content", 9), "history", 500, 1000)})
"""

PADDED_LISTS = f"""
WITH {HISTORY_CTE}, {POPULAR_CTE}
FROM ({pad_with_popular_sql("(FROM recall_paths WHERE path_name = 'itemcf')", "history", 300, 500, "score")})
"""

COLD_START_LISTS = f"""
WITH {HISTORY_CTE}, {HISTORY_PROFILES_CTE}
{cold_start("(FROM recall_paths WHERE path_name = 'embedding')")}
"""

FUSED_LISTS = fuse_paths_sql("recall_paths")

LISTS_BY_PATH = """
SELECT path_name, user_id, count(*)::INT AS n_candidates,
    list(click_article_id ORDER BY score DESC, click_article_id) AS article_ids,
    list(score ORDER BY score DESC, click_article_id) AS scores
FROM recall_paths GROUP BY ALL
"""

HIT_RATE_CURVE = f"""
WITH {HISTORY_CTE},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY path_name, user_id ORDER BY score DESC, click_article_id) AS place
    FROM recall_paths LEFT JOIN targets USING (user_id)
)
SELECT path_name, topk::INT AS topk,
    count(DISTINCT user_id) FILTER (target IS NOT NULL) AS user_num,
    count(*) FILTER (click_article_id = target AND place <= topk) AS hit_num,
    round(hit_num * 100000 / nullif(user_num, 0)) / 100000 AS hit_rate
FROM ranked, range(10, 301, 10) depths(topk)
GROUP BY path_name, topk
"""


def _recall_metrics_sql(candidates_table: str, join_type: str = "JOIN") -> str:
    return f"""
    WITH {HISTORY_CTE}, {CANDIDATES_CTE},
    places AS (
        SELECT user_id, count(score) AS size, min(recall_rank + 1) FILTER (click_article_id = target) AS place
        FROM {candidates_table} {join_type} targets USING (user_id) GROUP BY user_id
    )
    SELECT topk, count(user_id) AS user_num, count(*) FILTER (place <= topk) AS hit_num,
        round(hit_num * 1000000 / greatest(user_num, 1)) / 1000000 AS hit_rate,
        round(avg(CASE WHEN place <= topk THEN 1 / place ELSE 0 END), 6) AS mrr,
        round(avg(CASE WHEN place <= topk THEN 1 / log2(place + 1) ELSE 0 END), 6) AS ndcg,
        coalesce(round(sum(size) * 100 / user_num) / 100, 0) AS avg_candidate_num
    FROM (VALUES (5), (10), (20), (50), (100), (200)) depths(topk) LEFT JOIN places ON true
    GROUP BY topk"""


RECALL_METRICS = _recall_metrics_sql("candidates")

COCLICK_RECALL_METRICS = _recall_metrics_sql(f"({COCLICK_LISTS})")

_PATHS = ("itemcf", "embedding", "cold_start")
_PATH_METRICS = " UNION ALL ".join(
    f"SELECT '{path_name}' AS path_name, * FROM ({_recall_metrics_sql(f'{path_name}_lists', 'RIGHT JOIN')})"
    for path_name in (*_PATHS, "fused")
)

PATH_COMPARISON = f"""
WITH itemcf_lists AS MATERIALIZED ({COCLICK_LISTS}),
embedding_lists AS MATERIALIZED ({CONTENT_LISTS}),
suitable AS (WITH {HISTORY_CTE}, {HISTORY_PROFILES_CTE} {cold_start("embedding_lists")}),
cold_start_lists AS MATERIALIZED ({top_candidates_sql("(SELECT user_id, click_article_id, score FROM suitable)", 300)}),
paths AS ({" UNION ALL BY NAME ".join(f"SELECT *, '{path_name}' AS path_name FROM {path_name}_lists" for path_name in _PATHS)}),
fused_lists AS ({fuse_paths_sql("paths", cold_start=1, embedding=1)})
{_PATH_METRICS}
"""

RECALL_DETAILS = f"""
WITH {HISTORY_CTE}, {CANDIDATES_CTE}
SELECT user_id, click_article_id, recall_rank::INT AS recall_rank, score,
    click_article_id IS NOT DISTINCT FROM target AS is_hit, own.category_id, own.created_at_ts, own.words_count,
    target AS target_article_id, wanted.category_id AS target_category_id
FROM candidates LEFT JOIN targets USING (user_id)
LEFT JOIN articles own ON own.article_id = click_article_id
LEFT JOIN articles wanted ON wanted.article_id = target
WHERE recall_rank < 10
"""

FUSION_WEIGHT_SWEEP = f"""
WITH {HISTORY_CTE},
grid AS (FROM (VALUES (0), (10), (50), (100)) a(embedding_pct), (VALUES (0), (10), (50), (100)) b(cold_start_pct)),
shares AS (
    SELECT *, {normalized_score_sql("(PARTITION BY user_id, path_name)")} AS share FROM recall_paths JOIN targets USING (user_id)
),
weighted AS (
    SELECT *, CASE path_name
        WHEN 'itemcf' THEN 1 WHEN 'embedding' THEN embedding_pct / 100 WHEN 'cold_start' THEN cold_start_pct / 100
    END AS weight
    FROM shares, grid
),
places AS (
    SELECT embedding_pct, cold_start_pct, click_article_id = target AS is_target,
        row_number() OVER (
            PARTITION BY embedding_pct, cold_start_pct, user_id
            ORDER BY round(sum(weight * share), 9) DESC, click_article_id) AS place
    FROM weighted WHERE weight > 0
    GROUP BY embedding_pct, cold_start_pct, user_id, click_article_id, target
),
users AS (SELECT count(DISTINCT user_id) AS user_num FROM shares)
SELECT embedding_pct, cold_start_pct, user_num,
    count(*) FILTER (place <= 5) AS hits_5,
    count(*) FILTER (place <= 50) AS hits_50,
    count(*) FILTER (place <= 200) AS hits_200,
    coalesce(sum(1 / place) FILTER (place <= 200) / user_num, 0) AS mrr_200
FROM grid LEFT JOIN (FROM places WHERE is_target) USING (embedding_pct, cold_start_pct), users
GROUP BY embedding_pct, cold_start_pct, user_num
"""
