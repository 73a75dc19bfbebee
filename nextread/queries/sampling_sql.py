"""DuckDB reference SQL for the labeling and sampling reports."""

from nextread.queries.shared_sql import CANDIDATES_CTE, HISTORY_CTE, SAMPLE_PROB_EXPR

LABELED_CANDIDATES = f"""
WITH {HISTORY_CTE}, {CANDIDATES_CTE},
listed AS (FROM targets JOIN rank_user_split USING (user_id)),
labeled AS (
    SELECT user_id, click_article_id, coalesce(split_name, 'test') AS split_name, score,
        recall_rank::INT AS recall_rank, coalesce((click_article_id = target)::INT, -1) AS label
    FROM candidates LEFT JOIN listed USING (user_id)
    WHERE target IS NOT NULL OR user_id IN (SELECT user_id FROM test_click_log)
)
SELECT *, bool_or(label = 1) OVER (PARTITION BY user_id) AS has_positive FROM labeled
"""

LABELED_LISTS = f"""
SELECT user_id, split_name, recall_rank // 1000 AS segment_no, count(*)::INT AS n_candidates,
    list(click_article_id ORDER BY recall_rank) AS article_ids,
    list(score ORDER BY recall_rank) AS scores,
    list(label ORDER BY recall_rank) AS labels
FROM ({LABELED_CANDIDATES}) GROUP BY ALL
"""


def _list_sizes_sql(labeled_table: str) -> str:
    return f"""
    SELECT user_id, split_name, count(*) AS n_rows, count(*) FILTER (label = 1) AS n_positive
    FROM {labeled_table} GROUP BY ALL"""


def _class_balance_sql(labeled_table: str) -> str:
    return f"""
    WITH users AS (
        SELECT split_name, n_rows AS size, CASE WHEN split_name <> 'test' THEN n_positive END AS positives
        FROM ({_list_sizes_sql(labeled_table)})
    )
    SELECT split_name, sum(size)::BIGINT AS n_rows, count(*) AS n_users,
        min(size) AS min_rows, avg(size) AS mean_rows, max(size) AS max_rows,
        sum(positives)::BIGINT AS positive_rows, positive_rows / n_rows AS positive_rate,
        sum((positives > 0)::INT)::BIGINT AS hit_users, n_users - hit_users AS miss_users,
        hit_users / n_users AS hit_share
    FROM users GROUP BY split_name"""


GROUP_SIZES = _list_sizes_sql("rank_features")

CLASS_BALANCE = _class_balance_sql("rank_features")

CANDIDATE_BALANCE = _class_balance_sql(f"({LABELED_CANDIDATES})")

METADATA_VIOLATIONS = """
SELECT user_id, click_article_id, rule_name
FROM (
    SELECT user_id, click_article_id, unnest([
        CASE WHEN sample_prob IS NULL OR isnan(sample_prob) THEN 'prob_missing'
            WHEN sample_prob <= 0 OR sample_prob > 1 THEN 'prob_out_of_range' END,
        CASE WHEN label = 1 AND neg_bucket IS DISTINCT FROM 'pos' THEN 'positive_bucket'
            WHEN label = 0 AND (neg_bucket IN ('top', 'mid', 'tail')) IS NOT TRUE THEN 'negative_bucket' END
    ]) AS rule_name
    FROM rank_features WHERE split_name = 'train'
)
WHERE rule_name IS NOT NULL
"""

SAMPLING_DIAGNOSTICS = f"""
WITH train AS (
    SELECT user_id, label, {SAMPLE_PROB_EXPR} AS prob, CASE WHEN label = 0 THEN recall_rank END AS depth,
        CASE WHEN neg_bucket IN ('pos', 'top', 'mid', 'tail') THEN neg_bucket ELSE 'other' END AS bucket_name
    FROM rank_features WHERE split_name = 'train'
)
SELECT bucket_name, count(user_id) AS n_rows, count(DISTINCT user_id) AS n_users,
    count(*) FILTER (label = 1) AS positive_rows, n_rows / nullif((SELECT count(*) FROM train), 0) AS row_share,
    min(prob) AS prob_min, avg(prob) AS prob_mean, max(prob) AS prob_max,
    min(depth) AS rank_min, avg(depth) AS rank_mean, max(depth) AS rank_max
FROM (VALUES ('pos'), ('top'), ('mid'), ('tail'), ('other')) buckets(bucket_name) LEFT JOIN train USING (bucket_name)
GROUP BY bucket_name
"""

NEGATIVE_DEPTHS = """
SELECT split_name, bucket_name, first_rank,
    count(*) FILTER (recall_rank >= first_rank AND recall_rank <= coalesce(last_rank, recall_rank)) AS n_negatives,
    n_negatives / count(*) AS negative_share
FROM rank_features,
    (VALUES ('top', 0, 9), ('mid', 10, 49), ('deep', 50, 99), ('tail', 100, NULL))
        buckets(bucket_name, first_rank, last_rank)
WHERE label = 0
GROUP BY split_name, bucket_name, first_rank
"""
