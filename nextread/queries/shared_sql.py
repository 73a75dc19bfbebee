"""Common table expressions and helpers shared by the DuckDB reference queries."""

from nextread.columns import CONTEXT_COLS

CONTEXT_COLUMNS = ", ".join(CONTEXT_COLS)
CONTEXT_SORT_KEYS = ", ".join(f"{col_name} NULLS LAST" for col_name in CONTEXT_COLS)


def ordered_clicks_sql(clicks_table: str) -> str:
    """Return SQL that deduplicates `clicks_table` and numbers each user's clicks chronologically."""
    return f"""
    SELECT *,
        row_number() OVER (PARTITION BY user_id ORDER BY click_timestamp, click_article_id) - 1 AS click_no,
        count(*) OVER (PARTITION BY user_id) AS user_clicks
    FROM (
        SELECT * FROM {clicks_table}
        QUALIFY row_number() OVER (
            PARTITION BY user_id, click_article_id, click_timestamp ORDER BY {CONTEXT_SORT_KEYS}) = 1
    )"""


def minmax_sql(expr: str, window: str = "()") -> str:
    """Return a SQL expression that min-max scales `expr` over `window`, yielding NULL if `expr` is constant."""
    min_expr = f"min({expr}) OVER {window}"
    max_expr = f"max({expr}) OVER {window}"
    return f"(({expr}) - {min_expr}) / nullif({max_expr} - {min_expr}, 0)"


CLICK_LOGS_UNION = "(FROM train_click_log UNION ALL FROM test_click_log)"

HISTORY_CTE = f"""
clicks AS ({ordered_clicks_sql("train_click_log")}),
history AS (SELECT *, user_clicks - 1 AS history_length FROM clicks WHERE click_no < user_clicks - 1),
targets AS (
    SELECT user_id, click_article_id AS target FROM clicks WHERE user_clicks > 1 AND click_no = user_clicks - 1
)"""

CANDIDATES_CTE = """
candidates AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, click_article_id) - 1 AS recall_rank
    FROM recall_candidates
)"""

VECTORS_CTE = """
raw_vectors AS (
    SELECT article_id, v,
        len(list_filter(v, lambda x: isfinite(x))) = len(v) AND len(list_filter(v, lambda x: x <> 0)) > 0 AS is_usable
    FROM (SELECT article_id, list_value(*COLUMNS('^emb_'))::DOUBLE[] AS v FROM articles_emb)
),
vectors AS MATERIALIZED (
    SELECT article_id, norm, list_transform(v, lambda x: x / norm) AS embedding
    FROM (SELECT *, sqrt(list_sum(list_transform(v, lambda x: x * x))) AS norm FROM raw_vectors WHERE is_usable)
)"""

SAMPLE_PROB_EXPR = "CASE WHEN isfinite(sample_prob) THEN greatest(least(sample_prob, 1), 0.0001) ELSE 1 END"
