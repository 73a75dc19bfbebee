"""DuckDB reference SQL for the click queries."""

from nextread.queries.shared_sql import (
    CLICK_LOGS_UNION,
    CONTEXT_COLUMNS,
    HISTORY_CTE,
    ordered_clicks_sql,
)

_CLICK_COLUMNS = "user_id, click_article_id, click_timestamp"
_CLICK_ROLE_EXPR = "CASE WHEN click_no = user_clicks - 1 THEN 'target' ELSE 'history' END AS click_role"

HISTORY_AND_TARGETS = f"""
WITH {HISTORY_CTE}
SELECT {_CLICK_COLUMNS}, click_no::INT AS click_no, {_CLICK_ROLE_EXPR}, {CONTEXT_COLUMNS} FROM clicks WHERE user_clicks > 1
"""

HISTORY_AND_TARGETS_OF_ALL_USERS = f"""
WITH {HISTORY_CTE}
SELECT {_CLICK_COLUMNS}, click_no::INT AS click_no, {_CLICK_ROLE_EXPR} FROM clicks
UNION ALL
SELECT {_CLICK_COLUMNS}, 0, 'history' FROM clicks WHERE user_clicks = 1
"""

CLICKS_BY_SPLIT = f"""
WITH {HISTORY_CTE}
SELECT {_CLICK_COLUMNS}, split_name, {_CLICK_ROLE_EXPR} FROM clicks JOIN rank_user_split USING (user_id) WHERE user_clicks > 1
"""

USER_FOLDS = """
SELECT user_id, ((row_number() OVER (ORDER BY user_id) - 1) % 5)::INT AS fold_no
FROM (SELECT DISTINCT user_id FROM rank_features WHERE split_name = 'train')
"""

CLICK_SEQUENCES = f"""
SELECT user_id, count(*)::INT AS n_clicks,
    list(click_article_id ORDER BY click_no) AS article_ids,
    list(click_timestamp ORDER BY click_no) AS click_times
FROM ({ordered_clicks_sql(CLICK_LOGS_UNION)})
GROUP BY user_id
"""

ARTICLE_AUDIENCES = f"""
SELECT *, row_number() OVER readers - 1 AS reader_no, click_timestamp - lag(click_timestamp) OVER readers AS gap_ms
FROM (SELECT DISTINCT {_CLICK_COLUMNS} FROM train_click_log)
WINDOW readers AS (PARTITION BY click_article_id ORDER BY click_timestamp, user_id)
"""

HISTORY_LENGTHS = f"""
WITH {HISTORY_CTE},
lengths AS (SELECT count(*)::INT AS history_length FROM history GROUP BY user_id)
SELECT history_length, count(*) AS n_users,
    sum(count(*)) OVER (ORDER BY history_length) / sum(count(*)) OVER () AS cumulative_share,
    (SELECT avg(history_length) FROM lengths) AS mean_length,
    (SELECT median(history_length) FROM lengths) AS median_length
FROM lengths
GROUP BY history_length
"""
