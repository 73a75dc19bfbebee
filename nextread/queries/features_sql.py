"""DuckDB reference SQL for the feature queries."""

from nextread.columns import (
    ACTIVITY_COLS,
    CONTEXT_COLS,
    FEATURE_COLS,
    POPULARITY_COLS,
    SIMILARITY_COLS,
)
from nextread.queries.ingest_sql import MERGED_LOGS
from nextread.queries.shared_sql import (
    CANDIDATES_CTE,
    CONTEXT_COLUMNS,
    HISTORY_CTE,
    VECTORS_CTE,
    minmax_sql,
    ordered_clicks_sql,
)

_FEATURE_COLUMNS = ", ".join(FEATURE_COLS)
_LOG_TIME_SPAN_EXPR = "(SELECT max(click_timestamp) - min(click_timestamp) FROM clicks)"


def device_modes(clicks_table: str) -> str:
    """Return SQL for the per-user mode of each context column in `clicks_table`."""
    joins = " ".join(f"""LEFT JOIN (
            SELECT user_id, {col_name} FROM {clicks_table} WHERE {col_name} IS NOT NULL GROUP BY user_id, {col_name}
            QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, {col_name}) = 1
        ) USING (user_id)""" for col_name in CONTEXT_COLS)
    return f"SELECT * FROM (SELECT DISTINCT user_id FROM {clicks_table}) {joins}"


def _activity_levels_sql(key_col: str, output_cols: tuple[str, ...]) -> str:
    inverse_count_col, interval_col, level_col = output_cols
    return f"""
    SELECT {key_col}, n_clicks, {minmax_sql("1 / n_clicks")} AS {inverse_count_col}, {minmax_sql("gap")} AS {interval_col}, {inverse_count_col} + {interval_col} AS {level_col}
    FROM (
        SELECT {key_col}, count(*) AS n_clicks,
            CASE WHEN n_clicks = 1 THEN 1 ELSE coalesce(avg(step) / nullif(any_value(unit), 0), 0) END AS gap
        FROM (
            SELECT *, click_timestamp - lag(click_timestamp) OVER (PARTITION BY {key_col} ORDER BY click_timestamp) AS step
            FROM known
        )
        GROUP BY {key_col}
    )"""


def _profiles_cte(
    clicks_table: str = "history", time_unit: str = _LOG_TIME_SPAN_EXPR
) -> str:
    return f"""
    known AS (
        SELECT *, {time_unit} AS unit,
            coalesce({minmax_sql("click_timestamp")}, 0) AS clicked, coalesce({minmax_sql("created_at_ts")}, 0) AS created
        FROM {clicks_table} JOIN articles ON article_id = click_article_id
    ),
    activity AS ({_activity_levels_sql("user_id", ACTIVITY_COLS)}),
    heat AS ({_activity_levels_sql("click_article_id", POPULARITY_COLS)}),
    profiles AS (
        SELECT * EXCLUDE (n_clicks) FROM activity
        JOIN ({device_modes("known")}) USING (user_id)
        JOIN (
            SELECT user_id, avg(clicked) AS user_time_hob1, avg(created) AS user_time_hob2,
                coalesce(list(category_id ORDER BY category_id) FILTER (category_id IS NOT NULL), []) AS cate_list,
                avg(words_count) AS words_hbo
            FROM known GROUP BY user_id
        ) USING (user_id)
    )"""


def _recent_click_features_cte(n_recent: int) -> str:
    return f"""
    facts AS (SELECT * FROM articles FULL JOIN vectors USING (article_id)),
    compared AS (
        SELECT c.user_id, c.click_article_id, h.click_no - greatest(h.history_length - {n_recent}, 0) AS slot,
            list_dot_product(own.embedding, other.embedding) AS sim,
            abs(own.created_at_ts - other.created_at_ts) AS time_diff,
            abs(own.words_count - other.words_count) AS word_diff
        FROM recall_candidates c
        JOIN history h ON h.user_id = c.user_id AND h.click_no >= h.history_length - {n_recent}
        LEFT JOIN facts own ON own.article_id = c.click_article_id
        LEFT JOIN facts other ON other.article_id = h.click_article_id
    )"""


# All features for each candidate of `users`, plus the per-user row count after bucketed sampling.
_CANDIDATE_FEATURES_CTE = f"""
{CANDIDATES_CTE}, {VECTORS_CTE}, {_recent_click_features_cte(1)},
labeled AS (
    SELECT *, coalesce((click_article_id = target)::INT, -1) AS label FROM candidates JOIN users USING (user_id)
),
sizes AS (
    SELECT user_id, count(*) AS list_size, bool_or(label = 1) AS is_hit,
        1 + least(count(*) FILTER (label = 0 AND recall_rank < 10), 2)
          + least(count(*) FILTER (label = 0 AND recall_rank BETWEEN 10 AND 49), 3)
          + least(count(*) FILTER (label = 0 AND recall_rank BETWEEN 50 AND 99), 3)
          + least(count(*) FILTER (label = 0 AND recall_rank >= 100), 4) AS sample_size
    FROM labeled GROUP BY user_id
),
described AS (
    SELECT * REPLACE (recall_rank::INT AS recall_rank, {", ".join(f"coalesce({col_name}, 0) AS {col_name}" for col_name in POPULARITY_COLS)}),
        sim AS sim0, time_diff AS time_diff0, word_diff AS word_diff0,
        sim AS sim_max, sim AS sim_min, sim AS sim_sum, sim AS sim_mean,
        coalesce(list_contains(cate_list, category_id), false)::DOUBLE AS is_cat_hab
    FROM labeled JOIN sizes USING (user_id) JOIN compared USING (user_id, click_article_id)
    LEFT JOIN profiles USING (user_id) LEFT JOIN heat USING (click_article_id)
    LEFT JOIN articles ON article_id = click_article_id
)"""

_SEED_INDEPENDENT_FILTER = (
    "article_id IS NOT NULL AND (split_name <> 'train' OR label = 1)"
)
_SEED_INDEPENDENT_ROWS = f"""
SELECT user_id, click_article_id, split_name, label,
    (CASE split_name WHEN 'train' THEN sample_size ELSE list_size END)::INT AS sampled_rows, {_FEATURE_COLUMNS}
FROM described WHERE {_SEED_INDEPENDENT_FILTER}"""

_SPLIT_USERS_CTE = "users AS (FROM targets JOIN rank_user_split USING (user_id))"

USER_ACTIVITY = f"WITH {HISTORY_CTE}, {_profiles_cte()} FROM activity"

ARTICLE_POPULARITY = f"WITH {HISTORY_CTE}, {_profiles_cte()} FROM heat"

DEVICE_MODES = f"WITH {HISTORY_CTE} {device_modes('history')}"

USER_PROFILES = f"WITH {HISTORY_CTE}, {_profiles_cte()} FROM profiles"

_RECENT_CLICK_PIVOT_EXPRS = ", ".join(
    f"max({col_name}) FILTER (slot = {position}) AS {col_name}{position}"
    for col_name in ("sim", "time_diff", "word_diff")
    for position in range(3)
)

RECENT_CLICK_FEATURES = f"""
WITH {HISTORY_CTE}, {VECTORS_CTE}, {_recent_click_features_cte(3)}
SELECT user_id, click_article_id, {_RECENT_CLICK_PIVOT_EXPRS},
    max(sim) AS sim_max, min(sim) AS sim_min, sum(sim) AS sim_sum, avg(sim) AS sim_mean
FROM compared GROUP BY user_id, click_article_id
"""

ASSEMBLED_FEATURES = f"""
WITH {HISTORY_CTE}, {_profiles_cte()}, users AS (FROM targets), {_CANDIDATE_FEATURES_CTE}
SELECT user_id, click_article_id, label, {_FEATURE_COLUMNS} FROM described WHERE article_id IS NOT NULL
"""

FEATURES_BY_PATH = " UNION ALL ".join(
    f"""(
    WITH recall_candidates AS (SELECT user_id, click_article_id, score FROM recall_paths WHERE path_name = '{path_name}')
    SELECT '{path_name}' AS path_name, user_id, click_article_id, label, recent.* EXCLUDE (user_id, click_article_id),
        {", ".join(FEATURE_COLS[len(SIMILARITY_COLS):])}
    FROM ({ASSEMBLED_FEATURES}) JOIN ({RECENT_CLICK_FEATURES}) recent USING (user_id, click_article_id))"""
    for path_name in ("itemcf", "embedding", "cold_start")
)

OFFLINE_FEATURES = f"WITH {HISTORY_CTE}, {_profiles_cte()}, {_SPLIT_USERS_CTE}, {_CANDIDATE_FEATURES_CTE} {_SEED_INDEPENDENT_ROWS}"

ONLINE_FEATURES = f"""
WITH merged AS ({MERGED_LOGS}),
clicks AS (
    SELECT *, user_id IN (SELECT user_id FROM test_click_log) AS is_test FROM ({ordered_clicks_sql("merged")})
),
history AS (
    SELECT *, CASE WHEN is_test THEN user_clicks ELSE greatest(user_clicks - 1, 1) END AS history_length
    FROM clicks WHERE click_no < history_length
),
users AS (
    SELECT user_id, CASE WHEN is_test THEN 'test' ELSE 'train' END AS split_name,
        CASE WHEN NOT is_test THEN click_article_id END AS target
    FROM clicks WHERE click_no = user_clicks - 1
),
{_profiles_cte(time_unit="1")}, {_CANDIDATE_FEATURES_CTE} {_SEED_INDEPENDENT_ROWS}
"""

FULL_USER_FEATURES = f"""
WITH {HISTORY_CTE}, {_profiles_cte()}, {_SPLIT_USERS_CTE}, {_CANDIDATE_FEATURES_CTE}
SELECT user_id, click_article_id, is_hit::INT AS is_hit_context, label,
    (CASE WHEN is_hit THEN sample_size ELSE least(list_size, 10) END)::INT AS sampled_rows, {_FEATURE_COLUMNS}
FROM described WHERE split_name = 'train' AND (label = 1 OR (NOT is_hit AND recall_rank < 10))
"""

HOLDOUT_FEATURES = f"""
WITH clicks AS (
    SELECT * REPLACE (coalesce(split_name, 'train') AS split_name)
    FROM ({ordered_clicks_sql("train_click_log")}) LEFT JOIN rank_user_split USING (user_id)
    WHERE user_clicks > 1 OR split_name IS DISTINCT FROM 'val'
),
history AS (SELECT *, greatest(user_clicks - 1, 1) AS history_length FROM clicks WHERE click_no < history_length),
users AS (SELECT user_id, split_name, click_article_id AS target FROM clicks WHERE click_no = user_clicks - 1),
seen_rows AS (
    SELECT user_id, click_article_id, click_timestamp, {CONTEXT_COLUMNS} FROM history UNION ALL FROM test_click_log
),
seen AS ({ordered_clicks_sql("seen_rows")}),
{_profiles_cte("seen")}, {_CANDIDATE_FEATURES_CTE}
SELECT user_id, click_article_id, split_name, label, score, sim0, time_diff0, word_diff0,
    click_size, user_time_hob1, user_time_hob2, words_hbo, is_cat_hab
FROM described WHERE {_SEED_INDEPENDENT_FILTER}
"""
