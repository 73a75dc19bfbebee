"""DuckDB reference SQL for the audit and encoding queries."""

from nextread.columns import DENSE_COLS, SPARSE_COLS
from nextread.queries.shared_sql import (
    HISTORY_CTE,
    SAMPLE_PROB_EXPR,
    ordered_clicks_sql,
)


def _unpivot_sql(columns: tuple[str, ...], value_type: str) -> str:
    """Return a subquery that unpivots `columns` of `rank_features` into one row per input row and column."""
    return f"""(
    SELECT user_id, click_article_id, split_name, unnest({list(columns)}) AS feature_name,
        unnest(range({len(columns)})) AS place, unnest([{", ".join(columns)}]::{value_type}[]) AS x
    FROM rank_features)"""


_DENSE_VALUES_CTE = f"numbers AS (SELECT *, CASE WHEN isfinite(x) THEN x END AS usable FROM {_unpivot_sql(DENSE_COLS, 'DOUBLE')})"

_SCALED_CTE = f"""
{_DENSE_VALUES_CTE},
scaled AS (
    SELECT *, (usable - low) / CASE WHEN high = low THEN 1 ELSE high - low END AS value
    FROM numbers LEFT JOIN (
        SELECT feature_name, min(usable) AS low, max(usable) AS high
        FROM numbers WHERE split_name = 'train' GROUP BY ALL
    ) USING (feature_name)
)"""

_VOCABULARY_CTE = f"""
{HISTORY_CTE},
users AS (SELECT user_id, split_name, count(*) AS n_rows FROM rank_features GROUP BY ALL),
readings AS (
    SELECT user_id, split_name, click_article_id, click_no
    FROM users JOIN history USING (user_id) WHERE split_name <> 'test'
    UNION ALL
    SELECT user_id, split_name, click_article_id, click_no
    FROM users JOIN ({ordered_clicks_sql("test_click_log")}) USING (user_id) WHERE split_name = 'test'
),
ids AS (SELECT *, coalesce(x, 0) AS feature_value FROM {_unpivot_sql(SPARSE_COLS, "BIGINT")}),
mentions AS (
    SELECT split_name, feature_name, feature_value FROM ids
    UNION SELECT split_name, 'click_article_id', click_article_id FROM readings
),
vocabulary AS (
    SELECT feature_name, feature_value,
        row_number() OVER (PARTITION BY feature_name ORDER BY feature_value)
            + (feature_name = 'click_article_id')::INT AS vocab_index
    FROM mentions WHERE split_name = 'train' AND NOT (feature_name = 'click_article_id' AND feature_value = 0)
),
indexed_readings AS (
    FROM readings LEFT JOIN vocabulary ON feature_name = 'click_article_id' AND feature_value = click_article_id
),
sequences AS (
    SELECT user_id, split_name, coalesce(indexes, []) AS indexes, list_resize([]::BIGINT[], 50, 0) AS zeros
    FROM users LEFT JOIN (
        SELECT user_id, list(coalesce(vocab_index, (click_article_id <> 0)::INT) ORDER BY click_no) AS indexes
        FROM indexed_readings GROUP BY user_id
    ) USING (user_id)
),
padded AS (
    SELECT user_id, split_name, len(indexes)::INT AS history_length,
        (zeros || indexes)[-50:] AS recent_right, (indexes || zeros)[:50] AS earliest_left
    FROM sequences
)"""

_LOG_GAP_EXPRS = ", ".join(
    f"CASE WHEN isfinite({name}) THEN ln(1 + greatest({name}::DOUBLE, 0)) ELSE 0 END AS {name}_log1p"
    for name in ("time_diff0", "word_diff0", "time_diff_mean", "article_time_diff_mean")
)

RANK_SCORE_FEATURES = f"""
SELECT user_id, click_article_id, 1 / (r + 1) AS rank_recip, ln(1 + r) AS rank_log1p, r / 199 AS rank_pct200,
    len(list_filter([0, 1, 2, 3, 4, 5, 10, 20, 50, 100, 200], lambda edge: edge < r))::INT AS rank_bucket,
    CASE WHEN max(s) OVER own > min(s) OVER own
        THEN coalesce((s - avg(s) OVER own) / (stddev_samp(s) OVER own + 0.000001), 0) ELSE 0 END AS score_user_z,
    coalesce((s - min(s) OVER own) / (max(s) OVER own - min(s) OVER own + 0.000001), 0) AS score_user_minmax,
    coalesce(max(s) OVER own - s, 0) AS score_gap_top,
    {_LOG_GAP_EXPRS}
FROM (
    SELECT *, greatest(coalesce(recall_rank, 0), 0)::DOUBLE AS r, CASE WHEN isfinite(score) THEN score END AS s
    FROM rank_features
)
WINDOW own AS (PARTITION BY user_id)
"""

FEATURE_HEALTH = f"""
WITH {_DENSE_VALUES_CTE}
SELECT split_name, feature_name, count(*) FILTER (x IS NULL) AS null_count, count(*) FILTER (isnan(x)) AS nan_count,
    count(*) FILTER (isinf(x)) AS inf_count, count(usable) AS finite_count, min(usable) AS min_value,
    max(usable) AS max_value, avg(usable) AS mean_value, stddev_samp(usable) AS std_value
FROM numbers GROUP BY ALL
"""

EXACT_QUARTILES = f"""
WITH {_DENSE_VALUES_CTE}
SELECT split_name, feature_name, count(*) AS finite_count,
    quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75
FROM numbers WHERE isfinite(x) GROUP BY ALL
"""

SCALED_FEATURES = f"""
WITH {_SCALED_CTE}
SELECT user_id, click_article_id, split_name,
    {", ".join(f"max(value) FILTER (feature_name = '{name}') AS {name}" for name in DENSE_COLS)}
FROM scaled GROUP BY user_id, click_article_id, split_name
"""

VOCABULARY_OF_ALL_SPLITS = f"""
WITH {_VOCABULARY_CTE},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY feature_name ORDER BY feature_value)
        - (feature_name <> 'click_article_id')::INT AS vocab_index
    FROM (SELECT feature_name, feature_value FROM mentions UNION SELECT 'user_id', user_id FROM users)
)
SELECT *, max(vocab_index) OVER (PARTITION BY feature_name) + 1 AS vocab_size FROM numbered
"""

TRAIN_VOCABULARY = f"""
WITH {_VOCABULARY_CTE}
SELECT *, max(vocab_index) OVER (PARTITION BY feature_name) + 1 AS vocab_size FROM vocabulary
"""

VOCABULARY_SIZES = f"""
WITH {_VOCABULARY_CTE}
SELECT feature_name, count(*) AS n_values, max(vocab_index) + 1 AS vocab_size FROM vocabulary GROUP BY feature_name
"""

ENCODED_HISTORIES = f"WITH {_VOCABULARY_CTE} FROM padded"

VOCABULARY_OVERLAP = f"""
WITH seen AS (
    SELECT feature_name, x, bool_or(split_name = 'train') AS in_train, bool_or(split_name = 'val') AS in_val
    FROM {_unpivot_sql(("user_id", *SPARSE_COLS), "BIGINT")} WHERE x IS NOT NULL GROUP BY ALL
)
SELECT feature_name, count(*) FILTER (in_train) AS train_unique, count(*) FILTER (in_val) AS val_unique,
    count(*) FILTER (in_train AND in_val) AS overlap_count, val_unique - overlap_count AS val_only_count,
    val_only_count / nullif(val_unique, 0) AS val_only_rate
FROM unnest({["user_id", *SPARSE_COLS]}) names(feature_name) LEFT JOIN seen USING (feature_name)
GROUP BY feature_name
"""

OOV_RATES = f"""
WITH {_VOCABULARY_CTE},
entries AS (
    SELECT split_name, feature_name, 1 AS weight, vocab_index
    FROM ids LEFT JOIN vocabulary USING (feature_name, feature_value)
    UNION ALL
    SELECT split_name, 'history', CASE WHEN click_article_id <> 0 THEN n_rows ELSE 0 END, vocab_index
    FROM users LEFT JOIN indexed_readings USING (user_id, split_name)
)
SELECT split_name, feature_name, sum(weight)::BIGINT AS n_values,
    sum(CASE WHEN vocab_index IS NULL THEN weight ELSE 0 END)::BIGINT AS n_unknown,
    n_unknown / greatest(n_values, 1) AS unknown_rate
FROM entries GROUP BY split_name, feature_name
"""

MODEL_INPUTS = f"""
WITH {_VOCABULARY_CTE}, {_SCALED_CTE},
sparse AS (
    SELECT user_id, click_article_id,
        list(coalesce(vocab_index, (feature_name = 'click_article_id')::INT) ORDER BY place) AS sparse_ids
    FROM ids LEFT JOIN vocabulary USING (feature_name, feature_value) GROUP BY ALL
),
dense AS (
    SELECT user_id, click_article_id, list(coalesce(value, 0)::FLOAT ORDER BY place) AS dense_values
    FROM scaled GROUP BY ALL
)
SELECT user_id AS query_id, click_article_id, split_name, nullif(label, -1) AS label,
    bool_or(label = 1) OVER (PARTITION BY user_id) AS is_hit, sparse_ids, dense_values,
    recent_right AS history_ids, ({SAMPLE_PROB_EXPR})::FLOAT AS sample_prob
FROM rank_features JOIN sparse USING (user_id, click_article_id) JOIN dense USING (user_id, click_article_id)
JOIN padded USING (user_id, split_name)
"""
