"""DuckDB reference SQL for the ingest queries."""

from nextread.columns import CATALOG_COLS, CLICK_KEYS, CONTEXT_COLS
from nextread.queries.shared_sql import (
    CONTEXT_COLUMNS,
    CONTEXT_SORT_KEYS,
    VECTORS_CTE,
    minmax_sql,
    ordered_clicks_sql,
)

_PARSED_FIELD_EXPRS = ", ".join(
    f"CASE WHEN status = 'ok' THEN try_cast(fields[{position}] AS {'BIGINT' if col_name in CLICK_KEYS else 'INT'}) END AS {col_name}"
    for position, col_name in enumerate((*CLICK_KEYS, *CONTEXT_COLS), 1)
)

PARSED_LINES = f"""
WITH unframed AS (
    SELECT *, regexp_replace(regexp_replace(line_text, '^' || chr(65279), ''), chr(13) || '$', '') AS text
    FROM click_csv_lines
),
judged AS (
    SELECT *, string_split(text, ',') AS fields,
        CASE
            WHEN starts_with(text, 'user_id,') THEN 'header'
            WHEN len(fields) <> 9 THEN 'bad_field_count'
            WHEN list_bool_and(list_transform(fields, lambda field, place:
                regexp_full_match(field, CASE WHEN place <= 3 THEN '[0-9]{{1,18}}' ELSE '[0-9]{{0,9}}' END)))
            THEN 'ok'
            ELSE 'bad_value'
        END AS status
    FROM unframed
)
SELECT line_id, file_name, status, {_PARSED_FIELD_EXPRS} FROM judged
"""

MERGED_DELIVERY = f"""
WITH versions AS (
    SELECT * EXCLUDE (click_no, user_clicks) FROM ({ordered_clicks_sql("train_click_log")})
    UNION ALL BY NAME
    SELECT * EXCLUDE (file_name, status) FROM ({PARSED_LINES}) WHERE status = 'ok'
)
SELECT * FROM versions
QUALIFY row_number() OVER (PARTITION BY user_id, click_article_id, click_timestamp ORDER BY line_id NULLS FIRST) = 1
"""

MERGED_LOGS = f"""
SELECT user_id, click_article_id, click_timestamp, {CONTEXT_COLUMNS}, log_name, count(*) OVER click AS copies
FROM (SELECT *, 'train' AS log_name FROM train_click_log UNION ALL SELECT *, 'test' FROM test_click_log)
WINDOW click AS (PARTITION BY user_id, click_article_id, click_timestamp)
QUALIFY row_number() OVER (click ORDER BY log_name DESC, {CONTEXT_SORT_KEYS}) = 1
"""

UNIT_VECTORS = f"""
WITH {VECTORS_CTE}
SELECT article_id, is_usable, norm, embedding FROM raw_vectors LEFT JOIN vectors USING (article_id)
"""

ARTICLE_ATTRIBUTES = f"""
SELECT article_id AS click_article_id, category_id, words_count, created_at_ts,
    {minmax_sql("created_at_ts")} AS created_scaled
FROM articles
"""

_COLUMN_RANGES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{col_name}' AS column_name, min({col_name})::BIGINT AS min_value,
        max({col_name})::BIGINT AS max_value, typeof(min({col_name})) AS declared FROM {table}"""
    for table, col_names in (
        ("train_click_log", (*CLICK_KEYS, *CONTEXT_COLS)),
        ("articles", ("article_id", *CATALOG_COLS)),
    )
    for col_name in col_names
)

NARROW_TYPES = f"""
SELECT * EXCLUDE (declared),
    CASE
        WHEN min_value IS NULL AND declared = 'INTEGER' THEN 'int'
        WHEN min_value > -128 AND max_value < 127 THEN 'tinyint'
        WHEN min_value > -32768 AND max_value < 32767 THEN 'smallint'
        WHEN min_value > -2147483648 AND max_value < 2147483647 THEN 'int'
        ELSE 'bigint'
    END AS narrow_type
FROM ({_COLUMN_RANGES})
"""

LOG_COVERAGE = " UNION ALL ".join(f"""(
    WITH clicks AS (SELECT DISTINCT user_id, click_article_id, click_timestamp FROM {log_name}_click_log),
    clicked AS (SELECT DISTINCT click_article_id AS article_id FROM clicks)
    SELECT '{log_name}' AS log_name,
        (SELECT count(*) FROM {log_name}_click_log) AS n_rows,
        (SELECT count(*) FROM clicks) AS n_clicks,
        (SELECT count(DISTINCT user_id) FROM clicks) AS n_users,
        (SELECT count(*) FROM (SELECT user_id FROM clicks GROUP BY ALL HAVING count(*) = 1)) AS one_click_users,
        (SELECT count(DISTINCT user_id) FROM train_click_log SEMI JOIN test_click_log USING (user_id)) AS shared_users,
        (SELECT count(*) FROM clicked) AS clicked_articles,
        (SELECT count(*) FROM clicked ANTI JOIN articles USING (article_id)) AS unknown_articles,
        (SELECT count(*) FROM clicked ANTI JOIN articles_emb USING (article_id)) AS vectorless_articles,
        (SELECT count(*) FROM articles ANTI JOIN clicked USING (article_id)) AS unclicked_articles
    )""" for log_name in ("train", "test"))
