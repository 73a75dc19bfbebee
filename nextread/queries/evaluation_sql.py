"""DuckDB reference SQL for the evaluation queries."""

from nextread.queries.shared_sql import SAMPLE_PROB_EXPR, minmax_sql


def _softplus_sql(expr: str) -> str:
    return f"(greatest({expr}, 0) + ln(1 + exp(-abs({expr}))))"


def _neg_log_softmax_sql(column: str) -> str:
    """Return SQL for the negative log-softmax of `column` over the window `own`, given its maximum as `peak_<column>`."""
    return f"peak_{column} - {column} + ln(sum(exp({column} - peak_{column})) OVER own)"


def _auc_sql(table: str, group_keys: str) -> str:
    return f"""
    SELECT {group_keys}, avg((sign(p.pred_score - n.pred_score) + 1) / 2) AS auc
    FROM (FROM {table} WHERE label = 1) p JOIN (FROM {table} WHERE label = 0) n USING ({group_keys})
    GROUP BY ALL"""


def _logit_scores_cte(table: str, partition_by: str) -> str:
    return f"""
    readings AS (
        SELECT *, z1 - z0 AS diff_score, z1 AS click_score, 1 / (1 + exp(z0 - z1)) AS calibration_score,
            coalesce({minmax_sql("z1 - z0", f"(PARTITION BY {partition_by})")}, z1 - z0) AS ranking_score,
            gate * ranking_score + (1 - gate) * calibration_score AS fusion_score,
            (ranking_score + calibration_score) / 2 AS even_fusion_score
        FROM {table}
    )"""


def _ranks_cte(score_modes: tuple[str, ...]) -> str:
    return f"""
    places AS (
        SELECT *, row_number() OVER (
            PARTITION BY epoch_no, score_mode, user_id ORDER BY round(value, 9) DESC, click_article_id) AS place
        FROM (
            SELECT *, unnest({list(score_modes)}) AS score_mode,
                unnest([{", ".join(f"{mode}_score" for mode in score_modes)}]) AS value
            FROM readings
        )
    )"""


_USER_METRICS_CTE = """
used AS (FROM model_scores WHERE label IS NOT NULL AND isfinite(pred_score)),
placed AS (
    SELECT *, sum(label) OVER (PARTITION BY model_name, user_id) AS positives,
        row_number() OVER (PARTITION BY model_name, user_id ORDER BY pred_score DESC, click_article_id) AS place,
        CASE WHEN place <= 5 THEN 1 / log2(place + 1) ELSE 0 END AS discount
    FROM used
),
user_metrics AS (
    SELECT model_name, user_id, count(*)::INT AS n_rows, sum(label)::INT AS n_positive,
        (min(place) FILTER (label = 1))::INT AS first_positive_rank,
        CASE WHEN first_positive_rank <= 5 THEN 1 ELSE 0 END AS hit5,
        coalesce(hit5 / first_positive_rank, 0) AS rr5,
        coalesce(sum(label * shared) / sum(discount) FILTER (place <= positives), 0) AS ndcg5
    FROM (SELECT *, avg(discount) OVER (PARTITION BY model_name, user_id, pred_score) AS shared FROM placed)
    GROUP BY model_name, user_id
)"""

MODEL_AUC = f"""
WITH {_USER_METRICS_CTE}
FROM (
    SELECT model_name,
        count(*) FILTER (label = 1 AND isfinite(pred_score)) AS n_positive,
        count(*) FILTER (label = 0 AND isfinite(pred_score)) AS n_negative,
        count(*) - n_positive - n_negative AS n_skipped
    FROM model_scores GROUP BY model_name
) LEFT JOIN ({_auc_sql("used", "model_name")}) USING (model_name)
"""

USER_METRICS = f"WITH {_USER_METRICS_CTE} FROM user_metrics"

METRICS_AT_K = f"""
WITH {_USER_METRICS_CTE},
cut AS (
    SELECT *, discount * (place <= topk)::INT AS gain,
        avg(discount * (place <= topk)::INT) OVER (PARTITION BY model_name, topk, user_id, pred_score) AS shared
    FROM placed, (VALUES (1), (2), (3), (4), (5)) depths(topk)
),
users AS (
    SELECT model_name, topk, min(place) FILTER (label = 1 AND place <= topk) AS found,
        coalesce(sum(label * shared) / sum(gain) FILTER (place <= positives), 0) AS ndcg
    FROM cut GROUP BY model_name, topk, user_id
)
SELECT model_name, topk, count(*) AS user_count, avg(ndcg) AS ndcg, avg(coalesce(1 / found, 0)) AS mrr,
    count(found) / count(*) AS hit_rate
FROM users GROUP BY ALL
"""

FULL_AND_HIT_METRICS = f"""
WITH {_USER_METRICS_CTE},
members AS (
    SELECT *, 'full' AS slice_name FROM user_metrics UNION ALL SELECT *, 'hit' FROM user_metrics WHERE n_positive > 0
),
sliced AS (FROM used JOIN members USING (model_name, user_id)),
slices AS (SELECT DISTINCT model_name, unnest(['full', 'hit']) AS slice_name FROM used)
SELECT model_name, slice_name, count(user_id) AS user_count, count(*) FILTER (n_positive > 0) AS pos_user_count,
    any_value(auc) AS auc, avg(ndcg5) AS ndcg5, avg(rr5) AS mrr5, avg(hit5) AS hr5
FROM slices LEFT JOIN members USING (model_name, slice_name)
LEFT JOIN ({_auc_sql("sliced", "model_name, slice_name")}) USING (model_name, slice_name)
GROUP BY model_name, slice_name
"""

WEIGHTED_BLEND = f"""
WITH finite AS (FROM model_scores WHERE isfinite(pred_score)),
blend AS (
    SELECT user_id, click_article_id, a.label,
        0.3 * coalesce({minmax_sql("a.pred_score")}, 1) + 0.4 * coalesce({minmax_sql("b.pred_score")}, 1)
            + 0.3 * coalesce({minmax_sql("c.pred_score")}, 1) AS pred_score
    FROM (FROM finite WHERE model_name = 'ranker') a
    JOIN (FROM finite WHERE model_name = 'classifier') b USING (user_id, click_article_id)
    JOIN (FROM finite WHERE model_name = 'attention') c USING (user_id, click_article_id)
)
SELECT *,
    (row_number() OVER (PARTITION BY user_id ORDER BY round(pred_score, 9) DESC, click_article_id))::INT AS pred_rank
FROM blend WHERE label IS NOT NULL
"""

_LABELED_CTE = f"""
labeled AS (
    SELECT *, z1 - z0 AS margin, {_softplus_sql("(z1 - z0) * (1 - 2 * label)")} AS entropy
    FROM model_logits WHERE label IS NOT NULL
)"""

LOGIT_SCORES = f"""
WITH {_logit_scores_cte("model_logits", "epoch_no, label IS NULL")}
SELECT user_id, click_article_id, epoch_no, COLUMNS('_score$') FROM readings
"""

LOGIT_SUMMARY = f"""
WITH {_LABELED_CTE}
SELECT epoch_no, count(*) AS n_rows, avg(z0) AS z0_mean, avg(z1) AS z1_mean,
    min(margin) AS diff_min, max(margin) AS diff_max, avg(1 / (1 + exp(-margin))) AS click_prob_mean,
    avg(gate) AS gate_mean, stddev_pop(gate) AS gate_std, min(gate) AS gate_min, max(gate) AS gate_max,
    avg((gate > 0.5)::INT) AS gate_above_half
FROM labeled GROUP BY epoch_no
"""

BEST_EPOCHS = f"""
WITH {_LABELED_CTE}, {_logit_scores_cte("labeled", "epoch_no")}, {_ranks_cte(("diff", "click", "fusion"))},
users AS (
    SELECT epoch_no, score_mode, min(place) FILTER (label = 1) AS found,
        CASE WHEN found <= 5 THEN 1 / found ELSE 0 END AS gain
    FROM places GROUP BY epoch_no, score_mode, user_id
),
epochs AS (
    SELECT epoch_no, score_mode, avg(gain) AS full_mrr5, avg(sign(gain)) AS full_hr5,
        avg(gain) FILTER (found IS NOT NULL) AS hit_mrr5, avg(sign(gain)) FILTER (found IS NOT NULL) AS hit_hr5
    FROM users GROUP BY ALL
)
SELECT *,
    row_number() OVER (PARTITION BY score_mode ORDER BY round(coalesce(hit_mrr5, 0), 9) DESC, epoch_no) = 1 AS is_best
FROM epochs
"""

_PAIRS_CTE = f"""
pairs AS (
    SELECT epoch_no, user_id, greatest(1 / (n.recall_rank + 1), 0.0001) AS weight,
        {_softplus_sql("n.margin - p.margin")} AS loss
    FROM (FROM labeled WHERE label = 1) p JOIN (FROM labeled WHERE label = 0) n USING (epoch_no, user_id)
)"""

GATED_PAIRWISE_LOSS = f"""
WITH {_LABELED_CTE}, {_PAIRS_CTE},
users AS (SELECT epoch_no, user_id, avg(loss) AS loss FROM pairs GROUP BY ALL),
epochs AS (SELECT epoch_no, avg(entropy) AS calib_loss, avg(gate) AS gate_mean FROM labeled GROUP BY ALL)
SELECT epoch_no, count(user_id) AS pair_users, coalesce(avg(loss), 0) AS rank_loss, calib_loss, gate_mean,
    gate_mean * rank_loss + (1 - gate_mean) * calib_loss AS total_loss
FROM epochs LEFT JOIN users USING (epoch_no)
GROUP BY epoch_no, calib_loss, gate_mean
"""

# Covers only the columns that don't depend on random sampling.
RANK_WEIGHTED_LOSS = f"""
WITH {_LABELED_CTE}, {_PAIRS_CTE}
FROM (
    SELECT epoch_no, user_id, sum(label)::INT AS n_positive, sum(1 - label)::INT AS n_negative,
        least(n_negative, 80) AS negatives_used
    FROM labeled GROUP BY epoch_no, user_id
) JOIN (
    SELECT epoch_no, user_id, sum(weight * loss) / sum(weight) AS full_loss FROM pairs GROUP BY ALL
) USING (epoch_no, user_id)
"""

_SOFTMAX_COLUMNS = ("z0", "z1", "margin", "corrected")

_LISTWISE_LOSSES_CTE = f"""
{_LABELED_CTE},
peaks AS (
    SELECT *, {", ".join(f"max({column}) OVER own AS peak_{column}" for column in _SOFTMAX_COLUMNS)}
    FROM (SELECT *, (margin - ln({SAMPLE_PROB_EXPR})) / 0.8 AS corrected FROM labeled)
    WINDOW own AS (PARTITION BY epoch_no, user_id)
),
surprises AS (
    SELECT *, {", ".join(f"{_neg_log_softmax_sql(column)} AS on_{column}" for column in _SOFTMAX_COLUMNS)}
    FROM peaks WINDOW own AS (PARTITION BY epoch_no, user_id)
),
lists AS (
    SELECT epoch_no, count(*) AS size, sum(label) AS positives, avg(entropy) AS entropy,
        avg(on_margin) FILTER (label = 1) AS plain, avg(on_corrected) FILTER (label = 1) AS corrected,
        sum(label * on_z1) AS clicked, sum((1 - label) * on_z0) AS skipped
    FROM surprises GROUP BY epoch_no, user_id
),
variants AS (
    SELECT *, CASE WHEN positives > 0 THEN 1 ELSE 0.3::DOUBLE END AS weight,
        unnest(['plain', 'balanced']) AS loss_variant,
        unnest([
            (clicked + skipped) / size, clicked / greatest(positives, 1) + skipped / greatest(size - positives, 1)
        ]) AS loss
    FROM lists
)"""

QUERY_SOFTMAX_LOSS = f"""
WITH {_LISTWISE_LOSSES_CTE}
SELECT epoch_no, count(plain) AS n_users, coalesce(avg(plain), 0) AS plain_loss,
    coalesce(avg(corrected), 0) AS corrected_loss, sum(entropy * size) / sum(size) AS binary_loss
FROM lists GROUP BY epoch_no
"""

GROUP_SOFTMAX_LOSS = f"""
WITH {_LISTWISE_LOSSES_CTE}
SELECT epoch_no, loss_variant, sum(loss * size) / sum(size) AS group_loss, sum(entropy * size) / sum(size) AS ce_loss,
    (group_loss + ce_loss) / 2 AS total_loss
FROM variants GROUP BY epoch_no, loss_variant
"""

FULL_USER_LOSS = f"""
WITH {_LISTWISE_LOSSES_CTE}
SELECT epoch_no, loss_variant, sum(weight) AS weight_sum, sum(loss * weight) / weight_sum AS group_loss,
    sum(entropy * weight) / weight_sum AS ce_loss, (group_loss + ce_loss) / 2 AS total_loss,
    avg(loss + entropy) / 2 AS unweighted_loss
FROM variants GROUP BY epoch_no, loss_variant
"""

SUBMISSIONS = f"""
WITH test AS (FROM model_logits WHERE label IS NULL AND epoch_no = (SELECT max(epoch_no) FROM model_logits)),
{_logit_scores_cte("test", "epoch_no")}, {_ranks_cte(("calibration", "ranking", "fusion"))}
SELECT score_mode, user_id,
    {", ".join(f"max(click_article_id) FILTER (place = {rank}) AS article_{rank}" for rank in range(1, 6))}
FROM places GROUP BY score_mode, user_id HAVING count(*) >= 5
"""
