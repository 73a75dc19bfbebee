"""Score and evaluate a two-logit model: `z0` for no click, `z1` for a click, and a ranking/calibration `gate`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, row_number, stddev_pop

from nextread.functions.arrays import explode_records
from nextread.functions.numeric import denoised, fill_null, sigmoid
from nextread.operators.evaluation.metrics import SCORE_COL, compute_mrr_and_hit_rate
from nextread.operators.scaling import scale_within_groups
from nextread.options import require_option

EPOCH_COL = "epoch_no"

_ROW_MODES = ("diff", "click", "calibration")
SCORE_MODES = (*_ROW_MODES, "ranking", "fusion", "even_fusion")


def margin() -> Column:
    """Return the log-odds of a click."""
    return col("z1") - col("z0")


def filter_labeled(logits: DataFrame) -> DataFrame:
    """Return the rows labeled 0 or 1."""
    return logits.where(col("label").isin(0, 1))


def with_scores(
    logits: DataFrame, group_cols: Sequence[str], modes: Sequence[str] = SCORE_MODES
) -> DataFrame:
    """Add `<mode>_score` columns to materialized logits, for at least the requested `modes`.

    diff is z1-z0, click is z1 and calibration is the click probability. ranking is diff min-max scaled within
    `group_cols`. fusion blends ranking and calibration using the gate; even_fusion weights them equally.
    """
    for mode in modes:
        require_option(mode, SCORE_MODES, "score mode")
    scored_df = logits.withColumns(
        {
            "diff_score": margin(),
            "click_score": col("z1"),
            "calibration_score": sigmoid(margin()),
        }
    )
    if set(modes) <= set(_ROW_MODES):
        return scored_df

    def blend_scores(gate: Column | float) -> Column:
        return gate * col("ranking_score") + (1 - gate) * col("calibration_score")

    scaled_df = scale_within_groups(
        scored_df,
        group_cols,
        "diff_score",
        "ranking_score",
        if_constant=col("diff_score"),
    )
    return scaled_df.withColumns(
        {
            "fusion_score": blend_scores(col("gate")),
            "even_fusion_score": blend_scores(0.5),
        }
    )


def unpivot_scores_by_mode(
    logits: DataFrame, group_cols: Sequence[str], modes: Sequence[str]
) -> DataFrame:
    """Return one row per input row and mode, with `score_mode` and `pred_score` columns."""
    score_records = [
        {"score_mode": mode, SCORE_COL: col(f"{mode}_score")} for mode in modes
    ]
    return with_scores(logits, group_cols, modes).select(
        *logits.columns, explode_records(score_records)
    )


def mark_best(
    results: DataFrame,
    group_cols: Sequence[str],
    metric_col: str,
    tie_break_cols: Sequence[str] = (EPOCH_COL,),
    output_col: str = "is_best",
) -> DataFrame:
    """Flag the row with the highest `metric_col` in each group, treating null as 0. Assumes small groups."""
    window_spec = Window.partitionBy(*group_cols).orderBy(
        denoised(fill_null(metric_col, 0.0)).desc(), *tie_break_cols
    )
    return results.withColumn(output_col, row_number().over(window_spec) == 1)


def select_epochs(
    logits: DataFrame, modes: Sequence[str] = ("diff", "click", "fusion")
) -> DataFrame:
    """Compute MRR and hit rate for each stored epoch and score mode, and flag the best epoch per mode."""
    scored_df = unpivot_scores_by_mode(filter_labeled(logits), [EPOCH_COL], modes)
    return mark_best(
        compute_mrr_and_hit_rate(
            scored_df, [EPOCH_COL, "score_mode"], denoised(SCORE_COL)
        ),
        ["score_mode"],
        "hit_mrr5",
    )


def summarize_logits(
    logits: DataFrame, group_cols: Sequence[str] = (EPOCH_COL,)
) -> DataFrame:
    """Compute summary statistics over each group's labeled rows to diagnose logit drift or gate collapse."""
    return (
        filter_labeled(logits)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("n_rows"),
            avg("z0").alias("z0_mean"),
            avg("z1").alias("z1_mean"),
            F.min(margin()).alias("diff_min"),
            F.max(margin()).alias("diff_max"),
            avg(sigmoid(margin())).alias("click_prob_mean"),
            avg("gate").alias("gate_mean"),
            stddev_pop("gate").alias("gate_std"),
            F.min("gate").alias("gate_min"),
            F.max("gate").alias("gate_max"),
            avg((col("gate") > 0.5).cast("double")).alias("gate_above_half"),
        )
    )
