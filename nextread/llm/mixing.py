"""Resample sources to target weights using entropy balancing.

Among all per-document sampling rates that meet each source's target word count within the copy limit, the mix uses
those with the lowest relative entropy to the original corpus (one copy of each document). They have the form

    rate = min(max_copies, exp(source multiplier * size ** length_tilt))

where the multipliers minimize a convex dual. Newton's method solves for them, with one aggregation per iteration
over the document counts of each class, i.e. each (source, size) stratum. Rates are then rounded to integer copy counts.
Each document compares its hash with a single cutoff per class, so texts are shuffled only if there are too many
cutoffs to broadcast.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    exp,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    shiftright,
    struct,
    when,
    xxhash64,
)

from nextread.llm.skew import salted_join
from nextread.llm.texts import text_or_empty, row_as_struct
from nextread.operators.groups import Groups
from nextread.session import checkpoint, get_row_count, estimate_task_count

MAX_SOURCES = 100_000
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MAX_NEWTON_STEPS = 200
_TOLERANCE = 1e-7
_MIN_BUCKET_BITS = 8
_MAX_ROWS_PER_BUCKET = 1_000_000
_STRATA_PER_TASK = 1_000_000

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]


@dataclass(frozen=True)
class MixSettings:
    """Mixing settings. `budget` is the output size as a multiple of the corpus; `max_copies` caps copies per document.

    With `length_tilt=1`, documents are weighted equally in the entropy, so long ones absorb most of the adjustment.
    With `length_tilt=0`, words are weighted equally, so all documents in a source get the same sampling rate.
    """

    budget: float = 1.0
    max_copies: int = 2
    length_tilt: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_copies < 1 or not 0 <= self.length_tilt <= 1:
            raise ValueError(
                "A mix needs budget >= 0, max_copies >= 1 and length_tilt from 0 to 1"
            )


def plan_mix(
    documents: DataFrame, weights: Weights, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return `doc_id`, `source`, `size`, `source_size`, `target`, `rate` and `copies` per row, with sizes in words.

    `weights` is a source-to-weight mapping, or a callable that builds one from the sources (in code point order,
    nulls last). Null is treated as a regular source, and a source without a weight has a target of zero. A text with
    no words has size 0 and keeps one copy. Duplicate rows count as separate documents. Within each source and size,
    a hash of the seed, id and text selects the documents to round up, so results are deterministic.
    """
    draws = checkpoint(_assign_random_draws(documents, settings, "doc_id"))
    plan = _with_copies(
        draws, _allocate_copies(draws, weights, settings), get_row_count(draws)
    )
    return plan.select(
        "doc_id",
        "class.origin.source",
        "class.size",
        "source_size",
        "target",
        "rate",
        "copies",
    )


def mix_sources(
    documents: DataFrame, weights: Weights, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Replicate each row by its copy count from `plan_mix`, dropping rows with zero copies."""
    draws = checkpoint(_assign_random_draws(documents, settings))
    classes = _allocate_copies(draws, weights, settings).drop(
        "source_size", "target", "rate"
    )
    rows = _with_copies(
        _assign_random_draws(documents, settings, row_as_struct()),
        classes,
        get_row_count(draws),
    )
    return rows.select(
        "row", explode(array_repeat(lit(0), col("copies").cast("int")))
    ).select("row.*")


def compute_source_targets(
    sizes: Sequence[int], weights: Sequence[float], settings: MixSettings
) -> list[float]:
    """Allocate the word budget by weight, redistributing whatever a source cannot supply within `max_copies`."""
    if any(not 0 <= weight < math.inf for weight in weights):
        raise ValueError("Weights must be finite and not negative")
    shares = {index: Fraction(weight) for index, weight in enumerate(weights) if weight}
    words_left = Fraction(settings.budget) * sum(sizes)
    shares_left = sum(shares.values())
    targets = [0.0] * len(sizes)
    for index in sorted(shares, key=lambda index: sizes[index] / shares[index]):
        target = min(
            words_left * shares[index] / shares_left, settings.max_copies * sizes[index]
        )
        targets[index], words_left, shares_left = (
            float(target),
            words_left - target,
            shares_left - shares[index],
        )
    return targets


def _assign_random_draws(
    documents: DataFrame, settings: MixSettings, *extra_cols: Column | str
) -> DataFrame:
    """Assign each row a pseudorandom `draw` and a `class` key made of its source and size.

    Struct keys are never null, so null sources still match and joins add no null filter that recomputes word counts.
    """
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    class_key = struct(struct("source").alias("origin"), size.alias("size"))
    draw = xxhash64(lit(settings.seed), "doc_id", "text")
    return documents.select(class_key.alias("class"), draw.alias("draw"), *extra_cols)


def _allocate_copies(
    draws: DataFrame, weights: Weights, settings: MixSettings
) -> DataFrame:
    """Return checkpointed classes with their rate, minimum copies per row (`least`) and `_compute_cutoffs` columns."""
    classes = checkpoint(
        draws.groupBy("class.origin", "class.size").agg(
            F.count("*").alias("n_documents")
        )
    )
    classes = classes.coalesce(
        estimate_task_count(draws.sparkSession, classes.count(), _STRATA_PER_TASK)
    )
    rates = _with_sampling_rates(
        classes,
        _solve_multipliers(
            classes, _summarize_sources(classes, weights, settings), settings
        ),
        settings,
    )
    allocations = rates.groupBy("index").applyInArrow(
        _round_source_copies, rates.withColumn("n_copies", col("size")).schema
    )
    allocations = checkpoint(
        allocations.select(
            struct("origin", "size").alias("class"),
            col("n_documents").alias("group_size"),
            expr("n_copies div n_documents").alias("least"),
            (col("n_copies") % col("n_documents")).alias("n_extra"),
            "source_size",
            "target",
            "rate",
        )
    )
    return checkpoint(
        allocations.drop("n_extra").join(
            _compute_cutoffs(draws, allocations).hint("merge"), "class", "left"
        )
    )


def _compute_cutoffs(draws: DataFrame, classes: DataFrame) -> DataFrame:
    """Compute each class's cutoff, `last_draw`: the largest of the `n_extra` lowest draws, which get an extra copy.

    First find the bucket (`lot`, the draw's top bits) containing the cutoff, then search within it. If duplicate rows
    tie at the cutoff and only some of them get an extra copy, `n_tied` is the number that do.
    """

    def filter_to_cutoff(counts: DataFrame, order_col: str) -> DataFrame:
        n_preceding = F.sum("count").over(
            Window.partitionBy("class").orderBy(order_col)
        ) - col("count")
        return counts.withColumn("n_extra", col("n_extra") - n_preceding).where(
            "n_extra BETWEEN 1 AND count"
        )

    bucket_bits = max(
        _MIN_BUCKET_BITS, (get_row_count(draws) // _MAX_ROWS_PER_BUCKET).bit_length()
    )
    draws = draws.select(
        "class", "draw", shiftright("draw", 64 - bucket_bits).alias("lot")
    )
    buckets = (
        draws.groupBy("class", "lot")
        .count()
        .join(classes.select("class", "n_extra").hint("merge"), "class")
    )
    candidates = draws.join(
        filter_to_cutoff(buckets, "lot").drop("count").hint("merge"), ["class", "lot"]
    )
    cutoffs = filter_to_cutoff(
        candidates.groupBy("class", "n_extra", "draw").count(), "draw"
    )
    n_tied = when(col("n_extra") < col("count"), col("n_extra"))
    return cutoffs.select(
        "class", col("draw").alias("last_draw"), n_tied.alias("n_tied")
    )


def _with_copies(draws: DataFrame, classes: DataFrame, n_rows: int) -> DataFrame:
    """Join each row to its class and add the `copies` column."""

    def assign_copies(df: DataFrame, round_up_condition: str) -> DataFrame:
        return df.withColumn(
            "copies", col("least") + when(expr(round_up_condition), 1).otherwise(0)
        )

    rows = assign_copies(
        salted_join(draws, classes, "class", n_rows, "draw"), "draw <= last_draw"
    )
    if classes.where(col("n_tied").isNotNull()).isEmpty():
        return rows
    is_tied = col("n_tied").isNotNull() & (col("draw") == col("last_draw"))
    tied_rows = checkpoint(rows.where(is_tied)).withColumn(
        "serial", monotonically_increasing_id()
    )
    tied_rows = (
        Groups.of(checkpoint(tied_rows), ["class"], ["serial"]).number("place").rows
    )
    return rows.where(~is_tied).union(
        assign_copies(tied_rows, "place < n_tied").select(rows.columns)
    )


def _summarize_sources(
    classes: DataFrame, weights: Weights, settings: MixSettings
) -> pa.Table:
    """Collect `source`, `source_size`, `target` and `index` for each source to the driver."""
    word_count = F.sum(col("size") * col("n_documents")).alias("source_size")
    sources = (
        classes.groupBy("origin.source")
        .agg(word_count)
        .limit(MAX_SOURCES + 1)
        .toArrow()
        .sort_by("source")
    )
    if len(sources) > MAX_SOURCES:
        raise ValueError(
            f"There are more than {MAX_SOURCES} sources; group them before mixing"
        )
    names = sources["source"].to_pylist()
    source_weights = weights(names) if callable(weights) else weights
    targets = compute_source_targets(
        sources["source_size"].to_pylist(),
        [source_weights.get(name, 0) for name in names],
        settings,
    )
    sources = sources.append_column("target", pa.array(targets, pa.float64()))
    return sources.append_column("index", pa.array(np.arange(len(sources))))


def _length_weight(settings: MixSettings) -> Column:
    return F.pow("size", lit(settings.length_tilt))


def _with_sampling_rates(
    classes: DataFrame, sources: pa.Table, settings: MixSettings
) -> DataFrame:
    """Join each class to its source and compute the sampling `rate` from the source's `multiplier`."""
    sources_df = (
        classes.sparkSession.createDataFrame(sources)
        .withColumn("origin", struct("source"))
        .drop("source")
    )
    capped_rate = least(
        exp(col("multiplier") * _length_weight(settings)), lit(settings.max_copies)
    )
    rate = when(col("size") > 0, capped_rate).otherwise(1.0)
    return classes.join(broadcast(sources_df), "origin").withColumn("rate", rate)


def _solve_multipliers(
    classes: DataFrame, sources: pa.Table, settings: MixSettings
) -> pa.Table:
    """Add each source's Lagrange `multiplier`, which is -inf for a zero target and +inf for a source at capacity.

    The dual's gradient is the expected word count minus the target, and its Hessian is diagonal. If a Newton step
    leaves the bracketing interval, which can happen when rates hit their cap, fall back to bisection.
    """
    sizes = sources["source_size"].to_numpy()
    targets = sources["target"].to_numpy()
    multipliers = np.select(
        [targets == 0, targets >= settings.max_copies * sizes], [-np.inf, np.inf], 0.0
    )
    low = np.log(np.clip(targets / np.maximum(sizes, 1), np.finfo(float).tiny, 1))
    high = np.full(len(sources), math.log(settings.max_copies))
    expected_words = col("n_documents") * col("size") * col("rate")
    is_uncapped = col("multiplier") * _length_weight(settings) <= math.log(
        settings.max_copies
    )
    aggs = F.sum(expected_words).alias("words"), F.sum(
        when(is_uncapped, expected_words * _length_weight(settings)).otherwise(0)
    ).alias("slope")
    for _ in range(_MAX_NEWTON_STEPS):
        candidate = sources.append_column("multiplier", pa.array(multipliers))
        totals = (
            _with_sampling_rates(classes, candidate, settings)
            .groupBy("index")
            .agg(*aggs)
            .toArrow()
            .sort_by("index")
        )
        gradient = totals["words"].to_numpy() - targets
        hessian = totals["slope"].to_numpy()
        is_unconverged = np.abs(gradient) > _TOLERANCE * np.maximum(targets, 1)
        if not is_unconverged.any():
            return candidate
        low = np.where(gradient < 0, multipliers, low)
        high = np.where(gradient > 0, multipliers, high)
        with np.errstate(divide="ignore", invalid="ignore"):
            newton = multipliers - gradient / hessian
            updated = np.where(
                (low < newton) & (newton < high), newton, (low + high) / 2
            )
        # Nine significant digits are sufficient and mask floating-point noise from the summation order across tasks.
        multipliers = np.where(
            is_unconverged, [float(f"{value:.8e}") for value in updated], multipliers
        )
    raise ArithmeticError(
        f"Entropy balancing did not converge in {_MAX_NEWTON_STEPS} steps"
    )


def _round_source_copies(classes: pa.Table) -> pa.Table:
    """Add `n_copies` to a single source's classes (one per distinct document size).

    Each rate is rounded down or up. Classes are processed in descending size order, carrying the rounding error (in
    words) forward so that the final residual is small.
    """
    classes = classes.sort_by([("size", "descending")])
    n_copies, residual = [], 0.0
    for size, count, rate in zip(
        *(classes[name].to_pylist() for name in ("size", "n_documents", "rate"))
    ):
        target_copies = round(count * rate + residual / max(size, 1))
        n_copies.append(
            min(max(target_copies, count * math.floor(rate)), count * math.ceil(rate))
        )
        residual += (count * rate - n_copies[-1]) * size
    return classes.append_column("n_copies", pa.array(n_copies, pa.int64()))
