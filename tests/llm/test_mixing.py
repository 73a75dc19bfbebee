import random
from collections import Counter

import numpy as np
import pytest

from nextread.llm import queries
from nextread.llm.mixing import (
    MixSettings,
    mix_sources,
    plan_mix,
    compute_source_targets,
)
from tests.llm.corpus import (
    documents,
    sorted_rows,
    make_edge_case_documents,
    split_words,
)
from tests.support import get_executed_plan


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(0)
    texts = ["w " * int(rng.lognormvariate(3, 1.3)) for _ in range(400)] + [
        "one text, many copies"
    ] * 200
    return documents(
        spark,
        texts,
        source=[rng.choice(["a", "a", "a", "Z", "é", "😀", "￿", None]) for _ in texts],
    )


@pytest.mark.parametrize(
    ("sizes", "weights", "budget", "expected"),
    [
        ([100, 100], [2, 1], 1.5, [200, 100]),
        ([10, 40, 150], [5, 2, 1], 1.5, [20, 80, 200]),
        ([0, 50, 50], [5, 2, 1], 1.2, [0, 80, 40]),
        ([10, 90], [1, 0], 1.5, [20, 0]),
        ([], [], 1.5, []),
    ],
)
def test_source_targets_match_known_values(sizes, weights, budget, expected):
    assert compute_source_targets(sizes, weights, MixSettings(budget)) == pytest.approx(
        expected
    )


def test_sources_are_weighted_in_code_point_order_with_null_last(corpus):
    seen_sources = []
    plan_mix(corpus, lambda sources: seen_sources.extend(sources) or {})
    assert seen_sources == ["Z", "a", "é", "￿", "😀", None]


@pytest.mark.parametrize(
    "settings",
    [
        MixSettings(1.5),
        MixSettings(0.05, max_copies=1),
        MixSettings(2.9, max_copies=3, length_tilt=0),
    ],
)
def test_sampling_rates_are_exponentially_tilted_and_meet_targets(corpus, settings):
    plan = plan_mix(corpus, queries.cycled_weights, settings).toArrow().to_pandas()
    assert (
        len(plan) == 600
        and plan.copies.between(np.floor(plan.rate), np.ceil(plan.rate)).all()
    )
    for _, group in plan[plan["size"] > 0].groupby("source", dropna=False):
        sizes = group["size"]
        target = group.target.iloc[0]
        unclipped = group[group.rate.between(1e-200, settings.max_copies, "neither")]
        assert (group.rate * sizes).sum() == pytest.approx(
            target, rel=1e-6
        ) and group.rate.max() <= settings.max_copies
        assert abs((group.copies * sizes).sum() - target) <= sizes.max() / 2
        multipliers = np.log(unclipped.rate) / unclipped["size"] ** settings.length_tilt
        assert np.allclose(multipliers, multipliers.mean())


def test_mix_replicates_rows_as_planned_regardless_of_partitioning(corpus):
    plan = plan_mix(corpus, {"a": 1, None: 1}, queries.MIX_SETTINGS).collect()
    mixed_df = mix_sources(corpus.repartition(7), {"a": 1, None: 1}, MixSettings(0.4))
    coalesced_plan = plan_mix(
        corpus.coalesce(1), {"a": 1, None: 1}, MixSettings(0.4)
    ).collect()
    assert all(
        row.copies == (1 if not row.size else 2 if row.source in ("a", None) else 0)
        for row in plan
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == {
        row.doc_id: row.copies for row in coalesced_plan if row.copies
    }
    assert mixed_df.columns == corpus.columns and mixed_df.subtract(corpus).isEmpty()


def test_mix_does_not_shuffle_text(corpus):
    assert "Exchange hashpartitioning" not in get_executed_plan(
        mix_sources(corpus, queries.cycled_weights, queries.MIX_SETTINGS)
    )


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_copy_counts_of_duplicate_rows_are_rounded_per_row(request, session):
    ids = [7] * 300 + list(range(100, 400))
    df = documents(
        request.getfixturevalue(session),
        ["two words"] * 600,
        doc_id=ids,
        source=["a"] * 600,
    )
    copies = Counter(
        row.doc_id for row in mix_sources(df, {"a": 1}, MixSettings(1.5)).collect()
    )
    assert (
        copies.total() == 900
        and 300 < copies.pop(7) < 600
        and set(copies.values()) == {1, 2}
    )


def test_plan_handles_edge_cases_and_empty_input(spark):
    df, rows = make_edge_case_documents(spark)
    plan_df = plan_mix(df, {None: 1}, MixSettings(2))
    expected = [
        (doc_id, len(split_words(text)), 2 if split_words(text) else 1)
        for doc_id, text in rows
    ]
    assert sorted_rows(plan_df.select("doc_id", "size", "copies")) == sorted_rows(
        expected
    )
    assert plan_mix(documents(spark, []), queries.cycled_weights).isEmpty()


def test_sample_mix_meets_targets_within_tolerance(
    spark, sample_folder, sample_documents
):
    mix = (
        queries.source_mix(spark, sample_folder)
        .toArrow()
        .to_pandas()
        .sort_values("doc_id")
    )
    assert mix["size"].tolist() == [
        len(split_words(row["text"])) for row in sample_documents
    ]
    source_totals = mix.groupby("source").agg(
        {"size": "sum", "source_size": "max", "target": "max", "taken": "sum"}
    )
    assert (source_totals["size"] == source_totals.source_size).all() and (
        mix.taken <= 2 * mix["size"]
    ).all()
    assert source_totals.target.sum() == pytest.approx(1.5 * mix["size"].sum())
    assert np.allclose(source_totals.taken, source_totals.target, rtol=0.01)
