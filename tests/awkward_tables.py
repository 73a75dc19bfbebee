"""Small synthetic test tables covering the edge cases that their schemas allow.

The data is skewed: one user accounts for about a third of every table. It includes ties, duplicates, nulls,
non-finite and extreme values, single-click users, negative and zero ids, and orphaned foreign keys.
"""

import math
import random

import numpy as np
import pyarrow as pa

from nextread.columns import CLICK_KEYS, CONTEXT_COLS, DENSE_COLS, FEATURE_COLS

CRAWLER_USER_ID = 5_000_000_000
USERS = [CRAWLER_USER_ID, *range(-2, 40)]
TEST_USERS = [*range(36, 48)]
ARTICLES = [*range(-3, 327)]
UNCATALOGED_ARTICLES = [5, 17, 320]
DIMENSIONS = 24

START_TIMESTAMP_MS = 1_700_000_000_000
HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS

_INT_COLUMNS = {
    *CONTEXT_COLS,
    "words_count",
    "word_diff0",
    "recall_rank",
    "label",
    "epoch_no",
}
_LONG_COLUMNS = {
    *CLICK_KEYS,
    "article_id",
    "category_id",
    "created_at_ts",
    "time_diff0",
    "line_id",
}
_STRING_COLUMNS = {
    "split_name",
    "path_name",
    "model_name",
    "neg_bucket",
    "file_name",
    "line_text",
}
_NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]


def to_arrow_table(rows: list[dict]) -> pa.Table:
    """Convert rows to an Arrow table, using the type that the library expects for each column name."""

    def get_column_type(name: str) -> pa.DataType:
        if name.startswith("emb_"):
            return pa.float32()
        column_types = (
            (_INT_COLUMNS, pa.int32()),
            (_LONG_COLUMNS, pa.int64()),
            (_STRING_COLUMNS, pa.string()),
        )
        return next(
            (data_type for names, data_type in column_types if name in names),
            pa.float64(),
        )

    return pa.Table.from_pylist(
        rows, pa.schema([(name, get_column_type(name)) for name in rows[0]])
    )


def make_edge_case_tables() -> dict[str, pa.Table]:
    """Generate all input tables for the queries, keyed by table name."""
    rng = random.Random(7)
    train_log = _make_click_log(rng, USERS)
    # One user's clicks appear in both logs, with lower context column values in the test log.
    shared_clicks = [
        row | dict.fromkeys(CONTEXT_COLS, 0)
        for row in train_log
        if row["user_id"] == TEST_USERS[0]
    ]
    targets = {
        row["user_id"]: row["click_article_id"]
        for row in sorted(train_log, key=_click_sort_key)
    }
    tables = {
        "train_click_log": train_log,
        "test_click_log": _make_click_log(rng, TEST_USERS[1:]) + shared_clicks,
        "click_csv_lines": _make_raw_lines(train_log),
        "articles": _make_articles(rng),
        "articles_emb": _make_vectors(),
        "rank_user_split": [
            {"user_id": user, "split_name": "val" if user % 3 == 1 else "train"}
            for user in [*USERS[:34], 37, 99]
        ],
        "recall_candidates": _make_candidate_lists(
            rng, [*USERS, *TEST_USERS[4:], 99], targets
        ),
        "recall_paths": [
            row | {"path_name": path}
            for path in ("itemcf", "embedding", "cold_start", "ItemCF", "a/b *")
            for row in _make_candidate_lists(
                rng, [CRAWLER_USER_ID, *rng.sample(USERS[1:], 25), 99], targets
            )
        ]
        + [{"user_id": 99, "click_article_id": 1, "score": 1.0, "path_name": ""}],
        "rank_features": _features(rng),
        "model_scores": _scores(rng),
        "model_logits": _make_logits(rng),
    }
    return {
        name: to_arrow_table(rng.sample(rows, len(rows)))
        for name, rows in tables.items()
    }


def _click_sort_key(row: dict) -> tuple[int, int]:
    return row["click_timestamp"], row["click_article_id"]


def _maybe_edge_case(rng: random.Random, value: object, edge_cases: list) -> object:
    return rng.choice(edge_cases) if rng.random() < 0.1 else value


def _make_click_log(rng: random.Random, users: list[int]) -> list[dict]:
    rows = []
    for user in users:
        for _ in range(
            130 if user == CRAWLER_USER_ID else rng.choice([1, 1, 2, 3, 6, 14])
        ):
            article = rng.choice([0, rng.choice(ARTICLES[:70])])
            click = dict(
                zip(
                    CLICK_KEYS,
                    (user, article, START_TIMESTAMP_MS + HOUR_MS * rng.randrange(90)),
                )
            )
            for _ in range(rng.choice([1, 1, 1, 3])):
                rows.append(
                    click
                    | {
                        name: None if user == 4 else rng.choice([None, 1, 2, 3])
                        for name in CONTEXT_COLS
                    }
                )
    return (
        rows
        + [
            rows[-1]
            | {"click_os": 2**31 - 1, "click_region": -128, "click_country": 127}
        ]
        * 60
    )


def _make_raw_lines(existing_clicks: list[dict]) -> list[dict]:
    # A synthetic mix of valid and deliberately malformed lines.
    texts = [
        "\ufeffuser_id,click_article_id\r",
        "USER_ID,2,3,,,,,,",
        "user_id",
        "",
        "1,2,3,4,5,6,7,8,9",
        "1,2,3,9,9,9,9,9,9",
        "\ufeff7,8,9,,,,,,\r",
        "\ufeff\ufeff7,8,9,,,,,,",
        "7,8,9,,,,,,\r\r",
        "7,8,9,,,,,,1 ",
        "007,0,999999999999999999,999999999,,,,,0",
        "1,2,9999999999999999999,,,,,,",
        "1,2,3,9999999999,,,,,",
        ",2,3,,,,,,",
        "-1,2,3,,,,,,",
        " 1,2,3,,,,,,",
        '"1",2,3,,,,,,',
        "\uff11,2,3,,,,,,",
        "1,2,3,,,,,",
        "1," * 5000,
        *[
            ",".join(str(row[name]) for name in CLICK_KEYS) + ",9,9,9,9,9,9"
            for row in existing_clicks[:3]
        ],
    ]
    return [
        {"line_id": 3 * n, "file_name": f"{n % 2}.csv", "line_text": text}
        for n, text in enumerate(texts)
    ]


def _make_articles(rng: random.Random) -> list[dict]:
    return [
        {
            "article_id": article,
            "category_id": _maybe_edge_case(rng, rng.randrange(4), [None]),
            "created_at_ts": START_TIMESTAMP_MS
            - rng.choice(
                [
                    0,
                    1,
                    DAY_MS,
                    90 * DAY_MS,
                    90 * DAY_MS + 1,
                    91 * DAY_MS,
                    91 * DAY_MS - 1,
                    900 * DAY_MS,
                ]
            ),
            "words_count": _maybe_edge_case(
                rng, rng.choice([100, 200, 300, 401]), [None, 0, 45_000]
            ),
        }
        for article in ARTICLES
        if article not in UNCATALOGED_ARTICLES
    ]


def _make_vectors() -> list[dict]:
    vectors = dict(
        zip(
            ARTICLES,
            np.random.default_rng(7).normal(size=(len(ARTICLES), DIMENSIONS)).tolist(),
        )
    )
    vectors |= dict.fromkeys(ARTICLES[1::3], vectors[1])
    vectors |= {
        2: [0.0] * DIMENSIONS,
        3: [math.nan, *vectors[3][1:]],
        6: [*vectors[6][:-1], None],
        8: [math.inf, *vectors[8][1:]],
        9: [4 * value for value in vectors[11]],
        12: [1e-40] * DIMENSIONS,
        14: [3e38] * DIMENSIONS,
    }
    return [
        {"article_id": article}
        | {f"emb_{index}": value for index, value in enumerate(values)}
        for article, values in vectors.items()
        if article != 15
    ]


def _sample_candidate_articles(rng: random.Random, user: int) -> list[int]:
    return rng.sample(
        ARTICLES, 325 if user == CRAWLER_USER_ID else rng.choice([1, 2, 4, 5, 12, 60])
    )


def _make_candidate_lists(
    rng: random.Random, users: list[int], targets: dict[int, int]
) -> list[dict]:
    rows = []
    for user in users:
        scores = rng.choice(
            [
                [0.5],
                [-150.0, -101.0, -1.0, 0.0],
                *[[-0.0, 0.0, *np.arange(0.05, 3, 0.1).tolist()]] * 3,
            ]
        )
        recalled_targets = [targets[user]] if user in targets and user % 5 != 3 else []
        articles = dict.fromkeys(
            _sample_candidate_articles(rng, user)[len(recalled_targets) :]
            + recalled_targets
        )
        rows += [
            {"user_id": user, "click_article_id": article, "score": rng.choice(scores)}
            for article in articles
        ]
    return rows


def _make_labeled_pairs(rng: random.Random, unlabeled: int | None) -> list[dict]:
    rows = []
    for user in [*USERS[:30], *TEST_USERS]:
        click_rate = 0.5 if user == CRAWLER_USER_ID else rng.choice([0, 0.2, 0.2, 1])
        for article in _sample_candidate_articles(rng, user):
            label = unlabeled if user in TEST_USERS else int(rng.random() < click_rate)
            rows.append({"user_id": user, "click_article_id": article, "label": label})
    return rows


def _features(rng: random.Random) -> list[dict]:
    rows = _make_labeled_pairs(rng, unlabeled=-1)
    for row in rows:
        split = (
            "test"
            if row["label"] < 0
            else "val" if row["user_id"] % 3 == 1 else "train"
        )
        for name in FEATURE_COLS:
            if name in _INT_COLUMNS | _LONG_COLUMNS:
                row[name] = _maybe_edge_case(
                    rng,
                    rng.randrange(-1, 260 if name in DENSE_COLS else len(split) + 3),
                    [None],
                )
            else:
                row[name] = _maybe_edge_case(
                    rng, round(rng.uniform(-1, 2), 1), _NON_FINITE_VALUES
                )
        row |= {"split_name": split, "sample_prob": None, "neg_bucket": None}
        if split == "train":
            row |= {
                "is_cat_hab": 1.0,
                "sim_min": rng.choice(_NON_FINITE_VALUES),
                "click_os": rng.choice([1, 2]),
                "sample_prob": _maybe_edge_case(
                    rng,
                    rng.choice([0.25, 1.0]),
                    [*_NON_FINITE_VALUES, 0.0, -1.0, 1.5, 1e-9],
                ),
                "neg_bucket": _maybe_edge_case(
                    rng,
                    "pos" if row["label"] else "top",
                    [None, "", "pos", "TOP", "mid "],
                ),
            }
    return rows


def _scores(rng: random.Random) -> list[dict]:
    pairs = _make_labeled_pairs(rng, unlabeled=None)
    scales = {"ranker": 8.0, "classifier": 0.0, "attention": 1.0, "Ranker": 1.0}
    rows = [
        pair
        | {
            "model_name": model,
            "pred_score": _maybe_edge_case(
                rng, scale * round(rng.uniform(-1, 1), 1), _NON_FINITE_VALUES
            ),
        }
        for model, scale in scales.items()
        for pair in pairs
        if rng.random() < 0.95
    ]
    negative_pair = next(pair for pair in pairs if pair["label"] == 0)
    return [
        *rows,
        negative_pair | {"model_name": "never right", "pred_score": 1.0},
        negative_pair | {"model_name": "broken"},
    ]


def _make_logits(rng: random.Random) -> list[dict]:
    pairs = _make_labeled_pairs(rng, unlabeled=None)
    single_negative = [pair for pair in pairs if pair["label"] == 0][:1]
    return [
        pair
        | {
            "epoch_no": epoch,
            "z0": _maybe_edge_case(rng, rng.randrange(-8, 8) / 4, [-900.0, 800.0]),
            "z1": _maybe_edge_case(rng, rng.uniform(-3, 3), [0.0, 0.0, 750.0]),
            "gate": rng.choice([0.0, 0.25, 0.5, 1.0]),
            "recall_rank": rng.choice([0, 1, 7, 150, 2_000_000]),
            "sample_prob": _maybe_edge_case(rng, 0.25, [*_NON_FINITE_VALUES, 0.0, 1.5]),
        }
        for epoch, epoch_pairs in {1: pairs, 2: single_negative, 4: pairs}.items()
        for pair in epoch_pairs
    ]
