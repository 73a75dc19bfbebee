"""Candidate lists: rows of user, article and `score`, ordered by descending score, then ascending article id.

Lists of bounded length can also be packed into one row per list, with the array columns `article_ids`, `scores` and,
for padded lists, `fillers`. Operations within a packed list need no shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    get,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    transform,
)

from nextread.columns import ARTICLE_COL, USER_ARTICLE_KEYS, USER_COL
from nextread.functions.arrays import collect_ordered_list
from nextread.functions.numeric import as_column
from nextread.operators.groups import Groups, top_n_per_group
from nextread.session import get_row_count, estimate_task_count

# Score of the most popular padding article; the score drops by 1 per popularity rank.
PADDING_SCORE = -100.0

# Each click fans out to dozens of candidate rows, so recall tasks get far fewer clicks than they could read.
RECALL_CLICKS_PER_TASK = 100_000

_PACKED_COLUMNS = ("article_ids", "scores", "fillers")


def ranking_sort_keys(score: Column | str = "score") -> list[Column]:
    """Return ascending sort keys that order candidates by highest score, then lowest article id."""
    return [-as_column(score), col(ARTICLE_COL)]


def rank_candidates(candidates: DataFrame, keys: Sequence[str] = (USER_COL,)) -> Groups:
    """Group stored candidates with their `score` and zero-based `recall_rank`, reusing an existing rank column."""
    columns = [*keys, ARTICLE_COL, "score"]
    if "recall_rank" in candidates.columns:
        return Groups.of(
            candidates.select(*columns, "recall_rank"), keys, ["recall_rank"]
        )
    ranked = Groups.of(candidates.select(*columns), keys, ranking_sort_keys()).number(
        "recall_rank"
    )
    return ranked.with_columns(recall_rank=col("recall_rank").cast("int"))


def get_top_candidates(
    candidates: DataFrame, size: int, score: Column | str = "score"
) -> DataFrame:
    """Return the top `size` candidates per user, with a zero-based `recall_rank`."""
    return top_n_per_group(
        candidates.select(*USER_ARTICLE_KEYS, "score"),
        [USER_COL],
        ranking_sort_keys(score),
        size,
        "recall_rank",
    )


def collect_candidate_lists(
    candidates: DataFrame, keys: Sequence[str], **array_columns: str
) -> DataFrame:
    """Aggregate each list into one row for export: `n_candidates` and a rank-ordered array per `array_columns` entry."""
    entries = collect_ordered_list(
        struct(*array_columns.values()), *ranking_sort_keys()
    )
    return (
        candidates.groupBy(*keys)
        .agg(entries.alias("entries"))
        .select(
            *keys,
            F.size("entries").alias("n_candidates"),
            *[
                col("entries")[column].alias(name)
                for name, column in array_columns.items()
            ],
        )
    )


def is_packed(df: DataFrame) -> bool:
    """Return whether `df` has one row per list rather than one per candidate."""
    return "article_ids" in df.columns


def pack_lists(ranked: DataFrame) -> DataFrame:
    """Pack each user's bounded-length list into one row, ordered by `recall_rank`."""
    packed = ranked.groupBy(USER_COL).agg(
        collect_ordered_list(struct(ARTICLE_COL, "score"), "recall_rank").alias(
            "entries"
        )
    )
    return packed.select(USER_COL, f"entries.{ARTICLE_COL}", "entries.score").toDF(
        USER_COL, "article_ids", "scores"
    )


def unpack_lists(packed: DataFrame) -> DataFrame:
    """Explode packed lists into one row per candidate with its `recall_rank`, repeating list-level columns."""
    rank = col("recall_rank")
    # With a non-outer explode, Spark would compute the arrays a second time to filter out the empty ones.
    exploded = packed.select(
        "*", posexplode_outer("article_ids").alias("recall_rank", ARTICLE_COL)
    ).where(rank.isNotNull())
    flag_columns = (
        [get("fillers", rank).alias("is_filler")] if "fillers" in packed.columns else []
    )
    other_columns = packed.drop(USER_COL, *_PACKED_COLUMNS).columns
    return exploded.select(
        *USER_ARTICLE_KEYS,
        get("scores", rank).alias("score"),
        rank,
        *flag_columns,
        *other_columns,
    )


def get_most_clicked(click_counts: DataFrame, size: int) -> DataFrame:
    """Return the top `size` articles by `n_clicks`, with a zero-based `popularity_rank`."""
    top_articles = click_counts.orderBy(desc("n_clicks"), ARTICLE_COL).limit(size)
    ranking = top_articles.agg(
        collect_ordered_list(
            struct(ARTICLE_COL, "n_clicks"), *ranking_sort_keys("n_clicks")
        ).alias("chart")
    )
    exploded = ranking.select(posexplode("chart").alias("popularity_rank", "entry"))
    return exploded.select("entry.*", "popularity_rank")


def get_popular_articles(history: DataFrame, size: int = 500) -> DataFrame:
    """Return the `size` most clicked articles in a history table."""
    return get_most_clicked(
        history.groupBy(ARTICLE_COL).agg(count("*").alias("n_clicks")), size
    )


def pad_with_popular(
    candidates: DataFrame,
    history: DataFrame,
    popular: DataFrame,
    size: int,
    score: Column | str = "score",
) -> DataFrame:
    """Truncate each list to `size` and pad shorter ones with popular articles, flagged by `is_filler`."""
    return unpack_lists(build_padded_lists(candidates, history, popular, size, score))


def build_padded_lists(
    candidates: DataFrame,
    history: DataFrame,
    popular: DataFrame,
    size: int,
    score: Column | str = "score",
) -> DataFrame:
    """Build the result of `pad_with_popular` in packed form.

    Every user in `history`, which must be stored or checkpointed, gets a list. Padding excludes the list's existing
    candidates but not articles the user has read. Lists are ordered by `score`, an expression over the score column.
    A truncated list is a single bounded array, so padding is generated in place and never shuffled. `popular` must
    be checkpointed; no list needs more than its first `size` articles, so only those are broadcast.
    """
    n_tasks = estimate_task_count(
        history.sparkSession, get_row_count(history), RECALL_CLICKS_PER_TASK
    )
    users = (
        history.where(col("click_no") == 0)
        .select(USER_COL)
        .repartition(n_tasks, USER_COL)
    )
    popular = popular.select(ARTICLE_COL, "popularity_rank").where(
        col("popularity_rank") < size
    )
    popular_ids = popular.agg(
        collect_ordered_list(ARTICLE_COL, "popularity_rank")
    ).scalar()

    def build_entry(
        sort_score: Column, article_id: Column, raw_score: Column, is_filler: bool
    ) -> Column:
        return struct(
            (-sort_score).alias("order"),
            article_id.alias(ARTICLE_COL),
            raw_score.alias("score"),
            lit(is_filler).alias("is_filler"),
        )

    def build_padding_entry(rank: Column) -> Column:
        return build_entry(
            PADDING_SCORE - rank, get("chart", rank), PADDING_SCORE - rank, True
        )

    user_candidates = (
        get_top_candidates(candidates, size, score)
        .join(broadcast(popular), ARTICLE_COL, "left")
        .groupBy(USER_COL)
        .agg(
            collect_list(
                build_entry(as_column(score), col(ARTICLE_COL), col("score"), False)
            ).alias("entries"),
            collect_list("popularity_rank").alias("held_ranks"),
        )
    )
    entries, used_ranks = (
        coalesce(name, array()) for name in ("entries", "held_ranks")
    )
    all_ranks = F.slice(sequence(lit(0), F.size("chart")), 1, F.size("chart"))
    padding_ranks = F.slice(
        array_except(all_ranks, used_ranks), 1, size - F.size(entries)
    )
    padded = sort_array(concat(entries, transform(padding_ranks, build_padding_entry)))
    return (
        user_candidates.join(users, USER_COL, "full")
        .withColumn("chart", popular_ids)
        .select(USER_COL, padded.alias("entries"))
        .select(
            USER_COL, f"entries.{ARTICLE_COL}", "entries.score", "entries.is_filler"
        )
        .toDF(USER_COL, *_PACKED_COLUMNS)
    )
