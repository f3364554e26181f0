"""Ranking metrics and the popularity baseline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.operators.indexing import with_row_index
from reelrank.operators.sequences import HELD_OUT, pair_split_counts
from reelrank.operators.skew import find_skewed_keys, lookup_join, salted_join
from reelrank.runtime import run_concurrently, materialize

CUTOFFS = (5, 10, 20)
DECIMALS = 4


def hit_rate(k: Column | int) -> Column:
    """Compute HR@k, the fraction of cases whose ``rank`` is at most ``k``."""
    return F.round(F.avg((F.col("rank") <= k).cast("int")), DECIMALS)


def ndcg(k: Column | int) -> Column:
    """Compute NDCG@k. Each case has one target, so the ideal DCG is 1."""
    return F.round(
        F.avg(F.when(F.col("rank") <= k, 1 / F.log2(F.col("rank") + 1)).otherwise(0.0)),
        DECIMALS,
    )


def mrr() -> Column:
    """Compute the mean reciprocal rank, without a cutoff."""
    return F.round(F.avg(1 / F.col("rank")), DECIMALS)


def headline_metrics(k: int = 10) -> list[Column]:
    """Return the aggregates reported in a results table: ``hr_<k>``, ``ndcg_<k>`` and ``mrr``."""
    return [
        hit_rate(k).alias(f"hr_{k}"),
        ndcg(k).alias(f"ndcg_{k}"),
        mrr().alias("mrr"),
    ]


def ranking_metrics(ranks: DataFrame, cutoffs: Sequence[int] = CUTOFFS) -> DataFrame:
    """Aggregate ``split, rank`` rows into ``split, k, n_cases, hr, ndcg, mrr``."""
    k = F.col("k")
    by_cutoff = ranks.withColumn("k", F.explode(F.lit(list(cutoffs)))).groupBy(
        "split", "k"
    )
    return by_cutoff.agg(
        F.count("*").alias("n_cases"),
        hit_rate(k).alias("hr"),
        ndcg(k).alias("ndcg"),
        mrr().alias("mrr"),
    )


def hit_counts(ranks: DataFrame, k: int = 10) -> DataFrame:
    """Return the case count, top-``k`` hit count and unrounded hit rate (null if there are no cases)."""
    counts = ranks.agg(
        F.count("*").alias("n_cases"), F.count_if(F.col("rank") <= k).alias("n_hits")
    )
    return counts.withColumn("hr", F.try_divide("n_hits", "n_cases"))


def popularity_ranks(
    interactions: DataFrame, items: DataFrame | None = None
) -> DataFrame:
    """Rank each held-out movie among ``items`` (default: all watched movies) by training clicks, seen movies last.

    One global ranking avoids scoring each user against the catalog. An unseen target moves up by the
    number of seen movies ranked above it; a seen target ranks after all unseen movies, in index order.
    The columns ``user_idx`` and ``item_idx`` may hold any sortable ids.
    """
    pairs = materialize(pair_split_counts(interactions))
    ranking = pairs.groupBy("item_idx").agg((-F.sum("n_train")).alias("obscurity"))
    if items is not None:
        ranking = (
            items.select("item_idx")
            .join(ranking, "item_idx", "left")
            .fillna({"obscurity": 0})
        )
    ranking = with_row_index(ranking, ["obscurity", "item_idx"], "place").drop(
        "obscurity"
    )
    n_items, ranked_pairs, skewed_users = run_concurrently(
        pairs.sparkSession,
        ranking.count,
        lambda: lookup_join(pairs, ranking, "item_idx"),
        lambda: find_skewed_keys(pairs, "user_idx"),
    )
    held_out = ranked_pairs.filter(" OR ".join(HELD_OUT)).groupBy("user_idx")
    targets = held_out.agg(
        *(
            F.max(F.when(F.col(split), F.col("item_idx"))).alias(f"{split}_idx")
            for split in HELD_OUT
        ),
        *(
            F.max(F.when(F.col(split), F.col("place"))).alias(f"{split}_place")
            for split in HELD_OUT
        ),
    )

    def rank_target(split: str, in_history: Column) -> Column:
        target_position = F.col(f"{split}_place")
        unseen_rank = (
            F.max(target_position)
            + 1
            - F.count_if(in_history & (F.col("place") < target_position))
        )
        seen_rank = n_items - F.count_if(
            in_history & (F.col("item_idx") > F.col(f"{split}_idx"))
        )
        rank = F.when(F.bool_or(F.col(split) & in_history), seen_rank).otherwise(
            unseen_rank
        )
        return F.struct(F.lit(split).alias("split"), rank.alias("rank"))

    in_train = F.col("n_train") > 0
    cases = F.array(
        rank_target("validation", in_train),
        rank_target("test", in_train | F.col("validation")),
    )
    return (
        salted_join(ranked_pairs, targets, "user_idx", heavy=skewed_users)
        .groupBy("user_idx")
        .agg(F.bool_or(in_train).alias("kept"), cases.alias("cases"))
        .filter("kept")
        .select("user_idx", F.inline("cases"))
    )
