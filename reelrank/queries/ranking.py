"""Ranking, recommendation and similarity queries using pretrained embeddings, and the popularity baseline.

The pretrained embeddings are the graph model's stored ID embeddings, used unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.arrays import is_finite_vector
from reelrank.models.recommender import PROBABILITY_DECIMALS, SIMILARITY_DECIMALS
from reelrank.operators import graph, metrics, retrieval, scoring, sequences
from reelrank.operators.neighbours import nearest_neighbours
from reelrank.operators.sequences import HELD_OUT, N_HELD_OUT
from reelrank.operators.vectors import ItemVectors
from reelrank.operators.vocabulary import decode_tokens
from reelrank.queries.ingestion import clean_clicks
from reelrank.runtime import run_concurrently, materialize, with_summary_metrics
from reelrank.sources.tables import read_table, read_tables

_PRETRAINED_VECTOR_COLUMN = "lightgcn_vec"


def load_query_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_users").select(
        "user_idx", F.col(_PRETRAINED_VECTOR_COLUMN).alias("query")
    )


def load_item_vectors(spark: SparkSession, folder: str) -> ItemVectors:
    model_items = read_table(spark, folder, "model_items")
    return ItemVectors.measure(
        model_items.select("item_idx", F.col(_PRETRAINED_VECTOR_COLUMN).alias("vec"))
    )


def _load_ranking_inputs(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame, ItemVectors]:
    """Load the interactions, user query vectors and item vectors."""
    return run_concurrently(
        spark,
        lambda: read_table(spark, folder, "interactions"),
        lambda: load_query_vectors(spark, folder),
        lambda: load_item_vectors(spark, folder).prefetched,
    )


def _build_eval_cases(
    interactions: DataFrame, queries: DataFrame, *splits: str
) -> DataFrame:
    cases = sequences.evaluation_cases(
        sequences.recent_items(interactions, N_HELD_OUT + 1), splits
    )
    return cases.drop("items").join(queries, "user_idx")


def _get_train_items(interactions: DataFrame) -> DataFrame:
    return graph.interaction_edges(interactions).select("user_idx", "item_idx")


def _compute_target_ranks(
    interactions: DataFrame, queries: DataFrame, catalog: ItemVectors, *splits: str
) -> DataFrame:
    return scoring.target_ranks(
        _build_eval_cases(interactions, queries, *splits),
        catalog,
        _get_train_items(interactions),
    )


def _load_active_user_inputs(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, ItemVectors, DataFrame]:
    """Load the query vectors of users with at least one click, the item vectors and those users' seen items."""
    interactions, queries, catalog = _load_ranking_inputs(spark, folder)
    active_users = interactions.select("user_idx").distinct()
    return (
        queries.join(active_users, "user_idx"),
        catalog,
        interactions.select("user_idx", "item_idx"),
    )


def target_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each held-out item against the full catalog, with seen items ranked last."""
    return _compute_target_ranks(*_load_ranking_inputs(spark, folder), *HELD_OUT)


def ranking_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hit rate, NDCG and MRR of the pretrained embeddings per split and cutoff."""
    return metrics.ranking_metrics(target_ranks(spark, folder))


def subset_hit_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the early stopping metric: validation HR@10 for the 500 evaluated users with the lowest indices."""
    interactions, queries, catalog = _load_ranking_inputs(spark, folder)
    user_subset = sequences.first_users(sequences.evaluated_users(interactions))
    interactions, queries = (
        df.join(user_subset, "user_idx") for df in (interactions, queries)
    )
    return metrics.hit_counts(
        _compute_target_ranks(interactions, queries, catalog, "validation")
    )


def metrics_by_engagement_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Compute test metrics and repeat target counts per engagement tier, to compare light and heavy users."""
    tiers = read_table(spark, folder, "user_profiles").select(
        "user_idx", "user_engagement_tier"
    )
    return (
        _compute_target_ranks(*_load_ranking_inputs(spark, folder), "test")
        .join(tiers, "user_idx")
        .groupBy("user_engagement_tier")
        .agg(
            F.count("*").alias("n_cases"),
            F.count_if("seen").alias("n_repeats"),
            *metrics.headline_metrics(),
        )
    )


def recommend_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Return each evaluated user's top 10 items with and without training items, flagging the validation target."""
    interactions, queries, catalog = _load_ranking_inputs(spark, folder)
    cases = _build_eval_cases(interactions, queries, "validation").withColumn(
        "exclude_history", F.explode(F.lit([True, False]))
    )
    seen_items = _get_train_items(interactions).withColumn(
        "exclude_history", F.lit(True)
    )
    top_items = scoring.top_items(cases, catalog, seen_items, softmax=True)
    return decode_tokens(
        top_items, read_table(spark, folder, "item_profiles"), "item_idx"
    ).select(
        "user_idx",
        "exclude_history",
        "rank",
        "item_idx",
        "item_id",
        F.round("prob", PROBABILITY_DECIMALS).alias("prob"),
        (F.col("item_idx") == F.col("target")).alias("is_target"),
    )


def recommend_sampled(spark: SparkSession, folder: str) -> DataFrame:
    """Sample 10 unseen items per user, weighted by probability, for more diverse recommendations."""
    sampled_items = scoring.sampled_items(
        *_load_active_user_inputs(spark, folder)
    ).withColumnRenamed("rank", "draw")
    return sampled_items.select(
        "user_idx",
        "draw",
        "item_idx",
        F.round("prob", PROBABILITY_DECIMALS).alias("prob"),
    )


def approx_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate top 10 unseen items per user by scoring a subset of the catalog."""
    return retrieval.approx_top_items(*_load_active_user_inputs(spark, folder))


def approx_similar_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return 10 approximate nearest neighbours per item, avoiding an all-pairs comparison."""
    return retrieval.approx_similar_items(load_item_vectors(spark, folder))


def similar_items(spark: SparkSession, folder: str, dim: int = 64) -> DataFrame:
    """Return the exact 10 nearest neighbours by cosine similarity for each valid vector in the embeddings table.

    The ``similarity`` column metadata records the fractions of work pruned by angular bounds.
    """
    valid_df = read_table(spark, folder, "embeddings").filter(
        is_finite_vector(F.col("embedding"), dim)
    )
    knn_result = nearest_neighbours(
        ItemVectors.measure(
            valid_df.selectExpr("vec_id AS item_idx", "embedding AS vec")
        )
    )
    neighbours = knn_result.lists.select(
        F.col("item_idx").alias("vec_id"),
        "rank",
        F.col("similar_idx").alias("similar_id"),
        F.round("similarity", SIMILARITY_DECIMALS).alias("similarity"),
    )
    return with_summary_metrics(neighbours, "similarity", knn_result.skipped)


def propagate_one_hop(spark: SparkSession, folder: str) -> DataFrame:
    """Return all user and item embeddings after one propagation step over the training graph."""
    edges, (_, queries, catalog) = run_concurrently(
        spark,
        lambda: materialize(
            graph.interaction_edges(read_table(spark, folder, "interactions"))
        ),
        lambda: _load_ranking_inputs(spark, folder),
    )
    return graph.node_table(
        *graph.build_vector_graph(
            edges, queries.toDF("user_idx", "vec"), catalog
        ).one_hop()
    )


def popularity_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ranking metrics for a baseline that recommends the most popular unseen items to each user."""
    interactions, items = read_tables(spark, folder, "interactions", "item_profiles")
    return metrics.ranking_metrics(metrics.popularity_ranks(interactions, items))


def raw_log_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the popularity baseline directly from the watch log.

    Raw IDs sort in the same order as their indices, so indexing is skipped.
    """
    column_mapping = {"row_no": "ord", "user_id": "user_idx", "item_id": "item_idx"}
    clicks = materialize(
        clean_clicks(spark, folder)
        .select(*column_mapping, "datetime")
        .withColumnsRenamed(column_mapping)
    )
    return metrics.ranking_metrics(metrics.popularity_ranks(clicks))
