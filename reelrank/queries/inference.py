"""Batch inference on the feature tables with the four pretrained recommenders."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.models import checkpoints, losses
from reelrank.models.dataset import Dataset
from reelrank.models.fold_in import FoldIn
from reelrank.models.networks import ARCHITECTURES
from reelrank.models.recommender import Recommender, create_recommender
from reelrank.models.weights import Model
from reelrank.operators import graph, metrics, sessions, vocabulary
from reelrank.operators.sequences import N_HELD_OUT, TIME_ORDER
from reelrank.operators.skew import lookup_join
from reelrank.plans import serving
from reelrank.plans.evaluation import per_model, results_table
from reelrank.runtime import (
    run_concurrently,
    materialize,
    new_scratch_path,
    with_summary_metrics,
)
from reelrank.sources.tables import read_table, read_tables

_DATA_TABLES = ("interactions", "item_profiles", "user_profiles")
_WEIGHT_TABLES = ("model_layers", "model_items", "model_users")


def load_recommenders(
    spark: SparkSession,
    folder: str,
    model_names: Collection[str],
    without: Collection[str] = (),
) -> dict[str, Recommender]:
    """Load pretrained recommenders that share one dataset, skipping the tables listed in ``without``."""
    if not any(ARCHITECTURES[name].hops for name in model_names):
        without = (*without, "model_users")
    table_names = [
        name for name in (*_DATA_TABLES, *_WEIGHT_TABLES) if name not in without
    ]
    tables = dict(zip(table_names, read_tables(spark, folder, *table_names)))
    dataset = Dataset(*map(tables.get, _DATA_TABLES))
    weight_tables = list(map(tables.get, _WEIGHT_TABLES))
    return {
        name: create_recommender(
            Model.from_shared_tables(name, *weight_tables), dataset
        )
        for name in model_names
    }


def _load_recommender(
    spark: SparkSession, folder: str, model_name: str, without: Collection[str] = ()
) -> Recommender:
    return load_recommenders(spark, folder, [model_name], without)[model_name]


def _evaluate(spark: SparkSession, folder: str, model_name: str) -> DataFrame:
    return metrics.ranking_metrics(_load_recommender(spark, folder, model_name).ranks())


def content_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each movie's ID embedding fused with its projected features, per model."""
    models = load_recommenders(
        spark,
        folder,
        ARCHITECTURES,
        without=("interactions", "user_profiles", "model_users"),
    )
    return per_model(models, lambda model: model.content_vectors.rows)


def encode_users(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every user profile with each model's gated user encoder."""
    unused_tables = ("interactions", "item_profiles", "model_items", "model_users")
    return per_model(
        load_recommenders(spark, folder, ARCHITECTURES, unused_tables),
        Recommender.encoded_users,
    )


def lightgcn_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return LightGCN's final user and movie embeddings: ID embeddings and content propagated over three hops."""
    model = _load_recommender(spark, folder, "lightgcn", without=["user_profiles"])
    model.prepare("user_embeddings", "catalog")
    return graph.node_table(model.user_embeddings, model.catalog)


def gru_graph_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the GRU model's movie embeddings propagated over two hops, keyed by token, with zeros for PAD."""
    embeddings = _load_recommender(
        spark, folder, "gru", without=("item_profiles", "user_profiles", "model_layers")
    ).graph_vectors
    zeros = F.array_repeat(F.lit(0.0), embeddings.width or ARCHITECTURES["gru"].width)
    return vocabulary.with_special_tokens(embeddings.rows, vocabulary.CAUSAL, vec=zeros)


def bert4rec_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each user's history as a BERT4Rec query vector."""
    return _load_recommender(spark, folder, "bert4rec").current_queries()


def sasrec_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each user's history as a SASRec query vector."""
    return _load_recommender(spark, folder, "sasrec").current_queries()


def gru_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each user's history as a query vector for the GRU graph model."""
    return _load_recommender(spark, folder, "gru").current_queries()


def lightgcn_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute full-catalog validation and test metrics for LightGCN."""
    return _evaluate(spark, folder, "lightgcn")


def bert4rec_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute full-catalog validation and test metrics for BERT4Rec."""
    return _evaluate(spark, folder, "bert4rec")


def sasrec_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute full-catalog validation and test metrics for SASRec."""
    return _evaluate(spark, folder, "sasrec")


def gru_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute full-catalog validation and test metrics for the GRU graph model."""
    return _evaluate(spark, folder, "gru")


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """Compare hit rate@10, NDCG@10 and MRR for all four models on the same test cases."""
    return results_table(load_recommenders(spark, folder, ARCHITECTURES))


def lightgcn_recommend(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend ten unseen movies per user with LightGCN."""
    return _load_recommender(spark, folder, "lightgcn").recommend()


def bert4rec_recommend(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend ten unseen movies per user with BERT4Rec."""
    return _load_recommender(spark, folder, "bert4rec").recommend()


def sasrec_recommend(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend ten unseen movies per user with SASRec."""
    return _load_recommender(spark, folder, "sasrec").recommend()


def gru_recommend(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend ten unseen movies per user with the GRU graph model."""
    return _load_recommender(spark, folder, "gru").recommend()


def lightgcn_serve_newcomers(
    spark: SparkSession, folder: str, since: str = "2023-07-01 00:00:00"
) -> DataFrame:
    """Return a query vector and ten unseen movies for each user first seen at or after ``since``.

    The model is frozen on the other users. For new users with at least three clicks, the last is held out for testing.
    """
    base = _load_recommender(spark, folder, "lightgcn")
    interactions = base.data.interactions.drop("user_id", "item_id")
    profiles = base.data.users
    test_click = F.when(
        F.count("*") > N_HELD_OUT, F.max(F.struct(*TIME_ORDER))["ord"]
    ).alias("test_click")
    users = interactions.groupBy("user_idx").agg(
        F.min("datetime").alias("arrived"), test_click
    )
    new_users = materialize(
        users.filter(F.col("arrived") >= F.lit(since).cast("timestamp_ntz"))
    )
    clicks = lookup_join(interactions, new_users, "user_idx", "left")

    existing_data = Dataset(
        clicks.filter(F.isnull("arrived")),
        base.data.items,
        profiles.join(new_users, "user_idx", "anti"),
    )
    histories = clicks.filter(
        F.isnotnull("arrived") & ~F.col("ord").eqNullSafe(F.col("test_click"))
    )
    return FoldIn(create_recommender(base.model, existing_data)).serve(
        histories, profiles.join(new_users, "user_idx", "semi")
    )


def lightgcn_place_new_movies(
    spark: SparkSession, folder: str, since: int = 2022
) -> DataFrame:
    """Return an embedding and the ten nearest existing movies for each movie released in year ``since`` or later.

    The model is frozen on the other movies, including undated ones, and their clicks. New movies are
    folded in using only their profiles and viewers; their stored embeddings are never read.
    """
    base = _load_recommender(spark, folder, "lightgcn", without=["user_profiles"])
    interactions = base.data.interactions.drop("user_id", "item_id")
    profiles = base.data.items
    is_new = F.coalesce(F.col("release_year") >= since, F.lit(False))
    new_items = materialize(profiles.filter(is_new).select("item_idx", "release_year"))
    clicks = lookup_join(interactions, new_items, "item_idx", "left")

    model = replace(
        base.model, items=base.model.items.join(new_items, "item_idx", "anti")
    )
    frozen = create_recommender(
        model, Dataset(clicks.filter(~is_new), profiles.filter(~is_new), None)
    )
    return FoldIn(frozen).place_movies(clicks.filter(is_new), profiles.filter(is_new))


def lightgcn_similar_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return each movie's ten nearest neighbors in LightGCN's final embedding space."""
    return _load_recommender(
        spark, folder, "lightgcn", without=["user_profiles"]
    ).similar_items()


def content_similar_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return each movie's ten nearest neighbors by ID embedding plus ungated content, for both transformers."""
    models = load_recommenders(
        spark, folder, ["bert4rec", "sasrec"], without=("interactions", "user_profiles")
    )
    return per_model(models, Recommender.similar_items)


def recommend_for_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Return top and sampled BERT4Rec and LightGCN recommendations per session, with and without history exclusion."""
    models = load_recommenders(spark, folder, ["bert4rec", "lightgcn"])
    clicks = models["bert4rec"].data.interactions.selectExpr(
        "ord AS row_no", "user_idx AS user_id", "item_idx", "datetime"
    )
    histories = materialize(
        sessions.sessionize(clicks).withColumnsRenamed(
            {"row_no": "ord", "user_id": "user_idx"}
        )
    )

    def recommend_variants(model: Recommender) -> DataFrame:
        requests = serving.Requests(model, histories)

        def recommend(exclude: bool) -> DataFrame:
            return requests.answer(exclude_history=exclude).withColumn(
                "exclude_history", F.lit(exclude)
            )

        return DataFrame.union(
            *run_concurrently(
                spark, partial(recommend, True), partial(recommend, False)
            )
        )

    result_cols = "rank", "item_id", "score", "prob", "sampled_id", "sampled_prob"
    return per_model(models, recommend_variants).select(
        "user_idx", "session_id", "model", "exclude_history", *result_cols
    )


def similar_to_chosen_items(
    spark: SparkSession, folder: str, hours: int = 168
) -> DataFrame:
    """For three models, return the ten nearest neighbors of each movie watched in the log's last ``hours`` hours."""
    models = load_recommenders(
        spark, folder, ["lightgcn", "bert4rec", "sasrec"], without=["user_profiles"]
    )
    interactions = models["lightgcn"].data.interactions
    cutoff = interactions.agg(
        F.max("datetime") - F.expr(f"INTERVAL {hours:d} HOURS")
    ).scalar()
    recent_items = materialize(
        interactions.filter(F.col("datetime") >= cutoff).select("item_id").distinct()
    )
    return per_model(models, lambda model: serving.similar_to(model, recent_items))


def bpr_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Compute LightGCN's margin and BPR loss on each user's first-epoch triplet.

    ``mean_loss`` is stored in the metadata of the ``loss`` column.
    """
    user_losses = losses.epoch_bpr_losses(_load_recommender(spark, folder, "lightgcn"))
    return with_summary_metrics(
        user_losses, "loss", losses.mean_bpr_loss(user_losses).first().asDict()
    )


def next_item_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Compute popularity-weighted next-item cross-entropy for SASRec and the GRU model on all training rows."""
    return per_model(
        load_recommenders(spark, folder, ["sasrec", "gru"]), losses.sequence_loss
    )


def masked_item_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Compute popularity-weighted cross-entropy for BERT4Rec on the first epoch's masked items."""
    recommender = _load_recommender(spark, folder, "bert4rec")
    full_model = recommender.model.with_special_outputs(
        read_table(spark, folder, "model_special_outputs")
    )
    return per_model(
        {full_model.name: create_recommender(full_model, recommender.data)},
        losses.sequence_loss,
    )


def checkpoint_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Save and reload a checkpoint of each model, then return a fingerprint of every tensor."""
    checkpoint_dir = new_scratch_path(spark, "checkpoints")

    def save_and_describe(recommender: Recommender) -> DataFrame:
        checkpoints.save_model(
            recommender.model,
            recommender.data,
            f"{checkpoint_dir}/{recommender.model.name}",
        )
        return checkpoints.describe_tensors(
            checkpoints.load_model(spark, f"{checkpoint_dir}/{recommender.model.name}")
        )

    tensor_stats = per_model(
        load_recommenders(spark, folder, ARCHITECTURES, without=["interactions"]),
        save_and_describe,
    )
    return tensor_stats.select(
        "tensor", "model", "n_rows", "n_values", "abs_sum", "position_sum"
    )
