"""Build feature vectors, splits, training examples and the training graph from the feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.models.dataset import RECENT_HISTORY_LENGTH, Dataset
from reelrank.models.networks import ARCHITECTURES
from reelrank.operators import (
    encoding,
    examples,
    graph,
    sequences,
    summaries,
    vectors,
    vocabulary,
)
from reelrank.operators.sequences import MAX_LENGTH, N_HELD_OUT
from reelrank.operators.skew import shuffle_join
from reelrank.plans import training_data
from reelrank.runtime import (
    run_concurrently,
    repartition_across_cores,
    materialize,
    new_scratch_path,
)
from reelrank.sources.tables import read_table, read_tables


def _read_interactions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "interactions")


def _latest_train_items(spark: SparkSession, folder: str, max_items: int) -> DataFrame:
    return sequences.train_items(
        sequences.recent_items(
            _read_interactions(spark, folder), max_items + N_HELD_OUT
        )
    )


def dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row of exact counts: interactions, users and items before and after the split, and graph entries."""
    return summaries.dataset_summary(_read_interactions(spark, folder))


def check_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether all interaction tokens are within each sequence model's vocabulary."""
    vocabularies = {
        name: model.vocabulary for name, model in ARCHITECTURES.items() if model.network
    }
    return vocabulary.vocabulary_report(
        *read_tables(spark, folder, "interactions", "item_profiles"), vocabularies
    )


def item_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each token's standardized feature vector, with the feature names in the column metadata."""
    return training_data.token_vectors(
        encoding.item_vectors(read_table(spark, folder, "item_profiles"))
    )


def user_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's standardized feature vector, with the feature names in the column metadata."""
    return encoding.user_vectors(read_table(spark, folder, "user_profiles"))


def user_column_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return summary statistics and the encoding strategy for each numeric user column."""
    profiles = read_table(spark, folder, "user_profiles")
    return encoding.column_stats(
        profiles, "user_idx", encoding.USER_CATEGORIES, encoding.SPARSITY_THRESHOLD
    )


def user_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's full history in chronological order, as tokens and as item IDs."""
    item_struct = F.struct(
        vocabulary.CAUSAL.token(F.col("item_idx")).alias("token"), "item_id"
    )
    return sequences.full_histories(
        _read_interactions(spark, folder), item_struct
    ).select(
        "user_idx",
        F.size("items").cast("long").alias("n_clicks"),
        F.col("items.token").alias("tokens"),
        F.col("items.item_id").alias("item_ids"),
    )


def warm_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Filter to users with at least three interactions, without assigning positions or splits."""
    return sequences.filter_min_history(_read_interactions(spark, folder))


def leave_one_out_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return each click with its sequence position and split, for users with at least three clicks."""
    split_df = sequences.leave_one_out(
        _read_interactions(spark, folder).select(
            "ord", "user_idx", "item_idx", "datetime"
        )
    )
    return split_df.drop("datetime")


def item_loss_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return each token's click count, share of all clicks and a loss weight that upweights rare items."""
    return training_data.token_weights(
        *read_tables(spark, folder, "interactions", "item_profiles")
    )


def masked_examples(spark: SparkSession, folder: str, epochs: int = 2) -> DataFrame:
    """Return the latest training tokens per epoch and user, with 20% of them masked and labelled."""
    return examples.masked_examples(
        _latest_train_items(spark, folder, MAX_LENGTH), range(epochs)
    )


def next_item_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest training tokens per user, each labelled with the next token."""
    return examples.next_item_examples(
        _latest_train_items(spark, folder, MAX_LENGTH + 1)
    )


def inference_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the padded input and target of each validation and test case, in masked and causal token layouts."""
    histories = sequences.recent_items(
        _read_interactions(spark, folder), RECENT_HISTORY_LENGTH
    )
    return examples.inference_inputs(sequences.evaluation_cases(histories))


def bpr_triples(spark: SparkSession, folder: str, epochs: int = 5) -> DataFrame:
    """Sample one positive item (in the user's training clicks) and one negative item per epoch and user."""
    edges = materialize(interaction_edges(spark, folder))
    return examples.bpr_triples(
        edges, read_table(spark, folder, "item_profiles"), range(epochs)
    )


def epoch_batches(spark: SparkSession, folder: str, epochs: int = 3) -> DataFrame:
    """Randomly order the training users for each epoch and assign each a position and a batch of size 256."""
    return examples.epoch_batches(
        sequences.evaluated_users(_read_interactions(spark, folder)), range(epochs)
    )


def attach_features(spark: SparkSession, folder: str) -> DataFrame:
    """Join item and user feature vectors to each user's latest training tokens."""
    item_features, user_features, n_items = run_concurrently(
        spark,
        lambda: encoding.item_vectors(read_table(spark, folder, "item_profiles")),
        lambda: user_vectors(spark, folder),
        lambda: read_table(spark, folder, "item_profiles").count(),
    )
    item_lookup = vectors.ItemVectors(
        item_features.toDF("item_idx", "vec"),
        n_items,
        len(encoding.feature_names(item_features)),
    )
    histories = _latest_train_items(spark, folder, MAX_LENGTH)
    joined_df = shuffle_join(
        histories, user_features.toDF("user_idx", "user_features"), "user_idx"
    )
    return vectors.attach_item_vectors(
        joined_df, ["user_idx"], item_lookup, "item_features"
    ).select(
        "user_idx",
        vocabulary.MASKED.tokens(F.col("items")).alias("tokens"),
        "item_features",
        "user_features",
    )


def interaction_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user-item pair in the training split with its interaction count."""
    return graph.interaction_edges(_read_interactions(spark, folder))


def normalized_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """Return both directions of each training edge, with weights normalized by the endpoint degrees."""
    edges = materialize(interaction_edges(spark, folder))
    return graph.normalized_adjacency(edges, read_table(spark, folder, "user_profiles"))


def init_embeddings(spark: SparkSession, folder: str, dim: int = 64) -> DataFrame:
    """Return a deterministic Glorot-initialized embedding for each user and item."""

    def build_embeddings(kind: str) -> DataFrame:
        ids = read_table(spark, folder, f"{kind}_profiles").selectExpr(
            f"'{kind}' AS kind", f"{kind}_idx AS idx"
        )
        bound = vectors.glorot_bound(ids.count(), dim)
        embedding_columns = {
            "bound": F.lit(bound),
            "vec": vectors.random_vector("idx", kind, dim, bound),
        }
        return repartition_across_cores(ids, "idx").withColumns(embedding_columns)

    users, items = run_concurrently(
        spark, lambda: build_embeddings("user"), lambda: build_embeddings("item")
    )
    return users.union(items)


def export_training_data(spark: SparkSession, folder: str) -> DataFrame:
    """Export the splits, feature vectors, loss weights and training graph, then read the splits back."""
    output_path = new_scratch_path(spark, "training-data")
    dataset = Dataset(
        *read_tables(spark, folder, "interactions", "item_profiles", "user_profiles")
    )
    training_data.export_training_data(dataset, output_path)
    return training_data.read_whole_splits(spark, output_path)
