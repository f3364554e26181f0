"""Feature tables and the model inputs derived from them."""

from __future__ import annotations

from collections.abc import Mapping
from copy import copy

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators import encoding
from reelrank.operators.graph import interaction_edges
from reelrank.operators.sequences import MAX_LENGTH, N_HELD_OUT, recent_items
from reelrank.operators.vocabulary import require_known_items
from reelrank.runtime import locked_cached_property, materialize, prepare

# Covers a full-length input sequence, its next-item label and the held-out movies.
RECENT_HISTORY_LENGTH = MAX_LENGTH + 1 + N_HELD_OUT


class Dataset:
    """Interactions, item features and user features, with derived model inputs computed lazily and cached."""

    def __init__(
        self,
        interactions: DataFrame | None,
        items: DataFrame | None,
        users: DataFrame | None,
    ):
        self.interactions = interactions
        self.items = items
        self.users = users

    def encoded_by(self, encoders: Mapping[str, encoding.Encoder]) -> Dataset:
        """Return a copy that uses the saved ``encoders`` instead of fitting new ones."""
        dataset = copy(self)
        for entity, encoder in encoders.items():
            setattr(dataset, f"{entity}_encoder", encoder)
            vars(dataset).pop(f"{entity}_vectors", None)
        return dataset

    def of_users(self, users: DataFrame) -> Dataset:
        """Materialize the clicks, histories and features of ``users`` for repeated evaluation. Keeps the full graph."""
        prepare(
            self.interactions.sparkSession,
            self,
            "item_vectors",
            "user_vectors",
            "edges",
            "histories",
        )
        subset = copy(self)
        for table in ("interactions", "histories", "user_vectors"):
            setattr(
                subset,
                table,
                materialize(getattr(self, table).join(users, "user_idx", "left_semi")),
            )
        return subset

    def prepare_for_training(self, with_histories: bool) -> None:
        """Precompute all training inputs concurrently and validate the item vocabulary."""
        tables = (
            "item_vectors",
            "user_vectors",
            "edges",
            *(["histories"] if with_histories else []),
        )
        prepare(self.interactions.sparkSession, self, *tables, "census")
        if self.census["unknown_items"]:
            require_known_items(self.interactions, self.items)

    @locked_cached_property
    def census(self) -> dict[str, int]:
        """Count users and movies in a single query. ``numbering`` is a checksum of the id-to-index mapping."""
        tables = {"item": self.items, "user": self.users}
        endpoints = (
            f"struct('{entity}' AS kind, {entity}_idx AS idx, 1 AS clicks, bigint(NULL) AS code)"
            for entity in tables
        )
        rows = self.interactions.selectExpr(f"inline(array({', '.join(endpoints)}))")
        for entity, table in tables.items():
            rows = rows.union(
                table.selectExpr(
                    f"'{entity}'",
                    f"{entity}_idx",
                    "0",
                    f"xxhash64('{entity}', {entity}_idx, {entity}_id)",
                )
            )
        nodes = rows.groupBy("kind", "idx").agg(
            F.sum("clicks").alias("clicks"), F.max("code").alias("code")
        )
        stats = nodes.selectExpr(
            *(
                f"count_if(kind = '{entity}' AND code IS NOT NULL) AS {entity}s"
                for entity in tables
            ),
            f"count_if(kind = 'user' AND clicks > {N_HELD_OUT}) AS evaluated_users",
            "count_if(kind = 'item' AND code IS NULL) AS unknown_items",
            "bit_xor(code) AS numbering",
        )
        return stats.first().asDict()

    @property
    def n_items(self) -> int:
        return self.census["items"]

    @property
    def n_users(self) -> int:
        return self.census["users"]

    @property
    def n_evaluated_users(self) -> int:
        return self.census["evaluated_users"]

    @locked_cached_property
    def item_encoder(self) -> encoding.Encoder:
        return encoding.item_encoder(self.items)

    @locked_cached_property
    def user_encoder(self) -> encoding.Encoder:
        return encoding.user_encoder(self.users)

    @property
    def encoders(self) -> dict[str, encoding.Encoder]:
        prepare(self.items.sparkSession, self, "item_encoder", "user_encoder")
        return {"item": self.item_encoder, "user": self.user_encoder}

    @locked_cached_property
    def item_vectors(self) -> DataFrame:
        return self.item_encoder.encode(self.items, "item_idx")

    @locked_cached_property
    def user_vectors(self) -> DataFrame:
        return self.user_encoder.encode(self.users, "user_idx")

    @property
    def training_features(self) -> DataFrame:
        """User feature vectors cast to float32 for training."""
        return self.user_vectors.withColumn(
            "features", F.col("features").cast("array<float>")
        )

    @locked_cached_property
    def edges(self) -> DataFrame:
        """Edges of the training graph, which also serve as each user's set of training movies."""
        return materialize(interaction_edges(self.interactions))

    @locked_cached_property
    def histories(self) -> DataFrame:
        """Each user's most recent movies, including held-out ones."""
        return materialize(recent_items(self.interactions, RECENT_HISTORY_LENGTH))
