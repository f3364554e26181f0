"""Batch inference: apply one model to all users of a dataset.

Each model produces a query vector per user or evaluation case and a catalog of movie vectors, so
all models share the same evaluation, recommendation and loss jobs.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.arrays import last
from reelrank.functions.batches import (
    split_batch,
    list_lengths,
    parent_indices,
    to_list_array,
    to_matrix,
    flatten_lists,
)
from reelrank.models.binding import bind_by_id
from reelrank.models.dataset import Dataset
from reelrank.models.layers import ForwardPass
from reelrank.models.networks import encode_profiles, movie_inputs
from reelrank.models.weights import Model, select_layers
from reelrank.operators import scoring
from reelrank.operators.catalog_scan import query_keys, with_seen
from reelrank.operators.encoding import feature_names
from reelrank.operators.graph import VectorGraph, build_vector_graph
from reelrank.operators.neighbours import nearest_neighbours
from reelrank.operators.sequences import HELD_OUT, MAX_LENGTH, evaluation_cases
from reelrank.operators.skew import shuffle_join
from reelrank.operators.vectors import (
    ItemVectors,
    extended_schema,
    map_batches,
    map_vectors,
    supply_vectors,
)
from reelrank.operators.vocabulary import NO_LABEL, decode_tokens, require_known_items
from reelrank.runtime import locked_cached_property, repartition_across_cores, prepare

PROBABILITY_DECIMALS = 6
SIMILARITY_DECIMALS = 4

_SEQUENCES_PER_CHUNK = 128


def chunk_by_length(
    batch: pa.RecordBatch, size: int = _SEQUENCES_PER_CHUNK
) -> Iterator[pa.RecordBatch]:
    """Sort a batch by descending sequence length, as the networks expect, and split it into chunks."""
    return split_batch(
        batch.take(np.argsort(-list_lengths(batch["items"]), kind="stable")), size
    )


class Recommender(ABC):
    """A model's weights bound to a dataset. Use ``create_recommender`` to get the right subclass."""

    # Properties that ``queries`` depends on, listed so a job can compute them concurrently with its own.
    query_inputs: tuple[str, ...]

    def __init__(self, model: Model, data: Dataset):
        self.model = model
        self.data = data

    @property
    @abstractmethod
    def catalog(self) -> ItemVectors:
        """The item vectors that queries are scored against."""

    @property
    @abstractmethod
    def similarity_space(self) -> ItemVectors:
        """The vectors used for item-to-item similarity."""

    @abstractmethod
    def queries(self, histories: DataFrame) -> DataFrame:
        """Replace each row's ``items`` array, the history of user ``user_idx``, with a ``query`` vector.

        If the catalog is small enough to broadcast, the result is repartitioned across all cores.
        """

    def queries_for_scan(
        self, histories: DataFrame, seen: DataFrame | None
    ) -> DataFrame:
        """Build ``queries``. For a broadcast catalog, attach ``seen`` movies first to avoid another shuffle."""
        if not self.catalog.fits:
            return self.queries(histories)
        return self.queries(
            with_seen(histories, seen).select(*histories.columns, "_seen")
        )

    def prepare(self, *properties: str) -> None:
        prepare(self.model.spark, self, *properties)

    @locked_cached_property
    def id_vectors(self) -> ItemVectors:
        return ItemVectors.measure(self.model.items.select("item_idx", "vec"))

    @locked_cached_property
    def vocabulary_checked(self) -> bool:
        require_known_items(self.data.interactions, self.model.items)
        return True

    def _fused(self, *layers: str, smoothed: ItemVectors | None = None) -> ItemVectors:
        """Fuse the id embeddings with movie features and optional ``smoothed`` vectors, using only ``layers``."""
        self.prepare("model.dense", "id_vectors", "data.item_vectors")
        tensors = self.model.tensors(
            item_features=feature_names(self.data.item_vectors)
        )
        rows = self.id_vectors.rows.join(self.data.item_vectors, "item_idx")
        if smoothed is not None:
            rows = rows.join(
                smoothed.rows.withColumnRenamed("vec", "smoothed"), "item_idx"
            )
        fuse = partial(movie_inputs, ForwardPass(select_layers(tensors, *layers)))
        return self.id_vectors.derive(map_vectors(rows, rows.columns[1:], fuse))

    @locked_cached_property
    def content_vectors(self) -> ItemVectors:
        """Each movie's id embedding fused with its projected features."""
        return self._fused("proj", "content_gate")

    @locked_cached_property
    def profile_encoder(self) -> ForwardPass:
        self.prepare("model.dense", "data.user_vectors")
        return ForwardPass(
            select_layers(
                self.model.tensors(user_features=feature_names(self.data.user_vectors)),
                "user_",
            )
        )

    def encoded_users(self) -> DataFrame:
        """Project each user profile into the model's embedding space: ``user_idx, vec``."""
        encode = partial(encode_profiles, self.profile_encoder)
        return map_vectors(self.data.user_vectors, ["features"], encode)

    def _graph_over(self, items: ItemVectors) -> VectorGraph:
        return build_vector_graph(
            self.data.edges, self.model.users.select("user_idx", "vec"), items
        )

    def ranks(
        self, splits: Sequence[str] = tuple(HELD_OUT), users: DataFrame | None = None
    ) -> DataFrame:
        """Rank all or selected users' held-out movies in the full catalog: ``user_idx, split, target, seen, rank``."""
        self.prepare(
            *self.query_inputs,
            "catalog.prefetched",
            "data.histories",
            "data.edges",
            "vocabulary_checked",
        )
        histories = self.data.histories
        seen = self.data.edges.select("user_idx", "item_idx")
        if users is not None:
            histories = histories.join(users, "user_idx")
            seen = seen.join(users, "user_idx")
        cases = self.queries_for_scan(evaluation_cases(histories, splits), seen)
        return scoring.target_ranks(cases, self.catalog, seen)

    def named(self, recs: DataFrame) -> DataFrame:
        """Add ``item_id`` to the recommendations and round ``prob``."""
        decoded = decode_tokens(recs, self.data.items, "item_idx")
        return decoded.withColumn("prob", F.round("prob", PROBABILITY_DECIMALS))

    def marking_unserved(self, recs: DataFrame, requests: DataFrame) -> DataFrame:
        """Replace the results of each request the model cannot serve with one row with rank 0 and a null movie.

        This only affects the graph model, for cold-start users added after it was saved.
        """
        return recs

    def recommend(
        self, k: int = 10, sample: bool = False, exclude_history: bool = True
    ) -> DataFrame:
        """Recommend movies for every user with a click: ``user_idx, rank, item_idx, item_id, score, prob``.

        Returns the top ``k`` or, with ``sample``, a sample weighted by ``prob`` and ranked in draw order.
        See also ``marking_unserved``.
        """
        self.prepare(*self.query_inputs, "catalog.prefetched", "data.histories")
        select_items = (
            scoring.sampled_items
            if sample
            else partial(scoring.top_items, softmax=True)
        )
        seen = (
            self.data.interactions.select("user_idx", "item_idx")
            if exclude_history
            else None
        )
        recs = self.named(
            select_items(
                self.queries_for_scan(self.data.histories, seen), self.catalog, seen, k
            )
        )
        recs = recs.select("user_idx", "rank", "item_idx", "item_id", "score", "prob")
        return self.marking_unserved(recs, self.data.histories.select("user_idx"))

    def recommend_before_test(self, k: int = 10) -> DataFrame:
        """Return each evaluated user's top ``k`` recommendations as of just before the test click."""
        self.prepare(
            *self.query_inputs, "catalog.prefetched", "data.histories", "data.edges"
        )
        cases = evaluation_cases(self.data.histories, ["test"]).drop("split", "target")
        seen = self.data.edges.select("user_idx", "item_idx")
        return scoring.top_items(
            self.queries_for_scan(cases, seen), self.catalog, seen, k
        )

    def similar_items(self, k: int = 10, subset: DataFrame | None = None) -> DataFrame:
        """Find the nearest neighbours of all movies, or only of those in ``subset``.

        Returns ``item_idx, rank, similar_idx, similar_id, similarity``.
        """
        space = self.similarity_space
        needs_index = subset is None and not space.fits
        neighbours = (
            nearest_neighbours(space, k).lists
            if needs_index
            else scoring.similar_items(space, k, subset)
        )
        decoded = decode_tokens(
            neighbours, self.data.items, "similar_idx", "similar_id"
        )
        similarity = F.round("similarity", SIMILARITY_DECIMALS)
        return decoded.select(
            "item_idx",
            "rank",
            "similar_idx",
            "similar_id",
            similarity.alias("similarity"),
        )


class GraphRecommender(Recommender):
    """LightGCN: a user's query is their graph-smoothed id embedding plus their encoded profile."""

    query_inputs = ("user_embeddings", "profile_encoder")

    @locked_cached_property
    def graph(self) -> VectorGraph:
        self.prepare("content_vectors", "data.edges")
        return self._graph_over(self.content_vectors.materialized())

    @locked_cached_property
    def user_embeddings(self) -> DataFrame:
        return self.graph.smoothed_users(self.model.architecture.hops)

    @locked_cached_property
    def catalog(self) -> ItemVectors:
        return self.graph.smoothed_items(self.model.architecture.hops)

    @property
    def similarity_space(self) -> ItemVectors:
        return self.catalog

    def marking_unserved(self, recs: DataFrame, requests: DataFrame) -> DataFrame:
        if "is_new" not in self.model.users.columns:
            return recs
        new_users = self.model.users.filter("is_new")
        placeholders = requests.join(new_users, "user_idx", "left_semi").withColumn(
            "rank", F.lit(0)
        )
        return recs.join(new_users, "user_idx", "left_anti").unionByName(
            placeholders, allowMissingColumns=True
        )

    def user_sides(self) -> DataFrame:
        """Return each user's profile ``features`` and smoothed ``vec``."""
        return shuffle_join(self.user_embeddings, self.data.user_vectors, "user_idx")

    def queries(self, histories: DataFrame) -> DataFrame:
        encoder = self.profile_encoder

        def add_profile(vectors: np.ndarray, features: np.ndarray) -> np.ndarray:
            return vectors + encode_profiles(encoder, features)

        queries = map_vectors(
            self.user_sides(), ["vec", "features"], add_profile, "query"
        )
        rows = shuffle_join(histories.drop("items"), queries, "user_idx")
        return (
            repartition_across_cores(rows, histories.columns[0])
            if self.id_vectors.fits
            else rows
        )


class SequenceRecommender(Recommender):
    """Sequential models over a user's most recent movies: the two transformers and the recurrent network."""

    query_inputs = ("input_vectors.prefetched", "model.dense", "data.user_vectors")

    @locked_cached_property
    def graph_vectors(self) -> ItemVectors:
        """The movie id embeddings, smoothed over the training graph."""
        self.prepare("id_vectors.prefetched", "data.edges")
        return self._graph_over(self.id_vectors).smoothed_items(
            self.model.architecture.hops
        )

    @locked_cached_property
    def input_vectors(self) -> ItemVectors:
        """The network's input embedding for each movie."""
        if not self.model.architecture.hops:
            return self.content_vectors
        self.prepare("graph_vectors", "data.item_vectors")
        return self._fused(
            "proj", "content_gate", "graph_gate", smoothed=self.graph_vectors
        )

    @locked_cached_property
    def catalog(self) -> ItemVectors:
        if not self.model.architecture.is_masked:
            return self.id_vectors
        # Append the bias as an extra dimension; every query has a constant 1 in that position.
        rows = self.model.items.select(
            "item_idx", F.concat("out", F.array("bias")).alias("vec")
        )
        return self.id_vectors.derive(rows, self.id_vectors.width + 1)

    @property
    def similarity_space(self) -> ItemVectors:
        """Id embeddings plus the ungated content projection; gating would suppress most of the content signal."""
        return self._fused("proj")

    def queries(self, histories: DataFrame) -> DataFrame:
        items = F.col("items")
        if self.model.architecture.is_masked:
            # Append the position to predict. It is masked, so any movie works as a placeholder.
            items = F.array_append(items, F.element_at(items, -1))
        return self.read_slots(histories.withColumn("items", last(items, MAX_LENGTH)))

    def current_queries(self) -> DataFrame:
        """Encode each user's history to date as ``user_idx, query``, without the bias dimension."""
        self.prepare(*self.query_inputs, "data.histories")
        return self.queries(self.data.histories).withColumn(
            "query", F.slice("query", 1, self.id_vectors.width)
        )

    def read_slots(self, sequences: DataFrame) -> DataFrame:
        """Run the network over each ``items`` sequence and return the ``query`` at its last position.

        If the input has a ``labels`` array, return one ``slot, target, query`` row per labelled position instead.
        """
        self.prepare(*self.query_inputs)
        architecture = self.model.architecture
        tensors = self.model.tensors(
            user_features=feature_names(self.data.user_vectors)
        )
        weights = self.model.spark.sparkContext.broadcast(tensors)
        is_labelled = "labels" in sequences.columns
        passthrough_cols = [
            name for name in sequences.columns if name not in ("items", "labels")
        ]
        enriched = shuffle_join(sequences, self.data.user_vectors, "user_idx")
        rows, get_vectors = supply_vectors(
            enriched, query_keys(sequences.select(passthrough_cols)), self.input_vectors
        )

        def encode(chunk: pa.RecordBatch) -> pa.RecordBatch:
            net = ForwardPass(weights.value)
            lengths = list_lengths(chunk["items"])
            ends = np.cumsum(lengths)
            positions = (
                np.flatnonzero(flatten_lists(chunk["labels"]) != NO_LABEL)
                if is_labelled
                else ends - 1
            )
            users = encode_profiles(net, to_matrix(chunk["features"]))
            queries = architecture.network(
                net, get_vectors(chunk), users, lengths, positions
            )
            if architecture.is_masked:
                queries = np.c_[queries, np.ones(len(queries))]
            row_idx = parent_indices(lengths)[positions]
            columns = {name: chunk[name].take(row_idx) for name in passthrough_cols}
            if is_labelled:
                columns |= {
                    "slot": positions - ends[row_idx] + MAX_LENGTH,
                    "target": flatten_lists(chunk["labels"])[positions],
                }
            return pa.record_batch(columns | {"query": to_list_array(queries)})

        extra_fields = (
            "slot bigint, target bigint, " if is_labelled else ""
        ) + "query array<double>"
        schema = extended_schema(sequences, passthrough_cols, extra_fields)
        return map_batches(
            rows, lambda batch: map(encode, chunk_by_length(batch)), schema
        )


def create_recommender(
    model: Model, data: Dataset
) -> GraphRecommender | SequenceRecommender:
    """Bind a model to a dataset. Saved models match by id and use their own encoders; raw tables match by index."""
    if model.encoders is not None:
        model, data = bind_by_id(model, data), data.encoded_by(model.encoders)
    return (
        SequenceRecommender(model, data)
        if model.architecture.network
        else GraphRecommender(model, data)
    )
