"""Fold cold-start users and movies into a saved graph recommender without changing its existing embeddings.

A new user's clicks are modeled as samples from the softmax of their query over the frozen catalog. The
prior is the query that best fits all existing users' clicks, and the user's embedding is one Newton step
from it towards their own movies. This needs only the sum of those movies' embeddings, so a history of
any length can be aggregated on the executors. The prior's weight decreases as the click count grows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.arrays import collect_ordered_list
from reelrank.functions.batches import to_matrix
from reelrank.models.layers import ForwardPass
from reelrank.models.networks import encode_profiles, fuse_content
from reelrank.models.recommender import GraphRecommender
from reelrank.models.weights import select_layers
from reelrank.operators.encoding import feature_names
from reelrank.operators.scoring import top_items, unit_rows, unit_vectors
from reelrank.operators.skew import lookup_join
from reelrank.operators.tensor_sums import sum_tensors
from reelrank.operators.vectors import ItemVectors, Tensors, map_vectors, sum_vectors
from reelrank.runtime import locked_cached_property, materialize, prepare

# Strength of the prior, as a pseudo-count of clicks.
PRIOR_CLICKS = 6.0

# Ridge penalties for fitting the prior and a new user, as fractions of the Hessian's mean diagonal.
_PRIOR_RIDGE, _OWN_RIDGE = 1e-3, 0.3
_MAX_PASSES = 30
# Clip scores to avoid overflow when a trial step overshoots; the line search then backtracks.
_MAX_SCORE = 200.0
# The prior has converged once a step's predicted log-likelihood gain per click is below this threshold.
_TOLERANCE = 1e-4


class AudiencePrior(NamedTuple):
    """Existing users' shared ``query``, their ``mean`` clicked embedding, and the inverse Hessian at that query."""

    query: np.ndarray
    mean: np.ndarray
    gain: np.ndarray


def _regularized_inverse(hessian: np.ndarray, ridge: float) -> np.ndarray:
    return np.linalg.pinv(
        hessian + ridge * np.diag(hessian).mean() * np.eye(len(hessian)), hermitian=True
    )


def _softmax_moments(query: np.ndarray, movies: pa.RecordBatch) -> Iterator[Tensors]:
    """Append a 1 to each embedding, then yield their click-weighted sum and unnormalized softmax second moment."""
    augmented = np.pad(to_matrix(movies["vec"]), ((0, 0), (0, 1)), constant_values=1)
    weights = np.exp(np.minimum(augmented @ query, _MAX_SCORE))
    yield {
        "clicked": movies["clicks"].to_numpy() @ augmented,
        "expected": augmented.T @ (augmented * weights[:, None]),
    }


def fit_audience(catalog: ItemVectors, edges: DataFrame) -> AudiencePrior:
    """Fit a single query to all training clicks with damped Newton steps, scanning the catalog once per step.

    Additive smoothing of 0.1 clicks per movie keeps the query finite even if very few movies were watched.
    """
    counts = edges.groupBy("item_idx").agg(F.sum("n_clicks").alias("clicks"))
    movies = catalog.rows.join(counts, "item_idx", "left").select(
        "vec", (F.zeroifnull("clicks") + 0.1).alias("clicks")
    )
    movies = materialize(movies)
    query = np.zeros(catalog.width + 1)
    step = 0.0
    step_size = 0.25
    best_normalizer = np.inf
    for _ in range(_MAX_PASSES):
        kernel = partial(_softmax_moments, query + step_size * step)
        sums = sum_tensors(
            movies, kernel, movies.rdd.getNumPartitions(), 8 * len(query) ** 2
        )
        if (normalizer := sums["expected"][-1, -1]) >= best_normalizer:
            step_size /= 4
            continue
        query = query + step_size * step
        step_size = min(2 * step_size, 1)
        best_normalizer = normalizer
        observed = sums["clicked"][:-1] / sums["clicked"][-1]
        expected = sums["expected"][-1, :-1] / normalizer
        hessian = sums["expected"][:-1, :-1] / normalizer - np.outer(expected, expected)
        direction = _regularized_inverse(hessian, _PRIOR_RIDGE) @ (observed - expected)
        if direction @ (observed - expected) < _TOLERANCE:
            break
        # The trailing bias term keeps the mean click score at 0, so the softmax normalizer alone measures the fit.
        step = np.r_[direction, -direction @ observed]
    return AudiencePrior(
        query[:-1], observed, _regularized_inverse(hessian, _OWN_RIDGE)
    )


def _with_ranked_lists(
    df: DataFrame, ranked_df: DataFrame, **list_cols: str
) -> DataFrame:
    """Collect columns of ``ranked_df`` into rank-ordered arrays per row of ``df``. Unmatched rows get empty arrays."""
    join_key = df.columns[0]
    agg_exprs = (
        collect_ordered_list(F.col(source), ["rank"]).alias(name)
        for name, source in list_cols.items()
    )
    joined = df.join(ranked_df.groupBy(join_key).agg(*agg_exprs), join_key, "left")
    return joined.withColumns({name: F.coalesce(name, F.array()) for name in list_cols})


class FoldIn:
    """Serves new users and movies from a graph recommender that is frozen on its bound dataset."""

    def __init__(self, frozen: GraphRecommender, prior_clicks: float = PRIOR_CLICKS):
        self.frozen = frozen
        self._prior_clicks = prior_clicks

    @locked_cached_property
    def catalog(self) -> ItemVectors:
        return self.frozen.catalog.materialized()

    @locked_cached_property
    def audience(self) -> AudiencePrior:
        return fit_audience(self.catalog, self.frozen.data.edges)

    def user_queries(self, interactions: DataFrame, profiles: DataFrame) -> DataFrame:
        """Compute a ``query`` per user in ``profiles``: their embedding plus encoded profile, as for existing users.

        New users are independent of each other. Repeated clicks count, clicks on movies missing from
        the model are ignored, and users without clicks fall back to the prior.
        """
        prepare(profiles.sparkSession, self, "audience", "frozen.profile_encoder")
        prior = self.audience
        encoder = self.frozen.profile_encoder
        prior_clicks = self._prior_clicks
        pair_counts = interactions.groupBy("user_idx", "item_idx").agg(
            F.count("*").alias("weight")
        )
        augmented = self.catalog.rows.withColumn("vec", F.array_append("vec", 1.0))
        sums = sum_vectors(
            lookup_join(pair_counts, augmented, "item_idx", costly=True), "user_idx"
        )
        users = self.frozen.data.user_encoder.encode(profiles, "user_idx").join(
            sums, "user_idx", "left"
        )
        users = users.withColumn(
            "vec", F.coalesce("vec", F.array_repeat(F.lit(0.0), self.catalog.width + 1))
        )

        def fold_in(vector_sums: np.ndarray, features: np.ndarray) -> np.ndarray:
            n_clicks = vector_sums[:, -1:]
            residual = (vector_sums[:, :-1] - n_clicks * prior.mean) / (
                n_clicks + prior_clicks
            )
            return (
                prior.query + residual @ prior.gain + encode_profiles(encoder, features)
            )

        return map_vectors(users, ["vec", "features"], fold_in, "query")

    def serve(
        self, interactions: DataFrame, profiles: DataFrame, k: int = 10
    ) -> DataFrame:
        """Return ``user_idx, query, items, scores``: each new user's top ``k`` unseen movies, ties broken by index."""
        queries = materialize(self.user_queries(interactions, profiles))
        top_k = top_items(
            queries, self.catalog, interactions.select("user_idx", "item_idx"), k
        )
        return _with_ranked_lists(queries, top_k, items="item_idx", scores="score")

    def movie_vectors(self, interactions: DataFrame, profiles: DataFrame) -> DataFrame:
        """Embed each new movie in ``profiles`` as a ``vec`` in the catalog's space, from its content and early viewers.

        Graph smoothing works as for existing movies, using a zero id embedding, except that the messages
        from existing users who watched it stay frozen. Other viewers are ignored.
        """
        frozen = self.frozen
        hops = self.frozen.model.architecture.hops
        net = ForwardPass(
            select_layers(
                frozen.model.tensors(
                    item_features=feature_names(frozen.data.item_vectors)
                ),
                "proj",
            )
        )
        features = frozen.data.item_encoder.encode(profiles, "item_idx")
        content = map_vectors(features, ["features"], partial(fuse_content, net, 0.0))

        degrees = frozen.data.edges.groupBy("user_idx").agg(
            F.sum("n_clicks").alias("user_clicks")
        )
        viewers = materialize(
            frozen.graph.smoothed_users(hops - 1).join(degrees, "user_idx")
        )
        pair_counts = interactions.groupBy("user_idx", "item_idx").count()
        pair_counts = materialize(
            lookup_join(
                pair_counts, profiles.select("item_idx"), "item_idx", costly=True
            )
        )
        edges = materialize(lookup_join(pair_counts, viewers, "user_idx"))
        edges = lookup_join(
            edges,
            edges.groupBy("item_idx").agg(F.sum("count").alias("item_clicks")),
            "item_idx",
        )
        messages = edges.selectExpr(
            "item_idx",
            f"{hops} * count / sqrt(user_clicks) / sqrt(item_clicks) AS weight",
            "vec",
        )
        terms = messages.unionByName(content.withColumn("weight", F.lit(1.0)))
        return sum_vectors(
            terms.withColumn("weight", F.col("weight") / (hops + 1)), "item_idx"
        )

    def place_movies(
        self, interactions: DataFrame, profiles: DataFrame, k: int = 10
    ) -> DataFrame:
        """Return ``item_idx, vec, similar_items, similarities`` for each new movie, including those without viewers.

        The arrays hold the ``k`` nearest existing movies to show it alongside, by cosine similarity and then index.
        """
        embeddings = materialize(
            self.movie_vectors(interactions, profiles).withColumnRenamed(
                "item_idx", "origin"
            )
        )
        neighbors = top_items(
            map_vectors(embeddings, ["vec"], unit_rows, "query"),
            unit_vectors(self.catalog),
            k=k,
        )
        result = _with_ranked_lists(
            embeddings, neighbors, similar_items="item_idx", similarities="score"
        )
        return result.withColumnRenamed("origin", "item_idx")
