"""The user-item graph of training interactions, and embedding propagation over it.

Each hop assigns every node the weighted sum of its neighbours' vectors (He et al., 2020). If the item
vectors can be broadcast, users stay co-located with their edges and only per-item sums are shuffled.
For larger catalogs, each hop is a join followed by an aggregation.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions import batches
from reelrank.operators.sequences import pair_split_counts
from reelrank.operators.skew import (
    find_skewed_keys,
    lookup_join,
    salted_join,
    shuffle_join,
)
from reelrank.operators.vectors import (
    ItemVectors,
    Tensors,
    map_batches,
    merge_vector_sums,
    sum_vectors,
)
from reelrank.runtime import run_concurrently, materialize

_USERS_PER_CHUNK = 5000


def interaction_edges(interactions: DataFrame) -> DataFrame:
    """Build user-item edges from the training split: ``user_idx, item_idx, n_clicks``."""
    train_pairs = pair_split_counts(interactions).filter(F.col("n_train") > 0)
    return train_pairs.select(
        "user_idx", "item_idx", F.col("n_train").alias("n_clicks")
    )


def _degrees(edges: DataFrame, kind: str) -> DataFrame:
    return edges.groupBy(f"{kind}_idx").agg(
        F.sum("n_clicks").cast("double").alias(f"{kind}_clicks")
    )


def weighted_edges(edges: DataFrame) -> DataFrame:
    """Add ``weight`` to materialized edges: clicks divided by the geometric mean of the endpoints' total clicks."""
    with_item_degrees, skewed_users = run_concurrently(
        edges.sparkSession,
        lambda: lookup_join(edges, _degrees(edges, "item"), "item_idx"),
        lambda: find_skewed_keys(edges, "user_idx"),
    )
    with_degrees = salted_join(
        with_item_degrees, _degrees(edges, "user"), "user_idx", heavy=skewed_users
    )
    return with_degrees.selectExpr(
        *edges.columns, "n_clicks / sqrt(user_clicks * item_clicks) AS weight"
    )


def normalized_adjacency(edges: DataFrame, users: DataFrame) -> DataFrame:
    """Return the symmetric adjacency matrix as ``src, dst, n_clicks, weight``, with items indexed after users."""

    def edge_struct(src: str, dst: str) -> Column:
        return F.struct(F.col(src).alias("src"), F.col(dst).alias("dst"))

    n_user_nodes = users.agg(F.coalesce(F.max("user_idx") + 1, F.lit(0))).scalar()
    offset_edges = weighted_edges(edges).withColumn(
        "item_node", F.col("item_idx") + n_user_nodes
    )
    both_directions = F.array(
        edge_struct("user_idx", "item_node"), edge_struct("item_node", "user_idx")
    )
    return offset_edges.select(F.inline(both_directions), "n_clicks", "weight")


def neighbour_lists(edges: DataFrame) -> DataFrame:
    """Build each user's adjacency list as ``items, clicks``. Only use for catalogs known to fit in a broadcast."""
    sorted_edges = F.sort_array(F.collect_list(F.struct("item_idx", "n_clicks")))
    adjacency = edges.groupBy("user_idx").agg(sorted_edges.alias("links"))
    return adjacency.selectExpr(
        "user_idx", "links.item_idx AS items", "links.n_clicks AS clicks"
    )


def collect_degrees(edges: DataFrame, ids: np.ndarray) -> Tensors:
    """Collect training click counts as ``item_idx, degree`` for the items ``ids``, which must fit in a broadcast."""
    click_counts = _degrees(edges, "item").toArrow()
    degree = np.zeros(len(ids))
    degree[batches.lookup_indices(ids, click_counts["item_idx"].to_numpy())] = (
        click_counts["item_clicks"].to_numpy()
    )
    return {"item_idx": ids, "degree": degree}


class EdgeBlock:
    """A task-local chunk of user rows with their adjacency lists and edge weights."""

    def __init__(self, rows: pa.RecordBatch, degrees: Tensors, dtype: type):
        self.rows = rows
        self._dtype = dtype
        self._n_items = len(degrees["item_idx"])
        self._user = batches.parent_indices(batches.list_lengths(rows["items"]))
        self._item = batches.lookup_indices(
            degrees["item_idx"], batches.flatten_lists(rows["items"])
        )
        clicks = batches.flatten_lists(rows["clicks"])
        degree_products = (
            np.bincount(self._user, clicks)[self._user] * degrees["degree"][self._item]
        )
        self._weight = (clicks / np.sqrt(degree_products)).astype(dtype)

    def matrix(self, column: str = "vec") -> np.ndarray:
        return batches.to_matrix(self.rows[column], self._dtype)

    def drawn_pairs(
        self, positive_draws: np.ndarray, negative_draws: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample as in ``bpr_triples``. Return the sampled rows and their interleaved positive and negative items."""
        sizes = batches.list_lengths(self.rows["items"]).astype(np.int64)
        sampled = np.flatnonzero((sizes > 0) & (sizes < self._n_items))
        starts = np.cumsum(sizes) - sizes
        cum_clicks = np.r_[0, np.cumsum(batches.flatten_lists(self.rows["clicks"]))]
        low = cum_clicks[starts[sampled]]
        high = cum_clicks[(starts + sizes)[sampled]]
        positive = self._item[
            np.searchsorted(
                cum_clicks, low + positive_draws[sampled] % (high - low), "right"
            )
            - 1
        ]

        unseen_rank = negative_draws % np.maximum(self._n_items - sizes, 1)
        unseen_before = self._item - (np.arange(len(self._item)) - starts[self._user])
        negative = unseen_rank + np.bincount(
            self._user[unseen_before <= unseen_rank[self._user]], minlength=len(sizes)
        )
        return sampled, np.column_stack([positive, negative[sampled]]).ravel()

    @cached_property
    def _user_sums(self) -> batches.EdgeAggregator:
        return batches.EdgeAggregator(
            self._item, self._user, self._weight, len(self.rows)
        )

    @cached_property
    def _item_sums(self) -> batches.EdgeAggregator:
        return batches.EdgeAggregator(
            self._user, self._item, self._weight, self._n_items
        )

    def to_users(self, items: np.ndarray) -> np.ndarray:
        return self._user_sums(items)

    def to_items(self, users: np.ndarray) -> np.ndarray:
        return self._item_sums(users)

    def smooth(
        self, users: np.ndarray, items: np.ndarray, hops: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Average the user and item vectors over hops 0 to ``hops``, using only this block's edges."""
        user_sums, item_sums = users, items
        for _ in range(hops if users.any() or items.any() else 0):
            user_sums, item_sums = users + self.to_users(
                item_sums
            ), items + self.to_items(user_sums)
        return user_sums / (hops + 1), item_sums / (hops + 1)


def edge_blocks(
    batch: pa.RecordBatch, degrees: Tensors, dtype: type = np.float64
) -> Iterator[EdgeBlock]:
    return (
        EdgeBlock(chunk, degrees, dtype)
        for chunk in batches.split_batch(batch, _USERS_PER_CHUNK)
    )


class VectorGraph(ABC):
    """The training graph with initial node vectors. Isolated nodes are kept and receive zeros from each hop.

    Let S(k) be the sum of the initial vectors and hops 1 to k. One side's S(k) equals its initial vectors
    plus one hop of the other side's S(k - 1), so smoothing only needs these running sums.
    """

    def __init__(self, users: DataFrame, items: ItemVectors):
        self._users = users
        self._items = items

    @abstractmethod
    def _to_users(
        self, items: ItemVectors, self_weight: float, hop_weight: float
    ) -> DataFrame:
        """Return the weighted sum of the initial user vectors and one hop from ``items``."""

    @abstractmethod
    def _to_items(
        self, users: DataFrame, self_weight: float, hop_weight: float
    ) -> ItemVectors:
        """Return the weighted sum of the initial item vectors and one hop from ``users``."""

    def _user_sums(self, hops: int) -> DataFrame:
        return (
            self._to_users(self._item_sums(hops - 1), 1.0, 1.0) if hops else self._users
        )

    def _item_sums(self, hops: int) -> ItemVectors:
        return self._scaled_item_sums(hops, 1.0) if hops else self._items

    def _scaled_item_sums(self, hops: int, scale: float) -> ItemVectors:
        return self._to_items(self._user_sums(hops - 1), scale, scale)

    def one_hop(self) -> tuple[DataFrame, ItemVectors]:
        """Return the user and item vectors after one hop, excluding each node's initial vector."""
        users = self._to_users(self._items, 0.0, 1.0).select("user_idx", "vec")
        return users, self._to_items(self._users, 0.0, 1.0)

    def smoothed_users(self, hops: int) -> DataFrame:
        """Average each user's initial vector with its vectors from hops 1 to ``hops``."""
        scale = 1 / (hops + 1)
        return self._to_users(self._item_sums(hops - 1), scale, scale).select(
            "user_idx", "vec"
        )

    def smoothed_items(self, hops: int) -> ItemVectors:
        """Average each item's initial vector with its vectors from hops 1 to ``hops``."""
        return self._scaled_item_sums(hops, 1 / (hops + 1))


class BroadcastGraph(VectorGraph):
    """Propagation for catalogs that fit in a broadcast. User rows hold their edges, so no hop shuffles user vectors."""

    def __init__(self, edges: DataFrame, users: DataFrame, items: ItemVectors):
        spark = edges.sparkSession
        with_edges, self._degrees = run_concurrently(
            spark,
            lambda: materialize(
                shuffle_join(users, neighbour_lists(edges), "user_idx", "left")
            ),
            lambda: spark.sparkContext.broadcast(
                collect_degrees(edges, items.local["item_idx"])
            ),
        )
        super().__init__(with_edges, items)

    def _to_users(
        self, items: ItemVectors, self_weight: float, hop_weight: float
    ) -> DataFrame:
        degrees, items_bc = self._degrees, items.shared

        def kernel(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            for block in edge_blocks(batch, degrees.value):
                combined = self_weight * block.matrix() + hop_weight * block.to_users(
                    items_bc.value["vec"]
                )
                yield block.rows.select(["user_idx", "items", "clicks"]).append_column(
                    "vec", batches.to_list_array(combined)
                )

        schema = "user_idx bigint, items array<bigint>, clicks array<bigint>, vec array<double>"
        return map_batches(self._users, kernel, schema)

    def _scaled_item_sums(self, hops: int, scale: float) -> ItemVectors:
        return self._to_items(
            self._users, scale, scale, self._item_sums(hops - 2) if hops > 1 else None
        )

    def _to_items(
        self,
        users: DataFrame,
        self_weight: float,
        hop_weight: float,
        source_items: ItemVectors | None = None,
    ) -> ItemVectors:
        """Propagate to items. Users first add one hop from any ``source_items``, fusing both in one Python worker."""
        degrees = self._degrees
        items_bc = source_items.shared if source_items else None

        def propagate(block: EdgeBlock) -> np.ndarray:
            return block.to_items(
                block.matrix() + block.to_users(items_bc.value["vec"])
                if items_bc
                else block.matrix()
            )

        def kernel(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            blocks = (
                block for batch in rows for block in edge_blocks(batch, degrees.value)
            )
            sums = np.atleast_2d(sum(map(propagate, blocks), 0.0))
            nonzero_rows = np.flatnonzero(sums.any(axis=1))
            ids = degrees.value["item_idx"][nonzero_rows]
            yield pa.record_batch(
                {
                    "item_idx": ids,
                    "vec": batches.to_list_array(hop_weight * sums[nonzero_rows]),
                }
            )

        partial_sums = users.mapInArrow(kernel, "item_idx bigint, vec array<double>")
        self_terms = self._items.rows.select(
            "item_idx", F.transform("vec", lambda value: value * self_weight)
        )
        return self._items.derive(
            merge_vector_sums(partial_sums.union(self_terms), "item_idx")
        )


class JoinGraph(VectorGraph):
    """Propagation for catalogs of any size. Edges need a ``weight``; missing initial vectors are treated as zeros."""

    def __init__(self, edges: DataFrame, users: DataFrame, items: ItemVectors):
        super().__init__(users.select("user_idx", "vec"), items)
        self._edges = edges.select("user_idx", "item_idx", "weight")
        self._heavy = {
            key: find_skewed_keys(edges, key) for key in ("user_idx", "item_idx")
        }

    def _hop(
        self,
        initial: DataFrame,
        neighbours: DataFrame,
        self_weight: float,
        hop_weight: float,
    ) -> DataFrame:
        dst_key = initial.columns[0]
        src_key = neighbours.columns[0]
        self_terms = initial.select(dst_key, F.lit(self_weight).alias("weight"), "vec")
        messages = salted_join(
            self._edges, neighbours, src_key, heavy=self._heavy[src_key]
        )
        return materialize(
            sum_vectors(
                self_terms.union(
                    messages.select(dst_key, F.col("weight") * hop_weight, "vec")
                ),
                dst_key,
            )
        )

    def _to_users(
        self, items: ItemVectors, self_weight: float, hop_weight: float
    ) -> DataFrame:
        return self._hop(self._users, items.rows, self_weight, hop_weight)

    def _to_items(
        self, users: DataFrame, self_weight: float, hop_weight: float
    ) -> ItemVectors:
        return replace(
            self._items,
            rows=self._hop(self._items.rows, users, self_weight, hop_weight),
        )


def build_vector_graph(
    edges: DataFrame, users: DataFrame, items: ItemVectors
) -> VectorGraph:
    """Build a graph from materialized training edges and initial vectors (``user_idx, vec`` and ``item_idx, vec``)."""
    if items.fits:
        return BroadcastGraph(edges, users, items)
    return JoinGraph(materialize(weighted_edges(edges)), users, items)


def node_table(users: DataFrame, items: ItemVectors) -> DataFrame:
    """Union the user and item vectors into one table: ``kind, idx, vec``."""
    nodes = users.select(F.lit("user"), "user_idx", "vec").union(
        items.rows.select(F.lit("item"), "item_idx", "vec")
    )
    return nodes.toDF("kind", "idx", "vec")
