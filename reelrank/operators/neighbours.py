"""Exact cosine nearest neighbours for every vector in a large table, with pruning to avoid an all-pairs comparison.

Vectors are clustered into cells, each with a centroid and an angular radius. By the spherical
triangle inequality, a query's angle to any member is at least its angle to the centroid minus the
radius. A query first searches its home shard, which holds its own cell. It then probes only the
shards and cells that could still beat its k-th best score. The number of probes is not capped: if
the vectors have no cluster structure, the bounds prune nothing and all pairs are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.arrays import int_array_literal
from reelrank.functions.batches import split_batch, to_list_array, to_matrix
from reelrank.operators import scoring
from reelrank.operators.retrieval import CellIndex, build_index
from reelrank.operators.skew import lookup_join
from reelrank.operators.vectors import ItemVectors, map_batches
from reelrank.runtime import BROADCAST_BYTES, materialize

# Rounding tolerances for angles (arccos is ill-conditioned for angles near 0) and for scores.
_ANGLE_TOLERANCE = 1e-6
_SCORE_TOLERANCE = 1e-12
# Sentinel lower than any cosine similarity.
_NO_FLOOR = -2.0
_QUERIES_PER_BLOCK = 100_000
_QUERIES_PER_CHUNK = 1024
_MEMBERS_PER_CHUNK = 2048
_MAX_PENDING_CANDIDATES = 1 << 18

_SEARCH_RESULT_SCHEMA = (
    "origin bigint, query array<double>, floor double, further array<int>, scored bigint, "
    "best array<struct<item_idx bigint, merit double>>"
)


class NeighbourSearchResult(NamedTuple):
    """The neighbour ``lists``, and the fractions of vector pairs and shard probes skipped by pruning."""

    lists: DataFrame
    skipped: dict[str, float]


@dataclass(frozen=True)
class _CellBounds:
    """Each cell's unit centroid, angular radius (the largest angle to a member) and assigned shard."""

    centres: np.ndarray
    radii: np.ndarray
    shards: np.ndarray

    def reach(
        self, queries: np.ndarray, cells: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each query, return the closest of ``cells`` and an upper bound on cosine similarity for each cell."""
        angles = np.arccos(np.clip(queries @ self.centres[cells].T, -1, 1))
        return angles.argmin(axis=1), np.cos(
            np.maximum(angles - self.radii[cells] - _ANGLE_TOLERANCE, 0)
        )


def _partition_cells(
    centroids: np.ndarray, sizes: np.ndarray, cells: np.ndarray, max_rows: int
) -> Iterator[np.ndarray]:
    """Bisect the cells along their principal axis until each part has one cell or at most ``max_rows`` members."""
    if len(cells) == 1 or sizes[cells].sum() <= max_rows:
        yield cells
        return
    centred = centroids[cells] - centroids[cells].mean(axis=0)
    projections = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
    for half in np.array_split(cells[np.argsort(projections, kind="stable")], 2):
        yield from _partition_cells(centroids, sizes, half, max_rows)


def _compute_cell_bounds(index: CellIndex, shard_rows: int) -> _CellBounds:
    centroids = scoring.unit_rows(index.centres.astype(float))

    def compute_cosines(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        row_centroids = centroids[batch["cell"].to_numpy()]
        yield pa.record_batch(
            {
                "cell": batch["cell"],
                "cosine": scoring.pair_scores(to_matrix(batch["vec"]), row_centroids),
            }
        )

    min_cosines = (
        map_batches(index.catalog.rows, compute_cosines, "cell int, cosine double")
        .groupBy("cell")
        .min("cosine")
        .toArrow()
    )
    radii = np.zeros(len(centroids))
    shards = np.zeros(len(centroids), np.int32)
    radii[min_cosines[0].to_numpy()] = np.arccos(
        np.clip(min_cosines[1].to_numpy(), -1, 1)
    )
    for shard, cells in enumerate(
        _partition_cells(centroids, index.sizes, np.arange(len(centroids)), shard_rows)
    ):
        shards[cells] = shard
    return _CellBounds(centroids, radii, shards)


class _ShardVectors:
    """A shard's ids and unit vectors, plus a float32 copy (``rough``) whose scores are accurate to within ``error``."""

    def __init__(self, shard: pa.Table):
        self.ids = shard["item_idx"].to_numpy()
        self.vectors = to_matrix(shard["vec"].combine_chunks())
        self.rough = self.vectors.astype(np.float32)
        self.error = (self.vectors.shape[1] + 2) * float(np.finfo(np.float32).eps)


class _ShardSearch:
    """Top-k search of one shard for a chunk of queries. ``floor`` is each query's threshold: its k-th best score."""

    def __init__(self, chunk: pa.RecordBatch, members: _ShardVectors, k: int):
        self.queries = to_matrix(chunk["query"])
        self.floor = chunk["floor"].to_numpy().copy()
        self.scored = np.zeros(len(chunk), np.int64)
        self._origins, self._rough = chunk["origin"].to_numpy(), self.queries.astype(
            np.float32
        )
        self._members = members
        self._k = k
        self._highest = np.full((len(chunk), k), _NO_FLOOR)
        self._candidates = [np.empty((2, 0), np.intp)]
        self._unsettled = 0

    def visit(self, members: range, upper_bounds: np.ndarray) -> None:
        """Score a cell in single precision for the queries whose upper bound meets their threshold."""
        for start in members[::_MEMBERS_PER_CHUNK]:
            if not len(
                rows := np.flatnonzero(upper_bounds >= self.floor - _SCORE_TOLERANCE)
            ):
                return
            member_slice = slice(start, min(start + _MEMBERS_PER_CHUNK, members.stop))
            max_scores = (self._members.rough[member_slice] @ self._rough[rows].T).max(
                axis=0
            )
            self.scored[rows] += member_slice.stop - start
            if len(
                rows_to_rescore := rows[
                    max_scores >= self.floor[rows] - self._members.error
                ]
            ):
                self._admit(rows_to_rescore, member_slice)

    def _admit(self, rows: np.ndarray, member_slice: slice) -> None:
        """Rescore members in double precision and record those that meet a query's threshold as candidates."""
        scores = self.queries[rows] @ self._members.vectors[member_slice].T
        scores[self._origins[rows, None] == self._members.ids[member_slice]] = -np.inf
        self._highest[rows] = np.partition(
            np.hstack([self._highest[rows], scores]), -self._k
        )[:, -self._k :]
        self.floor[rows] = np.maximum(self.floor[rows], self._highest[rows, 0])
        row, column = np.nonzero(scores >= self.floor[rows, None] - _SCORE_TOLERANCE)
        self._candidates.append(np.stack([rows[row], member_slice.start + column]))
        self._unsettled += len(row)
        # Limit the buffer: vectors equal up to rounding, such as scalar multiples, all meet each other's threshold.
        if self._unsettled > _MAX_PENDING_CANDIDATES:
            self._settle()

    def _settle(self) -> np.ndarray:
        """Keep each query's top-k candidates and return their scores. Per-pair scoring makes duplicates tie exactly."""
        pairs = np.hstack(self._candidates)
        chunks = np.array_split(pairs, pairs.shape[1] // _MEMBERS_PER_CHUNK + 1, axis=1)
        scores = np.concatenate(
            [
                scoring.pair_scores(self.queries[q], self._members.vectors[m])
                for q, m in chunks
            ]
        )
        order = np.lexsort((self._members.ids[pairs[1]], -scores, pairs[0]))
        query_rows = pairs[0, order]
        top_k = order[
            np.arange(len(order)) - np.searchsorted(query_rows, query_rows) < self._k
        ]
        self._candidates, self._unsettled = [pairs[:, top_k]], 0
        return scores[top_k]

    def best(self) -> pa.Array:
        """Return each query's top-k members, breaking ties by index."""
        scores = self._settle()
        query_rows, members = self._candidates[0]
        entries = pa.StructArray.from_arrays(
            [self._members.ids[members], scores], ["item_idx", "merit"]
        )
        return to_list_array(
            entries, np.bincount(query_rows, minlength=len(self.queries))
        )


def _search_tile(
    block: pa.Table, shard: pa.Table, cells: _CellBounds, k: int, is_home: bool
) -> Iterator[pa.RecordBatch]:
    """Search a shard, each query's closest cell first. On the home shard, also list the ``further`` shards to probe."""
    shard = shard.sort_by("cell")
    members = _ShardVectors(shard)
    local_cells, starts = np.unique(shard["cell"].to_numpy(), return_index=True)
    cell_ranges = list(map(range, starts, [*starts[1:], len(shard)]))
    remote_cells = np.flatnonzero(
        is_home & (cells.shards != cells.shards[local_cells[0]])
    )
    for chunk in split_batch(
        block.combine_chunks().to_batches()[0], _QUERIES_PER_CHUNK
    ):
        search = _ShardSearch(chunk, members, k)
        closest, upper_bounds = cells.reach(search.queries, local_cells)
        for is_first_pass in (True, False):
            for cell, rows in enumerate(cell_ranges):
                search.visit(
                    rows,
                    np.where(
                        (closest == cell) == is_first_pass,
                        upper_bounds[:, cell],
                        -np.inf,
                    ),
                )

        probe_mask = np.zeros((len(chunk), cells.shards.max() + 1), bool)
        for start in range(0, len(remote_cells), _MEMBERS_PER_CHUNK):
            cell_chunk = remote_cells[start : start + _MEMBERS_PER_CHUNK]
            row, cell = np.nonzero(
                cells.reach(search.queries, cell_chunk)[1]
                >= search.floor[:, None] - _SCORE_TOLERANCE
            )
            probe_mask[row, cells.shards[cell_chunk[cell]]] = True
        shards_to_probe = to_list_array(
            np.nonzero(probe_mask)[1].astype(np.int32), probe_mask.sum(axis=1)
        )
        results = {
            "floor": search.floor,
            "further": shards_to_probe,
            "scored": search.scored,
            "best": search.best(),
        }
        yield pa.record_batch(
            {name: chunk[name] for name in ("origin", "query")} | results
        )


def _search_shards(
    probes: DataFrame,
    members: DataFrame,
    cells: Broadcast[_CellBounds],
    k: int,
    is_home: bool,
) -> DataFrame:
    """Run ``origin, query, floor, shard`` probes against their shards, replicating each shard once per query block."""
    counts = dict(probes.groupBy("shard").count().collect())
    parallelism = probes.sparkSession.sparkContext.defaultParallelism
    block_size = min(
        _QUERIES_PER_BLOCK, max(sum(counts.values()) / parallelism, _QUERIES_PER_CHUNK)
    )
    block_counts = [
        math.ceil(counts.get(shard, 0) / block_size)
        for shard in range(cells.value.shards.max() + 1)
    ]
    n_blocks = int_array_literal(block_counts)[F.col("shard")]
    sides = (
        probes.withColumn("block", F.pmod(F.xxhash64("origin"), n_blocks)),
        members.filter(n_blocks > 0).withColumn(
            "block", F.explode(F.sequence(F.lit(0), n_blocks - 1))
        ),
    )

    def search_group(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not (len(block) and len(shard)):
            return pa.table({})
        return pa.Table.from_batches(
            _search_tile(block, shard, cells.value, k, is_home)
        )

    queries, shards = (
        side.repartition(sum(block_counts) or 1, "shard", "block").groupBy(
            "shard", "block"
        )
        for side in sides
    )
    return queries.cogroup(shards).applyInArrow(search_group, _SEARCH_RESULT_SCHEMA)


def _expand_to_duplicates(
    neighbours: DataFrame, all_vectors: DataFrame, retained: DataFrame, k: int
) -> DataFrame:
    """Assign each duplicate excluded from the search the neighbours of its last retained copy."""
    digest = F.sha2(
        F.transform("vec", lambda value: value + 0.0).cast("string"), 256
    ).alias("digest")
    last_copies = retained.filter(F.col("copy") > k).select(
        F.col("item_idx").alias("origin"), digest
    )
    excluded = all_vectors.join(retained, "item_idx", "left_anti").select(
        F.col("item_idx").alias("origin"), digest
    )
    return lookup_join(
        excluded,
        materialize(neighbours.join(last_copies, "origin").drop("origin")),
        "digest",
        costly=True,
    ).drop("digest")


def nearest_neighbours(catalog: ItemVectors, k: int = 10) -> NeighbourSearchResult:
    """Find each vector's ``k`` nearest neighbours, breaking ties by index: ``item_idx, rank, similar_idx, similarity``.

    The output matches ``scoring.similar_items``. Among identical vectors, only the first ``k + 1`` can
    appear in any neighbour list, so only those are searched.
    """
    if not catalog.count:
        return NeighbourSearchResult(
            scoring.similar_items(catalog, k),
            {"pairs_skipped": 0.0, "visits_skipped": 0.0},
        )
    spark = catalog.rows.sparkSession
    normalized = scoring.unit_vectors(catalog)
    duplicate_rank = F.row_number().over(Window.partitionBy("vec").orderBy("item_idx"))
    retained = materialize(
        normalized.rows.withColumn("copy", duplicate_rank).filter(
            F.col("copy") <= k + 1
        )
    )
    shard_rows = max(BROADCAST_BYTES.of(spark) // (8 * (catalog.width + 1)), 4 * k)
    index = build_index(
        replace(normalized, rows=retained.drop("copy"), count=retained.count()),
        max_rows=shard_rows,
    )
    cells = spark.sparkContext.broadcast(_compute_cell_bounds(index, shard_rows))

    members = index.catalog.rows.withColumn(
        "shard", int_array_literal(cells.value.shards)[F.col("cell")].cast("int")
    )
    home_probes = members.selectExpr(
        "item_idx AS origin", "vec AS query", f"{_NO_FLOOR}D AS floor", "shard"
    )
    results = materialize(_search_shards(home_probes, members, cells, k, is_home=True))
    remote_probes = results.select(
        "origin", "query", "floor", F.explode("further").alias("shard")
    )
    results = results.select("origin", "scored", "best")
    n_shards = int(cells.value.shards.max()) + 1
    if n_shards > 1:
        results = results.union(
            materialize(
                _search_shards(remote_probes, members, cells, k, is_home=False).select(
                    results.columns
                )
            )
        )

    neighbours = scoring.merge_top_k(
        results.select("origin", F.inline("best")), ["origin"], k
    )
    if (n := index.catalog.count) < catalog.count:
        neighbours = neighbours.unionByName(
            _expand_to_duplicates(neighbours, normalized.rows, retained, k)
        )
    avg_scored, n_probes = results.agg(F.sum(F.col("scored") / n), F.count("*")).first()
    skipped = {
        "pairs_skipped": 1 - avg_scored / n,
        "visits_skipped": 1 - n_probes / n / n_shards,
    }
    return NeighbourSearchResult(
        scoring.as_neighbours(neighbours.withColumnRenamed("merit", "score")), skipped
    )
