"""Approximate retrieval: score only the promising part of the catalog.

Movies are grouped into cells around k-means centres, and a query reads the cells whose centres it
scores highest (an inverted file; Jegou, Douze and Schmid, 2011). How many movies it has to read is
not a knob to guess. It is measured on a few queries whose exact lists are computed, so clustered
vectors give a small scan and shapeless ones a large scan, at the same recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.arrays import integer_list
from reelrank.functions.batches import (
    chunks,
    lengths_of,
    owners,
    scatter_sum,
    to_lists,
    to_matrix,
    values_of,
)
from reelrank.functions.draws import SEED, random_bits
from reelrank.operators import scoring
from reelrank.operators.catalog_scan import (
    query_keys,
    scan_catalog,
    seen_keys,
    seen_places,
)
from reelrank.operators.tensor_sums import sum_tensors
from reelrank.operators.vectors import (
    ItemVectors,
    Tensors,
    as_shard,
    extended_schema,
    map_batches,
)
from reelrank.runtime import concurrently, materialize

RECALL = 0.96

_MAX_CELLS = 4096
_KMEANS_PASSES = 4
# A cell with this many times the average number of movies is split.
_CROWD_FACTOR = 4
_CALIBRATION_QUERIES = 512
_ROWS_AT_ONCE = 2048
_NEAR_TIE = 1e-12


@dataclass(frozen=True)
class CellIndex:
    """Movie vectors with a column ``cell``, and each cell's centre and number of movies."""

    catalog: ItemVectors
    centres: np.ndarray
    sizes: np.ndarray


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    half_squares = (centres**2).sum(axis=1) / 2
    pieces = np.array_split(vectors, math.ceil(len(vectors) / _ROWS_AT_ONCE))
    return np.concatenate(
        [(piece @ centres.T - half_squares).argmax(axis=1) for piece in pieces]
    )


def _moved_centres(rows: DataFrame, tasks: int, centres: np.ndarray) -> np.ndarray:
    """Make one pass of k-means over the catalog. Centres that attract no movie are dropped."""

    def kernel(batch: pa.RecordBatch) -> Iterator[Tensors]:
        vectors = to_matrix(batch["vec"])
        cell = _nearest(vectors, centres)
        yield {
            "sums": scatter_sum(vectors, cell, len(centres)),
            "sizes": np.bincount(cell, minlength=len(centres)),
        }

    totals = sum_tensors(rows, kernel, tasks, centres.size * 8)
    used = totals["sizes"] > 0
    # Single precision hides the order in which the tasks' sums were added.
    return (totals["sums"][used] / totals["sizes"][used, None]).astype(np.float32)


def _fit_centres(catalog: ItemVectors, seed: int) -> np.ndarray:
    """Cluster the catalog, starting from a repeatable choice of its movies."""
    n_cells = min(_MAX_CELLS, math.isqrt(4 * catalog.count))
    chosen = catalog.rows.orderBy(random_bits(seed, "centres", "item_idx")).limit(
        n_cells
    )
    centres = as_shard(chosen.toArrow())["vec"]
    tasks = catalog.rows.rdd.getNumPartitions()
    for _ in range(_KMEANS_PASSES):
        centres = _moved_centres(catalog.rows, tasks, np.unique(centres, axis=0))
    return centres


def _cell_sizes(rows: DataFrame, n_cells: int) -> np.ndarray:
    counts = dict(rows.groupBy("cell").count().collect())
    return np.array([counts.get(cell, 0) for cell in range(n_cells)])


def build_index(
    catalog: ItemVectors, seed: int = SEED, max_rows: float = math.inf
) -> CellIndex:
    """Put every movie of a non-empty catalog into a cell.

    A crowd around one centre, or more than ``max_rows`` movies, are dealt into several cells.
    """
    centres = _fit_centres(catalog, seed)

    def assign(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yield batch.append_column(
            "cell", pa.array(_nearest(to_matrix(batch["vec"]), centres), pa.int32())
        )

    schema = extended_schema(catalog.rows, catalog.rows.columns, "cell int")
    rows = materialize(map_batches(catalog.rows, assign, schema))
    sizes = _cell_sizes(rows, len(centres))
    pieces = np.ceil(sizes / min(_CROWD_FACTOR * sizes.mean(), max_rows)).astype(int)
    if (pieces != 1).any():
        first_piece = integer_list(np.cumsum(pieces) - pieces)[F.col("cell")]
        own_piece = F.pmod(F.hash("item_idx"), integer_list(pieces)[F.col("cell")])
        rows = rows.withColumn("cell", (first_piece + own_piece).cast("int"))
        sizes = _cell_sizes(rows, pieces.sum())
    return CellIndex(
        replace(catalog, rows=rows), np.repeat(centres, pieces, axis=0), sizes
    )


def _movies_before(
    queries: np.ndarray, centres: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """For each query and cell, count the movies in the cells that the query reads earlier."""
    order = np.argsort(-(queries @ centres.T).astype(np.float32), axis=1, kind="stable")
    before = np.empty_like(order)
    np.put_along_axis(
        before, order, np.cumsum(sizes[order], axis=1) - sizes[order], axis=1
    )
    return before


def _exact_sample(
    queries: DataFrame, catalog: ItemVectors, seen: DataFrame | None, k: int, seed: int
) -> DataFrame:
    """Give the true best movies of a few queries, each row with its query's vector as ``probe``."""
    keys = query_keys(queries)
    # A zero query scores all movies alike, so any list is right for it and it says nothing about the cells.
    informative = queries.filter(F.exists("query", lambda value: value != 0))
    drawn = informative.orderBy(random_bits(seed, "calibration", *keys)).limit(
        _CALIBRATION_QUERIES
    )
    exact = scoring.top_items(
        drawn.withColumn("probe", F.col("query")), catalog, seen, k
    )
    return materialize(exact.select("probe", "item_idx"))


def _scan_size(exact: DataFrame, index: CellIndex, recall: float) -> int:
    """Find how many movies a query must read to meet the share ``recall`` of the true best ones."""
    found = (
        index.catalog.rows.join(F.broadcast(exact), "item_idx")
        .select("probe", "cell")
        .toArrow()
    )
    if not len(found):
        return 0
    before = _movies_before(
        to_matrix(found["probe"].combine_chunks()), index.centres, index.sizes
    )
    return (
        int(
            np.quantile(
                before[np.arange(len(found)), found["cell"].to_numpy()],
                recall,
                method="higher",
            )
        )
        + 1
    )


class _ProbedScores:
    """A chunk's scores for the cells that its queries read. Each row has its query's cells side by side."""

    def __init__(self, chunk: pa.RecordBatch, shard: Tensors):
        self.queries = to_matrix(chunk["query"])
        self._by_cell = np.argsort(shard["cell"], kind="stable")
        cells = values_of(chunk["_cells"])
        sizes = np.bincount(shard["cell"], minlength=cells.max() + 1)
        firsts = np.cumsum(sizes) - sizes
        read = np.zeros((len(chunk), len(sizes)), int)
        read[owners(lengths_of(chunk["_cells"])), cells] = sizes[cells]
        self._ends = np.cumsum(read, axis=1)
        # Added to a movie's place in ``_by_cell``, the shift of a query and cell gives the movie's column.
        self._shifts = self._ends - read - firsts

        self.scores = np.full((len(chunk), max(self._ends.max(), 1)), -np.inf)
        for cell in np.flatnonzero(read.any(axis=0)):
            rows = np.flatnonzero(read[:, cell])
            members = firsts[cell] + np.arange(sizes[cell])
            columns = self._shifts[rows, cell, None] + members
            self.scores[rows[:, None], columns] = (
                self.queries[rows] @ shard["vec"][self._by_cell[members]].T
            )
        members = np.argsort(self._by_cell)
        for rows, movies in seen_places(chunk, shard):
            cells = shard["cell"][movies]
            was_read = read[rows, cells] > 0
            self.scores[
                rows[was_read], (self._shifts[rows, cells] + members[movies])[was_read]
            ] = -np.inf

    def movies_at(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Give the shard positions of the movies behind some scores."""
        cells = (self._ends[rows] <= columns[:, None]).sum(axis=1)
        return self._by_cell[columns - self._shifts[rows, cells]]


def _search_cells(
    chunk: pa.RecordBatch, shard: Tensors, k: int
) -> tuple[np.ndarray, Tensors]:
    probed = _ProbedScores(chunk, shard)
    owner, rank, _, best = scoring.take_best(probed.scores, k)
    # Columns are not in index order here, so whatever ties with a list's last movie competes for its place.
    cutoff = np.full(len(chunk), np.inf)
    np.minimum.at(cutoff, owner, best - _NEAR_TIE * np.abs(best))
    owner, columns = np.nonzero(probed.scores >= cutoff[:, None])
    movies = probed.movies_at(owner, columns)
    score = scoring.pair_scores(probed.queries[owner], shard["vec"][movies])
    is_listed = np.arange(len(owner)) - np.searchsorted(owner, owner) < k
    kept = np.lexsort((movies, -score, owner))[is_listed]
    return owner[kept], {
        "rank": rank,
        "item_idx": shard["item_idx"][movies[kept]],
        "merit": score[kept],
    }


def _with_cells(
    queries: DataFrame, seen: DataFrame | None, index: CellIndex, scan_size: int
) -> DataFrame:
    """Add the list ``_cells``: enough of each query's best cells for ``scan_size`` movies that it may be shown."""
    to_read = F.lit(scan_size)
    if "also_seen" in queries.columns:
        to_read += F.size("also_seen")
    if seen is not None:
        counts = seen.groupBy(seen_keys(seen)).agg(
            F.count_distinct("item_idx").alias("_n_seen")
        )
        queries = queries.join(counts, seen_keys(seen), "left")
        to_read += F.coalesce("_n_seen", F.lit(0))
    queries = queries.withColumn("_to_read", to_read).drop("_n_seen")
    centres, sizes = index.centres, index.sizes

    def route(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batch, _ROWS_AT_ONCE):
            wanted = (
                _movies_before(to_matrix(chunk["query"]), centres, sizes)
                < chunk["_to_read"].to_numpy()[:, None]
            )
            yield chunk.append_column(
                "_cells",
                to_lists(np.nonzero(wanted)[1].astype(np.int32), wanted.sum(axis=1)),
            )

    return map_batches(
        queries, route, extended_schema(queries, queries.columns, "_cells array<int>")
    )


def approx_top_items(
    queries: DataFrame,
    catalog: ItemVectors,
    seen: DataFrame | None = None,
    k: int = 10,
    recall: float = RECALL,
    seed: int = SEED,
) -> DataFrame:
    """Like ``scoring.top_items``, but find only about the share ``recall`` of the best movies.

    Scores are exact, seen movies never appear, and a list is short only if the unseen movies run
    out: every query reads further by the number of movies that it has to hold back.
    """
    if not catalog.count:
        return scoring.top_items(queries, catalog, seen, k)
    index, exact = concurrently(
        queries.sparkSession,
        lambda: build_index(catalog, seed),
        lambda: _exact_sample(queries, catalog, seen, k, seed),
    )
    routed = _with_cells(queries, seen, index, max(_scan_size(exact, index, recall), k))
    columns = "rank int, item_idx bigint, merit double"
    lists = scan_catalog(
        routed,
        index.catalog,
        seen,
        lambda chunk, shard: _search_cells(chunk, shard, k),
        columns,
    )
    if not catalog.fits:
        lists = scoring.merge_lists(lists, query_keys(queries), k)
    return lists.withColumnRenamed("merit", "score")


def approx_similar_items(
    catalog: ItemVectors, k: int = 10, recall: float = RECALL, seed: int = SEED
) -> DataFrame:
    """Like ``scoring.similar_items``, without comparing every pair."""
    units = scoring.unit_vectors(catalog)
    return scoring.as_neighbours(
        approx_top_items(scoring.neighbour_queries(units), units, None, k, recall, seed)
    )
