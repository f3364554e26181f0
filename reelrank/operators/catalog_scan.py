"""Score query vectors against all item vectors in a catalog.

The query-movie cross join is never materialized: each task multiplies a block of queries by a catalog
shard and emits only a count or a short list. A catalog within the broadcast limit is broadcast as a
single shard. A larger one is split into several, and each task gets one block and one shard.

A query row has a ``query`` vector and optionally a short ``also_seen`` array. Its other columns form
its key and are passed through; the first identifies the entity the query belongs to. ``seen`` has one
``item_idx`` row per movie to exclude, keyed by a subset of those columns. Columns prefixed with an
underscore are internal to the kernel.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from reelrank.functions.batches import (
    split_batch,
    list_lengths,
    search_sorted_ids,
    parent_indices,
    to_matrix,
    flatten_lists,
)
from reelrank.operators.skew import lookup_join, shuffle_join
from reelrank.operators.vectors import ItemVectors, Tensors, as_shard, extended_schema
from reelrank.runtime import repartition_across_cores, materialize

# A kernel takes a chunk of queries and a shard, and returns each result row's query index and the result columns.
Kernel = Callable[[pa.RecordBatch, Tensors], tuple[np.ndarray, Tensors]]

_SCORES_PER_CHUNK = 1 << 20
_MIN_QUERIES_PER_CHUNK = 64
_QUERIES_PER_BLOCK = 100_000


def query_keys(queries: DataFrame) -> list[str]:
    """Return the key columns that identify a query."""
    return [
        name
        for name in queries.columns
        if name not in ("query", "also_seen") and not name.startswith("_")
    ]


def seen_join_keys(seen: DataFrame) -> list[str]:
    """Return the join keys between seen movies and their queries."""
    return [name for name in seen.columns if name != "item_idx"]


def seen_positions(
    chunk: pa.RecordBatch, shard: Tensors
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the query indices and shard positions of the movies to exclude."""
    for name in {"_seen", "also_seen"}.intersection(chunk.schema.names):
        positions, found = search_sorted_ids(
            shard["item_idx"], flatten_lists(chunk[name])
        )
        yield parent_indices(list_lengths(chunk[name]))[found], positions[found]


def score_unseen_items(chunk: pa.RecordBatch, shard: Tensors) -> np.ndarray:
    """Score a chunk of queries against a shard, masking seen movies with ``-inf``."""
    queries = to_matrix(chunk["query"])
    # A user's cases are adjacent and often share a vector, so score consecutive duplicates only once.
    is_run_start = np.r_[True, (queries[1:] != queries[:-1]).any(axis=1)]
    scores = queries[is_run_start] @ shard["vec"].T
    scores[:, shard["twins"]] = scores[:, shard["originals"]]
    if not is_run_start.all():
        scores = scores[np.cumsum(is_run_start) - 1]
    for rows, positions in seen_positions(chunk, shard):
        scores[rows, positions] = -np.inf
    return scores


def _mark_duplicate_vectors(shard: Tensors) -> Tensors:
    """Map each duplicate vector to its first occurrence, so that both can be given exactly the same score."""
    vectors = np.ascontiguousarray(shard["vec"] + 0.0)
    vector_bytes = vectors.view(f"V{vectors[0].nbytes}").ravel()
    _, first_idx, group_idx = np.unique(
        vector_bytes, return_index=True, return_inverse=True
    )
    duplicates = np.flatnonzero(first_idx[group_idx] != np.arange(len(vectors)))
    return shard | {"twins": duplicates, "originals": first_idx[group_idx[duplicates]]}


def with_seen(df: DataFrame, seen: DataFrame | None) -> DataFrame:
    """Add the ``_seen`` set column. It holds movies from one shard only, so the shard size bounds it."""
    if seen is None:
        return df.withColumn("_seen", F.lit(None).cast("array<bigint>"))
    join_keys = seen_join_keys(seen)
    seen_sets = seen.groupBy(join_keys).agg(F.collect_set("item_idx").alias("_seen"))
    return shuffle_join(df, seen_sets, join_keys, "left")


def _tiles(
    queries: DataFrame, catalog: ItemVectors, seen: DataFrame | None
) -> list[GroupedData]:
    """Co-partition and group the queries and movies by query block and catalog shard."""

    def get_shard_id(value: Column) -> Column:
        return F.pmod(value, F.lit(catalog.n_shards)).cast("int")

    def build_range(count: int) -> Column:
        return F.sequence(F.lit(0), F.lit(count - 1))

    if "_cells" in queries.columns:
        movies = catalog.rows.withColumn("_shard", get_shard_id(F.col("cell")))
        target_shards = F.array_distinct(F.transform("_cells", get_shard_id))
    else:
        movies = catalog.rows.withColumn("_shard", get_shard_id(F.xxhash64("item_idx")))
        target_shards = build_range(catalog.n_shards)
    if seen is not None:
        seen = lookup_join(
            seen.distinct(), movies.select("item_idx", "_shard"), "item_idx"
        )

    queries = materialize(queries)
    n_cores = queries.sparkSession.sparkContext.defaultParallelism
    n_blocks = math.ceil(
        max(queries.count() / _QUERIES_PER_BLOCK, n_cores / catalog.n_shards)
    )
    blocks = queries.withColumn(
        "_block", F.pmod(F.hash(*query_keys(queries)), F.lit(n_blocks))
    )
    query_replicas = with_seen(
        blocks.withColumn("_shard", F.explode(target_shards)), seen
    )
    movie_replicas = movies.withColumn("_block", F.explode(build_range(n_blocks)))
    keys = ("_block", "_shard")
    return [
        df.repartition(n_blocks * catalog.n_shards, *keys).groupBy(*keys)
        for df in (query_replicas, movie_replicas)
    ]


def scan_catalog(
    queries: DataFrame,
    catalog: ItemVectors,
    seen: DataFrame | None,
    kernel: Kernel,
    result_fields: str,
) -> DataFrame:
    """Run ``kernel`` for every query and shard, returning the query keys followed by ``result_fields``.

    If the catalog has a ``cell`` column and the queries have a ``_cells`` array, each query scans only
    the shards containing its cells. With a broadcast catalog, queries that already have ``_seen``
    (see ``with_seen``) keep their partitioning and are not shuffled again.
    """
    keys = query_keys(queries)
    schema = extended_schema(queries, keys, result_fields)

    def scan_shard(
        batches: Iterable[pa.RecordBatch], shard: Tensors
    ) -> Iterator[pa.RecordBatch]:
        if not len(shard["vec"]):
            return
        shard = _mark_duplicate_vectors(shard)
        chunk_size = max(_MIN_QUERIES_PER_CHUNK, _SCORES_PER_CHUNK // len(shard["vec"]))
        for batch in batches:
            for chunk in split_batch(batch, chunk_size):
                query_idx, results = kernel(chunk, shard)
                yield pa.record_batch(
                    {name: chunk[name].take(query_idx) for name in keys} | results
                )

    if catalog.fits:
        broadcast_shard = catalog.shared
        rows = (
            queries
            if "_seen" in queries.columns
            else repartition_across_cores(with_seen(queries, seen), keys[0])
        )
        return rows.mapInArrow(
            lambda batches: scan_shard(batches, broadcast_shard.value), schema
        )

    def scan_tile(block: pa.Table, movies: pa.Table) -> pa.Table:
        results = list(scan_shard(block.to_batches(), as_shard(movies)))
        return pa.Table.from_batches(results) if results else pa.table({})

    blocks, shards = _tiles(queries, catalog, seen)
    return blocks.cogroup(shards).applyInArrow(scan_tile, schema)
