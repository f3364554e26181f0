"""Tests for exact nearest neighbour search with angular pruning, checked against an all-pairs comparison."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from reelrank.functions.batches import to_list_array
from reelrank.operators.neighbours import _CellBounds, _search_tile, nearest_neighbours
from reelrank.operators.scoring import pair_scores, unit_rows
from reelrank.operators.vectors import ItemVectors
from tests.support import assert_rows, make_df, override_limits


def search(spark, vectors: np.ndarray, k: int):
    vectors_df = make_df(
        spark, "item_idx bigint, vec array<double>", enumerate(vectors.tolist())
    ).repartition(3)
    return nearest_neighbours(ItemVectors.measure(vectors_df), k)


def brute_force_neighbours(vectors: np.ndarray, k: int) -> list[tuple]:
    unit_vectors = vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300
    )
    rows = []
    for item, cosines in enumerate(np.round(unit_vectors @ unit_vectors.T, 13)):
        nearest = [
            other
            for other in np.argsort(-cosines, kind="stable")[: k + 1]
            if other != item
        ][:k]
        rows += [
            (item, rank, other, cosines[other]) for rank, other in enumerate(nearest, 1)
        ]
    return rows


def test_search_prunes_most_pairs_and_shards_for_clustered_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(40, 16)).repeat(75, axis=0) + rng.normal(
        0, 0.15, (3000, 16)
    )
    with override_limits(spark, broadcast_bytes=40_000):
        neighbours_df, pruning_stats = search(spark, vectors, 10)
        assert_rows(neighbours_df, brute_force_neighbours(vectors, 10))
    assert (
        pruning_stats["pairs_skipped"] > 0.9 and pruning_stats["visits_skipped"] > 0.7
    )


@pytest.mark.parametrize("broadcast_bytes", [None, 3000])
def test_search_handles_unclustered_vectors_with_duplicates_and_zeros(
    spark, broadcast_bytes
):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(600, 5))
    vectors[::3], vectors[1::40], vectors[2::50] = vectors[0], 0, 4 * vectors[2]
    with override_limits(spark, broadcast_bytes=broadcast_bytes, heavy_key_rows=50):
        assert_rows(search(spark, vectors, 4).lists, brute_force_neighbours(vectors, 4))


@pytest.mark.parametrize("count", [0, 1, 3])
def test_search_handles_fewer_than_k_vectors(spark, count):
    vectors = np.random.default_rng(2).normal(size=(count, 3))
    assert_rows(search(spark, vectors, 10).lists, brute_force_neighbours(vectors, 10))


def search_single_shard(
    unit_vectors: np.ndarray, n_queries: int, k: int
) -> list[list[int]]:
    """Return the top-k neighbours of a shard's first `n_queries` vectors, using cells of 100 that cannot be pruned."""
    cell_ids = np.arange(len(unit_vectors), dtype=np.int32) // 100
    cell_bounds = _CellBounds(
        unit_vectors[::100],
        np.full(cell_ids[-1] + 1, np.pi),
        np.zeros(cell_ids[-1] + 1, np.int32),
    )
    shard = pa.table(
        {
            "item_idx": np.arange(len(unit_vectors)),
            "vec": to_list_array(unit_vectors),
            "cell": cell_ids,
        }
    )
    query_block = pa.table(
        [shard["item_idx"], shard["vec"], np.full(len(unit_vectors), -2.0)],
        ["origin", "query", "floor"],
    )
    results = pa.Table.from_batches(
        _search_tile(query_block[:n_queries], shard, cell_bounds, k, is_home=True)
    )
    return [
        [entry["item_idx"] for entry in top_k] for top_k in results["best"].to_pylist()
    ]


def reference_top_k(unit_vectors: np.ndarray, query_idx: int, k: int) -> list[int]:
    order = np.argsort(
        -pair_scores(unit_vectors[query_idx], unit_vectors), kind="stable"
    )
    return order[order != query_idx][:k].tolist()


def test_ranking_is_exact_for_scores_indistinguishable_in_float32():
    rng = np.random.default_rng(3)
    unit_vectors = unit_rows(rng.normal(size=64) + rng.normal(0, 1e-4, (1000, 64)))
    assert search_single_shard(unit_vectors, 200, 5) == [
        reference_top_k(unit_vectors, query_idx, 5) for query_idx in range(200)
    ]


def test_search_uses_bounded_memory_for_collinear_vectors():
    rng = np.random.default_rng(4)
    unit_vectors = unit_rows(rng.normal(size=64) * rng.uniform(1, 9, (5000, 1)))
    tracemalloc.start()
    try:
        actual = search_single_shard(unit_vectors, 500, 5)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert actual == [
        reference_top_k(unit_vectors, query_idx, 5) for query_idx in range(500)
    ]
    assert peak_bytes < 64 << 20
