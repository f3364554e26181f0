"""Tests that tables scaling with user count stay on the executors and that vector data transfer is minimized."""

import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from reelrank.functions.batches import to_list_array
from reelrank.operators import graph
from reelrank.operators.vectors import ItemVectors, map_vectors


@pytest.fixture
def moved_columns(capsys):
    """Provide a function that returns the input columns of all exchanges of a given type in a query plan."""

    def get_exchange_columns(df, exchange_type: str) -> set[str]:
        df.explain("formatted")
        inputs = re.findall(
            rf"^\(\d+\) {exchange_type}\nInput \[\d+\]: (.*)$",
            capsys.readouterr().out,
            re.MULTILINE,
        )
        return set(re.findall(r"(\w+)#", " ".join(inputs)))

    return get_exchange_columns


def test_propagation_does_not_allocate_per_edge_vectors():
    n_users, n_items, embedding_dim = 200, 500, 128
    items = np.tile(np.arange(n_items), (n_users, 1))
    batch = pa.record_batch(
        {"items": to_list_array(items), "clicks": to_list_array(np.ones_like(items))}
    )
    block = graph.EdgeBlock(
        batch,
        {"item_idx": np.arange(n_items), "degree": np.full(n_items, n_users)},
        np.float64,
    )
    tracemalloc.start()
    try:
        propagated = block.to_items(block.to_users(np.ones((n_items, embedding_dim))))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        np.allclose(propagated, 1) and peak_bytes < items.size * embedding_dim * 8 / 10
    )


def test_round_trip_smoothing_uses_one_python_worker_per_task(spark, capsys):
    edges_df = spark.range(20).selectExpr(
        "id AS user_idx", "id % 3 AS item_idx", "1L AS n_clicks"
    )
    item_vectors = ItemVectors.measure(
        spark.range(3).selectExpr("id AS item_idx", "array(1D) AS vec")
    )
    graph.build_vector_graph(
        edges_df, edges_df.selectExpr("user_idx", "array(1D) AS vec"), item_vectors
    ).smoothed_items(3).rows.explain()
    _, pre_shuffle_plan = capsys.readouterr().out.split("Exchange")
    assert pre_shuffle_plan.count("MapInArrow") == 1


def test_map_vectors_processes_large_batches_in_chunks(spark):
    vectors_df = spark.range(0, 10_000, numPartitions=1).selectExpr(
        "id", "array(double(id)) AS vec"
    )
    mapped_df = map_vectors(
        vectors_df,
        ["vec"],
        lambda matrix: np.c_[matrix, np.full(len(matrix), len(matrix))],
    )
    assert mapped_df.filter("vec[0] = id AND vec[1] <= 1024").count() == 10_000
