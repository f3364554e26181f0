"""Tests for partition balance and bounded resource usage at scale, using skewed tables with one hot key."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from reelrank.operators import scoring, sequences, skew
from reelrank.operators.tensor_sums import sum_tensors
from reelrank.operators.vectors import ItemVectors, sum_vectors
from reelrank.queries import movies, preparation
from reelrank.runtime import repartition_across_cores
from reelrank.sources.tables import read_table
from tests.support import override_limits, collect_sorted_rows, settings

N_ROWS = 30_000


@pytest.fixture
def log(spark):
    """Yield a skewed log where one user has every third row, all within one minute and most with the same timestamp."""
    with override_limits(spark, heavy_key_rows=1000):
        yield spark.range(N_ROWS).selectExpr(
            "id AS ord",
            "id AS row_no",
            "if(id % 3 = 0, -1, id div 7) AS user_idx",
            "CAST(user_idx AS string) AS user_id",
            "id % 11 AS item_idx",
            "TIMESTAMP_NTZ '2024-01-01 00:00:00' + if(id % 10 = 0, id % 60, 0) * INTERVAL 1 SECOND AS datetime",
        )


@pytest.fixture
def fixed_partitions(spark):
    """Disable AQE and automatic broadcast joins, since coalescing or broadcasting small partitions would hide skew."""
    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        yield


def get_partition_sizes(df):
    return df.rdd.glom().map(len).collect()


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_recent_items_applies_limit_before_shuffle(log, capsys):
    assert "row_number(), 50, Partial" in get_query_plan(
        sequences.recent_items(log, 50), capsys
    )


def test_long_strings_count_towards_broadcast_limit(spark):
    df = spark.range(3).selectExpr(
        "id", "array(named_struct('text', repeat('x', 400))) AS notes"
    )
    with override_limits(spark, broadcast_bytes=1000):
        assert skew.fits_broadcast(df.select("id")) and not skew.fits_broadcast(df)


def test_collecting_item_vectors_over_broadcast_limit_raises(spark):
    with override_limits(spark, broadcast_bytes=1000), pytest.raises(
        ValueError, match="exceed"
    ):
        _ = ItemVectors.measure(
            spark.range(100).selectExpr("id AS item_idx", "array(1D) AS vec")
        ).local


def test_repartition_across_cores_preserves_parallelism_after_join(spark):
    counts_df = spark.range(500).groupBy("id").count()
    joined_df = counts_df.hint("merge").join(counts_df.select("id"), "id")
    assert (
        sum(
            size > 0
            for size in get_partition_sizes(
                repartition_across_cores(joined_df, "id")
                .select("count")
                .filter("count > 0")
            )
        )
        >= 8
    )


def test_scans_prune_unused_columns(spark, data_dir, capsys):
    popularity_plan = get_query_plan(
        movies.item_popularity_stats(spark, data_dir / "sf0.001"), capsys
    )
    assert (
        "ReadSchema: struct<datetime:string,movie_id:string,user_id:string>"
        in popularity_plan
    )
    assert "Not(EqualTo(user_id,))" in popularity_plan
    assert "item_id:" not in get_query_plan(
        preparation.masked_examples(spark, data_dir / "sf0.001"), capsys
    )


def test_sum_vectors_aggregates_keys_spanning_arrow_batches(spark, log):
    terms_df = log.limit(660).selectExpr(
        "item_idx", "0.5D AS weight", "array(1D, 4D) AS vec"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        assert collect_sorted_rows(sum_vectors(terms_df, "item_idx")) == [
            (item, [30, 120]) for item in range(11)
        ]


def test_sum_tensors_tree_aggregates_across_tasks(spark):
    def kernel(batch):
        yield {"ids": np.array([len(batch), batch["id"].to_numpy().sum()])}

    with override_limits(spark, broadcast_bytes=20):
        assert sum_tensors(spark.range(0, 100, numPartitions=20), kernel, 20, 16)[
            "ids"
        ].tolist() == [100, 4950]


@given(
    arrays(
        float,
        array_shapes(min_dims=2, max_dims=2, max_side=130),
        elements=st.sampled_from([-np.inf, -1, 0, 2, 3]),
    ),
    st.integers(1, 12),
)
def test_select_top_k_matches_stable_sort(scores, k):
    expected = [
        (row, rank, column, values[column])
        for row, values in enumerate(scores)
        for rank, column in enumerate(np.argsort(-values, kind="stable")[:k], start=1)
        if values[column] > -np.inf
    ]
    assert list(zip(*scoring.select_top_k(scores, k))) == expected
