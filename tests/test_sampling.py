"""Tests that random sampling follows the expected distribution and is independent of partitioning."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelrank.operators import scoring
from reelrank.operators.vectors import ItemVectors
from reelrank.queries import preparation, ranking
from reelrank.queries.preparation_sql import USER_SEQUENCES
from tests.support import (
    assert_rows,
    make_df,
    override_limits,
    collect_sorted_rows,
    run_sql,
)


def assert_within_binomial_bounds(count, trials, probability):
    assert abs(count - trials * probability) <= 5 * math.sqrt(
        trials * probability * (1 - probability)
    )


def load_train_histories(folder):
    rows = collect_sorted_rows(run_sql(USER_SEQUENCES, folder), "user_idx", "tokens")
    return {
        user: [token - 1 for token in tokens[:-2]]
        for user, tokens in rows
        if len(tokens) >= 3
    }


def test_masks_20_percent_of_recent_train_items(spark, data_dir):
    histories = load_train_histories(data_dir / "sf0.01")
    masks = defaultdict(list)
    rows = collect_sorted_rows(preparation.masked_examples(spark, data_dir / "sf0.01"))
    assert [row[:2] for row in rows] == [
        (epoch, user) for epoch in (0, 1) for user in histories
    ]
    for epoch, user, tokens, labels, pad_mask in rows:
        original = ([0] * 50 + [item + 2 for item in histories[user]])[-50:]
        assert [
            label if token == 1 else token for token, label in zip(tokens, labels)
        ] == original
        assert [label != -100 for label in labels] == [token == 1 for token in tokens]
        assert pad_mask == [token == 0 for token in original]
        masks[epoch] += [token == 1 for token in tokens if token]
    first = np.array(masks[0])
    second = np.array(masks[1])
    for mask, probability in (
        (first, 0.2),
        (second, 0.2),
        (first & second, 0.04),
        (first[1:] & first[:-1], 0.04),
    ):
        assert_within_binomial_bounds(mask.sum(), len(mask), probability)


def test_epochs_are_shuffled_independently(spark, data_dir):
    users = list(load_train_histories(data_dir / "sf0.01"))
    epochs = np.array(
        collect_sorted_rows(preparation.epoch_batches(spark, data_dir / "sf0.01"))
    ).reshape(3, len(users), 4)
    for _, user_idx, position, batch in epochs.mT:
        assert user_idx.tolist() == users and sorted(position) == list(
            range(len(users))
        )
        assert (batch == position // 256).all()
    correlations = np.corrcoef([np.arange(len(users)), *epochs[:, :, 2]])
    assert np.abs(correlations - np.eye(4)).max() < 5 / math.sqrt(len(users))


def test_initial_embeddings_are_xavier_uniform(spark, data_dir):
    rows = collect_sorted_rows(preparation.init_embeddings(spark, data_dir / "sf0.01"))
    assert len({tuple(row[3]) for row in rows}) == len(rows)
    for entity_type in ("user", "item"):
        entity_rows = [row for row in rows if row[0] == entity_type]
        assert {row[2] for row in entity_rows} == {
            math.sqrt(6 / (len(entity_rows) + 64))
        }
        values = np.array([row[3] for row in entity_rows]) / entity_rows[0][2]
        assert values.shape[1] == 64 and np.abs(values).max() < 1
        for count in np.histogram(values, 10, (-1, 1))[0]:
            assert_within_binomial_bounds(count, values.size, 0.1)


def test_item_sampling_is_weighted_and_without_replacement(spark):
    probabilities = {1: 0.1, 2: 0.2, 3: 0.7}
    movies_df = make_df(
        spark,
        "item_idx long, vec array<double>",
        [(0, [9.0]), *((i, [math.log(p)]) for i, p in probabilities.items())],
    )
    users_df = spark.range(6000).selectExpr("id AS user_idx", "array(1D) AS query")
    seen_df = users_df.select("user_idx", F.lit(0).cast("long").alias("item_idx"))
    rows = collect_sorted_rows(
        scoring.sampled_items(users_df, ItemVectors.measure(movies_df), seen_df).drop(
            "score"
        )
    )
    assert all(prob == pytest.approx(probabilities[item]) for _, _, item, prob in rows)
    permutation_counts = Counter(
        map(tuple, np.array([row[2] for row in rows]).reshape(6000, 3).tolist())
    )
    assert len(permutation_counts) == 6
    for (first, second, _), count in permutation_counts.items():
        assert_within_binomial_bounds(
            count,
            6000,
            probabilities[first] * probabilities[second] / (1 - probabilities[first]),
        )


@pytest.mark.parametrize("broadcast_bytes", [None, 300], ids=["whole", "sharded"])
def test_top_and_sampled_items_matches_separate_passes(spark, broadcast_bytes):
    rng = np.random.default_rng(5)
    # Movies come in pairs of equal vectors, so scores tie. User 0 has seen everything, user 1 all but three.
    movies_df = make_df(
        spark,
        "item_idx bigint, vec array<double>",
        enumerate(rng.normal(size=(15, 3)).repeat(2, 0)),
    )
    queries_df = make_df(
        spark,
        "user_idx bigint, query array<double>",
        enumerate(rng.normal(size=(6, 3))),
    )
    seen_pairs = (
        [(0, item) for item in range(30)]
        + [(1, item) for item in range(27)]
        + [(2, 4), (2, 4)]
    )
    with override_limits(spark, broadcast_bytes=broadcast_bytes):
        scoring_args = (
            queries_df,
            ItemVectors.measure(movies_df),
            make_df(spark, "user_idx bigint, item_idx bigint", seen_pairs),
            5,
        )
        assert scoring_args[1].fits == (broadcast_bytes is None)
        top_rows = collect_sorted_rows(scoring.top_items(*scoring_args, softmax=True))
        sampled_rows = collect_sorted_rows(scoring.sampled_items(*scoring_args))
        assert len(top_rows) == 23 and top_rows != sampled_rows
        expected = [
            (*top_row, item, prob)
            for top_row, (_, _, item, _, prob) in zip(top_rows, sampled_rows)
        ]
        assert_rows(scoring.top_and_sampled_items(*scoring_args), expected)
