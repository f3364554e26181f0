"""Fold-in on a frozen graph recommender: exact recommendations, allowed query dependencies, and held-out accuracy."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from reelrank.models.fold_in import FoldIn
from reelrank.queries import inference
from reelrank.queries.shared_sql import split_ctes
from tests.support import collect_sorted_rows, run_sql

PAIRS_SCHEMA = "user_idx bigint, item_idx bigint"


def frozen(spark, folder) -> FoldIn:
    return FoldIn(inference.load_recommenders(spark, folder, ["lightgcn"])["lightgcn"])


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_new_user_recommendations_beat_popularity_baseline(spark, data_dir, size):
    folder = data_dir / size
    is_new = "min(datetime) OVER (PARTITION BY user_idx) >= '2023-07-01'"
    existing_user_ctes = split_ctes(f"(FROM interactions QUALIFY NOT {is_new})")
    popular_items = run_sql(
        f"WITH {existing_user_ctes} SELECT item_idx FROM train GROUP BY 1 ORDER BY count(*) DESC, 1",
        folder,
    )[0]
    new_users_sql = f"(FROM interactions QUALIFY {is_new})"
    histories = run_sql(
        f"SELECT user_idx, list(item_idx ORDER BY datetime, ord) FROM {new_users_sql} GROUP BY 1",
        folder,
    )

    recommendations = dict(
        collect_sorted_rows(
            inference.lightgcn_serve_newcomers(spark, folder), "user_idx", "items"
        )
    )
    hits = baseline_hits = 0
    for user, history in collect_sorted_rows(histories):
        seen, target = (
            (history[:-1], history[-1]) if len(history) > 2 else (history, None)
        )
        recommended_items = recommendations.pop(user)
        assert not set(recommended_items) & set(seen)
        hits += target in recommended_items
        baseline_hits += (
            target
            in [
                item
                for item in popular_items[: len(seen) + 10].to_pylist()
                if item not in seen
            ][:10]
        )
    assert not recommendations and hits > 1.5 * baseline_hits


def compute_audience_similarity(
    similar_items_df, folder, predicate: str = "true"
) -> np.ndarray:
    """Return the mean audience cosine similarity of new releases to their neighbours and to all older movies."""
    years = dict(
        collect_sorted_rows(
            run_sql(
                "SELECT item_idx, coalesce(release_year, 0) FROM item_profiles", folder
            )
        )
    )
    audiences = run_sql(
        f"SELECT item_idx, list(DISTINCT user_idx) FROM interactions WHERE {predicate} GROUP BY 1",
        folder,
    )
    viewers = dict.fromkeys(years, frozenset()) | {
        item: set(users) for item, users in collect_sorted_rows(audiences)
    }
    older_items = [item for item, year in years.items() if year < 2022]

    def mean_cosine(movie: int, others: list[int]) -> float:
        audience = viewers[movie]
        return np.mean(
            [
                len(audience & viewers[other])
                / max(len(audience) * len(viewers[other]), 1) ** 0.5
                for other in others
            ]
        )

    neighbours = dict(
        collect_sorted_rows(similar_items_df, "item_idx", "similar_items")
    )
    assert neighbours.keys() == years.keys() - set(older_items)
    assert all(
        len(set(similar).intersection(older_items)) == 10
        for similar in neighbours.values()
    )
    return np.mean(
        [
            (mean_cosine(item, similar), mean_cosine(item, older_items))
            for item, similar in neighbours.items()
        ],
        axis=0,
    )


def test_new_release_neighbours_have_similar_audiences(spark, data_dir):
    folder = data_dir / "sf0.1"
    similarity, baseline = compute_audience_similarity(
        inference.lightgcn_place_new_movies(spark, folder), folder
    )
    assert similarity > 5 * baseline


def test_new_release_neighbours_generalize_to_held_out_users(spark, data_dir, tmp_path):
    folder = data_dir / "sf0.1"
    is_held_out = "user_idx % 2 = 1"
    for table in ("item_profiles", *(path.stem for path in folder.glob("model_*"))):
        (tmp_path / f"{table}.parquet").symlink_to(folder / f"{table}.parquet")
    is_new = (
        "item_idx IN (SELECT item_idx FROM item_profiles WHERE release_year >= 2022)"
    )
    observed_interactions = run_sql(
        f"FROM interactions WHERE NOT ({is_held_out} AND {is_new})", folder
    )
    pq.write_table(observed_interactions, tmp_path / "interactions.parquet")

    similarity, baseline = compute_audience_similarity(
        inference.lightgcn_place_new_movies(spark, tmp_path), folder, is_held_out
    )
    assert similarity > 5 * baseline
