"""Tests for sketches, approximate retrieval and fuzzy title search against exact results."""

import math
import random
from collections import Counter

import pytest
from reelrank.queries import movies, ranking
from reelrank.queries.ranking_sql import PRETRAINED_SCORES
from tests.support import collect_sorted_rows, run_sql

UNSEEN_SCORES = f"""
WITH {PRETRAINED_SCORES}
SELECT user_idx AS asker, item_idx AS found, score
FROM scores SEMI JOIN interactions AS watching USING (user_idx) ANTI JOIN interactions USING (user_idx, item_idx)"""

COSINE_SIMILARITIES = """
WITH items AS (
    SELECT item_idx, lightgcn_vec::DOUBLE[] AS vec, sqrt(list_dot_product(vec, vec)) AS length FROM model_items)
SELECT a.item_idx AS asker, b.item_idx AS found,
       coalesce(list_dot_product(a.vec, b.vec) / nullif(a.length * b.length, 0), 0) AS score
FROM items AS a JOIN items AS b ON a.item_idx <> b.item_idx"""


def test_fuzzy_search_matches_more_items_than_exact_matching(spark, data_dir):
    exact_matches, fuzzy_matches = (
        {
            item_id
            for item_id, catalog_id in collect_sorted_rows(
                query(spark, data_dir / "sf0.01"), "item_id", "catalog_id"
            )
            if catalog_id is not None
        }
        for query in (movies.match_catalog, movies.search_catalog)
    )
    assert exact_matches < fuzzy_matches


def test_enrichment_prefers_exact_match_and_falls_back_to_fuzzy(spark, data_dir):
    dataset_dir = data_dir / "sf0.01"
    exact_matches, fuzzy_matches = (
        dict(collect_sorted_rows(query(spark, dataset_dir), "item_id", "catalog_id"))
        for query in (movies.match_catalog, movies.search_catalog)
    )
    baseline = {
        row[0]: row[1:]
        for row in collect_sorted_rows(movies.enrich_items(spark, dataset_dir))
    }
    catalog = {
        entry["id"]: entry
        for entry in run_sql("FROM movie_catalog", dataset_dir).to_pylist()
    }
    result = movies.enrich_items_by_search(spark, dataset_dir)

    match_counts = Counter()
    for item_id, match_kind, entry, *details in collect_sorted_rows(result):
        match_counts[match_kind] += 1
        if (
            exact_matches.get(item_id) is None
            and fuzzy_matches.get(item_id) is not None
        ):
            source = catalog[fuzzy_matches[item_id]]
            genres = ", ".join(
                genre["name"]
                for genre in source["genres"] or []
                if genre and genre["name"]
            )
            text_fields = [
                baseline[item_id][0],
                genres or baseline[item_id][1],
                source["release_date"] or baseline[item_id][2],
            ]
            assert (match_kind, entry, details[:4]) == (
                "loose",
                fuzzy_matches[item_id],
                [*text_fields, source["popularity"]],
            )
        else:
            expected_kind = (
                "not_needed"
                if item_id not in exact_matches
                else "unmatched" if exact_matches[item_id] is None else "exact"
            )
            assert (match_kind, entry, tuple(details)) == (
                expected_kind,
                exact_matches.get(item_id),
                baseline[item_id],
            )
    assert len(match_counts) == 4 and match_counts.total() == len(baseline)
    expected_metadata = {
        "n_needed": len(exact_matches),
        "n_enriched": match_counts["exact"] + match_counts["loose"],
        "n_loose": match_counts["loose"],
    }
    assert result.schema["match_kind"].metadata == expected_metadata
