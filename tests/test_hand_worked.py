"""Tests for catalog jobs and size reports, using synthetic tables and hand-computed expected results."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from reelrank.queries import ingestion, movies, preparation
from reelrank.sources.tables import (
    CATALOG_SCHEMA,
    INTERACTIONS_SCHEMA,
    WATCH_LOG_SCHEMA,
)
from tests.support import make_arrow_table, collect_sorted_rows

LOGGED = {
    "complete": ("Dawn", "Drama", "1990-01-01"),
    "dated": (" dawn ", None, "1990-07-07"),
    "nameless": ("", None, "1990"),
    "undated": ("DAWN", "Horror", ""),
    "wrong year": ("Dawn", None, "1955"),
}
CATALOG = [
    (1, "Dawn", "1990-05-05", [], 2.0, 6.0, 0.0, None),
    (2, "Dawn", "1990-06-06", [{"name": "War"}], 2.0, 7.0, 95.0, "de"),
    (
        3,
        "Dawn",
        "2020-01-01",
        [{"name": "Sci-Fi"}, {"name": ""}, {"name": "Sport"}],
        9.0,
        8.0,
        140.0,
        "en",
    ),
    (4, "NOT AVAILABLE", "1990-01-01", None, 1.0, None, None, None),
]
# Request ID, day, catalog ID, status and body. One body intentionally has a duplicate key and one is truncated.
RESPONSES = [
    (
        10,
        2,
        2,
        200,
        '{"title":"Dawn II","runtime":100,"genres":[{"id":1,"id":2,"name":"x"},{"name":5},{"name":""}]}',
    ),
    (11, 1, 2, 200, '{"title":"Older","popularity":"high"}'),
    (12, 3, 2, 200, '{"title":"Cut'),
    (13, 3, 3, 404, '{"title":"Not found"}'),
    (14, 1, 5, 200, "{}"),
    (14, 1, 5, 200, "{}"),
]
HISTORIES = {0: [0, 0, 1, 2, 0], 1: [1, 2, 2], 2: [3, 0]}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    clicks = [(user, item) for user, items in HISTORIES.items() for item in items]
    tables = {
        "watch_log": (
            WATCH_LOG_SCHEMA,
            [
                (row_no, "2024-01-05 09:00:00", 1.0, *metadata, movie_id, "u")
                for row_no, (movie_id, metadata) in enumerate(LOGGED.items())
            ],
        ),
        "movie_catalog": (CATALOG_SCHEMA, CATALOG),
        "catalog_responses": (
            "request_id bigint, fetched_at timestamp_ntz, catalog_id bigint, status int, body string",
            [
                (request_id, datetime(2024, 1, day), *rest)
                for request_id, day, *rest in RESPONSES
            ],
        ),
        "interactions": (
            INTERACTIONS_SCHEMA,
            [(n, *pair, "", "", datetime(2024, 1, 1)) for n, pair in enumerate(clicks)],
        ),
        "item_profiles": ("item_idx bigint", zip(range(5))),
    }
    path = tmp_path_factory.mktemp("by-hand")
    for name, (schema, rows) in tables.items():
        pq.write_table(make_arrow_table(schema, rows), path / f"{name}.parquet")
    return path


def test_catalog_matches_on_title_and_year_with_popularity_and_id_tiebreakers(
    spark, folder
):
    expected = [
        ("dated", 2, 1),
        ("nameless", 0, None),
        ("undated", 3, 3),
        ("wrong year", 0, None),
    ]
    assert collect_sorted_rows(movies.match_catalog(spark, folder)) == expected


def test_enrichment_applies_available_catalog_fields_except_title(spark, folder):
    unmatched_defaults = None, None, None, -1, ""
    assert collect_sorted_rows(movies.enrich_items(spark, folder)) == [
        ("complete", "Dawn", "Drama", "1990-01-01", *unmatched_defaults),
        ("dated", "dawn", "NOT AVAILABLE", "1990-05-05", 2.0, 6.0, 0.0, -1, ""),
        ("nameless", "NOT AVAILABLE", "NOT AVAILABLE", "1990", *unmatched_defaults),
        ("undated", "DAWN", "Sci-Fi, Sport", "2020-01-01", 9.0, 8.0, 140.0, 3, "en"),
        ("wrong year", "Dawn", "NOT AVAILABLE", "1955", *unmatched_defaults),
    ]


def test_parsed_responses_are_typed_and_keep_genres_with_duplicate_keys(spark, folder):
    parsed_df = ingestion.parse_catalog_responses(spark, folder)
    assert collect_sorted_rows(
        parsed_df, "request_id", "outcome", "title", "genres", "runtime", "popularity"
    ) == [
        (10, "ok", "Dawn II", ["x"], 100.0, None),
        (11, "ok", "Older", [], None, None),
        (12, "malformed", None, None, None, None),
        (13, "failed", None, None, None, None),
        (14, "ok", None, [], None, None),
    ]


def test_vocabulary_check_fails_only_for_bert4rec_when_last_item_is_unwatched(
    spark, folder
):
    expected = [
        ("bert4rec", 7, 5, 0, False),
        ("gru", 6, 4, 0, True),
        ("sasrec", 6, 4, 0, True),
    ]
    assert collect_sorted_rows(preparation.check_vocabulary(spark, folder)) == expected


def test_dataset_summary_reports_counts_before_and_after_split(spark, folder):
    assert collect_sorted_rows(preparation.dataset_summary(spark, folder)) == [
        (10, 3, 4, 2, 4, 2, 6)
    ]
