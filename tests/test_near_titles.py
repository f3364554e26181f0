"""Tests for fuzzy title matching up to edit distance 2, checked against an all-pairs comparison."""

import math
import re
from functools import cache
from random import Random

import pytest
from pyspark.sql import functions as F

from reelrank.functions.text import WHITE_SPACE, strip
from reelrank.operators.near_titles import near_title_matches
from reelrank.queries import movies
from reelrank.sources.tables import read_table
from tests.support import TINY_LIMITS, make_df, override_limits, collect_sorted_rows

ITEMS_SCHEMA = "item_id string, title string, release_date_raw string"
ENTRIES_SCHEMA = "id bigint, title string, release_date string, popularity double"


@cache
def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        previous_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(
                    previous_row[j] + (char_a != char_b),
                    previous_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def brute_force_matches(items: list[tuple], entries: list[tuple]) -> list[tuple]:
    rows = []
    for item_id, title, date in items:
        matches = []
        for catalog_id, catalog_title, catalog_date, popularity in entries:
            a, b = (
                (text or "").strip(WHITE_SPACE).lower()
                for text in (title, catalog_title)
            )
            if {a, b} & {"", "not available"} or abs(len(a) - len(b)) > 2:
                continue
            if (distance := edit_distance(a, b)) <= min(2, max(len(a), len(b)) / 5):
                same_year = (
                    bool(re.match("[0-9]{4}", date))
                    and date[:4] == (catalog_date or "")[:4]
                )
                popularity_sort_key = (
                    math.inf
                    if popularity is None or math.isnan(popularity)
                    else -popularity
                )
                matches.append(
                    (distance, not same_year, popularity_sort_key, catalog_id)
                )
        rows += [
            (item_id, catalog_id, d, not year_mismatch, rank)
            for rank, (d, year_mismatch, _, catalog_id) in enumerate(sorted(matches), 1)
        ]
    return sorted(rows)


@pytest.mark.parametrize("plans", [{}, TINY_LIMITS], ids=["small", "large"])
def test_fuzzy_matches_equal_brute_force_across_title_lengths(spark, plans):
    rng, alphabet = Random(0), "abAé🤖\n."

    def add_typos(title: str) -> str:
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(title) + 1)
            title = (
                title[:position]
                + rng.choice(["", *alphabet])
                + title[position + rng.randrange(2) :]
            )
        return title

    base_titles = [
        "".join(rng.choices(alphabet, k=length))
        for length in [*range(1, 18), *range(3, 12), 150]
    ]
    base_titles += ["the long series, part 1", "the long series, part 22"]

    def generate_titles() -> list[str | None]:
        return [
            *map(add_typos, base_titles * 6),
            None,
            "",
            " Not Available",
            "\u2003İSTANBUL ΟΔΟΣ",
        ]

    items = [
        (f"m{i}", title, rng.choice(["1999-01", "199d"]))
        for i, title in enumerate(generate_titles())
    ]
    metadata_options = [
        (date, popularity)
        for date in ("1999", "199d", None)
        for popularity in (1.0, 2.0, None, math.nan)
    ]
    entries = [
        (i, title, *rng.choice(metadata_options))
        for i, title in enumerate(generate_titles())
    ]
    with override_limits(spark, **plans):
        actual = collect_sorted_rows(
            near_title_matches(
                make_df(spark, ITEMS_SCHEMA, items),
                make_df(spark, ENTRIES_SCHEMA, entries),
            )
        )
    assert actual == brute_force_matches(items, entries) and {
        row[2] for row in actual
    } == {0, 1, 2}


def test_near_title_job_matches_cross_join_reference(spark, data_dir):
    folder = data_dir / "sf0.001"
    title = F.lower(strip("title"))
    items_df = (
        movies.item_metadata(spark, folder)
        .select("item_id", title.alias("a"))
        .filter("a <> 'not available'")
    )
    pairs_df = items_df.repartition(8).crossJoin(
        read_table(spark, folder, "movie_catalog").select("id", title.alias("b"))
    )
    pairs_df = pairs_df.filter("abs(length(a) - length(b)) <= 2").withColumn(
        "distance", F.levenshtein("a", "b")
    )
    expected_df = pairs_df.filter(
        "distance <= least(2, greatest(length(a), length(b)) / 5)"
    )
    actual = collect_sorted_rows(
        movies.near_title_matches(spark, folder), "item_id", "catalog_id", "distance"
    )
    assert actual == collect_sorted_rows(expected_df, "item_id", "id", "distance")
