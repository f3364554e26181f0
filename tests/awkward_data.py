"""A small, complete synthetic dataset covering the edge cases that the schemas allow.

Rows are skewed toward one user, one movie, one timestamp and one upload. Indices are non-contiguous,
some vectors are duplicated or zero, and strings and JSON bodies are deliberately malformed.
"""

import csv
import io
import json
import random
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from reelrank.sources.tables import (
    CATALOG_SCHEMA,
    INTERACTIONS_SCHEMA,
    WATCH_LOG_SCHEMA,
)
from tests.support import make_arrow_table

EMBEDDING_DIM = 8
ITEMS = [index for index in range(45) if index % 9 != 4]
USERS = [index for index in range(3, 40) if index % 7 != 2]
NAN = float("nan")

_TITLES = [
    "Alpha",
    " alpha\u00a0",
    "\u3000Beta: The Return ",
    'Say "when", then\\',
    "two\nlines",
    "old\r\nmac\r",
    "#1",
    "Ámélie",
    "ホゾ",
    "long " * 2000,
    "NOT AVAILABLE",
    "not available",
    "\t",
    "",
    None,
]
_GENRES = [
    "Drama",
    "Sci-Fi|ACTION, drama,,Drama",
    " NOT AVAILABLE ",
    "Odd.`name|TV Movie",
    ",|",
    "\u2003War\u2003",
    "",
    None,
]
_DATES = [
    "1994-05-01",
    "\u00a02021",
    "1959-12-31",
    "199d",
    "17/09/2007",
    "17.09.2007",
    "NOT AVAILABLE",
    "",
    None,
]
_BAD_TIMES = [
    "2024-02-30 10:00:00",
    "2024-1-5 09:00:00",
    "2024-01-05T09:00:00",
    " 2024-01-05 09:00:00",
    "2024-01-05 09:00:00\n",
    "2024-01-05 24:00:00",
    "2024-01-05 23:59:60",
    "0000-01-01 00:00:00",
    "",
    None,
]


def _make_watch_log(rng):
    # Start just before the daylight saving time gap in Europe/London.
    start = datetime(2024, 3, 31, 0, 20)
    offsets = [0, 1, 60, 1800, 1801, 3600, 86_399, 40 * 86_400]
    rows = []
    for row_no in rng.sample(range(-50, 5000), 700):
        timestamp = start + timedelta(
            seconds=sum(rng.choices(offsets, k=rng.choice([0, 1, 2, 4])))
        )
        rows.append(
            (
                row_no,
                rng.choices(
                    [str(timestamp), rng.choice(_BAD_TIMES), "1969-12-31 23:45:00"],
                    [50, 6, 1],
                )[0],
                rng.choice(
                    [
                        None,
                        NAN,
                        0.0,
                        -1.0,
                        900.0,
                        9e6,
                        rng.uniform(0, 9000),
                        rng.uniform(0, 9000),
                    ]
                ),
                rng.choice(_TITLES),
                rng.choice(_GENRES),
                rng.choice(_DATES),
                rng.choice(
                    [
                        "hit",
                        f"m{rng.randrange(90)}",
                        rng.choice(
                            ["7", "007", "M1", "\U0001f3ac", "\uffee", "", None]
                        ),
                    ]
                ),
                rng.choice(
                    [
                        "family",
                        f"{rng.randrange(110)}",
                        rng.choice(["10", "2", " 2", "Family", "", None]),
                    ]
                ),
            )
        )
    return make_arrow_table(WATCH_LOG_SCHEMA, rows)


def _make_upload_lines(rng, watch_log):
    headers = {
        "big.csv": [
            "",
            "datetime",
            "duration",
            "title",
            "genres",
            "release_date",
            "movie_id",
            "user_id",
        ],
        "both ids.csv": ["user_id", "movie_id", "item_id", "datetime", "device"],
        "no time.csv": ["user_id", "movie_id", "Datetime"],
        "nothing.csv": ["title"],
        "header only.csv": ["user_id", "item_id", "datetime"],
    }
    rows = []
    for (file_name, header), num_records in zip(headers.items(), (150, 40, 10, 3, 0)):
        records = [header]
        for click in rng.sample(watch_log.to_pylist(), num_records):
            click |= {
                "item_id": rng.choice(["i1", ""]),
                "duration": rng.choice(
                    [click["duration"], "word", "1e999", " 5", "5d"]
                ),
            }
            fields = [
                (
                    ""
                    if click.get(column) is None
                    else " ".join(str(click[column]).splitlines())
                )
                for column in header
            ]
            records.append(
                rng.choices(
                    [fields, fields[:-2], [*fields, "surplus"], []], [8, 1, 1, 1]
                )[0]
            )
        for line_no, record in enumerate(records, start=rng.choice([0, 5])):
            buffer = io.StringIO()
            csv.writer(
                buffer,
                lineterminator="",
                quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
            ).writerow(record)
            rows.append((file_name, line_no, buffer.getvalue()))
    return make_arrow_table(
        "file_name string, line_no bigint, line string", rng.sample(rows, len(rows))
    )


def _make_catalog(rng):
    genres = [
        None,
        [],
        [None],
        [{"name": ""}, {"name": None}],
        [{"name": "Science Fiction"}, {"name": " Drama"}],
    ]
    rows = [
        (
            catalog_id,
            rng.choice([*_TITLES, "ALPHA", "Amelie"]),
            rng.choice([*_DATES, "1994", "2021-01-01"]),
            rng.choice(genres),
            rng.choice([None, NAN, 0.0, 1.5, 1.5, 80.0]),
            rng.choice([None, NAN, 7.1]),
            rng.choice([None, NAN, 0.0, 59.0, 60.0, 140.0]),
            rng.choice([None, "", "en", "fr"]),
        )
        for catalog_id in range(70)
    ]
    return make_arrow_table(CATALOG_SCHEMA, rows)


def _make_responses(rng):
    valid = {
        "title": 'A "b"\né',
        "genres": [{"name": "War"}, {"name": "War"}],
        "runtime": 90,
        "popularity": 0.1,
    }
    wrong_types = {
        "title": 1984,
        "release_date": "",
        "genres": [7, {"name": 7}, {"name": ""}, None],
        "runtime": "90",
    }
    nested = {
        "title": {"en": "x"},
        "genres": {"name": "War"},
        "vote_average": True,
        "popularity": 1e-30,
    }
    bodies = [
        *map(json.dumps, (valid, wrong_types, nested, {}, [valid], None, "text")),
        json.dumps(valid)[:-1],
        "{} {}",
        "{}]",
        "",
        None,
    ]
    rows = [
        (
            request_id,
            datetime(2024, 7, rng.randint(1, 3)),
            rng.choice([3, rng.randrange(60, 80)]),
            status,
            rng.choice(bodies),
        )
        for request_id, status in enumerate(
            rng.choices([200, 404, None], [8, 1, 1], k=120)
        )
    ]
    schema = "request_id bigint, fetched_at timestamp_ntz, catalog_id bigint, status int, body string"
    return make_arrow_table(schema, rows + rows[:1] * 40)


def _make_interactions(rng):
    # The first user's training rows cover every movie, and the second user's cover all but a few.
    histories = [ITEMS + rng.choices(ITEMS, k=90), ITEMS[:-4], [ITEMS[0]] * 3]
    lengths = [1, 2, 3, 3, 4, 51, 52, 53, 54, *(rng.randint(1, 9) for _ in range(17))]
    histories += [
        rng.choices(ITEMS[:30], [15] + [1] * 29, k=length) for length in lengths
    ]
    clicks = [
        (user, pos, item)
        for user, history in zip(USERS, histories)
        for pos, item in enumerate(history)
    ]
    rows = [
        (
            order,
            user,
            item,
            f"00{user}",
            f" m{item}",
            datetime(2023, 3, 26) + timedelta(minutes=31 * (pos // 4)),
        )
        for order, (user, pos, item) in zip(
            rng.sample(range(10_000), len(clicks)), clicks
        )
    ]
    return make_arrow_table(INTERACTIONS_SCHEMA, rng.sample(rows, len(rows)))


def _make_profiles(rng):
    items = make_arrow_table(
        "item_idx bigint, item_id string, title string, release_year double, decade_bucket int, click_count bigint, "
        "tmdb_vote_avg double, original_language string, genre_war int, genre_drama int, genre_news int",
        [
            (
                item,
                f" m{item}",
                rng.choice(_TITLES),
                rng.choice([None, 1950.0, 2001.0]),
                rng.choice([-1, 500]),
            )
            + (
                rng.randrange(999),
                None,
                rng.choice([None, "", "en", "EN", "unknown"]),
                item % 2,
                item % 3 // 2,
                0,
            )
            for item in ITEMS
        ],
    )
    users = make_arrow_table(
        "user_idx bigint, user_id string, user_n_clicks bigint, user_mean_hour double, first_seen timestamp_ntz, "
        "user_engagement_tier int, user_preferred_hour_bucket int, user_avg_release_year double, "
        "user_pref_genre_war double, user_pref_genre_news double",
        [
            (
                user,
                f"00{user}",
                rng.randrange(99),
                rng.uniform(0, 23),
                datetime(2022, 3, 27, 1, 30, 0, user),
            )
            + (
                rng.choice([-1, 2, 10]),
                3,
                rng.choice([None, 0.0, 1999.5]),
                rng.random(),
                float(user == USERS[0]),
            )
            for user in USERS
        ],
    )
    return items, users


def copy_with_empty_logs(source_dir, target_dir) -> None:
    """Copy a data directory, truncating its log tables to zero rows."""
    log_tables = (
        "watch_log",
        "upload_lines",
        "catalog_responses",
        "interactions",
        "embeddings",
    )
    for path in source_dir.glob("*.parquet"):
        table = pq.read_table(path)
        pq.write_table(
            table.slice(0, 0) if path.stem in log_tables else table,
            target_dir / path.name,
        )
