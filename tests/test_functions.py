"""Boundary value tests for column expressions."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from reelrank.functions import arrays, buckets, clock, text
from tests.support import make_df

# Each case holds an expression, its input type and (input, expected) pairs. The malformed inputs are synthetic.
CASES = {
    "decade": (
        buckets.decade_bucket,
        "double",
        [(None, -1), (1959, 0), (1960, 1), (2019, 6), (2020, 7), (2035, 7)],
    ),
    "watch time": (
        buckets.click_duration_bucket,
        "double",
        [
            (None, 0),
            (-1, 0),
            (0, 0),
            (899, 1),
            (900, 2),
            (2700, 3),
            (5400, 4),
            (9000, 5),
        ],
    ),
    "runtime": (
        buckets.runtime_bucket,
        "double",
        [(None, -1), (0, -1), (59, 0), (60, 1), (100, 2), (140, 3)],
    ),
    "hour": (
        buckets.hour_bucket,
        "int",
        [(None, -1), (0, 3), (4, 3), (5, 0), (12, 1), (17, 2), (21, 2), (22, 3)],
    ),
    "text": (
        text.normalize_text,
        "string",
        [
            (None, "NOT AVAILABLE"),
            ("\t\xa0", "NOT AVAILABLE"),
            ("\u3000A  b\n", "A  b"),
            ("\u200bA", "\u200bA"),
        ],
    ),
    "year": (
        text.release_year,
        "string",
        [
            (" 1994-05-01", 1994),
            ("99", 99),
            ("199d", None),
            ("1e10", None),
            ("NaN", None),
            ("17/09", None),
            ("", None),
        ],
    ),
    "number": (
        text.finite_number,
        "string",
        [
            ("-1.5", -1.5),
            ("2e3", 2000),
            ("1e999", None),
            ("Infinity", None),
            ("5d", None),
            (" 5", None),
            ("5\n", None),
        ],
    ),
    "genres": (
        text.parse_genres,
        "string",
        [
            (None, []),
            ("|, NOT AVAILABLE", []),
            ("Sci-Fi|TV Movie,\xa0ACTION,action", ["action", "sci_fi", "tv_movie"]),
        ],
    ),
    "title words": (
        text.title_words,
        "string",
        [
            ("Léon's Café, the", ["cafe", "leons", "the"]),
            ("Cafe\u0301 2", ["2", "cafe"]),
            ("?!", []),
        ],
    ),
    "time": (
        clock.parse_time,
        "string",
        [
            ("2024-03-31 01:30:00", datetime(2024, 3, 31, 1, 30)),
            ("2023-02-29 00:00:00", None),
            ("2024-03-31", None),
        ],
    ),
    "time in another format": (
        lambda time: clock.parse_time(time, "dd/MM/yyyy HH:mm"),
        "string",
        [
            ("31/03/2024 01:30", datetime(2024, 3, 31, 1, 30)),
            ("30/02/2024 01:30", None),
            ("", None),
            (None, None),
        ],
    ),
    "weekend": (
        clock.is_weekend,
        "timestamp_ntz",
        [(datetime(2024, 1, day), day in (6, 7)) for day in range(5, 9)],
    ),
    "padding": (
        lambda values: arrays.left_pad(values, 3, 0),
        "array<bigint>",
        [([], [0, 0, 0]), ([7], [0, 0, 7]), ([1, 2, 3, 4], [2, 3, 4])],
    ),
    "last entries": (
        lambda values: arrays.last(values, 2),
        "array<bigint>",
        [([], []), ([7], [7]), ([1, 2, 3], [2, 3])],
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_expression(spark, case):
    expression, input_type, pairs = CASES[case]
    input_df = make_df(spark, f"value {input_type}", [(value,) for value, _ in pairs])
    assert input_df.select(expression(F.col("value"))).toArrow()[0].to_pylist() == [
        expected for _, expected in pairs
    ]
