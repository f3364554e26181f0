"""Tests for the feature job, from CSV click log to output tables, on a dataset small enough to verify by hand."""

import shutil
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from reelrank.operators import encoding, graph, items
from reelrank.operators.clicks import clean_clicks
from reelrank.operators.vectors import ItemVectors
from reelrank.operators.vocabulary import CAUSAL, MASKED, PLAIN, decode_tokens
from reelrank.queries import movies
from reelrank.sources.click_files import read_click_csv
from tests.support import assert_rows, make_df, collect_sorted_rows

# Synthetic click log. 2024-01-05 is a Friday, and the last row's timestamp is intentionally malformed.
LOG_CSV = """\
,user_id,movie_id,datetime,duration,title,genres,release_date
0,u1,m10,2024-01-05 09:00:00,600,Alpha,"Comedy, Drama",1994-05-01
1,u1,m2,2024-01-05 09:30:00,900,Beta,Sci-Fi|Action,2021-03-01
2,u1,m10,2024-01-05 10:00:01,3000,Alpha II,Horror,1995-01-01
3,u1,m3,2024-01-06 08:00:00,0,Gamma,NOT AVAILABLE,NOT AVAILABLE
4,u1,m4,2024-01-06 08:10:00,9000,Delta,Science Fiction,1959-12-31
5,u2,m2,2024-01-06 22:00:00,2700,Beta,Sci-Fi|Action,2021-03-01
6,u2,m3,2024-01-06 22:00:00,-1,Gamma,Drama,2001-01-01
7,u2,m2,2024-01-08 12:00:00,5400,Beta,Sci-Fi|Action,2021-03-01
8,u3,m5,2024-01-07 17:00:00,,,Drama,1960-01-01
9,u3,m4,not-a-date,100,Delta,Science Fiction,1959-12-31
"""


@pytest.fixture(scope="module")
def log_file(tmp_path_factory):
    path = tmp_path_factory.mktemp("log") / "clicks.csv"
    path.write_text(LOG_CSV)
    return str(path)


@pytest.fixture(scope="module")
def log(spark, log_file):
    return read_click_csv(spark, log_file).clicks


def test_error_lists_missing_required_columns(log):
    with pytest.raises(ValueError, match="item_id, datetime"):
        clean_clicks(log.drop("item_id", "datetime"))


def test_missing_optional_columns_use_defaults(spark):
    timestamp = datetime(2024, 1, 5, 9)
    clicks = make_df(
        spark,
        "row_no int, user_id int, item_id int, movie_id string, datetime timestamp_ntz",
        [(0, 1, 2, "x", timestamp)],
    )
    assert collect_sorted_rows(clean_clicks(clicks)) == [
        (0, "1", "2", timestamp, None, "2", "NOT AVAILABLE", "NOT AVAILABLE")
    ]


def test_encoder_applies_fitted_schema_and_scaling_to_new_data(spark):
    train_rows = [(0, 1.0, 0, "en"), (1, 2.0, 1, None), (2, 3.0, 0, "fr")]
    encoder = encoding.item_encoder(
        make_df(
            spark,
            "item_idx long, age double, flag int, original_language string",
            train_rows,
        )
    )
    new_df = make_df(
        spark,
        "item_idx long, new double, original_language string, age double",
        [(0, 9.0, "de", 4.0)],
    )
    assert encoder.names == ["age", "flag", "lang_en", "lang_fr", "lang_unknown"]
    assert_rows(encoder.encode(new_df, "item_idx"), [(0, [6**0.5, 0, 0, 0, 0])])


def test_user_vectors_selects_scales_and_names_features(spark):
    rows = [
        (
            n,
            float(n == 0),
            None if n == 1 else float(n == 0),
            [0, 500][n % 2],
            n % 4,
            n // 10 - 1,
        )
        for n in range(20)
    ]
    users = make_df(
        spark,
        "user_idx long, rare double, `a.null` double, pair int, many int, user_engagement_tier int",
        rows,
    )
    vectors = encoding.user_vectors(users)
    assert encoding.feature_names(vectors) == [
        "a.null",
        "pair",
        "many",
        "user_engagement_tier_-1",
        "user_engagement_tier_0",
    ]
    assert collect_sorted_rows(vectors)[1][1] == pytest.approx(
        [0, 500, -0.447214, 1, 0], abs=1e-6
    )
    with pytest.raises(ValueError, match="no usable feature"):
        encoding.user_vectors(users.select("user_idx", "rare"))


@pytest.mark.parametrize(
    ("vocabulary", "expected"),
    [
        (PLAIN, ["<special -1>", "m", "unk_1", "unk_2"]),
        (CAUSAL, ["<special -1>", "<PAD>", "m", "unk_2"]),
        (MASKED, ["<special -1>", "<PAD 0>", "<MASK 1>", "m"]),
    ],
)
def test_tokens_are_decoded(spark, vocabulary, expected):
    item_lookup_df = make_df(spark, "item_idx long, item_id string", [(0, "m")])
    decoded_df = decode_tokens(
        spark.range(-1, 3), item_lookup_df, "id", vocabulary=vocabulary
    )
    assert collect_sorted_rows(decoded_df) == list(enumerate(expected, -1))
