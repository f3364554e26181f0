"""Tests for CSV ingestion: per-file headers, large files, multiline records and files written by other tools."""

import csv
import io
from datetime import datetime

import pytest
from reelrank.sources.click_files import read_click_csv, read_interaction_csv
from tests.support import collect_sorted_rows, settings

TIMESTAMP = "2024-01-05 09:00:00"


@pytest.fixture
def small_splits(spark):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 700}):
        yield


def test_parses_unescaped_quotes_around_large_multiline_record(spark, tmp_path):
    multiline_title = "\n".join(map(str, range(100_001)))
    titles = ['12" single', f'"{multiline_title}"', '7" and 10"', '3" disc']
    (tmp_path / "a.csv").write_text(
        "user_id,movie_id,datetime,title\n"
        + "".join(f"u,m,{TIMESTAMP},{t}\n" for t in titles)
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 100_000}):
        clicks = read_click_csv(spark, str(tmp_path)).clicks
    assert collect_sorted_rows(clicks, "row_no", "title") == list(
        enumerate([titles[0], multiline_title, *titles[2:]])
    )


def test_unclosed_quote_error_reports_file_and_line(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        f'user_id,movie_id,datetime\nu,m,{TIMESTAMP}\nu,"m,{TIMESTAMP}\nu,m,{TIMESTAMP}\n'
    )
    with pytest.raises(
        ValueError, match="a.csv does not close the quote that opens on line 3"
    ):
        read_click_csv(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ("user_idx,user_id,item_id,datetime\n", "lacks required columns: item_idx"),
        (
            f"user_idx,item_idx,user_id,item_id,datetime\n0,x,u,m,{TIMESTAMP}\n",
            "no valid item_idx on line 2",
        ),
    ],
)
def test_invalid_interaction_files_raise_descriptive_errors(
    spark, tmp_path, content, complaint
):
    (tmp_path / "a.csv").write_text(content)
    with pytest.raises(Exception, match=complaint):
        read_interaction_csv(spark, str(tmp_path))
