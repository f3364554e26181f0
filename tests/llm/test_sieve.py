"""Tests for the Bloom filter that lets large deduplication jobs avoid shuffling every text."""

import pytest
from pyspark.sql import functions as F

from reelrank.llm.exact_dedup import drop_exact_duplicates
from reelrank.llm.sieve import split_by_bloom_filter
from tests.llm.corpus import runs_python
from tests.support import (
    make_df,
    override_limits,
    collect_sorted_rows,
    get_shuffle_write_bytes,
)


@pytest.mark.parametrize(
    "room, most_suspected", [(1 << 20, 0.01), (1280, 0.1), (1, 1.0)]
)
def test_no_false_negatives_at_any_filter_size(spark, room, most_suspected):
    df = spark.range(20_000)
    with override_limits(spark, broadcast_bytes=room):
        splits = split_by_bloom_filter(df, df.filter("id % 20 = 0"), "id")
    candidate_keys, unmatched_keys = (
        [key for (key,) in collect_sorted_rows(split_df)] for split_df in splits
    )
    assert sorted(candidate_keys + unmatched_keys) == list(range(20_000))
    assert all(key % 20 for key in unmatched_keys)
    assert len(candidate_keys) - 1000 <= most_suspected * 19_000
    assert not any(map(runs_python, splits))


def test_handles_null_keys_duplicate_keys_and_empty_inputs(spark):
    df = make_df(
        spark, "key string, other int", [(None, 1), ("a", 2), ("a", 2), ("b", None)]
    )
    candidates_df, unmatched_df = split_by_bloom_filter(
        df, df.filter("other > 0"), "key"
    )
    assert (collect_sorted_rows(candidates_df), collect_sorted_rows(unmatched_df)) == (
        [(None, 1), ("a", 2), ("a", 2)],
        [("b", None)],
    )
    assert [
        len(collect_sorted_rows(split_df))
        for split_df in split_by_bloom_filter(df, df.limit(0), "key")
    ] == [0, 4]
    assert [
        collect_sorted_rows(split_df)
        for split_df in split_by_bloom_filter(df.limit(0), df, "key")
    ] == [[], []]


def test_shuffle_stays_small_when_duplicates_exceed_broadcast_limit(spark, tmp_path):
    # Every twentieth text duplicates the previous one, and a third of all rows duplicate document 0.
    doc_id = F.when(F.col("id") < 4000, F.col("id")).otherwise(0)
    original_id = F.when(doc_id % 20 == 19, doc_id - 1).otherwise(doc_id)
    words = F.transform(
        F.sequence(F.lit(1), F.lit(100)),
        lambda i: F.sha2(F.concat_ws(":", original_id, i), 256),
    )
    docs = spark.range(6000).select(
        doc_id.alias("doc_id"), F.array_join(words, " ").alias("text")
    )
    docs.write.parquet(str(tmp_path / "docs"))

    bytes_before = get_shuffle_write_bytes(spark)
    with override_limits(spark, broadcast_bytes=600):
        actual = collect_sorted_rows(
            drop_exact_duplicates(spark.read.parquet(str(tmp_path / "docs"))), "doc_id"
        )
    assert actual == [(n,) for n in range(4000) if n % 20 != 19]
    assert 0 < get_shuffle_write_bytes(spark) - bytes_before < 0.25 * 4000 * 6500
