"""Tests for spelling variant grouping against a brute-force comparison of all word pairs."""

from collections import defaultdict
from itertools import combinations, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelrank.llm import acceptor, queries, queries_sql, spelling
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_matches_sql, make_df, collect_sorted_rows
from tests.support import settings as spark_settings

COUNTS_SCHEMA = "word string, n bigint"
vocabularies = st.lists(
    st.sets(st.text("ab\0é🤖", max_size=5), min_size=1, max_size=40),
    min_size=1,
    max_size=3,
)


def is_one_edit_apart(a: str, b: str) -> bool:
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(map(str.__ne__, a, b)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def reference_groups(counts: dict[str, int], ratio: float = 10) -> list[tuple]:
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    most_frequent = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    corrections = {
        word: candidate
        for word, candidate in most_frequent.items()
        if counts[candidate] >= ratio * counts[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return sorted(
        (
            w,
            corrections.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(corrections.get(w)),
        )
        for w, n in counts.items()
    )


def build_acceptor(partitions):
    entries = [
        (partition_id, word)
        for partition_id, words in enumerate(partitions)
        for word in sorted(words)
    ]
    partition_ids, words = zip(*entries)
    return entries, acceptor.Acceptor.minimal(pa.array(words), np.array(partition_ids))


@settings(deadline=None)
@given(vocabularies)
def test_acceptor_has_one_state_per_suffix_set(partitions):
    entries, automaton = build_acceptor(partitions)
    suffixes = defaultdict(set)
    for partition_id, word in entries:
        for prefix_len in range(len(word) + 1):
            suffixes[partition_id, word[:prefix_len]].add(word[prefix_len:])
    assert len(automaton.sizes) == len(set(map(frozenset, suffixes.values()))) + 1
    assert automaton.sizes[automaton.initial].tolist() == list(map(len, partitions))


@settings(deadline=None)
@given(vocabularies, st.sampled_from([3, 1 << 18]))
def test_finds_each_one_edit_pair_exactly_once(partitions, path_batch_size):
    entries, automaton = build_acceptor(partitions)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(acceptor, "_PATHS_AT_ONCE", path_batch_size)
        pair_batches = acceptor.find_one_edit_pairs(
            automaton, np.full(len(partitions), 9)
        )
        actual = sorted(
            tuple(sorted(entries[row] for row in pair))
            for pairs in pair_batches
            for pair in pairs.T
        )
    assert actual == [
        (a, b)
        for a, b in combinations(entries, 2)
        if a[0] == b[0] and is_one_edit_apart(a[1], b[1])
    ]


def test_groups_match_brute_force_when_partitions_span_batches(spark, monkeypatch):
    rng = Random(1)
    words = {"".join(rng.choices("abé", k=rng.randint(1, 8))) for _ in range(900)}
    counts = {
        word: rng.choice([1, 1, 2, 10, 20, 100, 1000, 10**4, 10**5])
        for word in sorted(words)
    }
    monkeypatch.setattr(spelling, "_WORDS_AT_ONCE", 50)
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 17}):
        vocabulary = make_df(spark, COUNTS_SCHEMA, counts.items())
        assert collect_sorted_rows(
            spelling.group_variants(vocabulary)
        ) == reference_groups(counts)
        pairs = sorted(
            tuple(sorted(pair))
            for pair in collect_sorted_rows(spelling.find_near_pairs(vocabulary))
        )
    assert pairs == [
        pair for pair in combinations(counts, 2) if is_one_edit_apart(*pair)
    ]


def test_skewed_prefix_partition_is_split_without_losing_pairs(spark, large_data_plans):
    counts = {
        "same" + "".join(suffix): 1 + i**2
        for i, suffix in enumerate(product("xyz", repeat=4))
    }
    vocabulary = make_df(spark, COUNTS_SCHEMA, counts.items())
    partition_sizes_df = (
        spelling.partition_words(vocabulary, max_words=30).groupBy("partition").count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] <= 30 < len(counts)
    assert collect_sorted_rows(
        spelling.group_variants(vocabulary, 1.5, max_words=30)
    ) == reference_groups(counts, 1.5)


def test_handles_ties_chains_nulls_duplicates_and_long_words(spark):
    long_word = "".join(Random(2).choices("ab", k=250))
    rows = [
        ("colour", 1),
        ("colour", 1),
        ("coloux", 20),
        ("colouy", 20),
        ("coloxx", 200),
        ("colxxx", 2000),
    ]
    rows += [
        ("colouz", 1),
        ("colouz", None),
        (None, 5),
        ("", 5),
        ("abc", 9),
        (long_word, 30),
        (long_word[:99] + long_word[100:], 3),
    ]
    words_df = with_conflicting_columns(
        make_df(spark, "`odd.word` string, times bigint", rows)
    )
    vocabulary = spelling.count_spellings(words_df, "odd.word", "times", min_length=4)
    actual = collect_sorted_rows(
        spelling.group_variants(with_conflicting_columns(vocabulary))
    )
    assert (
        actual == reference_groups(dict(collect_sorted_rows(vocabulary)))
        and len(actual) == 7
    )
    assert ("colour", "coloux", "colxxx", 2, 2, 20) in actual


def test_handles_empty_input_and_rejects_ratio_that_allows_cycles(spark):
    vocabulary = spelling.count_spellings(make_df(spark, COUNTS_SCHEMA, []))
    assert collect_sorted_rows(spelling.group_variants(vocabulary)) == []
    with pytest.raises(ValueError, match="exceed 1"):
        spelling.group_variants(vocabulary, ratio=1)


def test_spelling_variants_query_matches_reference_sql(spark, data_dir):
    dataset_dir = data_dir / "sf0.01"
    assert_matches_sql(
        queries.spelling_variants(spark, dataset_dir),
        queries_sql.SPELLING_VARIANTS,
        dataset_dir,
    )
