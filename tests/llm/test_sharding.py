"""Tests for stratified sharding: shard sizes, source distribution and on-disk row order."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelrank.functions.draws import SEED, random_bits, uniform
from reelrank.llm import queries
from reelrank.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import (
    TINY_LIMITS,
    assert_rows,
    make_df,
    override_limits,
    collect_sorted_rows,
)

SOURCES = (
    ["hot"] * 700
    + ["mid"] * 211
    + [None] * 90
    + ["rare"] * 9
    + [f"single{n}" for n in range(140)]
)


def assert_balanced_and_contiguous(sharded_df, num_shards: int) -> None:
    assignments = collect_sorted_rows(sharded_df, "shard", "slot")
    sizes = [
        sum(shard == shard_id for shard, _ in assignments)
        for shard_id in range(num_shards)
    ]
    assert max(sizes) - min(sizes) <= 1
    assert assignments == [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]


@pytest.fixture(scope="module")
def mixed(spark):
    return make_df(spark, "doc_id bigint, source string", enumerate(SOURCES))


def test_each_shard_preserves_source_distribution(mixed):
    sharded_df = assign_shards(mixed.filter("doc_id < 1010"), 7)
    assert_balanced_and_contiguous(sharded_df, 7)
    counts = Counter(collect_sorted_rows(sharded_df, "source", "shard"))
    for source, size in Counter(SOURCES[:1010]).items():
        assert all(abs(counts[source, shard] - size / 7) < 2 for shard in range(7))


def test_assignments_match_reference_interleaving(mixed):
    phase = uniform(SEED, "shard phase", F.to_json(F.array("source"))).alias("phase")
    shuffled_rows = collect_sorted_rows(
        mixed.select(
            random_bits(SEED, "shard order", "doc_id").alias("draw"),
            phase,
            "source",
            "doc_id",
        )
    )
    ranks = Counter()
    sizes = Counter(SOURCES)
    merged = []
    for _, phase, source, doc_id in shuffled_rows:
        merged.append(((ranks[source] + phase) / sizes[source], doc_id))
        ranks[source] += 1
    shards = [position * 7 // len(merged) for position in range(len(merged))]
    expected = [
        (doc_id, shards[i], i - shards.index(shards[i]))
        for i, (_, doc_id) in enumerate(sorted(merged))
    ]
    assert_rows(assign_shards(mixed, 7).select("doc_id", "shard", "slot"), expected)


def test_single_row_sources_are_distributed_across_shards(mixed):
    shard_counts_df = (
        assign_shards(mixed, 7)
        .filter(F.col("source").startswith("single"))
        .groupBy("shard")
        .count()
    )
    assert [8 <= size <= 35 for _, size in shard_counts_df.collect()] == [True] * 7


def test_assignments_depend_on_seed_but_not_partitioning(spark, mixed):
    expected = collect_sorted_rows(assign_shards(mixed, 5))
    with override_limits(spark, **TINY_LIMITS):
        assert collect_sorted_rows(assign_shards(mixed.repartition(11), 5)) == expected
    reseeded = collect_sorted_rows(assign_shards(mixed, 5, seed=1))
    assert (
        0.1
        < sum(a[2] == b[2] for a, b in zip(expected, reseeded)) / len(expected)
        < 0.3
    )


def test_edge_case_rows_get_unique_slots_and_preserve_columns(spark):
    docs = with_conflicting_columns(make_documents(spark, make_edge_case_rows()))
    sharded_df = assign_shards(
        docs.withColumns({"shard": F.lit("old"), "Slot": F.lit("old")}), 16
    )
    assert sharded_df.columns == [*docs.columns, "shard", "slot"]
    assert_balanced_and_contiguous(sharded_df, 16)
    assert_rows(sharded_df.drop("shard", "slot"), docs)


def test_mixed_shards_query_measures_text_size_in_bytes(spark, tmp_path):
    make_documents(
        spark, [(1, None), (2, ""), (3, "é"), (4, "123456789")]
    ).write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_sorted_rows(
        queries.mixed_shards(spark, tmp_path),
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "grown_shard",
    )
    assert actual == [
        (*row, "rows", None)
        for row in [(1, 1, 0), (2, 1, 0), (3, 3, 0x0E048D3E), (4, 10, 0xCBF43926)]
    ]


def test_shards_are_written_in_slot_order(mixed, tmp_path):
    write_shards(assign_shards(mixed, 2), str(tmp_path / "shards"))
    for shard in (0, 1):
        files = sorted((tmp_path / f"shards/shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(575))


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(assign_shards(make_documents(spark, []), 4)) == []
