"""Tests for SimHash fingerprints, tiled comparison and connected components against brute-force references."""

from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64

from reelrank.llm import queries, simhash
from reelrank.llm.components import connected_components
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import (
    TINY_LIMITS,
    assert_rows,
    make_df,
    override_limits,
    collect_sorted_rows,
)


def reference_fingerprint(text) -> int:
    words = tokenize_words(text)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64(b" ".join(shingle), 42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components


def find_pairs_within_radius(fingerprints, radius: int) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def test_near_copies_query_matches_brute_force(spark, data_dir, tmp_path):
    sample = collect_sorted_rows(
        spark.read.parquet(str(data_dir / "sf0.001/documents.parquet")),
        "doc_id",
        "text",
    )
    edited = [
        (300 + edit, prose("edited", 600) + f" extra{edit}" * edit)
        for edit in range(12)
    ]
    rows = sample + edited + make_edge_case_rows(long_words=8000)
    with_conflicting_columns(make_documents(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = [value for _, value in doc_fingerprints]
    components = reference_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, 3)
    )
    assert max(map(len, components.values())) > 2
    expected = [
        (
            doc_id,
            f"{value:016x}",
            min(
                (
                    i
                    for i, v in doc_fingerprints
                    if v in components[value] and i is not None
                ),
                default=None,
            ),
        )
        for doc_id, value in doc_fingerprints
    ]
    assert_rows(queries.near_copies(spark, tmp_path), expected)


def make_clustered_values() -> list[int]:
    """Generate fingerprints from random walks that flip one to five bits per step, plus one dense cluster."""
    rng = Random(1)
    fingerprints = {0, 7, 2**63, 2**64 - 1}
    for walk in range(12):
        centre = rng.getrandbits(64)
        for _ in range(150 if walk == 0 else 25):
            fingerprints.add(
                perturbed := centre
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            )
            centre = perturbed if walk else centre
    return [(value + 2**63) % 2**64 - 2**63 for value in fingerprints]


@pytest.mark.parametrize(
    ("radius", "tile_rows", "zone_rows"),
    [(3, 4096, 32_768), (3, 5, 4), (5, 9, 30), (0, 5, 1)],
)
def test_tiling_preserves_connectivity_at_any_tile_size(
    spark, radius, tile_rows, zone_rows
):
    fingerprints = make_clustered_values()
    tile_pairs_df = simhash.build_tile_pairs(
        make_df(spark, "fingerprint bigint", zip(fingerprints)),
        radius,
        tile_rows,
        zone_rows,
    )
    edges = collect_sorted_rows(simhash.find_spanning_edges(tile_pairs_df, radius))
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, radius)
    )

    popcount_diff = F.abs(
        F.bit_count(F.col("left")[0]) - F.bit_count(F.col("right")[0])
    )
    max_popcount_diff, max_tile_size = tile_pairs_df.agg(
        F.max(popcount_diff), F.max(F.size("left"))
    ).first()
    assert max_popcount_diff == radius and max_tile_size <= 3 * tile_rows


@pytest.mark.parametrize("plans", [{}, TINY_LIMITS], ids=["small", "large"])
def test_connected_components_on_path_star_and_random_graphs(spark, plans):
    rng = Random(2)
    shuffled = rng.sample(range(100, 130), 30)
    edges = [
        *zip(range(40), range(1, 41)),
        *zip(shuffled, shuffled[1:]),
        *((299, leaf) for leaf in range(200, 260)),
    ]
    edges += [(rng.randint(-90, -1), rng.randint(-90, -1)) for _ in range(60)] + [
        (500, 500),
        (1, 0),
    ]
    components = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with override_limits(spark, **plans):
        roots_df = connected_components(make_df(spark, "a bigint, b bigint", edges))
    assert_rows(
        roots_df,
        [
            (node, min(component))
            for node, component in components.items()
            if node != min(component)
        ],
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = make_edge_case_rows()
    docs = with_conflicting_columns(
        make_documents(spark, [*rows, (999, rows[6][1].upper() + " more")])
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"), rows[:1] + rows[3:9] + rows[10:12]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(simhash.drop_near_duplicates(make_documents(spark, [])))
        == []
    )


def test_fingerprint_uses_all_shingles_of_long_text(spark):
    rows = [(1, prose("long", 40_000)), (2, "again " * 70_000 + "at last " * 36_000)]
    actual = collect_sorted_rows(
        make_documents(spark, rows).select(
            "doc_id", simhash.simhash("text").alias("fingerprint")
        )
    )
    assert [value % 2**64 for _, value in actual] == [
        reference_fingerprint(text) for _, text in rows
    ]
