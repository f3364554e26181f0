"""Near-duplicate detection using 64-bit SimHash fingerprints (Charikar, 2002), compared exactly in tiles."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reelrank.llm.components import connected_components, contract_to_stars
from reelrank.llm.selection import (
    rank_candidates,
    find_duplicate_groups,
    select_survivors,
    apply_dedup_decisions,
    row_key,
)
from reelrank.llm.texts import (
    pack_columns,
    apply_chunked_udf,
    column,
    select_id_and_text,
)
from reelrank.operators.skew import lookup_join, salted_join
from reelrank.runtime import materialize_narrow

SHINGLE_WORDS = 3
HAMMING_RADIUS = 3
HASH_SEED = 42

_COMPARISONS_PER_CHUNK = 1 << 16
_MAX_BUFFERED_EDGES = 1 << 20
_SHINGLES_PER_CHUNK = 1 << 14


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int32)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's fingerprint as a signed long: the bits set in over half of its shingles' XXH64 hashes.

    ASCII letters are lowercased and every occurrence of a shingle counts. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null, empty and blank texts have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_fingerprint(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        )
        return pa.array(np.frombuffer(packed, "<i8"))

    return apply_chunked_udf(compute_fingerprints, pa.int64(), text)


def _blocking_keys(
    fingerprint: Column, num_fingerprints: int, radius: int, zone_rows: int
) -> Column:
    """Return a fingerprint's blocking keys, targeting about ``zone_rows`` fingerprints per block (``zone``).

    Two fingerprints within the Hamming radius match in at least one of ``radius + 1`` disjoint bit
    bands. Blocking on those bands therefore misses no pairs, and keeps the work per fingerprint
    constant as the corpus grows, until the bands use all 64 bits.
    """
    num_bands = radius + 1
    width = min((num_fingerprints // zone_rows).bit_length(), 64 // num_bands)
    if not num_bands < 1 << width:
        return F.array(F.lit(0))
    values = (
        F.shiftrightunsigned(fingerprint, band * width).bitwiseAND((1 << width) - 1)
        for band in range(num_bands)
    )
    return F.array(*(value * num_bands + band for band, value in enumerate(values)))


def build_tile_pairs(
    fingerprints: DataFrame, radius: int, tile_rows: int, zone_rows: int
) -> DataFrame:
    """Group distinct ``fingerprint`` values into tiles and return the candidate tile pairs as ``left, right``.

    A tile holds up to about ``tile_rows`` fingerprints with the same blocking key and popcount;
    oversized blocks are split into hash slices to maintain that size. Flipping a bit changes the
    popcount by one, so tiles whose popcounts differ by more than the radius are never paired.
    """
    value = F.col("fingerprint")
    blocking_keys = _blocking_keys(value, fingerprints.count(), radius, zone_rows)
    blocked = fingerprints.select(
        value, F.bit_count(value).alias("ones"), F.explode(blocking_keys).alias("zone")
    )
    max_counts = (
        blocked.groupBy("zone", "ones")
        .count()
        .groupBy("zone")
        .agg(F.max("count").alias("most"))
    )
    oversized = max_counts.filter(F.col("most") > tile_rows).select(
        "zone", F.ceil(F.col("most") / tile_rows).alias("slices")
    )
    blocked = lookup_join(
        blocked, materialize_narrow(oversized), "zone", "left"
    ).fillna({"slices": 1})
    tile_key = (
        "zone",
        "ones",
        "slices",
        F.pmod(F.xxhash64(value), F.col("slices")).alias("slice"),
    )
    tiles = materialize_narrow(
        blocked.groupBy(*tile_key).agg(F.collect_list(value).alias("values"))
    )

    # Number each block's tiles by popcount and slice, then pair each with itself and later tiles within the radius.
    tile_id = F.col("ones") * F.col("slices") + F.col("slice")
    candidate_ids = F.sequence(
        tile_id, (F.col("ones") + radius + 1) * F.col("slices") - 1
    )
    left = tiles.select(
        "zone", F.explode(candidate_ids).alias("tile"), F.col("values").alias("left")
    )
    right = tiles.select("zone", tile_id.alias("tile"), F.col("values").alias("right"))
    return left.join(right.hint("merge"), ["zone", "tile"]).select("left", "right")


def _find_close_pairs(
    left: np.ndarray, right: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    chunk_rows = max(_COMPARISONS_PER_CHUNK // len(right), 1)
    for start in range(0, len(left), chunk_rows):
        diff_bits = left[start : start + chunk_rows, None] ^ right
        if len(
            match_indices := np.flatnonzero(
                np.bitwise_count(diff_bits.view(np.uint64)) <= radius
            )
        ):
            yield np.stack(
                [
                    left[start + match_indices // len(right)],
                    right[match_indices % len(right)],
                ]
            )


def find_spanning_edges(tile_pairs: DataFrame, radius: int) -> DataFrame:
    """Compare paired tiles exhaustively and return a reduced set of edges ``a, b`` that preserves connectivity."""

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_buffer, num_buffered = [], 0
        for left, right in (
            pair for batch in batches for pair in zip(batch["left"], batch["right"])
        ):
            for edges in _find_close_pairs(
                left.values.to_numpy(), right.values.to_numpy(), radius
            ):
                edge_buffer.append(edges)
                if (
                    num_buffered := num_buffered + edges.shape[1]
                ) > _MAX_BUFFERED_EDGES:
                    yield pa.record_batch(
                        list(contract_to_stars(np.hstack(edge_buffer))), ["a", "b"]
                    )
                    edge_buffer, num_buffered = [], 0
        if edge_buffer:
            yield pa.record_batch(
                list(contract_to_stars(np.hstack(edge_buffer))), ["a", "b"]
            )

    return tile_pairs.mapInArrow(compare_tiles, "a bigint, b bigint")


def find_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    passthrough_cols: Mapping[str, Column] | None = None,
    tile_rows: int = 4096,
    zone_rows: int = 32_768,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``radius``.

    Returns ``<id_col>, component_id, group_size, kept``, the ``passthrough_cols`` and ``fingerprint``.
    ``component_id`` is the group's smallest id. Fingerprints are deduplicated before comparison.
    ``tile_rows`` and ``zone_rows``, the target tile and block sizes, affect only performance.

    Null, empty and blank texts have fingerprint 0 and are matched like any other. Long texts are not
    truncated. Null ids sort last. Each duplicate input row gets its own output row, and exactly one
    row per group is ``kept``. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 <= radius <= 64:
        raise ValueError("The radius must lie between 0 and 64.")
    fingerprint = simhash(text_col, shingle_words).alias("group")
    candidates = rank_candidates(
        docs.select(
            column(id_col).alias("id"),
            fingerprint,
            F.lit(0).alias("rank"),
            pack_columns(passthrough_cols),
        )
    )
    distinct_fingerprints = materialize_narrow(
        candidates.select(F.col("group").alias("fingerprint")).distinct()
    )
    edges = find_spanning_edges(
        build_tile_pairs(distinct_fingerprints, radius, tile_rows, zone_rows), radius
    )
    components = connected_components(materialize_narrow(edges.distinct()))

    clustered = salted_join(
        candidates,
        components.withColumnRenamed("node", "group"),
        "group",
        "left",
        salt=["place"],
    )
    passthrough = F.col("carried").withField("fingerprint", F.col("group"))
    clustered = clustered.select(
        F.coalesce("root", "group").alias("group"),
        "place",
        passthrough.alias("carried"),
    )
    clustered = materialize_narrow(clustered)
    return select_survivors(
        clustered, find_duplicate_groups(clustered), id_col, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``find_near_duplicates``, preserving all columns."""
    id_and_text = select_id_and_text(docs, id_col, text_col)
    passthrough_cols = {"key": row_key("id", "text")}
    return apply_dedup_decisions(
        docs,
        row_key(id_col, text_col),
        find_near_duplicates(
            id_and_text, "id", "text", shingle_words, radius, passthrough_cols
        ),
    )
