"""Tests for harmonic bin packing: size classes, padding bounds and token ID round trips."""

import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelrank.llm import queries
from reelrank.llm.packing import (
    ID_TYPE,
    Piece,
    pack_harmonic_bins,
    pack_documents,
    explode_pieces,
)
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def pack_lengths(lengths, *packing_args) -> list[list[tuple]]:
    pieces = (
        Piece(doc_id, length, 0, np.arange(length))
        for doc_id, length in enumerate(lengths)
    )
    return [
        [(piece.id, piece.start, len(piece.ids)) for piece in packed_bin]
        for packed_bin in pack_harmonic_bins(pieces, *packing_args)
    ]


def test_each_size_class_packs_fixed_number_of_pieces_per_bin():
    bins = pack_lengths([60, 40, 30, 26, 45, 33, 10, 35, 250], 100, 4, 1.0)
    lengths = [[length for *_, length in packed_bin] for packed_bin in bins]
    assert lengths == [[60], [40, 45], [30, 26, 33], [100], [100], [35, 50], [10]]


@given(st.lists(st.integers(1, 100)), st.integers(1, 12))
def test_bins_match_reference_harmonic_packing(lengths, num_classes):
    by_class, expected = defaultdict(list), []
    for doc_id, length in enumerate(lengths):
        by_class[min(100 // length, num_classes)].append((doc_id, 0, length))
    remaining = by_class.pop(num_classes, [])
    for count, pieces in sorted(by_class.items()):
        expected += [
            pieces[i : i + count] for i in range(0, len(pieces) - count + 1, count)
        ]
        remaining += pieces[len(pieces) // count * count :]
    while remaining:
        num_fitting = sum(
            total <= 100 for total in accumulate(length for *_, length in remaining)
        )
        expected.append(remaining[:num_fitting])
        del remaining[:num_fitting]
    assert sorted(pack_lengths(lengths, 100, num_classes, 1.0)) == sorted(expected)


def test_piece_exceeding_max_padding_is_split_to_next_size_class():
    assert pack_lengths([60, 70], 100, 4, 0.05) == [
        [(0, 0, 50), (1, 0, 50)],
        [(0, 50, 10), (1, 50, 20)],
    ]


@given(
    st.lists(st.integers(1, 300)),
    st.integers(1, 128),
    st.integers(1, 20),
    st.sampled_from([0, 0.03, 0.3, 1]),
)
def test_every_token_is_packed_once_within_padding_bound(
    lengths, capacity, num_classes, max_padding
):
    bins = pack_lengths(lengths, capacity, num_classes, max_padding)
    positions = sorted(
        (doc_id, start + i)
        for packed_bin in bins
        for doc_id, start, length in packed_bin
        for i in range(length)
    )
    assert positions == [
        (doc_id, i) for doc_id, length in enumerate(lengths) for i in range(length)
    ]
    bin_sizes = [sum(length for *_, length in packed_bin) for packed_bin in bins]
    assert all(0 < size <= capacity for size in bin_sizes) and all(
        length for packed_bin in bins for *_, length in packed_bin
    )
    assert all(
        capacity - size <= max(max_padding * capacity, capacity % len(b))
        for size, b in zip(bin_sizes, bins[:-1])
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packed_token_ids_match_full_text_encoding(spark, name):
    rows = [*make_edge_case_rows(), (1, "a<|endoftext|>b <|endoftext|> ́x Σ 's")]
    tokenizer_path = queries.resolve_tokenizer_file(name)
    pieces = explode_pieces(
        pack_documents(
            with_conflicting_columns(make_documents(spark, rows)),
            tokenizer_path,
            2,
            capacity=512,
        )
    )
    actual = [
        (str(doc_id), num_tokens, start + i, int(token_id))
        for doc_id, num_tokens, start, ids in collect_sorted_rows(
            pieces, "doc_id", "doc_tokens", "start", "ids"
        )
        for i, token_id in enumerate(np.frombuffer(ids, ID_TYPE))
    ]
    tokenizer = Tokenizer.from_file(tokenizer_path)
    encoded_docs = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in rows
    ]
    assert sorted(actual) == sorted(
        (str(doc_id), len(ids), *entry)
        for doc_id, ids in encoded_docs
        for entry in enumerate(ids)
    )


def test_job_packs_sequences_without_gaps(spark, data_dir):
    texts = dict(
        collect_sorted_rows(
            spark.read.parquet(str(data_dir / "sf0.01/documents.parquet")),
            "doc_id",
            "text",
        )
    )
    tokenizer = Tokenizer.from_file(queries.resolve_tokenizer_file("word_bpe_49k.json"))
    ids_by_doc = {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        for doc_id, text in texts.items()
    }
    sequences = defaultdict(list)
    for piece in queries.packed_documents(spark, data_dir / "sf0.01").collect():
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
        assert piece.doc_tokens == len(ids_by_doc[piece.doc_id])
        sequences[piece.sequence_id].append((piece.offset, piece.length))

    total_tokens = 0
    for offsets, lengths in (zip(*sorted(pieces)) for pieces in sequences.values()):
        *starts, end = accumulate(lengths, initial=0)
        assert list(offsets) == starts and end <= 4096
        total_tokens += end
    assert (
        total_tokens
        == sum(map(len, ids_by_doc.values()))
        > 0.98 * 4096 * len(sequences)
    )


def test_packing_is_independent_of_row_order_within_partitions(spark):
    docs = make_documents(
        spark, [(number, prose(number, number)) for number in range(120)]
    ).repartition(64, "doc_id")
    tokenizer_path = queries.resolve_tokenizer_file("word_bpe_49k.json")
    first, second = (
        pack_documents(docs.sortWithinPartitions(key), tokenizer_path, 2, 64)
        for key in ("text", "n_chars")
    )
    assert collect_sorted_rows(first) == collect_sorted_rows(second)


def test_empty_input_returns_no_sequences(spark):
    assert collect_sorted_rows(queries.packed_pieces(make_documents(spark, []))) == []
