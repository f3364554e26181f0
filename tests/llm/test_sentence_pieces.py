"""Tests for the SentencePiece transducer against the reference sentencepiece library."""

import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from reelrank.llm import queries
from reelrank.llm.piece_transducer import PieceTransducer
from reelrank.llm.sentence_pieces import SentencePieces
from reelrank.llm.texts import WordTokenCache
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df, collect_sorted_rows

MODEL_FILE = "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def machines():
    model = Path(queries.resolve_tokenizer_file(MODEL_FILE)).read_bytes()
    return PieceTransducer(model), SentencePieceProcessor(model_proto=model)


def encode_texts(transducer, texts) -> list[list[int]]:
    cache = WordTokenCache(transducer.encode_words)
    return transducer.fuse_unknowns(
        cache.ids_of(*transducer.normalise(pa.array(texts, pa.string())))
    ).to_pylist()


def build_model_bytes(scores: dict[str, float], model_type: int) -> bytes:
    """Serialise a model with the given pieces and scores, an <unk> piece and the default normaliser settings."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    pieces = [
        encode_field(1, piece.encode()) + b"\x15" + struct.pack("<f", score)
        for piece, score in scores.items()
    ]
    pieces.insert(0, encode_field(1, b"<unk>") + b"\x18\x02")
    return b"".join(encode_field(1, piece) for piece in pieces) + encode_field(
        2, bytes([0x18, model_type])
    )


def test_job_matches_sentencepiece_and_round_trips(spark, data_dir, tmp_path, machines):
    sample = collect_sorted_rows(
        spark.read.parquet(str(data_dir / "sf0.001/documents.parquet")),
        "doc_id",
        "text",
    )
    rows = [*sample, *make_edge_case_rows(), (950, "a▁b")]
    with_conflicting_columns(make_documents(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        (doc_id, ids := machines[1].encode(text or ""), len(ids), doc_id != 950)
        for doc_id, text in rows
    ]
    assert_rows(queries.document_pieces(spark, tmp_path), expected)


fragments = st.sampled_from(
    [
        " ",
        "   ",
        " " * 15,
        "▁",
        "\n",
        "the",
        "in",
        "a",
        "ing",
        "=",
        "--",
        "ß",
        "梦",
        "🤖",
        "<s>",
    ]
)


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.lists(fragments | st.text(max_size=6), max_size=25).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_shortest_path_matches_bpe_encoding(machines, texts):
    transducer, reference = machines
    ids = encode_texts(transducer, texts)
    assert ids == reference.encode(texts)
    assert transducer.decode(pa.array(ids, pa.list_(pa.int32()))).to_pylist() == [
        t.replace("▁", " ") for t in texts
    ]


@settings(deadline=None, max_examples=150)
@given(
    st.dictionaries(
        st.text("ab▁", min_size=2, max_size=5), st.integers(-9, -1), max_size=25
    ),
    st.sampled_from([1, 2]),
    st.lists(st.text("aabb ▁?", max_size=30), min_size=1, max_size=5),
)
def test_unigram_and_bpe_models_handle_ties_and_unknown_characters(
    scores, model_type, texts
):
    model = build_model_bytes(scores | {"a": -4, "b": -5, "▁": -3}, model_type)
    assert encode_texts(PieceTransducer(model), texts) == SentencePieceProcessor(
        model_proto=model
    ).encode(texts)


@pytest.fixture(scope="module", params=["nmt_nfkc", "nfkc", "nmt_nfkc_cf"])
def rewriting_machines(request):
    """A BPE model that preserves spaces and a unigram model that collapses them, both with normalisation rules."""
    rules = SentencePieceNormalizer(rule_name=request.param).serialized_model_proto()
    unigram_model = build_model_bytes(
        {"a": -4, "f": -5, "i": -5, "fi": -6, "á": -3, "▁": -3, "▁a": -2}, 1
    )
    models = (
        Path(queries.resolve_tokenizer_file(MODEL_FILE)).read_bytes() + rules,
        unigram_model + rules,
    )
    return [
        (PieceTransducer(model), SentencePieceProcessor(model_proto=model))
        for model in models
    ]


# Characters that normalisation deletes, expands, maps to spaces or composes with adjacent characters.
normalisation_chars = st.sampled_from(
    "aAe ▁\x00\x01\t\n\xa0\u200b\u3000\u0301\u0302\u0323\u0308¨ﬁ①Ａ㍿ﷺｶﾞ\u1100\u1161\u11a8"
)


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.text(normalisation_chars | st.characters(codec="utf-8"), max_size=20),
        min_size=1,
        max_size=6,
    )
)
def test_normalisation_matches_sentencepiece(rewriting_machines, texts):
    for transducer, reference in rewriting_machines:
        assert encode_texts(transducer, texts) == reference.encode(texts)


def test_normalisation_does_not_cross_text_boundaries(rewriting_machines):
    texts = [
        "a",
        "\u0301",
        "",
        "a\u0301",
        "\x01",
        "e\u0323\u0302ﬁ",
        "\u1100\u1161",
        "\u11a8",
    ]
    for transducer, reference in rewriting_machines:
        assert encode_texts(transducer, texts) == reference.encode(texts)


def test_columns_are_normalised_before_encoding(spark, tmp_path):
    rules = SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    (path := tmp_path / "nfkc.model").write_bytes(
        Path(queries.resolve_tokenizer_file(MODEL_FILE)).read_bytes() + rules
    )
    rows = [*make_edge_case_rows(), (950, "ﬁne\u3000Ａ①")]
    reference = SentencePieceProcessor(model_file=str(path))
    actual = make_documents(spark, rows).select(
        "doc_id", SentencePieces(spark, str(path)).encode("text")
    )
    assert_rows(
        actual, [(doc_id, reference.encode(text or "")) for doc_id, text in rows]
    )


def test_cache_eviction_does_not_change_encoding(machines):
    transducer, reference = machines
    cache = WordTokenCache(transducer.encode_words, max_bytes=60)
    for text in ("one two", "two three one", "three three four", "", "one"):
        assert cache.ids_of(*transducer.normalise(pa.array([text]))).to_pylist() == [
            reference.encode(text)
        ]


def test_edge_case_id_lists_decode_as_documented(spark, machines):
    id_lists = [None, [], [1, 272, None, 2], [0, 272], [3 + 0xC3], [3 + 0x20, 272]]
    decode = SentencePieces(spark, queries.resolve_tokenizer_file(MODEL_FILE)).decode
    actual = [
        row[0]
        for row in make_df(spark, "ids array<int>", zip(id_lists))
        .select(decode("ids"))
        .collect()
    ]
    assert actual == ["", "", "the", " ⁇  the", "�", "  the"]
    with pytest.raises(ValueError, match="between 0 and 31999"):
        machines[0].decode(pa.array([[32_000]]))


def test_rejects_word_model_type():
    with pytest.raises(ValueError, match="unigram and BPE"):
        PieceTransducer(build_model_bytes({"a": -1}, 3))


def test_empty_input_returns_no_rows(spark, tmp_path):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted_rows(queries.document_pieces(spark, tmp_path)) == []
