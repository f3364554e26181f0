"""Harmonic bin packing (Lee and Lee, 1985) of tokenized documents into training sequences."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate, batched, chain
from pathlib import Path
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type
from tokenizers import AddedToken, Tokenizer

from reelrank.functions.batches import to_list_array
from reelrank.llm.texts import (
    WHITE_SPACE,
    WordTokenCache,
    select_id_and_text,
    cache_per_worker,
    split_batches_by_size,
    split_words,
)

ID_TYPE = np.dtype("<u4")

_WORDS_PER_CALL = 128
_SEQUENCES_PER_BATCH = 256
# Keep row groups small: sequence rows are large, and a reader buffers up to one row group at a time.
_ROW_GROUP_BYTES = 8 << 20


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids, beginning at offset ``start``."""

    id: Any
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Piece, Piece]:
        head, tail = self.ids[:length], self.ids[length:]
        return Piece(*self[:3], head), Piece(*self[:2], self.start + length, tail)


def pack_harmonic_bins(
    documents: Iterable[Piece], capacity: int, classes: int, max_padding: float
) -> Iterator[list[Piece]]:
    """Pack a stream of documents into bins, keeping one open bin per size class.

    Class ``k`` covers lengths in ``(capacity / (k + 1), capacity / k]``, and its bins hold exactly
    ``k`` pieces. The last class packs all shorter pieces using next-fit, followed by the pieces from
    any bins still open when the stream ends. If a bin of pieces of the same length would exceed the
    ``max_padding`` fraction, the piece is split to fill a slot of the next class exactly.
    """
    open_bins: dict[int, list[Piece]] = defaultdict(list)
    mixed_bin, free_space, max_free_space = [], capacity, max_padding * capacity

    def pack_next_fit(piece: Piece) -> Iterator[list[Piece]]:
        nonlocal mixed_bin, free_space
        if len(piece.ids) > free_space:
            if free_space > max_free_space:
                head, piece = piece.cut(free_space)
                mixed_bin.append(head)
            yield mixed_bin
            mixed_bin, free_space = [], capacity
        mixed_bin.append(piece)
        free_space -= len(piece.ids)

    for remainder in documents:
        while length := min(len(remainder.ids), capacity):
            if capacity // length < classes and capacity % length > max_free_space:
                length = capacity // (capacity // length + 1)
            piece, remainder = remainder.cut(length)
            if (size_class := capacity // length) >= classes:
                yield from pack_next_fit(piece)
            else:
                open_bins[size_class].append(piece)
                if len(open_bins[size_class]) == size_class:
                    yield open_bins.pop(size_class)

    for piece in chain.from_iterable(
        open_bins[size_class] for size_class in sorted(open_bins)
    ):
        yield from pack_next_fit(piece)
    if mixed_bin:
        yield mixed_bin


def _text_encoder(tokenizer_json: str) -> Callable[[pa.Array], pa.Array]:
    """Build a function that encodes texts as token id lists, caching per word if the tokenizer discards whitespace."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_texts(texts: pa.Array) -> pa.Array:
        encoded = (
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        )
        return pa.array(
            [np.array(ids, np.int32) for ids in encoded], pa.list_(pa.int32())
        )

    probe = "x".join(WHITE_SPACE)
    pre_tokenizer = tokenizer.pre_tokenizer
    drops_whitespace = (
        pre_tokenizer
        and [word for word, _ in pre_tokenizer.pre_tokenize_str(probe)] == probe.split()
    )
    added_token_chars = "".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    if not drops_whitespace or set(added_token_chars) & set(WHITE_SPACE):
        return encode_texts

    # Words never contain a newline, so use it as a delimiter token. This is cheaper than tracking offsets.
    tokenizer.add_tokens([AddedToken("\n", normalized=False)])
    delimiter_id = tokenizer.token_to_id("\n")

    def encode_words(words: pa.Array) -> pa.Array:
        texts = (
            "\n".join(batch) + "\n"
            for batch in batched(words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL)
        )
        encodings = (
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        ids = np.concatenate(
            [np.array(encoding.ids, np.int32) for encoding in encodings]
        )
        return to_list_array(
            ids[ids != delimiter_id],
            np.diff(np.flatnonzero(ids == delimiter_id), prepend=-1) - 1,
        )

    token_cache = WordTokenCache(encode_words)
    return lambda text_array: token_cache.ids_of(*split_words(text_array))


def pack_documents(
    docs_df: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 4096,
    classes: int = 32,
    max_padding: float = 0.03,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each and pack them into ``sequence_id, ids, pieces`` rows.

    ``ids`` holds at most ``capacity`` little-endian uint32 token ids, without padding. ``pieces``
    lists ``id, start, length, doc_tokens, offset`` for each document slice in the sequence. Each
    partition is packed independently in id order, so there is no shuffle and task retries are
    deterministic. Sequence ids are unique but not consecutive across partitions.

    Apart from slot rounding, every sequence except the last in a partition leaves at most a
    ``max_padding`` fraction of its capacity unused. Increase it to split fewer documents; at 1, only
    documents longer than ``capacity`` are split. See ``pack_harmonic_bins``.

    Null or empty text is encoded as just ``end_id``, and long texts span as many sequences as needed.
    Rows with null or duplicate ids are packed normally, ordered by text. Other columns are
    ignored, and empty input returns no sequences.
    """
    if capacity < 1 or classes < 1 or not 0 <= max_padding <= 1:
        raise ValueError(
            "capacity and classes must be at least 1, and max_padding between 0 and 1."
        )
    sorted_df = select_id_and_text(docs_df, id_col, text_col).sortWithinPartitions(
        "id", "text"
    )
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    get_encoder = cache_per_worker(
        docs_df.sparkSession, lambda: _text_encoder(tokenizer_json)
    )
    int_fields = dict.fromkeys(("start", "length", "doc_tokens", "offset"), pa.int64())
    piece_type = pa.struct(
        {"id": to_arrow_type(sorted_df.schema["id"].dataType)} | int_fields
    )
    schema = pa.schema(
        {"sequence_id": pa.int64(), "ids": pa.binary(), "pieces": pa.list_(piece_type)}
    )

    def tokenize_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        end_token = np.array([end_id], ID_TYPE)
        for chunk in split_batches_by_size(batches, "text"):
            encoded = get_encoder()(chunk["text"])
            ids = encoded.values.to_numpy().astype(ID_TYPE)
            offsets = encoded.offsets.to_pylist()
            for doc_id, start, stop in zip(
                chunk["id"].to_pylist(), offsets, offsets[1:]
            ):
                yield Piece(
                    doc_id,
                    stop - start + 1,
                    0,
                    np.concatenate([ids[start:stop], end_token]),
                )

    def build_piece_metadata(pieces: list[Piece]) -> list[tuple]:
        offsets = accumulate((len(piece.ids) for piece in pieces), initial=0)
        return [
            (piece.id, piece.start, len(piece.ids), piece.doc_tokens, offset)
            for piece, offset in zip(pieces, offsets)
        ]

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = pack_harmonic_bins(
            tokenize_documents(batches), capacity, classes, max_padding
        )
        for batch in batched(
            enumerate(bins, TaskContext.get().partitionId() << 32), _SEQUENCES_PER_BATCH
        ):
            sequence_ids, batch_bins = zip(*batch)
            ids = [b"".join(piece.ids for piece in pieces) for pieces in batch_bins]
            yield pa.record_batch(
                [list(sequence_ids), ids, list(map(build_piece_metadata, batch_bins))],
                schema=schema,
            )

    return sorted_df.mapInArrow(pack_partition, from_arrow_schema(schema))


def write_sequences(sequences_df: DataFrame, folder: str, n_shards: int) -> DataFrame:
    """Write packed sequences to a new folder, hash-partitioned into ``shard=N`` directories, and read them back."""
    sharded_df = sequences_df.withColumn(
        "shard", F.pmod(F.xxhash64("sequence_id"), F.lit(n_shards)).cast("int")
    )
    writer = sharded_df.hint("rebalance", "shard").write.option(
        "parquet.block.size", _ROW_GROUP_BYTES
    )
    writer.partitionBy("shard").parquet(folder)
    return sequences_df.sparkSession.read.schema(sharded_df.schema).parquet(folder)


def explode_pieces(sequences_df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Explode sequences into one row per piece: ``<id_col>, start, length, doc_tokens, sequence_id, offset, ids``."""
    pieces_df = sequences_df.select("sequence_id", "ids", F.inline("pieces"))
    byte_offset, byte_length = (
        (F.col(name) * ID_TYPE.itemsize).cast("int") for name in ("offset", "length")
    )
    ids = F.substring("ids", byte_offset + 1, byte_length).alias("ids")
    return pieces_df.select(
        F.col("id").alias(id_col),
        "start",
        "length",
        "doc_tokens",
        "sequence_id",
        "offset",
        ids,
    )
