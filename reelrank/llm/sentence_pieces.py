"""SentencePiece encoding and decoding of text columns, using shortest paths through a transducer."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.piece_transducer import PieceTransducer
from reelrank.llm.texts import (
    WordTokenCache,
    apply_chunked_udf,
    column,
    cache_per_worker,
    split_batches_by_size,
)

_IDS_PER_CHUNK = 1 << 20


class SentencePieces:
    """Column functions for a SentencePiece model, which is compiled once and broadcast. No shuffle is needed.

    Rows are processed independently, so duplicate rows, null ids, extra columns and empty
    DataFrames need no special handling.
    """

    def __init__(self, spark: SparkSession, model_file: str) -> None:
        transducer = PieceTransducer(Path(model_file).read_bytes())
        self._machines = cache_per_worker(
            spark, lambda: (transducer, WordTokenCache(transducer.encode_words))
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as piece ids, matching the SentencePiece library. Null and empty texts yield an empty list.

        Texts and words are never truncated. Ties between merges go to the leftmost one, and ties
        between unigram paths go to the path with the longer final piece.
        """
        get_worker_state = self._machines

        def encode(texts: pa.Array) -> pa.Array:
            transducer, token_cache = get_worker_state()
            return transducer.fuse_unknowns(
                token_cache.ids_of(*transducer.normalise(texts))
            )

        return apply_chunked_udf(encode, pa.list_(pa.int32()), text)

    def decode(self, ids: Column | str) -> Column:
        """Decode a list of piece ids to text. A null or empty list yields an empty string.

        Control ids and nulls are skipped, byte pieces that are not valid UTF-8 become U+FFFD, and an
        out-of-vocabulary id fails the job. The model treats U+2581 as a space, so that character
        does not survive a round trip, and neither do characters that its normaliser rewrites.
        """
        get_worker_state = self._machines

        def decode(id_lists: pa.Array) -> pa.Array:
            chunks = split_batches_by_size(
                [pa.record_batch({"ids": id_lists})], "ids", _IDS_PER_CHUNK
            )
            return pa.concat_arrays(
                [
                    pa.array([], pa.string()),
                    *(get_worker_state()[0].decode(chunk["ids"]) for chunk in chunks),
                ]
            )

        return F.arrow_udf(decode, "string")(
            column(ids) if isinstance(ids, str) else ids
        )
