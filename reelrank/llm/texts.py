"""Text column utilities: null handling, size-bounded chunking, word splitting and per-worker caching."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from reelrank.functions.batches import to_list_array
from reelrank.functions.text import quoted

# Word delimiters: space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\v\f\r"

CHUNK_BYTES = 4 << 20


def column(name: str) -> Column:
    return F.col(quoted(name))


def null_to_empty(text: Column | str) -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return F.coalesce(
        (column(text) if isinstance(text, str) else text).cast("string"), F.lit("")
    )


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Project the documents to ``id, text``."""
    return docs.select(
        column(id_col).alias("id"), null_to_empty(text_col).alias("text")
    )


def pack_columns(columns: Mapping[str, Column] | None) -> Column:
    """Pack passthrough columns into a single ``carried`` struct to avoid name collisions."""
    return F.struct(
        *(value.alias(name) for name, value in (columns or {}).items())
    ).alias("carried")


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a materialized DataFrame only if it would leave at least half of the cores idle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 2 * df.rdd.getNumPartitions() <= cores else df


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], name: str, size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with at most ``size`` bytes or list elements in column ``name``, plus one row."""
    for batch in batches:
        values = batch[name]
        lengths = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        lengths = lengths.fill_null(0).to_numpy().astype(np.int64)
        starts = np.flatnonzero(
            np.diff((np.cumsum(lengths) - lengths) // size, prepend=-1)
        )
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, stop - start)


def take_bytes(parts: Iterator[bytes], size: int) -> list[bytes]:
    """Consume parts until they total at least ``size`` bytes or the iterator is exhausted."""
    consumed = []
    while size > 0 and (part := next(parts, None)) is not None:
        consumed.append(part)
        size -= len(part)
    return consumed


def apply_chunked_udf(
    func: Callable[[pa.Array], pa.Array], return_type: pa.DataType, text: Column | str
) -> Column:
    """Apply ``func`` as an Arrow UDF. It receives size-bounded, non-empty chunks and returns one value per text."""

    def apply(texts: pa.Array) -> pa.Array:
        chunks = split_batches_by_size([pa.record_batch({"text": texts})], "text")
        return pa.concat_arrays(
            [pa.array([], return_type), *(func(chunk["text"]) for chunk in chunks)]
        )

    return F.arrow_udf(apply, from_arrow_type(return_type))(null_to_empty(text))


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a view of the concatenated UTF-8 bytes of non-null texts, and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """View UTF-8 bytes as a string array delimited by ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)


def to_code_points(texts: pa.Array, separator: str = "") -> np.ndarray:
    """Return the code points of non-null texts, concatenated with an optional separator."""
    return np.frombuffer(
        separator.join(texts.to_numpy(zero_copy_only=False)).encode("utf-32-le"), "<u4"
    )


def to_blobs(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split an array's rows into segments of the given lengths and return each segment as a binary value."""
    offsets = (
        np.r_[0, np.cumsum(lengths)] * values.itemsize * math.prod(values.shape[1:])
    )
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def sum_by_row(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum a flattened array per row, given the row lengths. Empty rows sum to 0."""
    sums = np.zeros(len(lengths), np.float64 if values.dtype.kind == "f" else np.int64)
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, (np.cumsum(lengths) - lengths)[non_empty], dtype=sums.dtype
    )
    return sums


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ``WHITE_SPACE`` and return the flattened words and the word count of each text."""
    trimmed = pc.ascii_trim_whitespace(texts.cast(pa.string()))
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return words.flatten(), words.value_lengths().fill_null(0).to_numpy()


def find_words(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each distinct word's index in ``vocabulary``, or -1. Only ``words``, the smaller side, is hashed."""
    matches = pc.index_in(vocabulary, words).fill_null(-1).to_numpy()
    indices = np.full(len(words), -1, np.int32)
    indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
    return indices


class WordTokenCache:
    """A cache of token ids per word, so that the expensive ``encode`` runs only on cache misses.

    The cache is cleared once its words and ids exceed ``max_bytes``. This affects only performance.
    """

    def __init__(
        self, encode: Callable[[pa.Array], pa.Array], max_bytes: int = 32 << 20
    ) -> None:
        self.encode, self.max_bytes = encode, max_bytes
        self._forget()

    def _forget(self) -> None:
        self.words, self.ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.int32())
        )

    def ids_of(self, words: pa.Array, words_per_text: np.ndarray) -> pa.Array:
        """Return one list of token ids per text, given the flattened ``words`` of all texts."""
        if self.words.nbytes + self.ids.nbytes > self.max_bytes:
            self._forget()
        dict_encoded = words.dictionary_encode()
        cache_indices = find_words(dict_encoded.dictionary, self.words)
        if len(misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[misses] = len(self.words) + np.arange(len(misses))
            new_words = dict_encoded.dictionary.take(misses)
            self.ids = pa.concat_arrays([self.ids, self.encode(new_words)])
            self.words = pa.concat_arrays([self.words, new_words])
        ids = self.ids.take(cache_indices).take(dict_encoded.indices)
        return to_list_array(
            ids.flatten(), sum_by_row(ids.value_lengths().to_numpy(), words_per_text)
        )


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[[], T]
) -> Callable[[], T]:
    """Broadcast ``factory`` with its closure and return a getter that runs it once per Python worker, across tasks."""
    broadcast = spark.sparkContext.broadcast({"build": cloudpickle.dumps(factory)})

    def get_or_create() -> T:
        if "result" not in broadcast.value:
            broadcast.value["result"] = cloudpickle.loads(broadcast.value["build"])()
        return broadcast.value["result"]

    return get_or_create
