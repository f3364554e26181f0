"""The two feature views of a document used for co-training: text content and page metadata.

Each view is a struct of ``numbers`` (scaled numeric features) and ``slots`` (hashed categorical features).
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.batches import parent_indices, to_list_array
from reelrank.llm.texts import (
    WHITE_SPACE,
    apply_chunked_udf,
    column,
    split_batches_by_size,
    split_words,
    from_utf8_buffers,
    sum_by_row,
    null_to_empty,
    to_utf8_buffers,
)
from reelrank.llm.tokens import mix32, tokenize
from reelrank.operators.tensor_sums import sum_tensors
from reelrank.operators.vectors import Tensors

CATEGORY_SLOTS = 128

_PROSE_MARKS = ".,;:'\"()-"
# Byte classes: lowercase, uppercase, digits, prose punctuation, other symbols and UTF-8 lead bytes.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    _PROSE_MARKS.encode(),
    string.punctuation.encode().translate(None, _PROSE_MARKS.encode()),
    bytes(range(0xC0, 0x100)),
)
_SHORT_WORD, _LONG_WORD = 3, 20
# Smoothing terms added to the denominators so that very short texts cannot produce extreme ratios.
_PRIOR_WORDS, _PRIOR_BYTES = 5, 25
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SIZE_THRESHOLDS = (4, 6, 8, 10, 12, 14)
_GRAM_SLOTS, _GRAM_CHUNK_BYTES = 1 << 17, 1 << 19
# Pseudocount of neutral n-grams that shrinks each text's mean scores towards zero.
_NGRAM_PRIOR_COUNT = 20


def _count_repeats(
    row_ids: np.ndarray, keys: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count duplicate 40-bit keys per text, both in total and for the most frequent key."""
    sorted_keys = np.sort(row_ids << 40 | keys)
    run_starts = np.flatnonzero(np.diff(sorted_keys, prepend=-1))
    repeats = np.diff(run_starts, append=len(sorted_keys)) - 1
    run_row_ids = sorted_keys[run_starts] >> 40
    max_repeats = np.zeros(num_texts, np.int64)
    np.maximum.at(max_repeats, run_row_ids, repeats)
    return np.bincount(run_row_ids, repeats, num_texts), max_repeats


def compute_text_ratios(texts: pa.Array) -> np.ndarray:
    """Compute smoothed byte class, word length and word and trigram repetition ratios over each full text."""
    data, offsets = to_utf8_buffers(texts)
    histograms = np.array(
        [
            np.bincount(data[low:high], minlength=256)
            for low, high in zip(offsets, offsets[1:])
        ]
    )
    class_counts = np.stack(
        [histograms[:, list(byte_class)].sum(axis=1) for byte_class in _BYTE_CLASSES],
        axis=1,
    )
    non_space_bytes = np.diff(offsets) - histograms[:, list(WHITE_SPACE.encode())].sum(
        axis=1
    )

    words, counts = split_words(texts)
    lengths = np.diff(to_utf8_buffers(words)[1])
    ids = words.dictionary_encode().indices.to_numpy().astype(np.uint64)
    row_ids = parent_indices(counts)
    prev_ids = np.roll(ids, 1)
    positions = np.arange(len(ids)) - np.repeat(np.cumsum(counts) - counts, counts)
    trigrams = (
        ((np.roll(ids, 2) * _HASH_MULTIPLIER + prev_ids) * _HASH_MULTIPLIER + ids)
        * _HASH_MULTIPLIER
        >> 24
    ).view(np.int64)
    word_stats = [
        sum_by_row(lengths > _SHORT_WORD, counts),
        sum_by_row(lengths > _LONG_WORD, counts),
        sum_by_row((ids == prev_ids) & (positions > 0), counts),
        *_count_repeats(row_ids, ids.view(np.int64), len(texts)),
        *_count_repeats(row_ids[positions > 1], trigrams[positions > 1], len(texts)),
    ]
    return np.hstack(
        [
            class_counts / (non_space_bytes[:, None] + _PRIOR_BYTES),
            np.stack(word_stats, 1) / (counts[:, None] + _PRIOR_WORDS),
        ]
    )


def _hash_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hash slots and per-text counts, first for words and then for byte trigrams.

    Each text is hashed to one of two folds, and its slots fall in that fold's half of the table.
    """
    tokens, (data, offsets) = tokenize(texts), to_utf8_buffers(texts)
    folds = np.array(
        [zlib.crc32(data[low:high]) & 1 for low, high in zip(offsets, offsets[1:])],
        np.uint32,
    )
    padded = np.insert(data, offsets[:-1].repeat(2), 0).astype(np.uint32)
    trigrams = np.roll(padded, -2) << 16 | np.roll(padded, -1) << 8 | padded
    for keys, counts in (
        (tokens.keys[:, 0], tokens.counts),
        (mix32(trigrams, 0), np.diff(offsets) + 2),
    ):
        yield (keys & _GRAM_SLOTS - 1) + (folds * _GRAM_SLOTS).repeat(counts), counts


@dataclass(frozen=True)
class NgramTables:
    """Score tables for hashed words and byte trigrams.

    ``strange`` is the centred surprisal in good texts; ``telling`` is the bad-to-good log-likelihood ratio.
    The tables are cross-fitted: each fold uses counts from the other, so no text, labelled or not, is
    scored against its own counts or those of its duplicates.
    """

    strange: np.ndarray
    telling: np.ndarray

    @classmethod
    def count(cls, labelled_df: DataFrame) -> NgramTables:
        """Build the tables from the n-gram counts of materialized ``text, label`` rows."""
        shape = (2, 2, 2, _GRAM_SLOTS)

        def count_batch(batch: pa.RecordBatch) -> Iterator[Tensors]:
            for chunk in split_batches_by_size([batch], "text", _GRAM_CHUNK_BYTES):
                label_offsets = (
                    chunk["label"].to_numpy(zero_copy_only=False) * 2 * _GRAM_SLOTS
                )
                indices = (
                    slots + label_offsets.repeat(counts)
                    for slots, counts in _hash_ngrams(chunk["text"])
                )
                yield {
                    "counts": np.array(
                        [
                            np.bincount(idx, minlength=4 * _GRAM_SLOTS)
                            for idx in indices
                        ],
                        np.float32,
                    )
                }

        sums = sum_tensors(
            labelled_df.select("text", "label"),
            count_batch,
            labelled_df.rdd.getNumPartitions(),
            4 * np.prod(shape),
        )
        bad_counts, good_counts = (
            sums.get("counts", np.zeros(shape))
            .reshape(shape)[:, :, ::-1]
            .swapaxes(0, 1)
        )
        n_bad, n_good = (
            class_counts.sum(axis=-1, keepdims=True) + 1
            for class_counts in (bad_counts, good_counts)
        )
        surprisal = -np.log(good_counts + 0.5)
        centred_surprisal = (
            surprisal - (good_counts * surprisal).sum(axis=-1, keepdims=True) / n_good
        )
        log_ratio = np.log((bad_counts + 1) / (good_counts * n_bad / n_good + 1))
        return cls(
            *(
                table.reshape(2, -1).astype(np.float32)
                for table in (centred_surprisal, log_ratio)
            )
        )

    def measure(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean n-gram scores from both tables, scaled to roughly match the text ratios."""
        means = [
            sum_by_row(table.take(slots), counts) / (counts + _NGRAM_PRIOR_COUNT)
            for (slots, counts), *tables in zip(
                _hash_ngrams(texts), self.strange, self.telling
            )
            for table in tables
        ]
        return np.column_stack(means) / 10


def garbled(texts: pa.Array) -> pa.Array:
    """Randomise lowercase ASCII letters, corrupting the words while preserving the text's structure."""
    data, offsets = to_utf8_buffers(texts)
    buffers = np.split(data, offsets[1:-1])
    letters = [
        np.random.default_rng(zlib.crc32(buf)).integers(
            26, size=len(buf), dtype=np.uint8
        )
        for buf in buffers
    ]
    return from_utf8_buffers(
        np.where(data - ord("a") < 26, np.concatenate(letters) + ord("a"), data),
        offsets,
    )


def text_view(
    text: Column | str,
    get_tables: Callable[[], NgramTables] | None = None,
    garble: bool = False,
) -> Column:
    """Build text features from ``compute_text_ratios``, their square roots (for non-linearity) and n-gram scores.

    Garbling runs in the same UDF because a separate column would need a second Python process per task.
    """

    def extract_features(texts: pa.Array) -> np.ndarray:
        ratios = compute_text_ratios(texts)
        return np.hstack(
            [
                ratios,
                np.sqrt(ratios),
                *([get_tables().measure(texts)] if get_tables else []),
            ]
        )

    def featurise_batch(texts: pa.Array) -> pa.Array:
        batch = pa.record_batch({"text": garbled(texts) if garble else texts})
        matrices = [
            extract_features(chunk["text"])
            for chunk in split_batches_by_size([batch], "text", _GRAM_CHUNK_BYTES)
        ]
        return to_list_array(np.vstack(matrices).astype(np.float32))

    numeric_features = apply_chunked_udf(featurise_batch, pa.list_(pa.float32()), text)
    return F.struct(
        numeric_features.alias("numbers"), F.array().cast("array<int>").alias("slots")
    )


def metadata_view(text: Column | str, category_cols: Sequence[str]) -> Column:
    """Build metadata features from byte size, line count, mean line length and categorical columns such as source."""
    num_bytes = F.octet_length(null_to_empty(text))
    num_lines = (
        num_bytes - F.octet_length(F.replace(null_to_empty(text), F.lit("\n"))) + 1
    )
    log_sizes = F.array(
        F.log2(num_bytes + 1),
        F.log2(num_lines) + _SIZE_THRESHOLDS[0],
        F.log2(num_bytes / num_lines + 1),
    )

    def encode_piecewise_linear(value: Column) -> Column:
        return F.array(
            *(
                F.least(F.greatest((value - knot) / 2, F.lit(0)), F.lit(1))
                for knot in _SIZE_THRESHOLDS
            )
        )

    slots = (
        F.pmod(
            F.xxhash64(F.lit(name), column(name).cast("string")), F.lit(CATEGORY_SLOTS)
        )
        for name in category_cols
    )
    numeric_features = F.flatten(F.transform(log_sizes, encode_piecewise_linear)).cast(
        "array<float>"
    )
    return F.struct(
        numeric_features.alias("numbers"),
        F.array(*slots).cast("array<int>").alias("slots"),
    )
