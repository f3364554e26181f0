"""Exact word counts of a corpus, and the mapping from words to a language model's token ids.

Text is split on whitespace and ASCII letters are lowercased. Every document also has one end
token, represented by the empty string.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.batches import to_list_array
from reelrank.llm.texts import (
    find_words,
    split_batches_by_size,
    split_words,
    sum_by_row,
    null_to_empty,
    to_utf8_buffers,
)
from reelrank.operators.tensor_sums import sum_tensors
from reelrank.runtime import materialize_narrow

END_TOKEN = ""
TOKEN_TYPE = np.dtype("<u2")

_CHUNK_BYTES = 16 << 20
# Longer words are never copied to the executors, which bounds the lexicon in bytes as well as words.
_MAX_LISTED_BYTES = 64


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Materialize ``word, count`` for all words and the end token, pre-aggregating in each task before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches_by_size(batches, "text", _CHUNK_BYTES):
            words, _ = split_words(pc.ascii_lower(chunk["text"]))
            yield pa.record_batch(words.value_counts().flatten(), ["word", "count"])
            yield pa.record_batch({"word": [END_TOKEN], "count": [len(chunk)]})

    partials = docs.select(null_to_empty(text_col).alias("text")).mapInArrow(
        count_partition, "word string, count bigint"
    )
    return materialize_narrow(
        partials.groupBy("word").agg(F.sum("count").alias("count"))
    )


def _suffix_buckets(words: pa.Array, n_buckets: int) -> np.ndarray:
    """Assign non-empty words to buckets by hashing their last two bytes."""
    data, offsets = to_utf8_buffers(words)
    suffixes = (
        data[np.maximum(offsets[1:] - 2, offsets[:-1])].astype(np.int64) << 8
        | data[offsets[1:] - 1]
    )
    return (suffixes * 0x9E3779B1 >> 16) % n_buckets


@dataclass(frozen=True)
class Lexicon:
    """A size-bounded subset of the corpus vocabulary that is sent to every task.

    The most frequent words get dedicated token ids. All others, including unseen words, share ids by
    suffix hash and take the fraction ``(count + 1) / mass`` of their id's probability. Ids are ordered
    by descending ``masses``; each shared id's mass includes 1 for unseen words.
    """

    words: pa.Array
    counts: np.ndarray
    word_ids: np.ndarray
    ending_ids: np.ndarray
    masses: np.ndarray
    end: int
    total: int
    distinct: int

    @classmethod
    def of(
        cls, counts: DataFrame, own_ids: int, shared_ids: int, max_listed: int
    ) -> Lexicon:
        """Build from up to ``max_listed`` top words of ``count_words``; the first ``own_ids`` get dedicated ids."""
        if shared_ids < 1 or own_ids + shared_ids >= 1 << 8 * TOKEN_TYPE.itemsize:
            raise ValueError(
                "There must be at least one shared id, and fewer than 65,536 ids in all."
            )
        # Find the frequency cutoff with a log-scale histogram to avoid sorting the vocabulary.
        is_eligible = F.octet_length("word").between(1, _MAX_LISTED_BYTES)
        count_bin = F.when(is_eligible, F.floor(16 * F.log2("count"))).otherwise(-1)
        end_token_count = F.sum(
            F.when(F.col("word") == END_TOKEN, F.col("count")).otherwise(0)
        )
        histogram = (
            counts.groupBy(count_bin)
            .agg(F.count("*"), F.sum("count"), end_token_count)
            .collect()
        )
        bins, bin_sizes, bin_totals, doc_counts = (
            np.array(sorted(histogram, reverse=True), np.int64).reshape(-1, 4).T
        )
        cutoff_bin = bins[np.cumsum(bin_sizes) > max_listed].max(initial=-1)
        top_words = counts.filter(count_bin > int(cutoff_bin)).toArrow()
        top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])
        words = top_words["word"].combine_chunks()
        word_counts = top_words["count"].to_numpy()

        def sum_bucket_masses(batch: pa.RecordBatch) -> list[dict[str, np.ndarray]]:
            return [
                {
                    "mass": np.bincount(
                        _suffix_buckets(batch["word"], shared_ids),
                        batch["count"].to_numpy() + 1,
                        shared_ids,
                    )
                }
            ]

        n_partitions = counts.rdd.getNumPartitions()
        bucket_masses = sum_tensors(
            counts.filter(F.col("word") != END_TOKEN),
            sum_bucket_masses,
            n_partitions,
            8 * shared_ids,
        ).get("mass", 0)
        buckets = _suffix_buckets(words, shared_ids)
        top_masses = word_counts[:own_ids] + 1
        masses = np.r_[
            bucket_masses
            - np.bincount(buckets[: len(top_masses)], top_masses, shared_ids)
            + 1,
            top_masses,
            doc_counts.sum() + 1,
        ]
        buckets[: len(top_masses)] = shared_ids + np.arange(len(top_masses))
        sort_order = np.argsort(-masses, kind="stable")
        ids = np.argsort(sort_order).astype(TOKEN_TYPE)
        end_id = int(ids[-1])
        n_tokens = int(bin_totals.sum())
        n_distinct = int(bin_sizes.sum())
        return cls(
            words,
            word_counts,
            ids[buckets],
            ids[:shared_ids],
            masses[sort_order].astype(float),
            end_id,
            n_tokens,
            n_distinct,
        )

    def encode(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Return each text's token ids as bytes (``tokens``) and its out-of-vocabulary words (``unlisted``).

        For the remaining tokens, ``n_known`` is how many have a count and ``log_counts`` sums ``log10(count + 1)``.
        """
        words, lengths = split_words(pc.ascii_lower(texts))
        encoded = words.dictionary_encode()
        vocab_idx = find_words(encoded.dictionary, self.words)
        dict_idx = encoded.indices.to_numpy()
        in_vocab = vocab_idx >= 0
        ids = self.ending_ids[_suffix_buckets(encoded.dictionary, len(self.ending_ids))]
        log_counts = np.zeros(len(vocab_idx))
        ids[in_vocab], log_counts[in_vocab] = self.word_ids[
            vocab_idx[in_vocab]
        ], np.log10(self.counts[vocab_idx[in_vocab]] + 1)

        is_known = in_vocab[dict_idx]
        tokens = np.insert(ids[dict_idx], np.cumsum(lengths), self.end)
        n_in_vocab = sum_by_row(is_known, lengths)
        return {
            "tokens": pa.array(
                [
                    doc.tobytes()
                    for doc in np.split(tokens, np.cumsum(lengths + 1)[:-1])
                ],
                pa.binary(),
            ),
            "unlisted": to_list_array(words.filter(~is_known), lengths - n_in_vocab),
            "n_known": pa.array(n_in_vocab + (self.masses[self.end] > 1)),
            "log_counts": pa.array(
                sum_by_row(log_counts[dict_idx], lengths)
                + np.log10(self.masses[self.end])
            ),
        }
