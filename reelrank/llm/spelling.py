"""Group rare spellings under frequent words at edit distance one, using finite-state composition.

No single machine holds the full vocabulary. Two words whose one edit falls in a range of positions
share the prefix and suffix around that range, so words with the same prefix and suffix form an
independent partition. Each partition is one initial state of a task's acceptor, which accepts the
middle substrings of its words. Ranges start as the two halves of a word and are bisected again
wherever a partition has too many words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.batches import parent_indices
from reelrank.llm.acceptor import Acceptor, find_one_edit_pairs
from reelrank.llm.texts import column, null_to_empty
from reelrank.operators.skew import lookup_join
from reelrank.runtime import materialize_narrow

MIN_LENGTH = 7
MIN_COUNT = 2
MIN_FREQUENCY_RATIO = 10
MAX_PARTITION_WORDS = 20_000

# The widest range of positions that a task searches. This bounds acceptor depth regardless of word length.
_MAX_RANGE_WIDTH = 64
_WORDS_AT_ONCE = 60_000


def extract_words(text: Column | str, min_length: int = MIN_LENGTH) -> Column:
    """Extract lowercased runs of at least ``min_length`` letters, in any script."""
    return F.regexp_extract_all(
        F.lower(null_to_empty(text)), F.lit(rf"\p{{L}}{{{min_length:d},}}"), 0
    )


def _common_suffix_length() -> Column:
    return F.greatest(F.col("base") - F.col("high"), F.lit(0))


def _partition_key() -> Column:
    """Build the partition key for words of length ``base`` or ``base + 1`` that may first differ in ``[low, high)``."""
    return F.concat_ws(
        " ",
        "base",
        "low",
        "high",
        F.left("word", "low"),
        F.right("word", _common_suffix_length()),
    )


def _bisect_partitions(entries: DataFrame) -> DataFrame:
    midpoint = F.shiftright(F.col("low") + F.col("high"), 1)
    halves = F.array(
        F.struct("low", midpoint.alias("high")), F.struct(midpoint.alias("low"), "high")
    )
    return entries.select("word", "n", "base", F.inline(halves)).withColumn(
        "partition", F.xxhash64(_partition_key())
    )


def partition_words(
    vocabulary: DataFrame, max_words: int = MAX_PARTITION_WORDS
) -> DataFrame:
    """Assign materialized, distinct ``word, n`` rows to partitions, returning ``word, n, base, low, high, partition``.

    A partition has at most ``max_words`` words, unless its range is a single position, in which case
    it is bounded by the alphabet size.
    """
    length = F.length("word")
    entries = vocabulary.select(
        "word", "n", F.explode(F.array(length, length - 1)).alias("base")
    ).filter("base > 0")
    entries = _bisect_partitions(
        entries.withColumns({"low": F.lit(0), "high": F.col("base") + 1})
    )
    finalized = []
    while True:
        size = F.count("*")
        width = F.max(F.col("high") - F.col("low"))
        too_large = ((size > max_words) & (width > 1)) | (
            (size > 1) & (width > _MAX_RANGE_WIDTH)
        )
        oversized = materialize_narrow(
            entries.groupBy("partition")
            .agg(too_large.alias("crowded"))
            .filter("crowded")
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, finalized, entries)
        flagged = lookup_join(entries, oversized, "partition", "left")
        finalized.append(flagged.filter(F.isnull("crowded")).drop("crowded"))
        entries = materialize_narrow(_bisect_partitions(flagged.filter("crowded")))


def _build_sorted_partitions(vocabulary: DataFrame, max_words: int) -> DataFrame:
    low, length = F.col("low"), F.length("word")
    entries = partition_words(vocabulary, max_words).repartition("partition")
    return entries.select(
        "partition",
        _partition_key().alias("context"),
        F.substring("word", low + 1, length - low - _common_suffix_length()).alias(
            "middle"
        ),
        (F.col("high") - low).alias("reach"),
        (length == F.col("base")).alias("is_base"),
        "word",
        "n",
    ).sortWithinPartitions("partition", "context", "middle")


def _rebatch_by_partition(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no partition is split across batches."""
    buffered = []
    for batch in filter(len, batches):
        last_partition_start = int(
            np.argmax(batch["partition"].to_numpy() == batch["partition"][-1].as_py())
        )
        if (
            last_partition_start
            and sum(map(len, buffered)) + last_partition_start >= _WORDS_AT_ONCE
        ):
            yield pa.concat_batches([*buffered, batch.slice(0, last_partition_start)])
            buffered = []
            batch = batch.slice(last_partition_start)
        buffered.append(batch)
    if buffered:
        yield pa.concat_batches(buffered)


def _iter_near_pair_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Iterator[np.ndarray]]]:
    """Yield each chunk of words with an iterator over its one-edit pairs, as size-bounded arrays of row indices."""
    for chunk in _rebatch_by_partition(batches):
        sizes = np.diff(
            pc.run_end_encode(chunk["context"]).run_ends.to_numpy(), prepend=0
        )
        chunk = chunk.filter(np.repeat(sizes > 1, sizes))
        sizes = sizes[sizes > 1]
        if len(chunk):
            range_widths = chunk["reach"].to_numpy()[np.cumsum(sizes) - 1]
            pair_batches = find_one_edit_pairs(
                Acceptor.minimal(chunk["middle"], parent_indices(sizes)), range_widths
            )
            # Skip pairs of two longer words, which are found in the partitions for their own base length.
            is_base = chunk["is_base"].to_numpy(zero_copy_only=False)
            yield chunk, (pairs[:, is_base[pairs[0]]] for pairs in pair_batches)


def find_near_pairs(
    vocabulary: DataFrame, max_words: int = MAX_PARTITION_WORDS
) -> DataFrame:
    """Return all word pairs from ``count_spellings`` at edit distance one as ``word, other``, shorter word first."""

    def emit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, pair_batches in _iter_near_pair_chunks(batches):
            for left, right in pair_batches:
                yield pa.record_batch(
                    {
                        "word": chunk["word"].take(left),
                        "other": chunk["word"].take(right),
                    }
                )

    return _build_sorted_partitions(vocabulary, max_words).mapInArrow(
        emit_pairs, "word string, other string"
    )


def _aggregate_neighbours(vocabulary: DataFrame, max_words: int) -> DataFrame:
    """Return each word's neighbour count (``n_near``) and most frequent neighbour (``best``), pre-aggregating map-side."""

    def aggregate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, pair_batches in _iter_near_pair_chunks(batches):
            words = chunk.select(["word", "n"])
            frequency_order = pc.sort_indices(
                words, [("n", "descending"), ("word", "ascending")]
            ).to_numpy()
            rank = np.argsort(frequency_order)
            best_rank = np.full(len(chunk), len(chunk))
            n_near = np.zeros(len(chunk), int)
            for pairs in pair_batches:
                np.add.at(n_near, pairs.ravel(), 1)
                np.minimum.at(best_rank, pairs.ravel(), rank[pairs[::-1].ravel()])
            matched = np.flatnonzero(n_near)
            columns = [
                *words.take(matched).columns,
                n_near[matched],
                *words.take(frequency_order[best_rank[matched]]).columns,
            ]
            yield pa.record_batch(columns, ["word", "n", "n_near", "other", "other_n"])

    schema = "word string, n bigint, n_near bigint, other string, other_n bigint"
    partial_aggs = _build_sorted_partitions(vocabulary, max_words).mapInArrow(
        aggregate_pairs, schema
    )
    candidate = F.when(
        F.isnotnull("other"),
        F.struct((-F.col("other_n")).alias("rarity"), "other", "other_n"),
    )
    by_word = partial_aggs.unionByName(vocabulary, allowMissingColumns=True).groupBy(
        "word", "n"
    )
    return by_word.agg(
        F.zeroifnull(F.sum("n_near")).alias("n_near"), F.min(candidate).alias("best")
    )


def _resolve_root_forms(word_forms: DataFrame) -> DataFrame:
    """Return ``form, root`` for forms that map to another form. Pointer jumping halves the chain lengths on each pass."""
    edges = word_forms.filter(F.isnotnull("form"))
    chains = edges.join(edges.select(F.col("form").alias("word")).distinct(), "word")
    chains = materialize_narrow(
        chains.select("word", F.col("form").alias("root"), F.lit(True).alias("moved"))
    )
    while not chains.filter("moved").isEmpty():
        next_hops = lookup_join(
            chains, chains.selectExpr("word AS root", "root AS further"), "root", "left"
        )
        root = F.coalesce("further", "root").alias("root")
        changed = F.isnotnull("further").alias("moved")
        chains = materialize_narrow(next_hops.select("word", root, changed))
    return chains.select(F.col("word").alias("form"), "root")


def count_spellings(
    words: DataFrame,
    word_col: str = "word",
    count_col: str | None = None,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
) -> DataFrame:
    """Materialize ``word, n`` for words with at least ``min_length`` code points and ``min_count`` occurrences.

    Each row counts as one occurrence, or as ``count_col`` occurrences if given, and duplicate rows are
    summed. Null or empty words and null counts are ignored. Words are compared without normalisation.
    """
    occurrences = words.select(
        null_to_empty(word_col).alias("word"),
        (column(count_col) if count_col else F.lit(1)).alias("n"),
    )
    counts = (
        occurrences.filter(F.length("word") >= max(min_length, 1))
        .groupBy("word")
        .agg(F.sum("n").cast("long").alias("n"))
    )
    return materialize_narrow(counts.filter(F.col("n") >= max(min_count, 1)))


def group_variants(
    vocabulary: DataFrame,
    ratio: float = MIN_FREQUENCY_RATIO,
    max_words: int = MAX_PARTITION_WORDS,
) -> DataFrame:
    """Map each word from ``count_spellings`` to its canonical spelling: ``word, form, root, n, n_near, form_n``.

    ``n_near`` counts the words that differ by one code point insertion, deletion or substitution. The
    most frequent of these, with ties broken by code point order, is the word's ``form`` if its count is
    at least ``ratio`` times the word's; otherwise ``form`` and ``form_n`` are null. ``root`` identifies
    the group. It is the end of the chain of forms, or the word itself if it has no form.

    Words are never truncated, other columns are ignored, and empty input returns no rows.
    ``max_words`` affects only performance.
    """
    if ratio <= 1:
        raise ValueError(
            "The ratio must exceed 1, or two words could be each other's form."
        )
    best = F.when(F.col("best.other_n") >= ratio * F.col("n"), F.col("best"))
    form_cols = best["other"].alias("form"), best["other_n"].alias("form_n")
    neighbour_stats = _aggregate_neighbours(vocabulary.select("word", "n"), max_words)
    word_forms = materialize_narrow(
        neighbour_stats.select("word", "n", "n_near", *form_cols)
    )

    # A word with no form is its own join key and matches nothing. A null key would skew all such rows into one task.
    keyed = word_forms.withColumn("via", F.coalesce("form", "word"))
    with_roots = lookup_join(
        keyed,
        _resolve_root_forms(word_forms).withColumnRenamed("form", "via"),
        "via",
        "left",
    )
    return with_roots.select(
        "word", "form", F.coalesce("root", "via").alias("root"), "n", "n_near", "form_n"
    )
