"""Document scoring with a GRU language model trained on the corpus itself."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelrank.functions.arrays import int_array_literal
from reelrank.functions.draws import SEED, random_below, random_bits, uniform
from reelrank.llm.gru import GruNetwork
from reelrank.llm.texts import (
    column,
    ensure_parallelism,
    cache_per_worker,
    split_batches_by_size,
    sum_by_row,
    take_bytes,
    null_to_empty,
    to_utf8_buffers,
)
from reelrank.llm.word_counts import TOKEN_TYPE, Lexicon, count_words
from reelrank.operators.skew import salted_join
from reelrank.operators.tensor_sums import sum_tensors
from reelrank.operators.vectors import Tensors
from reelrank.runtime import materialize, new_scratch_path

_CHUNK_BYTES = 8 << 20
_STRIPS_PER_FILE = 64


@dataclass(frozen=True)
class GruSettings:
    """Model and training hyperparameters. The defaults cost about two microseconds of CPU time per token.

    An epoch reads every training token once, in rounds that grow quadratically in size from
    ``first_round_tokens``. Each round's documents are hash-partitioned into strips (training shards)
    of up to about ``strip_tokens``. Each strip trains a replica of the network and optimizer for
    ``strip_updates`` steps, and the replicas are then averaged. A larger corpus therefore has both
    more rounds and more replicas per round.
    """

    width: int = 16
    own_ids: int = 2048
    shared_ids: int = 512
    classes: int = 32
    epochs: int = 1
    window: int = 16
    first_round_tokens: int = 4096
    strip_tokens: int = 1 << 19
    strip_updates: int = 64
    learning_rate: float = 0.035
    listed_words: int = 1 << 19
    seed: int = SEED


def _extend_schema(
    df: DataFrame, passthrough_cols: list[str], extra_ddl: str
) -> StructType:
    return StructType(
        [*df.select(passthrough_cols).schema, *StructType.fromDDL(extra_ddl)]
    )


def _read_tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_utf8_buffers(batch["tokens"])
    return data.view(TOKEN_TYPE), np.diff(offsets) // TOKEN_TYPE.itemsize


def encode(df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace ``text`` with the columns from ``Lexicon.encode``, add a unique ``row`` id and materialize the result."""
    get_lexicon = cache_per_worker(df.sparkSession, lambda: lexicon)
    passthrough_cols = [name for name in df.columns if name != "text"]

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches_by_size(batches, "text", _CHUNK_BYTES):
            yield pa.record_batch(
                {name: chunk[name] for name in passthrough_cols}
                | get_lexicon().encode(chunk["text"])
            )

    schema = _extend_schema(
        df,
        passthrough_cols,
        "tokens binary, unlisted array<string>, n_known bigint, log_counts double",
    )
    return materialize(
        df.mapInArrow(encode_batches, schema).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )


def strips_per_round(n_tokens: int, settings: GruSettings) -> np.ndarray:
    """Return the strip count for each round of an epoch. The cumulative token count grows cubically by round."""
    n_rounds = math.ceil(math.cbrt(n_tokens / settings.first_round_tokens))
    return np.ceil(
        np.diff(np.linspace(0, 1, n_rounds + 1) ** 3) * n_tokens / settings.strip_tokens
    ).astype(int)


def _materialize_strips(
    encoded_df: DataFrame, strip_counts: np.ndarray, epoch: int, settings: GruSettings
) -> DataFrame:
    """Hash-partition documents into strips by id and tokens, and write each strip as a ``round, tokens`` row.

    Oversized strips, caused by duplicate rows or long documents, are split into several rows.
    """
    seed = settings.seed
    max_strip_bytes = 2 * settings.strip_tokens * TOKEN_TYPE.itemsize
    assigned_df = encoded_df.select(
        random_bits(seed, f"epoch {epoch}", "id", "tokens").alias("lot"), "tokens"
    )
    assigned_df = assigned_df.withColumn(
        "round",
        F.ceil(F.cbrt(uniform(seed, "round", "lot")) * len(strip_counts)).cast("int")
        - 1,
    )
    assigned_df = assigned_df.withColumn(
        "strip",
        random_below(
            int_array_literal(strip_counts)[F.col("round")], seed, "strip", "lot"
        ),
    )

    def build_strips(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = (row for batch in batches for row in batch.to_pylist())
        for (round_index, _), strip_rows in groupby(
            documents, itemgetter("round", "strip")
        ):
            token_buffers = map(itemgetter("tokens"), strip_rows)
            while chunk := take_bytes(token_buffers, max_strip_bytes):
                yield pa.record_batch(
                    {"round": [round_index], "tokens": [b"".join(chunk)]}
                )

    spark = encoded_df.sparkSession
    strips_per_file = np.clip(
        strip_counts.max() // spark.sparkContext.defaultParallelism // 4,
        1,
        _STRIPS_PER_FILE,
    )
    sorted_df = assigned_df.repartition(
        "round", F.expr(f"strip div {strips_per_file}")
    ).sortWithinPartitions("round", "strip", "lot")
    strips_df = sorted_df.mapInArrow(build_strips, "round bigint, tokens binary")
    path = new_scratch_path(spark, "strips")
    strips_df.write.partitionBy("round").parquet(path)
    return spark.read.schema(strips_df.schema).parquet(path)


def _train_averaged_round(
    strips_df: DataFrame,
    n_tasks: int,
    network: GruNetwork,
    moments: Tensors,
    learning_rate: float,
    settings: GruSettings,
) -> tuple[GruNetwork, Tensors]:
    def train_replicas(batch: pa.RecordBatch) -> Iterator[Tensors]:
        for strip in batch["tokens"]:
            tokens = np.frombuffer(strip.as_py(), TOKEN_TYPE)
            batch_size = math.ceil(
                len(tokens) / settings.window / settings.strip_updates
            )
            # Shorter strips have noisier gradients, so scale down the learning rate.
            scaled_rate = (
                learning_rate * min(len(tokens) / settings.strip_tokens, 1) ** 0.25
            )
            replica, updated_moments = network.trained_on(
                tokens, batch_size, settings.window, scaled_rate, moments
            )
            state = replica.weights | updated_moments | {"tokens": 1}
            yield {
                name: values * np.float64(len(tokens)) for name, values in state.items()
            }

    sums = sum_tensors(
        strips_df,
        train_replicas,
        n_tasks,
        3 * 8 * sum(values.size for values in network.weights.values()),
    )
    if not (total_tokens := sums.pop("tokens", 0)):
        return network, moments
    means = {
        name: (values / total_tokens).astype(np.float32)
        for name, values in sums.items()
    }
    return (
        replace(network, weights={name: means.pop(name) for name in network.weights}),
        means,
    )


def train(
    encoded_df: DataFrame, lexicon: Lexicon, settings: GruSettings = GruSettings()
) -> GruNetwork:
    """Train on all of ``encoded_df``, initializing from the unigram model and decaying the learning rate each round.

    Strip assignment depends only on the documents, so the result is independent of input partitioning and batching.
    """
    network = GruNetwork.start(
        lexicon.masses, lexicon.end, settings.width, settings.classes, settings.seed
    )
    moments = {}
    strip_counts = strips_per_round(lexicon.total, settings)
    for epoch in range(settings.epochs if len(strip_counts) else 0):
        strips_df = _materialize_strips(encoded_df, strip_counts, epoch, settings)
        for round_index, n_tasks in enumerate(strip_counts.tolist()):
            learning_rate = settings.learning_rate * (
                1 - (epoch + round_index / len(strip_counts)) / settings.epochs
            )
            round_df = strips_df.filter(F.col("round") == round_index)
            network, moments = _train_averaged_round(
                round_df, n_tasks, network, moments, learning_rate, settings
            )
    return network


def score(
    encoded_df: DataFrame, counts_df: DataFrame, lexicon: Lexicon, network: GruNetwork
) -> DataFrame:
    """Replace the columns added by ``encode`` with ``n_tokens, n_known, train_tokens, base_score, score``.

    Frequent words were already looked up in the lexicon, so only the rest are joined with ``counts_df``. The join
    is salted to handle skew from words that are too long for the lexicon or frequent only in held-out documents.
    """
    passthrough_cols = [
        name for name in encoded_df.columns if name not in ("tokens", "unlisted")
    ]
    log_masses = np.log10(lexicon.masses)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches_by_size(batches, "tokens", 2 * _CHUNK_BYTES):
            tokens, lengths = _read_tokens(chunk)
            log_likelihoods = network.log_likelihoods(tokens, lengths) / math.log(10)
            per_mass = log_likelihoods - sum_by_row(log_masses[tokens], lengths)
            yield pa.record_batch(
                {name: chunk[name] for name in passthrough_cols}
                | {"n_tokens": lengths, "per_mass": per_mass}
            )

    schema = _extend_schema(
        encoded_df, passthrough_cols, "n_tokens bigint, per_mass double"
    )
    scored_df = ensure_parallelism(encoded_df.drop("unlisted")).mapInArrow(
        score_batches, schema
    )
    occurrences_df = salted_join(
        encoded_df.select("row", F.explode("unlisted").alias("word")), counts_df, "word"
    )
    rare_stats_df = occurrences_df.groupBy("row").agg(
        F.count("*").alias("n_rare"), F.sum(F.log10(F.col("count") + 1)).alias("logs")
    )

    log_counts = F.col("log_counts") + F.coalesce("logs", F.lit(0))
    return scored_df.join(rare_stats_df, "row", "left").select(
        *(
            column(name)
            for name in passthrough_cols
            if name not in ("row", "n_known", "log_counts")
        ),
        "n_tokens",
        (F.col("n_known") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(lexicon.total).cast("long").alias("train_tokens"),
        (
            log_counts
            - F.col("n_tokens") * math.log10(lexicon.total + lexicon.distinct + 1)
        ).alias("base_score"),
        (log_counts + F.col("per_mass")).alias("score"),
    )


def score_documents(
    docs_df: DataFrame,
    held_out: Column,
    settings: GruSettings = GruSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Train on the documents that are not ``held_out``, then compute a log10 probability for every document.

    Columns: ``<id_col>, held_out, n_tokens, n_known, train_tokens, base_score, score``. Tokens are a
    text's words plus an end token; known tokens are those seen in training. ``base_score`` comes from a
    unigram model with add-one smoothing and ``score`` from the GRU, whose hidden state spans the document.

    Null, empty or blank text is encoded as just the end token, and long texts are never truncated.
    Rows where ``held_out`` is null are held out. Duplicate rows are each counted and scored. With no
    training rows, the network predicts a uniform distribution. Other columns are ignored, and empty
    input returns no rows.
    """
    is_held_out = F.coalesce(held_out, F.lit(True)).alias("held_out")
    input_df = docs_df.select(
        column(id_col).alias("id"), is_held_out, null_to_empty(text_col).alias("text")
    )
    counts_df = count_words(input_df.filter(~F.col("held_out")))
    lexicon = Lexicon.of(
        counts_df, settings.own_ids, settings.shared_ids, settings.listed_words
    )
    encoded_df = encode(input_df, lexicon)
    network = train(encoded_df.filter(~F.col("held_out")), lexicon, settings)
    return score(encoded_df, counts_df, lexicon, network).withColumnRenamed(
        "id", id_col
    )
