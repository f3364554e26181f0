"""Toxic span detection with a conditional random field (CRF), and document scoring from its marginals.

The tagger is trained on labelled tokens. Toxic documents without annotated spans are weakly labelled
using cues: words and stems that are far more frequent in toxic documents than in clean ones. Every
token of a clean document is labelled clean, so the model learns the contexts in which a cue is benign.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.functions.batches import parent_indices, to_list_array, to_matrix
from reelrank.functions.draws import SEED
from reelrank.llm.chain_crf import CrfTagger, fit_tagger, read_token_keys
from reelrank.llm.fitting import fit_platt_scaling, sample_labelled_texts
from reelrank.llm.model_files import load_tensors, save_tensors
from reelrank.llm.texts import (
    column,
    select_id_and_text,
    cache_per_worker,
    split_batches_by_size,
    sum_by_row,
    to_blobs,
)
from reelrank.llm.tokens import (
    KEY_FEATURES,
    Tokens,
    mix32,
    shift_within_texts,
    tokenize,
)
from reelrank.operators.skew import lookup_join
from reelrank.operators.vectors import extended_schema
from reelrank.runtime import materialize, materialize_narrow

THRESHOLD = 0.3

_CUE_FEATURE_INDICES = [KEY_FEATURES.index("word"), KEY_FEATURES.index("stem")]
_CHUNK_BYTES = 1 << 19
_NUM_MINHASHES = 9
_MAX_MENTIONS = 2
# About one non-toxic word in a thousand reaches this log-likelihood ratio by chance.
_MIN_CUE_THRESHOLD = 5.0


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. The model is fitted on at most ``max_labelled`` documents, up to half from each class.

    A cue must be at least ``cue_odds`` times as frequent in toxic documents, and the top ``max_cues``
    are used. ``penalty`` is the tagger's L2 penalty and ``passes`` is its number of training passes.
    """

    max_labelled: int = 8000
    cue_odds: float = 8.0
    max_cues: int = 100_000
    penalty: float = 0.3
    passes: int = 20
    seed: int = SEED


def _summarize_marginals(marginals: np.ndarray, token_counts: np.ndarray) -> np.ndarray:
    """Compute per-text features: the maximum marginal, and the log-scaled count and percentage of toxic tokens.

    The last two sum squared marginals, so that small probabilities stay negligible over a long clean text.
    """
    max_marginals = np.zeros(len(token_counts))
    toxic_counts = sum_by_row(marginals**2, token_counts)
    np.maximum.at(max_marginals, parent_indices(token_counts), marginals)
    return np.column_stack(
        [
            max_marginals,
            np.log1p(toxic_counts),
            np.log1p(100 * toxic_counts / (token_counts + 1)),
        ]
    )


def _extract_toxic_spans(tokens: Tokens, marginals: np.ndarray) -> pa.Array:
    """Return each text's spans of consecutive tokens with marginals above 0.5, with the maximum marginal per span."""
    is_toxic = marginals > 0.5
    is_start, is_end = (
        is_toxic & ~shift_within_texts(is_toxic, tokens.counts, step)
        for step in (1, -1)
    )
    fields = [
        tokens.starts[is_start],
        tokens.ends[is_end],
        np.maximum.reduceat(marginals, np.flatnonzero(is_start)),
    ]
    spans = pa.StructArray.from_arrays(fields, ["start", "end", "probability"])
    return to_list_array(spans, sum_by_row(is_start, tokens.counts))


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF ``tagger``, plus the ``aggregation`` weights and intercept that map summarized marginals to log-odds."""

    tagger: CrfTagger
    aggregation: np.ndarray

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model so that new documents can be scored without the training labels."""
        save_tensors(
            spark,
            folder,
            "toxicity model",
            weights=self.tagger.weights,
            aggregation=self.aggregation,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ToxicityModel:
        tensors = load_tensors(spark, folder, "toxicity model")
        return cls(CrfTagger(tensors["weights"]), tensors["aggregation"])

    def read(self, texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        """Return each text's ``score``, ``n_tokens``, expected ``toxic_tokens`` and ``spans``."""
        tokens = tokenize(texts)
        marginals = self.tagger.marginals(tokens.keys, tokens.counts)
        logits = (
            _summarize_marginals(marginals, tokens.counts) @ self.aggregation[:-1]
            + self.aggregation[-1]
        )
        return {
            "score": np.exp(-np.logaddexp(0, -logits)) * (tokens.counts > 0),
            "n_tokens": tokens.counts,
            "toxic_tokens": sum_by_row(marginals, tokens.counts),
            "spans": _extract_toxic_spans(tokens, marginals),
        }


def _overlaps_spans(tokens: Tokens, spans: pa.Array) -> np.ndarray:
    """Return a boolean mask of the tokens that overlap a span in the same text."""
    token_base = parent_indices(tokens.counts) << 32
    flat_spans = spans.flatten()
    span_base = parent_indices(spans.value_lengths().fill_null(0).to_numpy()) << 32
    starts, ends = (
        np.sort(span_base + flat_spans.field(name).to_numpy())
        for name in ("start", "end")
    )
    return np.searchsorted(starts, token_base + tokens.ends) > np.searchsorted(
        ends, token_base + tokens.starts, "right"
    )


def _compute_minhashes(tokens: Tokens) -> np.ndarray:
    """Compute each text's MinHash signature over word trigrams. Near-duplicates share most of their hashes."""
    trigrams = words = tokens.keys[:, 0]
    for _ in range(2):
        trigrams = mix32(shift_within_texts(trigrams, tokens.counts, 1), 0) + words
    non_empty = tokens.counts > 0
    signatures = np.zeros((_NUM_MINHASHES, len(tokens.counts)), np.int64)
    for salt, row in enumerate(signatures):
        row[non_empty] = np.minimum.reduceat(
            mix32(trigrams, salt), (np.cumsum(tokens.counts) - tokens.counts)[non_empty]
        )
    return signatures.T


def _tokenize_sample(sample: DataFrame, spans: DataFrame | None) -> DataFrame:
    """Replace each text with token ``keys``, ``tags`` from any annotated spans, and a ``weight`` split among duplicates.

    Without the weights, every rare word in a heavily duplicated toxic text would be selected as a cue.
    """
    if spans is None:
        sample = sample.withColumn(
            "spans", F.lit(None).cast("array<struct<start bigint, end bigint>>")
        )
    else:
        spans = spans.toDF("id", "start", "end").filter("start >= 0 AND start < end")
        span = F.struct(
            *(F.col(name).cast("long").alias(name) for name in ("start", "end"))
        )
        sample = lookup_join(
            sample,
            spans.groupBy("id").agg(F.collect_set(span).alias("spans")),
            "id",
            "left",
        )
    passthrough_cols = ["id", "label", "stands_for"]

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches_by_size(batches, "text", _CHUNK_BYTES):
            tokens = tokenize(chunk["text"])
            keys, tags = (
                to_blobs(values, tokens.counts)
                for values in (tokens.keys, _overlaps_spans(tokens, chunk["spans"]))
            )
            new_cols = {
                "keys": keys,
                "tags": tags,
                "sketches": to_list_array(_compute_minhashes(tokens)),
            }
            yield pa.record_batch(
                {name: chunk[name] for name in passthrough_cols} | new_cols
            )

    schema = extended_schema(
        sample, passthrough_cols, "keys binary, tags binary, sketches array<bigint>"
    )
    tokenized = materialize(sample.mapInArrow(tokenize_batches, schema))
    bucket_size = (
        F.count("*").over(Window.partitionBy("label", "pos", "col")).alias("sharing")
    )
    sizes_by_doc = (
        tokenized.select("id", "label", F.posexplode("sketches"))
        .select("id", bucket_size)
        .groupBy("id")
    )
    weights = sizes_by_doc.agg((1 / F.percentile("sharing", 0.75)).alias("weight"))
    return tokenized.drop("sketches").join(F.broadcast(weights), "id")


def _find_cues(tokenized: DataFrame, settings: ToxicitySettings) -> np.ndarray:
    """Find token keys overrepresented in toxic documents, using Dunning's log-likelihood ratio (1993).

    Each key is counted at most twice per document, so that a single document cannot create a cue.
    The threshold grows with the number of candidate keys to correct for multiple testing.
    """

    def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches_by_size(batches, "keys"):
            keys, token_counts = read_token_keys(chunk)
            packed = np.sort(
                keys[:, _CUE_FEATURE_INDICES].astype(np.int64) << 31
                | parent_indices(token_counts)[:, None],
                axis=None,
            )
            run_starts = np.flatnonzero(np.diff(packed, prepend=-1))
            packed, mentions = packed[run_starts], np.minimum(
                np.diff(run_starts, append=len(packed)), _MAX_MENTIONS
            )
            key_starts, doc_indices = (
                np.flatnonzero(np.diff(packed >> 31, prepend=-1)),
                packed & (1 << 31) - 1,
            )
            weight, label = chunk["weight"].to_numpy(), chunk["label"].to_numpy(
                zero_copy_only=False
            )
            toxic, clean = (
                np.add.reduceat(mentions * (weight * mask)[doc_indices], key_starts)
                for mask in (label, ~label)
            )
            yield pa.record_batch(
                {"key": packed[key_starts] >> 31, "toxic": toxic, "clean": clean}
            )

    sum_exprs = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    key_counts = tokenized.select("keys", "label", "weight").mapInArrow(
        count_keys, "key bigint, toxic double, clean double"
    )
    key_counts = materialize_narrow(key_counts.groupBy("key").agg(*sum_exprs))
    total_toxic, total_clean, n_keys = key_counts.agg(*sum_exprs, F.count("*")).first()
    if not (total_toxic and total_clean):
        return np.arange(0)
    toxic, clean = F.col("toxic"), F.col("clean")

    def llr_term(observed: Column, class_total: float) -> Column:
        return observed * F.zeroifnull(
            F.log(
                observed * (total_toxic + total_clean) / ((toxic + clean) * class_total)
            )
        )

    llr = llr_term(toxic, total_toxic) + llr_term(clean, total_clean)
    threshold = max(math.log(n_keys) / 2, _MIN_CUE_THRESHOLD)
    is_cue = (toxic * total_clean >= settings.cue_odds * clean * total_toxic) & (
        llr >= threshold
    )
    top_cues = (
        key_counts.filter(is_cue).orderBy(llr.desc(), "key").limit(settings.max_cues)
    )
    return top_cues.toArrow()["key"].to_numpy()


def _tag_cues(tokenized: DataFrame, cues: np.ndarray) -> DataFrame:
    """Tag the cue tokens in toxic documents that have no tagged tokens yet, and materialize the result."""

    def tag_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches_by_size(batches, "keys"):
            keys, token_counts = read_token_keys(chunk)
            existing_tags = np.frombuffer(b"".join(chunk["tags"].to_pylist()), bool)
            needs_tags = chunk["label"].to_numpy(zero_copy_only=False) & (
                sum_by_row(existing_tags, token_counts) == 0
            )
            tags = existing_tags | (
                np.isin(keys[:, _CUE_FEATURE_INDICES], cues).any(axis=1)
                & needs_tags.repeat(token_counts)
            )
            yield chunk.set_column(
                chunk.schema.get_field_index("tags"),
                "tags",
                to_blobs(tags, token_counts),
            )

    return materialize(tokenized.mapInArrow(tag_batches, tokenized.schema))


def _fit_document_classifier(tagged: DataFrame, tagger: CrfTagger) -> np.ndarray:
    """Fit Platt scaling from summarized marginals to document labels, weighted to the true class proportions."""
    get_tagger = cache_per_worker(tagged.sparkSession, lambda: tagger)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches_by_size(batches, "keys", _CHUNK_BYTES):
            keys, token_counts = read_token_keys(chunk)
            features = to_list_array(
                _summarize_marginals(
                    get_tagger().marginals(keys, token_counts), token_counts
                )
            )
            yield chunk.drop_columns("keys").append_column("evidence", features)

    rows = tagged.select(
        "keys", "label", (F.col("weight") * F.col("stands_for")).alias("weight")
    )
    table = rows.mapInArrow(
        extract_features, "label boolean, weight double, evidence array<double>"
    ).toArrow()
    labels = table["label"].to_numpy()
    weights = table["weight"].to_numpy()
    if not labels.any():
        return np.array([0, 0, 0, -np.inf])
    return fit_platt_scaling(
        to_matrix(table["evidence"].combine_chunks()), labels, weights / weights.mean()
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    spans: DataFrame | None = None,
    settings: ToxicitySettings = ToxicitySettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit a model on ``labels`` (two columns: an id, and 1 for toxic or 0 for clean) and optional annotated ``spans``.

    ``spans`` has three columns: an id and the start and end code-point offsets of the toxic text.
    Null labels, empty spans and annotations for missing documents are ignored. Multiple labels for
    an id are resolved by majority vote, and ties are dropped. An id with multiple texts uses the
    minimum text. Duplicates and near-duplicates together count as one document. If there are no
    toxic labels, all texts score 0.
    """
    sample = sample_labelled_texts(
        select_id_and_text(docs, id_col, text_col),
        labels,
        settings.max_labelled,
        settings.seed,
    )
    tokenized = _tokenize_sample(sample, spans)
    tagged = _tag_cues(tokenized, _find_cues(tokenized, settings))
    tagger = fit_tagger(tagged, settings.penalty, settings.passes)
    return ToxicityModel(tagger, _fit_document_classifier(tagged, tagger))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Score each text without a shuffle, returning ``<id_col>, score, predicted, n_tokens, toxic_tokens, spans``.

    ``score`` is the probability that the text is toxic, and ``predicted`` is 1 if it is at least
    ``threshold``. ``toxic_tokens`` is the sum of the token marginals. ``spans`` lists each toxic span's
    zero-based code-point offsets, ``start`` and ``end`` (exclusive), and its ``probability``.

    The score depends only on the text. Null texts and texts with no letters or digits score 0. Long
    texts are tagged in full as a single sequence. Duplicate rows and null ids are scored normally,
    other columns are ignored, and empty input returns no rows.
    """
    rows = select_id_and_text(docs, id_col, text_col)
    get_model = cache_per_worker(docs.sparkSession, lambda: model)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches_by_size(batches, "text", _CHUNK_BYTES):
            yield pa.record_batch({"id": chunk["id"]} | get_model().read(chunk["text"]))

    span_type = "struct<start bigint, end bigint, probability double>"
    schema = extended_schema(
        rows,
        ["id"],
        f"score double, n_tokens bigint, toxic_tokens double, spans array<{span_type}>",
    )
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    scored = rows.mapInArrow(score_batches, schema)
    return scored.select(
        column("id").alias(id_col),
        "score",
        predicted,
        "n_tokens",
        "toxic_tokens",
        "spans",
    )
