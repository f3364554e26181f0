"""A binary linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001), trained on Spark.

The score of a tag sequence is the sum of the feature weights of its positive tokens, plus a coupling
weight for each pair of adjacent positive tokens. With a bias and text boundary features, this is as
expressive as a full transition matrix. Training rows have ``keys`` (a text's token keys, as bytes),
``tags`` (one 0 or 1 byte per token) and a sample ``weight``.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelrank.llm.texts import split_batches_by_size, to_utf8_buffers
from reelrank.llm.tokens import KEY_FEATURES, KEY_TYPE, mix32, shift_within_texts
from reelrank.operators.tensor_sums import sum_tensors
from reelrank.operators.vectors import Tensors

NUM_FEATURE_SLOTS = 1 << 18
# Indices of the two weights stored after the hashed feature weights.
BIAS = NUM_FEATURE_SLOTS
COUPLING = NUM_FEATURE_SLOTS + 1

# Scores are clipped to this bound so that products of their exponentials do not overflow.
_MAX_SCORE = 40.0
_LBFGS_HISTORY_SIZE = 8
_SUFFICIENT_DECREASE = 1e-4
_TOLERANCE = 2e-3


def hash_features(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return one row of slot indices per feature type: a token's own features, the previous word and the next word."""
    neighbours = (
        mix32(shift_within_texts(keys[:, 0], counts, offset), offset)
        for offset in (1, -1)
    )
    return (np.stack([*keys.T, *neighbours]) % NUM_FEATURE_SLOTS).astype(np.intp)


def _scan_mobius_maps(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Run an exclusive scan of the maps ``m -> (a m + b) / (c m + 1)`` from 1, returning the input to each map.

    These maps are closed under composition, so adjacent pairs are composed recursively. Total work
    stays linear, and one long text needs no more sequential steps than many short ones.
    """
    inputs = np.ones(len(a))
    if len(a) > 1:
        (a1, a2), (b1, b2), (c1, c2) = ((coef[:-1:2], coef[1::2]) for coef in (a, b, c))
        scale = 1 / (c2 * b1 + 1)
        composed = [
            (a2 * a1 + b2 * c1) * scale,
            (a2 * b1 + b2) * scale,
            (c2 * a1 + c1) * scale,
        ]
        inputs[::2] = _scan_mobius_maps(
            *(np.append(coef, 1.0) if len(a) % 2 else coef for coef in composed)
        )
        inputs[1::2] = (a1 * inputs[:-1:2] + b1) / (c1 * inputs[:-1:2] + 1)
    return inputs


class Posterior(NamedTuple):
    """Per token: P(tag = 1) as ``marked``, P(tag = previous tag = 1) as ``both``, and its contribution to log Z."""

    marked: np.ndarray
    both: np.ndarray
    log_partition: np.ndarray


def forward_backward(
    scores: np.ndarray, coupling: float, counts: np.ndarray
) -> Posterior:
    """Marginalize over all tag sequences of concatenated texts. Each message is a multiplier on a token's odds."""
    odds, ones = np.exp(scores), np.ones(len(scores))
    coupling_expm1 = np.full(len(scores), np.expm1(coupling))
    prev_factor, next_factor = (
        1 + shift_within_texts(coupling_expm1, counts, offset) for offset in (1, -1)
    )
    forward = odds * _scan_mobius_maps(next_factor * odds, ones, odds)
    posterior_odds = (
        forward * _scan_mobius_maps((prev_factor * odds)[::-1], ones, odds[::-1])[::-1]
    )
    marginals = posterior_odds / (1 + posterior_odds)
    prev_odds = prev_factor * shift_within_texts(forward, counts, 1)
    return Posterior(
        marginals, marginals * prev_odds / (1 + prev_odds), np.log1p(forward)
    )


@dataclass(frozen=True)
class CrfTagger:
    """A CRF with ``NUM_FEATURE_SLOTS`` feature weights, followed by the ``BIAS`` and ``COUPLING`` weights."""

    weights: np.ndarray

    @property
    def coupling(self) -> float:
        return float(np.clip(self.weights[COUPLING], -_MAX_SCORE / 2, _MAX_SCORE / 2))

    def scores(self, slots: np.ndarray) -> np.ndarray:
        return np.clip(
            sum(map(self.weights.take, slots), self.weights[BIAS]),
            -_MAX_SCORE,
            _MAX_SCORE,
        )

    def marginals(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return each token's marginal probability of a positive tag."""
        return forward_backward(
            self.scores(hash_features(keys, counts)), self.coupling, counts
        ).marked


def read_token_keys(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Decode the ``keys`` column into one row of keys per token and the token count of each text."""
    data, offsets = to_utf8_buffers(rows["keys"])
    return data.view(KEY_TYPE).reshape(-1, len(KEY_FEATURES)), np.diff(offsets) // (
        len(KEY_FEATURES) * KEY_TYPE.itemsize
    )


class TaggedChunk:
    """A featurized chunk of training rows within one task."""

    def __init__(self, rows: pa.RecordBatch):
        keys, self.counts = read_token_keys(rows)
        self.slots = hash_features(keys, self.counts)
        self.tags = to_utf8_buffers(rows["tags"])[0]
        self.pairs = self.tags * shift_within_texts(self.tags, self.counts, 1)
        self.weights = rows["weight"].to_numpy().repeat(self.counts)

    def per_weight(
        self, token_values: np.ndarray, pair_values: np.ndarray
    ) -> np.ndarray:
        """Sum sample-weighted token and pair values per model parameter."""
        weighted = self.weights * token_values
        slot_sums = sum(
            np.bincount(row, weighted, NUM_FEATURE_SLOTS) for row in self.slots
        )
        return np.r_[slot_sums, weighted.sum(), (self.weights * pair_values).sum()]

    def loss(self, tagger: CrfTagger) -> Tensors:
        """Return the negative log-likelihood of the tags and its gradient (expected minus observed feature counts)."""
        scores = tagger.scores(self.slots)
        marginals, pair_marginals, log_partition = forward_backward(
            scores, tagger.coupling, self.counts
        )
        nll = log_partition - scores * self.tags - tagger.coupling * self.pairs
        grad = self.per_weight(marginals - self.tags, pair_marginals - self.pairs)
        return {"loss": (self.weights * nll).sum(), "slope": grad}


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    h_diag: np.ndarray,
    max_evals: int,
) -> np.ndarray:
    """Minimize with L-BFGS (Nocedal, 1980) and backtracking. ``h_diag`` is the initial inverse Hessian diagonal."""
    (loss, grad), history, step_size = (
        objective(x),
        deque(maxlen=_LBFGS_HISTORY_SIZE),
        1.0,
    )
    for _ in range(max_evals - 1):
        direction, alphas = -grad, []
        for s, y in reversed(history):
            alphas.append(s @ direction / (s @ y))
            direction = direction - alphas[-1] * y
        direction = direction * h_diag
        for s, y in history:
            direction += (alphas.pop() - y @ direction / (s @ y)) * s

        s = step_size * direction
        new_loss, new_grad = objective(x + s)
        if not new_loss <= loss + _SUFFICIENT_DECREASE * (grad @ s):
            step_size /= 2
            continue
        x, y = x + s, new_grad - grad
        if loss - new_loss <= _TOLERANCE * loss:
            break
        history.append((s, y))
        loss = new_loss
        grad = new_grad
        step_size = 1.0
        h_diag = h_diag * (s @ y) / (y @ (h_diag * y))
    return x


def fit_tagger(train_df: DataFrame, penalty: float, max_passes: int) -> CrfTagger:
    """Maximize the L2-penalized likelihood of materialized training rows in at most ``max_passes`` gradient passes."""
    sc = train_df.sparkSession.sparkContext
    num_partitions = train_df.rdd.getNumPartitions()
    rows = train_df.select("keys", "tags", "weight")

    def sum_over_chunks(kernel: Callable[[TaggedChunk], Tensors]) -> Tensors:
        def process_batch(batch: pa.RecordBatch) -> Iterator[Tensors]:
            return map(
                kernel,
                map(TaggedChunk, split_batches_by_size([batch], "keys", 1 << 20)),
            )

        return sum_tensors(
            rows, process_batch, num_partitions, 2 * 8 * NUM_FEATURE_SLOTS
        )

    def count_features(chunk: TaggedChunk) -> Tensors:
        return {
            "all": chunk.per_weight(1.0, chunk.tags),
            "marked": chunk.per_weight(chunk.tags, chunk.pairs),
        }

    initial = np.zeros(NUM_FEATURE_SLOTS + 2)
    if not (counts := sum_over_chunks(count_features)) or not counts["marked"][BIAS]:
        initial[BIAS] = -_MAX_SCORE
        return CrfTagger(initial)
    prior = counts["marked"][BIAS] / (counts["all"][BIAS] + 1)
    initial[BIAS] = np.log(prior / (1 - prior))

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        weights_bc = sc.broadcast(weights)
        sums = sum_over_chunks(lambda chunk: chunk.loss(CrfTagger(weights_bc.value)))
        delta = weights - initial
        weights_bc.destroy()
        return (
            sums["loss"] + penalty / 2 * delta @ delta,
            sums["slope"] + penalty * delta,
        )

    return CrfTagger(
        _minimize_lbfgs(
            objective,
            initial,
            1 / (penalty + prior * counts["all"] + counts["marked"]),
            max_passes,
        )
    )
