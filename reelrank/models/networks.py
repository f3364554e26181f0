"""Each model's forward pass over a batch of users, shared by scoring and training.

A sequence network takes ``movies``, one input vector per token, and ``users``, one encoded profile
per sequence, and returns a query vector for each token index in ``scored``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from reelrank.functions.batches import parent_indices
from reelrank.models.layers import Array, ForwardPass
from reelrank.models.sequence_layers import self_attention, gru_layer
from reelrank.operators.sequences import MAX_LENGTH
from reelrank.operators.vocabulary import CAUSAL, MASK, MASKED, PLAIN, Vocabulary

DEPTH = 2

# Layer norm epsilons for the sequence networks and the feature encoders.
_SEQUENCE_EPSILON = 1e-12
_FEATURE_EPSILON = 1e-5


def _linear_with_dropout(
    net: ForwardPass, layer: str, x: Array, row_keys: Array
) -> Array:
    return net.dropout(layer, net.linear(layer, x), row_keys)


def encode_profiles(net: ForwardPass, features: Array) -> Array:
    """Project user features into the embedding space. The gate keeps the zeros in sparse features from dominating."""
    users = net.users(len(features))
    hidden = net.dropout("user_fc1", net.gelu(net.linear("user_fc1", features)), users)
    gated = net.gate(
        _linear_with_dropout(net, "user_fc2", hidden, users),
        net.linear("user_gate", features),
    )
    return net.norm("user_norm", gated, _FEATURE_EPSILON)


def fuse_content(net: ForwardPass, vectors: Array, features: Array) -> Array:
    """Add projected movie features to id embeddings, normalizing and gating them if the model has those layers."""
    content = net.linear("proj", features)
    if "proj_norm.weight" in net.weights:
        content = net.norm("proj_norm", content, _FEATURE_EPSILON)
    if "content_gate.weight" in net.weights:
        content = net.gate(content, net.weights["content_gate.weight"])
    return net.add(vectors, content)


def movie_inputs(
    net: ForwardPass, vectors: Array, features: Array, smoothed: Array | None = None
) -> Array:
    """Return movie input embeddings: fused content, plus graph-smoothed vectors through a learned gate if provided."""
    fused = fuse_content(net, vectors, features)
    return (
        fused
        if smoothed is None
        else net.add(fused, net.gate(smoothed, net.weights["graph_gate.weight"]))
    )


def _norm(net: ForwardPass, layer: str, x: Array) -> Array:
    return net.norm(layer, x, _SEQUENCE_EPSILON)


def _positions_from_end(lengths: Array) -> Array:
    """Return negative positions for concatenated sequences, so that each sequence ends at -1."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths), lengths)


def _slot_keys(net: ForwardPass, lengths: Array) -> Array:
    """Return a non-negative key for each token, derived from its user and position."""
    return (
        np.repeat(net.users(len(lengths)), lengths) + 1
    ) * MAX_LENGTH + _positions_from_end(lengths)


def _embed_inputs(
    net: ForwardPass, movies: Array, users: Array, lengths: Array
) -> Array:
    """Add position and user embeddings to each token. Positions assume left-padded sequences."""
    embedded = net.add(
        movies,
        net.take(
            net.weights["position.weight"], _positions_from_end(lengths) + MAX_LENGTH
        ),
    )
    hidden = net.dropout(
        "in_norm", _norm(net, "in_norm", embedded), _slot_keys(net, lengths)
    )
    return net.add(hidden, net.take(users, parent_indices(lengths)))


def _feed_forward(net: ForwardPass, block: int, x: Array, row_keys: Array) -> Array:
    return _linear_with_dropout(
        net, f"fc2_{block}", net.gelu(net.linear(f"fc1_{block}", x)), row_keys
    )


def bidirectional(
    net: ForwardPass, movies: Array, users: Array, lengths: Array, scored: Array
) -> Array:
    """BERT4Rec (Sun et al., 2019): scored tokens are replaced with MASK and attend to all other tokens."""
    special = net.weights["special.weight"]
    input_ids = np.arange(len(movies)) + len(special)
    input_ids[scored] = MASK
    x = _embed_inputs(
        net, net.take(net.stack(special, movies), input_ids), users, lengths
    )
    row_keys = _slot_keys(net, lengths)
    for block in range(DEPTH):
        context = self_attention(net, block, net.linear(f"qkv_{block}", x), lengths)
        if block == DEPTH - 1:
            x = net.take(x, scored)
            context = net.take(context, scored)
            row_keys = row_keys[scored]
        x = _norm(
            net,
            f"attn_norm_{block}",
            net.add(
                x, _linear_with_dropout(net, f"attn_out_{block}", context, row_keys)
            ),
        )
        x = _norm(
            net, f"ffn_norm_{block}", net.add(x, _feed_forward(net, block, x, row_keys))
        )
    return net.dropout(
        "out_norm", _norm(net, "out_norm", net.gelu(net.linear("head", x))), row_keys
    )


def _keys_and_values(net: ForwardPass, block: int, x: Array) -> Array:
    return net.linear(
        f"qkv_{block}", _norm(net, f"attn_norm_{block}", x), skip=x.shape[1]
    )


def _first_block_padding_kv(
    net: ForwardPass, users: Array, pad_lengths: Array
) -> Array:
    """Return the first block's keys and values for the ``pad_lengths`` PAD tokens preceding each sequence."""
    pad_vectors = _norm(
        net,
        "in_norm",
        net.add(net.weights["position.weight"], net.weights["special.weight"]),
    )
    positions = _positions_from_end(pad_lengths) + np.repeat(pad_lengths, pad_lengths)
    seq_idx = parent_indices(pad_lengths)
    if net.learn:
        hidden = net.dropout(
            "padding", net.take(pad_vectors, positions), _slot_keys(net, pad_lengths)
        )
        return _keys_and_values(net, 0, net.add(hidden, net.take(users, seq_idx)))

    # Without dropout, a PAD token is a position embedding plus a user embedding. Apart from the layer norm
    # divisor, the two can be projected separately, which saves a matrix product for five out of six tokens.
    width = users.shape[1]
    projection = (
        net.weights["qkv_0.weight"][width:] * net.weights["attn_norm_0.weight"]
    ).T
    pad_vectors, users = (
        x - x.mean(axis=1, keepdims=True) for x in (pad_vectors, users)
    )
    variance = (
        (pad_vectors**2).mean(axis=1)[:, None]
        + 2 * pad_vectors @ users.T / width
        + (users**2).mean(axis=1)
    )
    projected = (pad_vectors @ projection)[positions] + (users @ projection)[seq_idx]
    projected /= np.sqrt(np.abs(variance) + _SEQUENCE_EPSILON)[positions, seq_idx, None]
    projected += _keys_and_values(net, 0, np.zeros((1, width)))
    return projected


def causal(
    net: ForwardPass, movies: Array, users: Array, lengths: Array, scored: Array
) -> Array:
    """SASRec (Kang and McAuley, 2018): each token attends to earlier tokens.

    This includes padding, which has position and user embeddings in the first block and is zero afterwards.
    """
    x = _embed_inputs(net, movies, users, lengths)
    row_keys = _slot_keys(net, lengths)
    for block in range(DEPTH):
        if block == 0:
            padding_kv = _first_block_padding_kv(net, users, MAX_LENGTH - lengths)
        else:
            padding_kv = _keys_and_values(net, block, np.zeros_like(x[:1]))
        context = self_attention(
            net,
            block,
            net.linear(f"qkv_{block}", _norm(net, f"attn_norm_{block}", x)),
            lengths,
            padding_kv,
        )
        if block == DEPTH - 1:
            x = net.take(x, scored)
            context = net.take(context, scored)
            row_keys = row_keys[scored]
        x = net.add(
            x, _linear_with_dropout(net, f"attn_out_{block}", context, row_keys)
        )
        x = net.add(
            x, _feed_forward(net, block, _norm(net, f"ffn_norm_{block}", x), row_keys)
        )
    return _norm(net, "out_norm", x)


def recurrent(
    net: ForwardPass, movies: Array, users: Array, lengths: Array, scored: Array
) -> Array:
    """Gated recurrent units (Cho et al., 2014). Padding is all zeros, so its states are computed once for all users."""
    padding = np.zeros((MAX_LENGTH, movies.shape[1]), movies.dtype)
    x = net.stack(padding, net.add(movies, net.take(users, parent_indices(lengths))))
    row_keys = np.r_[-MAX_LENGTH:0, _slot_keys(net, lengths)]
    for block in range(DEPTH):
        gates = net.linear(f"ih_{block}", net.dropout(f"ih_{block}", x, row_keys))
        x = gru_layer(net, f"hh_{block}", gates, np.r_[MAX_LENGTH, lengths])
    return _norm(net, "out_norm", net.take(x, scored + MAX_LENGTH))


@dataclass(frozen=True)
class Architecture:
    """A model's default embedding width, vocabulary, sequence network and number of graph hops."""

    width: int
    vocabulary: Vocabulary
    network: Callable[[ForwardPass, Array, Array, Array, Array], Array] | None = None
    hops: int = 0

    @property
    def is_masked(self) -> bool:
        """Whether the model predicts masked tokens, using an output layer that is not tied to its id embeddings."""
        return self.vocabulary == MASKED


ARCHITECTURES = {
    "lightgcn": Architecture(64, PLAIN, hops=3),
    "gru": Architecture(128, CAUSAL, recurrent, hops=2),
    "sasrec": Architecture(128, CAUSAL, causal),
    "bert4rec": Architecture(128, MASKED, bidirectional),
}
