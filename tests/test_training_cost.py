"""Tests for training step cost (memory, recomputation, data transfer) and the correctness of optimized code paths."""

import math
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from reelrank.functions import batches, draws
from reelrank.models.layers import ForwardPass
from reelrank.models.sequence_layers import self_attention, gru_layer
from reelrank.operators import tensor_sums
from tests.support import override_limits


def measure_peak_bytes(func) -> int:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def record_calls(monkeypatch, target, name) -> list[tuple]:
    """Patch `name` on `target` and return a list that records the arguments of each subsequent call."""
    calls, original = [], getattr(target, name)
    monkeypatch.setattr(
        target, name, lambda *args: calls.append(args) or original(*args)
    )
    return calls


def test_float32_gelu_is_accurate_and_stores_only_output_and_derivative():
    x = np.r_[np.linspace(-12, 12, 300_001), -1e3, 1e3].astype(np.float32)
    net = ForwardPass({}, learn=True)
    cdf = np.array([math.erfc(-value / math.sqrt(2)) / 2 for value in x.tolist()])
    pdf = np.exp(-(x.astype(float) ** 2) / 2) / math.sqrt(2 * math.pi)
    result = net.gelu(x)
    np.testing.assert_allclose(result, x * cdf, rtol=2e-7, atol=5e-7)
    np.testing.assert_allclose(
        net.gradients(result, 1.0, x=x)["x"], cdf + x * pdf, rtol=0, atol=1e-6
    )
    assert measure_peak_bytes(lambda: net.gelu(x)) < 3 * x.nbytes


def test_batched_attention_samples_dropout_once_and_matches_unbatched(monkeypatch):
    def run_attention(qkv, lengths):
        return self_attention(
            ForwardPass({}, dropout=0.3, seed=[1], users=100 + lengths), 0, qkv, lengths
        )

    lengths = np.arange(20, 0, -1)
    sequences = [
        np.random.default_rng(length).normal(size=(length, 24)) for length in lengths
    ]
    expected = np.concatenate(
        [run_attention(qkv, np.array([len(qkv)])) for qkv in sequences]
    )
    dropout_calls = record_calls(monkeypatch, ForwardPass, "dropout_factors")
    np.testing.assert_allclose(
        run_attention(np.concatenate(sequences), lengths), expected, atol=1e-12
    )
    assert len(dropout_calls) == 1


def test_variable_length_stream_prefixes_match_stream_bits():
    seeds = np.array([5, -1, 2**62, 7])
    counts = np.array([3, 0, 9, 1])
    expected = [
        bits[:count]
        for bits, count in zip(draws.stream_bits(seeds, np.arange(9)), counts)
    ]
    assert (draws.stream_prefix_bits(seeds, counts) == np.concatenate(expected)).all()


def test_squared_norm_does_not_overflow_on_large_gradients():
    assert tensor_sums.squared_norm(
        np.full(4, 1e30, np.float32), np.ones(2)
    ) == pytest.approx(4e60)


@pytest.mark.parametrize("limit", [None, 10])
def test_sum_stored_tensors_aggregates_across_tasks(spark, limit):
    tensor_rows = [
        {"task": task, "name": name, "tensor": batches.to_bytes(np.array([task, 1]))}
        for task in range(70)
        for name in ("all", "odd")[: 1 + task % 2]
    ]
    with override_limits(spark, broadcast_bytes=limit):
        sums = tensor_sums.sum_stored_tensors(
            spark.createDataFrame(pa.Table.from_pylist(tensor_rows)), 70, 32
        )
    assert {name: total.tolist() for name, total in sums.items()} == {
        "all": [2415, 70],
        "odd": [1225, 35],
    }


@pytest.mark.parametrize("edges", [0, 1, 9000])
def test_edge_aggregator_matches_scatter_sum_for_high_degree_and_isolated_nodes(edges):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(40, 6))[:, ::2]
    targets = np.maximum(rng.integers(-2000, 2000, edges), 0)
    edge_args = rng.integers(40, size=edges), targets, rng.normal(size=edges), 2100
    np.testing.assert_allclose(
        batches.EdgeAggregator(*edge_args)(vectors),
        batches.weighted_scatter_sum(vectors, *edge_args),
        atol=1e-10,
    )


def test_lists_round_trip_through_blobs():
    blobs = batches.to_blobs(pa.array([[9], [1, 2**40], None, [], [-3]]), np.int64)
    assert batches.from_blobs(blobs[1:], np.int64).to_pylist() == [
        [1, 2**40],
        [],
        [],
        [-3],
    ]
    assert batches.from_blobs(blobs[2:4], np.int64).to_pylist() == [[], []]


def test_shared_padding_row_matches_full_padding_without_materializing_it():
    rng = np.random.default_rng(0)
    lengths = np.r_[50, 7, np.full(200, 2)]
    qkv = rng.normal(size=(lengths.sum(), 384))
    padding_row = rng.normal(size=(1, 256))
    full_padding = padding_row.repeat((50 - lengths).sum(), axis=0)
    grad_output = rng.normal(size=(len(qkv), 128))

    def run_forward_backward(padding):
        net = ForwardPass({}, learn=True, dropout=0.3, seed=[1])
        result = self_attention(net, 1, qkv, lengths, padding)
        gradients = net.gradients(result, grad_output, qkv=qkv, padding=padding)
        return result, gradients["qkv"], gradients["padding"].sum(axis=0)

    for actual, expected in zip(
        run_forward_backward(padding_row), run_forward_backward(full_padding)
    ):
        np.testing.assert_allclose(actual, expected, atol=1e-10)
    assert (
        measure_peak_bytes(lambda: run_forward_backward(padding_row))
        < full_padding.nbytes / 2
    )


def test_time_major_gru_matches_padded_per_sequence_reference():
    rng = np.random.default_rng(0)
    lengths = np.array([6, 6, 4, 4, 1])
    weight = rng.normal(size=(9, 3))
    bias = rng.normal(size=9)
    sequences = [rng.normal(size=(length, 9)) for length in lengths]
    expected = []
    for sequence in sequences:
        states = [np.zeros(3)]
        for input_proj in np.r_[sequences[0][: 6 - len(sequence)], sequence]:
            hidden_proj = weight @ states[-1] + bias
            reset, update = (1 / (1 + np.exp(-input_proj - hidden_proj)))[:6].reshape(
                2, 3
            )
            states.append(
                (1 - update) * np.tanh(input_proj[6:] + reset * hidden_proj[6:])
                + update * states[-1]
            )
        expected += states[-len(sequence) :]
    result = gru_layer(
        ForwardPass({"hh.weight": weight, "hh.bias": bias}),
        "hh",
        np.concatenate(sequences),
        lengths,
    )
    np.testing.assert_allclose(result, expected, atol=1e-12)
