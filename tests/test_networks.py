"""Finite-difference gradient checks for the neural networks."""

import math

import numpy as np
import pyarrow as pa
import pytest

from reelrank.models.layers import ForwardPass

EMBEDDING_DIM = 8
N_MOVIES = 12
N_FEATURES = 5


def test_gelu_matches_exact_formula():
    x = np.r_[np.linspace(-12, 12, 20_001), -1e3, 1e3]
    expected = [value * math.erfc(-value / math.sqrt(2)) / 2 for value in x]
    np.testing.assert_allclose(ForwardPass({}).gelu(x), expected, rtol=0, atol=2e-11)


def test_dropout_preserves_mean():
    output = ForwardPass({}, dropout=0.1, seed=[1]).dropout(
        "layer", np.ones((400, 250)), np.arange(400)
    )
    assert (output == 0).mean() == pytest.approx(0.1, abs=0.005)
    assert output.mean() == pytest.approx(1, abs=0.006)


def test_dropout_mask_depends_only_on_seed_layer_and_row_id():
    def sample_last_row_mask(seed, layer_name, row_ids):
        return ForwardPass({}, dropout=0.5, seed=[seed]).dropout(
            layer_name, np.ones((len(row_ids), 2001)), np.array(row_ids)
        )[-1]

    assert (
        sample_last_row_mask(1, "a", [7]) == sample_last_row_mask(1, "a", [3, 9, 7])
    ).all()
    for other_mask in (
        sample_last_row_mask(2, "a", [7]),
        sample_last_row_mask(1, "b", [7]),
        sample_last_row_mask(1, "a", [8]),
    ):
        assert (
            other_mask == sample_last_row_mask(1, "a", [7])
        ).mean() == pytest.approx(0.5, abs=0.05)
