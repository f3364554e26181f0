"""Tests for whitening against a singular value decomposition (SVD) of the full matrix."""

import numpy as np
import pytest

from reelrank.llm import queries, whitening
from tests.llm.corpus import with_conflicting_columns
from tests.support import make_df, collect_sorted_rows

SCHEMA = "vec_id bigint, embedding array<double>"


def table(spark, vectors, num_partitions=3):
    embeddings = vectors.tolist() if isinstance(vectors, np.ndarray) else vectors
    return make_df(spark, SCHEMA, enumerate(embeddings)).repartition(num_partitions)


def make_rows_with_singular_values(singular_values, num_rows=300):
    """Generate a mean-centred matrix with exactly the given singular values."""
    rng = np.random.default_rng(1)
    samples = rng.normal(size=(num_rows, len(singular_values)))
    rotation = np.linalg.qr(rng.normal(size=(len(singular_values),) * 2))[0]
    return np.linalg.qr(samples - samples.mean(axis=0))[0] * singular_values @ rotation


def test_triangular_solve_recovers_original_rows():
    rng = np.random.default_rng(0)
    factor = np.triu(rng.normal(size=(6, 6))) + 3 * np.eye(6)
    rows = rng.normal(size=(9, 6))
    np.testing.assert_allclose(whitening.divide_rows(rows @ factor, factor), rows)


@pytest.mark.parametrize("partitions", [1, 11])
def test_components_match_svd_with_large_offset(spark, large_data_plans, partitions):
    vectors = np.round(make_rows_with_singular_values(np.arange(8, 0, -1) * 100.0))
    df = table(spark, vectors + 1e12, partitions)
    whitener = whitening.fit_whitener(df, n_components=5)
    left_vectors, singular_values, _ = np.linalg.svd(
        vectors - vectors.mean(axis=0), full_matrices=False
    )
    actual = np.array(
        [
            row[1]
            for row in collect_sorted_rows(
                df.select("vec_id", whitener.whiten("embedding"))
            )
        ]
    )
    expected = left_vectors[:, :5] * np.sqrt(len(vectors))
    np.testing.assert_allclose(
        actual, expected * np.sign(actual[0] * expected[0]), atol=1e-10
    )
    np.testing.assert_allclose(
        whitener.explained,
        singular_values[:5] ** 2 / (singular_values**2).sum(),
        rtol=1e-12,
    )


def test_preserves_small_components_when_covariance_is_ill_conditioned(spark):
    singular_values = np.logspace(0, -10, 8)
    vectors = make_rows_with_singular_values(singular_values)
    assert np.linalg.eigvalsh(vectors.T @ vectors)[0] != pytest.approx(
        singular_values[-1] ** 2, rel=0.9, abs=0
    )
    whitener = whitening.fit_whitener(table(spark, vectors))
    np.testing.assert_allclose(
        whitener.variances * len(vectors), singular_values**2, rtol=1e-5
    )
    assert (
        whitening.identity_error(table(spark, vectors), whitener) < 1e-5
        and whitener.passes >= 3
    )


def test_drops_zero_variance_components(spark):
    independent = make_rows_with_singular_values([3.0, 2.0, 1.0])
    vectors = np.column_stack(
        [
            independent,
            np.full(len(independent), 0.1),
            independent[:, 0] - 2 * independent[:, 1],
        ]
    )
    df = table(spark, np.vstack([vectors, vectors]))
    whitener = whitening.fit_whitener(df)
    np.testing.assert_allclose(
        whitener.variances,
        np.linalg.eigvalsh(np.cov(vectors.T, ddof=0))[:1:-1],
        rtol=1e-10,
    )
    assert whitener.n == 600 and whitening.identity_error(df, whitener) < 1e-10


def test_returns_null_for_invalid_vectors_and_handles_tied_variances(spark):
    valid = [[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]]
    invalid = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [None, 1.0],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    df = with_conflicting_columns(table(spark, valid + invalid)).withColumnsRenamed(
        {"embedding": "a.b", "id": "vec"}
    )
    whitener = whitening.fit_whitener(df, "a.b")
    actual = [
        row[1]
        for row in collect_sorted_rows(
            df.select("vec_id", whitener.whiten("a.b").alias("whitened"))
        )
    ]
    assert whitener.n == 4 and actual[4:] == [None] * len(invalid)
    np.testing.assert_allclose(
        np.cov(np.transpose(actual[:4]), ddof=0), np.eye(2), atol=1e-12
    )


def test_width_defaults_to_smallest_most_common_length(spark):
    df = table(
        spark,
        [[1.0, 0.0], [3.0, 0.0], [0.0, 0.0, 2.0], [0.0, 0.0, 8.0]]
        + [[float("nan")]] * 3,
    )
    whiteners = [whitening.fit_whitener(df, width=width) for width in (None, 3, 4)]
    assert [(whitener.width, whitener.n) for whitener in whiteners] == [
        (2, 2),
        (3, 2),
        (4, 0),
    ]
    assert [whitener.total_variance for whitener in whiteners] == pytest.approx(
        [1, 9, 0]
    )


@pytest.mark.parametrize(
    ("vectors", "whitened"), [([], []), ([None], [None]), ([[0.1, 7.0]] * 3, [[]] * 3)]
)
def test_zero_variance_input_has_no_components(spark, vectors, whitened):
    df = table(spark, vectors)
    whitener = whitening.fit_whitener(df)
    assert [
        row[0] for row in df.select(whitener.whiten("embedding")).collect()
    ] == whitened
    assert not len(whitener.explained) and whitening.identity_error(df, whitener) == 0


def test_whitened_embeddings_query_has_identity_covariance_and_no_shuffle(
    spark, data_dir
):
    result = queries.whitened_embeddings(spark, data_dir / "sf0.01")
    actual = np.array([row[1] for row in collect_sorted_rows(result)])
    np.testing.assert_allclose(np.cov(actual.T, ddof=0), np.eye(32), atol=1e-12)
    assert result.schema["whitened"].metadata["identity_error"] < 1e-12
    assert "Exchange" not in result._jdf.queryExecution().executedPlan().toString()
