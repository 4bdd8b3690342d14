"""Tests for spectrum slicing and whitening against a dense eigendecomposition."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from lendlake.llm.queries import whitened_embeddings
from lendlake.llm.spectrum import Tridiagonal, leading_eigenpairs
from lendlake.llm.whitening import fit_whitening, identity_error, whiten
from tests.llm.support import assert_extra_columns_kept, records, with_clashing_columns
from tests.support import bag, create_df

SPECTRA = {
    "spread": np.linspace(1, 50, 40),
    "close": 1 + 1e-9 * np.arange(24),
    "barely apart": 1 + 3e-14 * np.arange(24),
    "repeated": np.repeat([7.0, 3.0, 1.0], 9),
    "all equal": np.ones(33),
    "graded": 10.0 ** -np.arange(11),
    "singular": np.array([5.0, 2.0, 0, 0, 0, 0]),
    "one dimension": np.array([4.0]),
}


def make_matrix_with_spectrum(eigenvalues, seed=0):
    rotation, _ = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((len(eigenvalues),) * 2)
    )
    return rotation @ np.diag(eigenvalues) @ rotation.T


def embeddings(spark, rows):
    return create_df(spark, "vec_id bigint, embedding array<double>", rows).repartition(
        3
    )


def test_inertia_counts_eigenvalues_above_shift():
    matrix, _ = Tridiagonal.of(make_matrix_with_spectrum(np.arange(10.0)))
    assert [matrix.count_above(shift - 0.5) for shift in range(11)] == list(
        range(10, -1, -1)
    )


@pytest.mark.parametrize("name", SPECTRA)
def test_slicing_finds_leading_eigenpairs(name):
    spectrum = SPECTRA[name]
    expected = np.sort(spectrum[spectrum > 0])[::-1][:32]
    for matrix in (
        np.diag(spectrum),
        *(make_matrix_with_spectrum(spectrum, seed) for seed in range(5)),
    ):
        eigvals, eigvecs = leading_eigenpairs(matrix, 32)
        np.testing.assert_allclose(eigvals, expected, rtol=0, atol=1e-12 * expected[0])
        np.testing.assert_allclose(
            eigvecs @ eigvecs.T, np.eye(len(eigvals)), atol=1e-13
        )
        residuals = eigvecs @ matrix - eigvals[:, None] * eigvecs
        assert np.abs(residuals).max() < 1e-12 * expected[0]


@pytest.mark.parametrize("shift", [0.0, 1e-18, 0.7])
def test_solves_shifted_system_with_near_zero_diagonal(shift):
    off_diagonal = np.arange(1.0, 8)
    rhs = np.arange(8.0)
    dense = np.diag(off_diagonal, 1) + np.diag(off_diagonal, -1) - shift * np.eye(8)
    solution = Tridiagonal(np.zeros(8), off_diagonal).solve(shift, rhs)
    np.testing.assert_allclose(dense @ solution, rhs, atol=1e-12)


@pytest.mark.parametrize("n_vectors", [20, 1_500])
def test_slicing_handles_high_dimensional_covariance(n_vectors):
    covariance = np.cov(np.random.default_rng(0).standard_normal((768, n_vectors)))
    eigvals, eigvecs = leading_eigenpairs(covariance, 32)
    expected = np.linalg.eigvalsh(covariance)[::-1][: min(32, n_vectors - 1)]
    np.testing.assert_allclose(eigvals, expected, rtol=1e-12)
    np.testing.assert_allclose(
        eigvecs @ covariance, eigvals[:, None] * eigvecs, atol=1e-11
    )


def test_query_matches_dense_eigendecomposition(spark, small):
    table = pq.read_table(f"{small}/embeddings.parquet").sort_by("vec_id")
    x = (
        np.floor(64 * np.array(table["embedding"].to_pylist())).astype(np.int64)
        + 1_000_000
    )
    centred = x - x.mean(axis=0)
    eigvals, eigvecs = np.linalg.eigh(centred.T @ centred / len(x))
    expected = (centred @ eigvecs / np.sqrt(eigvals))[:, :-33:-1]

    result = whitened_embeddings(spark, small)
    assert result.schema.simpleString() == (
        "struct<vec_id:bigint,component:int,n:bigint,deviation:bigint,whitened:double,"
        "explained:double,identity_error:double>"
    )
    result = result.orderBy("vec_id", "component").toArrow()
    actual = {
        name: result[name].to_numpy().reshape(len(x), 32)
        for name in result.column_names
    }
    signs = np.sign((actual["whitened"] * expected).sum(axis=0))
    np.testing.assert_allclose(actual["whitened"] * signs, expected, atol=1e-9)
    np.testing.assert_allclose(actual["explained"][0], eigvals[:-33:-1] / eigvals.sum())
    assert (
        actual["deviation"].T == ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert (actual["component"] == np.arange(1, 33)).all() and (
        actual["n"] == len(x)
    ).all()
    assert 0 < actual["identity_error"].max() < 1e-12


def test_drops_invalid_vectors_and_counts_duplicates(spark):
    valid_rows = [
        (1, [0.0, 1, 5]),
        (1, [0.0, 1, 5]),
        (None, [2.0, 0, 5]),
        (3, [4.0, 7, 5]),
    ]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0] * 9_999,
        [1.0, None, 2],
        [np.nan, 0, 0],
        [0, -np.inf, 0],
    ]
    df = with_clashing_columns(
        embeddings(spark, valid_rows + list(enumerate(invalid_vectors, 10)))
    )
    model = fit_whitening(df)
    expected_covariance = np.cov(
        np.array([vector for _, vector in valid_rows]).T, bias=True
    )
    np.testing.assert_allclose(
        model.moments.covariance, expected_covariance, atol=1e-12
    )
    assert (model.moments.n, len(model.eigenvalues)) == (4, 2)
    whitened_df = whiten(df.withColumn("whitened", df.vec_id), model)
    assert bag(whitened_df.select("vec_id")) == [(None,), (1,), (1,), (3,)]
    assert identity_error(whitened_df) < 1e-12
    assert_extra_columns_kept(whitened_df)


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_zero_variance_returns_no_components(spark, tmp_path, vectors):
    embeddings(spark, list(enumerate(vectors))).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert records(whitened_embeddings(spark, str(tmp_path))) == []


def test_large_values_do_not_overflow(spark, tmp_path):
    vectors = [[0.0, 1.0], [1e12, 0.0], [1e300, 0.0], [3.0, 3.0]]
    embeddings(spark, list(enumerate(vectors))).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    actual = records(whitened_embeddings(spark, str(tmp_path)))
    assert {(row["vec_id"], row["deviation"]) for row in actual} == {
        (0, None),
        (1, None),
        (3, None),
    }
