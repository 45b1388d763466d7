"""Tests that whitening matches a dense eigendecomposition, including with large offsets and rank-deficient data."""

import numpy as np
import pytest
from pyspark.errors import PythonException

from ledgerloom.llm import jobs
from ledgerloom.llm.eigen import eigenpairs, pivoted_cholesky
from ledgerloom.llm.whitening import (
    Moments,
    fit_whitening,
    identity_error,
    whiten,
    whitening_report,
)
from tests.llm.support import assert_whitening_matches_svd
from tests.support import as_tuples, assert_rows_approx_equal, make_df


def embeddings(spark, rows, element_type="bigint"):
    vectors_df = make_df(
        spark, f"vec_id bigint, embedding array<{element_type}>", list(rows)
    ).repartition(3)
    return vectors_df.selectExpr(
        "*",
        *(
            f"'clash' AS {name}"
            for name in ("deviation", "moments", "whitened", "n", "place")
        ),
    )


@pytest.mark.parametrize(
    "rows, size", [(200, 64), (200, 7), (5, 9), (31, 64), (1, 1), (0, 3)]
)
def test_decompositions_reconstruct_matrix_and_reveal_rank(rows, size):
    data = np.random.default_rng(size).normal(size=(rows, size))
    matrix, rank = data.T @ data, min(rows, size)
    factor, permutation = pivoted_cholesky(matrix)
    assert (
        factor.shape == (size, rank)
        and not np.triu(factor, 1).any()
        and (np.diff(factor.diagonal()) <= 0).all()
    )
    np.testing.assert_allclose(
        factor @ factor.T, matrix[np.ix_(permutation, permutation)], atol=1e-11
    )
    eigenvalues, eigenvectors = eigenpairs(matrix)
    np.testing.assert_allclose(
        eigenvalues, np.linalg.eigvalsh(matrix)[::-1][:rank], rtol=1e-12
    )
    np.testing.assert_allclose(eigenvectors.T @ eigenvectors, np.eye(rank), atol=1e-13)
    np.testing.assert_allclose(
        matrix @ eigenvectors, eigenvectors * eigenvalues, atol=1e-10
    )


def test_small_eigenvalues_retain_relative_accuracy():
    rng = np.random.default_rng(1)
    data = rng.normal(size=(100, 12)) * rng.permutation(10.0 ** np.arange(0, -24, -2))
    eigenvalues, eigenvectors = eigenpairs(data.T @ data)
    scaled = data @ eigenvectors / np.sqrt(eigenvalues)
    np.testing.assert_allclose(scaled.T @ scaled, np.eye(12), atol=1e-10)


@pytest.mark.parametrize("kind", [np.int64, np.float64])
def test_merged_moments_retain_precision_with_large_offset(kind):
    data = np.random.default_rng(2).integers(-9, 9, (90, 4))
    first, second, third = map(
        Moments.of, np.split((data + 10**15).astype(kind), [1, 40])
    )
    merged = first.merge(Moments()).merge(second.merge(third))
    assert merged.sums.tolist() == [
        total + 90 * 10**15 for total in data.sum(axis=0).tolist()
    ]
    np.testing.assert_allclose(
        merged.covariance(), np.cov(data.T, bias=True), rtol=1e-12
    )


def test_report_matches_svd_with_duplicates_and_nulls(spark):
    rng = np.random.default_rng(3)
    vectors = (
        rng.integers(-5, 5, (150, 40)) @ rng.integers(-3, 4, (40, 40)) + 10**9
    ).tolist()
    valid_rows = [
        *enumerate(vectors),
        (0, vectors[0]),
        (1, vectors[2]),
        (None, vectors[3]),
    ]
    assert_whitening_matches_svd(
        whitening_report(
            embeddings(spark, [*valid_rows, (900, None), (901, [None] * 41)])
        ),
        valid_rows,
        32,
    )


def test_pads_short_vectors_and_drops_zero_variance_components(spark):
    rows = [(1, []), (2, [4]), (3, [1, 7, 7]), (4, [0, 2, 2, 0])]
    padded_rows = [
        (vec_id, vector + [0] * (4 - len(vector))) for vec_id, vector in rows
    ]
    assert_whitening_matches_svd(
        whitening_report(embeddings(spark, rows)), padded_rows, 2
    )


def test_model_fitted_on_floats_transforms_unseen_vectors(spark):
    invalid_rows = [(3, [float("nan")]), (4, [float("inf")]), (5, [None]), (6, None)]
    model = fit_whitening(
        embeddings(spark, [(1, [0.5]), (2, [4.5]), *invalid_rows], "float")
    )
    unseen_df = embeddings(spark, [(7, [6.5, 99.0]), (8, []), *invalid_rows], "double")
    assert_rows_approx_equal(
        whiten(unseen_df, model).selectExpr("vec_id", "embedding[0]", "deviation"),
        [(7, 2.0, None), (8, -1.25, None)],
    )


def test_repeated_eigenvalues_give_identity_covariance(spark):
    report_df = whitening_report(
        embeddings(spark, enumerate([[1, 0], [-1, 0], [0, 1], [0, -1]]))
    )
    assert_rows_approx_equal(
        report_df.selectExpr("deviation", "explained", "identity_error"),
        [(16, 0.5, 0.0)] * 8,
    )


def test_deviation_is_exact_within_long_range_and_null_on_overflow(spark):
    for distance, deviation in [
        (3_037_000_499, 3_037_000_499**2),
        (3_037_000_500, None),
        (2**32, None),
    ]:
        report_df = whitening_report(embeddings(spark, [(1, [0]), (2, [distance])]))
        assert as_tuples(report_df.select("deviation")) == [(deviation,)] * 2


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, [])], [(1, [3, 4]), (2, [3, 4])]]
)
def test_zero_variance_input_yields_no_components(spark, rows):
    assert as_tuples(whitening_report(embeddings(spark, rows))) == []


def test_whitens_high_dimensional_vectors_up_to_max_dimensions(spark):
    rows = list(enumerate(np.random.default_rng(4).integers(-9, 9, (6, 1500)).tolist()))
    assert_whitening_matches_svd(whitening_report(embeddings(spark, rows)), rows, 5)
    with pytest.raises(PythonException, match="1500 dimensions"):
        fit_whitening(embeddings(spark, rows), max_dimensions=1000)


def test_job_output_has_identity_covariance(spark, sample_dir):
    whitened_df = jobs.whitened_embeddings(spark, sample_dir)
    matrix = np.array([vector for _, vector in as_tuples(whitened_df)])
    np.testing.assert_allclose(np.cov(matrix.T, bias=True), np.eye(32), atol=1e-12)
    assert identity_error(
        whitened_df.selectExpr(
            "vec_id", "transform(embedding, x -> 2 * x) AS embedding"
        )
    ) == pytest.approx(3)
