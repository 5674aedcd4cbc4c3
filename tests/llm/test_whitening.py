"""Test the qd solver against LAPACK and known values, and the whitening query against a NumPy reference."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from airgrid.llm import whitening
from airgrid.llm.bidiagonal import (
    bidiagonalise,
    right_singular_vectors,
    squared_singular_values,
)
from airgrid.llm.queries import whitened_embeddings
from airgrid.llm.whitening import fit_whitening, identity_error, whiten
from tests.llm.corpus import table, with_clashing_columns
from tests.rows import session_settings, values

SCHEMA = "vec_id long, embedding array<float>"
INVALID_EMBEDDINGS = [
    None,
    [None] * 12,
    [math.nan] + [0.0] * 11,
    [1.0] * 11 + [-math.inf],
]
SPECTRA = {
    "one": [3.0],
    "spread": np.linspace(1, 2, 64),
    "graded": np.logspace(0, -10, 30),
    "equal": np.ones(40),
    "clustered": np.concatenate(
        [1 + np.arange(10) * gap for gap in (1e-15, 1e-13, 1e-9)]
    ),
    "paired": np.repeat([5.0, 2.0, 1.0], 2),
    "singular": [2.0, 1.0, 0.0, 0.0, 0.0],
}


def make_matrix_with_spectrum(
    singular_values, num_rows: int, seed: int = 0
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    num_cols = len(singular_values)
    left, right = (
        np.linalg.qr(rng.standard_normal((dim, num_cols)))[0]
        for dim in (num_rows, num_cols)
    )
    return left * singular_values @ right


@pytest.mark.parametrize("is_rotated", [True, False])
@pytest.mark.parametrize("name", SPECTRA)
def test_solver_recovers_singular_values_and_vectors(name, is_rotated):
    expected = np.sort(SPECTRA[name])[::-1]
    matrix = (
        make_matrix_with_spectrum(expected, len(expected))
        if is_rotated
        else np.diag(SPECTRA[name])
    )
    diagonal, upper, right = bidiagonalise(matrix)
    squared_values = squared_singular_values(diagonal, upper)
    assert np.sqrt(squared_values) == pytest.approx(expected, abs=1e-13)

    squared_values = squared_values[expected > 0]
    vectors = right @ right_singular_vectors(diagonal, upper, squared_values)
    assert vectors.T @ vectors == pytest.approx(np.eye(len(squared_values)), abs=1e-13)
    assert matrix.T @ (matrix @ vectors) == pytest.approx(
        vectors * squared_values, abs=1e-11
    )


def test_solver_handles_sparse_matrices_with_zero_pivots():
    rng = np.random.default_rng(0)
    for size in rng.integers(2, 9, 2000):
        matrix = np.diag(rng.choice([1.0, 2.0], size)) + np.diag(
            rng.choice([0, 1e-17, 1e-9, 1], size - 1), 1
        )
        matrix = (
            matrix
            if size % 2
            else rng.integers(-1, 2, (size, size)) * rng.choice([0, 0.5], (size, size))
        )
        diagonal, upper, right = bidiagonalise(matrix)
        squared_values = squared_singular_values(diagonal, upper)
        squared_values = squared_values[squared_values > 1e-20]
        vectors = right @ right_singular_vectors(diagonal, upper, squared_values)
        assert np.allclose(
            matrix.T @ (matrix @ vectors), vectors * squared_values, rtol=0, atol=1e-10
        )


def test_tiny_bidiagonal_singular_values_retain_relative_accuracy():
    diagonal = (
        np.logspace(0, -60, 13)[[3, 12, 0, 7, 1, 9, 2, 11, 4, 8, 5, 10, 6]] ** 0.25
    )
    upper = np.full(12, 0.5)
    squared_values = squared_singular_values(diagonal, upper)
    assert squared_values[-1] < 1e-100
    assert np.log(squared_values).sum() == pytest.approx(
        2 * np.log(diagonal).sum(), abs=1e-11
    )


@pytest.mark.parametrize("fan_in", [64, 2])
def test_whitens_low_variance_directions_of_ill_conditioned_data(spark, fan_in):
    matrix = make_matrix_with_spectrum(np.logspace(2, -7, 6), 500) + 3
    df = table(spark, "embedding array<double>", zip(matrix.tolist())).repartition(5)
    model = fit_whitening(df, fan_in=fan_in)
    expected = np.linalg.svd(matrix - matrix.mean(axis=0), compute_uv=False) ** 2 / 500
    assert model.variances == pytest.approx(expected, rel=1e-5, abs=0)
    assert identity_error(whiten(df, model), 6) < 1e-5


def test_small_batches_are_buffered_until_row_count_reaches_dimension():
    matrix = make_matrix_with_spectrum(np.linspace(1, 2, 8), 23)
    batches = pa.table({"vector": matrix.tolist()}).to_batches(max_chunksize=3)
    assert [
        sum(map(len, block))
        for block in whitening._centred_blocks(batches, np.zeros(8))
    ] == [9, 9, 5]


def test_triangular_factors_too_large_to_collect_are_merged_on_executors(
    spark, monkeypatch
):
    matrix = make_matrix_with_spectrum(np.linspace(1, 5, 20), 333)
    df = table(spark, "embedding array<double>", zip(matrix.tolist())).repartition(5)
    original_to_arrow = type(df).toArrow
    collected_tables = []

    def spy_to_arrow(factors_df):
        collected_tables.append(original_to_arrow(factors_df))
        return collected_tables[-1]

    monkeypatch.setattr(type(df), "toArrow", spy_to_arrow)
    monkeypatch.setattr(whitening, "_SENT_BYTES", 1000)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        model = fit_whitening(df)
    assert list(map(len, collected_tables)) == [20]
    assert model.variances == pytest.approx(
        np.linalg.eigvalsh(np.cov(matrix.T, bias=True))[::-1], rel=1e-12
    )


def test_handles_invalid_embeddings_and_column_name_collisions(spark):
    valid_vectors = [
        [1.0, 0.0, 7.0],
        [-1.0, 0.0, 7.0],
        [0.0, 1.0, 7.0],
        [0.0, -1.0, 7.0],
    ] * 2
    vectors = [*valid_vectors, *INVALID_EMBEDDINGS, [], [1.0], [math.inf, 0.0, 0.0]]
    df = with_clashing_columns(
        table(spark, SCHEMA, [(None, vector) for vector in vectors])
    )
    df = df.selectExpr("*", "1 AS vector", "1 AS whitened")
    model = fit_whitening(df)
    assert (model.count, model.variances.tolist()) == (8, pytest.approx([0.5, 0.5]))
    whitened_df = whiten(df, model)
    assert (whitened_df.columns, values(whitened_df, "size(whitened)")) == (
        df.columns,
        [None] * 7 + [2] * 8,
    )
    assert identity_error(whitened_df, 2) < 1e-14


@pytest.mark.parametrize("vectors", [[], [[], *INVALID_EMBEDDINGS], [[0.1, 0.7]] * 3])
def test_zero_variance_input_yields_no_components(spark, tmp_path, vectors):
    table(spark, SCHEMA, enumerate(vectors)).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_query_matches_covariance_eigendecomposition(spark, tmp_path):
    matrix = np.float32(make_matrix_with_spectrum(np.linspace(1, 9, 12), 200))[
        np.arange(230) % 200
    ]
    table(
        spark, SCHEMA, enumerate([*matrix.tolist(), *INVALID_EMBEDDINGS])
    ).write.parquet(str(tmp_path / "embeddings.parquet"))
    actual = (
        whitened_embeddings(spark, str(tmp_path))
        .orderBy("vec_id", "component")
        .toArrow()
        .to_pydict()
    )

    quantised = np.floor(1024 * np.float64(matrix)).astype(np.int64) + 100_000
    centred = quantised - quantised.mean(axis=0)
    variances, eigenvectors = np.linalg.eigh(centred.T @ centred / 230)
    expected = (centred @ eigenvectors / np.sqrt(variances))[:, :-9:-1]
    whitened = np.reshape(actual["whitened"], (230, 8))
    assert whitened == pytest.approx(
        expected * np.sign((expected * whitened).sum(axis=0)), abs=1e-10
    )
    assert actual["explained"][:8] == pytest.approx(
        variances[:-9:-1] / variances.sum(), rel=1e-12
    )
    assert (
        actual["deviation"][::8]
        == ((230 * quantised - quantised.sum(axis=0)) ** 2).sum(axis=1).tolist()
    )
    assert (actual["component"][:9], set(actual["n"])) == ([*range(1, 9), 1], {230})
    assert max(actual["identity_error"]) < 1e-12
