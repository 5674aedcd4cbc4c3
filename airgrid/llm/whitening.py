"""PCA whitening: project embeddings onto their principal axes and scale each axis to unit variance.

The covariance matrix is never computed. Each task reduces its centred rows, block by block, to the R factor of their
QR decomposition, and a tree reduction merges these into a single R factor (TSQR; Demmel et al., 2012). It has the same
singular values and right singular vectors as the centred data, and its size depends only on the vector dimension.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrid.functions.sql import exprs
from airgrid.llm import bidiagonal
from airgrid.llm.arrays import Ragged
from airgrid.sources.scratch import materialize_with_totals, scratch_scope

# Maximum total size of the R factors collected to the driver, unless a single factor is larger.
_SENT_BYTES = 64 << 20


class WhiteningModel(NamedTuple):
    """Parameters fitted on ``count`` vectors: the ``mean``, unit ``directions`` as columns, and their variances.

    Variances are population variances, in descending order. Each direction's largest-magnitude entry is positive.
    """

    count: int
    mean: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float


def fit_whitening(
    rows: DataFrame,
    column: str = "embedding",
    components: int | None = None,
    fan_in: int = 64,
) -> WhiteningModel:
    """Fit up to ``components`` principal directions (all by default) on the valid vectors in ``column``.

    A vector is valid unless it is null or contains a null or non-finite entry. If valid vectors differ in length, only
    the most common length is used, with ties going to the longest. Rows are not deduplicated. Directions whose variance
    is within rounding error cannot be whitened and are dropped, so empty or constant input yields no directions.
    Directions with equal variances form an arbitrary orthonormal basis of their subspace.

    Each task, and the driver, merges at most about ``fan_in`` R factors. For high-dimensional vectors, the factors are
    merged on the executors until they total at most 64 MB or only one remains.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    vectors = rows.select(F.col(column).cast("array<double>").alias("vector"))
    count, mean = _count_and_mean(vectors)
    r_factor = _tree_qr_factor(vectors, mean, fan_in) if len(mean) else np.zeros((0, 0))
    if not r_factor.any():
        return WhiteningModel(count, mean, np.zeros((len(mean), 0)), np.zeros(0), 0.0)

    scale = np.abs(r_factor).max()
    diagonal, superdiagonal, right_basis = bidiagonal.bidiagonalise(r_factor / scale)
    sigma_squared = bidiagonal.squared_singular_values(diagonal, superdiagonal)
    variances = sigma_squared * (scale**2 / count)
    tolerance = (
        4
        * len(mean)
        * bidiagonal.EPSILON
        * (np.sqrt(variances[0]) + np.abs(mean).max())
    )
    selected = np.flatnonzero(variances > tolerance**2)[:components]
    directions = right_basis @ bidiagonal.right_singular_vectors(
        diagonal, superdiagonal, sigma_squared[selected]
    )
    directions *= np.sign(directions[np.abs(directions).argmax(axis=0), selected])
    return WhiteningModel(
        count, mean, directions, variances[selected], float(variances.sum())
    )


def whiten(
    rows: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add a ``whitened`` column with one entry per direction, or null for invalid vectors. Does not shuffle."""
    mean = model.mean
    projection = model.directions / np.sqrt(model.variances)

    def project(vectors: pa.Array) -> pa.Array:
        is_valid, matrix = _filter_valid_vectors(vectors, len(mean))
        whitened = Ragged.of_sizes(
            ((matrix - mean) @ projection).ravel(), is_valid * projection.shape[1]
        )
        return pc.if_else(is_valid, whitened.to_arrow(), None)

    # Marked nondeterministic only to stop Spark from evaluating the UDF again for a filter on its result.
    project_udf = F.arrow_udf(project, "array<double>").asNondeterministic()
    return rows.withColumn("whitened", project_udf(F.col(column).cast("array<double>")))


def identity_error(whitened: DataFrame, components: int) -> float:
    """Return the max absolute error between the identity and the covariance of the first ``components`` entries."""
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    errors = (
        f"abs(covar_pop(whitened[{i}], whitened[{j}]) - {i == j:d})" for i, j in pairs
    )
    return max(whitened.selectExpr(*errors).first()) if pairs else 0.0


def _count_and_mean(vectors: DataFrame) -> tuple[int, np.ndarray]:
    totals = (
        vectors.mapInArrow(_sum_by_length, "length int, count long, sums array<double>")
        .selectExpr("length", "count", "posexplode_outer(sums) AS (place, sum)")
        .groupBy("length", "place")
        .agg(*exprs("sum(count) AS count", "sum(sum) AS sum"))
        .groupBy("count", "length")
        .agg(
            *exprs(
                "array_compact(sort_array(collect_list(struct(place, sum))).sum) AS sums"
            )
        )
    )
    count, _, sums = totals.orderBy("count", "length", ascending=False).first() or (
        0,
        0,
        [],
    )
    return count, np.array(sums, np.float64) / count


def _tree_qr_factor(vectors: DataFrame, mean: np.ndarray, fan_in: int) -> np.ndarray:
    """Compute the R factor by tree reduction. The rows of R are vectors too, so every level uses the same reducer."""
    reduced = vectors.mapInArrow(partial(_reduce_qr, centre=mean), vectors.schema)
    max_driver_factors = min(max(_SENT_BYTES // (mean.nbytes * len(mean)), 1), fan_in)
    with scratch_scope(vectors.sparkSession):
        while True:
            factors, totals = materialize_with_totals(
                reduced, triangles=f"count(*) DIV {len(mean)}"
            )
            if totals["triangles"] <= max_driver_factors:
                (merged_batch,) = _reduce_qr(
                    factors.toArrow().to_batches(), np.zeros_like(mean)
                )
                return _filter_valid_vectors(merged_batch["vector"], len(mean))[1]
            repartitioned = factors.repartition(-(-totals["triangles"] // fan_in))
            reduced = repartitioned.mapInArrow(
                partial(_reduce_qr, centre=np.zeros_like(mean)), vectors.schema
            )


def _filter_valid_vectors(
    vectors: pa.Array, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the vectors with ``length`` entries, all finite, and a matrix with those vectors as rows."""
    is_valid = pc.fill_null(pc.list_value_length(vectors), -1).to_numpy() == length
    entries = vectors.filter(is_valid).flatten().to_numpy(zero_copy_only=False)
    matrix = entries.reshape(is_valid.sum(), length)
    is_finite = np.isfinite(matrix).all(axis=1)
    is_valid[is_valid] = is_finite
    return is_valid, matrix[is_finite]


def _sum_by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for length in (
            pc.list_value_length(batch["vector"]).drop_null().unique().to_pylist()
        ):
            _, matrix = _filter_valid_vectors(batch["vector"], length)
            if len(matrix):
                # NumPy uses pairwise summation on contiguous columns, which limits rounding error in large batches.
                sums = Ragged.of_sizes(
                    np.asfortranarray(matrix).sum(axis=0), [length]
                ).to_arrow()
                yield pa.record_batch(
                    {
                        "length": pa.array([length], pa.int32()),
                        "count": [len(matrix)],
                        "sums": sums,
                    }
                )


def _centred_blocks(
    batches: Iterator[pa.RecordBatch], centre: np.ndarray
) -> Iterator[list[np.ndarray]]:
    """Buffer centred rows into blocks of at least ``len(centre)``, since each block refactorizes the whole R factor."""
    buffer = []
    for batch in batches:
        buffer.append(_filter_valid_vectors(batch["vector"], len(centre))[1] - centre)
        if sum(map(len, buffer)) >= len(centre):
            yield buffer
            buffer = []
    if buffer:
        yield buffer


def _reduce_qr(
    batches: Iterator[pa.RecordBatch], centre: np.ndarray
) -> Iterator[pa.RecordBatch]:
    r_factor = np.zeros((len(centre), len(centre)))
    for block in _centred_blocks(batches, centre):
        r_factor = np.linalg.qr(np.vstack([r_factor, *block]), mode="r")
    yield pa.record_batch(
        {
            "vector": Ragged.of_sizes(
                r_factor.ravel(), [len(centre)] * len(centre)
            ).to_arrow()
        }
    )
