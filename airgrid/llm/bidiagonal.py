"""Singular values and right singular vectors of a small square matrix, using the bidiagonal qd algorithms.

The Gram matrix is never formed, so small singular values stay accurate in the presence of large ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, islice

import numpy as np

EPSILON = float(np.finfo(np.float64).eps)

# Relative offset that moves a shift far enough from a cluster to avoid favouring any one of its values.
_CLUSTER_SHIFT_OFFSET = 64 * EPSILON
_RESIDUAL_TOLERANCE = 1024 * EPSILON


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the diagonal and superdiagonal of ``U.T @ matrix @ V``, and ``V``, by Householder bidiagonalisation."""
    work = np.array(matrix, np.float64)
    right = np.eye(len(matrix))
    for step in range(len(work) - 1):
        normal = _householder_vector(work[step:, step])
        work[step:, step:] -= np.outer(2 * normal, normal @ work[step:, step:])
        normal = _householder_vector(work[step, step + 1 :])
        for rows in (work[step:], right):
            rows[:, step + 1 :] -= np.outer(rows[:, step + 1 :] @ normal, 2 * normal)
    return np.diag(work), np.diag(work, 1), right


def squared_singular_values(
    diagonal: np.ndarray, superdiagonal: np.ndarray
) -> np.ndarray:
    """Return the squared singular values of a bidiagonal matrix in descending order.

    Uses dqds (Fernando and Parlett, 1994) for high relative accuracy. Each sweep subtracts a shift from all values
    while keeping the smallest positive, so that it quickly deflates at the end of the block.
    """
    converged = []
    blocks = [((diagonal**2).tolist(), (superdiagonal**2).tolist(), 0.0)]
    while blocks:
        q, e, total_shift = blocks.pop()
        pivots = [q[0]]
        while len(pivots) < len(q) and (
            off_diag := e[len(pivots) - 1]
        ) > EPSILON**2 * (total_shift + pivots[-1]):
            pivots.append(q[len(pivots)] * (pivots[-1] / (pivots[-1] + off_diag)))
        if (size := len(pivots)) < len(q):
            blocks.append((q[size:], e[size:], total_shift))
        if size == 1:
            converged.append(total_shift + q[0])
            continue
        # The pivots' reciprocals sum to the trace of the inverse, so this is a Newton step and cannot overshoot.
        shift = (
            (1 - 4 * size * EPSILON) / sum(1 / pivot for pivot in pivots)
            if min(pivots) > 0
            else 0.0
        )
        while (next_qe := _dqds_step(q[:size], e[: size - 1], shift)) is None:
            shift /= 2
        blocks.append((*next_qe, total_shift + shift))
    return np.sort(converged)[::-1]


def right_singular_vectors(
    diagonal: np.ndarray, superdiagonal: np.ndarray, eigenvalues: np.ndarray
) -> np.ndarray:
    """Return orthonormal right singular vectors, as columns, for positive ``eigenvalues`` (squared singular values).

    A single twisted factorisation (Parlett and Dhillon, 1997) gives the vector of an isolated value. Values that are
    equal to working precision would all get the same vector, so other twist indices are tried for them. Candidates are
    scored by their residual divided by the norm of their component orthogonal to the vectors already computed.
    """
    basis = np.zeros((len(diagonal), 0))
    for eigenvalue in eigenvalues.tolist():
        isolated = islice(
            _twisted_vectors(
                diagonal, superdiagonal, eigenvalue, np.zeros(len(diagonal))
            ),
            1,
        )
        cluster_shift = eigenvalue * (1 + _CLUSTER_SHIFT_OFFSET)
        gaps = eigenvalues[: basis.shape[1]] - cluster_shift
        explained = basis**2 @ np.divide(
            1, gaps, out=np.zeros_like(gaps), where=gaps != 0
        )
        best_vector, min_error = None, np.inf
        for vector, residual in chain(
            isolated,
            _twisted_vectors(diagonal, superdiagonal, cluster_shift, explained),
        ):
            for _ in range(2):
                vector = vector - basis @ (basis.T @ vector)
            norm = np.linalg.norm(vector)
            if (
                norm
                and (error := (residual / eigenvalue + _CLUSTER_SHIFT_OFFSET) / norm)
                < min_error
            ):
                best_vector, min_error = vector / norm, error
            if min_error <= _RESIDUAL_TOLERANCE:
                break
        basis = np.column_stack([basis, best_vector])
    return basis


def _householder_vector(vector: np.ndarray) -> np.ndarray:
    """Return the unit normal that reflects ``vector`` onto the first axis, or zeros if it is already on that axis."""
    if not vector[1:].any():
        return np.zeros_like(vector)
    normal = vector / np.abs(vector).max()
    normal[0] += np.copysign(np.linalg.norm(normal), normal[0])
    return normal / np.linalg.norm(normal)


def _dqds_step(
    q: list[float], e: list[float], shift: float
) -> tuple[list[float], list[float]] | None:
    """Apply one differential qd step. Return None if rounding error has made the shift too large."""
    new_q, new_e, pivot = [], [], q[0] - shift
    for off_diag, next_q in zip(e, q[1:]):
        if pivot < 0:
            return None
        new_q.append(pivot + off_diag)
        new_e.append(next_q * (off_diag / new_q[-1]))
        pivot = next_q * (pivot / new_q[-1]) - shift
    return ([*new_q, pivot], new_e) if pivot >= 0 else None


def _twisted_vectors(
    diagonal: np.ndarray, superdiagonal: np.ndarray, shift: float, explained: np.ndarray
) -> Iterator[tuple[np.ndarray, float]]:
    """Factor ``B.T @ B - shift * I`` from both ends and yield a unit vector and its residual for each twist index.

    The reciprocal of a twist pivot is the corresponding diagonal entry of the inverse. Indices are visited in
    descending order of how much of that entry is not ``explained`` by the vectors already computed.
    """
    q = diagonal**2
    e = superdiagonal**2
    last = len(diagonal) - 1
    tiny = EPSILON**2 * shift
    from_top = np.full(last + 1, -shift)
    from_bottom = np.full(last + 1, q[last] - shift)
    top_pivots = np.empty(last)
    bottom_pivots = np.empty(last)
    for row in range(last):
        top_pivots[row] = q[row] + from_top[row] or tiny
        from_top[row + 1] = from_top[row] * e[row] / top_pivots[row] - shift
    for row in reversed(range(last)):
        bottom_pivots[row] = e[row] + from_bottom[row + 1] or tiny
        from_bottom[row] = (
            q[row] * (from_bottom[row + 1] / bottom_pivots[row] if e[row] else 1)
            - shift
        )
    # Near a zero pivot both terms are very large, so their sum may be small purely due to cancellation.
    twist_pivots = from_top + from_bottom + shift
    twist_pivots += np.copysign(
        EPSILON * (np.abs(from_top) + np.abs(from_bottom)) + tiny, twist_pivots
    )

    coupling = -diagonal[:-1] * superdiagonal
    for twist in np.argsort(-np.abs(1 / twist_pivots - explained), kind="stable"):
        above_twist = np.cumprod((coupling / top_pivots)[:twist][::-1])[::-1]
        vector = np.concatenate(
            [above_twist, [1.0], np.cumprod((coupling / bottom_pivots)[twist:])]
        )
        norm = np.linalg.norm(vector)
        yield vector / norm, abs(twist_pivots[twist]) / norm
