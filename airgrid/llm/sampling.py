"""Deterministic sampling based only on row values, so reruns and task retries produce the same results."""

from __future__ import annotations


def uniform(seed: int, *columns: str) -> str:
    """Return a SQL expression that hashes ``seed`` and ``columns`` to a uniform value in the open interval (0, 1)."""
    return f"((shiftrightunsigned(xxhash64({seed}, {', '.join(columns)}), 12) + 0.5D) / {1 << 52}D)"
