"""A Spark SQL Bloom filter that drops most non-matching rows at scan time, before a join shuffles them.

Spark only injects a runtime filter when the keys come from a small, selective scan. This filter is register-blocked
(Putze, Sanders and Singler, WEA 2007): all bits for a key are in one 64-bit word, so a probe is one array access.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airgrid.functions.sql import exprs
from airgrid.sources.scratch import materialize, materialize_with_totals

_KEYS_PER_WORD = 4
_BITS_PER_KEY = 5
_WORDS_PER_BLOCK = 1024


class BloomFilter:
    """A Bloom filter over the single column of ``keys``, with a false positive rate of about 1 in 250.

    The filter is sent to every task and is capped at ``max_bytes``. Beyond that capacity the false positive rate rises.
    """

    def __init__(self, keys: DataFrame, max_bytes: int = 16 << 20) -> None:
        hashes, totals = materialize_with_totals(
            keys.selectExpr("xxhash64(*) AS hash").distinct(), keys="count(*)"
        )
        self._size = max(min(-(-totals["keys"] // _KEYS_PER_WORD), max_bytes // 8), 1)
        masks = hashes.selectExpr(
            f"{self._word('hash')} AS word", f"{_bit_mask('hash')} AS bits"
        )
        self._words = materialize(
            masks.union(keys.sparkSession.range(self._size).selectExpr("int(id)", "0L"))
            .groupBy("word")
            .agg(*exprs("bit_or(bits) AS bits"))
            .groupBy(*exprs(f"word DIV {_WORDS_PER_BLOCK} AS block"))
            .agg(*exprs("sort_array(collect_list(struct(word, bits))).bits AS words"))
            .selectExpr(
                "flatten(sort_array(collect_list(struct(block, words))).words) AS words"
            )
        )

    def admits(self, key: str) -> Column:
        """Return a non-null membership predicate for the expression ``key``, which must match the keys' data type."""
        word_index, mask = exprs(
            self._word(f"xxhash64({key})"), _bit_mask(f"xxhash64({key})")
        )
        return F.get(self._words.scalar(), word_index).bitwiseAND(mask).eqNullSafe(mask)

    def _word(self, hash_expr: str) -> str:
        return f"int(shiftrightunsigned({hash_expr}, 32) % {self._size})"


def _bit_mask(hash_expr: str) -> str:
    """Return SQL for a key's bit mask. Each bit position comes from a separate six bits of the hash's lower half."""
    positions = (
        f"int(shiftrightunsigned({hash_expr}, {6 * bit}) & 63)"
        for bit in range(_BITS_PER_KEY)
    )
    return f"({' | '.join(f'shiftleft(1L, {position})' for position in positions)})"
