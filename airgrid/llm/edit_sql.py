"""SQL expressions that check whether two strings are within a small character-level edit distance."""

from __future__ import annotations

# Characters tracked by the count signature: space, digits and the most common Latin letters.
_COUNTED_CHARS = " 0123456789etaoinsrhldcumfpgwybv"

# The two-bit Gray codes of 3, 2, 1 and 0.
_GRAY_CODES = 0b10_11_01_00

# The widest band that fits a signed 64-bit word, with room for a carry.
MAX_SUPPORTED_EDITS = 30


def char_count_signature(text: str) -> str:
    """Gray-code selected character counts modulo 4, so inserting or deleting a character flips at most one bit."""
    counts = (
        f"octet_length({text}) - octet_length(replace({text}, '{char}'))"
        for char in _COUNTED_CHARS
    )
    gray_codes = (
        f"shiftright({_GRAY_CODES}L, 2 * (({count}) % 4)) & 3" for count in counts
    )
    return " | ".join(
        f"shiftleft({code}, {2 * index})" for index, code in enumerate(gray_codes)
    )


def common_affix_length(side: str, text_a: str, text_b: str, max_length: str) -> str:
    """Binary-search for the length of the common prefix (``left``) or suffix (``right``), up to ``max_length``."""
    candidate = "shared + shiftleft(1, bit)"
    return (
        f"aggregate(sequence(length(bin({max_length})) - 1, 0, -1), 0, (shared, bit) ->"
        f" if({candidate} <= {max_length} AND {side}({text_a}, {candidate}) = {side}({text_b}, {candidate}), {candidate}, shared))"
    )


def within_edits(text_a: str, text_b: str, max_edits: int) -> str:
    """Build a predicate that is true if the edit distance is at most ``max_edits``.

    The string lengths must differ by at most ``max_edits``. The common prefix and suffix do not affect the distance and
    are stripped first, which usually leaves only a word or two.
    """
    min_length = f"least(length({text_a}), length({text_b}))"
    trimmed_arrays = ", ".join(
        f"array_remove(split(substr({text}, head + 1, length({text}) - head - tail), ''), '')"
        for text in (text_a, text_b)
    )
    return _let(
        f"{_banded_distance('cores[0]', 'cores[1]', max_edits)} <= {max_edits}",
        head=common_affix_length("left", text_a, text_b, min_length),
        tail=common_affix_length("right", text_a, text_b, f"{min_length} - head"),
        cores=f"array({trimmed_arrays})",
    )


def _banded_distance(rows: str, columns: str, band: int) -> str:
    """Build SQL for the edit distance of two character arrays. Distances over ``band`` give some value above ``band``.

    Uses Myers's bit-vector algorithm on a diagonal band (Hyyrö, Nordic Journal of Computing 2003). Bit ``k`` of a
    word represents the row ``k - band`` below the current column's diagonal cell, and each step computes a full column
    of the band. The score is tracked along the diagonal that ends in the last cell, where it never decreases.
    """
    mask = f"{(1 << 2 * band + 1) - 1}L"
    match_bits = " | ".join(
        f"if(get({rows}, state.done + {bit - band}) = letter, {1 << bit}L, 0L)"
        for bit in range(2 * band + 1)
    )
    horizontal_positive = "(state.down | ~(level | state.up))"
    next_state = _let(
        "named_struct("
        f"'up', ((level & state.up) | ~(shiftright(level, 1) | {horizontal_positive})) & {mask},"
        f" 'down', shiftright(level, 1) & {horizontal_positive} & {mask},"
        f" 'score', state.score + 1 - getbit(level, {band} + size({rows}) - size({columns})),"
        " 'done', state.done + 1)",
        equal=match_bits,
        level="(((equal & state.up) + state.up) ^ state.up) | equal | state.down",
    )
    # Initial distances increase both above and below the first row, so the score can start on any diagonal.
    initial_state = (
        f"named_struct('up', {((1 << band + 1) - 1) << band}L, 'down', {(1 << band) - 1}L,"
        f" 'score', abs(size({rows}) - size({columns})), 'done', 0)"
    )
    return f"aggregate({columns}, {initial_state}, (state, letter) -> if(state.score > {band}, state, {next_state})).score"


def _let(body: str, **bindings: str) -> str:
    """Wrap ``body`` so that each of ``bindings`` is evaluated once. Later bindings may reference earlier ones."""
    for name, expression in reversed(bindings.items()):
        body = f"transform(array({expression}), {name} -> {body})[0]"
    return body
