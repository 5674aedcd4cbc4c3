"""Test line deduplication and its SQL helpers against a reference edit distance implementation."""

from __future__ import annotations

import random

import pytest

from airgrid.llm.edit_sql import char_count_signature, within_edits
from airgrid.llm.line_dedup import remove_repeated_lines
from airgrid.llm.queries import deduplicated_lines, read_table
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    table,
    with_clashing_columns,
    split_words,
)
from tests.rows import values


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    if max_edits < abs(len(left) - len(right)):
        return False
    first_mismatch = next(
        (pos for pos, (a, b) in enumerate(zip(left, right)) if a != b), None
    )
    edit_offsets = ((1, 1), (0, 1), (1, 0))
    return first_mismatch is None or any(
        is_within_edit_distance(
            left[first_mismatch + a :], right[first_mismatch + b :], max_edits - 1
        )
        for a, b in edit_offsets
    )


def mutate_line(
    line: str, rng: random.Random, num_edits: int, alphabet: str = "ab é😀"
) -> str:
    for _ in range(num_edits):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos] + rng.choice(["", *alphabet]) + line[pos + rng.randint(0, 1) :]
        )
    return line


def dedup_lines_brute_force(
    rows: list[tuple], max_edits: int = 2, min_chars: int = 16
) -> list[tuple]:
    seen_by_length, deduped_rows = {}, []
    for doc_id, text in sorted(rows):
        retained_lines = []
        for line in text.split("\n"):
            lengths = range(
                max(len(line) - max_edits, min_chars), len(line) + max_edits + 1
            )
            candidates = (
                candidate
                for length in lengths
                for candidate in seen_by_length.get(length, ())
                if len(line) >= min_chars
            )
            is_duplicate = line in seen_by_length.get(len(line), ()) or any(
                is_within_edit_distance(line, candidate, max_edits)
                for candidate in candidates
            )
            retained_lines += [] if is_duplicate and split_words(line) else [line]
            seen_by_length.setdefault(len(line), set()).update(
                [line] if split_words(line) else []
            )
        deduped_rows.append((doc_id, "\n".join(retained_lines)))
    return deduped_rows


@pytest.mark.parametrize("max_edits", [0, 1, 2, 5])
def test_bit_parallel_distance_and_char_count_signature_agree_with_reference(
    spark, max_edits
):
    rng = random.Random(max_edits)
    lines = (
        "".join(rng.choices("ab😀", [9, 9, 1], k=rng.choice([0, 1, 3, 6, 12, 90])))
        for _ in range(3000)
    )
    pairs = [
        (line, mutate_line(line, rng, rng.randint(0, 2 * max_edits + 2), "ab"))
        for line in lines
    ]
    pairs = [pair for pair in pairs if abs(len(pair[0]) - len(pair[1])) <= max_edits]
    result_df = table(spark, "a string, b string", pairs).selectExpr(
        "*", f"{within_edits('a', 'b', max_edits)} AS close"
    )
    assert values(result_df, "a", "b", "close") == sorted(
        (a, b, is_within_edit_distance(a, b, max_edits)) for a, b in pairs
    )
    signature_distance_sql = f"bit_count(({char_count_signature('a')}) ^ ({char_count_signature('b')})) + abs(length(a) - length(b))"
    assert result_df.where(
        f"close AND {signature_distance_sql} > {2 * max_edits}"
    ).isEmpty()


@pytest.mark.parametrize(
    ("max_edits", "min_chars", "crowd"),
    [(1, 16, 1000), (2, 16, 1000), (3, 1, 1000), (2, 16, 5)],
)
def test_line_dedup_matches_brute_force(spark, max_edits, min_chars, crowd):
    rng = random.Random(max_edits)
    base_lines = [
        generate_text(length, 60)[:length]
        for length in [*range(1, 60), 95, 96, 97, 191, 192, 193]
    ]
    lines = [
        *(
            mutate_line(rng.choice(base_lines), rng, rng.randint(0, 2 * max_edits))
            for _ in range(900)
        ),
        *(
            f"Posted on day {rng.randrange(10**5)} in the made-up forum"
            for _ in range(120)
        ),
        *(
            f"{generate_text(1, 12)} {mutate_line(generate_text(i // 2, 5), rng, 2)}"
            for i in range(120)
        ),
        *(mutate_line(generate_text(2, 14), rng, 3) for _ in range(200)),
    ]
    rng.shuffle(lines)
    rows = [(doc_id, "\n".join(lines[doc_id::150])) for doc_id in range(150)]
    deduped_df = remove_repeated_lines(
        documents(spark, rows), max_edits, min_chars, crowd
    )
    assert values(deduped_df, "doc_id", "text") == dedup_lines_brute_force(
        rows, max_edits, min_chars
    )


def test_numbered_template_lines_match_brute_force(spark):
    numbers = random.Random(1).sample(range(30_000), 800)
    rows = [
        (doc_id, f"Posted on day {number} in the made-up forum")
        for doc_id, number in enumerate(numbers)
    ]
    assert values(
        remove_repeated_lines(documents(spark, rows), crowd=100), "doc_id", "text"
    ) == dedup_lines_brute_force(rows)


def test_handles_edge_case_rows(spark):
    long_text = generate_text(4, 300_000)
    extra_rows = [
        (9100, f"Yes.\n\nYes.\nYes!\n\n{generate_text(1, 60)}\r\n"),
        (9101, f"{long_text[:99]}{long_text[100:]}\nend"),
    ]
    extra_rows.append((9102, "Yes."))
    deduped_df = remove_repeated_lines(
        with_clashing_columns(documents(spark, [*make_edge_case_rows(), *extra_rows]))
    )
    expected_unchanged = [
        (doc_id, text, 0 if text is None else text.count("\n") + 1, [])
        for doc_id, text in make_edge_case_rows()
    ]
    expected_changed = [
        (9100, "Yes.\n\nYes!\n\n", 7, [2, 5]),
        (9101, "end", 2, [0]),
        (9102, "", 1, [0]),
    ]
    assert values(
        deduped_df, "doc_id", "text", "n_lines", "removed_lines"
    ) == sort_rows([*expected_unchanged, *expected_changed])


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []


def test_deduplicated_lines_matches_brute_force_on_sample_data(spark, sample_data):
    data_dir = str(sample_data / "sf0.001")
    expected = dedup_lines_brute_force(
        values(read_table(spark, data_dir, "documents"), "doc_id", "text")
    )
    assert values(deduplicated_lines(spark, data_dir), "doc_id", "text") == expected
