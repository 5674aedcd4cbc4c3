"""Tests for the flat-array representation of text."""

from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from airgrid.llm.arrays import iter_text_blocks
from tests.llm.corpus import make_text_block, split_words


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("ab\x00é \n", max_size=40), max_size=6))
def test_word_hashes_match_iff_words_are_equal(texts):
    word_hashes = make_text_block(texts).words()
    words = [word for text in texts for word in split_words(text)]
    assert word_hashes.sizes.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(words, word_hashes.values)))
        == len(set(words))
        == len(set(word_hashes.values))
    )


def test_long_word_hashes_depend_on_all_bytes_and_their_order():
    words = [
        "a" * 999 + "b",
        "a" * 999 + "c",
        "x" * 8 + "y" * 8 + "z" * 8,
        "x" * 8 + "z" * 8 + "y" * 8,
    ]
    assert len(set(make_text_block(words).words().values)) == 4


def test_ngrams_do_not_cross_text_boundaries():
    bigrams = make_text_block(["a b c", "a", "", "b c"]).words().grams(2)
    assert bigrams.sizes.tolist() == [2, 0, 0, 1]
    assert bigrams.values[1] == bigrams.values[2] != bigrams.values[0]


def test_blocks_cover_all_rows_in_order():
    texts = ["x" * 700_000, None, "y" * 3_000_000, *["z"] * 5000]
    blocks = [block for _, block in iter_text_blocks(pa.array(texts))]
    assert len(blocks) > 3
    assert [text for block in blocks for text in block.texts.to_pylist()] == [
        text or "" for text in texts
    ]
