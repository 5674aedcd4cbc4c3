"""Character language models with interpolated Kneser-Ney smoothing (Chen and Goodman, 1998), in sorted hash arrays."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import numpy as np

from airgrid.llm.arrays import Ragged, TextBlock, map_characters, factorize

_SEPARATOR = ord(" ")
_RADIX = np.uint64(0x9E3779B97F4A7C15)

# Unigrams back off to a uniform distribution over roughly the number of letters in Unicode.
_LOG_UNIFORM = -17.0


def character_ngrams(block: TextBlock, order: int) -> tuple[np.ndarray, Ragged]:
    """Return a block's distinct n-grams as rows of code points, and each text as a list of indices into those rows.

    Letters are lower-cased and combining marks are preserved. Anything between or around words collapses to a single
    separator, so digits and punctuation are ignored. A text with no letters has no n-grams.
    """
    code_points = block.code_points()
    symbols = map_characters(code_points.values, _encode_character, np.int32)
    has_letter = code_points.holding(symbols > _SEPARATOR).sums() > 0
    chars = Ragged.of_sizes(
        np.insert(np.abs(symbols), code_points.offsets[1:], _SEPARATOR),
        code_points.sizes + 1,
    )
    is_separator = chars.values == _SEPARATOR
    chars = chars.where(
        ~(is_separator & np.append(True, is_separator[:-1]))
        & np.repeat(has_letter, chars.sizes)
    )

    padded = np.insert(
        chars.values, np.repeat(chars.offsets[:-1], order - 1), _SEPARATOR
    ).view(np.uint32)
    window_starts = Ragged.of_sizes(padded, chars.sizes + order - 1).windows(order)
    windows = np.lib.stride_tricks.sliding_window_view(
        np.append(padded, np.zeros(order, np.uint32)), order
    )
    ngram_ids = factorize(_hashes(windows)[window_starts.values])
    distinct_starts = np.zeros(ngram_ids.max(initial=-1) + 1, np.int64)
    distinct_starts[ngram_ids] = window_starts.values
    return windows[distinct_starts], window_starts.holding(ngram_ids)


class CharacterModel:
    """A model of one language, estimated from ``ngrams`` (rows of code points, duplicates allowed) and ``counts``.

    Stores two hash-sorted lookup tables per order: observed n-grams with their interpolated log probabilities, and
    observed contexts with their log backoff weights.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray) -> None:
        # Lower orders use continuation counts: the number of distinct characters observed before each n-gram.
        levels = []
        while ngrams.shape[1]:
            keys, first_indices, ngram_ids = np.unique(
                _hashes(ngrams), return_index=True, return_inverse=True
            )
            levels.append((keys, ngrams[first_indices], np.bincount(ngram_ids, counts)))
            ngrams = ngrams[first_indices, 1:]
            counts = np.ones(len(first_indices))

        self._tables = []
        for keys, ngrams, counts in reversed(levels):
            num_singletons = (counts == 1).sum()
            num_doubletons = (counts == 2).sum()
            discount = (num_singletons + 1) / (num_singletons + 2 * num_doubletons + 2)
            contexts, context_ids = np.unique(
                _hashes(ngrams[:, :-1]), return_inverse=True
            )
            totals = np.bincount(context_ids, counts)
            backoff = discount * np.bincount(context_ids) / totals
            lower_order_probs = np.exp2(self.log_probabilities(ngrams[:, 1:]))
            probs = (counts - discount) / totals[context_ids] + backoff[
                context_ids
            ] * lower_order_probs
            self._tables.append(
                (
                    keys,
                    np.float32(np.log2(probs)),
                    contexts,
                    np.float32(np.log2(backoff)),
                )
            )

    def log_probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the log2 probability of each n-gram's last character given the preceding characters."""
        result = np.zeros(len(ngrams))
        rows = np.arange(len(ngrams))
        for keys, log_probs, contexts, log_backoff in reversed(
            self._tables[: ngrams.shape[1]]
        ):
            is_seen, values = _lookup_sorted(keys, log_probs, _hashes(ngrams))
            result[rows] += values
            rows, ngrams = rows[~is_seen], ngrams[~is_seen]
            result[rows] += _lookup_sorted(
                contexts, log_backoff, _hashes(ngrams[:, :-1])
            )[1]
            ngrams = ngrams[:, 1:]
        result[rows] += _LOG_UNIFORM
        return result


def cross_entropies(
    block: TextBlock, models: Sequence[CharacterModel], order: int
) -> np.ndarray:
    """Return bits per character for each text (rows) under each model (columns); NaN for texts with no letters."""
    ngrams, ngram_ids = character_ngrams(block, order)
    total_bits = np.empty((len(block), len(models)))
    for column, model in enumerate(models):
        total_bits[:, column] = -ngram_ids.holding(
            model.log_probabilities(ngrams).take(ngram_ids.values)
        ).sums()
    return total_bits / np.where(ngram_ids.sizes > 0, ngram_ids.sizes, np.nan)[:, None]


def _encode_character(character: str) -> int:
    """Return the lower-case code point of a letter, the negated code point of a combining mark, or the separator."""
    if character.isalpha():
        return ord(character.lower()[0])
    return (
        -ord(character)
        if unicodedata.category(character).startswith("M")
        else _SEPARATOR
    )


def _hashes(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes += column
        hashes *= _RADIX
    return hashes


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search the sorted ``keys`` and return a match mask and each query key's value (0 if missing)."""
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    is_found = keys[indices] == query_keys
    return is_found, values[indices] * is_found
