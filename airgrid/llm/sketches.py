"""Shingle sets, MinHash LSH bands and odd sketches (Mitzenmacher, Pagh and Pham, WWW 2014)."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc

from airgrid.llm.arrays import Ragged, TextBlock, hash_integers

_SAFETY_DEVIATIONS = 5.5


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate criterion: Jaccard similarity of at least ``percent`` over shingles of ``shingle_words`` words.

    The other fields only control how candidate pairs are found. With the defaults, the probability that a pair shares
    no band is about 1e-6 exactly at the threshold and 2e-9 at 80% similarity.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 50
    band_samples: int = 5
    sketch_bits: int = 1024

    @property
    def samples(self) -> int:
        return self.bands * self.band_samples

    def shingle_sets(self, block: TextBlock) -> Ragged:
        """Return each ASCII-lowercased text's distinct 64-bit shingle hashes. Short texts are padded to one shingle."""
        words = TextBlock(pc.ascii_lower(block.texts)).words()
        pad_sizes = np.where(
            words.sizes > 0, np.maximum(self.shingle_words - words.sizes, 0), 0
        )
        padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_sizes), 0)
        return (
            Ragged.of_sizes(padded, words.sizes + pad_sizes)
            .grams(self.shingle_words)
            .distinct()
        )

    def minhash(self, sets: Ragged) -> np.ndarray:
        """Return one MinHash signature per set: each permutation's minimum, hashed with the permutation index."""
        elements = (sets.values >> np.uint64(32)).astype(np.uint32)
        is_nonempty = sets.sizes > 0
        starts = sets.offsets[:-1][is_nonempty]
        permuted = np.empty_like(elements)
        min_values = np.zeros((self.samples, len(is_nonempty)), np.int64)
        for i, multiplier in enumerate(
            hash_integers(np.arange(self.samples)).astype(np.uint32) | 1
        ):
            min_values[i, is_nonempty] = np.minimum.reduceat(
                np.multiply(elements, multiplier, out=permuted), starts
            )
        return hash_integers(min_values.T * self.samples + np.arange(self.samples))

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        return signatures.reshape(len(signatures), self.bands, self.band_samples).sum(
            axis=2
        )

    def odd_sketches(self, signatures: np.ndarray) -> np.ndarray:
        """Build bitmaps in which each sample flips one bit. Samples shared by two sets cancel out under XOR."""
        word, bit = np.divmod(signatures % np.uint64(self.sketch_bits), np.uint64(64))
        bitmaps = np.zeros((len(signatures), -(-self.sketch_bits // 64)), np.uint64)
        np.bitwise_xor.at(
            bitmaps,
            (np.arange(len(signatures))[:, None], word.astype(np.intp)),
            np.uint64(1) << bit,
        )
        return bitmaps

    def estimate(
        self, left_sketches: np.ndarray, right_sketches: np.ndarray
    ) -> np.ndarray:
        """Estimate the Jaccard similarity of each pair of sketches from the popcount of their XOR."""
        odd_fraction = (
            np.bitwise_count(left_sketches ^ right_sketches).sum(axis=1)
            / self.sketch_bits
        )
        symmetric_diff_size = (
            -self.sketch_bits
            / 2
            * np.log(np.maximum(1 - 2 * odd_fraction, 1 / self.sketch_bits))
        )
        return 1 - symmetric_diff_size / (2 * self.samples)

    @property
    def lowest_estimate(self) -> float:
        """The estimate below which a pair is pruned, far enough under the threshold that false negatives are negligible."""
        threshold = self.percent / 100
        load = 4 * self.samples * (1 - threshold) / self.sketch_bits
        sampling_variance = threshold * (1 - threshold) / self.samples
        sketch_variance = (
            self.sketch_bits
            * (math.exp(2 * load) - 1 - 2 * load)
            / (4 * self.samples) ** 2
        )
        return threshold - _SAFETY_DEVIATIONS * math.sqrt(
            sampling_variance + sketch_variance
        )
