"""A BM25 inverted index with batched block-max WAND search (Ding and Suel, SIGIR 2011)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airgrid.llm.arrays import Ragged

# Standard BM25 parameters: term frequency saturation and length normalisation.
_K1, _B = 1.2, 0.75

# Fixed-point scale. Impacts are quantised to integers so that bounds and scores sum exactly in any order.
_FULL_SCORE = 1 << 30


class CollectionStats(NamedTuple):
    """Collection statistics: entry count, mean length and document frequency (``holders``) of the sorted ``terms``."""

    entries: int
    mean_length: float
    terms: np.ndarray
    holders: np.ndarray


class Bm25Index:
    """An inverted index over all or part of a collection, where each entry is a list of term hashes.

    Each entry has its own threshold: the minimum score of a query that matches ``min_matches`` of its terms, counting
    duplicates. No such query is missed, however common the terms are. Impacts are fractions of that threshold.

    Postings are encoded as ``term * stride + entry``, so one sorted array holds all posting lists and a vectorised
    binary search advances any number of cursors. Each list ends with a sentinel posting past the last entry.
    """

    def __init__(
        self,
        entries: Ragged,
        min_matches: np.ndarray,
        stats: CollectionStats,
        block_size: int = 16,
    ) -> None:
        self.terms, term_ids = np.unique(entries.values, return_inverse=True)
        self.end = len(entries.sizes)
        self.stride = len(entries.sizes) + 1
        keys = term_ids * self.stride + entries.owners
        postings, posting_indices, term_freqs = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        posting_terms, entry_ids = np.divmod(postings, self.stride)

        doc_freqs = stats.holders[np.searchsorted(stats.terms, self.terms)]
        idf = np.log1p((stats.entries - doc_freqs + 0.5) / (doc_freqs + 0.5))
        relative_length = entries.sizes[entry_ids] / stats.mean_length
        weights = (
            idf[posting_terms]
            * term_freqs
            * (_K1 + 1)
            / (term_freqs + _K1 * (1 - _B + _B * relative_length))
        )

        match_weights = (weights / term_freqs)[posting_indices]
        sorted_weights = entries.holding(
            match_weights[np.lexsort((match_weights, entries.owners))]
        )
        thresholds = sorted_weights.where(
            Ragged.ranges(0, entries.sizes).values < min_matches[entries.owners]
        ).sums()
        impacts = np.minimum(
            np.floor(_FULL_SCORE * weights / thresholds[entry_ids]) + 1, _FULL_SCORE
        )
        relative_weights = np.ceil(
            _FULL_SCORE * weights / np.bincount(entry_ids, weights)[entry_ids]
        )

        list_sizes = np.bincount(posting_terms)
        self.postings = np.insert(
            postings,
            np.cumsum(list_sizes),
            np.arange(len(list_sizes)) * self.stride + self.end,
        )
        self.payloads = np.insert(
            np.int64([impacts, relative_weights, term_freqs]),
            np.cumsum(list_sizes),
            0,
            axis=1,
        )
        positions = Ragged.ranges(0, list_sizes + 1)
        block_starts = np.flatnonzero(positions.values % block_size == 0)
        self.term_max = np.maximum.reduceat(self.payloads[0], positions.offsets[:-1])
        self.block_max = np.maximum.reduceat(self.payloads[0], block_starts)
        self.block_last = np.maximum.reduceat(self.postings, block_starts)

    def term_numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Return the term ID of each hash, or -1 if it is not in the index."""
        return pc.fill_null(
            pc.index_in(pa.array(hashes), pa.array(self.terms)), -1
        ).to_numpy()

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the query, entry, score and match count of every pair that reaches the threshold.

        Scores are normalised by the entry's score against itself. Query ``query_ids[i]`` contains term ``term_ids[i]``.
        There is one cursor per query and distinct term, and each iteration runs one WAND step for every active query.
        """
        threshold = _FULL_SCORE
        hits = [np.empty((5, 0), np.int64)]
        query, term = np.divmod(
            np.unique(query_ids * len(self.terms) + term_ids), len(self.terms)
        )
        entry = self.postings[self._seek(term, 0)] % self.stride
        while len(query):
            order = np.argsort(query * self.stride + entry)
            query = query[order]
            term = term[order]
            entry = entry[order]

            # A query's pivot is the first entry at which the cursors' cumulative upper bound reaches the threshold.
            starts, run_ids = _find_key_runs(query)
            bounds = np.cumsum(self.term_max[term])
            bounds -= (bounds[starts] - self.term_max[term[starts]])[run_ids]
            pivot = np.minimum.reduceat(
                np.where(bounds >= threshold, entry, self.end), starts
            )[run_ids]
            is_active = (pivot < self.end) & (entry < self.end)
            query = query[is_active]
            term = term[is_active]
            entry = entry[is_active]
            pivot = pivot[is_active]

            # Score the pivot only if the tighter block-max bound also reaches the threshold.
            starts, run_ids = _find_key_runs(query)
            up_to_pivot = entry <= pivot
            block = np.searchsorted(self.block_last, term * self.stride + pivot)
            is_candidate = (
                np.add.reduceat(self.block_max[block] * up_to_pivot, starts)
                >= threshold
            )[run_ids]
            payloads = np.zeros((3, len(query)), np.int64)
            to_score = np.flatnonzero(is_candidate & up_to_pivot)
            positions = self._seek(term[to_score], pivot[to_score])
            payloads[:, to_score] = self.payloads[:, positions] * (
                self.postings[positions] % self.stride == pivot[to_score]
            )
            totals = np.add.reduceat(payloads, starts, axis=1)
            hits.append(
                np.stack([query[starts], pivot[starts], *totals])[
                    :, totals[0] >= threshold
                ]
            )

            # Otherwise skip ahead: no entry can qualify until a current block ends or the next cursor is reached.
            skip_to = np.where(
                up_to_pivot,
                np.minimum(self.block_last[block] % self.stride + 1, self.end),
                entry,
            )
            target = np.where(
                is_candidate, pivot + 1, np.minimum.reduceat(skip_to, starts)[run_ids]
            )
            entry[up_to_pivot] = (
                self.postings[self._seek(term[up_to_pivot], target[up_to_pivot])]
                % self.stride
            )
        query, entry, _, scores, match_counts = np.concatenate(hits, axis=1)
        return query, entry, np.minimum(scores / _FULL_SCORE, 1), match_counts

    def _seek(self, term_ids: np.ndarray, entry_ids: np.ndarray | int) -> np.ndarray:
        """Return the position of each term's first posting at or after the given entry."""
        return np.searchsorted(self.postings, term_ids * self.stride + entry_ids)


def _find_key_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of each run of equal keys, and the run ID of each key."""
    is_run_start = np.diff(keys, prepend=-1) != 0
    return np.flatnonzero(is_run_start), np.cumsum(is_run_start) - 1
