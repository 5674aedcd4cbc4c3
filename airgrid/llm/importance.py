"""Select documents similar to a target dataset using importance resampling (Xie et al., NeurIPS 2023).

The target and the raw corpus are each modelled as a bag of hashed unigrams and bigrams, over lower-case words and
runs of punctuation. A document's importance weight is its target-to-raw likelihood ratio. Adding Gumbel noise to the
log weights and taking the top k samples k documents without replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from airgrid.functions.sql import exprs
from airgrid.llm.arrays import PUNCTUATION_CLASSES, Ragged, TextBlock, iter_text_blocks
from airgrid.llm.frames import (
    DOCUMENT_KEY,
    TEXT,
    join_document_results,
    with_text_metrics,
    alias_expressions,
    stored,
)
from airgrid.llm.sampling import uniform
from airgrid.operators.ordered import number_rows
from airgrid.sources.scratch import materialize


def fit_log_ratios(
    raw: DataFrame, target: DataFrame, hash_bits: int = 16
) -> np.ndarray:
    """Return the log probability ratio of ``target`` to ``raw`` for each of the ``2 ** hash_bits`` buckets.

    Features are counted over the full text of every document. The target model is smoothed towards the raw model, so
    a small target has little effect. An empty target gives log ratios of 0, which results in uniform sampling.
    """
    raw_counts = _bucket_counts(raw, hash_bits)
    target_counts = _bucket_counts(target, hash_bits)
    num_buckets = 1 << hash_bits
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + num_buckets)
    target_probs = (target_counts + num_buckets * raw_probs) / (
        target_counts.sum() + num_buckets
    )
    return np.log(target_probs / raw_probs)


def resample(
    docs: DataFrame, log_ratios: np.ndarray, count: int, seed: int = 0
) -> DataFrame:
    """Add ``log_weight``, ``draw`` (the 1-based sampling rank) and ``kept`` (true for the top ``count`` documents).

    Texts that are null or contain no words get a null weight and rank last. Rows with the same id and text count as
    one document and share a rank; null ids are treated as equal. Ties go to the lower id. Results are deterministic.

    Log weights are summed over the full text without length normalization, so the longer of two texts that are
    equally similar to the target ranks first.
    """
    return join_document_results(
        docs,
        _rank_draws(docs, log_ratios, seed).selectExpr("*", f"draw <= {count} AS kept"),
    )


@stored
def _rank_draws(docs: DataFrame, log_ratios: np.ndarray, seed: int) -> DataFrame:
    texts = docs.selectExpr(*alias_expressions(DOCUMENT_KEY), "text")
    weighted = with_text_metrics(
        texts, partial(_log_weights, log_ratios=log_ratios), "log_weight double"
    ).drop("text")
    score = f"log_weight - ln(-ln({uniform(seed, *DOCUMENT_KEY)}))"
    return number_rows(
        materialize(weighted).distinct(),
        ["log_weight IS NULL", f"-({score})", *DOCUMENT_KEY],
        "draw",
    )


def _bucket_counts(docs: DataFrame, hash_bits: int) -> np.ndarray:
    partition_counts = docs.selectExpr(f"{TEXT} AS text").mapInArrow(
        partial(_count_features, hash_bits=hash_bits), "bucket long, count long"
    )
    totals = (
        partition_counts.groupBy("bucket").agg(*exprs("sum(count) AS count")).toArrow()
    )
    return np.bincount(
        totals["bucket"].to_numpy(), totals["count"].to_numpy(), 1 << hash_bits
    )


def _features(block: TextBlock, hash_bits: int) -> Iterator[Ragged]:
    """Yield the per-text hash bucket indices for unigrams, then for bigrams."""
    words = TextBlock(pc.utf8_lower(block.texts)).words(PUNCTUATION_CLASSES)
    for ngrams in (words, words.grams(2)):
        yield ngrams.holding(
            (ngrams.values >> np.uint64(64 - hash_bits)).view(np.int64)
        )


def _count_features(
    batches: Iterator[pa.RecordBatch], hash_bits: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << hash_bits, np.int64)
    for batch in batches:
        for _, block in iter_text_blocks(batch["text"]):
            for buckets in _features(block, hash_bits):
                counts += np.bincount(buckets.values, minlength=len(counts))
    yield pa.record_batch(
        {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
    )


def _log_weights(block: TextBlock, log_ratios: np.ndarray) -> list[pa.Array]:
    unigrams, bigrams = _features(block, len(log_ratios).bit_length() - 1)
    log_weights = sum(
        buckets.holding(log_ratios[buckets.values]).sums()
        for buckets in (unigrams, bigrams)
    )
    return [pa.array(log_weights, mask=unigrams.sizes == 0)]
