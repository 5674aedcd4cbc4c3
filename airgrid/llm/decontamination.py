"""Detect benchmark test items that have leaked into training documents.

Items are stored in a BM25 index. Every passage of every document is run as a query, retrieving all items above a
threshold. Each candidate is then verified by measuring how much of its question and answer the document contains.
Words are lowercased alphanumeric tokens, so matching ignores case, punctuation and line breaks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrid.functions.sql import exprs
from airgrid.llm.arrays import (
    ALPHANUMERIC_CLASSES,
    Ragged,
    TextBlock,
    hash_integers,
    iter_text_blocks,
)
from airgrid.llm.bm25 import Bm25Index, CollectionStats
from airgrid.llm.frames import (
    DOCUMENT_KEY,
    ALL_GROUPS,
    TEXT,
    join_results,
    join_document_results,
    with_text_metrics,
    alias_expressions,
    stored,
)
from airgrid.operators.ordered import with_window_columns, sum_preceding
from airgrid.sources.scratch import materialize, materialize_with_totals, scratch_scope

_EVIDENCE_COLUMNS = {
    "score": "double",
    "passage_start": "long",
    "question_overlap": "double",
    "answer_overlap": "double",
    "is_quoted": "boolean",
}

# Approximate batch size, in words, for verifying retrieved items.
_VERIFICATION_BATCH_WORDS = 1 << 19


@dataclass(frozen=True)
class LeakSearchConfig:
    """Settings for candidate retrieval and leak verification.

    The overlap of a question or answer is the fraction of its words covered by n-grams of ``run_words`` words that also
    occur in the document. An item is leaked if ``quote_words`` consecutive words match (``is_quoted``), or if both
    parts reach ``min_overlap``. A single part of at least ``quote_words`` words can also qualify: a question at
    ``min_question_alone``, or either part at ``min_overlap`` if the other has no words. Shorter parts are
    indistinguishable from common phrases.

    N-grams scattered across a long document match by chance, so a single passage must contain ``anchor_runs`` of the
    item's n-grams, or half the minimum number needed to reach the required overlap, whichever is smaller. Passages
    contain ``passage_words`` n-grams and overlap by 50%. The n-grams are also the index terms, and an item's threshold
    is the minimum score of such a passage, so retrieval never misses a match that verification would accept.

    Each index shard holds about ``shard_bytes`` of items, which bounds the data collected to the driver and sent to
    tasks. Larger benchmarks need one pass over the documents per shard. Term statistics are computed over all items,
    so sharding affects neither the detected leaks nor their scores.
    """

    passage_words: int = 128
    run_words: int = 3
    anchor_runs: int = 5
    min_overlap: float = 0.5
    min_question_alone: float = 0.7
    quote_words: int = 13
    shard_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if (
            not 1
            <= self.anchor_runs
            <= self.quote_words - self.run_words + 1
            <= self.passage_words // 2
        ):
            raise ValueError(
                "a quote must hold anchor_runs runs, and fit into half a passage"
            )


def split_items(items: DataFrame) -> DataFrame:
    """Split each item's ``text`` into a ``question`` and an ``answer``.

    The answer is the text after the last question mark. If there is none, the item is treated as a completion task
    whose answer is the last quarter of the text, aligned to the start of a word.
    """
    prefix = r"regexp_extract(left(text, int(0.75 * length(text))), r'(?s)^.*\s', 0)"
    question = rf"coalesce(nullif(regexp_extract(text, r'(?s)^.*\?', 0), ''), nullif({prefix}, ''), text)"
    return items.selectExpr(
        "item_id",
        f"{question} AS question",
        f"substr(text, length({question}) + 1) AS answer",
    )


def flag_contaminated(
    docs: DataFrame, items: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Add ``contaminated``, ``n_items`` (leaked item count) and the :func:`find_leaks` columns of the strongest match.

    Each row is evaluated on its own text, even if IDs are null or duplicated. Null or empty text is never flagged. Ties
    between matches are broken by the highest ``item_id``.
    """
    top_leak_expr = "max(struct(question_overlap, answer_overlap, score, item_id, passage_start, is_quoted)) AS leak"
    leaks_df = (
        find_leaks(docs, items, search)
        .groupBy(*DOCUMENT_KEY)
        .agg(*exprs("count(*) AS n_items", top_leak_expr))
    )
    flagged_df = join_document_results(
        docs, leaks_df.select(*DOCUMENT_KEY, "n_items", "leak.*")
    )
    return flagged_df.withColumns(
        {
            "contaminated": F.expr("n_items IS NOT NULL"),
            "n_items": F.zeroifnull("n_items"),
        }
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the rows that :func:`flag_contaminated` would flag, leaving the rest unchanged.

    If the items fit in one shard, this is a single-pass filter with no shuffle of the documents. Otherwise the leaks
    from all shards are computed first and removed with an anti join.
    """
    with scratch_scope(docs.sparkSession):
        shards = list(islice(_build_shards(items, search), 2))
    if len(shards) != 1:
        return join_results(
            docs,
            find_leaks(docs, items, search).select(*DOCUMENT_KEY),
            DOCUMENT_KEY,
            "left_anti",
        )
    packed_df = docs.selectExpr("text", "struct(*) AS document")
    leak_counts_df = with_text_metrics(
        packed_df, partial(_count_leaks, shard=shards[0]), "n_items long"
    )
    return leak_counts_df.where("n_items = 0").select("document.*")


@stored
def find_leaks(
    docs: DataFrame, items: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return one row per document and leaked item. ``items`` must have ``item_id``, ``question`` and ``answer``.

    Each row has the best passage's ``score`` and word offset (``passage_start``), plus ``question_overlap``,
    ``answer_overlap`` and ``is_quoted``. If a question or answer is null or has no words, its overlap is null and only
    the other part is considered. Duplicate documents and duplicate items are counted once.
    """
    texts_df = docs.selectExpr(*alias_expressions(DOCUMENT_KEY), f"{TEXT} AS text")
    column_types = {
        "doc_id": "long",
        "text_hash": "long",
        "item_id": dict(items.dtypes)["item_id"],
    } | _EVIDENCE_COLUMNS
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in column_types.items()
    )
    shards = _build_shards(items, search)
    leak_dfs = (
        materialize(texts_df.mapInArrow(partial(_search_batches, shard=shard), schema))
        for shard in shards
    )
    return reduce(
        DataFrame.union,
        leak_dfs,
        docs.sparkSession.createDataFrame([], schema).limit(0),
    ).distinct()


def _build_shards(items: DataFrame, search: LeakSearchConfig) -> Iterator[_Shard]:
    text_exprs = (
        f"make_valid_utf8(coalesce({part}, '')) AS {part}"
        for part in ("question", "answer")
    )
    distinct_df = items.selectExpr("0 AS benchmark", "item_id", *text_exprs).distinct()
    byte_offset = sum_preceding("octet_length(question) + octet_length(answer) + 8")
    sharded_df = with_window_columns(
        distinct_df,
        ["benchmark"],
        ["xxhash64(item_id, question, answer)"],
        ALL_GROUPS,
        before=byte_offset,
    )
    sharded_df = materialize(
        sharded_df.withColumn("shard", F.expr(f"before DIV {search.shard_bytes}"))
    )
    terms_df = sharded_df.selectExpr("shard", "concat(question, ' ', answer) AS text")
    terms_df, totals = materialize_with_totals(
        with_text_metrics(
            terms_df,
            partial(_distinct_terms, width=search.run_words),
            "length long, terms array<long>",
        ),
        items="count(*)",
        length="avg(length)",
        shards="collect_set(shard)",
    )
    doc_freqs = terms_df.selectExpr("shard", "explode(terms) AS term").groupBy("term")
    doc_freqs = materialize(
        doc_freqs.agg(*exprs("count(*) AS holders", "collect_set(shard) AS shards"))
    )
    for shard_id in sorted(totals["shards"]):
        shard_terms = (
            doc_freqs.where(f"array_contains(shards, {shard_id})")
            .select("term", "holders")
            .toArrow()
        )
        hashes, order = np.unique(
            shard_terms["term"].to_numpy().view(np.uint64), return_index=True
        )
        stats = CollectionStats(
            totals["items"],
            totals["length"],
            hashes,
            shard_terms["holders"].to_numpy()[order],
        )
        yield _Shard(sharded_df.where(f"shard = {shard_id}").toArrow(), stats, search)


def _distinct_terms(block: TextBlock, width: int) -> list[np.ndarray | pa.Array]:
    terms = _words(block.texts).grams(width)
    unique_terms = terms.distinct()
    return [
        terms.sizes,
        unique_terms.holding(unique_terms.values.view(np.int64)).to_arrow(),
    ]


def _words(texts: pa.Array) -> Ragged:
    """Tokenize texts into word hashes. Han and kana are written without spaces, so each character is a token."""
    separators = r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\pL\pN\pM\x00-\x7f]"
    return TextBlock(
        pc.replace_substring_regex(pc.utf8_lower(texts), separators, r" \1 ")
    ).words(ALPHANUMERIC_CLASSES)


class _Shard:
    """A subset of benchmark items, with a BM25 index for retrieval and word hashes for verification."""

    def __init__(
        self, items: pa.Table, stats: CollectionStats, search: LeakSearchConfig
    ) -> None:
        questions, answers = (
            items[part].cast(pa.string()).combine_chunks()
            for part in ("question", "answer")
        )
        self.search = search
        self.item_ids = items["item_id"].combine_chunks()
        self.words = _words(pc.binary_join_element_wise(questions, answers, " "))
        self.question_words = _words(questions).sizes

        # Minimum overlap at which a question or answer alone counts as a leak; infinite if it never does.
        sizes = np.stack([self.question_words, self.words.sizes - self.question_words])
        part_thresholds = np.where(
            sizes[::-1] == 0,
            search.min_overlap,
            [[search.min_question_alone], [np.inf]],
        )
        self.enough_alone = np.where(
            sizes >= search.quote_words, part_thresholds, np.inf
        )
        min_words = np.minimum(
            search.min_overlap * self.words.sizes,
            (self.enough_alone * sizes.clip(1)).min(axis=0),
        )
        self.anchor_runs = np.ceil(min_words / search.run_words / 2).clip(
            1, search.anchor_runs
        )
        self.index = Bm25Index(
            self.words.grams(search.run_words), self.anchor_runs, stats
        )

    def leaks(self, block: TextBlock) -> Iterator[pa.RecordBatch]:
        """Yield batches of verified leaks with the block's ``row`` index, the ``item_id`` and the evidence columns."""
        words = _words(block.texts)
        candidates = self.retrieve(words)
        splits = (
            np.flatnonzero(
                np.diff(
                    np.cumsum(self.words.sizes[candidates[1]])
                    // _VERIFICATION_BATCH_WORDS
                )
            )
            + 1
        )
        for rows, items, *passage_columns in zip(
            *(np.split(column, splits) for column in candidates)
        ):
            columns = [
                rows,
                self.item_ids.take(items),
                *passage_columns,
                *self.verify(words, rows, items),
            ]
            *overlaps, is_quoted = (
                column.to_numpy(zero_copy_only=False) for column in columns[-3:]
            )
            both_match = (np.stack(overlaps) >= self.search.min_overlap).all(axis=0)
            one_matches = (np.stack(overlaps) >= self.enough_alone[:, items]).any(
                axis=0
            )
            yield pa.record_batch(
                columns, names=["row", "item_id", *_EVIDENCE_COLUMNS]
            ).filter(both_match | one_matches | is_quoted)

    def retrieve(self, words: Ragged) -> tuple[np.ndarray, ...]:
        """Return candidate (row, item) pairs, each with the score and word offset of its best passage."""
        terms = words.grams(self.search.run_words)
        stride = self.search.passage_words // 2
        term_ids = self.index.term_numbers(terms.values)
        positions = np.flatnonzero(term_ids >= 0)
        doc_positions = (
            positions
            - terms.offsets[np.searchsorted(terms.offsets, positions, "right") - 1]
        )

        # A passage's ID is the position of its first term. Each term is in two passages, except at the start of a text.
        starts = positions - doc_positions % stride
        passages = np.concatenate(
            [starts, np.where(doc_positions >= stride, starts - stride, starts)]
        )
        *hits, match_counts = self.index.search(
            passages, np.tile(term_ids[positions], 2)
        )
        passages, items, scores = (
            column[match_counts >= self.anchor_runs[hits[1]]] for column in hits
        )

        rows = np.searchsorted(terms.offsets, passages, "right") - 1
        order = np.lexsort((passages, -scores))
        best = order[np.unique((rows << 32 | items)[order], return_index=True)[1]]
        return (
            rows[best],
            items[best],
            scores[best],
            (passages - terms.offsets[rows])[best],
        )

    def verify(
        self, words: Ragged, rows: np.ndarray, items: np.ndarray
    ) -> Iterator[pa.Array]:
        """Yield the ``question_overlap``, ``answer_overlap`` and ``is_quoted`` columns for the (row, item) pairs."""
        unique_rows = np.unique(rows)
        item_words = self.words.take(items)

        def compute_ngram_coverage(width: int) -> Ragged:
            doc_ngrams = words.take(unique_rows).grams(width)
            item_ngrams = item_words.grams(width)
            doc_keys = np.sort(
                doc_ngrams.values ^ hash_integers(unique_rows)[doc_ngrams.owners]
            )
            item_keys = item_ngrams.values ^ hash_integers(rows)[item_ngrams.owners]
            return item_words.covered(
                width,
                np.searchsorted(doc_keys, item_keys)
                < np.searchsorted(doc_keys, item_keys, "right"),
            )

        coverage = compute_ngram_coverage(self.search.run_words)
        in_question = (
            Ragged.ranges(0, item_words.sizes).values
            < self.question_words[items][item_words.owners]
        )
        for part in (coverage.where(in_question), coverage.where(~in_question)):
            yield pa.array(
                part.sums() / np.maximum(part.sizes, 1), mask=part.sizes == 0
            )
        yield pa.array(compute_ngram_coverage(self.search.quote_words).sums() > 0)


def _search_batches(
    batches: Iterator[pa.RecordBatch], shard: _Shard
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice, block in iter_text_blocks(batch["text"]):
            for leaks in shard.leaks(block):
                columns = [
                    *batch[row_slice]
                    .select(list(DOCUMENT_KEY))
                    .take(leaks["row"])
                    .columns,
                    *leaks.columns[1:],
                ]
                yield pa.record_batch(
                    columns, names=[*DOCUMENT_KEY, "item_id", *_EVIDENCE_COLUMNS]
                )


def _count_leaks(block: TextBlock, shard: _Shard) -> list[np.ndarray]:
    return [
        sum(
            np.bincount(leaks["row"].to_numpy(), minlength=len(block))
            for leaks in shard.leaks(block)
        )
    ]
