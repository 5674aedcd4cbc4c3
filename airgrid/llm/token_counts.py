"""Compute exact token counts for a byte-level BPE tokenizer without encoding whole documents.

BPE never merges across pre-tokens, so a text's token count is the sum of frequency times subword count over its
pre-tokens. Each distinct pre-token in the corpus is therefore encoded once, and the counts are joined back.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from airgrid.functions.sql import exprs
from airgrid.llm.arrays import Ragged, TextBlock, map_characters, iter_text_blocks
from airgrid.llm.frames import (
    DOCUMENT_KEY,
    TEXT,
    join_results,
    alias_expressions,
    stored,
)
from airgrid.operators.joins import lookup
from airgrid.sources.scratch import materialize

# Contraction suffixes that byte-level tokenizers split into separate pre-tokens.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

# A sample letter, digit and whitespace. A character's class is the index of the sample it forms one pre-token with.
_CHAR_CLASSES = "a0\t"
_SPACE_CLASS = _CHAR_CLASSES.index("\t")

_MAX_COMMON_TOKEN_BYTES = 32


def count_tokens(
    docs: DataFrame, tokenizer_file: str, max_common: int = 500_000
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens``, the length of each full text as encoded by the ``tokenizers`` library.

    No BOS or EOS token is added, and a special token that appears in a text counts as one token. Both counts are 0
    for null or empty text. Every row gets the counts for its own text, even if ids are null or duplicated.

    Common pre-tokens are the hot keys of the join. Up to ``max_common`` of them, each at most 32 bytes, are broadcast
    and pre-aggregated before any shuffle; the rest use a shuffle join. The limit does not affect the result.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    counts = _counts_per_document(docs, definition, max_common)
    return join_results(
        docs.withColumn("n_bytes", F.expr(f"CAST(octet_length({TEXT}) AS BIGINT)")),
        counts,
        DOCUMENT_KEY,
    )


@stored
def _counts_per_document(
    docs: DataFrame, definition: str, max_common: int
) -> DataFrame:
    special = _special_token_pattern(json.loads(definition))
    texts = docs.selectExpr(*alias_expressions(DOCUMENT_KEY), f"{TEXT} AS text")
    frequencies = texts.mapInArrow(
        partial(_count_pre_tokens_per_document, special=special),
        "doc_id long, text_hash long, pre_token string, frequency long",
    )
    partial_counts = texts.select("text").mapInArrow(
        partial(_count_pre_tokens, special=special), "pre_token string, count long"
    )
    corpus_counts = partial_counts.groupBy("pre_token").agg(
        *exprs("sum(count) AS count")
    )
    vocabulary = materialize(
        corpus_counts.selectExpr(
            "pre_token",
            f"if(octet_length(pre_token) <= {_MAX_COMMON_TOKEN_BYTES}, int(8 * log2(count)), -1) AS commonness",
        ).mapInArrow(
            partial(_count_subword_tokens, definition=definition),
            "pre_token string, commonness int, pieces long",
        )
    )
    is_common = f"commonness > {_frequency_cutoff(vocabulary, max_common)}"

    # Aggregate each document's common pre-tokens into one row, salted by document hash to avoid skew in the next join.
    pre_aggregated = (
        frequencies.join(
            F.broadcast(vocabulary.where(is_common).drop("commonness")),
            "pre_token",
            "left",
        )
        .groupBy(*DOCUMENT_KEY, *exprs("if(pieces IS NULL, pre_token, NULL) AS rare"))
        .agg(
            *exprs(
                "sum(frequency * coalesce(pieces, 1)) AS amount",
                "count_if(frequency IS NULL) AS repeats",
            )
        )
        .selectExpr("*", "if(rare IS NULL, hash(doc_id, text_hash), 0) AS salt")
    )
    rare_vocabulary = vocabulary.where(f"NOT {is_common}").selectExpr(
        "pre_token AS rare", "0 AS salt", "pieces"
    )
    return (
        lookup(pre_aggregated, rare_vocabulary, ["rare", "salt"])
        .groupBy(*DOCUMENT_KEY)
        .agg(
            *exprs(
                "coalesce(sum(amount * coalesce(pieces, 1)), 0) DIV sum(repeats) AS n_tokens"
            )
        )
    )


def _frequency_cutoff(vocabulary: DataFrame, max_common: int) -> int:
    """Return the lowest frequency bucket with at most ``max_common`` pre-tokens above it.

    Buckets are logarithmic, so fewer than 512 rows are collected.
    """
    for bucket, size in sorted(
        vocabulary.groupBy("commonness").count().collect(), reverse=True
    ):
        max_common -= size
        if max_common < 0:
            return bucket
    return -1


def _special_token_pattern(definition: dict) -> str:
    """Build a regex for the tokenizer's added tokens. Raise ``ValueError`` if its pre-tokenization is unsupported."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    if (
        definition["normalizer"]
        or definition["model"]["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    ):
        raise ValueError(
            "need byte-level BPE with the standard split, no normalizer and plain added tokens"
        )
    return "|".join(
        map(
            re.escape,
            sorted((token["content"] for token in added_tokens), key=len, reverse=True),
        )
    )


def _count_subword_tokens(
    batches: Iterator[pa.RecordBatch], definition: str
) -> Iterator[pa.RecordBatch]:
    # Each task has one core, but by default the library starts a thread for every core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Disable the cache: pre-tokens are already distinct, and it would outlive the task in a reused Spark worker.
    tokenizer.model._resize_cache(0)
    for batch in batches:
        encodings = tokenizer.encode_batch_fast(
            batch["pre_token"].to_pylist(), add_special_tokens=False
        )
        yield batch.append_column("pieces", pa.array(map(len, encodings), pa.int64()))


def _count_pre_tokens(
    batches: Iterator[pa.RecordBatch], special: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [
            pc.value_counts(pre_tokenize(block, special).values)
            for _, block in iter_text_blocks(batch["text"])
        ]
        grouped = pa.Table.from_struct_array(pa.chunked_array(counts)).group_by(
            "values", use_threads=False
        )
        yield from grouped.aggregate([("counts", "sum")]).rename_columns(
            ["pre_token", "count"]
        ).to_batches()


def _count_pre_tokens_per_document(
    batches: Iterator[pa.RecordBatch], special: str
) -> Iterator[pa.RecordBatch]:
    """Yield a frequency row per document and distinct pre-token, plus a null-token marker row per document."""
    for batch in batches:
        documents = batch.select(list(DOCUMENT_KEY))
        names = [*DOCUMENT_KEY, "pre_token", "frequency"]
        null_columns = (
            pa.nulls(len(batch), data_type) for data_type in (pa.string(), pa.int64())
        )
        yield pa.record_batch([*documents.columns, *null_columns], names=names)
        for span, block in iter_text_blocks(batch["text"]):
            tokens = pre_tokenize(block, special)
            encoded = tokens.values.dictionary_encode()
            keys, counts = np.unique(
                tokens.owners << 32 | encoded.indices.to_numpy(), return_counts=True
            )
            doc_key_columns = documents[span].take(keys >> 32).columns
            yield pa.record_batch(
                [*doc_key_columns, encoded.dictionary.take(keys & 0xFFFFFFFF), counts],
                names=names,
            )


def pre_tokenize(block: TextBlock, special: str = "") -> Ragged:
    """Split each text into pre-tokens, as Arrow strings. Matches of the ``special`` regex are never split."""
    code_points, offsets = block.code_points()
    classes = map_characters(
        code_points,
        partial(_classify_character, ByteLevel(add_prefix_space=False)),
        np.int8,
    )
    special_spans = list(_find_match_spans(block, special, offsets)) if special else []
    is_boundary = np.zeros(len(code_points) + 1, bool)
    is_boundary[
        [*offsets, *(position for span in special_spans for position in span)]
    ] = True

    # Split on class changes. The last whitespace character before a word joins it if a space, else is its own token.
    is_split = is_boundary.copy()
    is_split[1:-1] |= classes[1:] != classes[:-1]
    before_word = np.flatnonzero(
        (classes[:-1] == _SPACE_CLASS)
        & (classes[1:] != _SPACE_CLASS)
        & ~is_boundary[1:-1]
    )
    is_split[before_word] = True
    is_split[before_word + 1] = code_points[before_word] != ord(" ")

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_split[:-1])
    for contraction in _CONTRACTIONS:
        starts = apostrophes
        for step, letter in enumerate(contraction[1:], 1):
            starts = starts[~is_boundary[starts + step]]
            starts = starts[code_points[starts + step] == ord(letter)]
        is_split[starts + 1], is_split[starts + len(contraction)] = False, True
    for start, stop in special_spans:
        is_split[start + 1 : stop] = False

    split_points = np.flatnonzero(is_split)
    data = block.bytes.values
    byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))[
        split_points
    ].astype(np.int32)
    strings = pa.StringArray.from_buffers(
        len(split_points) - 1, pa.py_buffer(byte_offsets), pa.py_buffer(data)
    )
    return Ragged(strings, np.searchsorted(split_points, offsets))


def _classify_character(splitter: ByteLevel, character: str) -> int:
    """Classify a character using the library's pre-tokenizer, whose Unicode version may differ from Python's."""
    matches = (
        len(splitter.pre_tokenize_str(sample + character)) == 1
        for sample in _CHAR_CLASSES
    )
    return next(
        (char_class for char_class, is_match in enumerate(matches) if is_match),
        len(_CHAR_CLASSES),
    )


def _find_match_spans(
    block: TextBlock, pattern: str, offsets: np.ndarray
) -> Iterator[tuple[int, int]]:
    for row in np.flatnonzero(pc.match_substring_regex(block.texts, pattern)):
        for match in re.finditer(pattern, block.texts[row].as_py()):
            yield offsets[row] + match.start(), offsets[row] + match.end()
