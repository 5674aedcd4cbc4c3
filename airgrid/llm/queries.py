"""Entry points that run each operator with production parameters on a directory of Parquet tables."""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.functions.sql import exprs
from airgrid.llm import quality_rules as rules
from airgrid.llm.collocations import top_collocations, score_collocations
from airgrid.llm.decontamination import flag_contaminated, split_items
from airgrid.llm.frames import python_text_job, text_job
from airgrid.llm.importance import fit_log_ratios, resample
from airgrid.llm.language_id import (
    UNDETERMINED,
    identify_languages,
    fit_language_classifier,
)
from airgrid.llm.line_dedup import remove_repeated_lines
from airgrid.llm.mixing import mix_sources, with_word_sizes
from airgrid.llm.near_duplicates import group_near_duplicates
from airgrid.llm.sharding import assign_shards
from airgrid.llm.suffix_trees import count_phrases
from airgrid.llm.token_counts import count_tokens
from airgrid.llm.warc import read_archive, sha1_base32, write_archive
from airgrid.llm.whitening import fit_whitening, identity_error, whiten
from airgrid.operators.ordered import number_rows
from airgrid.sources.scratch import materialize, new_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_COPIES = 2

# Embeddings are converted to fixed point before whitening, using this scale factor and a large offset from zero.
FIXED_POINT_STEPS = 1024
FIXED_POINT_ORIGIN = 100_000

# Per-record overhead in a shard, in addition to the text.
RECORD_HEADER_BYTES = 8

IS_HELD_OUT = "coalesce(crc32(string(doc_id)) % 4 = 2, false)"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


@text_job
def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context length.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file)
    return counts.selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    )


@python_text_job
def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic measures, whether it is too short or repetitive, and whether it passes all rules."""
    report = (
        rules.n_words,
        rules.word_chars,
        rules.n_symbols,
        rules.n_dup_lines,
        rules.n_repeat_words,
    )
    evaluated = rules.apply_rules(
        read_table(spark, data_dir, "documents"), report=report
    )
    base_failed_sql = (
        "n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed"
    )
    return evaluated.selectExpr(
        "doc_id", *(measure.__name__ for measure in report), base_failed_sql, "kept"
    )


@text_job
def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the overlap scores of the best match."""
    items = split_items(read_table(spark, data_dir, "benchmark"))
    flagged = flag_contaminated(read_table(spark, data_dir, "documents"), items)
    return flagged.select(
        "doc_id",
        "contaminated",
        "n_items",
        "item_id",
        "score",
        "question_overlap",
        "answer_overlap",
    )


@python_text_job
def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC and read back each record's metadata, recomputing response digests from the payload."""
    archive_dir = new_scratch_path(spark)
    write_archive(read_table(spark, data_dir, "pages"), archive_dir, datetime.now(UTC))
    return read_archive(spark, archive_dir).selectExpr(
        "page_id",
        "coalesce(length(payload), payload_bytes) AS payload_bytes",
        f"coalesce({sha1_base32('payload')}, payload_digest) AS payload_digest",
        "record_type",
        "refers_to",
    )


def weighted_mix(docs: DataFrame) -> DataFrame:
    """Mix documents that have a ``size`` column, weighting sources 3, 1, 2, 3, ... in name order, nulls last."""
    ranked = number_rows(
        docs.select("source").distinct(), ["source IS NULL", "source"], "rank", first=0
    )
    weights = ranked.selectExpr(
        "source", f"array{SOURCE_WEIGHTS}[rank % {len(SOURCE_WEIGHTS)}] AS weight"
    )
    return mix_sources(docs, weights, MIX_SHARE, MAX_COPIES)


@text_job
def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix 1.5 times the size of the corpus."""
    with_sizes = with_word_sizes(read_table(spark, data_dir, "documents"))
    mixed = weighted_mix(materialize(with_sizes.select("doc_id", "source", "size")))
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "rate",
        "copies",
    )


@text_job
def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, identified by its smallest id, and whether the document is kept."""
    grouped = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


@text_job
def importance_sample(
    spark: SparkSession, data_dir: str, max_target_documents: int = 100_000
) -> DataFrame:
    """Run importance resampling toward documents labelled high-quality and non-toxic.

    The sampled fraction equals the fraction labelled high-quality. The target distribution is fitted on at most
    ``max_target_documents`` documents. A null ``quality`` counts as unlabelled, and a null ``toxic`` as non-toxic. If
    there are no labels, every document is kept.
    """
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    positive_ids = labels.where("quality = 1 AND toxic IS DISTINCT FROM 1").select(
        "doc_id"
    )
    target_ids = positive_ids.orderBy(F.xxhash64("doc_id")).limit(max_target_documents)
    log_ratios = fit_log_ratios(
        docs, docs.join(F.broadcast(target_ids), "doc_id", "left_semi")
    )
    (fraction,) = labels.selectExpr("coalesce(avg(quality), 1)").first()
    return resample(docs, log_ratios, round(fraction * docs.count())).select(
        "doc_id", "kept", "log_weight", "draw"
    )


@text_job
def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that are within edit distance 2 of an earlier line."""
    cleaned = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return cleaned.selectExpr(
        "doc_id", "text", "n_lines", "size(removed_lines) AS n_removed"
    )


@python_text_job
def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", F.expr(IS_HELD_OUT)
    )
    predictions = identify_languages(
        docs, fit_language_classifier(docs.where("NOT held_out"))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "kept", "cross_entropy"
    )


@text_job
def whitened_embeddings(
    spark: SparkSession, data_dir: str, components: int = 8
) -> DataFrame:
    """Return each valid embedding's PCA-whitened coordinates, with the explained variance ratio of each component.

    ``deviation`` is the exact squared distance from the mean, times the square of the embedding count ``n``, or null on
    64-bit overflow. ``identity_error`` is computed on the whitened rows. Values too large for fixed point become null.
    """
    scaled_sql = f"{FIXED_POINT_STEPS} * double(entry)"
    quantized_sql = f"if(abs({scaled_sql}) < {1 << 62}, floor({scaled_sql}) + {FIXED_POINT_ORIGIN}, NULL)"
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = materialize(
        embeddings.selectExpr(
            "vec_id", f"transform(embedding, entry -> {quantized_sql}) AS embedding"
        )
    )
    model = fit_whitening(vectors, components=components)
    whitened = materialize(whiten(vectors, model).where("whitened IS NOT NULL"))

    entries = whitened.selectExpr("posexplode(embedding) AS (place, entry)")
    dimension_sums = entries.groupBy("place").agg(*exprs("try_sum(entry)")).collect()
    diffs_sql = f"zip_with(embedding, sums, (entry, sum) -> try_subtract(try_multiply({model.count}L, entry), sum))"
    constants = {
        "sums": F.lit([total for _, total in sorted(dimension_sums)]).cast(
            "array<long>"
        ),
        "shares": F.lit((model.variances / model.total_variance).tolist()).cast(
            "array<double>"
        ),
        "identity_error": F.lit(identity_error(whitened, len(model.variances))),
    }
    return (
        whitened.withColumns(constants)
        .selectExpr(
            "*",
            f"aggregate({diffs_sql}, 0L, (sum, gap) -> try_add(sum, try_multiply(gap, gap))) AS deviation",
        )
        .selectExpr("*", "posexplode(whitened) AS (place, coordinate)")
        .selectExpr(
            "vec_id",
            "place + 1 AS component",
            f"{model.count}L AS n",
            "deviation",
            "coordinate AS whitened",
            "shares[place] AS explained",
            "identity_error",
        )
    )


@text_job
def phrase_collocations(
    spark: SparkSession, data_dir: str, min_count: int = 100, per_lang: int = 2000
) -> DataFrame:
    """Return the top-scoring collocations of two to five words for each language.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of its left and right parts, and ``n`` is the language's
    total word count.
    """
    docs = read_table(spark, data_dir, "documents")
    counts = count_phrases(
        docs, f"coalesce(lang, '{UNDETERMINED}')", max_words=5, min_count=min_count
    )
    return top_collocations(score_collocations(counts), per_lang).selectExpr(
        "corpus AS lang",
        "bigint(rank) AS rank",
        "phrase",
        "count AS a",
        "left_count AS l",
        "right_count AS r",
        "n_words AS n",
        "score",
    )


@text_job
def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Assign each document a shard and slot, co-locating identical texts and balancing shards by byte size.

    Null text counts as zero bytes.
    """
    docs = read_table(spark, data_dir, "documents").withColumn(
        "text_crc32", F.expr("crc32(coalesce(text, ''))")
    )
    assigned = assign_shards(
        docs, shards, size=f"coalesce(octet_length(text), 0) + {RECORD_HEADER_BYTES}L"
    )
    return assigned.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' law",
        "shard",
        "slot",
        "int(NULL) grown_shard",
    )
