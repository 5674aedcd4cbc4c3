"""Five-stage pipeline from raw documents to a training mix. Each stage consumes the previous stage's full output.

A stage takes the session, the input documents and the directory of the other tables. All but the last preserve their
input columns, including extra ones. Nulls, ties and duplicate rows are handled as documented by each stage's operator,
and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airgrid.llm.decontamination import drop_contaminated, split_items
from airgrid.llm.frames import python_text_job, text_job
from airgrid.llm.language_id import identify_languages, fit_language_classifier
from airgrid.llm.line_dedup import remove_repeated_lines
from airgrid.llm.mixing import explode_copies, with_word_sizes
from airgrid.llm.near_duplicates import drop_near_duplicates
from airgrid.llm.queries import read_table, weighted_mix
from airgrid.sources.scratch import materialize


@python_text_job
def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labeled rows; drop texts that match no language, are null or have no letters.

    Raises ``ValueError`` instead of dropping every row if there are texts to classify but none has a language label.
    """
    classifier = fit_language_classifier(docs)
    if not classifier.names and not docs.where(r"text RLIKE r'\p{L}'").isEmpty():
        raise ValueError(
            "no document with a letter has a lang, so no language can be learned"
        )
    classified_df = identify_languages(
        docs.selectExpr("text", "struct(*) AS document"), classifier
    )
    return classified_df.where("kept").select("document.*")


@text_job
def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and update ``n_chars``. Drop documents that become blank as a result."""
    deduped_df = remove_repeated_lines(
        docs.selectExpr("doc_id", "text", "struct(*) AS document")
    )
    deduped_df = deduped_df.where(
        r"size(removed_lines) = 0 OR text RLIKE r'\S'"
    ).selectExpr(
        "document",
        "text",
        "if(size(removed_lines) = 0, document.n_chars, length(text)) AS n_chars",
    )
    updated_doc = deduped_df.document.withField("text", deduped_df.text).withField(
        "n_chars", deduped_df.n_chars
    )
    return deduped_df.select(updated_doc.alias("document")).select("document.*")


@text_job
def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster, and deduplicate identical rows.

    The previous stage removes lines shared by near duplicates, so clusters in the original ``documents`` table are
    also taken into account.
    """
    return drop_near_duplicates(docs, unabridged=read_table(spark, sf_dir, "documents"))


@python_text_job
def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, split_items(read_table(spark, sf_dir, "benchmark")))


@text_job
def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled copy of a document, with the mixing columns and the ``copy`` number added.

    The mixing columns are ``size``, ``source_size``, ``target``, ``tilt``, ``cutoff``, ``rate`` and ``copies``. These
    and ``copy`` overwrite input columns with the same names.
    """
    return explode_copies(weighted_mix(materialize(with_word_sizes(docs))))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("mixing", mix),
]


@text_job
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
