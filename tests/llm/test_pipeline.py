"""Test the five pipeline stages on a synthetic corpus with one targeted case per stage."""

from __future__ import annotations

import pytest

import corpus_pipeline
from airgrid.llm.queries import read_table
from airgrid.session import LARGE_TEXT_CONF
from airgrid.sources.scratch import materialize
from tests.llm.corpus import documents, generate_text, table, with_clashing_columns
from tests.rows import values

FOOTER = "This made-up footer ends many of the pages"


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    benchmark_df = table(
        spark, "item_id long, text string", [(1, generate_text(900, 40)), (2, None)]
    )
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    documents(spark, []).write.parquet(f"{corpus_dir}/documents.parquet")
    return str(corpus_dir)


def test_each_stage_removes_only_expected_rows(spark, data_dir):
    clean_texts = {
        doc_id: generate_text(doc_id, 100, "aa" if doc_id % 2 else "bb")
        for doc_id in range(60)
    }
    rows = [
        *(
            (
                doc_id,
                f"{text}\n{FOOTER} {doc_id}",
                "aa" if doc_id % 2 else "bb",
                f"s{doc_id % 2}",
            )
            for doc_id, text in clean_texts.items()
        ),
        (100, generate_text(1, 100, "dd")),
        (101, None, "aa"),
        (102, clean_texts[1], "aa"),
        (103, f"{clean_texts[3]} {generate_text(103, 5)}", "aa"),
        (104, f"{generate_text(104, 90)} {generate_text(900, 40)}", "aa"),
        *[(105, generate_text(105, 100_000))] * 2,
        (None, generate_text(106, 100)),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    expected_dtypes = docs.dtypes
    remaining_ids = values(docs, "doc_id")
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, ([100, 101], [102], [103, 105], [104])
    ):
        docs = materialize(stage(spark, docs, data_dir))
        for doc_id in removed_ids:
            remaining_ids.remove(doc_id)
        assert (docs.dtypes, values(docs, "doc_id")) == (expected_dtypes, remaining_ids)
    assert values(docs.where(f"contains(text, '{FOOTER}')"), "doc_id") == [0]
    assert values(docs.where("doc_id = 7"), "text", "n_chars", "kept") == [
        (clean_texts[7], len(clean_texts[7]), "mine")
    ]

    mixed_df = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert values(mixed_df.where("source = 's0'"), "count(*)", "max(copy)") == [(60, 2)]
    assert values(
        mixed_df.where("doc_id = 2 AND copy = 1"), "size", "rate", "tile"
    ) == [(100, 2.0, "mine")]
    assert not LARGE_TEXT_CONF.keys() & spark.conf.getAll.keys()


def test_drops_near_duplicate_after_line_dedup_removes_shared_lines(spark, tmp_path):
    lines = [generate_text(seed, 60) for seed in range(12)]

    def make_variant(suffix: str, line_indices: range) -> str:
        return "\n".join(
            f"{line} {suffix}" if i in line_indices else line
            for i, line in enumerate(lines)
        )

    rows = [
        (doc_id, make_variant(suffix, range(doc_id, 12, 4)))
        for doc_id, suffix in enumerate(["dropped", "original", "copy", "replaced"])
    ]
    documents(spark, [*rows, (4, generate_text(20, 60))]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    docs = read_table(spark, str(tmp_path), "documents").where("doc_id NOT IN (0, 3)")
    line_deduped_df = materialize(
        corpus_pipeline.dedup_lines(spark, docs, str(tmp_path))
    )
    assert values(line_deduped_df, r"size(split(text, '\n'))") == [1, 6, 12]

    unrelated_df = documents(spark, [(3, generate_text(21, 60))])
    deduped_df = corpus_pipeline.dedup_documents(
        spark, line_deduped_df.union(unrelated_df), str(tmp_path)
    )
    assert values(deduped_df, "doc_id") == [1, 3, 4]


def test_language_filter_raises_without_usable_language_labels(spark, data_dir):
    with pytest.raises(ValueError, match="no language"):
        corpus_pipeline.keep_known_languages(
            spark, documents(spark, [(1, "some words"), (2, "42", "aa")]), data_dir
        )


def test_empty_corpus_returns_no_rows(spark, data_dir):
    assert corpus_pipeline.run(spark, data_dir).collect() == []
