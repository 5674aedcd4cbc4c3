"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airgrid.llm.arrays import TextBlock

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "aa": "ka lo mi na su te ri ho ku me".split(),
    "bb": "sch ein ber ung ach zu ver ö ge pf".split(),
    "cc": "é eau que ment oi ç lle an ou ré".split(),
    "dd": "жи до ра ны сто ко ве ль ще пу".split(),
}

# Column names that the operators use internally or add to their output.
CLASHING_NAMES = "_key _spare0 _spare1_key text_hash count size kept score line lines tile family rate target".split()


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_text_block(texts: Iterable[str | None]) -> TextBlock:
    return TextBlock(pa.array(list(texts), pa.string()))


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema), schema
    ).coalesce(2)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text, ...)`` tuples, filling omitted columns with null."""
    return table(spark, DOCUMENT_SCHEMA, rows)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CLASHING_NAMES})


def make_edge_case_rows(long_text_words: int = 300_000) -> list[tuple]:
    """Return rows with null, blank and very long texts, null and duplicate IDs, a duplicate row and rare characters."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\n"),
        (None, generate_text(1, 60)),
        (None, None),
        (9004, generate_text(2, 60)),
        (9004, generate_text(2, 60)),
        (9004, generate_text(3, 60)),
        (-5, "\x00 \x1c\x85\xa0  é 😀 İß 漢字 <|endoftext|>"),
        (9005, generate_text(4, long_text_words)),
        (9006, "x" * 20_000),
    ]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort ``rows`` with nulls first, matching the order of ``tests.rows.values``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
