"""Language identification: predict the language whose character model gives a text the lowest cross-entropy.

Even text in an unknown language has a best match, so each prediction also gets a confidence ``score``. The score comes
from a logistic regression on the entropies of holdout documents. Positive examples are texts scored in their own
language. Negative examples simulate an unknown language in two ways: the same text under the best incorrect model, and
the reversed text. Predictions with a low score are rejected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrid.functions.sql import exprs, is_in, literal
from airgrid.llm.arrays import Ragged, TextBlock, iter_text_blocks
from airgrid.llm.frames import TEXT, with_text_metrics, unused_column_prefix
from airgrid.llm.kneser_ney import CharacterModel, character_ngrams, cross_entropies
from airgrid.llm.sampling import uniform
from airgrid.operators.joins import lookup
from airgrid.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"

_CALIBRATION_FRACTION = 0.1
_HISTOGRAM_DIGITS = 2

# Pseudo-observations used as the calibration prior: (normalized entropy, 1 if the language is correct, weight).
_PRIOR = ((1.0, 1.0, 2.0), (3.0, 0.0, 2.0))


class LanguageModel(NamedTuple):
    """A language's character model and its baseline cross-entropy on the training data."""

    name: str
    model: CharacterModel
    usual_bits: float


class LanguageClassifier(NamedTuple):
    """Language models, sorted by name and sharded to fit in task memory, with the calibration intercept and slope."""

    order: int
    shards: list[list[LanguageModel]]
    curve: tuple[float, float] = (0.0, 0.0)

    @property
    def names(self) -> list[str]:
        return [language.name for shard in self.shards for language in shard]


def fit_language_classifier(
    labelled: DataFrame,
    order: int = 4,
    max_documents: int = 200_000,
    max_shard_ngrams: int = 2_000_000,
) -> LanguageClassifier:
    """Fit one model per ``lang`` on the full ``text`` of its rows. Rows with a null lang or no letters are ignored.

    Languages with more than ``max_documents`` rows are downsampled to about that many, using every n-gram of each
    sampled document. Duplicate rows all count, and identical texts share the same sampling and holdout assignment.

    If the models exceed ``max_shard_ngrams`` n-grams in total, they are split into shards that are sent to the tasks
    separately, with one pass over the texts per shard. Sharding does not affect the results.
    """
    texts = labelled.selectExpr("lang", f"{TEXT} AS text").where(
        r"lang IS NOT NULL AND text RLIKE r'\p{L}'"
    )
    char_cols = [f"character_{i}" for i in range(order)]
    schema = "lang string, held_back boolean, count long"
    with scratch_scope(labelled.sparkSession):
        # Always keep each language's text with the lowest random value, even if all its rows duplicate that text.
        rand = uniform(0, "text")
        stats = materialize(
            texts.groupBy("lang").agg(
                *exprs("count(*) AS count", f"min({rand}) AS first_draw")
            )
        )
        sample = lookup(texts, stats, "lang", "inner").where(
            f"{rand} <= greatest({max_documents} / count, first_draw)"
        )
        sample = sample.selectExpr(
            "lang",
            f"{uniform(1, 'text')} < {_CALIBRATION_FRACTION} AS held_back",
            "text",
        )
        counts = materialize(
            sample.mapInArrow(
                partial(_count_ngrams, columns=char_cols),
                f"{schema}, {' int, '.join(char_cols)} int",
            )
            .groupBy("lang", "held_back", *char_cols)
            .agg(*exprs("sum(count) AS count"))
        )
        trial, final = [], []
        for names in _shard_languages(
            sorted(counts.groupBy("lang").count().collect()), max_shard_ngrams
        ):
            table = counts.where(is_in("lang", names)).toArrow()
            trial.append(_fit_models(table.filter(~pc.field("held_back")), char_cols))
            final.append(_fit_models(table, char_cols))
        return LanguageClassifier(
            order,
            final,
            _calibrate(sample.where("held_back"), LanguageClassifier(order, trial)),
        )


def identify_languages(
    docs: DataFrame, classifier: LanguageClassifier, min_score: float = 0.05
) -> DataFrame:
    """Add ``lang_pred``, its ``cross_entropy`` in bits per character, ``score`` from 0 to 1, and ``kept``.

    Predictions depend only on each row's full text, so ids and duplicates have no effect. Ties go to the first
    language by name. Texts scoring below ``min_score`` are rejected (``kept`` is false) but retain their prediction.
    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the classifier has no languages.
    """
    bits, (intercept, slope) = unused_column_prefix(docs), classifier.curve
    score = f"(1 + tanh(({intercept!r}D + {slope!r}D * {_normalized_entropy(bits, classifier)}) / 2)) / 2"
    columns = {
        "lang_pred": f"coalesce({_value_at_min_entropy(bits, map(literal, classifier.names))}, '{UNDETERMINED}')",
        "cross_entropy": f"array_min({bits})",
        "score": f"coalesce({score}, 0)",
        "kept": f"({score} >= {min_score!r}D) IS TRUE",
    }
    return (
        _with_entropies(docs, classifier, bits)
        .withColumns(dict(zip(columns, exprs(*columns.values()))))
        .drop(bits)
    )


def _shard_languages(
    sizes: Sequence[tuple[str, int]], max_shard_ngrams: int
) -> list[list[str]]:
    shards, remaining_capacity = [], -1
    for name, num_ngrams in sizes:
        if num_ngrams > remaining_capacity:
            shards.append([])
            remaining_capacity = max_shard_ngrams
        shards[-1].append(name)
        remaining_capacity -= num_ngrams
    return shards


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], columns: list[str]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        table = pa.table(batch).append_column("row", pa.array(np.arange(len(batch))))
        for group in (
            table.group_by(["lang", "held_back"], use_threads=False)
            .aggregate([("row", "list")])
            .to_pylist()
        ):
            for _, block in iter_text_blocks(batch["text"].take(group.pop("row_list"))):
                ngrams, ngram_ids = character_ngrams(block, len(columns))
                group_keys = {
                    name: pa.repeat(value, len(ngrams)) for name, value in group.items()
                }
                characters = dict(zip(columns, ngrams.T.astype(np.int32)))
                yield pa.record_batch(
                    group_keys | {"count": np.bincount(ngram_ids.values)} | characters
                )


def _fit_models(table: pa.Table, columns: list[str]) -> list[LanguageModel]:
    models = []
    for name in sorted(table["lang"].unique().to_pylist()):
        rows = table.filter(pc.field("lang") == name).sort_by(
            [(column, "ascending") for column in [*columns, "count"]]
        )
        ngrams = np.stack(
            [rows[column].to_numpy().view(np.uint32) for column in columns], axis=1
        )
        model = CharacterModel(ngrams, counts := rows["count"].to_numpy())
        models.append(
            LanguageModel(
                name,
                model,
                -float(np.average(model.log_probabilities(ngrams), weights=counts)),
            )
        )
    return models


def _with_entropies(
    docs: DataFrame, classifier: LanguageClassifier, column: str
) -> DataFrame:
    """Add ``column``, an array of per-language cross-entropies. Its elements are null if the text has no letters."""
    docs = docs.withColumn(column, F.array().cast("array<double>"))
    for shard_index, shard in enumerate(classifier.shards):
        metric_fn = partial(
            _entropies,
            models=[language.model for language in shard],
            order=classifier.order,
        )
        docs = with_text_metrics(
            materialize(docs) if shard_index else docs,
            metric_fn,
            f"{column}_more array<double>",
        )
        docs = docs.withColumn(column, F.concat(column, f"{column}_more")).drop(
            f"{column}_more"
        )
    return docs


def _entropies(
    block: TextBlock, models: list[CharacterModel], order: int
) -> list[pa.Array]:
    entropies = pa.array(
        cross_entropies(block, models, order).ravel(), from_pandas=True
    )
    return [Ragged(entropies, np.arange(len(block) + 1) * len(models)).to_arrow()]


def _value_at_min_entropy(entropy_col: str, value_exprs: Iterable[str]) -> str:
    return f"get(array({', '.join(value_exprs)}), int(array_position({entropy_col}, array_min({entropy_col})) - 1))"


def _normalized_entropy(entropy_col: str, classifier: LanguageClassifier) -> str:
    """Return a SQL expression for the minimum entropy divided by that language's baseline entropy."""
    baselines = (
        f"{language.usual_bits!r}D" for shard in classifier.shards for language in shard
    )
    return f"try_divide(array_min({entropy_col}), {_value_at_min_entropy(entropy_col, baselines)})"


def _calibrate(
    holdout: DataFrame, classifier: LanguageClassifier
) -> tuple[float, float]:
    """Fit Platt scaling on a histogram of normalized entropies. Only the small histogram is collected to the driver."""
    texts = holdout.selectExpr(
        "lang", "stack(2, false, text, true, reverse(text)) AS (is_reversed, text)"
    )
    names = f"array({', '.join(map(literal, classifier.names))})"
    masked_bits = f"zip_with(bits, {names}, (value, name) -> if(is_reversed OR (name = lang) = is_own, value, NULL))"
    examples = (
        _with_entropies(texts, classifier, "bits")
        .selectExpr(
            "*", "explode(if(is_reversed, array(false), array(false, true))) AS is_own"
        )
        .selectExpr(f"{masked_bits} AS bits", "double(is_own) AS is_own")
        .selectExpr(
            f"round({_normalized_entropy('bits', classifier)}, {_HISTOGRAM_DIGITS}) AS relative",
            "is_own",
        )
    )
    histogram = [
        row
        for row in examples.groupBy("relative", "is_own").count().collect()
        if row.relative is not None
    ]
    entropies, labels, weights = np.array([*_PRIOR, *sorted(histogram)]).T
    num_positive = weights @ labels
    num_negative = weights @ (1 - labels)
    targets = np.where(
        labels, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    features = np.stack([np.ones_like(entropies), entropies])
    coefficients = np.zeros(2)
    for _ in range(50):
        probs = _logistic(coefficients @ features)
        hessian = (
            features * weights * probs * (1 - probs)
        ) @ features.T + 1e-9 * np.eye(2)
        coefficients += np.linalg.solve(
            hessian, features @ (weights * (targets - probs))
        )
    return tuple(coefficients.tolist())


def _logistic(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
