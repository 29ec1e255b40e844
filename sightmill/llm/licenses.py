"""Detect licence notices in documents with a trained paragraph classifier.

A multinomial logistic regression predicts a licence family from a paragraph's unigrams and bigrams. The margin over
the ``unknown`` class is calibrated to a probability on held-out examples (Platt, 1999), and a prediction is confirmed
only if the paragraph matches one of the family's templates. The weights are compiled into a column expression, so a
scan uses only built-in functions and requires no shuffle.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    exp,
    flatten,
    from_json,
    get,
    greatest,
    length,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from sightmill.llm.joins import with_derived_columns
from sightmill.llm.license_texts import (
    FAMILIES,
    NOTICE_FORMATS,
    HARD_NEGATIVES,
    TEMPLATE_NOTICE_FORMATS,
    LicenseFamily,
)
from sightmill.operators.relational import checkpoint_rows, create_literal_df

UNKNOWN = "unknown"
MIN_PROBABILITY = 0.5
MIN_SIMILARITY = 0.6

# Training set limits: examples per family, and the number and length of background paragraphs from the corpus.
EXAMPLES_PER_FAMILY = 300
BACKGROUND_PARAGRAPHS = 2000
BACKGROUND_CHARS = 2000

_HELD_OUT_FRACTION = 0.25
_WORD_DROPOUT_RATE = 0.05
_REGULARISATION = 1e-4

_MODEL_SCHEMA = (
    "families array<string>, weights array<map<string, array<double>>>, intercepts array<double>, "
    "templates array<array<array<string>>>, slope double, offset double"
)


class LicenseModel(NamedTuple):
    """A linear classifier whose n-gram ``weights`` and ``intercepts`` give each family's margin over ``unknown``.

    For the largest margin x, the probability that the family is correct is 1 / (1 + exp(-``slope`` x - ``offset``)).
    ``templates`` holds the bigrams of each template, grouped by family.
    """

    families: list[str]
    weights: dict[str, list[float]]
    intercepts: list[float]
    templates: list[list[list[str]]]
    slope: float = 1.0
    offset: float = 0.0


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for use in ``body``. Spark does not eliminate common subexpressions in array functions."""
    return transform(array(value), body)[0]


def _typed_literal(value: object, schema: str) -> Column:
    return from_json(lit(json.dumps(value)), schema)


def _tokenize(paragraph: Column | str) -> Column:
    return regexp_extract_all(lower(paragraph), lit(r"[\p{L}\p{N}]++"), 0)


def _bigrams(words: Column) -> Column:
    num_bigrams = greatest(size(words) - 1, lit(0))
    return zip_with(
        F.slice(words, 1, num_bigrams),
        F.slice(words, 2, num_bigrams),
        lambda a, b: concat(a, lit(" "), b),
    )


def _ngrams(paragraph: Column | str) -> Column:
    return _let(_tokenize(paragraph), lambda words: concat(words, _bigrams(words)))


def _template_similarity(templates: Column, ngrams: Column) -> Column:
    """Return the highest fraction of any template's bigrams that appear in ``ngrams``."""
    return array_max(
        transform(
            templates,
            lambda bigrams: size(array_intersect(ngrams, bigrams)) / size(bigrams),
        )
    )


def _model_literal(model: LicenseModel) -> Column:
    """Encode the model as one literal. Spark map lookups are linear scans, so weights are hashed into many small maps."""
    buckets = [{} for _ in range(2 * len(model.weights))]
    for ngram, weights in model.weights.items():
        buckets[zlib.crc32(ngram.encode()) % len(buckets)][ngram] = weights
    return _typed_literal(model._replace(weights=buckets)._asdict(), _MODEL_SCHEMA)


def _best_family(ngrams: Column, model_col: Column) -> Column:
    """Return the margin (``lead``) and index (``place``) of the top-scoring family. Ties go to the lowest index."""
    buckets = model_col["weights"]

    def lookup_weights(ngram: Column) -> Column:
        return buckets[(crc32(ngram) % size(buckets)).cast("int")][ngram]

    return aggregate(
        array_distinct(
            F.filter(ngrams, lambda ngram: lookup_weights(ngram).isNotNull())
        ),
        model_col["intercepts"],
        lambda margins, ngram: zip_with(
            margins, lookup_weights(ngram), lambda margin, weight: margin + weight
        ),
        lambda margins: struct(
            array_max(margins).alias("lead"),
            (array_position(margins, array_max(margins)) - 1)
            .cast("int")
            .alias("place"),
        ),
    )


def _predict_family(
    paragraph: Column | str, model_col: Column, min_probability: float
) -> Column:
    def build_prediction(ngrams: Column, best: Column) -> Column:
        probability = 1 / (
            1 + exp(-model_col["slope"] * best["lead"] - model_col["offset"])
        )
        is_confident = probability >= min_probability
        return struct(
            when(is_confident, model_col["families"][best["place"]])
            .otherwise(UNKNOWN)
            .alias("family"),
            probability.alias("probability"),
            when(
                is_confident,
                _template_similarity(model_col["templates"][best["place"]], ngrams),
            ).alias("similarity"),
        )

    return _let(
        _ngrams(paragraph),
        lambda ngrams: _let(
            _best_family(ngrams, model_col), lambda best: build_prediction(ngrams, best)
        ),
    )


def classify(
    paragraph: Column | str,
    model: LicenseModel,
    min_probability: float = MIN_PROBABILITY,
) -> Column:
    """Return a paragraph's ``family`` (or ``unknown``) with the top family's ``probability`` and template ``similarity``."""
    return _let(
        _model_literal(model),
        lambda model_col: _predict_family(paragraph, model_col, min_probability),
    )


def _deterministic_rand(*seed_cols: Column | str) -> Column:
    """Hash the given columns to a deterministic pseudorandom number in [0, 1)."""
    return pmod(xxhash64(*seed_cols), lit(2**32)) / 2**32


def _deterministic_choice(choices: Column, *seed_cols: Column | str) -> Column:
    return get(choices, (_deterministic_rand(*seed_cols) * size(choices)).cast("int"))


def _sample_background_paragraphs(
    docs: DataFrame, templates: list[list[str]], sample_size: int
) -> list[str]:
    """Uniformly sample up to ``sample_size`` paragraphs, one per document, excluding any that match a notice template."""
    sampled_df = (
        docs.where(_deterministic_rand("text") * docs.count() < 2 * sample_size)
        .select(
            _deterministic_rand("text").alias("draw"),
            _deterministic_choice(split("text", "\n"), lit(1), "text").alias("text"),
        )
        .where(length("text") <= BACKGROUND_CHARS)
        .distinct()
        .orderBy("draw", "text")
        .limit(sample_size)
    )
    templates = _typed_literal(templates, "array<array<string>>")
    shared_bigrams = array_intersect(
        _ngrams("text"), array_distinct(flatten(templates))
    )
    is_background = (
        _let(shared_bigrams, lambda bigrams: _template_similarity(templates, bigrams))
        < MIN_SIMILARITY
    )
    return sorted(
        {text for (text,) in sampled_df.where(is_background).select("text").collect()}
    )


def _build_training_examples(
    docs: DataFrame, phrases: list[tuple[int, str]], background: list[str]
) -> DataFrame:
    """Augment labelled phrases and background text with word dropout, prepending a background paragraph to about half."""
    background_pool = _typed_literal(background or [""], "array<string>")
    rows = [
        (example_id, *row)
        for example_id, row in enumerate(
            [*phrases, *((0, text) for text in background)]
        )
    ]
    background_text = _deterministic_choice(background_pool, "number")
    phrase = replace(
        "text",
        lit("{}"),
        coalesce(
            _deterministic_choice(_tokenize(background_text), "number", lit(1)),
            lit("Example"),
        ),
    )
    retained_words = F.filter(
        split(phrase, " "),
        lambda _, index: _deterministic_rand("number", lit(2), index)
        >= _WORD_DROPOUT_RATE,
    )
    text = concat_ws(
        " ",
        when(_deterministic_rand("number", lit(3)) < 0.5, background_text),
        retained_words,
    )
    return create_literal_df(
        docs.sparkSession, {"number": "int", "label": "int", "text": "string"}, rows
    ).select(
        "label",
        _ngrams(text).alias("ngrams"),
        (_deterministic_rand("number", lit(4)) < _HELD_OUT_FRACTION).alias(
            "is_held_out"
        ),
    )


def fit_license_model(
    docs: DataFrame,
    families: Mapping[str, LicenseFamily] = FAMILIES,
    family_examples: int = EXAMPLES_PER_FAMILY,
    background_paragraphs: int = BACKGROUND_PARAGRAPHS,
) -> LicenseModel:
    """Train and calibrate the classifier on a dataset whose size is bounded regardless of corpus size.

    Each family gets about ``family_examples`` augmented copies of its statements. The ``unknown`` class is trained on
    hard negatives, notices for synthetic licence names, and up to ``background_paragraphs`` paragraphs sampled from
    ``docs``, which may be empty.
    """
    unknown_family = LicenseFamily(
        ("{}", "{} License", "{} Public License", "{} License, Version 2.0"), ("{}",)
    )
    groups = [
        (0, HARD_NEGATIVES),
        *[(0, unknown_family.statements(NOTICE_FORMATS))] * 3,
    ]
    groups += [
        (label, family.statements(NOTICE_FORMATS))
        for label, family in enumerate(families.values(), 1)
    ]
    phrases = [
        (label, text)
        for label, texts in groups
        for text in texts * -(-family_examples // len(texts))
    ]

    statements = [
        family.statements(TEMPLATE_NOTICE_FORMATS) for family in families.values()
    ]
    statements = _typed_literal(statements, "array<array<string>>")
    templates, vocabulary = (
        docs.sparkSession.range(0, 1, numPartitions=1)
        .select(
            transform(
                statements,
                lambda texts: transform(
                    texts, lambda text: array_distinct(_bigrams(_tokenize(text)))
                ),
            ),
            flatten(
                transform(
                    _typed_literal(
                        sorted({text for _, text in phrases}), "array<string>"
                    ),
                    _ngrams,
                )
            ),
        )
        .first()
    )
    vocabulary = sorted(set(vocabulary))
    background = _sample_background_paragraphs(
        docs,
        [bigrams for family_templates in templates for bigrams in family_templates],
        background_paragraphs,
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "ngrams", "features", binary=True
    )
    examples_df = checkpoint_rows(
        vectorizer.transform(_build_training_examples(docs, phrases, background))
    )

    estimator = LogisticRegression(
        regParam=_REGULARISATION, standardization=False, tol=1e-4
    )
    classifier = estimator.fit(
        examples_df.where("NOT is_held_out"), {estimator.family: "multinomial"}
    )
    weights = classifier.coefficientMatrix.toArray()
    intercepts = classifier.interceptVector.toArray()
    margin_weights = dict(
        zip(vocabulary, (weights[1:] - weights[0]).T.round(4).tolist())
    )
    model = LicenseModel(
        list(families),
        margin_weights,
        (intercepts[1:] - intercepts[0]).round(4).tolist(),
        templates,
    )

    calibration_df = checkpoint_rows(
        examples_df.where("is_held_out")
        .withColumn(
            "best",
            _let(
                _model_literal(model),
                lambda model_col: _best_family(col("ngrams"), model_col),
            ),
        )
        .select(
            "best.lead",
            (col("best.place") + 1 == col("label")).cast("int").alias("label"),
        )
    )
    calibrator = estimator.fit(
        VectorAssembler(inputCols=["lead"], outputCol="features").transform(
            calibration_df
        )
    )
    return model._replace(
        slope=float(calibrator.coefficients[0]), offset=calibrator.intercept
    )


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    separator: str = "\n",
    min_probability: float = MIN_PROBABILITY,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Add each row's detected ``notices``, confirmed ``licenses`` sorted by name, and most probable confirmed ``license``.

    Text is split into paragraphs on the ``separator`` regex; use a blank-line pattern for hard-wrapped text. Each
    paragraph is classified in full and assigned one family. Every paragraph not classified as ``unknown`` produces a
    notice with its zero-based index, ``family``, ``probability``, template ``similarity`` and a ``confirmed`` flag,
    which is true if the similarity is at least ``min_similarity``.

    ``license`` is ``unknown`` when no notice is confirmed, including for null or empty text. Ties are broken by
    licence name in ascending order. Duplicate rows get identical results, and empty input produces empty output.
    """

    def build_notice(paragraph: Column, index: Column, model_col: Column) -> Column:
        return _let(
            _predict_family(paragraph, model_col, min_probability),
            lambda prediction: struct(
                index.alias("paragraph"),
                *(
                    prediction[name].alias(name)
                    for name in ("family", "probability", "similarity")
                ),
                (prediction["similarity"] >= min_similarity).alias("confirmed"),
            ),
        )

    def summarize_notices(notices: Column) -> dict[str, Column]:
        confirmed = F.filter(notices, lambda notice: notice["confirmed"])
        sort_keys = transform(
            confirmed,
            lambda notice: struct(
                -notice["probability"], notice["family"].alias("family")
            ),
        )
        return {
            "license": coalesce(array_min(sort_keys)["family"], lit(UNKNOWN)),
            "licenses": sort_array(array_distinct(confirmed["family"])),
            "notices": notices,
        }

    paragraphs = split(coalesce("text", lit("")), separator)
    predictions = _let(
        _model_literal(model),
        lambda model_col: transform(
            paragraphs, lambda text, index: build_notice(text, index, model_col)
        ),
    )
    return with_derived_columns(
        docs,
        F.filter(predictions, lambda prediction: prediction["family"] != UNKNOWN),
        summarize_notices,
    )
