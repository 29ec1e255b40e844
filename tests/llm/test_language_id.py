"""Test code lengths against a reference PPM coder, and check accuracy on held-out documents."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from sightmill.llm import queries
from sightmill.llm.language_id import (
    fit_language_id_model,
    identify_languages,
    filter_by_language,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    assert_conflicting_columns_preserved,
    collect_dicts,
    make_docs_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support import read_records, table

LABELLED_SCHEMA = {**DOCS_SCHEMA, "lang": "string"}
ORDER = 4

_rng = random.Random(3)
TRAINING_ROWS = [
    (1, " ".join(generate_words(_rng, 80, lang)) + ".", lang)
    for lang in SYLLABLES
    for _ in range(6)
]
TRAINING_ROWS += [
    TRAINING_ROWS[0],
    (2, None, "aa"),
    (3, "123", "digits"),
    (None, "without any label", None),
]


def events(text):
    data = (
        b" " * ORDER
        + "".join(
            f"{word} " for word in re.findall(r"[^\W\d_]+", (text or "").lower())
        ).encode()
    )
    return [(data[pos - ORDER : pos], data[pos]) for pos in range(ORDER, len(data))]


def reference_code_length(text, training_texts):
    tree, bits = defaultdict(Counter), 0.0
    for context, byte in (
        event for training_text in training_texts for event in events(training_text)
    ):
        for start in range(ORDER + 1):
            tree[context[start:]][byte] += 1
    for context, byte in events(text):
        excluded = set()
        for byte_counts in filter(
            None, (tree[context[start:]] for start in range(ORDER + 1))
        ):
            total = len(byte_counts) + sum(
                count for symbol, count in byte_counts.items() if symbol not in excluded
            )
            bits += math.log2(total / byte_counts.get(byte, len(byte_counts)))
            if byte in byte_counts:
                break
            excluded |= set(byte_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_id_model(
        with_conflicting_columns(table(spark, LABELLED_SCHEMA, TRAINING_ROWS), "ngram")
    )


def test_code_lengths_match_ppm_reference_with_escapes_and_exclusion(spark, model):
    rng = random.Random(4)
    texts = [
        " ".join(generate_words(rng, count, lang)).title()
        for lang in SYLLABLES
        for count in (1, 3, 50)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "qqq жук",
        "u",
        texts[0],
        " ".join(generate_words(rng, 500, "aa") + generate_words(rng, 9000, "cc")),
    ]
    actual = collect_dicts(
        identify_languages(
            with_conflicting_columns(
                make_docs_df(spark, [(None, text) for text in texts]), "score"
            ),
            model,
        )
    )
    assert len(actual) == len(texts) and actual[-1]["lang_pred"] == "cc"
    for row in actual:
        prediction = (row["lang_pred"], row["score"], row["bits_per_byte"])
        n_bytes = len(events(row["text"]))
        bits = {
            lang: reference_code_length(
                row["text"], [text for _, text, label in TRAINING_ROWS if label == lang]
            )
            for lang in SYLLABLES
        }
        best_lang = min(bits, key=bits.get)
        score = 1 / sum(
            2 ** (bits[best_lang] - lang_bits) for lang_bits in bits.values()
        )
        assert prediction == (
            pytest.approx((best_lang, score, bits[best_lang] / n_bytes))
            if n_bytes
            else ("und", 0, None)
        )
    assert_conflicting_columns_preserved(actual)


@pytest.mark.parametrize("max_ngrams", [600, 10**6])
def test_model_respects_max_ngrams_and_probabilities_sum_to_one(spark, max_ngrams):
    trees = fit_language_id_model(
        table(spark, LABELLED_SCHEMA, TRAINING_ROWS), max_ngrams=max_ngrams
    ).trees
    assert (
        list(trees) == list(SYLLABLES)
        and sum(len(tree.byte_bits) for tree in trees.values()) <= max_ngrams
    )
    for context in (b"    ", b"keit", b"zzka", b"zzzz"):
        ngrams = 5 << 56 | int.from_bytes(context) << 8 | np.arange(256)
        assert [
            np.exp2(-tree.code_lengths(ngrams, ORDER)).sum() for tree in trees.values()
        ] == pytest.approx([1] * 3)


def test_language_ties_are_broken_alphabetically(spark):
    docs = table(
        spark, LABELLED_SCHEMA, [(1, "same words", "y"), (2, "same words", "x")]
    )
    actual = identify_languages(docs, fit_language_id_model(docs)).collect()
    assert {(row.lang_pred, row.score) for row in actual} == {("x", 0.5)}


def test_filter_drops_other_languages_and_texts_without_letters(spark, model):
    texts = [" ".join(generate_words(random.Random(5), 30, lang)) for lang in SYLLABLES]
    texts += ["совсем другой язык", "1 2", None]
    docs = with_conflicting_columns(make_docs_df(spark, enumerate(texts)))
    assert collect_dicts(filter_by_language(docs, model)) == collect_dicts(docs)[:3]
    assert (
        collect_dicts(filter_by_language(docs, model, ["bb"]))
        == collect_dicts(docs)[1:2]
    )


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = fit_language_id_model(table(spark, LABELLED_SCHEMA, []))
    assert (
        identify_languages(make_docs_df(spark, [(1, "text")]), empty_model)
        .first()
        .lang_pred
        == "und"
    )
    assert filter_by_language(make_docs_df(spark, [(1, "text")]), empty_model).isEmpty()
    assert identify_languages(make_docs_df(spark, []), model).isEmpty()


def test_query_predicts_language_of_held_out_documents(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_records(sample_dir, "documents")
    }
    actual = queries.document_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in actual} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in actual if row.held_out])
        > 0.98
    )
