"""Test language model scores against a dictionary-based reference, against SQL, and on held-out documents."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from sightmill.llm import queries
from sightmill.llm.language_model import fit_mixture_weights, score_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    assign_doc_ids,
    generate_words,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_matches_sql, assert_same_rows

START, END = ("start",), ("end",)


def extract_ngrams(text, order):
    tokens = [START] * (order - 1) + words_of(text) + [END]
    return [tuple(tokens[end - order : end]) for end in range(order, len(tokens) + 1)]


def count_ngrams_and_contexts(texts, order):
    ngram_counts = Counter(
        ngram[start:]
        for text in texts
        for ngram in extract_ngrams(text, order)
        for start in range(order)
    )
    return ngram_counts, Counter(ngram[:-1] for ngram in ngram_counts.elements())


def estimate_probabilities(ngram, ngram_counts, context_counts):
    suffixes = [
        suffix
        for length in range(1, len(ngram) + 1)
        if context_counts[(suffix := ngram[-length:])[:-1]]
    ]
    bucket = len(suffixes), (
        context_counts[suffixes[-1][:-1]].bit_length() if len(suffixes) > 1 else 0
    )
    return bucket, [
        ngram_counts[suffix] / context_counts[suffix[:-1]] for suffix in suffixes
    ]


def reference_scores(rows, order):
    training_texts = [
        text for doc_id, text in rows if doc_id is not None and doc_id % 4
    ]
    ngram_counts, context_counts = count_ngrams_and_contexts(training_texts, order)
    vocab_size = sum(len(ngram) == 1 for ngram in ngram_counts) + 1
    total_tokens = context_counts[()]
    held_out = defaultdict(list)
    for text in training_texts:
        doc_ngram_counts, doc_context_counts = count_ngrams_and_contexts([text], order)
        leave_one_out_counts = (
            ngram_counts - doc_ngram_counts,
            context_counts - doc_context_counts,
        )
        for bucket, probs in (
            estimate_probabilities(ngram, *leave_one_out_counts)
            for ngram in extract_ngrams(text, order)
        ):
            quantized = (
                prob and 2 ** (round(2 * math.log2(prob)) / 2) for prob in probs
            )
            held_out[bucket].append([1 / vocab_size, *quantized])
    weights = {
        bucket: fit_mixture_weights(np.array(samples), np.ones(len(samples)))
        for bucket, samples in held_out.items()
    }

    for doc_id, text in rows:
        ngrams, score = extract_ngrams(text, order), 0.0
        for bucket, probs in (
            estimate_probabilities(ngram, ngram_counts, context_counts)
            for ngram in ngrams
        ):
            score += math.log10(
                np.average([1 / vocab_size, *probs], weights=weights.get(bucket))
            )
        base_score = sum(
            math.log10(
                (ngram_counts[ngram[-1:]] + 0.5) / (total_tokens + 0.5 * vocab_size)
            )
            for ngram in ngrams
        )
        yield doc_id, len(ngrams), sum(
            ngram[-1:] in ngram_counts for ngram in ngrams
        ), total_tokens, base_score, score


@pytest.mark.parametrize(
    "order, chunk_tokens, fan_out",
    [(3, 10**6, 99), (3, 150, 3), (1, 400, 99), (4, 400, 99)],
)
def test_scores_match_reference_regardless_of_chunking(
    spark, order, chunk_tokens, fan_out
):
    rng = random.Random(12)
    phrases = [" ".join(generate_words(rng, rng.randint(1, 4))) for _ in range(60)]
    texts = [
        " ".join(rng.choices(phrases, k=rng.randint(1, 30)) + generate_words(rng, 2))
        for _ in range(50)
    ]
    rows = assign_doc_ids(
        [
            *texts,
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS[::-1],
            "the THE " * 3000,
            texts[1].upper(),
        ]
    )
    rows += [rows[1], (None, texts[2])]
    docs = with_conflicting_columns(
        make_docs_df(spark, rows), "score", "sender", "learns"
    )
    scores = score_documents(docs, col("doc_id") % 4 > 0, order, chunk_tokens, fan_out)
    assert_same_rows(
        scores.drop("is_training", "perplexity"), reference_scores(rows, order)
    )


def test_expectation_maximisation_recovers_known_mixture_weights():
    component_probs = np.random.default_rng(0).dirichlet(np.full(50, 0.3), 3).T
    assert fit_mixture_weights(
        component_probs, 1e8 * component_probs @ [0.6, 0.3, 0.1]
    ) == pytest.approx([0.6, 0.3, 0.1], abs=1e-3)


def test_handles_empty_training_set_and_empty_input(spark):
    scores = score_documents(make_docs_df(spark, [(1, "a b"), (2, None)]), lit(False))
    assert_same_rows(
        scores, [(1, False, 3, 0, 0, 0.0, 0.0, 1.0), (2, False, 1, 0, 0, 0.0, 0.0, 1.0)]
    )
    assert score_documents(make_docs_df(spark, []), lit(True)).isEmpty()


def test_query_matches_sql_and_outperforms_unigram_baseline_on_held_out_text(
    spark, sample_dir
):
    scores = queries.document_scores(spark, sample_dir)
    assert_matches_sql(
        scores.drop("score", "perplexity"), queries.UNIGRAM_SCORES_SQL, sample_dir
    )
    base_score, score = (
        scores.where("held_out").agg(F.sum("base_score"), F.sum("score")).first()
    )
    assert base_score < score < 0
