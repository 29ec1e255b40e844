"""Test connected components against an all-pairs reference, and MinHash estimates against exact Jaccard similarity."""

import random

import numpy as np
import pyarrow as pa
import pytest

from sightmill.llm import clustering, queries
from sightmill.llm.minhash import SimilarityConfig
from sightmill.llm.near_duplicates import (
    drop_near_duplicates,
    estimate_similarity,
    min_similarity_estimate,
    mark_near_duplicates,
    pack_low_bits,
)
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_dicts,
    make_docs_df,
    apply_random_edits,
    assign_doc_ids,
    generate_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_records

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def reference_near_duplicates(rows, shingle_size, threshold_percent):
    shingle_sets = [corpus.get_shingles(text, shingle_size) for _, text in rows]
    components = corpus.find_connected_components(
        shingle_sets,
        lambda left, right: corpus.is_similar(left, right, threshold_percent),
    )
    component_ids = [
        min((rows[i][0] for i in component if rows[i][0] is not None), default=None)
        for component in components
    ]
    return [
        (doc_id, len(shingles), component_id, doc_id == component_id)
        for (doc_id, _), shingles, component_id in zip(
            rows, shingle_sets, component_ids
        )
    ]


def make_edge_case_rows():
    rng = random.Random(8)
    base_words = generate_words(rng, 100)
    long_words = generate_words(rng, 30_000)
    boundary_words = [f"w{number}" for number in range(22)]
    edit_chain = [generate_words(rng, 120)]
    for _ in range(15):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    variants = [
        apply_random_edits(rng, base_words, rng.randint(1, 4)) for _ in range(70)
    ]
    texts = [
        " ".join(words)
        for words in (
            base_words,
            *variants,
            *edit_chain,
            long_words,
            apply_random_edits(rng, long_words, 50),
            boundary_words,
            boundary_words[:19],
        )
    ]
    texts += [
        texts[0].upper().replace(" ", "\n "),
        "two WORDS",
        "w0 w1",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[texts[80]] * 30,
    ]
    rng.shuffle(texts)
    rows = assign_doc_ids(texts, -5)
    return [
        *rows,
        rows[0],
        (rows[1][0], "another text under a used id"),
        (None, "one"),
        (None, "alone"),
    ]


@pytest.mark.parametrize("block_texts", [6, clustering.TEXTS_PER_BLOCK])
def test_components_match_all_pairs_reference(spark, block_texts):
    rows = make_edge_case_rows()
    docs = with_conflicting_columns(make_docs_df(spark, rows), "kept")
    result = mark_near_duplicates(
        docs, SimilarityConfig(3, 0.85), block_texts=block_texts
    )
    assert_same_rows(result.select(*COLUMNS), reference_near_duplicates(rows, 3, 85))
    corpus.assert_conflicting_columns_preserved(collect_dicts(result))


def test_query_matches_all_pairs_reference(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_records(sample_dir, "documents")
    ]
    assert_same_rows(
        queries.near_duplicate_components(spark, sample_dir),
        reference_near_duplicates(rows, 3, 85),
    )


def test_deduplicates_large_cluster_without_cross_block_comparisons(spark, monkeypatch):
    base_text = " ".join(generate_words(random.Random(9), 200))
    group_counts = []
    original_open_groups = clustering._open_groups

    def spy_open_groups(*args):
        groups = original_open_groups(*args)
        group_counts.append(groups.count())
        return groups

    monkeypatch.setattr(clustering, "_open_groups", spy_open_groups)
    rows = assign_doc_ids(
        [
            *(f"{base_text} page{number}" for number in range(3000)),
            None,
            "",
            "unrelated",
        ]
    )
    docs = with_conflicting_columns(make_docs_df(spark, [*rows, (None, "unrelated")]))
    deduplicated_docs = drop_near_duplicates(docs)
    assert deduplicated_docs.columns == docs.columns and group_counts == [0]
    assert_same_rows(deduplicated_docs.select("doc_id", "text"), [rows[0], *rows[-3:]])


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize("shared, true", [(0, 0), (100, 1 / 3), (184, 184 / 216)])
def test_similarity_estimate_corrects_for_random_collisions(bits, shared, true):
    config = SimilarityConfig(1, 0.85)
    starts = [1000 * pair + shift for pair in range(400) for shift in (0, 200 - shared)]
    texts = pa.array(
        [" ".join(map(str, range(start, start + 200))) for start in starts]
    )
    signatures = pack_low_bits(config.minima(config.shingle_sets(texts)), bits)
    estimates = estimate_similarity(signatures[::2], signatures[1::2], 128)
    match_prob = true + (1 - true) / 2**bits
    assert signatures[0].nbytes == 16 * bits and estimates.mean() == pytest.approx(
        true, abs=0.015
    )
    assert estimates.std() == pytest.approx(
        np.sqrt(match_prob * (1 - match_prob) / 128) / (1 - 2**-bits), rel=0.15
    )
    assert (estimates >= min_similarity_estimate(config, bits)).mean() == pytest.approx(
        float(true > 0.85), abs=0.01
    )


def test_lsh_uses_largest_band_size_that_meets_recall_target():
    config = SimilarityConfig(3, 0.85)
    assert (
        config.miss_probability(config.band_rows) <= 1e-6 < config.miss_probability(6)
    )
    with pytest.raises(ValueError, match="too few"):
        SimilarityConfig(threshold=0.1, permutations=16)


def test_empty_input_returns_no_rows(spark):
    assert mark_near_duplicates(make_docs_df(spark, [])).isEmpty()
