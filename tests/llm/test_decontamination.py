"""Test greedy string tiling against a quadratic reference, and the seed join against all-pairs tiling."""

import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from sightmill.llm import queries
from sightmill.llm.decontamination import (
    drop_contaminated,
    greedy_string_tiling,
    mark_contaminated,
)
from sightmill.llm.hashing import mix64
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_dicts,
    make_docs_df,
    assign_doc_ids,
    generate_words,
    with_conflicting_columns,
)
from tests.support import read_records, table


def tokenize_words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def reference_tiles(item, text, min_match):
    item, text, tiles = list(item), list(text), []

    def match_length_at(item_pos, text_pos):
        pairs = zip(item[item_pos:], text[text_pos : text_pos + len(item)])
        return [
            left is not None and left == right for left, right in [*pairs, (None, None)]
        ].index(False)

    while True:
        starts = (
            (item_pos, text_pos)
            for item_pos, item_word in enumerate(item)
            for text_pos, text_word in enumerate(text)
            if item_word == text_word
        )
        neg_length, item_pos, text_pos = min(
            ((-match_length_at(*pair), *pair) for pair in starts), default=(0, 0, 0)
        )
        if -neg_length < min_match:
            return tiles
        item[item_pos : item_pos - neg_length] = text[
            text_pos : text_pos - neg_length
        ] = [None] * -neg_length
        tiles.append((item_pos, text_pos, -neg_length))


@settings(max_examples=300)
@given(
    st.lists(st.integers(1, 3), max_size=25),
    st.lists(st.integers(1, 3), max_size=40),
    st.integers(1, 4),
)
def test_rolling_hash_tiling_matches_quadratic_reference(item, text, min_match):
    hashed = (mix64(np.array(words, np.uint64)) for words in (item, text))
    assert greedy_string_tiling(*hashed, min_match) == reference_tiles(
        item, text, min_match
    )


def test_tiling_handles_long_runs_of_one_word():
    assert greedy_string_tiling(
        np.full(5000, 7, np.uint64), np.full(500_000, 7, np.uint64), 4
    ) == [(0, 0, 5000)]


def test_mark_contaminated_matches_all_pairs_tiling(spark, join_route):
    rng = random.Random(11)

    def make_text(*parts):
        return " ".join(
            " ".join([*generate_words(rng, 20, "cc"), *part]) for part in parts
        )

    item_a = generate_words(rng, 40)
    item_b = generate_words(rng, 24, "bb")
    prefix = "which of the following is true".split()
    long_prefix = "choose the one best answer from these here".split()
    questions = [
        [*prefix_words, *generate_words(rng, count)]
        for prefix_words, count in [(prefix, 14), (long_prefix, 3)]
        for _ in range(10)
    ]
    items = assign_doc_ids(
        [
            *(" ".join(words) for words in (item_a, item_a, item_b, *questions)),
            "too short here",
            *EDGE_CASE_TEXTS,
        ]
    )
    texts = [
        make_text(item_a),
        make_text(item_a[30:], item_a[10:30], item_a[:10]),
        make_text(item_a[:20]),
        make_text(item_a[:19], item_a[:19]),
        make_text(*(item_a[start : start + 3] for start in range(0, 40, 3))),
        make_text([f"“{word.upper()}”," for word in item_b], item_a),
        make_text(generate_words(rng, 8000, "cc"), item_b),
        make_text(prefix),
        make_text(questions[3][10:14], prefix),
        make_text(long_prefix),
        "too short here",
        *EDGE_CASE_TEXTS,
    ]
    rows = [*assign_doc_ids(texts), (0, texts[0]), (0, "clean"), (None, texts[1])]
    benchmark = with_conflicting_columns(
        table(spark, BENCHMARK_SCHEMA, items), "item", "seeds"
    )
    actual = collect_dicts(
        mark_contaminated(
            with_conflicting_columns(make_docs_df(spark, rows), "item_id"), benchmark
        )
    )

    assert len(actual) == len(rows)
    assert {row["doc_id"] for row in actual if row["contaminated"]} == {
        0,
        1,
        2,
        5,
        6,
        8,
        9,
        16,
        None,
    }
    distinct_items = {
        item_id: tokenize_words(text)
        for item_id, text in items
        if item_id != 1 and tokenize_words(text)
    }
    for row in actual:
        words = tokenize_words(row["text"])
        coverage_by_item = {
            item_id: sum(n for *_, n in reference_tiles(item_words, words, 4))
            / len(item_words)
            for item_id, item_words in distinct_items.items()
        }
        leaked_items = {
            item_id: coverage
            for item_id, coverage in coverage_by_item.items()
            if coverage >= 0.5
        }
        best_item_id = max(leaked_items, key=leaked_items.get, default=None)
        assert (row["n_items"], row["item_id"], row["coverage"]) == (
            len(leaked_items),
            best_item_id,
            leaked_items.get(best_item_id, 0),
        )
        for tile in row["tiles"]:
            matched_words = distinct_items[best_item_id][tile["item_word"] :][
                : tile["n_words"]
            ]
            assert (
                tokenize_words(row["text"][tile["start"] : tile["end"]])
                == matched_words
            )
    assert_conflicting_columns_preserved(actual)


def test_query_flags_documents_containing_benchmark_items(spark, sample_dir):
    items = [
        " ".join(tokenize_words(row["text"]))
        for row in read_records(sample_dir, "benchmark")
    ]
    texts = {
        row["doc_id"]: " ".join(tokenize_words(row["text"]))
        for row in read_records(sample_dir, "documents")
    }
    expected_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    assert expected_ids and expected_ids == {
        row.doc_id
        for row in queries.benchmark_leaks(spark, sample_dir).collect()
        if row[1]
    }


def test_handles_empty_benchmark_and_empty_corpus(spark):
    docs = with_conflicting_columns(
        make_docs_df(spark, assign_doc_ids(EDGE_CASE_TEXTS))
    )
    benchmark = table(spark, BENCHMARK_SCHEMA, [(1, "a b c d")])
    assert collect_dicts(
        drop_contaminated(docs, benchmark.limit(0)).sort("doc_id")
    ) == collect_dicts(docs)
    assert mark_contaminated(make_docs_df(spark, []), benchmark).isEmpty()
