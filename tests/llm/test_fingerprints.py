"""Test fingerprints against a byte-by-byte reference, and their similarity against plain edit distance."""

import random
import re
from functools import cache

import numpy as np
import pytest

from sightmill.llm.fingerprints import fingerprint_similarity, with_fingerprints
from sightmill.llm.hashing import STEP, hash_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_dicts,
    make_docs_df,
    assign_doc_ids,
    get_executed_plan,
    generate_words,
    with_conflicting_columns,
)
from tests.support import table

BASE64_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"


def signature(data: bytes, block_size: int) -> str:
    chars, start, window = [], 0, 0
    for end, byte in enumerate(data, 1):
        window = (window << 8 | byte) % 2**56
        if end == len(data) or (
            end >= 7 and (window + 1) * int(STEP) % 2**64 < (2**64 - 1) // block_size
        ):
            chunk = np.frombuffer(data[start:end], np.uint8)
            chars.append(
                BASE64_ALPHABET[
                    hash_spans(chunk, np.array([0]), np.array([len(chunk)]))[0] >> 58
                ]
            )
            start = end
    return re.sub(r"(.)\1{3,}", r"\1\1\1", "".join(chars))


def reference_fingerprint(text: str | None) -> str:
    data, block_size = (text or "").encode(), 3
    get_signature = cache(lambda block_size: signature(data, block_size))
    while 64 * block_size < len(data):
        block_size *= 2
    while len(get_signature(block_size)) < 16 and block_size > 3:
        block_size //= 2
    while max(len(get_signature(block_size)), len(get_signature(2 * block_size))) > 128:
        block_size *= 2
    return f"{block_size}:{get_signature(block_size)}:{get_signature(2 * block_size)}"


def compute_fingerprints(spark, texts):
    return [
        row.fingerprint
        for row in with_fingerprints(make_docs_df(spark, assign_doc_ids(texts)))
        .sort("doc_id")
        .collect()
    ]


def compute_similarities(spark, pairs):
    return [
        row[0]
        for row in table(spark, {"a": "string", "b": "string"}, pairs)
        .select(fingerprint_similarity("a", "b"))
        .collect()
    ]


def test_fingerprints_match_bytewise_reference(spark):
    rng = random.Random(1)
    texts = [
        " ".join(generate_words(rng, count, "bb"))
        for count in (2, 9, 25, 30, 60, 400, 30_000)
    ]
    texts += [*EDGE_CASE_TEXTS, "a" * 5000, "one two three " * 900, texts[5]]
    rows = [*assign_doc_ids(texts), (None, texts[3]), (0, texts[0])]
    result = with_fingerprints(
        with_conflicting_columns(make_docs_df(spark, rows), "fingerprint")
    )
    actual = collect_dicts(result)
    assert [row["fingerprint"] for row in actual] == [
        reference_fingerprint(text) for _, text in rows
    ]
    assert reference_fingerprint(None) == "3::" and "Exchange" not in get_executed_plan(
        result
    )
    assert_conflicting_columns_preserved(actual)


def test_similarity_decreases_with_changed_fraction_of_long_text(spark):
    rng = random.Random(2)
    words = generate_words(rng, 40_000)
    other_words = generate_words(rng, 40_000)
    versions = (
        words,
        ["new", *words],
        words[:32_000] + other_words[:8000],
        words[:22_000],
        other_words,
    )
    original, *variants = compute_fingerprints(
        spark, [" ".join(version) for version in versions]
    )
    shifted, new_ending, truncated, unrelated = compute_similarities(
        spark, [(original, variant) for variant in variants]
    )
    assert (
        shifted > 0.95
        and 0.6 < new_ending < 0.95
        and 0.3 < truncated < new_ending
        and unrelated == 0
    )


def test_signatures_are_compared_at_common_block_sizes_only(spark):
    cases = {
        ("6:abcdefgh:WXYZ", "6:abcdefXh:wxyz"): 7 / 8,
        ("6:abcdefgh:VWXYZ", "6:abcdXXXX:VWXYz"): 4 / 5,
        ("12:abcdef:x", "6:y:abcde"): 5 / 6,
        ("6:y:abcde", "12:abcdef:x"): 5 / 6,
        ("24:abcdef:abcdef", "6:abcdef:abcdef"): 0,
        ("6:abcXdef:", "6:abcYdef:"): 0,
        ("3::", "3::"): 1,
        ("3::", "3:a:a"): 0,
        (None, "3:a:a"): None,
    }
    assert compute_similarities(spark, list(cases)) == pytest.approx(
        list(cases.values())
    )


def test_empty_input_returns_no_rows(spark):
    assert compute_fingerprints(spark, []) == []
