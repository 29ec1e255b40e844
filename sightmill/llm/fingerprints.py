"""Document fingerprinting with context-triggered piecewise hashing (Kornblum, 2006).

A rolling hash of the last seven bytes determines chunk boundaries, so an edit only affects nearby boundaries. Each
chunk is hashed to one Base64 character. Texts that share passages therefore share signature substrings, and the edit
distance between two short signatures is a proxy for that between two texts of any length.
"""

from __future__ import annotations

import re
import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_overlap,
    greatest,
    length,
    levenshtein,
    lit,
    regexp_extract_all,
    split,
    when,
)

from sightmill.llm.blocks import Ragged, map_blocks
from sightmill.llm.hashing import STEP, uint64_windows, hash_spans

WINDOW_BYTES = 7
MIN_BLOCK_SIZE = 3

# Minimum, target and maximum signature length. The block size aims for the target and is adjusted only if the
# signature falls outside the bounds.
FEWEST_LETTERS = 16
USUAL_LETTERS = 64
MOST_LETTERS = 128

_BASE64_ALPHABET = np.frombuffer(
    f"{string.ascii_uppercase}{string.ascii_lowercase}{string.digits}+/".encode(),
    np.uint8,
)


def _compute_signatures(texts: pa.Array, block_sizes: np.ndarray) -> np.ndarray:
    """Hash each chunk of each text to one character. A boundary at one block size is one at every smaller size too."""
    text = Ragged.of_bytes(texts)
    # Treat each window as a 56-bit integer; the multiplication mixes all of its bits into the high bits.
    rolling_hashes = ((uint64_windows(text.values, ">") >> 8) + 1) * STEP
    triggers = np.flatnonzero(
        rolling_hashes
        < np.repeat((2**64 - 1) // block_sizes.astype(np.uint64), text.lengths)
    )
    ends = triggers + WINDOW_BYTES
    boundaries = np.union1d(
        text.offsets,
        ends[ends < text.offsets[text.offsets.searchsorted(triggers, "right")]],
    )
    chars = (
        _BASE64_ALPHABET[hash_spans(text.values, boundaries[:-1], boundaries[1:]) >> 58]
        .tobytes()
        .decode()
    )
    spans = pairwise(boundaries.searchsorted(text.offsets).tolist())
    return np.array(
        [re.sub(r"(.)\1{3,}", r"\1\1\1", chars[start:end]) for start, end in spans], "T"
    )


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    scale = np.maximum(
        Ragged.of_bytes(texts).lengths / (USUAL_LETTERS * MIN_BLOCK_SIZE), 1
    )
    sizes = MIN_BLOCK_SIZE << np.ceil(np.log2(scale)).astype(np.int64)
    fine = _compute_signatures(texts, sizes)
    coarse = _compute_signatures(texts, 2 * sizes)
    str_len = np.strings.str_len

    while (
        too_short := (str_len(fine) < FEWEST_LETTERS) & (sizes > MIN_BLOCK_SIZE)
    ).any():
        sizes[too_short] //= 2
        fine[too_short], coarse[too_short] = (
            _compute_signatures(texts.filter(too_short), sizes[too_short]),
            fine[too_short],
        )
    while (too_long := np.maximum(str_len(fine), str_len(coarse)) > MOST_LETTERS).any():
        sizes[too_long] *= 2
        fine[too_long], coarse[too_long] = coarse[too_long], _compute_signatures(
            texts.filter(too_long), 2 * sizes[too_long]
        )
    return pa.array(
        [
            f"{size}:{fine_sig}:{coarse_sig}"
            for size, fine_sig, coarse_sig in zip(sizes, fine, coarse)
        ],
        pa.string(),
    )


def fingerprint(text: Column | str) -> Column:
    """Return ``size:fine:coarse``: a block size in bytes and the text's signatures at that size and at twice that size.

    A signature has at most 128 characters and at most three identical characters in a row. It is never truncated:
    longer texts use a larger block size. Null or empty text gives ``3::``, and identical texts have identical
    fingerprints.
    """
    return map_blocks(_compute_fingerprints, "string", text)


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` column without a shuffle. Duplicate rows are kept; empty input produces empty output."""
    return docs.withColumn("fingerprint", fingerprint("text"))


def _signature_similarity(left: Column, right: Column, min_run: int) -> Column:
    has_common_substring = arrays_overlap(
        *(
            regexp_extract_all(signature, lit(f"(?=(.{{{min_run}}}))"))
            for signature in (left, right)
        )
    )
    max_length = greatest(length(left), length(right))
    return when(
        has_common_substring, 1 - levenshtein(left, right) / max_length
    ).otherwise(0.0)


def fingerprint_similarity(
    left: Column | str, right: Column | str, min_run: int = 4
) -> Column:
    """Return the similarity of two fingerprints, from 0 to 1, as ``1 - edit distance / longer signature length``.

    Signatures are compared at every block size the fingerprints share, and the highest score is used. The similarity
    is 0 if they share no block size or no substring of ``min_run`` characters. Identical fingerprints score 1, and the
    result is null if either is null.
    """
    left, right = split(left, ":"), split(right, ":")
    size_ratio = left[0].cast("bigint") / right[0].cast("bigint")

    def compare_signatures(left_index: int, right_index: int) -> Column:
        return _signature_similarity(left[left_index], right[right_index], min_run)

    return (
        when(left == right, 1.0)
        .when(
            size_ratio == 1,
            greatest(compare_signatures(1, 1), compare_signatures(2, 2)),
        )
        .when(size_ratio == 2, compare_signatures(1, 2))
        .when(size_ratio == 0.5, compare_signatures(2, 1))
        .when(size_ratio.isNotNull(), 0.0)
    )
