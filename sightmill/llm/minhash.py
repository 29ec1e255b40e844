"""Word shingling, MinHash signatures and locality-sensitive hashing (LSH) bands tuned for high recall."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from sightmill.llm.blocks import Ragged, lengths_to_offsets
from sightmill.llm.hashing import STEP, mix64, tokenize_whitespace, hash_ngrams


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for MinHash LSH.

    Two texts match if the Jaccard similarity of their ``shingle_words``-word shingle sets is at least ``threshold``.
    Texts are tokenized on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words`` yields a single
    shingle, and a text with no words never matches. The LSH false negative rate is at most ``max_miss`` for a pair
    exactly at the threshold, and much lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    permutations: int = 128
    max_miss: float = 1e-6

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be above 0 and at most 1"
            )
        if self.miss_probability(1) > self.max_miss:
            raise ValueError(
                f"{self.permutations} permutations are too few to miss at most {self.max_miss}"
            )

    def miss_probability(self, band_rows: int) -> float:
        return (1 - self.threshold**band_rows) ** (self.permutations // band_rows)

    @property
    def band_rows(self) -> int:
        """The largest number of rows per band that satisfies ``max_miss``, which minimizes false positives."""
        return max(
            rows
            for rows in range(1, self.permutations + 1)
            if self.miss_probability(rows) <= self.max_miss
        )

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def shingle_sets(self, texts: pa.Array) -> Ragged:
        """Return the distinct 64-bit shingle hashes of each text."""
        shingles = hash_ngrams(
            tokenize_whitespace(texts).hashes, self.shingle_words, keep_short=True
        )
        for start, end in pairwise(shingles.offsets.tolist()):
            shingles.values[start:end].sort()
        is_first_occurrence = shingles.values != np.roll(shingles.values, 1)
        is_first_occurrence[shingles.offsets[:-1][shingles.lengths > 0]] = True
        return shingles.where(is_first_occurrence)

    def minima(self, shingles: Ragged) -> np.ndarray:
        """Compute one MinHash value per permutation for each shingle set. Empty sets get zeros."""
        hashes = shingles.values.astype(np.uint32)
        coefficients = mix64(np.arange(1, self.permutations + 1, dtype=np.uint64))
        minhashes = np.empty((self.permutations, len(shingles.lengths)), np.uint32)
        for row, (multiplier, increment) in zip(
            minhashes, coefficients.view(np.uint32).reshape(-1, 2)
        ):
            hashes *= multiplier | 1
            hashes += increment
            row[:] = shingles.reduce(np.minimum, hashes)
        return minhashes.T

    def buckets(self, shingles: Ragged, minhashes: np.ndarray) -> pa.ListArray:
        """Compute one LSH bucket key per band for each shingle set. Empty sets get no buckets."""
        band_rows = self.band_rows
        n_bands = self.permutations // band_rows
        is_nonempty = shingles.lengths > 0
        bucket_keys = np.arange(1, n_bands + 1, dtype=np.uint64) * STEP
        for row in range(band_rows):
            bucket_keys = mix64(
                bucket_keys
                + minhashes[is_nonempty, row * n_bands : (row + 1) * n_bands]
            )
        return Ragged(
            bucket_keys.ravel().view(np.int64),
            lengths_to_offsets(is_nonempty * n_bands),
        ).to_lists()
