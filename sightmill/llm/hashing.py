"""Vectorized tokenization and 64-bit hashing of byte spans and word n-grams for blocks of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sightmill.llm.blocks import Ragged, lengths_to_offsets, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
STEP = np.uint64(0x9E3779B97F4A7C15)
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB
_INVERSE_STEP = np.uint64(pow(int(STEP), -1, 2**64))

SPACE = 32


def _make_translation_table(separators: bytes) -> bytes:
    """Build a byte translation table that maps A-Z to a-z and each separator to a space."""
    return bytes.maketrans(separators, b" " * len(separators)).lower()


_WHITESPACE_TABLE = _make_translation_table(b"\t\n\v\f\r")
_PUNCTUATION_TABLE = _make_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)
LETTERS_ONLY_TABLE = _make_translation_table(
    bytes(code for code in range(128) if not chr(code).isalpha())
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def mix64_scalar(value: int) -> int:
    """Compute ``mix64`` of the low 64 bits of a Python integer."""
    value %= 2**64
    value = (value ^ (value >> 30)) * _FIRST % 2**64
    value = (value ^ (value >> 27)) * _SECOND % 2**64
    return value ^ (value >> 31)


def uint64_windows(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return the 8-byte sliding window at each byte offset as a uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span, eight bytes at a time."""
    counts = (ends - starts + 7) // 8
    chunk_ids = Ragged(concat_ranges(0, counts), lengths_to_offsets(counts))
    offsets = np.repeat(starts, counts) + 8 * chunk_ids.values
    excess_bytes = np.maximum(offsets + 8 - np.repeat(ends, counts), 0).astype(
        np.uint64
    )
    chunk_hashes = mix64(
        mix64(uint64_windows(data)[offsets] << 8 * excess_bytes)
        + chunk_ids.values.astype(np.uint64) * STEP
    )
    return mix64(
        chunk_ids.reduce(np.add, chunk_hashes) + (ends - starts).astype(np.uint64)
    )


class KarpRabin:
    """Polynomial prefix sums over an array of hashes, for hashing any contiguous range in constant time."""

    def __init__(self, hashes: np.ndarray) -> None:
        self._sums = np.concatenate(
            [
                np.zeros(1, np.uint64),
                (hashes * np.full(len(hashes), STEP).cumprod()).cumsum(),
            ]
        )
        self._inverses = np.full(len(hashes), _INVERSE_STEP).cumprod()

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._inverses[starts])


def hash_ngrams(words: Ragged, ngram_size: int, keep_short: bool = False) -> Ragged:
    """Hash every word n-gram in each row. With ``keep_short``, a shorter non-empty row counts as one n-gram."""
    lengths = words.lengths
    counts = np.maximum(lengths - ngram_size + 1, keep_short & (lengths > 0))
    starts = concat_ranges(words.offsets[:-1], counts)
    ends = starts + np.repeat(np.minimum(lengths, ngram_size), counts)
    return Ragged(KarpRabin(words.values).of(starts, ends), lengths_to_offsets(counts))


class TokenizedTexts(NamedTuple):
    """Word ``hashes`` for a block of texts, with each word's start and end byte offsets in ``text``."""

    hashes: Ragged
    text: Ragged
    starts: np.ndarray
    ends: np.ndarray

    def code_point_spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's start and end offsets in code points, relative to the start of its text."""
        continuations = np.flatnonzero(self.text.values >> 6 == 2)
        text_starts, starts, ends = (
            pos - continuations.searchsorted(pos)
            for pos in (self.text.offsets, self.starts, self.ends)
        )
        text_starts = np.repeat(text_starts[:-1], self.hashes.lengths)
        return starts - text_starts, ends - text_starts


def translate_bytes(texts: pa.Array, table: bytes, prefix: bytes = b"") -> Ragged:
    """Add ``prefix`` and a trailing space to each text, then map its bytes through a 256-byte translation table."""
    padded = pc.binary_join_element_wise(
        prefix, texts.cast(pa.binary()).fill_null(b""), b" ", b""
    )
    data, offsets = Ragged.of_bytes(padded)
    return Ragged(np.frombuffer(data.tobytes().translate(table), np.uint8), offsets)


def normalize_unicode(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace non-ASCII characters other than letters, marks and numbers with spaces.

    Code point offsets are preserved.
    """
    return pc.utf8_lower(
        pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pM\pN]", " ")
    )


def _tokenize(text: Ragged) -> TokenizedTexts:
    boundaries = np.flatnonzero(np.diff(text.values != SPACE, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    return TokenizedTexts(
        Ragged(
            hash_spans(text.values, starts, ends), starts.searchsorted(text.offsets)
        ),
        text,
        starts,
        ends,
    )


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace, lowercasing only A-Z."""
    return _tokenize(translate_bytes(texts, _WHITESPACE_TABLE))


def tokenize_alphanumeric(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase tokens of Unicode letters and digits. The texts must be valid UTF-8."""
    return _tokenize(translate_bytes(normalize_unicode(texts), _PUNCTUATION_TABLE))
